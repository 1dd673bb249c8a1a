"""Convert between partition paths, partition values and SQL expressions."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping, Sequence
from urllib.parse import quote, unquote

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegralType,
    StringType,
    StructType,
    TimestampNTZType,
)

from tableferry.functions.conform import NULL_PARTITION
from tableferry.functions.quoting import quote_name, quote_literal

# Maps each partition column to its string value, in the table's partition column order.
PartitionValues = dict[str, str | None]

_PARTITIONS_PER_STATEMENT = 500
# Types whose values round-trip losslessly through a string cast.
_EXACT_STRING_CAST_TYPES = (
    StringType,
    IntegralType,
    DecimalType,
    BooleanType,
    DateType,
    TimestampNTZType,
)


def values_of_folder(folder: str) -> PartitionValues:
    """Parse partition values from a relative path such as ``year=2024/month=1``."""
    segments = (map(unquote, segment.split("=", 1)) for segment in folder.split("/"))
    return {
        column: None if value == NULL_PARTITION else value for column, value in segments
    }


def folder_of_values(values: PartitionValues) -> str:
    """Format partition values as a canonical path that ``values_of_folder`` can parse."""
    segments = (
        (column, NULL_PARTITION if value is None else value)
        for column, value in values.items()
    )
    return "/".join(
        f"{quote(column, safe='')}={quote(value, safe='')}"
        for column, value in segments
    )


def values_expression(columns: Iterable[str]) -> str:
    """Build a SQL expression that returns a row's partition values as an array of strings."""
    return f"array({', '.join(f'string({quote_name(name)})' for name in columns)})"


def membership_condition(partitions: Sequence[PartitionValues]) -> str:
    """Build a SQL predicate matching rows in these partitions. It prunes tables partitioned by the same columns."""
    value_lists = (
        ", ".join(f"string({_literal(value)})" for value in values.values())
        for values in partitions
    )
    return f"{values_expression(partitions[0])} IN ({', '.join(f'array({values})' for values in value_lists)})"


def pruning_condition(
    partitions: Sequence[PartitionValues],
    schema: StructType,
    columns: Mapping[str, str],
) -> str:
    """Build a SQL predicate for scan and catalog pushdown that matches a superset of these partitions' rows.

    ``columns`` maps partition columns in ``schema`` to the column names to filter on.
    """
    conditions = ["true"]
    for column, name in columns.items():
        data_type, values = schema[column].dataType, {
            values[column] for values in partitions
        }
        if isinstance(data_type, _EXACT_STRING_CAST_TYPES):
            literals = sorted(
                f"CAST({_literal(value)} AS {data_type.simpleString()})"
                for value in values - {None}
            )
            predicates = [f"IN ({', '.join(literals)})"] * bool(literals) + [
                "IS NULL"
            ] * (None in values)
            conditions.append(
                f"({' OR '.join(f'{quote_name(name)} {predicate}' for predicate in predicates)})"
            )
    return " AND ".join(conditions)


def partition_clause(values: PartitionValues) -> str:
    return f"PARTITION ({', '.join(f'{quote_name(column)} = {_literal(value)}' for column, value in values.items())})"


def clause_batches(partitions: Iterable[PartitionValues]) -> Iterator[list[str]]:
    """Yield ``PARTITION`` clauses in batches small enough for the metastore to accept in one statement."""
    clauses = list(map(partition_clause, partitions))
    for start in range(0, len(clauses), _PARTITIONS_PER_STATEMENT):
        yield clauses[start : start + _PARTITIONS_PER_STATEMENT]


def _literal(value: str | None) -> str:
    return "NULL" if value is None else quote_literal(value)
