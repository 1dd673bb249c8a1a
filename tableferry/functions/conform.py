"""Conform a DataFrame to a target schema with one projection that also enforces the target's constraints.

``DataFrame.to`` is not enough here: it follows the session's case sensitivity, where a mismatch silently
yields nulls, and it cannot check REQUIRED fields.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    is_valid_utf8,
    length,
    lit,
    map_from_arrays,
    map_keys,
    map_values,
    raise_error,
    rpad,
    struct,
    transform,
    when,
)
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    CharType,
    DataType,
    MapType,
    StringType,
    StructField,
    StructType,
)

from tableferry.errors import RowRejected
from tableferry.functions.quoting import quote_name
from tableferry.functions.schemas import (
    BOUNDED_STRING_TYPES,
    join_field_path,
    normalize_type,
    map_fields,
    match_fields_by_name,
)

# Placeholder for null in partition directory names.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_REJECTION_PATTERN = re.compile(r"Row rejected: field <(.+?)> (.+?)\.")


def conform_to_schema(
    df: DataFrame, schema: StructType, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Convert ``df`` to ``schema``, matching fields by name recursively. The schemas must be compatible.

    A row that violates a constraint fails the job that evaluates it, so validation needs no extra pass.
    """
    if not _can_skip_conversion(df.schema, schema):
        df = df.select(
            _conform_fields(lambda name: col(quote_name(name)), df.schema, schema, "")
        )
    for name in partition_by:
        if isinstance(normalize_type(schema[name].dataType), (StringType, BinaryType)):
            df = df.withColumn(name, _validate_partition_value(name))
    return df


@contextmanager
def naming_rejected_field() -> Iterator[None]:
    """Re-raise constraint violations from an action on a conformed DataFrame as ``RowRejected``."""
    try:
        yield
    except Exception as error:
        match = _REJECTION_PATTERN.search(str(error))
        if match is None:
            raise
        raise RowRejected(*match.groups()) from error


def _reject_row(path: str, problem: str) -> Column:
    return raise_error(lit(f"Row rejected: field <{path}> {problem}."))


def _validate_partition_value(name: str) -> Column:
    value = col(quote_name(name))
    string_value = value.cast("string")
    problem = "holds a value, such as empty text, that the name of a partition folder would change"
    return when(
        string_value.isin("", NULL_PARTITION) | ~is_valid_utf8(string_value),
        _reject_row(name, problem),
    ).otherwise(value)


def _can_skip_conversion(source: DataType, target: DataType) -> bool:
    target_without_metadata = map_fields(
        target, lambda _, field: StructField(field.name, field.dataType, field.nullable)
    )
    return target_without_metadata == normalize_type(source)


def _conform_fields(
    get_field: Callable[[str], Column],
    source: StructType,
    target: StructType,
    parent_path: str,
) -> list[Column]:
    columns = []
    for source_field, field in match_fields_by_name(source, target):
        path = join_field_path(parent_path, field.name)
        if source_field:
            value = _conform_value(
                get_field(source_field.name),
                source_field.dataType,
                field.dataType,
                path,
            )
        else:
            value = lit(None).cast(normalize_type(field.dataType))
        if not field.nullable:
            value = coalesce(value, _reject_row(path, "is REQUIRED but holds a null"))
        columns.append(value.alias(field.name))
    return columns


def _conform_value(
    value: Column, source: DataType, target: DataType, path: str
) -> Column:
    if _can_skip_conversion(source, target):
        return value
    if isinstance(source, StructType):
        return when(
            value.isNotNull(),
            struct(_conform_fields(value.getField, source, target, path)),
        )
    if isinstance(source, ArrayType):
        return transform(
            value,
            lambda item: _conform_value(
                item, source.elementType, target.elementType, path
            ),
        )
    if isinstance(source, MapType):
        keys = _conform_value(
            map_keys(value),
            ArrayType(source.keyType),
            ArrayType(target.keyType),
            f"{path}.key",
        )
        values = _conform_value(
            map_values(value),
            ArrayType(source.valueType),
            ArrayType(target.valueType),
            f"{path}.value",
        )
        return map_from_arrays(keys, values)
    if isinstance(target, BOUNDED_STRING_TYPES):
        length_error = _reject_row(
            path, f"holds text of more than {target.length} characters"
        )
        stored_value = (
            rpad(value, target.length, " ") if isinstance(target, CharType) else value
        )
        value = when(length(value) > target.length, length_error).otherwise(
            stored_value
        )
    return value.cast(normalize_type(target))
