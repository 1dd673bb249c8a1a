"""Exact comparison of a source and a replica as multisets of rows: there is no primary key, and duplicates count.

Rows are equal if all their values are, including nested ones. Null equals null, NaN equals NaN, -0.0 equals 0.0,
arrays compare in order, maps in any order, and strings byte for byte.

Both tables go through a single aggregation grouped by all columns. This takes one scan of each and one shuffle,
half the cost of ``exceptAll`` in both directions. Partitioning on the whole row avoids skew from any one column,
and partial aggregation collapses heavily duplicated rows before the shuffle.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, greatest, lit, zeroifnull

from tableferry.errors import Refused
from tableferry.functions.quoting import quote_name
from tableferry.functions.schemas import strip_collations
from tableferry.sources.folders import read_table

_SOURCE_COUNT_COL = "_times_in_source"
_REPLICA_COUNT_COL = "_times_in_replica"


def normalize_for_comparison(
    source: DataFrame, replica: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Strip collations so strings compare byte for byte. Both tables must have the same columns and types."""
    schema = strip_collations(source.schema)
    if strip_collations(replica.schema) != schema:
        detail = f"cannot compare {source.schema.simpleString()} with {replica.schema.simpleString()}"
        raise Refused("schema_differs", detail)
    columns = [
        col(quote_name(field.name)).cast(field.dataType).alias(field.name)
        for field in schema
    ]
    return source.select(columns), replica.select(columns)


def row_diff(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return each distinct row whose occurrence count differs between the two tables, with both counts."""
    diff_df = _count_occurrences(source, replica).filter(
        col(_SOURCE_COUNT_COL) != col(_REPLICA_COUNT_COL)
    )
    return diff_df.withColumnsRenamed(
        {_SOURCE_COUNT_COL: "source_count", _REPLICA_COUNT_COL: "replica_count"}
    )


def drift(source: DataFrame, replica: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return each side's row count and the replica's missing and extra row counts per ``by`` group."""
    count_diff = col(_SOURCE_COUNT_COL) - col(_REPLICA_COUNT_COL)
    metrics = {
        "source_rows": col(_SOURCE_COUNT_COL),
        "replica_rows": col(_REPLICA_COUNT_COL),
        "missing_rows": greatest(count_diff, lit(0)),
        "extra_rows": greatest(-count_diff, lit(0)),
    }
    return (
        _count_occurrences(source, replica)
        .groupBy(*map(quote_name, by))
        .agg(*(zeroifnull(F.sum(expr)).alias(name) for name, expr in metrics.items()))
        .withColumn("in_sync", (col("missing_rows") == 0) & (col("extra_rows") == 0))
    )


def _count_occurrences(source: DataFrame, replica: DataFrame) -> DataFrame:
    source, replica = normalize_for_comparison(source, replica)
    combined_df = source.withColumn(_SOURCE_COUNT_COL, lit(True)).union(
        replica.withColumn(_SOURCE_COUNT_COL, lit(False))
    )
    return combined_df.groupBy(*map(quote_name, source.columns)).agg(
        count_if(col(_SOURCE_COUNT_COL)).alias(_SOURCE_COUNT_COL),
        count_if(~col(_SOURCE_COUNT_COL)).alias(_REPLICA_COUNT_COL),
    )


def replica_row_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows that differ between the indicator replica and its source. A changed row appears twice."""
    return row_diff(
        read_table(spark, data_dir, "indicator_values"),
        read_table(spark, data_dir, "indicator_replica"),
    )


def replica_drift_by_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which releases of the indicator replica are stale, incomplete, modified or duplicated."""
    source = read_table(spark, data_dir, "indicator_values")
    return drift(
        source, read_table(spark, data_dir, "indicator_replica"), by=["release_date"]
    )


ROW_DIFF_SQL = """
SELECT * EXCLUDE (side),
       count(*) FILTER (side = 'source') AS source_count,
       count(*) FILTER (side = 'replica') AS replica_count
FROM (SELECT *, 'source' AS side FROM indicator_values UNION ALL SELECT *, 'replica' FROM indicator_replica)
GROUP BY ALL
HAVING source_count <> replica_count
"""

DRIFT_BY_RELEASE_SQL = """
WITH tagged AS (
    SELECT release_date, 'source' AS kind FROM indicator_values
    UNION ALL SELECT release_date, 'replica' FROM indicator_replica
    UNION ALL SELECT release_date, 'missing' FROM (FROM indicator_values EXCEPT ALL FROM indicator_replica)
    UNION ALL SELECT release_date, 'extra' FROM (FROM indicator_replica EXCEPT ALL FROM indicator_values)
)
SELECT release_date,
       count(*) FILTER (kind = 'source') AS source_rows,
       count(*) FILTER (kind = 'replica') AS replica_rows,
       count(*) FILTER (kind = 'missing') AS missing_rows,
       count(*) FILTER (kind = 'extra') AS extra_rows,
       missing_rows + extra_rows = 0 AS in_sync
FROM tagged
GROUP BY release_date
"""
