"""Assign global row numbers without moving the table to a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    from_json,
    get,
    lit,
    pmod,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from tableferry.llm.frames import row_fingerprint, make_unique_column_name

_RANGES_PER_PARTITION = 32
_MAX_RANGES = 1 << 17


def number_rows(
    df: DataFrame, order_by: Sequence[Column], output_column: str
) -> tuple[DataFrame, int]:
    """Return ``df`` with 0-based row numbers in ascending ``order_by`` order (nulls first), and the row count.

    Sampled keys split the sort order into a bounded number of ranges. Range sizes are computed from the keys alone,
    and a single shuffle numbers the rows within each range. Ties are broken by a hash of the whole row, so the result
    is independent of partitioning and retries. Tied rows fall in the same range, so end ``order_by`` with a nearly
    unique column to avoid skew.
    """
    sort_key = struct(
        *(expr.alias(f"part_{index}") for index, expr in enumerate(order_by))
    )
    row_count = df.count()
    if row_count == 0:
        return df.withColumn(output_column, lit(0).cast("long")), 0
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_ranges = min(_RANGES_PER_PARTITION * num_partitions, _MAX_RANGES)
    range_column = make_unique_column_name(df, "key_range")
    offset_column = make_unique_column_name(df, "range_start")
    bucketed = df.withColumn(
        range_column, _compute_range_id(sort_key, df, row_count, num_ranges)
    )
    offset_window = Window.orderBy(range_column)
    offsets = bucketed.select(range_column).groupBy(range_column).count()
    offsets = offsets.select(
        range_column,
        (F.sum("count").over(offset_window) - col("count")).alias(offset_column),
    )
    range_window = Window.partitionBy(range_column).orderBy(
        sort_key, row_fingerprint(df)
    )
    row_number = col(offset_column) + F.row_number().over(range_window) - 1
    return (
        bucketed.join(broadcast(offsets), range_column)
        .withColumn(output_column, row_number)
        .drop(range_column, offset_column),
        row_count,
    )


def _compute_range_id(
    sort_key: Column, df: DataFrame, row_count: int, num_ranges: int
) -> Column:
    """Sample about ``num_ranges`` boundary keys and use binary search to count those at or below ``sort_key``.

    The boundaries are embedded as a JSON literal. Rounding is harmless, as a rounded key is still a valid boundary.
    """
    sampled = df.select(sort_key.alias("key")).filter(
        pmod(xxhash64("key"), lit(-(-row_count // num_ranges))) == 0
    )
    bounds_df = (
        sampled.distinct().limit(2 * num_ranges).agg(collect_list("key").alias("cuts"))
    )
    bounds = sort_array(
        from_json(
            lit(bounds_df.select(to_json("cuts")).first()[0]),
            bounds_df.schema[0].dataType,
        )
    )

    def advance(position: Column, step: Column) -> Column:
        return when(
            get(bounds, position + step - 1) <= sort_key, position + step
        ).otherwise(position)

    steps = [1 << bit for bit in reversed(range((2 * num_ranges).bit_length()))]
    # Make the result non-nullable; otherwise a join on it would repeat the search in its null filter.
    return coalesce(aggregate(lit(steps), lit(0), advance), lit(0))
