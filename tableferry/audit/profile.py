"""Per-column null counts and approximate distinct counts, computed in one scan without shuffling data rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    inline_outer,
    spark_partition_id,
    when,
)

from tableferry.audit.row_diff import normalize_for_comparison
from tableferry.functions.frames import (
    prepend_literal_columns,
    create_report_df,
    union_by_name,
)
from tableferry.functions.quoting import quote_name, quote_literal
from tableferry.sources.folders import read_table

# HyperLogLog sketches of 2**14 registers: 16 KB per column and task, and a standard error of 0.8%.
_SKETCH_BITS = 14
# A huge table can yield a million per-task sketches, too many for one task to merge, so merge them in groups first.
_MERGE_GROUPS = 1024


def profile_columns(rows: DataFrame) -> DataFrame:
    """Return one row per column with exact ``rows`` and ``nulls`` counts and an approximate ``distinct`` count.

    Values are hashed first so that one sketch type supports every data type. Hashing also treats all
    NaNs as one value, and 0.0 and -0.0 as one value.
    """
    summaries = [
        f"""named_struct(
            'column_name', {quote_literal(name)}, 'rows', count(*), 'nulls', count_if({quoted_name} IS NULL),
            'sketch', hll_sketch_agg(nvl2({quoted_name}, xxhash64({quoted_name}), NULL), {_SKETCH_BITS}))"""
        for name, quoted_name in zip(rows.columns, map(quote_name, rows.columns))
    ]
    summary = expr(f"array({', '.join(summaries)})").alias("columns")
    partial_stats_df = rows.groupBy(
        (spark_partition_id() % _MERGE_GROUPS).alias("_group")
    ).agg(summary)
    empty_input_defaults_df = create_report_df(
        rows.sparkSession,
        ((name, 0, 0) for name in rows.columns),
        "column_name string, rows bigint, nulls bigint",
    )
    return (
        union_by_name(
            [partial_stats_df.select(inline_outer("columns")), empty_input_defaults_df]
        )
        .groupBy("column_name")
        .agg(
            F.sum("rows").alias("rows"),
            F.sum("nulls").alias("nulls"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("distinct"),
        )
    )


def compare_profiles(source: DataFrame, replica: DataFrame) -> DataFrame:
    """Return the source and replica profiles side by side, one row per column."""
    source, replica = normalize_for_comparison(source, replica)
    profiles_df = prepend_literal_columns(profile_columns(source), side="source").union(
        prepend_literal_columns(profile_columns(replica), side="replica")
    )
    return profiles_df.groupBy("column_name").agg(
        *(
            F.max(when(col("side") == side, col(metric))).alias(f"{side}_{metric}")
            for metric in ("rows", "nulls", "distinct")
            for side in ("source", "replica")
        )
    )


def replica_profile_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare column profiles as a cheap first check for missing or changed values in the indicator replica."""
    source = read_table(spark, data_dir, "indicator_values")
    return compare_profiles(source, read_table(spark, data_dir, "indicator_replica"))
