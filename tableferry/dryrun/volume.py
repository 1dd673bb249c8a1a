"""Estimate a migration's data volume per route and per staging area before it runs.

Table sizes are pre-aggregated per source before the join with manifest entries, so entries are never
exploded into individual table copies, however large or frequently referenced their source is.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, when, zeroifnull

from tableferry.dryrun.entries import (
    TABLE_COPIES_SQL,
    explode_source_specs,
    select_dataset_locations,
    explode_manifest_entries,
    exclude_views,
)
from tableferry.functions.frames import prepend_literal_columns, union_by_name
from tableferry.operators.staging import EXPORT, IMPORT
from tableferry.sources.folders import read_table

UNKNOWN = "unknown"


def compute_volume_by_route(
    manifests: DataFrame, tables: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Compute the copy count, distinct source table count and total bytes per source and target location."""
    dataset_totals = (
        _with_target_location(explode_manifest_entries(manifests), datasets)
        .groupBy("source_spec", "target_location")
        .agg(count("*").alias("entries"))
        .join(_compute_source_sizes(tables), "source_spec")
        .groupBy("dataset_spec", "target_location")
        .agg(
            F.sum(col("entries") * col("tables")).alias("copy_count"),
            _sum_over_distinct_tables("tables").alias("source_tables"),
            F.sum(col("entries") * col("bytes")).alias("total_bytes"),
        )
    )
    return (
        _with_source_location(dataset_totals, datasets)
        .groupBy("source_location", "target_location")
        .agg(
            *(
                F.sum(metric).alias(metric)
                for metric in ("copy_count", "source_tables", "total_bytes")
            )
        )
    )


def compute_volume_by_staging_area(
    manifests: DataFrame, tables: DataFrame, datasets: DataFrame
) -> DataFrame:
    """Compute the tables and bytes staged in each project's export and import areas if every manifest runs.

    Only copies between two different, known locations are staged. A run exports a table once, however many
    targets it has, and imports it once per target. ``largest_run_bytes`` is the maximum staged by a single run.
    """
    source_location = col("source_location")
    target_location = col("target_location")
    run_keys = ["job_project", "manifest_id"]
    entries = _with_target_location(
        explode_manifest_entries(manifests), datasets
    ).filter(col("job_project").isNotNull())
    routed_entries = _with_source_location(
        entries.join(_compute_source_sizes(tables), "source_spec"), datasets
    )
    # Without this repartition the aggregations below would reuse the join's partitioning, and Spark could not
    # split the skewed partition of a frequently referenced dataset.
    staged_entries = routed_entries.filter(
        (source_location != target_location)
        & (source_location != UNKNOWN)
        & (target_location != UNKNOWN)
    ).repartition(*run_keys)
    imports = staged_entries.select(
        *run_keys, target_location.alias("staging_location"), "tables", "bytes"
    )
    exports = (
        staged_entries.select(
            *run_keys,
            source_location.alias("staging_location"),
            "dataset_spec",
            "source_spec",
            "tables",
            "bytes",
        )
        .distinct()
        .groupBy(*run_keys, "staging_location", "dataset_spec")
        .agg(
            _sum_over_distinct_tables("tables").alias("tables"),
            _sum_over_distinct_tables("bytes").alias("bytes"),
        )
    )
    area_keys = ["job_project", "staging_side", "staging_location"]
    return (
        union_by_name(
            [
                prepend_literal_columns(exports, staging_side=EXPORT),
                prepend_literal_columns(imports, staging_side=IMPORT),
            ]
        )
        .groupBy(*area_keys, "manifest_id")
        .agg(F.sum("tables").alias("tables"), F.sum("bytes").alias("bytes"))
        .groupBy(area_keys)
        .agg(
            count("*").alias("run_count"),
            F.sum("tables").alias("staged_tables"),
            F.sum("bytes").alias("total_bytes"),
            F.max("bytes").alias("largest_run_bytes"),
        )
    )


def _with_target_location(entries: DataFrame, datasets: DataFrame) -> DataFrame:
    dataset_locations = select_dataset_locations(
        datasets, "target_dataset", "listed_location"
    )
    location = coalesce("requested_location", "listed_location", lit(UNKNOWN))
    return entries.join(dataset_locations, "target_dataset", "left").withColumn(
        "target_location", location
    )


def _with_source_location(sources: DataFrame, datasets: DataFrame) -> DataFrame:
    dataset_locations = select_dataset_locations(
        datasets, "dataset_spec", "source_location"
    )
    return sources.join(dataset_locations, "dataset_spec", "left").fillna(
        UNKNOWN, "source_location"
    )


def _compute_source_sizes(tables: DataFrame) -> DataFrame:
    """Compute the table count and bytes per source spec. Bytes are summed as decimals to avoid 64-bit overflow."""
    size_bytes = zeroifnull("num_bytes").cast("decimal(38,0)")
    return (
        explode_source_specs(exclude_views(tables))
        .groupBy("source_spec", "dataset_spec")
        .agg(count("*").alias("tables"), F.sum(size_bytes).alias("bytes"))
    )


def _sum_over_distinct_tables(metric: str) -> Column:
    """Sum a metric over a dataset's distinct sources, or use the dataset total if it is itself a source."""
    dataset_total = when(col("source_spec") == col("dataset_spec"), col(metric))
    return coalesce(F.max(dataset_total), F.sum(metric))


def _read_metadata_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return [
        read_table(spark, data_dir, name)
        for name in ("copy_manifests", "warehouse_tables", "warehouse_datasets")
    ]


def transfer_volume_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume that ``copy_manifests`` would transfer between each pair of locations."""
    return compute_volume_by_route(*_read_metadata_tables(spark, data_dir))


def staging_area_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the volume that ``copy_manifests`` would write to each staging area."""
    return compute_volume_by_staging_area(*_read_metadata_tables(spark, data_dir))


ROUTED_COPIES_SQL = f"""
SELECT c.*, coalesce(num_bytes, 0) AS bytes,
       coalesce(lower(s.dataset_location), 'unknown') AS source_location,
       coalesce(requested_location, lower(t.dataset_location), 'unknown') AS target_location
FROM ({TABLE_COPIES_SQL}) c
LEFT JOIN warehouse_datasets s ON s.dataset_spec = c.dataset_spec
LEFT JOIN warehouse_datasets t ON t.dataset_spec = c.target_dataset
WHERE table_type <> 'VIEW'
"""

VOLUME_BY_ROUTE_SQL = f"""
SELECT source_location, target_location, count(*) AS copy_count,
       count(DISTINCT source_table) AS source_tables, sum(bytes)::DECIMAL(38, 0) AS total_bytes
FROM ({ROUTED_COPIES_SQL})
GROUP BY ALL
"""

VOLUME_BY_STAGING_AREA_SQL = f"""
WITH staged AS (
    FROM ({ROUTED_COPIES_SQL})
    WHERE job_project IS NOT NULL AND source_location <> target_location
      AND 'unknown' NOT IN (source_location, target_location)
), runs AS (
    SELECT job_project, 'export' AS staging_side, source_location AS staging_location, manifest_id,
           count(*) AS table_count, sum(bytes) AS bytes
    FROM (SELECT DISTINCT job_project, source_location, manifest_id, source_table, bytes FROM staged)
    GROUP BY ALL
    UNION ALL
    SELECT job_project, 'import', target_location, manifest_id, count(*), sum(bytes) FROM staged GROUP BY ALL
)
SELECT job_project, staging_side, staging_location, count(*) AS run_count,
       sum(table_count)::BIGINT AS staged_tables, sum(bytes)::DECIMAL(38, 0) AS total_bytes,
       max(bytes)::DECIMAL(38, 0) AS largest_run_bytes
FROM runs
GROUP BY ALL
"""
