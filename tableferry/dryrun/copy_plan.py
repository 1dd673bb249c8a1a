"""Expand manifests into planned table copies and detect write conflicts on target tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count, count_if, when

from tableferry.dryrun.entries import (
    TABLE_COPIES_SQL,
    explode_manifest_entries,
    resolve_table_copies,
    exclude_views,
)
from tableferry.plans.manifest import TRUNCATE
from tableferry.sources.folders import read_table


def plan_copies(manifests: DataFrame, tables: DataFrame) -> DataFrame:
    """Return one row per entry and matching catalog table, with the entry's options. Views are planned as ``skip``.

    Nothing is validated, and an entry whose source is not in the catalog produces no rows.
    """
    return resolve_table_copies(explode_manifest_entries(manifests), tables).select(
        "manifest_id",
        "entry_no",
        "source_table",
        "target_table",
        when(col("table_type") == "VIEW", "skip")
        .otherwise("copy")
        .alias("planned_action"),
        "write_disposition",
        "detect_schema",
        "requested_location",
    )


def find_conflicting_targets(manifests: DataFrame, tables: DataFrame) -> DataFrame:
    """Return target tables that are written by multiple manifests and truncated by at least one.

    The contents of such a table depend on which manifest ran last, which no single run can detect.
    """
    return (
        resolve_table_copies(explode_manifest_entries(manifests), exclude_views(tables))
        .groupBy("target_table", "manifest_id")
        .agg(
            count("*").alias("copies"),
            bool_or(col("write_disposition") == TRUNCATE).alias("truncates"),
        )
        .groupBy("target_table")
        .agg(
            count("*").alias("manifest_count"),
            count_if("truncates").alias("truncating_manifests"),
            F.sum("copies").alias("copy_count"),
            F.min(when(col("truncates"), col("manifest_id"))).alias(
                "first_truncating_manifest"
            ),
        )
        .filter((col("manifest_count") > 1) & (col("truncating_manifests") > 0))
    )


def manifest_copy_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dry-run copy plan for ``copy_manifests`` against ``warehouse_tables``."""
    manifests = read_table(spark, data_dir, "copy_manifests")
    return plan_copies(manifests, read_table(spark, data_dir, "warehouse_tables"))


def manifest_write_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables where one manifest in ``copy_manifests`` would overwrite another's output."""
    manifests = read_table(spark, data_dir, "copy_manifests")
    return find_conflicting_targets(
        manifests, read_table(spark, data_dir, "warehouse_tables")
    )


COPY_PLAN_SQL = f"""
SELECT manifest_id, entry_no, source_table, target_table,
       if(table_type = 'VIEW', 'skip', 'copy') AS planned_action,
       write_disposition, detect_schema, requested_location
FROM ({TABLE_COPIES_SQL})
"""

CONFLICTING_TARGETS_SQL = f"""
SELECT target_table,
       count(DISTINCT manifest_id) AS manifest_count,
       count(DISTINCT manifest_id) FILTER (write_disposition = 'truncate') AS truncating_manifests,
       count(*) AS copy_count,
       min(manifest_id) FILTER (write_disposition = 'truncate') AS first_truncating_manifest
FROM ({TABLE_COPIES_SQL})
WHERE table_type <> 'VIEW'
GROUP BY target_table
HAVING manifest_count > 1 AND truncating_manifests > 0
"""
