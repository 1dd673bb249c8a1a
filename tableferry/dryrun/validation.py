"""Validate the names and options of every manifest entry, without catalog access or a shuffle."""

from __future__ import annotations

from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_size,
    coalesce,
    col,
    forall,
    lit,
    lower,
    posexplode_outer,
    substring_index,
    transform,
    when,
    zeroifnull,
)

from tableferry.dryrun.entries import prune_entry_fields, option
from tableferry.plans.manifest import APPEND, TRUNCATE
from tableferry.sources.folders import read_table
from tableferry.sources.names import STANDARD_LOCATIONS, WAREHOUSE_NAME


def validate_entries(
    manifests: DataFrame, locations: Collection[str] = STANDARD_LOCATIONS
) -> DataFrame:
    """Return one ``verdict`` per entry: its first validation error, or ``ok``.

    A manifest without entries gets a single row with ``entry_no`` 0. ``manifest_ok`` is true when the
    manifest specifies a project and a runner and all its entries are valid.
    """
    verdicts = transform(
        prune_entry_fields(), lambda entry: _validate_entry(entry, locations)
    )
    all_ok = (array_size("verdicts") > 0) & forall(
        "verdicts", lambda verdict: verdict == "ok"
    )
    manifest_ok = (
        col("job_project").isNotNull()
        & col("runner").isNotNull()
        & all_ok.eqNullSafe(True)
    )
    return (
        manifests.withColumn("verdicts", verdicts)
        .select("manifest_id", "verdicts", manifest_ok.alias("manifest_ok"))
        .select(
            "manifest_id",
            "manifest_ok",
            posexplode_outer("verdicts").alias("position", "verdict"),
        )
        .select(
            "manifest_id",
            zeroifnull(col("position") + 1).alias("entry_no"),
            coalesce("verdict", lit("no_copies")).alias("verdict"),
            "manifest_ok",
        )
    )


def _validate_entry(entry: Column, locations: Collection[str]) -> Column:
    """Return the first error code, or ``ok``. Checks on unset options evaluate to null, so ``when`` skips them."""
    source = entry["source_spec"]
    target = entry["target_spec"]
    name_pattern = rf"\A{WAREHOUSE_NAME}\z"
    return (
        when(source.isNull() | target.isNull(), "missing_name")
        .when(~source.rlike(name_pattern) | ~target.rlike(name_pattern), "bad_name")
        .when(_is_table_spec(source) != _is_table_spec(target), "mixed_forms")
        .when(source == target, "self_copy")
        .when(
            ~option(entry, "write_disposition").isin(TRUNCATE, APPEND),
            "bad_disposition",
        )
        .when(
            ~lower(option(entry, "detect_schema")).isin("true", "false"),
            "bad_detect_schema",
        )
        .when(
            ~lower(option(entry, "target_dataset_location")).isin("", *locations),
            "unknown_location",
        )
        .otherwise("ok")
    )


def _is_table_spec(spec: Column) -> Column:
    return substring_index(spec, ":", -1).contains(".")


def manifest_entry_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate every entry in ``copy_manifests``."""
    return validate_entries(read_table(spark, data_dir, "copy_manifests"))


ENTRY_VERDICTS_SQL = r"""
WITH entries AS (
    SELECT *, unnest(copies) AS entry, generate_subscripts(copies, 1) AS entry_no FROM copy_manifests
), forms AS (
    SELECT *,
           CASE WHEN regexp_full_match(entry.source_spec, '[\w.:-]+:\w+') THEN 'dataset'
                WHEN regexp_full_match(entry.source_spec, '[\w.:-]+:\w+\.\w+') THEN 'table' END AS source_form,
           CASE WHEN regexp_full_match(entry.target_spec, '[\w.:-]+:\w+') THEN 'dataset'
                WHEN regexp_full_match(entry.target_spec, '[\w.:-]+:\w+\.\w+') THEN 'table' END AS target_form
    FROM entries
), judged AS (
    SELECT manifest_id, job_project, runner, entry_no,
           CASE WHEN entry.source_spec IS NULL OR entry.target_spec IS NULL THEN 'missing_name'
                WHEN source_form IS NULL OR target_form IS NULL THEN 'bad_name'
                WHEN source_form <> target_form THEN 'mixed_forms'
                WHEN entry.source_spec = entry.target_spec THEN 'self_copy'
                WHEN coalesce(entry.write_disposition, write_disposition, 'truncate')
                     NOT IN ('truncate', 'append') THEN 'bad_disposition'
                WHEN lower(coalesce(entry.detect_schema, detect_schema, 'true'))
                     NOT IN ('true', 'false') THEN 'bad_detect_schema'
                WHEN lower(coalesce(entry.target_dataset_location, target_dataset_location, ''))
                     NOT IN ('', 'us', 'eu', 'asia-northeast1', 'australia-southeast1', 'europe-west2')
                     THEN 'unknown_location'
                ELSE 'ok' END AS verdict
    FROM forms
    UNION ALL
    SELECT manifest_id, job_project, runner, 0, 'no_copies' FROM copy_manifests WHERE coalesce(len(copies), 0) = 0
)
SELECT manifest_id, entry_no::INT AS entry_no, verdict,
       job_project IS NOT NULL AND runner IS NOT NULL
           AND bool_and(verdict = 'ok') OVER (PARTITION BY manifest_id) AS manifest_ok
FROM judged
"""
