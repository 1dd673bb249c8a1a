"""Predict the outcome of each planned copy from the source and target schemas in the table metadata."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_except,
    array_intersect,
    array_size,
    array_union,
    arrays_zip,
    coalesce,
    col,
    concat,
    get,
    lit,
    lower,
    regexp_replace,
    sort_array,
    struct,
    transform,
    when,
)

from tableferry.dryrun.entries import (
    TABLE_COPIES_SQL,
    compute_dataset_salt_counts,
    explode_manifest_entries,
    resolve_table_copies,
    exclude_views,
)
from tableferry.plans.manifest import TRUNCATE
from tableferry.sources.folders import read_table

# Unique key for the copies of deduplicated entries. Deduplicating after the joins instead would prevent
# Spark from splitting skewed partitions.
_TABLE_PAIR_KEYS = ["source_table", "target_table", "named_directly"]


def preflight_schemas(manifests: DataFrame, tables: DataFrame) -> DataFrame:
    """Return the predicted ``outcome`` of each planned table copy.

    A target missing from ``tables`` gives ``create`` with schema detection and ``missing_target`` without.
    An existing target gives ``replace`` with detection and truncate. Otherwise the schemas are compared:
    ``problem_fields`` counts the mismatched field paths, giving ``compatible`` or ``incompatible``.
    Duplicate entries are compared once, and field lists are joined in only for existing targets.
    """
    detect_schema = col("detect_schema").eqNullSafe(True)
    entries = explode_manifest_entries(manifests)
    sources = exclude_views(tables)
    salt_counts = compute_dataset_salt_counts(sources)
    copies = resolve_table_copies(entries, sources, salt_counts).select(
        "manifest_id",
        "entry_no",
        *_TABLE_PAIR_KEYS,
        detect_schema.alias("detects"),
        (detect_schema & (col("write_disposition") == TRUNCATE)).alias("replaces"),
    )
    table_pairs = (
        resolve_table_copies(
            entries.select("source_spec", "target_spec").distinct(),
            sources,
            salt_counts,
        )
        .select(_TABLE_PAIR_KEYS)
        .join(_select_schema_fields(tables, "target_table", "target"), "target_table")
        .join(_select_schema_fields(tables, "source_table", "source"), "source_table")
    )
    mismatch_count = col("problems")
    outcome = (
        when(mismatch_count.isNull() & col("detects"), "create")
        .when(mismatch_count.isNull(), "missing_target")
        .when(col("replaces"), "replace")
        .when(mismatch_count > 0, "incompatible")
        .otherwise("compatible")
    )
    return copies.join(
        _count_schema_mismatches(table_pairs), _TABLE_PAIR_KEYS, "left"
    ).select(
        "manifest_id",
        "entry_no",
        "source_table",
        outcome.alias("outcome"),
        when(~col("replaces"), mismatch_count).alias("problem_fields"),
    )


def _select_schema_fields(tables: DataFrame, key: str, side: str) -> DataFrame:
    """Select each table's fields, dropping the descriptions, which make up most of the metadata's size."""
    attribute_cols = (
        col(f"schema_fields.field_{attribute}").alias(attribute)
        for attribute in ("path", "type", "mode")
    )
    return tables.select(
        col("table_spec").alias(key), arrays_zip(*attribute_cols).alias(side)
    )


def _count_schema_mismatches(table_pairs: DataFrame) -> DataFrame:
    """Count mismatched field paths, using set operations and sorts to avoid comparing all pairs of fields."""
    source, target = col("source"), col("target")
    source_only_count = array_size(array_except(source["path"], target["path"]))
    mismatch_count = (
        source_only_count
        + _count_missing_required(source, target)
        + _count_changed_fields(source, target, col("kinds"))
    )
    return (
        table_pairs.withColumns(
            {
                "source": _normalize_field_paths(source),
                "target": _normalize_field_paths(target),
            }
        )
        .withColumn(
            "kinds", sort_array(transform(concat(source, target), _get_field_signature))
        )
        .select(*_TABLE_PAIR_KEYS, mismatch_count.alias("problems"))
    )


def _count_missing_required(source: Column, target: Column) -> Column:
    """Count REQUIRED paths missing from the source, ignoring those whose parent struct is also missing."""
    missing_paths = array_except(
        _filter_field_paths(target, "mode", "REQUIRED"), source["path"]
    )
    nested_paths = F.filter(missing_paths, lambda path: path.contains("."))
    parent_paths = transform(
        nested_paths, lambda path: regexp_replace(path, r"\.[^.]*\z", "")
    )
    return (
        array_size(missing_paths)
        - array_size(nested_paths)
        + _count_matching_paths(parent_paths, source["path"])
    )


def _count_matching_paths(paths: Column, known_paths: Column) -> Column:
    """Count the elements of ``paths`` that occur in ``known_paths``, including duplicates.

    Each matching path gets a zero-count marker that sorts just before its occurrences.
    """

    def make_path_count(path: Column, count: Column) -> Column:
        return struct(path.alias("path"), count.alias("count"))

    def accumulate(acc: Column, item: Column) -> Column:
        is_known = (item["count"] == 0) | (item["path"] == acc["path"])
        return when(
            is_known, make_path_count(item["path"], acc["count"] + item["count"])
        ).otherwise(acc)

    markers = transform(
        array_intersect(paths, known_paths), lambda path: make_path_count(path, lit(0))
    )
    merged = sort_array(
        concat(markers, transform(paths, lambda path: make_path_count(path, lit(1))))
    )
    return aggregate(
        merged, make_path_count(lit(None).cast("string"), lit(0)), accumulate
    )["count"]


def _count_changed_fields(source: Column, target: Column, signatures: Column) -> Column:
    """Count shared paths with an incompatible type or mode by comparing adjacent sorted ``signatures``."""

    def differs_from_next(signature: Column, index: Column) -> Column:
        next_signature = get(signatures, index + 1)
        return (signature["path"] == next_signature["path"]) & (
            signature != next_signature
        )

    shared_paths = array_intersect(source["path"], target["path"])
    changed_paths = array_intersect(
        F.filter(signatures, differs_from_next)["path"], shared_paths
    )
    narrowed_paths = array_intersect(
        _filter_field_paths(source, "type", "NUMERIC"),
        _filter_field_paths(target, "type", "INTEGER"),
    )
    return array_size(array_union(changed_paths, narrowed_paths))


def _normalize_field_paths(fields: Column) -> Column:
    named_fields = F.filter(
        coalesce(fields, array()), lambda field: field["path"].isNotNull()
    )
    return transform(
        named_fields, lambda field: field.withField("path", lower(field["path"]))
    )


def _filter_field_paths(fields: Column, attribute: str, value: str) -> Column:
    return F.filter(fields, lambda field: field[attribute] == value)["path"]


def _get_field_signature(field: Column) -> Column:
    """Return a field's comparison key: path, type and REPEATED flag. INTEGER is widened to NUMERIC."""
    widened_type = when(field["type"] == "INTEGER", "NUMERIC").otherwise(field["type"])
    return struct(
        field["path"].alias("path"), widened_type, field["mode"].eqNullSafe("REPEATED")
    )


def schema_preflight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the copies in ``copy_manifests`` against the schemas in ``warehouse_tables``."""
    manifests = read_table(spark, data_dir, "copy_manifests")
    return preflight_schemas(manifests, read_table(spark, data_dir, "warehouse_tables"))


SCHEMA_OUTCOMES_SQL = f"""
WITH copies AS (
    SELECT c.*, t.table_spec IS NOT NULL AS listed, coalesce(detect_schema, false) AS detects
    FROM ({TABLE_COPIES_SQL}) c LEFT JOIN warehouse_tables t ON t.table_spec = c.target_table
    WHERE c.table_type <> 'VIEW'
), pairs AS (
    SELECT DISTINCT source_table, target_table FROM copies WHERE listed
), fields AS (
    SELECT table_spec, lower(f.field_path) AS path, f.field_type, coalesce(f.field_mode, '') AS field_mode
    FROM (SELECT table_spec, unnest(schema_fields) AS f FROM warehouse_tables) WHERE f.field_path IS NOT NULL
), sent AS (
    SELECT * FROM pairs JOIN fields ON table_spec = source_table
), held AS (
    SELECT * FROM pairs JOIN fields ON table_spec = target_table
), faults AS (
    SELECT source_table, target_table, path FROM sent ANTI JOIN held USING (source_table, target_table, path)
    UNION
    SELECT source_table, target_table, path FROM held h ANTI JOIN sent USING (source_table, target_table, path)
    WHERE field_mode = 'REQUIRED' AND (path NOT LIKE '%.%' OR EXISTS (
        FROM sent s WHERE s.source_table = h.source_table
                      AND s.path = left(h.path, -position('.' IN reverse(h.path)))))
    UNION
    SELECT source_table, target_table, path FROM sent s JOIN held h USING (source_table, target_table, path)
    WHERE (s.field_mode = 'REPEATED') <> (h.field_mode = 'REPEATED')
       OR s.field_type IS DISTINCT FROM h.field_type
          AND NOT coalesce(s.field_type = 'INTEGER' AND h.field_type = 'NUMERIC', false)
), counted AS (
    SELECT source_table, target_table, count(*)::INT AS problems FROM faults GROUP BY ALL
)
SELECT manifest_id, entry_no, source_table,
       CASE WHEN NOT listed THEN if(detects, 'create', 'missing_target')
            WHEN detects AND write_disposition = 'truncate' THEN 'replace'
            ELSE if(problems IS NULL, 'compatible', 'incompatible') END AS outcome,
       CASE WHEN outcome LIKE '%compatible' THEN coalesce(problems, 0) END AS problem_fields
FROM copies LEFT JOIN counted USING (source_table, target_table)
"""
