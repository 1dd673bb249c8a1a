"""Resolve and validate the target table definition for each combination of copy options."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import SparkSession
from pyspark.sql.types import DataType, DateType, NullType, StructType, TimestampType

from tableferry.errors import Refused
from tableferry.functions.schemas import (
    check_compatible,
    normalize_type,
    contains_type,
    walk_fields,
    can_widen,
)
from tableferry.plans.manifest import CopyOptions
from tableferry.sources.definitions import Layout, TableDefinition
from tableferry.sources.warehouse import Dataset

_CALENDAR_REBASE_EFFECT = "move the days that October 1582 lacks in the old calendar"
_LOSSY_SETTINGS = (
    (
        "spark.sql.parquet.outputTimestampType",
        "TIMESTAMP_MILLIS",
        TimestampType,
        "drop microseconds",
    ),
    (
        "spark.sql.parquet.datetimeRebaseModeInWrite",
        "LEGACY",
        DateType,
        _CALENDAR_REBASE_EFFECT,
    ),
    (
        "spark.sql.parquet.datetimeRebaseModeInWrite",
        "LEGACY",
        TimestampType,
        _CALENDAR_REBASE_EFFECT,
    ),
    (
        "spark.sql.parquet.int96RebaseModeInWrite",
        "LEGACY",
        TimestampType,
        _CALENDAR_REBASE_EFFECT,
    ),
)


def resolve_target_definition(
    source_schema: StructType,
    target: str,
    current: TableDefinition | None,
    dataset: Dataset,
    options: CopyOptions,
) -> TableDefinition:
    """Return the definition the target will have after the copy, or raise ``Refused`` if the copy is invalid.

    ============= ======= ======================== ========================
    detect_schema target  truncate                 append
    ============= ======= ======================== ========================
    true          missing detected schema          detected schema
    true          exists  detected schema          existing schema
    false         missing rejected                 rejected
    false         exists  existing schema          existing schema
    ============= ======= ======================== ========================

    When the existing schema is kept, the source schema must be compatible with it.
    """
    if current is None:
        if not options.detect_schema:
            raise Refused(
                "missing_target",
                f"{target} must be declared first, as schema detection is off",
            )
        return TableDefinition(
            normalize_type(source_schema),
            format="parquet" if dataset.in_session_catalog else None,
        )
    if current.is_view:
        raise Refused("target_is_view", f"{target} is a view and cannot be loaded")
    if options.truncates and current.format == "hive" and current.layout.partition_by:
        raise Refused(
            "unsupported_target",
            f"Spark overwrites the Hive table {target} only partition by partition",
        )
    if options.detect_schema and options.truncates:
        return _with_schema(current, normalize_type(source_schema), target)
    check_compatible(source_schema, current.schema, target)
    return current


def is_layout_aligned(source: TableDefinition, target: TableDefinition) -> bool:
    """Return whether each source file maps to a single target partition and bucket.

    If so, no shuffle is needed: writing the rows directly produces about as many files as the source has.
    """
    source_layout = source.layout
    target_layout = target.layout

    def get_bucket_spec(table: TableDefinition) -> tuple:
        keys = [
            (name.lower(), table.schema[name].dataType)
            for name in table.layout.bucket_by
        ]
        return keys, table.layout.buckets

    partitions_aligned = set(map(str.lower, target_layout.partition_by)) <= set(
        map(str.lower, source_layout.partition_by)
    )
    buckets_aligned = not target_layout.bucket_by or get_bucket_spec(
        source
    ) == get_bucket_spec(target)
    return (
        source.is_file_table
        and partitions_aligned
        and buckets_aligned
        and not target_layout.cluster_by
    )


def check_session(spark: SparkSession, schema: StructType) -> None:
    """Raise ``Refused`` if the session config would alter this schema's dates or timestamps on write."""
    for setting, value, data_type, effect in _LOSSY_SETTINGS:
        if (
            contains_type(schema, data_type)
            and spark.conf.get(setting).upper() == value
        ):
            raise Refused("lossy_session", f"{setting}={value} would {effect}")


def _compatible_layout(current: TableDefinition, schema: StructType) -> Layout:
    """Return the current layout with its column names resolved against the new schema.

    Return an empty layout unless every layout column still exists with the same, a wider or a narrower type.
    """

    def resolve_field(name: str, struct: StructType) -> tuple[str, DataType] | None:
        fields = {
            path.replace("`", ""): (path, field.dataType)
            for path, field in walk_fields(normalize_type(struct))
        }
        name = name.replace("`", "")
        return fields.get(name) or {
            path.lower(): entry for path, entry in fields.items()
        }.get(name.lower())

    layout, paths = current.layout, {}
    for name in layout.columns:
        old = resolve_field(name, current.schema)
        new = resolve_field(name, schema)
        if (
            new is None
            or not (can_widen(old[1], new[1]) or can_widen(new[1], old[1]))
            or isinstance(new[1], NullType)
        ):
            return Layout()
        paths[name] = name if new[0] == old[0] else new[0]
    unquoted_columns = {
        attr: [paths[name].replace("`", "") for name in getattr(layout, attr)]
        for attr in ("partition_by", "bucket_by", "sort_by")
    }
    return replace(
        layout,
        cluster_by=[paths[name] for name in layout.cluster_by],
        **unquoted_columns,
    )


def _with_schema(
    current: TableDefinition, schema: StructType, target: str
) -> TableDefinition:
    """Replace the schema, preserving the user-defined layout as long as its columns remain compatible."""
    layout = _compatible_layout(current, schema)

    # Spark lists a file table's partition columns last.
    fields = [field for field in schema if field.name not in layout.partition_by]
    fields += [schema[name] for name in layout.partition_by]
    updated = replace(current, schema=StructType(fields), layout=layout)
    if updated != current and not current.is_complete:
        detail = f"{target} has settings that a new schema would lose; drop it or turn schema detection off"
        raise Refused("hidden_settings", detail)
    return updated
