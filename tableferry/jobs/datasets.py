"""Dataset-level copy and migration jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tableferry.audit.contents import (
    TABLE_STATS_SQL,
    compute_table_stats,
    dataset_census,
    dataset_rows,
)
from tableferry.audit.datasets import audit_dataset
from tableferry.errors import FerryError
from tableferry.functions.frames import (
    prepend_literal_columns,
    create_report_df,
    union_by_name,
)
from tableferry.functions.schemas import mark_required, get_required_paths
from tableferry.functions.threads import map_parallel
from tableferry.jobs import columns
from tableferry.jobs.sandbox import Sandbox, capture_refusal, get_copy_status
from tableferry.operators.copying import copy_dataset, copy_table, fan_out
from tableferry.operators.layout import ROUND_TRIP_OPTIONS
from tableferry.operators.runs import run_manifest
from tableferry.plans.manifest import CopyOptions
from tableferry.plans.resolve import TableCopy
from tableferry.sources import names
from tableferry.sources.definitions import Layout, TableDefinition

PUBLISHED_TABLES = (
    "indicator_values",
    "series_footnotes",
    "series_definitions",
    "territories",
)

# Datasets in the legacy project, as name -> (location, tables).
_LEGACY_DATASETS = {
    "trade": (
        "us",
        ("region", "nation", "customer", "supplier", "part", "orders", "lineitem"),
    ),
    "activity": ("asia-northeast1", ("events", "conversations")),
    "content": ("eu", ("documents", "embeddings", "pages", "benchmark", "labels")),
}
LEGACY_TABLES = [table for _, tables in _LEGACY_DATASETS.values() for table in tables]
_MIRROR_LOCATIONS = ("EU", "asia-northeast1", "australia-southeast1", "europe-west2")


def dataset_fan_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replicate a dataset to new datasets in the four other locations, exporting each table only once."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:published", "us", *PUBLISHED_TABLES)
    mirrors = {
        f"office:in_{names.slugify(location)}": CopyOptions(target_location=location)
        for location in _MIRROR_LOCATIONS
    }
    fan_out(sandbox, "office:published", mirrors)
    stats_df = union_by_name(
        map_parallel(spark, lambda mirror: dataset_census(sandbox, mirror), mirrors)
    )
    return stats_df.select("dataset_location", "table_name", "row_count", "null_cells")


MIRROR_STATS_SQL = " UNION ALL ".join(
    f"SELECT lower(unnest({list(_MIRROR_LOCATIONS)})) AS dataset_location, '{table}' AS table_name, "
    f"row_count, null_cells FROM {TABLE_STATS_SQL.format(table)}"
    for table in PUBLISHED_TABLES
)


def dataset_append_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge same-named datasets from two projects into one, appending tables that share a name."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount(
        "north:development", "us", facts="indicator_values", notes="series_footnotes"
    )
    south_tables = {
        "facts": "indicator_archive",
        "notes": "series_footnotes",
        "places": "territories",
    }
    sandbox.mount("south:development", "europe-west2", **south_tables)
    sandbox.create_dataset("office:development", "eu")
    copies = [
        {"source": f"{project}:development", "target": "office:development"}
        for project in ("north", "south")
    ]
    run_manifest(
        sandbox, {"project": "office", "writeDisposition": "append", "copies": copies}
    )
    merged_df = dataset_rows(sandbox, "office:development")
    return merged_df.select(
        "table_name",
        *columns.INDICATOR_COLUMNS,
        *columns.FOOTNOTE_COLUMNS,
        *columns.TERRITORY_COLUMNS,
    )


MERGED_DATASET_SQL = """
SELECT 'facts' AS table_name, * FROM indicator_values
UNION ALL BY NAME SELECT 'facts' AS table_name, * FROM indicator_archive
UNION ALL BY NAME SELECT 'notes' AS table_name, * FROM (FROM series_footnotes UNION ALL FROM series_footnotes)
UNION ALL BY NAME SELECT 'places' AS table_name, * FROM territories
"""


def project_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate all datasets in a project to one location. Only cross-location copies are staged."""
    sandbox = Sandbox(spark, data_dir)
    for dataset, (location, tables) in _LEGACY_DATASETS.items():
        sandbox.mount(f"legacy:{dataset}", location, *tables)
    copies = [
        {"source": f"legacy:{dataset}", "target": f"office:{dataset}"}
        for dataset in _LEGACY_DATASETS
    ]
    manifest_path = sandbox.save_yaml(
        "migration",
        {"project": "office", "targetDatasetLocation": "EU", "copies": copies},
    )

    def compute_target_stats(copy: TableCopy) -> DataFrame:
        return prepend_literal_columns(
            compute_table_stats(sandbox.scan(copy.target)).drop("column_count"),
            dataset_name=names.dataset_of(copy.target).removeprefix("office:"),
            table_name=names.bare_name(copy.target),
            source_location=copy.source_location,
            target_location=copy.target_location,
            was_staged=copy.staged,
        )

    return union_by_name(
        map_parallel(
            spark,
            compute_target_stats,
            run_manifest(sandbox, manifest_path).with_status("copied"),
        )
    )


MIGRATION_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{dataset}' AS dataset_name, '{table}' AS table_name, '{location}' AS source_location, "
    f"'eu' AS target_location, {location != 'eu'} AS was_staged, row_count, null_cells FROM {TABLE_STATS_SQL.format(table)}"
    for dataset, (location, tables) in _LEGACY_DATASETS.items()
    for table in tables
)


def dataset_clone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clone a dataset within its location, e.g. for testing. Tables are copied in parallel, in one pass each."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("legacy:everything", "us", *LEGACY_TABLES)
    copy_dataset(
        sandbox, "legacy:everything", "legacy:everything_clone", target_location="us"
    )
    return dataset_census(sandbox, "legacy:everything_clone")


CLONE_STATS_SQL = " UNION ALL ".join(
    f"SELECT '{table}' AS table_name, 'us' AS dataset_location, * FROM {TABLE_STATS_SQL.format(table)}"
    for table in LEGACY_TABLES
)


def target_dataset_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the delivery table to five existing or missing datasets, with and without a target location.

    Setting a location requests a new dataset, so the copy is refused if the dataset exists, even in that location.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:landing", "us", "indicator_delivery")
    location_cases = {
        "unset_existing": (None, "europe-west2"),
        "unset_missing": (None, None),
        "set_missing": ("EU", None),
        "set_existing_same": ("EU", "eu"),
        "set_existing_other": ("US", "eu"),
    }

    def run_case(case: str) -> tuple:
        requested_location, existing_location = location_cases[case]
        dataset = f"office:{case}"
        target = f"office:{case}.delivery"
        if existing_location:
            sandbox.create_dataset(dataset, existing_location)
        refusal = capture_refusal(
            copy_table,
            sandbox,
            "office:landing.indicator_delivery",
            target,
            target_location=requested_location,
        )
        dataset_info = sandbox.find_dataset(dataset)
        row_count = sandbox.scan(target).count() if sandbox.has_table(target) else None
        return (
            case,
            get_copy_status(refusal),
            dataset_info and dataset_info.location,
            row_count,
        )

    rows = map_parallel(spark, run_case, location_cases)
    return create_report_df(
        spark,
        rows,
        "case_name string, status string, dataset_location string, row_count bigint",
    )


DELIVERY_BY_DATASET_SQL = """
SELECT *, CASE status WHEN 'copied' THEN (SELECT count(*) FROM indicator_delivery) END AS row_count
FROM (VALUES ('unset_existing', 'copied', 'europe-west2'), ('unset_missing', 'refused', NULL),
             ('set_missing', 'copied', 'eu'), ('set_existing_same', 'refused', 'eu'),
             ('set_existing_other', 'refused', 'eu')) cases (case_name, status, dataset_location)
"""


def dataset_replica_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy two more tables to a partially migrated dataset, then audit it against its source."""
    sandbox = Sandbox(spark, data_dir)
    initial_tables = {
        "facts": "indicator_values",
        "history": "indicator_archive",
        "notes": "series_footnotes",
    }
    tables_to_copy = {"surveys": "survey_returns", "readings": "station_readings"}
    sandbox.mount("office:main", "us", **initial_tables, **tables_to_copy)
    sandbox.mount(
        "office:migrated",
        "eu",
        facts="indicator_replica",
        history="indicator_delivery",
        places="territories",
    )
    copies = [
        {"source": f"office:main.{table}", "target": f"office:migrated.{table}"}
        for table in tables_to_copy
    ]
    run_manifest(sandbox, {"project": "office", "copies": copies})
    return audit_dataset(sandbox, "office:main", "office:migrated")


MIGRATION_AUDIT_SQL = """
SELECT 'facts' AS table_name,
       (SELECT count(*) FROM indicator_values) AS source_rows,
       (SELECT count(*) FROM indicator_replica) AS target_rows,
       (SELECT count(*) FROM (FROM indicator_values EXCEPT ALL FROM indicator_replica)) AS missing_rows,
       (SELECT count(*) FROM (FROM indicator_replica EXCEPT ALL FROM indicator_values)) AS extra_rows,
       if(EXISTS (FROM indicator_values EXCEPT ALL FROM indicator_replica)
          OR EXISTS (FROM indicator_replica EXCEPT ALL FROM indicator_values), 'rows_differ', 'equal') AS verdict
UNION ALL SELECT 'history', (SELECT count(*) FROM indicator_archive), count(*), NULL, NULL, 'schema_differs'
          FROM indicator_delivery
UNION ALL SELECT 'surveys', count(*), count(*), 0, 0, 'equal' FROM survey_returns
UNION ALL SELECT 'readings', count(*), count(*), 0, 0, 'equal' FROM station_readings
UNION ALL SELECT 'notes', count(*), NULL, NULL, NULL, 'source_only' FROM series_footnotes
UNION ALL SELECT 'places', NULL, count(*), NULL, NULL, 'target_only' FROM territories
"""


def migration_across_processes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate a dataset, append a delivery, retry the migration and audit it, simulating a restart before each step."""
    sandbox = Sandbox(spark, data_dir)
    source = "office:main"
    target = "office:europe"
    delivery_table = "office:incoming.indicator_delivery"
    sandbox.mount(source, "us", facts="indicator_values", surveys="survey_returns")
    sandbox.mount("office:incoming", "us", "indicator_delivery")

    migration_warehouse = sandbox.restarted()
    copy_dataset(migration_warehouse, source, target, target_location="EU")
    inbox_schema = mark_required(
        migration_warehouse.describe(delivery_table).schema, ["obs_id"]
    )
    migration_warehouse.declare_table(
        f"{target}.inbox", inbox_schema, Layout(partition_by=("release_date",))
    )

    append_options = CopyOptions("append", detect_schema=False)
    fan_out(
        sandbox.restarted(),
        delivery_table,
        {f"{target}.facts": append_options, f"{target}.inbox": append_options},
    )

    if not capture_refusal(
        copy_dataset, sandbox.restarted(), source, target, target_location="EU"
    ):
        raise FerryError(f"{target} was created a second time")

    audit_warehouse = sandbox.restarted()
    location = audit_warehouse.location_of(target)
    rows = []
    for audit in audit_dataset(audit_warehouse, source, target).collect():
        table = audit_warehouse.describe(f"{target}.{audit.table_name}")
        declared_columns = (
            ", ".join(paths) or None
            for paths in (table.layout.partition_by, get_required_paths(table.schema))
        )
        rows.append(
            (
                audit.table_name,
                location,
                *declared_columns,
                audit.target_rows,
                audit.missing_rows,
                audit.extra_rows,
            )
        )
    ddl = "table_name string, dataset_location string, partitioned_by string, required_column string"
    return create_report_df(
        spark, rows, f"{ddl}, row_count bigint, missing_rows bigint, extra_rows bigint"
    )


AUDIT_AFTER_DELIVERY_SQL = """
WITH delivery AS (SELECT count(*) AS added FROM indicator_delivery)
SELECT 'facts' AS table_name, 'eu' AS dataset_location, NULL::VARCHAR AS partitioned_by,
       NULL::VARCHAR AS required_column, added + (SELECT count(*) FROM indicator_values) AS row_count,
       0::BIGINT AS missing_rows, added AS extra_rows
FROM delivery
UNION ALL SELECT 'surveys', 'eu', NULL, NULL, count(*), 0, 0 FROM survey_returns
UNION ALL SELECT 'inbox', 'eu', 'release_date', 'obs_id', added, NULL, NULL FROM delivery
"""


def mixed_format_exchange(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy a dataset into CSV, JSON and ORC tables, then from those to a new dataset, preserving all values."""
    sandbox = Sandbox(spark, data_dir)
    formats = {"facts": "csv", "surveys": "json", "notes": "orc"}
    sandbox.mount(
        "office:main",
        "us",
        facts="indicator_values",
        surveys="survey_returns",
        notes="series_footnotes",
    )
    sandbox.create_dataset("office:exchange", "eu")
    for name, file_format in formats.items():
        schema = sandbox.describe(f"office:main.{name}").schema
        options = ROUND_TRIP_OPTIONS.get(file_format, {})
        sandbox.create_table(
            f"office:exchange.{name}",
            TableDefinition(schema, format=file_format, options=options),
        )
    copy_dataset(sandbox, "office:main", "office:exchange", detect_schema=False)
    copy_dataset(
        sandbox, "office:exchange", "office:london", target_location="europe-west2"
    )

    def read_target_table(name: str) -> DataFrame:
        via_format = sandbox.describe(f"office:exchange.{name}").format
        return prepend_literal_columns(
            sandbox.scan(f"office:london.{name}"),
            table_name=name,
            via_format=via_format,
        )

    row_columns = (
        columns.INDICATOR_COLUMNS + columns.FOOTNOTE_COLUMNS + columns.SURVEY_COLUMNS
    )
    return union_by_name(
        map(read_target_table, sandbox.list_tables("office:london"))
    ).select("table_name", "via_format", *row_columns)


ROWS_BY_FORMAT_SQL = """
SELECT 'facts' AS table_name, 'csv' AS via_format, * FROM indicator_values
UNION ALL BY NAME SELECT 'notes' AS table_name, 'orc' AS via_format, * FROM series_footnotes
UNION ALL BY NAME SELECT 'surveys' AS table_name, 'json' AS via_format, * FROM survey_returns
"""
