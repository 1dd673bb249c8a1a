"""Jobs that run multi-entry manifests."""

from __future__ import annotations

import io
import logging

from pyspark.sql import DataFrame, SparkSession

from tableferry import cli
from tableferry.audit.contents import dataset_rows
from tableferry.errors import FerryError
from tableferry.functions.frames import (
    prepend_literal_columns,
    create_report_df,
    union_by_name,
)
from tableferry.functions.threads import map_parallel
from tableferry.jobs import columns
from tableferry.jobs.datasets import PUBLISHED_TABLES
from tableferry.jobs.sandbox import Sandbox, capture_refusal, get_copy_status
from tableferry.operators.runs import run_manifest

log = logging.getLogger(__name__)

_IMPORT_MANIFEST = {
    "project": "home",
    "runner": "local",
    "copies": [
        {
            "source": "open-stats:development",
            "target": "home:development",
            "numWorkers": 4,
            "composite": True,
        },
        {
            "source": "open-stats:development.series_footnotes",
            "target": "home:development_us.series_footnotes",
            "writeDisposition": "append",
            "targetDatasetLocation": "US",
        },
        {
            "source": "open-stats:development.series_footnotes",
            "target": "home:development_eu.series_footnotes",
            "writeDisposition": "append",
            "targetDatasetLocation": "EU",
        },
    ],
}


def manifest_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Use the CLI to import a public dataset and also copy its footnotes to two new datasets."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("open-stats:development", "us", *PUBLISHED_TABLES)
    sandbox.create_dataset("home:development", "australia-southeast1")
    manifest_path = sandbox.save_yaml("import", _IMPORT_MANIFEST)
    settings_path = sandbox.save_yaml("warehouse", sandbox.settings)
    report = io.StringIO()
    if (
        cli.main(
            ["run", manifest_path, "--warehouse", settings_path],
            spark=spark,
            out=report,
        )
        != cli.EXIT_OK
    ):
        raise FerryError(report.getvalue())
    log.info("%s", report.getvalue())

    targets = {
        name: f"home:{name}"
        for name in ("development", "development_us", "development_eu")
    }
    imported_df = union_by_name(
        prepend_literal_columns(
            dataset_rows(sandbox, dataset),
            target_dataset=name,
            dataset_location=sandbox.location_of(dataset),
        )
        for name, dataset in targets.items()
    )
    row_columns = (
        columns.INDICATOR_COLUMNS
        + columns.FOOTNOTE_COLUMNS
        + columns.SERIES_COLUMNS
        + columns.TERRITORY_COLUMNS
    )
    return imported_df.select(
        "target_dataset", "table_name", "dataset_location", *row_columns
    )


IMPORTED_ROWS_SQL = """
SELECT 'development' AS target_dataset, table_name, 'australia-southeast1' AS dataset_location,
       * EXCLUDE (table_name)
FROM (SELECT 'indicator_values' AS table_name, * FROM indicator_values
      UNION ALL BY NAME SELECT 'series_footnotes' AS table_name, * FROM series_footnotes
      UNION ALL BY NAME SELECT 'series_definitions' AS table_name, * FROM series_definitions
      UNION ALL BY NAME SELECT 'territories' AS table_name, * FROM territories)
UNION ALL BY NAME
SELECT unnest(['development_us', 'development_eu']) AS target_dataset, 'series_footnotes' AS table_name,
       unnest(['us', 'eu']) AS dataset_location, *
FROM series_footnotes
"""


def scheduled_manifest_reruns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate four nightly runs of a manifest and count the rows in both targets after each.

    The first run creates the dataset. The second still sets a target location and is refused. The last
    two omit the location, and each appends the delivery again because it has its own run ID.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:landing", "us", "indicator_values", "indicator_delivery")
    tables = {
        "latest": ("indicator_values", "truncate"),
        "history": ("indicator_delivery", "append"),
    }
    copies = [
        {
            "source": f"office:landing.{source}",
            "target": f"office:nightly.{table}",
            "writeDisposition": disposition,
        }
        for table, (source, disposition) in tables.items()
    ]
    rows = []
    for run_no, location in enumerate(("EU", "EU", None, None), start=1):
        manifest = {
            "project": "office",
            "targetDatasetLocation": location,
            "copies": copies,
        }
        status = get_copy_status(
            capture_refusal(run_manifest, sandbox, manifest, run_id=f"night-{run_no}")
        )
        counts = map_parallel(
            spark, lambda table: sandbox.scan(f"office:nightly.{table}").count(), tables
        )
        rows += [(run_no, table, status, count) for table, count in zip(tables, counts)]
    return create_report_df(
        spark, rows, "run_no int, table_name string, status string, row_count bigint"
    )


NIGHTLY_COUNTS_SQL = """
WITH nights (run_no, status, appends) AS (
    VALUES (1, 'copied', 1), (2, 'refused', 1), (3, 'copied', 2), (4, 'copied', 3))
SELECT run_no, 'latest' AS table_name, status, (SELECT count(*) FROM indicator_values) AS row_count FROM nights
UNION ALL SELECT run_no, 'history', status, appends * (SELECT count(*) FROM indicator_delivery) FROM nights
"""


def relay_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the events table to Europe, Australia and back to the US, each entry reading the previous one's target."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:hop_0", "us", "events")
    route = dict(enumerate(("eu", "australia-southeast1", "us"), start=1))
    copies = [
        {
            "source": f"office:hop_{hop - 1}.events",
            "target": f"office:hop_{hop}.events",
            "targetDatasetLocation": location,
        }
        for hop, location in route.items()
    ]
    run_manifest(sandbox, {"project": "office", "copies": copies})
    return union_by_name(
        prepend_literal_columns(
            sandbox.scan(copy["target"]),
            hop_no=hop,
            dataset_location=sandbox.location_of(copy["target"]),
        )
        for hop, copy in zip(route, copies)
    )


EVENTS_AT_EACH_HOP_SQL = """
SELECT unnest([1, 2, 3]) AS hop_no, unnest(['eu', 'australia-southeast1', 'us']) AS dataset_location, * FROM events
"""


def manifest_default_project(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the same entries for two projects. Unqualified names default to the manifest's project."""
    sandbox = Sandbox(spark, data_dir)
    table_by_project = {"north": "indicator_values", "south": "indicator_delivery"}
    copies = [
        {"source": "sales", "target": "mirror"},
        {
            "source": "sales.facts",
            "target": "north:pool.facts",
            "writeDisposition": "append",
        },
    ]
    sandbox.create_dataset("north:pool", "eu")
    for project, table in table_by_project.items():
        sandbox.mount(f"{project}:sales", "us", facts=table)
        sandbox.create_dataset(f"{project}:mirror", "eu")
    for project in table_by_project:
        run_manifest(
            sandbox, sandbox.save_yaml(project, {"project": project, "copies": copies})
        )
    targets = ("north:mirror.facts", "south:mirror.facts", "north:pool.facts")
    return union_by_name(
        prepend_literal_columns(sandbox.scan(target), target_table=target)
        for target in targets
    )


MIRRORED_AND_POOLED_ROWS_SQL = """
SELECT unnest(['north:mirror.facts', 'north:pool.facts']) AS target_table, * FROM indicator_values
UNION ALL SELECT unnest(['south:mirror.facts', 'north:pool.facts']), * FROM indicator_delivery
"""
