"""Table-level scan, copy and export jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tableferry.functions.frames import prepend_literal_columns, union_by_name
from tableferry.functions.threads import map_parallel
from tableferry.jobs.sandbox import Sandbox
from tableferry.operators.copying import copy_table, export_table, transfer_export
from tableferry.operators.runs import run_manifest
from tableferry.sources.definitions import Layout


def table_scan_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read a table by its fully qualified name when another project uses the same dataset and table names."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("stats.example:open-data:development", "us", facts="indicator_values")
    sandbox.mount("open-data:development", "us", facts="indicator_replica")
    return sandbox.scan("stats.example:open-data:development.facts")


INDICATOR_VALUES_SQL = "SELECT * FROM indicator_values"


def table_copy_across_locations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the indicators from Europe to an existing dataset in Australia: export, transfer, load."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:europe", "eu", "indicator_values")
    sandbox.create_dataset("office:pacific", "australia-southeast1")
    target = "office:pacific.indicator_copy"
    copy_table(sandbox, "office:europe.indicator_values", target)
    return sandbox.scan(target).withColumn(
        "dataset_location", lit(sandbox.location_of(target))
    )


INDICATORS_IN_AUSTRALIA_SQL = (
    "SELECT *, 'australia-southeast1' AS dataset_location FROM indicator_values"
)


def same_location_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the footnotes to a new dataset in the same location, in a single pass without staging."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:europe", "eu", "series_footnotes")
    target = "office:editing.footnotes_copy"
    (outcome,) = copy_table(
        sandbox, "office:europe.series_footnotes", target, target_location="EU"
    ).outcomes
    return sandbox.scan(target).withColumn("was_staged", lit(outcome.copy.staged))


UNSTAGED_FOOTNOTES_SQL = "SELECT *, false AS was_staged FROM series_footnotes"


def scalar_types_copy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the station readings, which cover every scalar type and its boundary values, to another location.

    Dates and timestamps are returned as epoch days and microseconds, independent of the client's calendar and time zone.
    """
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:rivers", "us", "station_readings")
    sandbox.create_dataset("office:europe", "eu")
    copy_table(
        sandbox, "office:rivers.station_readings", "office:europe.station_readings"
    )
    local_seconds_expr = (
        "CAST(local_clock - TIMESTAMP_NTZ '1970-01-01 00:00:00' AS DECIMAL(20, 6))"
    )
    return sandbox.scan("office:europe.station_readings").selectExpr(
        "reading_id",
        "station_id",
        "pulse_count",
        "water_level",
        "volume_total",
        "is_checked",
        "operator_note",
        "raw_frame",
        "unix_date(calibrated_on) AS calibrated_day",
        f"CAST({local_seconds_expr} * 1000000 AS BIGINT) AS local_micros",
        "unix_micros(measured_at) AS measured_micros",
        "shift_start",
        "site_shape",
    )


READINGS_AS_NUMBERS_SQL = """
SELECT reading_id, station_id, pulse_count, water_level, volume_total, is_checked, operator_note, raw_frame,
       (calibrated_on - DATE '1970-01-01')::INT AS calibrated_day, epoch_us(local_clock) AS local_micros,
       epoch_us(measured_at) AS measured_micros, shift_start, site_shape
FROM station_readings
"""


def table_export_to_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the indicators to staging in Europe and transfer them to Australia to be loaded later."""
    sandbox = Sandbox(spark, data_dir)
    source_location = "eu"
    target_location = "australia-southeast1"
    sandbox.mount("office:europe", source_location, "indicator_values")
    export = export_table(sandbox, "office:europe.indicator_values", project="office")
    transferred_export = transfer_export(
        sandbox, export.folder, target_location, project="office"
    )
    return prepend_literal_columns(
        export.read(spark), staging_side="export", staging_location=source_location
    ).union(
        prepend_literal_columns(
            transferred_export.read(spark),
            staging_side="import",
            staging_location=target_location,
        )
    )


STAGED_ON_BOTH_SIDES_SQL = """
SELECT 'export' AS staging_side, 'eu' AS staging_location, * FROM indicator_values
UNION ALL SELECT 'import', 'australia-southeast1', * FROM indicator_values
"""


def concurrent_runs_shared_staging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run concurrent copies for two teams in one project, with the same source and target locations."""
    sandbox = Sandbox(spark, data_dir)
    teams = {"north": "indicator_values", "south": "indicator_replica"}
    for team, table in teams.items():
        sandbox.mount(f"office:{team}", "us", facts=table)
        sandbox.create_dataset(f"office:{team}_eu", "eu")
    map_parallel(
        spark,
        lambda team: copy_table(
            sandbox, f"office:{team}.facts", f"office:{team}_eu.facts"
        ),
        teams,
    )
    return union_by_name(
        prepend_literal_columns(
            sandbox.scan(f"office:{team}_eu.facts"), source_dataset=team
        )
        for team in teams
    )


FACTS_OF_BOTH_TEAMS_SQL = """
SELECT 'north' AS source_dataset, * FROM indicator_values UNION ALL SELECT 'south', * FROM indicator_replica
"""


def clustered_target_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load a table bucketed by territory, a skewed key, then append the latest delivery."""
    sandbox = Sandbox(spark, data_dir)
    sandbox.mount("office:landing", "us", "indicator_values", "indicator_delivery")
    sandbox.create_dataset("office:serving", "us")
    target = "office:serving.by_territory"
    schema = sandbox.scan("office:landing.indicator_values").schema
    sandbox.declare_table(
        target, schema, Layout(bucket_by=("territory_code",), buckets=8)
    )
    copies = [
        {
            "source": "office:landing.indicator_values",
            "target": target,
            "writeDisposition": "truncate",
        },
        {
            "source": "office:landing.indicator_delivery",
            "target": target,
            "writeDisposition": "append",
        },
    ]
    run_manifest(
        sandbox, {"project": "office", "detectSchema": False, "copies": copies}
    )
    return sandbox.scan(target).withColumn(
        "clustered_by", lit(",".join(sandbox.describe(target).layout.bucket_by))
    )


CLUSTERED_INDICATORS_SQL = """
SELECT *, 'territory_code' AS clustered_by FROM (FROM indicator_values UNION ALL FROM indicator_delivery)
"""
