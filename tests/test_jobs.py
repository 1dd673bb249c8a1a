from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tableferry import copy_dataset
from tableferry.jobs import datasets, manifests, schemas, tables
from tableferry.jobs.__main__ import main
from tableferry.jobs.sandbox import Sandbox
from tests.compare import assert_matches_sql
from tests.helpers import data_dir_for_scale

JOBS = {
    tables.table_scan_by_name: tables.INDICATOR_VALUES_SQL,
    tables.table_copy_across_locations: tables.INDICATORS_IN_AUSTRALIA_SQL,
    tables.same_location_copy: tables.UNSTAGED_FOOTNOTES_SQL,
    tables.scalar_types_copy: tables.READINGS_AS_NUMBERS_SQL,
    tables.table_export_to_staging: tables.STAGED_ON_BOTH_SIDES_SQL,
    tables.concurrent_runs_shared_staging: tables.FACTS_OF_BOTH_TEAMS_SQL,
    tables.clustered_target_load: tables.CLUSTERED_INDICATORS_SQL,
    schemas.detected_schema_report: schemas.DETECTED_COLUMNS_SQL,
    schemas.nested_copy_detected_schema: schemas.SURVEYS_IN_LONDON_SQL,
    schemas.nested_copy_into_declared_table: schemas.SURVEY_RETURNS_SQL,
    schemas.declared_table_load: schemas.WIDENED_ARCHIVE_SQL,
    schemas.nested_load_evolved_schema: schemas.REVISED_SURVEYS_SQL,
    schemas.incompatible_target_refusal: schemas.PROPOSAL_OUTCOMES_SQL,
    datasets.dataset_fan_out: datasets.MIRROR_STATS_SQL,
    datasets.dataset_append_merge: datasets.MERGED_DATASET_SQL,
    datasets.project_migration: datasets.MIGRATION_STATS_SQL,
    datasets.dataset_clone: datasets.CLONE_STATS_SQL,
    datasets.target_dataset_outcomes: datasets.DELIVERY_BY_DATASET_SQL,
    datasets.dataset_replica_audit: datasets.MIGRATION_AUDIT_SQL,
    datasets.migration_across_processes: datasets.AUDIT_AFTER_DELIVERY_SQL,
    datasets.mixed_format_exchange: datasets.ROWS_BY_FORMAT_SQL,
    manifests.manifest_default_project: manifests.MIRRORED_AND_POOLED_ROWS_SQL,
    manifests.manifest_run: manifests.IMPORTED_ROWS_SQL,
    manifests.scheduled_manifest_reruns: manifests.NIGHTLY_COUNTS_SQL,
    manifests.relay_round_trip: manifests.EVENTS_AT_EACH_HOP_SQL,
}


@pytest.mark.parametrize("job", JOBS, ids=lambda job: job.__name__)
def test_jobs_match_reference_sql(spark, data_dir, job):
    assert_matches_sql(job(spark, data_dir), JOBS[job], data_dir)


def test_job_result_reads_from_targets_not_sources(spark, data_dir):
    files = manifests.manifest_run(spark, data_dir).inputFiles()
    assert files and all("/sandboxes/" in file for file in files)


def test_sandboxes_are_isolated(spark, data_dir):
    Sandbox(spark, data_dir).mount("office:main", "us", "territories")
    assert Sandbox(spark, data_dir).find_dataset("office:main") is None


def test_closing_sandbox_preserves_mounted_files(spark, tmp_path):
    spark.range(3).write.parquet(str(tmp_path / "numbers.parquet"))
    sandbox = Sandbox(spark, str(tmp_path))
    sandbox.mount("office:main", "us", "numbers")
    sandbox.close()
    assert sandbox.find_dataset("office:main") is None
    assert len(pq.read_table(tmp_path / "numbers.parquet")) == 3


def test_cross_location_round_trip_preserves_all_tables(spark):
    source_dir = Path(data_dir_for_scale("sf0.001"))
    table_names = [path.stem for path in source_dir.glob("*.parquet")]
    sandbox = Sandbox(spark, str(source_dir))
    sandbox.mount("office:home", "us", *table_names)
    copy_dataset(sandbox, "office:home", "office:abroad", target_location="eu")
    copy_dataset(
        sandbox,
        "office:abroad",
        "office:back",
        target_location="us",
        write_disposition="append",
    )
    for name in table_names:
        assert_matches_sql(
            sandbox.scan(f"office:back.{name}"),
            f"SELECT * FROM {name}",
            str(source_dir),
        )


def test_job_runner_lists_jobs_in_help_and_writes_full_result(
    spark, data_dir, tmp_path, capsys
):
    with pytest.raises(SystemExit):
        main(["--help"])
    usage = capsys.readouterr().out
    assert all(job.__name__ in usage for job in JOBS)
    main(["table_scan_by_name", data_dir, "--output", str(tmp_path / "result")])
    assert len(pq.read_table(tmp_path / "result")) == len(
        pq.read_table(f"{data_dir}/indicator_values.parquet")
    )
