"""Tests for running the export, transfer and load steps of a cross-location copy as separate jobs."""

import shutil
import threading

import pytest
from pyspark import TaskContext

from tableferry import (
    Refused,
    StagingDamaged,
    export_table,
    load_staged,
    transfer_export,
)
from tableferry.operators.staging import stage_rows
from tests.helpers import local_path, make_table, collect_sorted_rows


@pytest.fixture
def arrived(warehouse):
    source = make_table(
        warehouse, "acme:src.t", "n int, note string", "(1, 'a'), (1, 'a'), (2, NULL)"
    )
    export = export_table(warehouse, source, project="acme")
    warehouse.drop_table(source)
    return transfer_export(warehouse, export.folder, "EU", project="acme")


def test_load_succeeds_without_source_table_and_preserves_export(warehouse, arrived):
    target = make_table(warehouse, "acme:far.t", "note string, n bigint", "('old', 9)")
    paths_before = set(local_path(arrived.folder).rglob("*"))
    for _ in range(2):
        assert (
            load_staged(
                warehouse,
                arrived.folder,
                target,
                write_disposition="append",
                run_id="load",
            )
            == 3
        )
    assert collect_sorted_rows(warehouse, target) == [
        ("a", 1),
        ("a", 1),
        ("old", 9),
        (None, 2),
    ]
    assert set(local_path(arrived.folder).rglob("*")) == paths_before


def test_loads_export_transferred_by_external_tool(warehouse, arrived, tmp_path):
    shutil.move(local_path(arrived.folder), tmp_path / "by_courier")
    load_staged(warehouse, str(tmp_path / "by_courier"), "acme:far.t")
    assert collect_sorted_rows(warehouse, "acme:far.t") == [
        (1, "a"),
        (1, "a"),
        (2, None),
    ]


def test_exports_use_unique_folders_in_same_staging_area(warehouse):
    source = make_table(warehouse, "acme:src.t", "n int", "(1)")
    first, second = (
        local_path(export_table(warehouse, source, project="acme").folder)
        for _ in range(2)
    )
    assert first != second and first.parent == second.parent


def test_rejects_export_without_receipt_file(warehouse, arrived):
    (local_path(arrived.folder) / "_receipt.json").unlink()
    with pytest.raises(Refused, match="unfinished_export"):
        load_staged(warehouse, arrived.folder, "acme:far.t")
    with pytest.raises(Refused, match="unfinished_export"):
        transfer_export(warehouse, arrived.folder, "asia", project="acme")
    assert not warehouse.has_table("acme:far.t")


def test_rejects_export_with_row_count_mismatch(warehouse, arrived):
    shutil.copy(
        local_path(arrived.rows_folder) / arrived.files[0],
        local_path(arrived.rows_folder) / "part-stray.parquet",
    )
    with pytest.raises(StagingDamaged, match="not 3"):
        load_staged(warehouse, arrived.folder, "acme:far.t")
    assert not warehouse.has_table("acme:far.t")


def test_load_rejects_target_with_incompatible_schema_or_same_storage(
    warehouse, arrived
):
    missing_column_target = make_table(warehouse, "acme:far.narrow", "n int")
    same_storage_target = make_table(
        warehouse, "acme:far.on_top", "n int, note string", folder=arrived.rows_folder
    )
    with pytest.raises(Refused, match="note is not in the target"):
        load_staged(
            warehouse, arrived.folder, missing_column_target, write_disposition="append"
        )
    with pytest.raises(Refused, match="same_storage"):
        load_staged(warehouse, arrived.folder, same_storage_target)


def test_row_count_falls_back_to_files_when_observation_times_out(
    warehouse, tmp_path, monkeypatch
):
    test_finished = threading.Event()
    monkeypatch.setattr(
        "pyspark.sql.Observation.get", property(lambda _: test_finished.wait() and {})
    )
    monkeypatch.setattr("tableferry.operators.staging._TALLY_PATIENCE_SECONDS", 0.1)
    assert (
        stage_rows(
            warehouse, warehouse.spark.range(7), str(tmp_path / "staged")
        ).row_count
        == 7
    )
    test_finished.set()


def test_task_retries_do_not_drop_or_duplicate_rows(warehouse, tmp_path):
    def fail_on_first_attempt(batches):
        for batch_index, batch in enumerate(batches):
            if batch_index == 1 and TaskContext.get().attemptNumber() == 0:
                raise OSError("the executor is lost")
            yield batch

    df = warehouse.spark.range(50_000, numPartitions=2).mapInArrow(
        fail_on_first_attempt, "id long"
    )
    staged = stage_rows(warehouse, df, str(tmp_path / "staged"))
    assert staged.row_count == 50_000
    assert staged.read(warehouse.spark).selectExpr(
        "count(*)", "count(DISTINCT id)"
    ).first() == (50_000, 50_000)
