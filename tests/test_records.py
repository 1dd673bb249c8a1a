"""Tests for warehouse metadata persistence across processes when using an in-memory catalog."""

import pytest

from tableferry import (
    Layout,
    Refused,
    RunFailed,
    copy_dataset,
    copy_table,
    resume_run,
    run_manifest,
)
from tests.helpers import (
    SimulatedCrash,
    listed_tables,
    make_table,
    make_manifest,
    restarted,
    collect_sorted_rows,
)

BY_CODE = Layout(partition_by=("code",))


def test_table_definitions_persist_across_restart(warehouse, tmp_path):
    bucketed = Layout(bucket_by=("n",), buckets=2)
    tables = [
        make_table(
            warehouse,
            "acme:far.codes",
            "n int NOT NULL COMMENT 'key', code string",
            "(1, '007')",
            BY_CODE,
        ),
        make_table(
            warehouse,
            "acme:far.empty",
            "n int, s varchar(3), l array<struct<x: int NOT NULL>>",
            "",
            bucketed,
        ),
        make_table(
            warehouse, "acme:far.outside", "n int", "(2)", folder=tmp_path / "own"
        ),
    ]
    state_before = [
        (warehouse.describe(table), collect_sorted_rows(warehouse, table))
        for table in tables
    ]
    restarted_warehouse = restarted(warehouse)
    assert not warehouse.spark.catalog.databaseExists(warehouse.namespace("acme:far"))
    assert (
        restarted_warehouse.location_of("acme:far"),
        restarted_warehouse.list_tables("acme:far"),
    ) == ("eu", ["codes", "empty", "outside"])
    assert [
        (
            restarted_warehouse.describe(table),
            collect_sorted_rows(restarted_warehouse, table),
        )
        for table in tables
    ] == state_before

    source = make_table(
        restarted_warehouse, "acme:src.t", "n int, code string", "(NULL, '7')"
    )
    with pytest.raises(RunFailed, match="REQUIRED"):
        copy_table(restarted(warehouse), source, tables[0], write_disposition="append")


def test_dropped_tables_are_not_restored_after_restart(warehouse, tmp_path):
    warehouse.drop_table(
        make_table(
            warehouse, "acme:far.outside", "n int", "(1)", folder=tmp_path / "own"
        )
    )
    warehouse.spark.sql(
        f"DROP TABLE {warehouse.identifier(make_table(warehouse, 'acme:far.managed', 'n int'))}"
    )
    assert restarted(warehouse).list_tables("acme:far") == []


def test_custom_partition_location_persists_across_restart(warehouse, tmp_path):
    source = make_table(
        warehouse, "acme:src.t", "n int, code string", "(1, 'a b'), (2, NULL)"
    )
    target = make_table(warehouse, "acme:far.t", "n int, code string", layout=BY_CODE)
    identifier = warehouse.identifier(target)
    warehouse.spark.sql(
        f"ALTER TABLE {identifier} ADD PARTITION (code = 'a b') LOCATION '{tmp_path}/away'"
    )
    copy_table(warehouse, source, target, write_disposition="append")
    assert collect_sorted_rows(restarted(warehouse), target) == [(1, "a b"), (2, None)]


def test_resumed_dataset_copy_lists_all_tables_and_rerun_is_rejected_before_writing(
    warehouse, tmp_path
):
    def crash_on_third_copy(progress):
        if (progress.copy.number, progress.step) == (3, "prepared"):
            raise SimulatedCrash

    for name in "abc":
        make_table(warehouse, f"acme:src.{name}", "n int", "(1)")
    manifest = make_manifest(("acme:src", "acme:new", {"targetDatasetLocation": "eu"}))
    with pytest.raises(SimulatedCrash):
        run_manifest(warehouse, manifest, run_id="run", on_progress=crash_on_third_copy)
    resume_run(restarted(warehouse), "run")
    assert (
        warehouse.list_tables("acme:new")
        == listed_tables(warehouse, "acme:new")
        == ["a", "b", "c"]
    )

    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Refused, match="dataset_exists"):
        copy_dataset(
            restarted(warehouse), "acme:src", "acme:new", target_location="asia"
        )
    assert set(tmp_path.rglob("*")) == paths_before


def test_copy_reads_latest_version_of_table_replaced_by_another_process(warehouse):
    source = make_table(warehouse, "acme:src.t", "n int", "(1)")
    table = make_table(warehouse, "acme:far.t", "n int")
    old_folder = warehouse.describe(table).folder
    copy_table(warehouse, source, table)
    warehouse.spark.sql(
        f"ALTER TABLE {warehouse.identifier(table)} SET LOCATION '{old_folder}'"
    )
    copy_table(warehouse, table, "acme:near.t")
    assert collect_sorted_rows(warehouse, "acme:near.t") == [(1,)]


def test_copy_includes_partitions_added_by_another_process(warehouse):
    table = make_table(
        warehouse, "acme:src.t", "n int, code string", "(1, 'a')", BY_CODE
    )
    warehouse.spark.sql("SELECT 2 AS n").write.parquet(
        f"{warehouse.describe(table).folder}/code=b"
    )
    copy_table(warehouse, table, "acme:near.t")
    assert collect_sorted_rows(warehouse, "acme:near.t") == [(1, "a"), (2, "b")]
