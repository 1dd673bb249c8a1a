"""Tests for snapshot reads and streaming replication of sources with concurrent appends."""

import os
import shutil
import threading
import time
from unittest.mock import patch

import pytest
from pyspark.errors import StreamingQueryException

from tableferry import FerryError, Layout, Refused, copy_table, replicate, resume_run
from tableferry.sources.snapshot import scan_snapshot
from tests.helpers import (
    SimulatedCrash,
    make_secondary_fs_folder,
    insert,
    find_leftover_paths,
    local_path,
    make_table,
    reopen,
    collect_sorted_rows,
)

COLUMNS = "n int, part string"
BY_PART = Layout(partition_by=("part",))
any_layout = pytest.mark.parametrize(
    "layout", [Layout(), BY_PART], ids=["plain", "partitioned"]
)


@any_layout
def test_snapshot_excludes_later_appends(warehouse, layout):
    table = make_table(warehouse, "acme:src.t", COLUMNS, "(1, 'x'), (2, 'y')", layout)
    snapshot_df = scan_snapshot(warehouse, table)
    insert(warehouse, table, "(3, 'x'), (4, 'z')")
    assert sorted(snapshot_df.collect()) == [(1, "x"), (2, "y")]


@any_layout
@pytest.mark.parametrize("disposition", ["truncate", "append"])
def test_copies_cached_source_and_refreshes_cached_target(
    warehouse, layout, disposition
):
    source = make_table(warehouse, "acme:src.t", COLUMNS, "(1, 'x')", layout)
    target = make_table(warehouse, "acme:far.t", COLUMNS, layout=layout)
    for table in (source, target):
        warehouse.scan(table).cache().count()
    assert scan_snapshot(warehouse, source).count() == 1
    copy_table(
        warehouse, source, target, live_source=True, write_disposition=disposition
    )
    assert warehouse.spark.table(warehouse.identifier(target)).collect() == [(1, "x")]
    warehouse.spark.catalog.clearCache()


def test_snapshot_handles_metadata_column_name_collision(warehouse):
    table = make_table(
        warehouse,
        "acme:src.t",
        "n int, _metadata struct<file_name: string>",
        "(1, struct('x'))",
    )
    assert scan_snapshot(warehouse, table).collect() == [(1, ("x",))]


def test_snapshot_handles_empty_tables_and_special_characters_in_file_names(warehouse):
    empty = make_table(warehouse, "acme:src.empty", "n int")
    table = make_table(warehouse, "acme:src.t", "n int", "(1)")
    table_dir = local_path(warehouse.describe(table).folder)
    shutil.copy(
        next(table_dir.glob("part-*")), table_dir / "it's 100% hand-made.parquet"
    )
    assert (
        scan_snapshot(warehouse, empty).count(),
        scan_snapshot(warehouse, table).count(),
    ) == (0, 2)


def test_snapshot_rejects_partially_committed_append(warehouse):
    table = make_table(warehouse, "acme:src.t", COLUMNS, "(1, 'x')", BY_PART)
    append_source = make_table(
        warehouse, "acme:src.delivery", COLUMNS, "(2, 'x'), (3, 'y')"
    )
    original_rename = warehouse.files.rename

    def crash_before_partition_y(src_path, dst_path):
        if "/t/part=y/" in dst_path:
            raise SimulatedCrash
        original_rename(src_path, dst_path)

    with patch.object(
        warehouse.files, "rename", crash_before_partition_y
    ), pytest.raises(SimulatedCrash):
        copy_table(
            warehouse, append_source, table, write_disposition="append", run_id="append"
        )
    assert warehouse.scan(table, refresh=True).count() == 2
    with pytest.raises(FerryError, match="only part of write"):
        scan_snapshot(warehouse, table, patience_seconds=0)

    resume_run(warehouse, "append")
    copy_table(warehouse, table, "acme:far.t", live_source=True)
    assert collect_sorted_rows(warehouse, "acme:far.t") == [
        (1, "x"),
        (2, "x"),
        (3, "y"),
    ]


def test_snapshot_waits_for_in_progress_spark_commit(warehouse):
    table = make_table(warehouse, "acme:src.t", "id bigint")
    warehouse.spark.range(2, numPartitions=2).write.insertInto(
        warehouse.identifier(table)
    )
    last_file = max(local_path(warehouse.describe(table).folder).glob("part-*"))
    uncommitted_file = last_file.parent / "_temporary/0/task_1_m_1" / last_file.name
    uncommitted_file.parent.mkdir(parents=True)
    last_file.rename(uncommitted_file)
    with patch("time.sleep", lambda seconds: uncommitted_file.rename(last_file)):
        snapshot_df = scan_snapshot(warehouse, table)
    assert sorted(snapshot_df.collect()) == [(0,), (1,)]


@any_layout
def test_stream_replicates_incrementally_across_restarts(warehouse, layout):
    source = make_table(warehouse, "acme:src.t", COLUMNS, layout=layout)
    expected = []
    for values, rows in (
        ("", []),
        ("(1, '01'), (1, '01')", [(1, "01")] * 2),
        ("", []),
        ("(2, NULL)", [(2, None)]),
    ):
        if values:
            insert(warehouse, source, values)
        replicate(
            reopen(warehouse), source, ["acme:far.t"], stream_id="stream"
        ).awaitTermination()
        expected += rows
        assert collect_sorted_rows(warehouse, "acme:far.t") == expected
    assert find_leftover_paths(warehouse) == []


@pytest.mark.parametrize("step", ["prepared", "loaded"])
@pytest.mark.parametrize("occurrence", [1, 2, 3])
def test_interrupted_stream_writes_exactly_once_to_each_target(
    warehouse, step, occurrence
):
    source = make_table(warehouse, "acme:src.t", COLUMNS)
    for values in ("(1, 'x')", "(1, 'x')", "(2, NULL)"):
        insert(warehouse, source, values)
    unpartitioned = make_table(warehouse, "acme:near.t", COLUMNS, "(9, 'z')")
    partitioned = make_table(
        warehouse, "acme:far.t", "n bigint, part string", layout=BY_PART
    )
    seen_steps = []

    def inject_failure(progress):
        seen_steps.append(progress.step)
        if progress.step == step and seen_steps.count(step) == occurrence:
            raise OSError("the process is stopped")

    def run_stream(**options):
        options |= {
            "stream_id": "stream",
            "detect_schema": False,
            "max_files_per_batch": 1,
        }
        replicate(
            reopen(warehouse), source, [unpartitioned, partitioned], **options
        ).awaitTermination()

    with pytest.raises(StreamingQueryException, match="the process is stopped"):
        run_stream(parallelism=1, on_progress=inject_failure)
    run_stream()
    assert collect_sorted_rows(warehouse, partitioned) == [
        (1, "x"),
        (1, "x"),
        (2, None),
    ]
    assert collect_sorted_rows(warehouse, unpartitioned) == [
        (1, "x"),
        (1, "x"),
        (2, None),
        (9, "z"),
    ]
    assert len(list(local_path(warehouse.state_dir).rglob("batch-*"))) == 1


def test_stream_writes_to_bucketed_and_cross_filesystem_targets(warehouse):
    source = make_table(warehouse, "acme:src.t", COLUMNS)
    targets = [
        make_table(
            warehouse,
            "acme:far.bucketed",
            COLUMNS,
            layout=Layout(bucket_by=("n",), buckets=2),
        ),
        make_table(
            warehouse, "acme:far.elsewhere", COLUMNS, folder=make_secondary_fs_folder()
        ),
    ]
    for values in ("(1, 'x'), (2, 'y')", "(3, NULL)"):
        insert(warehouse, source, values)
        replicate(warehouse, source, targets, stream_id="stream").awaitTermination()
    assert [collect_sorted_rows(warehouse, target) for target in targets] == [
        [(1, "x"), (2, "y"), (3, None)]
    ] * 2


def test_stream_ingests_files_regardless_of_age(warehouse):
    source = make_table(warehouse, "acme:src.t", "n int", "(1)")
    replicate(warehouse, source, ["acme:far.t"], stream_id="stream").awaitTermination()
    source_dir = local_path(warehouse.describe(source).folder)
    one_year_ago = time.time() - 365 * 24 * 3600
    os.utime(
        shutil.copy(next(source_dir.glob("part-*")), source_dir / "late.parquet"),
        (one_year_ago, one_year_ago),
    )
    replicate(warehouse, source, ["acme:far.t"], stream_id="stream").awaitTermination()
    assert collect_sorted_rows(warehouse, "acme:far.t") == [(1,), (1,)]


def test_stream_with_trigger_interval_keeps_running(warehouse):
    source = make_table(warehouse, "acme:src.t", "n int")
    batch_loaded = threading.Semaphore(0)
    stream = replicate(
        warehouse,
        source,
        ["acme:far.t"],
        stream_id="stream",
        interval="100 milliseconds",
        on_progress=lambda progress: progress.step == "loaded"
        and batch_loaded.release(),
    )
    try:
        for n in (1, 2):
            insert(warehouse, source, f"({n})")
            assert batch_loaded.acquire(timeout=60)
    finally:
        stream.stop()
    assert collect_sorted_rows(warehouse, "acme:far.t") == [(1,), (2,)]


def test_stream_validates_all_targets_before_writing(warehouse):
    source = make_table(warehouse, "acme:src.t", "n bigint", "(1)")
    incompatible_target = make_table(warehouse, "acme:far.narrow", "n int")
    with pytest.raises(Refused, match="incompatible_schema"):
        replicate(
            warehouse, source, ["acme:far.t", incompatible_target], stream_id="stream"
        )
    assert not warehouse.has_table("acme:far.t")


def test_stream_rejects_source_with_partition_outside_table_directory(
    warehouse, tmp_path
):
    source = make_table(warehouse, "acme:src.t", COLUMNS, layout=BY_PART)
    identifier = warehouse.identifier(source)
    warehouse.spark.sql(
        f"ALTER TABLE {identifier} ADD PARTITION (part = 'x') LOCATION '{tmp_path}/x'"
    )
    with pytest.raises(Refused, match="unsupported_source"):
        replicate(warehouse, source, ["acme:far.t"], stream_id="stream")


def test_stream_reads_each_batch_once_for_all_remote_targets(warehouse):
    source = make_table(warehouse, "acme:src.t", COLUMNS, "(1, 'x')", BY_PART)
    targets = ["acme:far.a", "acme:far.b"]

    def corrupt_source(_):
        # Deliberately corrupt the source file so that a second read would fail.
        next(local_path(warehouse.describe(source).folder).rglob("part-*")).write_bytes(
            b"gone"
        )

    replicate(
        warehouse,
        source,
        targets,
        stream_id="stream",
        parallelism=1,
        on_progress=corrupt_source,
    ).awaitTermination()
    assert (
        [collect_sorted_rows(warehouse, target) for target in targets],
        find_leftover_paths(warehouse),
    ) == ([[(1, "x")]] * 2, [])
