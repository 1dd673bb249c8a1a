"""Tests for running manifests against the catalog: dataset copies, ordering, export reuse and failure handling."""

import threading
import time

import pytest

from tableferry import (
    CopyOptions,
    Refused,
    RunFailed,
    copy_dataset,
    copy_table,
    fan_out,
    plan_run,
    run_manifest,
)
from tableferry.functions.threads import map_parallel
from tests.helpers import (
    find_leftover_paths,
    listed_tables,
    local_path,
    make_table,
    make_manifest,
    recording_jobs,
    reopen,
    collect_sorted_rows,
    session_settings,
)

APPEND = {"writeDisposition": "append"}
IN_EU = {"targetDatasetLocation": "EU"}
TIMEOUT_SECONDS = 60


@pytest.fixture
def sources(warehouse):
    return [
        make_table(warehouse, f"acme:src.t{n}", "n int", f"({n})") for n in (1, 2, 3)
    ]


def test_copy_dataset_copies_tables_skips_views_and_preserves_unrelated_tables(
    warehouse, sources
):
    warehouse.spark.sql(f"CREATE VIEW {warehouse.identifier('acme:src.v')} AS SELECT 1")
    warehouse.spark.range(1).createOrReplaceTempView("a_temporary_view")
    make_table(warehouse, "acme:far.t1", "old string", "('stale')")
    make_table(warehouse, "acme:far.own", "n int", "(9)")
    report = copy_dataset(warehouse, "acme:src", "acme:far")
    warehouse.spark.catalog.dropTempView("a_temporary_view")
    assert [outcome.status for outcome in report.outcomes] == [
        "copied",
        "copied",
        "copied",
        "skipped",
    ]
    rows_by_table = {
        table: collect_sorted_rows(warehouse, f"acme:far.{table}")
        for table in listed_tables(warehouse, "acme:far")
    }
    assert rows_by_table == {"own": [(9,)], "t1": [(1,)], "t2": [(2,)], "t3": [(3,)]}


def test_case_sensitive_session_distinguishes_table_names_by_case(warehouse):
    with session_settings(warehouse.spark, {"spark.sql.caseSensitive": True}):
        make_table(warehouse, "acme:src.T", "n int", "(1)")
        make_table(warehouse, "acme:src.t", "s string", "('x')")
        copy_dataset(warehouse, "acme:src", "acme:far")
        assert (
            collect_sorted_rows(warehouse, "acme:far.T"),
            collect_sorted_rows(warehouse, "acme:far.t"),
        ) == ([(1,)], [("x",)])


def test_empty_dataset_creates_target_dataset_without_copies(warehouse):
    assert (
        copy_dataset(warehouse, "acme:src", "acme:new", target_location="asia").outcomes
        == ()
    )
    assert warehouse.location_of("acme:new") == "asia"


def test_new_dataset_is_created_once_and_reused_by_later_entries(warehouse, sources):
    manifest = make_manifest(
        ("acme:src", "acme:new", IN_EU),
        (sources[0], "acme:new.same", {"targetDatasetLocation": "eu"}),
        (sources[0], "acme:new.unset"),
    )
    run_manifest(warehouse, manifest)
    assert warehouse.location_of("acme:new") == "eu"
    assert listed_tables(warehouse, "acme:new") == ["same", "t1", "t2", "t3", "unset"]


@pytest.mark.parametrize(
    "entry, reason",
    [
        (("acme:src.absent", "acme:far.t"), "missing_source"),
        (("acme:absent", "acme:far"), "missing_source"),
        (("acme:src.t1", "acme:absent.t"), "missing_dataset"),
        (("acme:src.t1", "acme:far.t", IN_EU), "dataset_exists"),
        (("acme:src.t1", "acme:near.t", IN_EU), "dataset_exists"),
        (
            ("acme:src.t1", "acme:new.u", {"targetDatasetLocation": "us"}),
            "location_conflict",
        ),
        (
            ("acme:src.t1", "acme:other.t", {"targetDatasetLocation": "moon"}),
            "unknown_location",
        ),
        (("acme:src.t1", "acme:src.T1"), "self_copy"),
        (("acme:src", "acme:far", {"detectSchema": False}), "missing_target"),
        (("acme:src.words", "acme:new.t", APPEND), "incompatible_schema"),
        (("acme:src.t1", "acme:src.v"), "target_is_view"),
    ],
)
def test_rejects_manifest_with_invalid_entry_before_writing(
    warehouse, tmp_path, entry, reason
):
    make_table(warehouse, "acme:src.t1", "n int")
    make_table(warehouse, "acme:src.words", "n string")
    warehouse.spark.sql(
        f"CREATE VIEW {warehouse.identifier('acme:src.v')} AS SELECT 1 AS n"
    )
    paths_before = set(tmp_path.rglob("*"))
    with pytest.raises(Refused) as exc_info:
        run_manifest(
            warehouse, make_manifest(("acme:src.t1", "acme:new.t", IN_EU), entry)
        )
    assert (exc_info.value.entry_no, exc_info.value.reason) == (2, reason)
    assert warehouse.find_dataset("acme:new") is None
    assert set(tmp_path.rglob("*")) == paths_before


def test_rejects_target_sharing_storage_with_source_of_another_entry(
    warehouse, sources
):
    warehouse.attach_table("acme:src.alias", warehouse.describe(sources[0]).folder)
    with pytest.raises(Refused, match="entry 2.*same_storage"):
        plan_run(
            warehouse,
            make_manifest((sources[1], sources[0]), ("acme:src.alias", "acme:far.t")),
        )


@pytest.mark.parametrize("parallelism", [1, 2, 16])
@pytest.mark.parametrize("composite", [True, False])
def test_entries_apply_in_order_regardless_of_parallelism(
    warehouse, sources, parallelism, composite
):
    t1, t2, t3 = sources
    manifest = make_manifest(
        (t1, "acme:far.a"),
        (t2, t1),
        (t1, "acme:far.a", APPEND),
        ("acme:far", "acme:new", {"targetDatasetLocation": "asia"}),
        (t3, "acme:far.a"),
        (t3, "acme:far.a", APPEND),
        composite=composite,
    )
    run_manifest(warehouse, manifest, parallelism=parallelism)
    assert [
        collect_sorted_rows(warehouse, table)
        for table in (t1, "acme:new.a", "acme:far.a")
    ] == [
        [(2,)],
        [(1,), (2,)],
        [(3,), (3,)],
    ]
    assert find_leftover_paths(warehouse) == []


def test_entry_is_validated_against_schema_produced_by_earlier_entry(
    warehouse, sources
):
    target = make_table(warehouse, "acme:far.t", "other string", "('old')")
    run_manifest(
        warehouse,
        make_manifest(
            (sources[0], target), (sources[1], target, APPEND | {"detectSchema": False})
        ),
    )
    assert collect_sorted_rows(warehouse, target) == [(1,), (2,)]


def test_composite_copies_are_staged_concurrently(warehouse, sources):
    all_prepared = threading.Barrier(3, timeout=TIMEOUT_SECONDS)
    manifest = make_manifest(
        *((source, f"acme:far.t{n}") for n, source in enumerate(sources))
    )
    run_manifest(
        warehouse,
        manifest,
        on_progress=lambda progress: progress.step == "prepared"
        and all_prepared.wait(),
    )


def test_non_composite_copies_run_sequentially(warehouse, sources):
    events = []
    manifest = make_manifest(("acme:src", "acme:far"), composite=False)
    run_manifest(
        warehouse,
        manifest,
        on_progress=lambda progress: events.append(
            (progress.copy.number, progress.step)
        ),
    )
    assert events == [
        (number, step)
        for number in (1, 2, 3)
        for step in ("exported", "prepared", "loaded")
    ]


def test_rows_are_staged_in_both_locations_and_loaded_without_being_rewritten(
    warehouse, sources
):
    staged = {}
    manifest = make_manifest((sources[0], "acme:far.t"), project="My-Project")
    run_manifest(
        warehouse,
        manifest,
        on_progress=lambda progress: staged.update({progress.step: progress.staged}),
    )
    assert (
        local_path(staged["exported"].folder).parent
        == local_path(warehouse.root("us")) / "_staging/my_project_export_us"
    )
    assert (
        local_path(staged["prepared"].folder).parent
        == local_path(warehouse.root("eu")) / "_staging/my_project_import_eu"
    )
    assert {
        local_path(file).name for file in warehouse.scan("acme:far.t").inputFiles()
    } == set(staged["prepared"].files)


def test_same_location_copy_uses_no_staging_area(warehouse, sources, tmp_path):
    copy_table(warehouse, sources[0], "acme:new.t", target_location="US")
    assert list(tmp_path.rglob("_staging")) == []


def test_targets_with_same_source_share_one_export(warehouse, sources):
    exports = set()
    manifest = make_manifest(
        (sources[0], "acme:far.t"),
        (sources[0], "acme:new.t", {"targetDatasetLocation": "asia"}),
    )
    run_manifest(
        warehouse,
        manifest,
        on_progress=lambda progress: progress.step == "exported"
        and exports.add(progress.staged.rows_folder),
    )
    assert len(exports) == 1


def test_fan_out_applies_per_target_options(warehouse, sources):
    for target in ("acme:far.t", "acme:near.t"):
        make_table(warehouse, target, "n int", "(9)")
    targets = {
        "acme:far.t": CopyOptions("append"),
        "acme:near.t": CopyOptions("truncate"),
        "acme:new.t": CopyOptions(target_location="asia"),
    }
    fan_out(warehouse, sources[0], targets)
    assert [collect_sorted_rows(warehouse, target) for target in targets] == [
        [(1,), (9,)],
        [(1,)],
        [(1,)],
    ]


def test_run_stops_at_first_failure_and_reports_completed_copies(warehouse, sources):
    targets = [
        make_table(warehouse, f"acme:far.t{n}", "n int", "(9)") for n in (1, 2, 3)
    ]
    injected_error = OSError("the disk is gone")
    third_copy_prepared = threading.Event()

    def fail_second_copy(progress):
        if (progress.copy.number, progress.step) == (3, "prepared"):
            third_copy_prepared.set()
        if (progress.copy.number, progress.step) == (2, "exported"):
            assert third_copy_prepared.wait(TIMEOUT_SECONDS)
            raise injected_error

    with pytest.raises(
        RunFailed, match="(?s)entry 2.*the disk is gone.*: acme:src.t1 to acme:far.t1$"
    ) as exc_info:
        run_manifest(
            warehouse,
            make_manifest(*zip(sources, targets)),
            on_progress=fail_second_copy,
        )
    assert exc_info.value.__cause__ is injected_error
    assert [outcome.status for outcome in exc_info.value.report.outcomes] == [
        "copied",
        "failed",
        "not_run",
    ]
    assert [collect_sorted_rows(warehouse, target) for target in targets] == [
        [(1,)],
        [(9,)],
        [(9,)],
    ]


def test_concurrent_runs_share_staging_areas_and_append_to_same_table(
    warehouse, sources
):
    step_barrier = threading.Barrier(3, timeout=TIMEOUT_SECONDS)

    def run_append(source):
        manifest = make_manifest((source, "acme:far.shared", APPEND))
        run_manifest(
            reopen(warehouse),
            manifest,
            on_progress=lambda progress: step_barrier.wait(),
        )

    map_parallel(warehouse.spark, run_append, sources)
    assert (
        collect_sorted_rows(warehouse, "acme:far.shared"),
        find_leftover_paths(warehouse),
    ) == ([(1,), (2,), (3,)], [])


def test_load_fails_if_target_is_redefined_during_staging(warehouse, sources):
    target = make_table(warehouse, "acme:far.t", "n int", "(9)")

    def redefine_target(progress):
        if progress.step == "prepared":
            warehouse.drop_table(target)
            make_table(warehouse, target, "n bigint", "(8)")

    with pytest.raises(RunFailed, match="redefined"):
        run_manifest(
            warehouse,
            make_manifest((sources[0], target, APPEND)),
            on_progress=redefine_target,
        )
    assert collect_sorted_rows(warehouse, target) == [(8,)]


def test_copies_inherit_caller_job_group_and_run_two_jobs_each(warehouse, sources):
    with recording_jobs(warehouse.spark) as stages_per_job:
        copy_dataset(warehouse, "acme:src", "acme:far")
    assert stages_per_job == [1] * 6


@pytest.mark.parametrize(
    "job, source, target",
    [(copy_table, "acme:src", "acme:far"), (copy_dataset, "acme:src.t", "acme:far.t")],
)
def test_table_and_dataset_specs_are_not_interchangeable(
    warehouse, job, source, target
):
    with pytest.raises(Refused, match="bad_name"):
        job(warehouse, source, target)


def test_later_entries_are_staged_while_first_is_blocked(warehouse, sources):
    prepared = threading.Semaphore(0)

    def block_first_copy(progress):
        if progress.step == "prepared" and progress.copy.number > 1:
            prepared.release()
        elif progress.step == "prepared":
            assert all(prepared.acquire(timeout=TIMEOUT_SECONDS) for _ in range(5))

    manifest = make_manifest(*((sources[0], f"acme:near.t{n}") for n in range(6)))
    run_manifest(warehouse, manifest, parallelism=2, on_progress=block_first_copy)


def test_failure_cancels_jobs_of_later_entries(warehouse, sources, monkeypatch):
    spark = warehouse.spark
    deadline = time.monotonic() + TIMEOUT_SECONDS
    slow_df = spark.range(6000, numPartitions=1).selectExpr(
        "reflect('java.lang.Thread', 'sleep', 20L) AS n"
    )
    source_dfs = {sources[0]: spark.range(1), sources[1]: slow_df}

    def fake_read_source(_, source, live):
        while source == sources[0] and time.monotonic() < deadline:
            time.sleep(0.05)
            if spark.sparkContext.statusTracker().getActiveJobsIds():
                raise OSError("the disk is gone")
        return source_dfs[source]

    monkeypatch.setattr("tableferry.operators.runs.read_source", fake_read_source)
    with session_settings(
        spark, {"spark.sql.codegen.wholeStage": False}
    ), pytest.raises(RunFailed) as exc_info:
        run_manifest(
            warehouse,
            make_manifest((sources[0], "acme:far.a"), (sources[1], "acme:far.b")),
        )
    assert [outcome.status for outcome in exc_info.value.report.outcomes] == [
        "failed",
        "not_run",
    ]
    assert time.monotonic() < deadline


def test_unqualified_names_default_to_manifest_project(warehouse, sources):
    (copy,) = plan_run(warehouse, make_manifest(("src.t1", "fresh.t", IN_EU))).copies
    assert (copy.source, copy.target) == ("acme:src.t1", "acme:fresh.t")
    with pytest.raises(Refused, match="self_copy"):
        plan_run(warehouse, make_manifest(("src", "acme:src")))
    with pytest.raises(Refused, match="other:src does not exist"):
        plan_run(warehouse, make_manifest(("src", "acme:far"), project="other"))
