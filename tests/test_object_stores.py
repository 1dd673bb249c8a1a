"""Tests for truncate writes on object stores, where a rename copies all data through a single process."""

from unittest.mock import patch

import pytest

from tableferry import Layout, copy_table
from tableferry.operators import loading
from tests.helpers import (
    SimulatedCrash,
    find_leftover_paths,
    listed_tables,
    local_path,
    make_table,
    restarted,
    collect_sorted_rows,
)

pytestmark = pytest.mark.usefixtures("costly_renames")

DDL = "id int, part string"
NEW_ROWS = [(1, "007"), (1, "007"), (2, "7"), (3, None)]
LAYOUTS = [
    Layout(),
    Layout(partition_by=("part",)),
    Layout(bucket_by=("id",), buckets=2),
]


@pytest.fixture
def source(warehouse):
    return make_table(
        warehouse, "acme:src.t", DDL, "(1, '007'), (1, '007'), (2, '7'), (3, NULL)"
    )


@pytest.mark.parametrize("external", [False, True])
@pytest.mark.parametrize("layout", LAYOUTS, ids=["plain", "partitioned", "bucketed"])
def test_truncate_renames_only_metadata_files(
    warehouse, source, tmp_path, layout, external
):
    target = make_table(
        warehouse,
        "acme:far.t",
        DDL,
        "(9, 'old')",
        layout,
        tmp_path / "own" if external else None,
    )
    definition_before = warehouse.describe(target)
    with patch.object(
        warehouse.files, "rename", wraps=warehouse.files.rename
    ) as rename_spy:
        copy_table(warehouse, source, target)
    assert all(call.args[1].endswith(".json") for call in rename_spy.call_args_list)
    assert (collect_sorted_rows(warehouse, target), warehouse.describe(target)) == (
        NEW_ROWS,
        definition_before,
    )
    assert warehouse.scan(target).filter("id = 2 AND part = '7'").count() == 1
    assert (listed_tables(warehouse, "acme:far"), find_leftover_paths(warehouse)) == (
        ["t"],
        [],
    )


@pytest.mark.parametrize("layout", LAYOUTS[:2], ids=["plain", "partitioned"])
def test_empty_source_truncates_target(warehouse, layout):
    target = make_table(warehouse, "acme:far.t", DDL, "(9, 'old')", layout)
    copy_table(warehouse, make_table(warehouse, "acme:src.t", DDL), target)
    assert collect_sorted_rows(restarted(warehouse), target) == []


def test_retry_overwrites_uncommitted_version(warehouse, source):
    def write_then_crash(*args, **kwargs):
        write_files(*args, **kwargs)
        raise SimulatedCrash

    target = make_table(warehouse, "acme:far.t", DDL, "(9, 'old')")
    write_files = loading.write_files
    with patch.object(loading, "write_files", write_then_crash), pytest.raises(
        SimulatedCrash
    ):
        copy_table(warehouse, source, target, run_id="run")
    assert collect_sorted_rows(warehouse, target) == [(9, "old")]

    restarted_warehouse = restarted(warehouse)
    copy_table(restarted_warehouse, source, target, run_id="run")
    assert collect_sorted_rows(restarted_warehouse, target) == NEW_ROWS
    assert list(
        local_path(restarted_warehouse.dataset("acme:far").folder).glob("[!_]*")
    ) == [local_path(restarted_warehouse.describe(target).folder)]
