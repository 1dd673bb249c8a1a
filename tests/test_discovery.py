"""Tests for schema and partition discovery when attaching externally written directories as tables."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tableferry import Refused, copy_table
from tableferry.sources.settings import register_dataset
from tests.helpers import restarted, collect_sorted_rows


@pytest.fixture
def fill(tmp_path):
    def write_parquet_files(files):
        for name, columns in files.items():
            path = tmp_path / "landing" / f"{name}.parquet"
            path.parent.mkdir(parents=True, exist_ok=True)
            pq.write_table(pa.table(columns), path)
        return str(tmp_path / "landing")

    return write_parquet_files


def test_keeps_partition_values_as_strings_and_merges_file_schemas(warehouse, fill):
    files = {
        "code=007/a": {"n": [1]},
        "code=010/a": {"n": [2]},
        "code=7/z": {"extra": ["x"], "N": [3]},
    }
    warehouse.attach_table("acme:src.t", fill(files))
    copy_table(warehouse, "acme:src.t", "acme:far.t")
    assert collect_sorted_rows(warehouse, "acme:far.t") == [
        (1, None, "007"),
        (2, None, "010"),
        (3, "x", "7"),
    ]


def test_widens_types_that_differ_between_files(warehouse, fill):
    narrow = {
        "n": pa.array([1], pa.int32()),
        "l": pa.array([[0.5]], pa.list_(pa.float32())),
    }
    warehouse.attach_table(
        "acme:src.t",
        fill({"a": narrow, "b": {"n": [2**40], "l": [[0.1]]}, "c": narrow}),
    )
    assert collect_sorted_rows(warehouse, "acme:src.t") == [
        (1, [0.5]),
        (1, [0.5]),
        (2**40, [0.1]),
    ]


@pytest.mark.parametrize(
    "files",
    [
        {"a": {"n": [1]}, "b": {"n": [0.5]}},
        {"a": {"n": [1]}, "code=1/a": {"n": [2]}},
        {"day=1/a": {"n": [1]}, "code=1/a": {"n": [2]}},
    ],
    ids=["types", "depths", "partition columns"],
)
def test_rejects_conflicting_files(warehouse, fill, files):
    with pytest.raises(Refused, match="conflicting_files"):
        warehouse.attach_table("acme:src.t", fill(files))
    assert not warehouse.has_table("acme:src.t")


def test_reads_files_in_non_partition_subdirectories(warehouse, fill):
    warehouse.attach_table(
        "acme:src.t", fill({"a": {"n": [1]}, "2024/01/a": {"n": [2]}})
    )
    assert collect_sorted_rows(warehouse, "acme:src.t") == [(1,), (2,)]


def test_uses_schema_declared_in_settings(warehouse, fill):
    table_config = {
        "path": fill({"code=007/a": {"n": [1]}}),
        "schema": "n bigint, CODE int",
    }
    register_dataset(warehouse, "acme:src", "us", {"t": table_config})
    assert collect_sorted_rows(restarted(warehouse), "acme:src.t") == [(1, 7)]


def test_discovers_new_columns_after_restart(warehouse, fill):
    warehouse.attach_table("acme:src.t", fill({"a": {"n": [1]}}))
    fill({"b": {"n": [2], "extra": ["x"]}})
    assert collect_sorted_rows(restarted(warehouse), "acme:src.t") == [
        (1, None),
        (2, "x"),
    ]
