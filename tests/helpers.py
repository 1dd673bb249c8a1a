"""Test helpers for building small tables and warehouses, inspecting runs and injecting faults."""

from __future__ import annotations

import contextlib
import io
import os
import threading
import uuid
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from tableferry import Layout, Warehouse
from tableferry.jobs.sandbox import clear_catalog

FILE_CHANGES = ("make_folder", "rename", "discard")
CATALOG_CHANGES = (
    "create_dataset",
    "create_table",
    "create_twin",
    "rename_table",
    "set_managed",
    "drop_table",
    "overwrite",
    "add_partitions",
    "drop_partitions",
)


class SimulatedCrash(BaseException):
    """Simulates a process crash. Extends ``BaseException`` to bypass cleanup in ``except Exception`` handlers."""


class CrashInjector:
    """Opens a warehouse that allows ``max_changes`` file or catalog changes, then raises ``SimulatedCrash``."""

    def __init__(self, warehouse, max_changes=float("inf")):
        self.warehouse = reopen(warehouse)
        self.changes_made = 0
        self._allowed = max_changes
        self._lock = threading.Lock()
        for target, methods in (
            (self.warehouse.files, FILE_CHANGES),
            (self.warehouse, CATALOG_CHANGES),
        ):
            for method in methods:
                setattr(target, method, self._guarded(getattr(target, method)))

    def _guarded(self, operation):
        def wrapper(*args, **kwargs):
            with self._lock:
                if self.changes_made >= self._allowed:
                    raise SimulatedCrash
                self.changes_made += 1
            return operation(*args, **kwargs)

        return wrapper


def make_warehouse(spark: SparkSession, base_dir: Path) -> Warehouse:
    warehouse = Warehouse(
        spark,
        {location: str(base_dir / location) for location in ("us", "eu", "asia")},
        state_dir=str(base_dir / "runs"),
        namespace_prefix=f"t{uuid.uuid4().hex[:10]}_",
    )
    for dataset, location in {
        "acme:src": "US",
        "acme:near": "us",
        "acme:far": "EU",
    }.items():
        warehouse.create_dataset(dataset, location)
    return warehouse


def reopen(warehouse: Warehouse) -> Warehouse:
    """Reopen the warehouse to simulate another process sharing a persistent catalog."""
    prefix = warehouse.namespace_prefix
    return Warehouse(
        warehouse.spark,
        warehouse.locations,
        state_dir=warehouse.state_dir,
        namespace_prefix=prefix,
    )


def restarted(warehouse: Warehouse) -> Warehouse:
    """Clear the catalog and reopen the warehouse to simulate a process restart."""
    clear_catalog(warehouse)
    return reopen(warehouse)


def data_dir_for_scale(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def make_table(
    warehouse: Warehouse,
    table: str,
    ddl: str,
    values: str = "",
    layout: Layout = Layout(),
    folder: object = None,
) -> str:
    """Create a table, insert any SQL ``VALUES`` into it, and return its name."""
    warehouse.declare_table(table, ddl, layout, folder=folder and str(folder))
    if values:
        insert(warehouse, table, values)
    return table


def insert(warehouse: Warehouse, table: str, values: str) -> None:
    warehouse.spark.sql(f"INSERT INTO {warehouse.identifier(table)} VALUES {values}")


def collect_sorted_rows(warehouse: Warehouse, table: str) -> list[tuple]:
    """Collect a table's rows as sorted tuples, with nulls last."""
    rows = map(tuple, warehouse.scan(table).collect())
    return sorted(
        rows,
        key=lambda row: [
            (value is None, 0 if value is None else value) for value in row
        ],
    )


def make_manifest(*copies: tuple, **settings: object) -> dict:
    """A manifest from ``(source, target)`` and ``(source, target, options)`` tuples."""
    entries = [
        {"source": source, "target": target, **dict(*options)}
        for source, target, *options in copies
    ]
    return {"project": "acme", **settings, "copies": entries}


def local_path(path: str) -> Path:
    return Path(path.removeprefix("file:"))


def make_secondary_fs_folder() -> str:
    """Return a unique directory path on the test session's secondary file system."""
    return f"viewfs://elsewhere/data/{uuid.uuid4().hex}"


def listed_tables(warehouse: Warehouse, dataset: str) -> list[str]:
    """List all of the dataset's tables in the catalog, including working tables."""
    table_rows = warehouse.spark.sql(
        f"SHOW TABLES IN {warehouse.namespace(dataset)}"
    ).collect()
    return sorted(row.tableName for row in table_rows if row.namespace)


def find_leftover_paths(warehouse: Warehouse) -> list[Path]:
    """Find staged files and working directories across all locations."""
    return [
        path
        for root in warehouse.locations.values()
        for path in local_path(root).rglob("*ferry_*")
    ]


def explain_plan(df: DataFrame, mode: str = "formatted") -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


@contextlib.contextmanager
def recording_jobs(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is populated on exit with the stage count of each job run in the block's job group."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    stages_per_job = []
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        yield stages_per_job
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    stages_per_job += [
        len(tracker.getJobInfo(job_id).stageIds)
        for job_id in tracker.getJobIdsForGroup(group_id)
    ]


@contextlib.contextmanager
def session_settings(
    spark: SparkSession, settings: dict[str, object]
) -> Iterator[None]:
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)
