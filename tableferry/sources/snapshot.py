"""Read a consistent snapshot of a file table during concurrent appends.

An append's files become visible one at a time as it commits, so a regular scan may list only some of them. All
files from one write share a write ID in their names, which determines whether they belong to the snapshot.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index

from tableferry.errors import FerryError
from tableferry.sources.definitions import TableDefinition
from tableferry.sources.warehouse import Warehouse

# While a load moves files into a table, it keeps a marker folder there, named this prefix plus one of the file names.
PENDING_COMMIT = "_arriving"

_MAX_BACKOFF_SECONDS = 10.0


def write_id(path: str) -> str:
    """Extract the first four UUID groups from ``part-<task>-<UUID>...``. Simpler file names are returned as is."""
    return "-".join(path.rpartition("/")[2].split("-")[:6][-4:])


def _write_id_of(df: DataFrame) -> Column:
    """Build the column equivalent of ``write_id``. It runs per row, so a regex would double the cost of a copy."""
    file_name = df.metadataColumn("_metadata")["file_name"]
    return substring_index(substring_index(file_name, "-", 6), "-", -4)


def scan_snapshot(
    warehouse: Warehouse, table: str, patience_seconds: float = 600.0
) -> DataFrame:
    """Return all rows from writes that were at least partially visible at call time, excluding later writes.

    Wait up to ``patience_seconds`` for in-progress commits, then fail rather than read a partial write. The
    filter uses only file names, so Spark prunes files from later writes without opening them. Tables other
    than plain file tables, such as transactional tables, are scanned directly.
    """
    definition = warehouse.describe(table)
    if definition is None or not definition.is_file_table:
        return warehouse.scan(table, refresh=True)
    initial_df = warehouse.scan(table, refresh=True)
    # Selecting file metadata bypasses any cached copy of the table, which would report no input files.
    write_ids = set(
        map(write_id, initial_df.select(_write_id_of(initial_df)).inputFiles())
    )

    deadline = time.monotonic() + patience_seconds
    backoff_seconds = 0.05
    while pending_ids := write_ids & _pending_write_ids(warehouse, definition):
        if time.monotonic() > deadline:
            raise FerryError(
                f"{table} holds only part of write {min(pending_ids)}; finish that write first"
            )
        time.sleep(backoff_seconds)
        backoff_seconds = min(2 * backoff_seconds, _MAX_BACKOFF_SECONDS)

    df = warehouse.scan(table, refresh=True)
    return df.filter(_write_id_of(df).isin(sorted(write_ids)))


def _pending_write_ids(warehouse: Warehouse, table: TableDefinition) -> set[str]:
    """Return the IDs of writes with uncommitted files, from this library's loads or completed Spark tasks."""
    task_output_glob = (
        "_temporary/*/task_*/" + "*/" * len(table.layout.partition_by) + "part-*"
    )
    patterns = (f"{PENDING_COMMIT}*", task_output_glob)
    return {
        write_id(path)
        for pattern in patterns
        for path in warehouse.files.find(table.folder, pattern)
    }
