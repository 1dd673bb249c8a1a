"""Detect tables with overlapping storage paths, where loading one would modify or delete the other's data."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

from tableferry.errors import Refused
from tableferry.sources.definitions import TableDefinition
from tableferry.sources.files import parent_of
from tableferry.sources.warehouse import Dataset, Warehouse


class StorageClaims:
    """Track the folders that a run reads and writes, indexed by path to avoid pairwise comparisons.

    Two folders overlap if they are equal or one contains the other. An overlap is rejected if either folder
    is written to, unless both claims have the same ``key``, which identifies a table.
    """

    def __init__(self, warehouse: Warehouse):
        self._warehouse = warehouse
        self._stored_at: dict[str, set[str]] = defaultdict(set)
        self._stored_within: dict[str, set[str]] = defaultdict(set)
        self._written: set[str] = set()
        self.read("the journals", warehouse.state_dir)
        for location in warehouse.locations:
            self.read(
                f"the staging areas in {location}", warehouse.staging_root(location)
            )

    def read(self, key: str, folder: str | None) -> None:
        if folder is None:
            return
        overlapping = self._stored_within[folder].union(
            *(self._stored_at[path] for path in _folder_and_ancestors(folder))
        )
        conflicts = (
            overlapping if key in self._written else overlapping & self._written
        ) - {key}
        if conflicts:
            raise Refused(
                "same_storage", f"{key} and {min(conflicts)} share files in {folder}"
            )
        self._stored_at[folder].add(key)
        for path in _folder_and_ancestors(folder):
            self._stored_within[path].add(key)

    def write(self, key: str, table: TableDefinition, dataset: Dataset) -> None:
        if table.folder is None:
            return
        self._written.add(key)
        self.read(key, table.folder)
        if table.is_file_table and self._warehouse.files.exists(
            f"{table.folder}/_spark_metadata"
        ):
            raise Refused(
                "unsupported_target",
                f"{key} is a stream's sink and shows no files but that stream's",
            )
        if not table.external:
            return
        if table.folder in _folder_and_ancestors(dataset.folder):
            raise Refused(
                "same_storage", f"the folder of {key} holds its whole dataset"
            )
        if self._warehouse.files.is_file(table.folder):
            raise Refused(
                "target_is_file",
                f"{key} is a single file, not a folder that can be loaded",
            )


def _folder_and_ancestors(folder: str | None) -> Iterator[str]:
    """Yield the folder followed by each of its ancestors."""
    while folder:
        yield folder
        folder = parent_of(folder)
