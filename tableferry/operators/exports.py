"""Read a run's source tables and export each at most once."""

from __future__ import annotations

import threading
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tableferry.operators.staging import (
    EXPORT,
    StagedFiles,
    find_staged,
    stage_rows,
    ensure_staging_area,
)
from tableferry.plans.resolve import RunPlan, TableCopy
from tableferry.sources.snapshot import scan_snapshot
from tableferry.sources.warehouse import Warehouse


def read_source(warehouse: Warehouse, source: str, *, live: bool = False) -> DataFrame:
    """Read the current state of the source, bypassing the session's cached file listing."""
    return (
        scan_snapshot(warehouse, source)
        if live
        else warehouse.scan(source, refresh=True)
    )


@dataclass
class _Export:
    folder: str
    first_user: int
    users: set[int] = field(default_factory=set)
    lock: threading.Lock = field(default_factory=threading.Lock)
    failure: Exception | None = None


class SharedExports:
    """Shares one export among all copies that read the same version of a source.

    For example, a table copied to four other locations is scanned once, and all four receive the same rows.
    ``label`` distinguishes the exports of different streaming micro-batches.
    """

    def __init__(
        self, warehouse: Warehouse, plan: RunPlan, token: str, label: str = ""
    ):
        self._warehouse = warehouse
        self._token = token
        self._exports: dict[tuple, _Export] = {}
        staged_copies = [copy for copy in plan.copies if copy.staged]
        source_locations = {copy.source_location for copy in staged_copies}
        export_areas = {
            loc: ensure_staging_area(warehouse, plan.project, EXPORT, loc)
            for loc in source_locations
        }
        for copy in staged_copies:
            export = _Export(
                f"{export_areas[copy.source_location]}/{token}_{label}{copy.number}",
                copy.number,
            )
            self._exports.setdefault(_export_key(copy), export).users.add(copy.number)

    def first_user(self, copy: TableCopy) -> int:
        """Return the number of the first copy that shares this copy's export."""
        return self._exports[_export_key(copy)].first_user

    def obtain(self, copy: TableCopy, read_fn: Callable[[], DataFrame]) -> StagedFiles:
        """Get or create the copy's export. Completed exports are reused, including across restarts."""
        export = self._exports[_export_key(copy)]
        with export.lock:
            if export.failure is not None:
                raise export.failure
            try:
                existing_export = find_staged(self._warehouse.files, export.folder)
                return existing_export or stage_rows(
                    self._warehouse, read_fn(), export.folder
                )
            except Exception as error:
                export.failure = error
                raise

    def release(self, copy: TableCopy) -> None:
        """Release a finished copy's reference to its export, deleting the export if no references remain."""
        export = self._exports[_export_key(copy)]
        with export.lock:
            export.users.discard(copy.number)
            if not export.users:
                self.discard(copy)

    def discard(self, copy: TableCopy) -> None:
        self._warehouse.files.discard(
            self._exports[_export_key(copy)].folder, self._token
        )


def _export_key(copy: TableCopy) -> tuple:
    return copy.source, copy.source_written_by, copy.options.live_source
