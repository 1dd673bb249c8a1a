"""Persist an in-memory catalog's metadata as small files alongside the data.

``<dataset folder>/_definitions`` stores the dataset's location and a folder of versioned records per table, where
the latest record is the current one. Records are append-only. An empty record is a tombstone for a dropped table.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable

from tableferry.sources.files import Files, parent_of

_FOLDER, _DATASET = "_definitions", "dataset.json"


class RecordStore:
    """Metadata records under a set of storage roots, keyed by dataset folder name and unqualified table name."""

    def __init__(self, files: Files, roots: Iterable[str]):
        self._files = files
        self._roots = list(roots)
        self._last_root: dict[str, str] = {}

    def add_dataset(self, dataset: str, root: str, location: str) -> None:
        if root in self._roots and self._home(dataset) is None:
            self._files.write_record(
                f"{root}/{dataset}/{_FOLDER}/{_DATASET}", {"location": location}
            )

    def location(self, dataset: str) -> str | None:
        metadata_dir = self._home(dataset)
        return (
            metadata_dir
            and self._files.read_record(f"{metadata_dir}/{_DATASET}")["location"]
        )

    def tables(self, dataset: str) -> set[str]:
        """Return the names of all recorded tables, including dropped ones."""
        metadata_dir = self._home(dataset)
        return (
            set(map(parent_of, self._files.find(metadata_dir, "*/*.json")))
            if metadata_dir
            else set()
        )

    def latest(self, dataset: str, table: str) -> dict:
        metadata_dir = self._home(dataset)
        return self._last(f"{metadata_dir}/{table}")[1] if metadata_dir else {}

    def add(self, dataset: str, table: str, record: dict) -> None:
        """Append a record, unless the dataset is not registered or the latest record is identical."""
        if metadata_dir := self._home(dataset):
            version, latest_record = self._last(f"{metadata_dir}/{table}")
            if latest_record != json.loads(json.dumps(record)):
                self._files.write_record(
                    f"{metadata_dir}/{table}/{version + 1:08}-{uuid.uuid4().hex[:8]}.json",
                    record,
                )

    def _last(self, folder: str) -> tuple[int, dict]:
        file_names = self._files.find(folder, "*.json")
        if not file_names:
            return 0, {}
        return int(file_names[-1].partition("-")[0]), self._files.read_record(
            f"{folder}/{file_names[-1]}"
        )

    def _home(self, dataset: str) -> str | None:
        for root in sorted(
            self._roots, key=lambda root: root != self._last_root.get(dataset)
        ):
            if self._files.exists(f"{root}/{dataset}/{_FOLDER}/{_DATASET}"):
                self._last_root[dataset] = root
                return f"{root}/{dataset}/{_FOLDER}"
        return None
