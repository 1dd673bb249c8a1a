"""Durable run journal that stores the request, the plan and one small checkpoint file per completed step.

The journal is append-only and each file is written atomically, so it behaves the same on HDFS and object stores.
"""

from __future__ import annotations

import json
import re
import time
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from tableferry.errors import Refused
from tableferry.sources.files import Files, new_token
from tableferry.sources.warehouse import Warehouse


@dataclass(frozen=True)
class CopyJournal:
    """A view of the run journal scoped to a single copy."""

    files: Files
    folder: str
    token: str
    label: str

    @property
    def tag(self) -> str:
        """An identifier that is unique to this copy and run, and stable across restarts."""
        return f"{self.token}_{self.label}"

    def recall(self, step: str) -> dict | None:
        return self.files.read_record(f"{self.folder}/{self.label}.{step}.json")

    def done(self, step: str) -> bool:
        return self.files.exists(f"{self.folder}/{self.label}.{step}.json")

    def record(self, step: str, **facts: object) -> None:
        self.files.write_record(f"{self.folder}/{self.label}.{step}.json", facts)


@dataclass(frozen=True)
class Journal:
    """Persisted run state. ``token`` is randomly generated on the first attempt and tags the run's own artifacts."""

    files: Files
    run_id: str
    folder: str
    token: str
    request: dict
    plan: dict

    def steps(self, label: object) -> CopyJournal:
        return CopyJournal(self.files, self.folder, self.token, str(label))


def find_journal(warehouse: Warehouse, run_id: str) -> Journal | None:
    record = warehouse.files.read_record(_record_path(warehouse, run_id))
    return record and _journal(warehouse, run_id, record)


def open_journal(
    warehouse: Warehouse,
    run_id: str | None,
    request: dict,
    make_plan: Callable[[], dict],
) -> Journal:
    """Return the existing journal for ``run_id``, or create a new one.

    The run id alone distinguishes a restart from a new run. ``make_plan`` is called only for new runs,
    before anything is written, and may raise to reject the run.
    """
    if run_id and not warehouse.has_lasting_state_dir:
        detail = f"the next process could not find run {run_id}; give a state folder or set spark.checkpoint.dir"
        raise Refused("no_state_dir", detail)
    run_id = (
        run_id
        or f"{time.strftime('%Y%m%dT%H%M%SZ', time.gmtime())}-{uuid.uuid4().hex[:12]}"
    )
    journal = find_journal(warehouse, run_id)
    if journal is None:
        record = {"token": new_token(), "request": request, "plan": make_plan()}
        warehouse.files.write_record(_record_path(warehouse, run_id), record)
        return _journal(warehouse, run_id, record)
    if journal.request != json.loads(json.dumps(request)):
        raise Refused(
            "run_id_in_use", f"run {run_id} was started with a different request"
        )
    return journal


def _record_path(warehouse: Warehouse, run_id: str) -> str:
    if not re.fullmatch(r"[A-Za-z0-9][A-Za-z0-9_.-]*", run_id):
        raise Refused(
            "bad_run_id",
            f"run id {run_id!r} may hold only letters, digits, '_', '.' and '-'",
        )
    return f"{warehouse.state_dir}/{run_id}/run.json"


def _journal(warehouse: Warehouse, run_id: str, record: dict) -> Journal:
    journal_dir = f"{warehouse.state_dir}/{run_id}/{record['token']}"
    return Journal(
        warehouse.files,
        run_id,
        journal_dir,
        record["token"],
        record["request"],
        record["plan"],
    )
