"""Run a manifest or resume an interrupted run.

Staging dominates the runtime and modifies no tables, so copies are staged as concurrent Spark jobs.
Loading is fast and happens entry by entry, so the result is the same as running the entries sequentially.
"""

from __future__ import annotations

import logging
from collections.abc import Iterator, Mapping
from dataclasses import asdict
from functools import partial

from tableferry.errors import (
    Refused,
    RowRejected,
    RunFailed,
    StagingDamaged,
    StagingReadError,
)
from tableferry.functions.threads import (
    DEFAULT_PARALLELISM,
    describing_jobs,
    map_parallel,
    tagging_jobs,
)
from tableferry.operators.delivery import Delivery, get_loaded_row_count
from tableferry.operators.destinations import DestinationProvisioner
from tableferry.operators.exports import SharedExports, read_source
from tableferry.operators.journal import Journal, find_journal, open_journal
from tableferry.operators.report import COPIED, Listener, Progress, RunReport
from tableferry.operators.turns import LOADING, STAGING, PendingStep, schedule_copies
from tableferry.plans.manifest import Manifest, as_manifest
from tableferry.plans.resolve import RunPlan, TableCopy, plan_run
from tableferry.sources.warehouse import Warehouse

log = logging.getLogger(__name__)


def run_manifest(
    warehouse: Warehouse,
    manifest: Manifest | Mapping | str,
    *,
    run_id: str | None = None,
    parallelism: int = DEFAULT_PARALLELISM,
    on_progress: Listener | None = None,
) -> RunReport:
    """Execute each copy in a manifest exactly once, staging up to ``parallelism`` copies concurrently.

    The whole manifest is validated first, so ``Refused`` is raised before anything is written. A run is not
    transactional: a failed copy raises ``RunFailed``, completed copies are kept, and later entries are
    cancelled. Passing the ``run_id`` of an earlier run resumes it; any other call starts a new run.
    """
    manifest = as_manifest(warehouse.files, manifest)
    request = {"manifest": asdict(manifest)}
    journal = open_journal(
        warehouse, run_id, request, lambda: plan_run(warehouse, manifest).to_record()
    )
    return _execute(warehouse, journal, parallelism, on_progress)


def resume_run(
    warehouse: Warehouse,
    run_id: str,
    *,
    parallelism: int = DEFAULT_PARALLELISM,
    on_progress: Listener | None = None,
) -> RunReport:
    """Resume an interrupted or failed run using only its journal. Resuming a completed run is a no-op."""
    return _execute(
        warehouse, _require_journal(warehouse, run_id), parallelism, on_progress
    )


def run_status(warehouse: Warehouse, run_id: str) -> RunReport:
    """Report which copies have completed so far, whether the run is active, interrupted or finished."""
    journal = _require_journal(warehouse, run_id)
    copies = RunPlan.from_record(journal.plan).copies
    row_counts = map_parallel(
        warehouse.spark,
        lambda copy: get_loaded_row_count(journal.steps(copy.number)),
        copies,
    )
    rows_written = {
        copy.number: count
        for copy, count in zip(copies, row_counts)
        if count is not None
    }
    return RunReport.compile(run_id, copies, rows_written)


def _require_journal(warehouse: Warehouse, run_id: str) -> Journal:
    journal = find_journal(warehouse, run_id)
    if journal is None or "manifest" not in journal.request:
        raise Refused(
            "unknown_run", f"there is no manifest run {run_id} in {warehouse.state_dir}"
        )
    return journal


def _execute(
    warehouse: Warehouse,
    journal: Journal,
    parallelism: int,
    on_progress: Listener | None,
) -> RunReport:
    plan = RunPlan.from_record(journal.plan)
    run_steps = journal.steps("run")
    summary = run_steps.recall("finished")
    if summary is None:
        log.info("run %s: %d copies", journal.run_id, len(plan.copies))
        rows_written = _RunAttempt(warehouse, journal, plan, on_progress).make_copies(
            parallelism
        )
        summary = {"rows_written": sorted(rows_written.items())}
        run_steps.record("finished", **summary)
    return RunReport.compile(journal.run_id, plan.copies, dict(summary["rows_written"]))


class _RunAttempt:
    """A single attempt to execute a run's remaining copies."""

    def __init__(
        self,
        warehouse: Warehouse,
        journal: Journal,
        plan: RunPlan,
        on_progress: Listener | None,
    ):
        self._warehouse = warehouse
        self._journal = journal
        self._copies = plan.copies
        self._on_progress = on_progress
        self._destinations = DestinationProvisioner(warehouse, plan)
        self._exports = SharedExports(warehouse, plan, journal.token)
        self._first_of_entry = {
            copy.entry_no: copy.number for copy in reversed(plan.copies)
        }
        self._steps = {
            copy.number: self._copy(copy) for copy in plan.copies if not copy.skipped
        }
        self._rows_written: dict[int, int] = {}

    def make_copies(self, parallelism: int) -> dict[int, int]:
        """Execute the copies and return their written row counts, keyed by copy number."""
        spark = self._warehouse.spark
        if errors := schedule_copies(
            spark, len(self._copies), self._advance, self._cancel, parallelism
        ):
            self._raise_first_failure(errors)
        return self._rows_written

    def _advance(self, copy_no: int) -> PendingStep | None:
        copy = self._copies[copy_no - 1]
        with describing_jobs(
            self._warehouse.spark, f"copy {copy.source} to {copy.target}"
        ):
            return None if copy.skipped else next(self._steps[copy_no], None)

    def _copy(self, copy: TableCopy) -> Iterator[PendingStep]:
        """Execute one copy, yielding to the scheduler before each step."""
        delivery = self._destinations.delivery(copy, self._journal.steps(copy.number))
        already_finished = delivery.finished
        needs_rows = delivery.needs_rows
        if needs_rows:
            yield from self._stage(copy, delivery)
        yield PendingStep(
            LOADING, after=self._first_of_entry[copy.entry_no] - 1 if needs_rows else 0
        )
        self._rows_written[copy.number] = row_count = delivery.load()
        if copy.staged:
            self._exports.release(copy)
        if not already_finished:
            Progress("loaded", copy, row_count).announce(self._on_progress)

    def _stage(self, copy: TableCopy, delivery: Delivery) -> Iterator[PendingStep]:
        spark = self._warehouse.spark
        yield PendingStep(
            STAGING,
            after=copy.source_written_by if copy.options.composite else copy.number - 1,
        )
        read_fn = partial(
            read_source, self._warehouse, copy.source, live=copy.options.live_source
        )
        if copy.staged:
            with tagging_jobs(
                spark, self._journal.steps(self._exports.first_user(copy)).tag
            ):
                origin = self._exports.obtain(copy, read_fn)
            Progress("exported", copy, origin.row_count, origin).announce(
                self._on_progress
            )
        else:
            origin = read_fn()
        yield PendingStep(STAGING, after=copy.target_defined_by)
        with tagging_jobs(spark, self._journal.steps(copy.number).tag):
            prepared_files = delivery.prepare(origin, grouped=copy.grouped)
        Progress("prepared", copy, prepared_files.row_count, prepared_files).announce(
            self._on_progress
        )

    def _cancel(self, copy_no: int, first_failed_no: int) -> None:
        """Cancel a copy's Spark jobs, except a shared export still needed by a copy preceding the failed one."""
        copy = self._copies[copy_no - 1]
        for owner_no in {
            copy_no,
            self._exports.first_user(copy) if copy.staged else copy_no,
        }:
            if owner_no >= first_failed_no:
                self._warehouse.spark.sparkContext.cancelJobsWithTag(
                    self._journal.steps(owner_no).tag
                )

    def _raise_first_failure(self, errors: dict[int, BaseException]) -> None:
        failures = {
            self._copies[copy_no - 1]: error
            for copy_no, error in sorted(errors.items())
        }
        for copy, error in failures.items():
            if not isinstance(error, Exception):
                raise error
            if copy.staged and self._export_is_to_blame(copy, error):
                self._exports.discard(copy)
        report = RunReport.compile(
            self._journal.run_id, self._copies, self._rows_written, failures
        )
        copy, error = next(iter(failures.items()))
        cause = " ".join(str(error).partition("\n\tat ")[0].split())
        finished = (
            ", ".join(
                f"{completed.source} to {completed.target}"
                for completed in report.with_status(COPIED)
            )
            or "none"
        )
        raise RunFailed(
            f"run {report.run_id} failed at entry {copy.entry_no}, {copy.source} to {copy.target}: {cause}\n"
            f"Finished copies, which stay and which a restart will not repeat: {finished}",
            report,
        ) from error

    def _export_is_to_blame(self, copy: TableCopy, error: Exception) -> bool:
        """Return whether a restart must re-export the source. An unreadable export is kept for one retry."""
        steps = self._journal.steps(copy.number)
        if isinstance(error, StagingReadError) and not steps.done("unreadable"):
            steps.record("unreadable")
            return False
        return isinstance(error, (RowRejected, StagingDamaged))
