"""Progress events and the final report for a run."""

from __future__ import annotations

import logging
from collections.abc import Callable, Collection, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from tableferry.functions.frames import create_report_df
from tableferry.operators.staging import StagedFiles
from tableferry.plans.resolve import TableCopy

log = logging.getLogger(__name__)

COPIED = "copied"
SKIPPED = "skipped"
FAILED = "failed"
NOT_RUN = "not_run"

REPORT_COLUMNS = {
    "entry_no": "int",
    "source": "string",
    "target": "string",
    "write_disposition": "string",
    "detect_schema": "boolean",
    "source_location": "string",
    "target_location": "string",
    "was_staged": "boolean",
    "status": "string",
    "rows_written": "bigint",
}


@dataclass(frozen=True)
class Progress:
    """Event emitted when a copy completes a ``step``: ``exported``, then ``prepared``, then ``loaded``.

    The first two include the staged files. Listeners run synchronously in the copy's thread and block
    the copy until they return.
    """

    step: str
    copy: TableCopy
    row_count: int
    staged: StagedFiles | None = None

    def announce(self, listener: Listener | None) -> None:
        log.info(
            "%s to %s: %s %d rows",
            self.copy.source,
            self.copy.target,
            self.step,
            self.row_count,
        )
        if listener:
            listener(self)


Listener = Callable[[Progress], None]


@dataclass(frozen=True)
class CopyOutcome:
    copy: TableCopy
    status: str
    rows_written: int | None = None

    def to_line(self) -> tuple:
        """Return a report row with values in ``REPORT_COLUMNS`` order."""
        copy, options = self.copy, self.copy.options
        return (
            copy.entry_no,
            copy.source,
            copy.target,
            options.write_disposition,
            options.detect_schema,
            copy.source_location,
            copy.target_location,
            copy.staged,
            self.status,
            self.rows_written,
        )


@dataclass(frozen=True)
class RunReport:
    """One outcome per table copy, in manifest order, including those finished before a restart."""

    run_id: str
    outcomes: tuple[CopyOutcome, ...]

    @classmethod
    def compile(
        cls,
        run_id: str,
        copies: Iterable[TableCopy],
        rows_written: Mapping[int, int],
        failed_copies: Collection[TableCopy] = (),
    ) -> RunReport:
        """Build the report. Copies that failed in entries after the first failed entry are reported as not run."""
        first_failed_entry = min(
            (copy.entry_no for copy in failed_copies), default=None
        )

        def get_outcome(copy: TableCopy) -> CopyOutcome:
            if copy.number in rows_written:
                return CopyOutcome(copy, COPIED, rows_written[copy.number])
            if copy.skipped:
                return CopyOutcome(copy, SKIPPED)
            return CopyOutcome(
                copy,
                (
                    FAILED
                    if copy in failed_copies and copy.entry_no == first_failed_entry
                    else NOT_RUN
                ),
            )

        return cls(run_id, tuple(map(get_outcome, copies)))

    def with_status(self, status: str) -> list[TableCopy]:
        return [outcome.copy for outcome in self.outcomes if outcome.status == status]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        ddl = ", ".join(
            f"{name} {data_type}" for name, data_type in REPORT_COLUMNS.items()
        )
        return create_report_df(
            spark, (outcome.to_line() for outcome in self.outcomes), ddl
        )
