"""Exception types that callers may want to handle separately."""

from __future__ import annotations

from typing import TYPE_CHECKING

if TYPE_CHECKING:
    from tableferry.operators.report import RunReport


class FerryError(Exception):
    """Base class for all tableferry errors."""


class Refused(FerryError):
    """A request was rejected before any changes were made.

    ``reason`` is a stable error code such as ``self_copy``. Where applicable, ``entry_no`` identifies the
    invalid manifest entry and ``field_path`` the offending field.
    """

    def __init__(
        self,
        reason: str,
        detail: str,
        *,
        entry_no: int | None = None,
        field_path: str | None = None,
    ):
        super().__init__(reason, detail)
        self.reason = reason
        self.detail = detail
        self.entry_no = entry_no
        self.field_path = field_path

    def __str__(self) -> str:
        prefix = f"entry {self.entry_no}: " if self.entry_no else ""
        return f"{prefix}{self.detail} ({self.reason})"


class RowRejected(FerryError):
    """A source row violates a target constraint, such as REQUIRED, so the whole copy fails."""

    def __init__(self, field_path: str, problem: str):
        super().__init__(f"field {field_path} {problem}")
        self.field_path = field_path


class StagingDamaged(FerryError):
    """Staged files no longer match their receipt."""


class StagingReadError(StagingDamaged):
    """Staged files could not be read. They may be corrupt, or storage may be temporarily unavailable."""


class RunFailed(FerryError):
    """A run stopped at a failed copy. ``__cause__`` is the underlying error; ``report`` records what completed."""

    def __init__(self, message: str, report: RunReport):
        super().__init__(message)
        self.report = report
