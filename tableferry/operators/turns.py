"""Schedule concurrent copies while respecting their ordering dependencies."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import FIRST_COMPLETED, Future, wait
from heapq import heappop, heappush
from typing import NamedTuple

from pyspark.sql import SparkSession

from tableferry.errors import FerryError
from tableferry.functions.threads import create_thread_pool

STAGING, LOADING = "staging", "loading"

_CANCEL_INTERVAL_SECONDS = 0.2


class PendingStep(NamedTuple):
    """A copy's next step, of the given ``kind``. It can start once copies 1 through ``after`` have finished."""

    kind: str
    after: int = 0


def schedule_copies(
    spark: SparkSession,
    num_copies: int,
    advance: Callable[[int], PendingStep | None],
    cancel: Callable[[int, int], None],
    parallelism: int,
) -> dict[int, BaseException]:
    """Call ``advance`` repeatedly for each copy until it returns None. Return failures by 1-based copy number.

    Waiting copies do not occupy a thread, and staging and loading each get ``parallelism`` threads, so a slow
    copy blocks only its dependents. After a failure, no more steps are scheduled for later copies, and those
    that are staging are cancelled with ``cancel(copy_no, first_failed_no)``.
    """
    waiting = [(0, copy_no, STAGING) for copy_no in range(1, num_copies + 1)]
    ready: dict[str, list[int]] = {STAGING: [], LOADING: []}
    running: dict[Future, tuple[int, str]] = {}
    failures = {}
    cancelled = set()
    finished = set()
    finished_through = 0
    parallelism = max(1, parallelism)
    with create_thread_pool(spark, max(1, min(num_copies, 2 * parallelism))) as pool:
        while True:
            while finished_through + 1 in finished:
                finished_through += 1
            while waiting and waiting[0][0] <= finished_through:
                _, copy_no, kind = heappop(waiting)
                heappush(ready[kind], copy_no)
            first_failed_no = min(failures, default=num_copies + 1)
            for kind, ready_queue in ready.items():
                for _ in range(
                    parallelism
                    - sum(running_kind == kind for _, running_kind in running.values())
                ):
                    if ready_queue and ready_queue[0] < first_failed_no:
                        copy_no = heappop(ready_queue)
                        running[pool.submit(advance, copy_no)] = copy_no, kind
            if not running:
                return failures

            for copy_no, kind in running.values():
                if copy_no > first_failed_no and kind == STAGING:
                    cancelled.add(copy_no)
                    cancel(copy_no, first_failed_no)
            for future in wait(
                running, _CANCEL_INTERVAL_SECONDS if failures else None, FIRST_COMPLETED
            ).done:
                (copy_no, _), error = running.pop(future), future.exception()
                if error is None and future.result() is None:
                    finished.add(copy_no)
                elif error is None:
                    heappush(
                        waiting, (future.result().after, copy_no, future.result().kind)
                    )
                elif (
                    copy_no not in cancelled
                    or isinstance(error, FerryError)
                    or not isinstance(error, Exception)
                ):
                    failures[copy_no] = error
