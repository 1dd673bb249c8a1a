"""Run I/O-bound calls concurrently: Spark jobs, catalog lookups and file renames."""

from __future__ import annotations

import threading
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from typing import TypeVar
from weakref import WeakValueDictionary

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_PARALLELISM = 16

_LOCKS: WeakValueDictionary = WeakValueDictionary()
_LOCKS_GUARD = threading.Lock()


def map_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    parallelism: int = DEFAULT_PARALLELISM,
) -> list[Result]:
    """Apply ``func`` to each item concurrently, starting calls and returning results in input order.

    The threads inherit the caller's job group and scheduler pool. Once the caller sees an error or is
    interrupted, calls that have not started are cancelled.
    """
    items = list(items)
    thread_count = min(parallelism, len(items))
    if thread_count <= 1:
        return [func(item) for item in items]
    with create_thread_pool(spark, thread_count) as pool:
        return list(pool.map(func, items))


def create_thread_pool(spark: SparkSession, thread_count: int) -> ThreadPoolExecutor:
    # Spark mutates a thread's local properties as it runs queries, so each thread needs its own copy.
    initializers = [
        inheritable_thread_target(spark)(lambda: None) for _ in range(thread_count)
    ]
    return ThreadPoolExecutor(thread_count, initializer=lambda: initializers.pop()())


def get_named_lock(name: str) -> AbstractContextManager:
    """Return the process-wide re-entrant lock for ``name``."""
    with _LOCKS_GUARD:
        return _LOCKS.setdefault(name.lower(), threading.RLock())


@contextmanager
def describing_jobs(spark: SparkSession, description: str) -> Iterator[None]:
    """Temporarily set the description of this thread's Spark jobs to distinguish them from concurrent jobs."""
    sc = spark.sparkContext
    previous_description = sc.getLocalProperty("spark.job.description")
    sc.setJobDescription(description)
    try:
        yield
    finally:
        sc.setJobDescription(previous_description)


@contextmanager
def tagging_jobs(spark: SparkSession, tag: str) -> Iterator[None]:
    """Tag this thread's Spark jobs so that another thread can cancel them."""
    spark.sparkContext.addJobTag(tag)
    try:
        yield
    finally:
        spark.sparkContext.removeJobTag(tag)
