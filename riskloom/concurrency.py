"""Submit independent Spark jobs concurrently so that one job's stragglers do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

DEFAULT_MAX_WORKERS = 8


def run_concurrently(
    spark: SparkSession, *tasks: Callable[[], Any], width: int = DEFAULT_MAX_WORKERS
) -> list:
    """Run the tasks on at most ``width`` threads and return their results in submission order.

    Tasks inherit the caller's job group, scheduler pool and scratch scope. The first failure is raised once the
    running tasks have finished; pending tasks are cancelled.
    """
    pool = ThreadPoolExecutor(max_workers=width)
    try:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)


def map_concurrently(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    width: int = DEFAULT_MAX_WORKERS,
) -> list[Result]:
    """Apply ``func`` to each item using :func:`run_concurrently`."""
    return run_concurrently(
        spark, *(partial(func, item) for item in items), width=width
    )
