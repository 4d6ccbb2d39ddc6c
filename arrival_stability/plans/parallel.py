"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_WORKERS = 6

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply `action` to each item and return the results in order. Threads inherit the caller's job group and tags."""
    with ThreadPoolExecutor(MAX_WORKERS) as pool:
        # Wrap the action once per item, because threads using the same wrapper would share local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
