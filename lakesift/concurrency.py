"""Helpers for running independent Spark actions concurrently."""

import itertools
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import SparkSession
from pyspark.util import inheritable_thread_target

_MAX_WORKERS = 8
_MAX_IN_FLIGHT = 256


def parallel_map(spark: SparkSession, action: Callable, items: Iterable) -> list:
    """Apply an action to each item in a thread pool and return the results in input order.

    Worker threads inherit the caller's job group and tags. The first failure is re-raised.
    """
    results = []
    with ThreadPoolExecutor(_MAX_WORKERS) as pool:
        for batch in itertools.batched(items, _MAX_IN_FLIGHT):
            # Wrap each item separately: calls through one wrapper would share and corrupt its local properties.
            futures = [
                pool.submit(inheritable_thread_target(spark)(action), item)
                for item in batch
            ]
            results += [future.result() for future in futures]
    return results


def parallel_for_each_batched(
    spark: SparkSession, action: Callable[[Sequence], object], items: Sequence
) -> None:
    """Process items in round-robin batches, one per worker, for when per-item scheduling overhead would dominate."""
    parallel_map(
        spark,
        action,
        (
            items[offset::_MAX_WORKERS]
            for offset in range(min(_MAX_WORKERS, len(items)))
        ),
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], object]) -> list:
    """Run independent actions concurrently, such as the writes of a job with several outputs."""
    return parallel_map(spark, lambda action: action(), actions)
