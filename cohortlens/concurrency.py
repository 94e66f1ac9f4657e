"""Helpers for running independent Spark jobs concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_JOBS = 16


def run_concurrently(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run ``tasks`` in a thread pool under the caller's job group and tags, and return their results in order.

    Fitting a model runs many small, sequential Spark jobs that leave most cores idle, so running several fits
    concurrently improves cluster utilization.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]
