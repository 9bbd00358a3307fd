"""Submit independent Spark jobs concurrently so that small jobs don't leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor, wait
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_PARALLEL_JOBS = 8


def run_in_parallel(spark: SparkSession, *jobs: Callable[[], T]) -> list[T]:
    """Run all jobs to completion, then return the results or raise the first error in job order."""
    with ThreadPoolExecutor(MAX_PARALLEL_JOBS) as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
        # If this is interrupted, pool shutdown still waits for the jobs.
        wait(futures)
    return [future.result() for future in futures]
