"""Submit independent Spark jobs concurrently so that a small job does not leave the cluster idle."""

from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")


def run_concurrently(
    spark: SparkSession, jobs: Sequence[Callable[[], Result]]
) -> list[Result]:
    """Run the jobs concurrently and return their results in input order.

    Waits for all jobs to finish before raising the first failure in input order. The jobs inherit the caller's
    job group and tags, so they can be cancelled through either.
    """
    if len(jobs) == 1:
        return [jobs[0]()]
    with ThreadPoolExecutor() as pool:
        # Each job needs its own copy of the local properties, which Spark uses to track a thread's current query.
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    return [future.result() for future in futures]
