"""Helpers for submitting independent Spark jobs concurrently to make use of idle cores."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

_MAX_CONCURRENT_STEPS = 5


@contextmanager
def meanwhile[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> Iterator[list[Future[Result]]]:
    """Run the steps in background threads, yield their futures, and wait for them on exit.

    Exceptions from a step or the ``with`` block propagate only after all steps finish, so no writes remain in flight.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently[Result](
    spark: SparkSession, *steps: Callable[[], Result]
) -> list[Result]:
    """Run the steps concurrently and return their results in submission order."""
    with meanwhile(spark, *steps) as futures:
        return [future.result() for future in futures]
