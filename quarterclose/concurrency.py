"""Run independent job steps concurrently so that small steps do not leave the cluster idle."""

from collections.abc import Callable, Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def alongside(
    spark: SparkSession, *steps: Callable[[], object]
) -> Iterator[list[Future]]:
    """Run steps in background threads during the ``with`` block. On exit, wait for them and re-raise any error."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        yield futures
    for future in futures:
        future.result()


def run_concurrently(spark: SparkSession, *steps: Callable[[], object]) -> list:
    """Run all steps concurrently and return their results in order."""
    with alongside(spark, *steps) as futures:
        return [future.result() for future in futures]
