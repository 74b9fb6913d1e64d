"""Run small Spark jobs in background threads, concurrently with the main job."""

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


@contextmanager
def alongside(spark: SparkSession, *steps: Callable[[], object]) -> Iterator[None]:
    """Run independent steps concurrently with a `with` block, in its job group and scratch scope.

    Always waits for the steps on exit. An exception raised by the block takes precedence over any
    raised by the steps.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(step))
            for step in steps
        ]
        yield
    for future in futures:
        future.result()
