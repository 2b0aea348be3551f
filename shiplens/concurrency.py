"""Run independent Spark actions concurrently.

A single job rarely saturates a cluster, because every stage waits for its slowest task. Submitting
actions from multiple threads uses executors that would otherwise be idle.
"""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run ``actions`` in a thread pool and return their results in input order.

    Exceptions propagate only after all actions have finished. The actions inherit the caller's job
    group and scheduler pool.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
