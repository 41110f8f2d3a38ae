"""Run independent Spark actions concurrently."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_PARALLEL_ACTIONS = 10


def run_concurrently(
    spark: SparkSession,
    actions: Iterable[Callable],
    max_workers: int = MAX_PARALLEL_ACTIONS,
) -> list:
    """Run the actions in a thread pool and return their results in input order.

    Overlapping jobs keeps executors busy while straggler tasks finish. Waits for every action, even
    if one fails, then raises the first error. All actions inherit the caller's job group.
    """
    with ThreadPoolExecutor(max_workers) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]
