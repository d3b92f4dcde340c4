"""Submit independent Spark jobs concurrently to make use of idle executors."""

from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")


def run_in_parallel(
    spark: SparkSession,
    func: Callable[[Item], Result],
    items: Iterable[Item],
    max_workers: int = 8,
) -> Iterator[Result]:
    """Yield `func(item)` in input order. Pending calls are cancelled when a failure is raised."""
    pool = ThreadPoolExecutor(max_workers)
    try:
        # Wrap each call separately: threads must not share the same Spark local properties.
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        for future in futures:
            yield future.result()
    finally:
        pool.shutdown(cancel_futures=True)
