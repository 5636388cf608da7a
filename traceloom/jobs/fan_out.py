"""Write one result to multiple sinks concurrently."""

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession


def run_concurrent_writes(spark: SparkSession, *writes: Callable[[], object]) -> None:
    """Run independent writes concurrently, wait for all of them, and raise the first failure.

    Each write inherits the caller's job group, so stopping a stream also cancels its writes.
    """
    with_job_group = inheritable_thread_target(spark)
    with ThreadPoolExecutor(len(writes)) as pool:
        futures = [
            pool.submit(copy_context().run, with_job_group(write)) for write in writes
        ]
    for future in futures:
        future.result()
