"""Run independent Spark actions concurrently so that small jobs do not leave the cluster idle."""

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

MAX_CONCURRENT_ACTIONS = 8


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list:
    """Run the actions concurrently and return their results in input order.

    Actions inherit the caller's job group. An exception is raised only after all actions have
    finished, so no writes are still in progress when the caller handles it.
    """
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Any], Any], items: Iterable
) -> dict:
    """Apply ``action`` to all items concurrently and return the results keyed by item."""
    items = list(items)
    return dict(
        zip(items, run_concurrently(spark, *(partial(action, item) for item in items)))
    )
