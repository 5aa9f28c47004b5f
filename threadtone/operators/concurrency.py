"""Run independent Spark actions concurrently so that straggler tasks do not leave the cluster idle."""

from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from functools import partial
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# Blocks until a step may commit its result, and raises if it must not commit.
WaitForTurn = Callable[[], None]


def at_once() -> None:
    """No-op :data:`WaitForTurn` for a step with no predecessors."""


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run steps concurrently and return their results. If one fails, the others finish before its error is raised."""
    with ThreadPoolExecutor(len(steps) or 1) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def run_with_ordered_commits(
    spark: SparkSession, *steps: Callable[[WaitForTurn], None]
) -> None:
    """Run steps concurrently but commit in order: each step gets a callback that waits for all earlier steps."""

    def wait_for(predecessors: list[Future]) -> None:
        for future in predecessors:
            future.result()

    futures = []
    with ThreadPoolExecutor(len(steps)) as pool:
        for step in steps:
            futures.append(
                pool.submit(
                    inheritable_thread_target(spark)(step),
                    partial(wait_for, futures[:]),
                )
            )
    wait_for(futures)
