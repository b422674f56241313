"""Submit independent Spark jobs concurrently to improve cluster utilization."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from threading import Event

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Step = Callable[[], object]


def run_in_dependency_order(
    spark: SparkSession, steps: Mapping[str, Step], after: Mapping[str, Collection[str]]
) -> None:
    """Run each step once its dependencies in `after` have finished. Dependencies must appear earlier in `steps`.

    After a failure or interrupt, no new steps start, and the error is raised once the running steps have finished.
    """
    futures: dict[str, Future] = {}
    stop_event = Event()

    def run_step(step: Step, dependencies: list[Future]) -> None:
        try:
            for future in dependencies:
                future.result()
            if not stop_event.is_set():
                step()
        except BaseException:
            stop_event.set()
            raise

    with ThreadPoolExecutor(len(steps) or 1) as pool:
        try:
            for name, step in steps.items():
                dependencies = [
                    futures[upstream]
                    for upstream in after.get(name, ())
                    if upstream in futures
                ]
                futures[name] = pool.submit(
                    inheritable_thread_target(spark)(run_step), step, dependencies
                )
            for future in futures.values():
                future.result()
        finally:
            stop_event.set()


def run_concurrently(spark: SparkSession, *steps: Step) -> None:
    run_in_dependency_order(
        spark, {str(index): step for index, step in enumerate(steps)}, {}
    )
