"""Submit Spark jobs for multiple tables concurrently so that small tables do not leave the cluster idle."""

from collections.abc import Callable, Hashable, Iterable, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item", bound=Hashable)
Result = TypeVar("Result")

MAX_THREADS = 20


def run_concurrently(
    spark: SparkSession,
    items: Iterable[Item],
    func: Callable[[Item], Result],
    after: Callable[[Item], Iterable[Item]] = lambda item: (),
) -> dict[Item, Result]:
    """Apply ``func`` to each item in a thread pool and return the results in input order.

    ``after`` returns an item's dependencies; only those earlier in ``items`` apply. An item waits for them and is
    skipped if any of them raised. The first exception in input order is re-raised once all started tasks finish.
    """
    futures: dict[Item, Future] = {}

    def run_task(item: Item, dependencies: list[Future]) -> Result:
        for dependency in dependencies:
            dependency.result()
        return func(item)

    with ThreadPoolExecutor(MAX_THREADS) as pool:
        for item in items:
            dependencies = [
                futures[upstream] for upstream in after(item) if upstream in futures
            ]
            futures[item] = pool.submit(
                inheritable_thread_target(spark)(run_task), item, dependencies
            )
    return {item: future.result() for item, future in futures.items()}


def run_pipelined(
    spark: SparkSession,
    items: Sequence[Item],
    first_step: Callable[[Item], object],
    next_steps: Sequence[Callable[[Item], Result]],
    after: Callable[[Item], Iterable[Item]],
) -> dict[Item, Result]:
    """Run each item through ``first_step`` and then ``next_steps``, and return the results of the final step.

    In each of ``next_steps``, an item waits for its ``after`` dependencies to finish that step, but not later ones.
    """
    steps = [first_step, *next_steps]

    def get_dependencies(task: tuple[int, Item]) -> list[tuple[int, Item]]:
        step, item = task
        return (
            [(step - 1, item), *((step, upstream) for upstream in after(item))]
            if step
            else []
        )

    tasks = [(step, item) for step in range(len(steps)) for item in items]
    results = run_concurrently(
        spark, tasks, lambda task: steps[task[0]](task[1]), get_dependencies
    )
    return {item: results[len(next_steps), item] for item in items}
