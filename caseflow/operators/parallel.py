"""Running independent Spark actions at the same time.

Spark schedules jobs submitted from several driver threads concurrently, so steps
that do not depend on each other (writing the tables of one set, integration
steps of unrelated tables) keep the cluster busy instead of waiting for each
other's stragglers.  Errors are raised in the caller once all tasks are done.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_all(tasks: Mapping[str, Callable[[], R]], max_workers: int = 8) -> dict[str, R]:
    """Run every task in its own driver thread and return the results by name."""
    if len(tasks) <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
