"""Run independent Spark actions at the same time.

Spark schedules jobs submitted from several driver threads side by side, so
independent writes or checks fill the cluster instead of waiting on each
other's stragglers and driver-side commit work.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

R = TypeVar("R")


def run_all(tasks: dict[str, Callable[[], R]], max_workers: int = 4) -> dict[str, R]:
    """Run the callables concurrently; return their results by name.

    The first error is raised after all callables have finished."""
    if len(tasks) <= 1 or max_workers <= 1:
        return {name: fn() for name, fn in tasks.items()}
    with ThreadPoolExecutor(max_workers=min(max_workers, len(tasks))) as pool:
        futures = {name: pool.submit(fn) for name, fn in tasks.items()}
        return {name: f.result() for name, f in futures.items()}
