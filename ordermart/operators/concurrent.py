"""Run independent Spark jobs at the same time.

Spark's scheduler accepts jobs from several driver threads and runs their
tasks side by side, so independent writes (the seven staging tables, the six
dimensions) do not wait for each other's stragglers.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_concurrently(jobs: dict[str, Callable[[], T]], max_workers: int = 8) -> dict[str, T]:
    """Run each callable in its own driver thread; results keyed like ``jobs``.

    The first failure is raised after all submitted jobs have finished.
    """
    with ThreadPoolExecutor(max_workers=max(1, min(max_workers, len(jobs)))) as pool:
        futures = {name: pool.submit(job) for name, job in jobs.items()}
        return {name: future.result() for name, future in futures.items()}
