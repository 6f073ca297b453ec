"""Submit independent Spark writes together.

Spark schedules jobs from several driver threads at once, so small
independent writes (empty tables, dimensions, one batch's outputs) share the
cluster instead of queueing one after another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor


def run_together(*actions: Callable[[], object]) -> list[object]:
    """Run the actions concurrently and return their results; the first error is raised."""
    if len(actions) <= 1:
        return [a() for a in actions]
    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [pool.submit(a) for a in actions]
        return [f.result() for f in futures]
