"""Running independent Spark jobs of one plan at the same time.

Spark schedules jobs submitted from several threads concurrently, so writes that do not
depend on each other (the three aggregate tables, the report exports) share the cluster
instead of queueing behind one another.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

T = TypeVar("T")


def run_together(*steps: Callable[[], T]) -> list[T]:
    """Run the steps on separate threads; return their results in order, re-raising the first error."""
    if len(steps) <= 1:
        return [step() for step in steps]
    with ThreadPoolExecutor(max_workers=len(steps)) as pool:
        futures = [pool.submit(step) for step in steps]
        return [f.result() for f in futures]
