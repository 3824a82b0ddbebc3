"""Submit independent Spark actions from several threads.

Spark runs jobs submitted from different threads of one application at the
same time, so independent table builds and writes can share the cluster
instead of queueing behind each other.  Results come back in input order;
the first failure is raised after all submitted work has finished.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

K = TypeVar("K")
V = TypeVar("V")

DEFAULT_THREADS = 4


def run_all(tasks: Iterable[tuple[K, Callable[[], V]]], threads: int = DEFAULT_THREADS) -> dict[K, V]:
    """Run ``(name, action)`` pairs concurrently; return ``{name: result}`` in input order."""
    tasks = list(tasks)
    if len(tasks) <= 1 or threads <= 1:
        return {name: action() for name, action in tasks}
    with ThreadPoolExecutor(max_workers=min(threads, len(tasks))) as pool:
        futures = [(name, pool.submit(action)) for name, action in tasks]
        errors = [f.exception() for _, f in futures]
    for error in errors:
        if error is not None:
            raise error
    return {name: f.result() for name, f in futures}
