"""What a Python worker holds between tasks."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator

import pyarrow as pa


def give_back() -> None:
    """Return memory that was freed to the system.

    Spark keeps a worker for later tasks, of other jobs too. Without this it would go on holding as much as its
    largest task took, next to the executor's own memory.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # of the GNU C library only
    if trim:
        trim(0)


def giving_back(work: Callable[[Iterator], Iterator]) -> Callable[[Iterator], Iterator]:
    """``work`` on a task's batches, which returns freed memory to the system when the task ends."""

    def run(batches: Iterator) -> Iterator:
        yield from work(batches)
        give_back()

    return run
