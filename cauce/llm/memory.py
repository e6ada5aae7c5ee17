"""What a Python worker keeps from task to task, and how to free it.

Spark reuses its Python processes, also for other jobs. A task that needs much
memory first drops what earlier ones left behind to work faster.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable

import pyarrow as pa

_kept: list[Callable[[], None]] = []


def can_free(clear: Callable[[], None]) -> None:
    """Have ``clear`` called once, when memory is needed."""
    _kept.append(clear)


def free() -> None:
    """Drop everything kept for speed and return the memory to the system."""
    if not _kept:
        return
    while _kept:
        _kept.pop()()
    gc.collect()
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim:
        trim(0)
