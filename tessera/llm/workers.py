"""Python workers, which Spark keeps from one task to the next."""

from __future__ import annotations

import ctypes
import gc

import pyarrow as pa


def free_memory() -> None:
    """Hand memory that a finished task no longer uses back to the system, so
    that idle workers leave it to the rest of their executor."""
    gc.collect()
    pa.default_memory_pool().release_unused()
    # only the GNU C library keeps freed memory, and only it has this call
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
    if trim:
        trim(0)
