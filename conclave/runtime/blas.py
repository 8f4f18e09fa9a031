"""Limit NumPy's BLAS to one thread on the driver, as Spark does for its Python workers.

Driver-side matrices are only as large as the model, so extra threads offer little speedup. OpenBLAS threads also
busy-wait, which can make operations many times slower when competing for CPU with executors or concurrent fits.
"""

import ctypes
import threading
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache
from typing import NamedTuple

from numpy.linalg import lapack_lite

# Symbol names for the thread count getter and setter in NumPy's bundled OpenBLAS and in system builds.
SYMBOL_TEMPLATES = (
    "scipy_openblas_{}_num_threads64_",
    "scipy_openblas_{}_num_threads",
    "openblas_{}_num_threads",
)

_lock = threading.Lock()
_saved_thread_counts = []


class ThreadController(NamedTuple):
    get: Callable[[], int]
    set: Callable[[int], object]


@cache
def threads() -> ThreadController:
    """Return the thread controller for NumPy's OpenBLAS, or a no-op controller for other BLAS libraries."""
    library = ctypes.CDLL(lapack_lite.__file__)
    for template in SYMBOL_TEMPLATES:
        if hasattr(library, template.format("set")):
            return ThreadController(
                library[template.format("get")], library[template.format("set")]
            )
    return ThreadController(lambda: 1, lambda count: None)


@contextmanager
def single_threaded() -> Iterator[None]:
    """Temporarily limit OpenBLAS to one thread.

    Contexts may overlap, including across threads. The original thread count is restored when the last one exits.
    """
    with _lock:
        _saved_thread_counts.append(threads().get())
        threads().set(1)
    try:
        yield
    finally:
        with _lock:
            threads().set(_saved_thread_counts.pop())
