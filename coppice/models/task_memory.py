"""Memory allocation settings for the tasks that train and pack trees."""

import sys
from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@contextmanager
def small_pages() -> Iterator[None]:
    """Temporarily disable huge page allocation in NumPy and Arrow.

    Short-lived arrays gain little from huge pages, and some virtual machines are very slow to allocate them.
    """
    core = np._core if int(np.__version__.split(".")[0]) >= 2 else np.core
    set_madvise_hugepage = getattr(core.multiarray, "_set_madvise_hugepage", bool)
    was_enabled = set_madvise_hugepage(False)
    previous_pool = pa.default_memory_pool()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        set_madvise_hugepage(was_enabled)
        pa.set_memory_pool(previous_pool)
