"""Bound the memory usage of Python workers, regardless of how much data a task processes."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from threading import Lock
from typing import TypeVar

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spanlake.session import temporary_settings

BATCH_BYTES = 4 * 2**20

Batch = TypeVar("Batch", pa.RecordBatch, pa.Array)

_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": str(BATCH_BYTES)}
_LOCK = Lock()
_ACTIVE_CONTEXT_COUNTS: Counter[SparkSession] = Counter()
_CONF_OVERRIDES: dict[SparkSession, ExitStack] = {}


@contextmanager
def limit_arrow_batch_size(spark: SparkSession) -> Iterator[None]:
    """Within this context, flush each Arrow batch to the Python worker once it reaches `BATCH_BYTES`.

    Contexts may overlap across threads. The session's original setting is restored when the last one exits.
    """
    with _LOCK:
        _CONF_OVERRIDES.setdefault(spark, ExitStack()).enter_context(
            temporary_settings(spark, _BATCH_CONF)
        )
        _ACTIVE_CONTEXT_COUNTS[spark] += 1
    try:
        yield
    finally:
        with _LOCK:
            _ACTIVE_CONTEXT_COUNTS[spark] -= 1
            if not _ACTIVE_CONTEXT_COUNTS[spark]:
                del _ACTIVE_CONTEXT_COUNTS[spark]
                _CONF_OVERRIDES.pop(spark).close()


@contextmanager
def release_arrow_memory() -> Iterator[None]:
    """Return memory that Arrow frees within this context to the operating system. For use inside a task.

    Arrow's default allocator would retain it, and Python workers are reused by all later stages.
    """
    default_pool = pa.default_memory_pool()
    default_pool.release_unused()
    pa.set_memory_pool(pa.system_memory_pool())
    try:
        yield
    finally:
        pa.system_memory_pool().release_unused()
        pa.set_memory_pool(default_pool)


def iter_with_memory_release(batches: Iterable[Batch]) -> Iterator[Batch]:
    """Yield a task's batches so that they are produced and consumed under `release_arrow_memory`."""
    with release_arrow_memory():
        yield from batches


def map_in_arrow_with_memory_release(
    df: DataFrame,
    func: Callable[..., Iterator[pa.RecordBatch]],
    schema: StructType | str,
) -> DataFrame:
    """Apply `func` with `mapInArrow`, running it under `release_arrow_memory`."""
    return df.mapInArrow(
        lambda batches: iter_with_memory_release(func(batches)), schema
    )
