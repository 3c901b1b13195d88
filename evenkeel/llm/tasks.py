"""Helpers for running Python functions on Arrow batches while limiting worker memory.

Python workers use memory outside the executor's JVM heap and are reused across stages. By default, each worker
retains the peak memory of any task it has run, and a batch of ten thousand texts can be arbitrarily large.
"""

from __future__ import annotations

import ctypes
import gc
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 4 << 20

Batches = Iterator[pa.RecordBatch]


def _limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Set the session's maximum Arrow batch size in bytes, unless it is already configured."""
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def release_memory() -> None:
    """Release unused memory held by the Arrow and C allocators to the operating system."""
    gc.collect(1)
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.CDLL(None), "malloc_trim", None):
        malloc_trim(0)


def _with_memory_release(results: Iterable) -> Iterator:
    try:
        yield from results
    finally:
        release_memory()


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Apply ``func`` with ``mapInArrow``, limiting batch size in bytes and releasing memory when each task ends."""
    _limit_arrow_batch_bytes(df.sparkSession)
    return df.mapInArrow(lambda batches: _with_memory_release(func(batches)), schema)


def map_values(
    column: str | Column, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply ``func`` to a column as an Arrow UDF, with the same memory handling as ``map_batches``."""

    def apply_to_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return _with_memory_release(map(func, batches))

    _limit_arrow_batch_bytes(SparkSession.active())
    return F.arrow_udf(apply_to_batches, return_type)(column)
