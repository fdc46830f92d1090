"""Intermediate tables in the folder that all executors share, and the memory of Python tasks."""

from __future__ import annotations

import ctypes

import pyarrow as pa
from pyspark.sql import DataFrame

from medtally.session import new_run_dir


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` under ``spark.checkpoint.dir`` and read it back.

    Cuts the lineage, survives lost executors, and tells Spark the table's true
    size, so that it broadcasts the table in later joins only if it is small.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_memory() -> None:
    """Give freed memory back to the system at the end of a task.

    Python processes live on and serve later stages, beside a JVM that may need the room.
    """
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # glibc only
    if trim is not None:
        trim(0)
