"""Helpers for measuring peak Python memory usage and Arrow batch sizes."""

import tracemalloc
from collections.abc import Callable
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from gleanery.execution import BATCH_SETTING

MB = 1 << 20


def measure_peak_memory(func: Callable[[], Any]) -> tuple[Any, int]:
    """Call `func` and return its result and the peak bytes allocated for its Python objects and NumPy arrays."""
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def make_default_session(spark: SparkSession) -> SparkSession:
    """Return a new session with the batch size config unset."""
    session = spark.newSession()
    session.conf.unset(BATCH_SETTING)
    return session


def measure_max_batch_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest Arrow batch that Spark sends to Python for `df`."""
    sizes_df = df.mapInArrow(
        lambda batches: (
            pa.record_batch({"size": [batch.nbytes]}) for batch in batches
        ),
        "size long",
    )
    return max(row.size for row in sizes_df.collect())
