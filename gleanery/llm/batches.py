"""Pass texts to NumPy in size-bounded slices and attach the results to their source rows."""

import uuid
from collections.abc import Callable, Iterable, Iterator
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.execution import join_large, repartition_if_small
from gleanery.llm.ragged import slices_by_weight

SLICE_BYTES = 1 << 20
SLICE_ROWS = 8192

# Spark's defaults suit short rows. With long texts they consume off-heap memory, which is scarce on executors.
LONG_TEXT_SETTINGS = {
    # Several copies of each batch are held in memory, in the JVM and in Python.
    "spark.sql.execution.arrow.maxBytesPerBatch": "1m",
    # Vectored reads of a mounted file retain buffers as large as a column chunk.
    "parquet.hadoop.vectored.io.enabled": "false",
}


def sanitize_text(column_name: str = "text") -> Column:
    """Return the column as valid UTF-8, replacing nulls with empty strings."""
    return make_valid_utf8(coalesce(col(column_name).cast("string"), lit("")))


def doc_key() -> Column:
    """Build a composite key that identifies documents even with null or duplicate ids. Only duplicate rows share it."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    )


def _limit_buffer_sizes(spark: SparkSession) -> None:
    """Apply each of the ``LONG_TEXT_SETTINGS`` that is not already set on the session."""
    for name, value in LONG_TEXT_SETTINGS.items():
        if all(
            spark.conf.get(key, None) is None for key in (name, f"spark.hadoop.{name}")
        ):
            spark.conf.set(name, value)


def repartition_small_corpus(docs: DataFrame) -> DataFrame:
    """Repartition a corpus of a few megabytes across the cores. A larger one keeps its input splits, with no shuffle."""
    _limit_buffer_sizes(docs.sparkSession)
    return repartition_if_small(docs, light_work=True)


def temp_column_name() -> str:
    """Generate a temporary column name that does not collide with any input column."""
    return f"helper_{uuid.uuid4().hex}"


def arrow_schema(ddl: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(ddl))


def slice_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield slices of at most ``SLICE_ROWS`` rows and ``max_bytes`` of ``text``. A longer text gets its own slice.

    Slices span batch boundaries, so they depend only on the rows and not on how Spark batched them.
    """
    remainder = None
    for batch in filter(len, batches):
        rows = batch if remainder is None else pa.concat_batches([remainder, batch])
        weights = np.maximum(
            pc.binary_length(rows["text"]).to_numpy(), -(-max_bytes // SLICE_ROWS)
        )
        *full_slices, remainder = (
            rows[row_slice] for row_slice in slices_by_weight(weights, max_bytes)
        )
        yield from full_slices
    if remainder is not None:
        yield remainder
    # Workers are reused, and Arrow's allocator would otherwise retain the peak memory of earlier tasks.
    pa.default_memory_pool().release_unused()


def map_text_partitions(
    func: Callable[[Iterator[pa.Array]], Iterable[Any]],
    ddl: str,
    text: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a struct with schema ``ddl``. ``func`` takes a task's text slices and yields columns for each."""
    _limit_buffer_sizes(SparkSession.active())
    schema = arrow_schema(ddl)

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        slices = slice_batches(
            (pa.record_batch({"text": texts}) for texts in batches), max_bytes
        )
        for columns in func(rows["text"] for rows in slices):
            yield pa.record_batch(list(columns), schema=schema).to_struct_array()

    # The UDF is pure. It is marked nondeterministic only to stop the optimizer from inlining it at each use of its result.
    return arrow_udf(process_batches, StructType.fromDDL(ddl)).asNondeterministic()(
        text
    )


def map_text_slices(
    func: Callable[[pa.Array], Any],
    ddl: str,
    text: Column,
    max_bytes: int = SLICE_BYTES,
) -> Column:
    """Map each text to a struct with schema ``ddl``. ``func`` takes one slice of texts and returns its output columns."""
    return map_text_partitions(lambda slices: map(func, slices), ddl, text, max_bytes)


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add a column for each field of ``struct``, evaluating the struct only once."""
    temp_col = temp_column_name()
    struct_df = df.withColumn(temp_col, struct)
    fields = struct_df.schema[temp_col].dataType.names
    return struct_df.withColumns(
        {field: col(temp_col)[field] for field in fields}
    ).drop(temp_col)


def left_join_results(
    docs: DataFrame, results: DataFrame, key: Column | None = None
) -> DataFrame:
    """Left join ``results``, which must have at most one row per ``key``. Unmatched documents get nulls."""
    key_col = temp_column_name()
    result_col = temp_column_name()
    packed = results.select(
        col("key").alias(key_col),
        F.struct(*results.drop("key").columns).alias(result_col),
    )
    joined = join_large(
        docs.withColumn(key_col, doc_key() if key is None else key),
        packed,
        key_col,
        "left",
    )
    return with_struct_fields(joined, col(result_col)).drop(key_col, result_col)
