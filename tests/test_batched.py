"""Row-wise UDFs receive small batches and convert large ones to Python objects one slice at a time."""

import pyarrow as pa
from pyspark.sql import functions as F

from gleanery.functions.batched import map_rows
from gleanery.operators.common.groups import deduplicate_by_id
from tests.memory import (
    MB,
    measure_max_batch_bytes,
    make_default_session,
    measure_peak_memory,
)


def test_map_rows_processes_large_batch_in_order_with_bounded_memory(
    spark, monkeypatch
):
    captured_funcs, arrow_udf = [], F.arrow_udf
    monkeypatch.setattr(
        F,
        "arrow_udf",
        lambda func, return_type: captured_funcs.append(func)
        or arrow_udf(func, return_type),
    )
    map_rows(str.split, "array<string>", "text", "separator")
    texts = [None if i % 7 == 0 else f"{i:04}," * 200 for i in range(4_001)]
    columns = pa.array(texts), pa.array([","] * len(texts))
    results, peak_bytes = measure_peak_memory(lambda: captured_funcs[0](*columns))
    assert results.to_pylist() == [text and text.split(",") for text in texts]
    assert peak_bytes < 10 * MB


def test_deduplicated_rows_reach_python_in_small_batches(spark):
    raw_df = make_default_session(spark).range(
        400 * spark.sparkContext.defaultParallelism
    )
    assert (
        measure_max_batch_bytes(
            deduplicate_by_id(
                raw_df.selectExpr("id", "repeat('x', 10000) AS body"), "id"
            )
        )
        < 2 * MB
    )
