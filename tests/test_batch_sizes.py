"""Jobs send small batches to Python workers, even on a SparkSession the library did not configure."""

import pytest
from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import collection
from gleanery.operators.retrieval.index import build_index
from gleanery.sources.tables import conform_to_schema
from tests.memory import MB, measure_max_batch_bytes, make_default_session

BODY_EXPR = "binary(repeat('x', 10000)) AS body"


def make_large_rows_df(
    spark: SparkSession, table_name: str, *columns: str
) -> DataFrame:
    return conform_to_schema(
        make_default_session(spark)
        .range(400 * spark.sparkContext.defaultParallelism)
        .selectExpr(*columns),
        table_name,
    )


def stop_with_batch_size(rows: DataFrame, *_) -> None:
    raise InterruptedError(measure_max_batch_bytes(rows))


def test_collect_archives_uses_small_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(collection, "archive_runs", stop_with_batch_size)
    with pytest.raises(InterruptedError) as exc_info:
        collection.collect(
            warehouse,
            make_large_rows_df(
                spark, "dataset_archives", "id AS archive_id", BODY_EXPR
            ),
        )
    assert exc_info.value.args[0] < 2 * MB


def test_build_index_uses_small_batches(spark):
    documents = make_large_rows_df(
        spark,
        "library_docs",
        "id AS document_id",
        "'a' AS title",
        "repeat('x', 10000) AS content",
    )
    assert measure_max_batch_bytes(build_index(documents).select("text")) < 2 * MB


def test_summarize_feeds_uses_small_batches(spark, warehouse, monkeypatch):
    monkeypatch.setattr(collection, "validate_payloads", stop_with_batch_size)
    with pytest.raises(InterruptedError) as exc_info:
        collection.summarize_feeds(
            warehouse,
            make_large_rows_df(spark, "api_payloads", "id AS payload_id", BODY_EXPR),
        )
    assert exc_info.value.args[0] < 2 * MB
