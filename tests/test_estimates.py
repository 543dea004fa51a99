"""Approximate queries stay within their documented error bounds."""

import numpy as np
import pandas as pd
import pytest

from gleanery.operators.common.quantiles import SKETCH_SIZE, column_quartiles
from gleanery.plans import cleaning, profiling, retrieval
from tests.naive import documents
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(params=["data_dir", "odd_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_valid_quartiles(row, values: pd.Series):
    for name, probability in {"q1": 0.25, "median": 0.5, "q3": 0.75}.items():
        assert (values == row[name]).any()
        assert (values < row[name]).sum() <= (probability + 0.001) * len(values) + 1
        assert (values <= row[name]).sum() >= (probability - 0.001) * len(values) - 1


def test_column_profile(spark, folder):
    readings = pd.read_parquet(f"{folder}/station_readings.parquet").drop(
        columns="row_id"
    )
    profile = collect_rows(profiling.approx_column_profile(spark, folder))
    assert sorted(row["column_name"] for row in profile) == sorted(readings)
    for row in profile:
        values = readings[row["column_name"]].dropna()
        assert (row["value_count"], row["null_count"]) == (
            len(values),
            len(readings) - len(values),
        )
        assert row["distinct_estimate"] == pytest.approx(
            values.nunique(), rel=0.05, abs=2
        )
        if pd.api.types.is_numeric_dtype(values):
            assert_valid_quartiles(row, values)
        else:
            assert row["median"] is None


def test_quartile_error_is_bounded_when_input_far_exceeds_sketch_size(spark):
    df = spark.range(0, 100 * SKETCH_SIZE, 1, 16).selectExpr(
        "exp(randn(1) * 3) + id AS x"
    )
    assert_valid_quartiles(
        column_quartiles(df, ["x"], exact=False).first(), df.toArrow()["x"].to_pandas()
    )


def test_impute_and_clip(spark, folder):
    subscribers = pd.read_parquet(f"{folder}/subscribers.parquet").set_index("row_id")
    cells = cleaning.approx_impute_and_clip(spark, folder).toPandas()
    assert len(cells) == 3 * len(subscribers)
    for name, column in cells.groupby("column_name"):
        values = subscribers[name][column.row_id]
        stats = column.iloc[0]
        if values.notna().any():
            assert_valid_quartiles(stats, values.dropna())
        iqr_margin = 1.5 * (stats.q3 - stats.q1)
        np.testing.assert_array_equal(column.original, values)
        np.testing.assert_allclose(
            column.cleaned,
            values.clip(stats.q1 - iqr_margin, stats.q3 + iqr_margin).fillna(
                stats["median"]
            ),
        )


@pytest.mark.parametrize("cells_per_region", [1_024, 5])
def test_nearest_chunks(spark, folder, monkeypatch, cells_per_region):
    monkeypatch.setattr(
        "gleanery.operators.retrieval.approximate.CELLS_PER_REGION", cells_per_region
    )
    monkeypatch.setattr(
        "gleanery.operators.retrieval.approximate.VECTORS_PER_GROUP", 100
    )
    hits = collect_rows(retrieval.approx_nearest_chunks(spark, folder))
    chunk_vectors = {
        (row["document_id"], row["chunk_index"]): row["embedding"]
        for row in documents.build_chunk_index(folder)
    }
    query_vectors = {
        row["request_id"]: documents.embed(row["request_text"])
        for row in documents.load_questions(folder)
    }
    kth_distances = {
        row["request_id"]: row["distance"] for row in documents.nearest_chunks(folder)
    }

    distinct_hits = {
        (hit["request_id"], hit["document_id"], hit["chunk_index"]) for hit in hits
    }
    assert len(distinct_hits) == len(hits) == 5 * len(query_vectors)
    for hit in hits:
        difference = (
            query_vectors[hit["request_id"]]
            - chunk_vectors[hit["document_id"], hit["chunk_index"]]
        )
        assert hit["distance"] == pytest.approx(difference @ difference)
    assert (
        np.mean(
            [hit["distance"] <= kth_distances[hit["request_id"]] + 1e-6 for hit in hits]
        )
        >= 0.9
    )
    assert_same_rows(collect_rows(retrieval.approx_nearest_chunks(spark, folder)), hits)
