"""Queries on empty tables return empty or zero-valued results instead of failing."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from gleanery.plans.directory import named_queries


@pytest.fixture(scope="module")
def empty_dir(odd_dir, tmp_path_factory) -> str:
    output_dir = tmp_path_factory.mktemp("empty-tables")
    for path in Path(odd_dir).iterdir():
        pq.write_table(
            pq.read_table(path)[: None if path.stem == "user_requests" else 0],
            output_dir / path.name,
        )
    return str(output_dir)


@pytest.mark.parametrize(
    ("name", "row_count"),
    [
        ("missing_stats", 19),
        ("describe_table", 19),
        ("approx_column_profile", 19),
        ("correlation_matrix", 64),
        ("trend_volatility", 3),
        ("roc_auc", 14),
        ("corpus_dashboard", 4),
        ("answer_questions", 10),
        ("fill_dates", 0),
        ("approx_nearest_chunks", 0),
        ("daily_collection_run", 0),
    ],
)
def test_row_count(spark, empty_dir, name, row_count):
    assert len(named_queries()[name](spark, empty_dir).collect()) == row_count
