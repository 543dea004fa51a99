"""Quantiles, ordering and request scans stay exact on skewed data and on the large-table code paths."""

import functools
import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col, when

from gleanery.execution import broadcast_if_small, join_large, materialize_statistics
from gleanery.operators.cleaning.encoding import factorize, label_encode
from gleanery.operators.common.ordering import (
    Order,
    forward_backward_fill,
    with_row_number,
    with_running_sum,
)
from gleanery.operators.common.quantiles import QUARTILES, exact_quantiles
from gleanery.plans.directory import named_queries
from tests.support import (
    assert_same_rows,
    make_timestamp,
    collect_rows,
    table,
    collect_column,
)


def test_quantiles_are_exact_for_edge_case_distributions(spark):
    rng = np.random.default_rng(1)
    groups = {
        "normal": rng.normal(size=5_001),
        "dense cluster far from zero": 1e9 + rng.normal(size=5_000) * 1e-5,
        "tiny with a heavy tail": 10.0 ** rng.uniform(-30, -6, size=1_000),
        "a third is one value": np.concatenate(
            [np.zeros(1_000), rng.exponential(size=2_000)]
        ),
        "huge": np.array([-1.7e308, -1e300, 1e300, 1.1e300, 1.7e308]),
        "single": np.array([4.0]),
    }
    pdf = pd.concat(
        pd.DataFrame({"name": name, "value": values}) for name, values in groups.items()
    )
    actual = exact_quantiles(spark.createDataFrame(pdf), ["name"], QUARTILES).collect()
    assert len(actual) == len(groups)
    for row in actual:
        assert row.value_count == len(groups[row.name])
        expected = np.quantile(groups[row.name], [0.25, 0.5, 0.75])
        np.testing.assert_allclose([row.q1, row.median, row.q3], expected, rtol=1e-15)


def test_running_sum_spans_range_partitions_with_skewed_and_null_keys(spark):
    df = spark.range(30_000).selectExpr(
        "id * id AS key", "id % 5 AS amount", "nullif(id % 3 * id % 7, 0) AS part"
    )
    summed_df = with_running_sum(
        df, "total", col("amount"), Order(df, "key", descending=True), per=["part"]
    )
    pdf = summed_df.toPandas().sort_values("key", ascending=False)
    assert (
        pdf.total.tolist() == pdf.groupby("part", dropna=False).amount.cumsum().tolist()
    )


def test_range_partitions_are_balanced_for_skewed_keys(spark):
    df = spark.range(30_000).selectExpr("exp(id / 100) AS key")
    sizes = (
        Order(df, "key").with_range(df).groupBy("_range").count().toPandas()["count"]
    )
    assert sizes.sum() == 30_000
    assert sizes.max() < 10 * sizes.mean()


def test_with_row_number_handles_empty_input(spark):
    df = spark.range(0)
    assert with_row_number(df, "position", Order(df, "id")).count() == 0


@pytest.mark.parametrize("known", [[], [2_500], [0, 4_999], [700, 701, 3_000]])
def test_fills_gaps_spanning_range_partitions(spark, known):
    value = when(col("id").isin(known), col("id"))
    filled_df = forward_backward_fill(
        spark.range(5_000).repartition(5), {"value": value}, "id"
    )
    expected = [
        max((k for k in known if k <= i), default=min(known, default=None))
        for i in range(5_000)
    ]
    assert collect_column(filled_df, "value", "id") == expected


def test_only_small_dataframes_are_broadcast(spark):
    def has_broadcast_hint(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString()

    assert has_broadcast_hint(
        broadcast_if_small(materialize_statistics(spark.range(10_000)))
    )
    assert not has_broadcast_hint(
        broadcast_if_small(materialize_statistics(spark.range(10_001)))
    )
    large_df = spark.range(10**12)
    small_df = spark.range(100)
    assert has_broadcast_hint(join_large(large_df, small_df, "id"))
    assert not has_broadcast_hint(
        join_large(
            large_df, small_df.selectExpr("id", "repeat('x', 700000) AS text"), "id"
        )
    )


def test_encoding_matches_pandas_for_large_dictionary_with_hot_key(
    spark, nothing_is_small
):
    df = spark.range(600).selectExpr(
        "id AS row_id", "if(id % 3 = 1, null, string(id * 7 % 250)) AS `a.b`"
    )
    texts = pd.Series(collect_column(df, "a.b", "row_id")).fillna("missing")
    assert (
        collect_column(factorize(df, ["a.b"]), "a.b", "row_id")
        == pd.factorize(texts)[0].tolist()
    )
    assert (
        collect_column(label_encode(df, ["a.b"]), "a.b", "row_id")
        == pd.factorize(texts, sort=True)[0].tolist()
    )


@pytest.mark.parametrize(
    "name",
    "search_documents highlight_evidence rename_documents box_stats rate_by_category documents_per_category".split(),
)
def test_results_do_not_depend_on_size_checks(spark, odd_dir, request, name):
    expected = collect_rows(named_queries()[name](spark, odd_dir))
    request.getfixturevalue("nothing_is_small")
    assert_same_rows(collect_rows(named_queries()[name](spark, odd_dir)), expected)


def generate_colliding_names(seed: int) -> list[str]:
    rng = random.Random(seed)
    stems = ["a", "a", "a", "a_", "a1", "a_0", "", ".", "a.b"]

    def generate_name() -> str:
        numbers = rng.choices(
            [1, 1, 2, 3, 10, rng.randint(1, 60)], k=rng.choice([0, 0, 1, 1, 2, 3])
        )
        return (
            "_".join([rng.choice(stems), *map(str, numbers)]) + rng.choice([".txt", ""])
            or "a"
        )

    return [generate_name() for _ in range(2_000)]


def make_uploads_df(spark, names):
    rows = [
        dict(
            upload_id=-i,
            submitted_at=make_timestamp(1, second=i),
            file_name=name,
            body=b"x",
        )
        for i, name in enumerate(names)
    ]
    return table(spark, "uploads", rows)
