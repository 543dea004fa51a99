"""Test that mined triplets match brute-force pairwise scoring and that bucketing prunes most pairs."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import expr, lit

from gleanery.errors import UnusableTableError
from gleanery.execution import create_local_dataframe
from gleanery.llm import length_buckets
from gleanery.llm.hard_negatives import MiningSettings, mine_hard_negatives
from gleanery.llm.length_buckets import (
    HIGHEST,
    LOWEST,
    Bucket,
    Focus,
    TopMatches,
    Points,
)
from tests.support import assert_same_rows, collect_rows

ANCHOR_FILTER = "vec_id % 3 = 0"


def make_embeddings_df(spark, rows):
    rows = (dict(zip(("vec_id", "embedding", "label"), row)) for row in rows)
    return create_local_dataframe(
        spark, rows, "vec_id long, embedding array<double>, label string"
    )


def brute_force_hard_negatives(rows, mining=MiningSettings()):
    valid_rows = (
        row
        for row in rows
        if None not in row and all(x is not None and math.isfinite(x) for x in row[1])
    )
    quantized = (
        (vec_id, (label, [math.floor(mining.scale * x) for x in vector]))
        for vec_id, vector, label in valid_rows
    )
    points = dict(sorted(quantized, reverse=True))
    for anchor in (vec_id for vec_id in points if vec_id % 3 == 0):
        label, vector = points[anchor]
        scores = {
            vec_id: sum(x * y for x, y in zip(vector, other))
            for vec_id, (_, other) in points.items()
            if vec_id != anchor
        }
        ranked_ids = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked_ids if points[vec_id][0] == label][
            : mining.positives
        ]:
            lower_bound, upper_bound = (
                mining.least_percent * scores[positive],
                mining.most_percent * scores[positive],
            )
            negatives = [
                vec_id
                for vec_id in ranked_ids
                if points[vec_id][0] != label
                and lower_bound <= 100 * scores[vec_id] <= upper_bound
            ]
            for rank, negative in enumerate(negatives[: mining.negatives], start=1):
                triplet = {
                    "anchor_id": anchor,
                    "positive_id": positive,
                    "rank": rank,
                    "negative_id": negative,
                }
                yield triplet | {
                    "positive_score": scores[positive],
                    "negative_score": scores[negative],
                }


@pytest.fixture(scope="module")
def rows():
    rng = np.random.default_rng(1)
    vectors = (
        (rng.normal(size=(240, 5)) * rng.lognormal(size=(240, 1))).round(1).tolist()
    )
    vectors[100:180] = [[1.0, 0.5, 0.0, 0.0, -1.0]] * 80
    base_rows = [
        (vec_id, vector, "aabc"[vec_id * 7 % 4])
        for vec_id, vector in enumerate(vectors)
    ]
    invalid_vectors = [None, [1.0, None], [math.nan], [math.inf, 1.0], [-math.inf]]
    edge_case_vectors = [
        [],
        [0.0] * 5,
        [2.0],
        [0.1] * 700,
        [-0.001] * 5,
        [3e4] * 5,
        [2e4 + 0.1] * 5,
        [3e4] * 5,
        *invalid_vectors,
    ]
    edge_case_rows = [
        (300 + i, vector, "ab"[i % 2]) for i, vector in enumerate(edge_case_vectors * 3)
    ]
    null_and_singleton_rows = [
        (None, [9.0], "a"),
        (600, [9.0], None),
        (603, [1.0, 1.0], "alone"),
    ]
    return [
        *base_rows,
        *edge_case_rows,
        *null_and_singleton_rows,
        *base_rows[:9],
        (3, [5.0], "z"),
    ]


@pytest.mark.parametrize(
    "mining",
    [
        MiningSettings(),
        MiningSettings(2, 7, least_percent=0, most_percent=100, scale=3),
    ],
)
@pytest.mark.parametrize("rows_per_block", [25, 100_000])
def test_triplets_match_brute_force_across_block_sizes_with_conflicting_column_names(
    spark, rows, monkeypatch, mining, rows_per_block
):
    monkeypatch.setattr("gleanery.llm.hard_negatives.ROWS_PER_BLOCK", rows_per_block)
    monkeypatch.setattr(length_buckets, "BUCKET_ROWS", 8)
    conflicting_columns = dict.fromkeys(
        "row vector is_anchor score rank band floors tile a.b".split(), lit("clash")
    )
    triplets_df = mine_hard_negatives(
        make_embeddings_df(spark, rows).withColumns(conflicting_columns),
        expr(ANCHOR_FILTER),
        mining,
    )
    expected = list(brute_force_hard_negatives(rows, mining))
    assert len(expected) > 500
    assert_same_rows(collect_rows(triplets_df), expected)


@pytest.mark.parametrize(
    "few", [[], [(0, None, "a")], [(1, [1.0], "a"), (2, [1.0], "b")], [(0, [], "a")]]
)
def test_returns_no_triplets_for_too_few_rows(spark, few):
    assert (
        collect_rows(
            mine_hard_negatives(make_embeddings_df(spark, few), expr(ANCHOR_FILTER))
        )
        == []
    )


def test_scores_are_exact_up_to_64_bits_and_raise_on_overflow(spark):
    large_norm_rows = [
        (0, [8e6 + 0.01, 1.0], "a"),
        (1, [8e6 + 0.02, 0.1], "a"),
        (2, [7e6 + 0.03, 0.3], "b"),
    ]
    assert_same_rows(
        collect_rows(
            mine_hard_negatives(
                make_embeddings_df(spark, large_norm_rows), expr(ANCHOR_FILTER)
            )
        ),
        [*brute_force_hard_negatives(large_norm_rows)],
    )
    with pytest.raises(UnusableTableError):
        mine_hard_negatives(make_embeddings_df(spark, [(0, [1e30], "a")]), lit(True))


SMALL_VECTORS = st.lists(
    st.lists(st.integers(-4, 4), min_size=3, max_size=3), min_size=1, max_size=12
)


def make_points(vectors):
    return Points.of(
        np.arange(len(vectors)),
        np.zeros(len(vectors), int),
        np.array(vectors, np.int64),
    )


@settings(max_examples=500, deadline=None, database=None)
@given(SMALL_VECTORS, SMALL_VECTORS, st.integers(-50, 50))
def test_pruning_keeps_all_vectors_meeting_min_score(
    vectors, anchor_vectors, min_score
):
    bucket = Bucket(make_points(vectors))
    anchors = make_points(anchor_vectors)
    min_cosines = bucket.least_cosines(
        anchors.lengths, np.full(len(anchor_vectors), min_score)
    )
    candidate_mask = (
        bucket.candidates(Focus.of(anchors), min_cosines) & (min_cosines <= 1)[:, None]
    )
    assert candidate_mask[anchors.vectors @ bucket.points.vectors.T >= min_score].all()


@pytest.mark.parametrize(
    "length_spread", [0.0, 1.0], ids=["by coordinates alone", "by lengths too"]
)
def test_search_prunes_most_pairs(length_spread):
    rng = np.random.default_rng(2)
    vectors = rng.normal(size=(20_000, 6))
    vectors *= (
        1000
        * rng.lognormal(0, length_spread, (20_000, 1))
        / np.linalg.norm(vectors, axis=1)[:, None]
    )
    points = make_points(vectors)
    anchors = points.take(np.arange(100))
    top_matches = TopMatches(np.full((100, 1), LOWEST), np.full((100, 1), HIGHEST), 3)
    assert (
        length_buckets.search(points, anchors, top_matches, same_label=True)
        < 0.2 * 100 * 20_000
    )
    scores = anchors.vectors @ points.vectors.T
    np.fill_diagonal(scores, -HIGHEST)
    assert (
        top_matches.matches()[2].tolist()
        == np.argsort(-scores, kind="stable")[:, :3].ravel().tolist()
    )
