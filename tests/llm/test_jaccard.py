import itertools
import random
from fractions import Fraction

import pytest

from gleanery.errors import GleaneryError
from gleanery.execution import create_local_dataframe
from gleanery.llm import jaccard
from gleanery.llm.components import connected_components
from gleanery.llm.jaccard import drop_near_duplicates, jaccard_join
from gleanery.llm.neighbourhoods import find_neighbourhoods
from gleanery.llm.queries import near_duplicate_components
from gleanery.llm.shingles import JaccardCriterion
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    mutate_text,
    make_doc_rows,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, collect_rows, stored_rows, collect_column


def brute_force_components(rows, width, threshold):
    shingle_sets, (numerator, denominator) = (
        {},
        Fraction(str(threshold)).as_integer_ratio(),
    )
    for row in rows:
        words = split_words(ascii_lower(row["text"]))
        starts = range(max(len(words) - width + 1, bool(words)))
        shingle_sets[row["doc_id"]] = {
            " ".join(words[start : start + width]) for start in starts
        }
    components, degrees = {doc_id: {doc_id} for doc_id in shingle_sets}, dict.fromkeys(
        shingle_sets, 0
    )
    for (a, left), (b, right) in itertools.combinations(shingle_sets.items(), 2):
        if (overlap := len(left & right)) and overlap * denominator >= numerator * (
            len(left) + len(right) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            components |= dict.fromkeys(merged := components[a] | components[b], merged)
    return [
        {
            "doc_id": doc_id,
            "n_shingles": len(shingles),
            "component_id": min(components[doc_id]),
            "n_links": degrees[doc_id],
        }
        for doc_id, shingles in shingle_sets.items()
    ]


def make_near_duplicate_corpus():
    """Build a corpus with near-duplicates around each threshold, a chain spanning size bands, and shared boilerplate."""
    texts = [
        mutate_text(generate_text(size, size), (size, n), n % 6)
        for size in (8, 30, 64, 95, 140, 400)
        for n in range(14)
    ]
    texts += [
        " ".join(generate_text("chain", 150).split()[:size])
        for size in range(1, 150, 2)
    ]
    texts += [
        f"{generate_text('passage', 60)} {generate_text(n, 3 + n)}" for n in range(30)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "two words"]
    random.Random(0).shuffle(texts)
    return make_doc_rows(texts)


@pytest.mark.parametrize(
    ("width", "threshold", "block_sets"),
    [(3, 0.9, 512), (5, 0.8, 4), (1, 0.4, 30), (2, 1.0, 9)],
)
def test_jaccard_join_matches_brute_force(spark, width, threshold, block_sets):
    result_df = jaccard_join(
        documents(spark, make_near_duplicate_corpus()),
        JaccardCriterion(width, threshold),
        block_sets,
    )
    assert_same_rows(
        collect_rows(result_df),
        brute_force_components(make_near_duplicate_corpus(), width, threshold),
    )


def test_components_are_unchanged_when_link_counting_is_disabled(spark):
    result_df = jaccard_join(
        documents(spark, make_near_duplicate_corpus()), block_sets=2, count_links=False
    )
    expected = [
        row | {"n_links": None if row["n_links"] else 0}
        for row in brute_force_components(make_near_duplicate_corpus(), 5, 0.8)
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_chain_splits_into_small_neighbourhoods_without_losing_links(
    spark, monkeypatch
):
    words = generate_text("long chain", 1_000).split()
    captured = []
    chain_rows = make_doc_rows(
        " ".join(words[start : start + 100]) for start in range(0, 900, 2)
    )
    monkeypatch.setattr(
        jaccard,
        "find_neighbourhoods",
        lambda *args: captured.append(find_neighbourhoods(*args)) or captured[0],
    )
    assert_same_rows(
        collect_rows(
            jaccard_join(documents(spark, chain_rows), JaccardCriterion(3, 0.9), 16)
        ),
        brute_force_components(chain_rows, 3, 0.9),
    )
    assert (
        max(
            row["count"]
            for row in captured[0].groupBy("neighbourhood").count().collect()
        )
        < 50
    )


def test_query_matches_brute_force_on_stored_documents(spark, data_dir):
    expected = brute_force_components(stored_rows(data_dir, "documents"), 3, 0.9)
    assert_same_rows(collect_rows(near_duplicate_components(spark, data_dir)), expected)


def test_deduplication_keeps_one_row_per_component(spark, nothing_is_small):
    text_a = generate_text(1, 200)
    text_b = generate_text(2, 200)
    rows = [
        (7, text_a),
        (3, text_a + " more"),
        (None, text_a),
        (5, text_b),
        (5, text_b),
        (8, ""),
        (9, None),
        (9, "own"),
    ]
    deduplicated_df = drop_near_duplicates(
        documents(spark, [{"doc_id": doc_id, "text": text} for doc_id, text in rows])
    )
    assert collect_column(deduplicated_df, "doc_id", "doc_id") == [3, 5, 8, 9, 9]


def test_finds_chain_and_star_components_spanning_multiple_tasks(spark):
    pairs = (
        [(n, n + 1) for n in range(300)]
        + [(1000, n) for n in range(1001, 1200)]
        + [(-5, -5)]
    )
    edges_df = create_local_dataframe(
        spark, [{"a": a, "b": b} for a, b in pairs], "a long, b long"
    ).repartition(12)
    components_df = (
        connected_components(edges_df, edges_per_task=40)
        .groupBy("component")
        .agg({"node": "min", "*": "count"})
    )
    assert {
        row["min(node)"]: row["count(1)"] for row in collect_rows(components_df)
    } == {0: 301, 1000: 200, -5: 1}


@pytest.mark.parametrize(("width", "threshold"), [(0, 0.8), (5, 0), (5, 1.1)])
def test_rejects_invalid_width_or_threshold(width, threshold):
    with pytest.raises(GleaneryError):
        JaccardCriterion(width, threshold)
