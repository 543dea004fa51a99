import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.decontamination import (
    MatchThresholds,
    decontaminate,
    find_contamination,
)
from gleanery.llm.queries import benchmark_contamination
from gleanery.llm.suffix_automaton import SuffixAutomaton
from gleanery.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    make_benchmark_df,
    collect_by_doc_id,
    documents,
    write_tables,
    make_doc_rows,
    generate_text,
    run_sql_statement,
)
from tests.support import assert_same_rows, collect_rows, collect_column

SEQUENCES = st.lists(st.integers(0, 2), max_size=14)
BENCHMARK_ITEM = "one two three four five six seven eight nine ten eleven twelve"


@settings(max_examples=300, database=None, deadline=None)
@given(st.lists(SEQUENCES, max_size=5), SEQUENCES)
def test_suffix_automaton_tracks_longest_match(sequences, tokens):
    def longest_match_length(end):
        starts = (
            start
            for start in range(end)
            if any(bytes(tokens[start:end]) in bytes(seq) for seq in sequences)
        )
        return end - next(starts, end)

    match_lengths = [length for _, length in SuffixAutomaton(sequences).stream(tokens)]
    assert match_lengths == [
        longest_match_length(end + 1) for end in range(len(tokens))
    ]


@pytest.fixture(scope="module")
def tangled(spark):
    """Build documents and a benchmark from a tiny vocabulary, so that items overlap, nest and repeat."""
    rng = random.Random(2)
    items = [
        " ".join(rng.choices(["é", "B"], k=length))
        for length in (7, 8, 9, 10, 10, 11, 15, 30, 30)
    ]
    items += [items[0], items[7][:11], "Two, words!", "nul", "...", None]
    texts = [
        "-".join(rng.choices(["é", "b", "É"], [10, 10, 1], k=80)) for _ in range(40)
    ] + EDGE_CASE_TEXTS
    return documents(spark, make_doc_rows(texts)), make_benchmark_df(
        spark, items, [*range(3, 13), 3, None, 100, 101, 102]
    )


def test_query_matches_reference_sql_on_overlapping_and_edge_case_items(
    spark, tangled, tmp_path
):
    docs, benchmark_df = tangled
    result_df = benchmark_contamination(
        spark, write_tables(tmp_path, documents=docs, benchmark=benchmark_df)
    )
    expected = run_sql_statement(
        "benchmark_contamination",
        documents=docs.toArrow(),
        benchmark=benchmark_df.toArrow(),
    )
    assert sum(row["n_items"] > 1 for row in expected) > 5
    assert_same_rows(collect_rows(result_df), expected)


def test_sharded_benchmark_matches_unsharded_and_scans_corpus_once(tangled, new_events):
    assert collect_by_doc_id(
        find_contamination(*tangled, shard_bytes=50)
    ) == collect_by_doc_id(find_contamination(*tangled))
    plans = [event.get("physicalPlanDescription", "") for event in new_events()]
    # Expect one corpus scan covering all shards and one for the unsharded baseline.
    assert sum("on_texts(" in plan and "doc_id" in plan for plan in plans) == 2


def test_hit_ranges_match_brute_force_window_search(tangled):
    def tokenize(text):
        return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", ascii_lower(text))

    items = [tokenize(row.text) for row in tangled[1].collect()]
    windows = [
        item[start : start + 10]
        for item in items
        if item
        for start in range(max(1, len(item) - 9))
    ]
    for row in collect_rows(find_contamination(*tangled)):
        tokens = tokenize(row["text"])
        expected_ranges = (
            range(i, i + len(w))
            for w in windows
            for i in range(len(tokens))
            if tokens[i : i + len(w)] == w
        )
        assert {
            pos for hit in row["hit_ranges"] for pos in range(*hit.values())
        } == set().union(*expected_ranges)


def test_query_matches_reference_sql_on_stored_documents(spark, data_dir):
    tables = {
        name: read_table(spark, data_dir, name).toArrow()
        for name in ("documents", "benchmark")
    }
    expected = run_sql_statement("benchmark_contamination", **tables)
    assert_same_rows(collect_rows(benchmark_contamination(spark, data_dir)), expected)


def test_coverage_threshold_detects_partial_item_match(spark):
    docs = documents(
        spark,
        make_doc_rows(
            ["x two three four five six seven x", "x two three four five six x"]
        ),
    )
    assert collect_column(
        find_contamination(
            docs, make_benchmark_df(spark, [BENCHMARK_ITEM]), MatchThresholds(10, 0.5)
        ),
        "n_hit",
        "doc_id",
    ) == [6, 0]


@pytest.mark.parametrize("shard_bytes", [1000, 10])
def test_removes_contaminated_spans_and_drops_unrecoverable_documents(
    spark, shard_bytes
):
    filler = generate_text(1, 40, "cc")
    nested_item = BENCHMARK_ITEM.replace("seven", f"{BENCHMARK_ITEM} seven")
    texts = [
        f"{filler}: {BENCHMARK_ITEM.upper()}. End",
        f"Just {BENCHMARK_ITEM}",
        f"{filler} {nested_item}",
        filler,
        None,
    ]
    actual = collect_by_doc_id(
        decontaminate(
            documents(spark, make_doc_rows(texts)),
            make_benchmark_df(spark, [BENCHMARK_ITEM]),
            shard_bytes=shard_bytes,
        )
    )
    assert {doc_id: row["text"] for doc_id, row in actual.items()} == {
        0: f"{filler}: . End",
        3: filler,
        4: None,
    }


def test_empty_benchmark_leaves_text_unchanged(spark):
    docs = documents(spark, make_doc_rows(EDGE_CASE_TEXTS))
    assert (
        collect_column(
            find_contamination(docs, make_benchmark_df(spark, [])),
            "clean_text",
            "doc_id",
        )
        == EDGE_CASE_TEXTS
    )
