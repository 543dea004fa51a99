import random

import numpy as np
import pytest

from gleanery.llm import words
from gleanery.llm.queries import repeated_substrings
from gleanery.llm.substrings import remove_repeated_substrings
from gleanery.sources.tables import read_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    write_tables,
    mutate_text,
    make_doc_rows,
    generate_text,
    run_sql_statement,
    split_words,
)
from tests.support import assert_same_rows, collect_rows


def make_overlapping_corpus():
    """Build rows with near-duplicates, internal repetition and a passage shared by about a third of the texts."""
    rng = random.Random(4)
    passage = generate_text("passage", 55)
    texts = [
        f"{generate_text(n, n)} {passage}\n{generate_text(-n, 40 - n)}"
        for n in range(40)
    ]
    texts += [mutate_text(generate_text(n % 5, 120), n, n % 4) for n in range(40)]
    texts += [" ".join(rng.choices("aaaaaaab", k=100)) for _ in range(10)]
    texts += [
        f"{generate_text(length, length, 'cc')}\t" * 3 for length in (6, 19, 20, 21)
    ] + EDGE_CASE_TEXTS
    rng.shuffle(texts)
    return make_doc_rows(texts)


def brute_force_deduplicate(rows, width):
    seen, deduplicated = set(), {}
    for row in rows:
        tokens, removed = split_words(row["text"]), set()
        for start in range(len(tokens) - width + 1):
            if (window := tuple(tokens[start : start + width])) in seen:
                removed.update(range(start, start + width))
            seen.add(window)
        deduplicated[row["doc_id"]] = [
            word for position, word in enumerate(tokens) if position not in removed
        ], len(removed)
    return deduplicated


@pytest.mark.parametrize(
    ("width", "bucket_bytes"), [(20, 1 << 20), (20, 300), (7, 2000), (1, 1 << 20)]
)
def test_deduplication_matches_sequential_reference(spark, width, bucket_bytes):
    rows_by_id = collect_by_doc_id(
        remove_repeated_substrings(
            documents(spark, make_overlapping_corpus()[::-1]), width, bucket_bytes
        )
    )
    actual = {
        doc_id: (split_words(row["kept_text"]), row["n_removed"])
        for doc_id, row in rows_by_id.items()
    }
    assert actual == brute_force_deduplicate(make_overlapping_corpus(), width)


def test_digests_match_sql_reference_on_edge_case_texts(
    spark, tmp_path, nothing_is_small
):
    docs = documents(spark, make_overlapping_corpus())
    result_df = repeated_substrings(spark, write_tables(tmp_path, documents=docs))
    assert_same_rows(
        collect_rows(result_df),
        run_sql_statement("repeated_substrings", documents=docs.toArrow()),
    )


def test_query_matches_sql_reference_on_stored_documents(spark, data_dir):
    expected = run_sql_statement(
        "repeated_substrings",
        documents=read_table(spark, data_dir, "documents").toArrow(),
    )
    assert_same_rows(collect_rows(repeated_substrings(spark, data_dir)), expected)


def test_preserves_whitespace_and_orders_null_ids_last(spark):
    rows = [
        {"doc_id": None, "text": "x\n\na b c  y\n"},
        *[{"doc_id": 9, "text": "a b c"}] * 2,
    ]
    actual = collect_rows(remove_repeated_substrings(documents(spark, rows), 3))
    assert sorted(row["kept_text"] for row in actual) == ["a b c", "a b c", "x\n\ny\n"]


def test_repeated_windows_resolves_hash_collisions(monkeypatch):
    original_mix = words.mix
    monkeypatch.setattr(
        words,
        "mix",
        lambda tokens, seed: original_mix(tokens, seed) * np.uint64(seed > 0),
    )
    duplicates, first_occurrences = words.repeated_windows(
        np.array([1, 2, 3, 1, 2]), np.arange(4), 2
    )
    assert (duplicates.tolist(), first_occurrences.tolist()) == ([3], [0])
