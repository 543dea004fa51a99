"""Test collocation extraction against brute-force n-gram counting."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from gleanery.execution import create_local_dataframe
from gleanery.llm import collocations
from gleanery.llm.collocations import (
    PhraseSettings,
    top_collocations,
    count_phrases,
    find_collocations,
)
from gleanery.llm.phrase_sketch import words_with_phrase_bounds
from gleanery.llm.queries import phrase_collocations
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    documents,
    make_doc_rows,
    generate_text,
    run_sql_statement,
)
from tests.support import assert_same_rows, collect_rows

LOW_MIN_COUNT_SETTINGS = PhraseSettings(min_count=3)


def count_ngrams(rows, settings):
    counts = Counter()
    for row in rows:
        lang = "und" if row.get("lang") is None else row["lang"]
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", ascii_lower(row.get("text"))):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            for start in range(len(words)):
                ends = range(start, min(len(words), start + settings.max_words) + 1)
                counts.update((lang, words[start:end]) for end in ends)
    return {
        key: count
        for key, count in counts.items()
        if count >= settings.min_count or not key[1]
    }


def brute_force_collocations(rows, settings):
    counts = count_ngrams(rows, settings)
    for (lang, words), count in counts.items():
        padded_phrase = f" {' '.join(words)} "
        containing_counts = (
            n
            for (ngram_lang, ngram), n in counts.items()
            if ngram_lang == lang and padded_phrase in f" {' '.join(ngram)} "
        )
        if (
            len(words) < 2
            or sum(
                100 * n >= settings.absorbed_at_percent * count
                for n in containing_counts
            )
            > 1
        ):
            continue
        split_counts = [
            (counts[lang, words[:split]], counts[lang, words[split:]])
            for split in range(1, len(words))
        ]
        scores = [
            1000 * count * counts[lang, ()] // (left * right)
            for left, right in split_counts
        ]
        left, right = split_counts[scores.index(min(scores))]
        collocation = {
            "lang": lang,
            "phrase": " ".join(words),
            "count": count,
            "score": min(scores),
        }
        yield collocation | {
            "left_count": left,
            "right_count": right,
            "total_words": counts[lang, ()],
        }


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(1)
    tokens = [
        "a ",
        "B ",
        "b\t",
        "Ü ",
        "ü ",
        "é\xa0x ",
        "😀 ",
        "new york ",
        "ﬁ ",
        ". ",
        "\x0b",
        "a,",
    ]
    langs = ["aa", "aa", "und", None, ""]
    random_rows = [
        {"text": "".join(rng.choices(tokens, k=30)), "lang": rng.choice(langs)}
        for _ in range(60)
    ]
    return [
        *random_rows,
        *make_doc_rows(EDGE_CASE_TEXTS) * 3,
        {"text": generate_text(1, 300), "lang": "aa"},
        {},
    ]


@pytest.mark.parametrize(
    "settings",
    [
        LOW_MIN_COUNT_SETTINGS,
        PhraseSettings(max_words=3, min_count=2, absorbed_at_percent=60),
    ],
)
def test_collocations_match_brute_force_with_conflicting_column_names(
    spark, rows, settings
):
    conflicting_columns = dict.fromkeys(
        "count phrase words pieces pos col word_1 n_words key a.b".split(), lit("clash")
    )
    collocations_df = find_collocations(
        documents(spark, rows).withColumns(conflicting_columns), settings
    )
    expected = list(brute_force_collocations(rows, settings))
    assert_same_rows(collect_rows(collocations_df), expected)

    expected.sort(
        key=lambda row: (-row["score"], -row["count"], row["phrase"].encode())
    )
    ranked = [
        row | {"rank": rank}
        for rank, row in enumerate((row for row in expected if row["lang"] == "aa"), 1)
    ]
    assert_same_rows(
        collect_rows(top_collocations(collocations_df, 40).filter("lang = 'aa'")),
        ranked[:40],
    )


@pytest.mark.parametrize("filter_bits", [64, 1 << 28])
def test_counts_are_independent_of_filter_saturation(
    spark, rows, monkeypatch, filter_bits
):
    monkeypatch.setattr("gleanery.llm.key_filter.MAX_FILTER_BITS", filter_bits)
    actual = count_phrases(documents(spark, rows), LOW_MIN_COUNT_SETTINGS).collect()
    assert {(row.lang, row.phrase): row["count"] for row in actual} == {
        (lang, " ".join(words)): count
        for (lang, words), count in count_ngrams(rows, LOW_MIN_COUNT_SETTINGS).items()
    }


def test_windows_are_bounded_by_longest_possible_frequent_phrase(spark):
    docs = documents(
        spark,
        make_doc_rows(["In New York City today", "to new york. City", "York city"]),
    )
    tokenized_rows = (
        docs.select("doc_id", words_with_phrase_bounds(docs, 2, 5).alias("split"))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.split.reaches for row in tokenized_rows] == [
        [0, 2, 2, 1, 0],
        [0, 2, 1, 1],
        [2, 1],
    ]


def test_counts_all_phrase_lengths_in_single_rollup(spark, rows):
    plan = (
        count_phrases(documents(spark, rows), LOW_MIN_COUNT_SETTINGS)
        ._jdf.queryExecution()
        .optimizedPlan()
        .toString()
    )
    assert (
        plan.count("Expand") == 1
        and plan.count("posexplode") == 1
        and "Union" not in plan
    )


def test_counts_overlapping_phrases_in_long_segment(spark):
    actual = find_collocations(
        documents(spark, make_doc_rows(["echo " * 400_000]))
    ).collect()
    assert {len(row.phrase.split()): row["count"] for row in actual} == {
        n: 400_001 - n for n in range(2, 6)
    }


def test_scores_stay_exact_beyond_64_bits(spark, monkeypatch):
    total_words = 9 * 10**14 + 7
    bigram_count = 10**13 + 1
    left_count = 3 * 10**13 + 3
    right_count = 10**14 + 1
    counts = {"": total_words, "a": left_count, "b": right_count, "a b": bigram_count}
    rows = [
        {"lang": "aa", "n_words": len(phrase.split()), "phrase": phrase, "count": n}
        for phrase, n in counts.items()
    ]
    counts_df = create_local_dataframe(
        spark, rows, "lang string, n_words int, phrase string, count long"
    )
    monkeypatch.setattr(collocations, "count_phrases", lambda *_: counts_df)
    assert find_collocations(
        documents(spark, [])
    ).first().score == 1000 * bigram_count * total_words // (left_count * right_count)


@pytest.mark.parametrize("texts", [[], [None, "", " .\n"], ["too rare"]])
def test_returns_no_rows_without_frequent_phrases(spark, texts):
    assert (
        collect_rows(
            top_collocations(
                find_collocations(documents(spark, make_doc_rows(texts))), 5
            )
        )
        == []
    )


def test_query_matches_reference_sql(spark, data_dir):
    expected = run_sql_statement(
        "phrase_collocations", documents=pq.read_table(f"{data_dir}/documents.parquet")
    )
    assert expected
    assert_same_rows(collect_rows(phrase_collocations(spark, data_dir)), expected)
