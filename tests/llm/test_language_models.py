import math
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from gleanery.errors import GleaneryError
from gleanery.execution import create_local_dataframe
from gleanery.llm.ppm import fit_ppm, gram_log_probabilities, score_with_ppm
from gleanery.llm.queries import language_model_scores
from gleanery.llm.unigrams import score_with_unigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    collect_by_doc_id,
    documents,
    assign_fold,
    make_doc_rows,
    generate_text,
    run_sql_statement,
)
from tests.support import assert_same_rows, collect_rows, stored_rows


def iter_contexts_and_symbols(text, order):
    padded = b"\xff" * order + ascii_lower(text).encode() + b"\xff"
    for pos in range(order, len(padded)):
        yield [
            padded[pos - context_length : pos]
            for context_length in range(order, -1, -1)
        ], padded[pos]


def fit_reference_ppm(training_texts, order):
    """Fit a reference PPM model (method C with exclusion) and return a symbol-by-symbol log10 probability scorer."""
    context_counts = defaultdict(Counter)
    for text in training_texts:
        for contexts, symbol in iter_contexts_and_symbols(text, order):
            for context in contexts:
                context_counts[context][symbol] += 1

    def symbol_probability(contexts, symbol):
        excluded, escape_probability = set(), 1.0
        for counts in filter(None, map(context_counts.get, contexts)):
            total = sum(
                count for other, count in counts.items() if other not in excluded
            ) + len(counts)
            if symbol in counts:
                return escape_probability * counts[symbol] / total
            escape_probability *= len(counts) / total
            excluded.update(counts)
        return escape_probability / (256 - len(excluded))

    return lambda text: sum(
        math.log10(symbol_probability(*step))
        for step in iter_contexts_and_symbols(text, order)
    )


@pytest.mark.parametrize(
    ("order", "broadcast_grams"), [(4, 1_000_000), (6, 40), (0, 0)]
)
def test_ppm_matches_reference_regardless_of_broadcast_limit(
    spark, order, broadcast_grams
):
    training_texts = [generate_text(seed, 60) for seed in range(8)] + EDGE_CASE_TEXTS[
        :6
    ]
    texts = [
        *training_texts[:3],
        generate_text("new", 80),
        generate_text("foreign", 40, "cc"),
        *EDGE_CASE_TEXTS,
    ]
    model = fit_ppm(documents(spark, make_doc_rows(training_texts)), order)
    actual = collect_by_doc_id(
        score_with_ppm(documents(spark, make_doc_rows(texts)), model, broadcast_grams)
    )
    expected = {}
    for doc_id, score in enumerate(
        map(fit_reference_ppm(training_texts, order), texts)
    ):
        expected[doc_id] = pytest.approx(score)
    assert {
        doc_id: row["log10_probability"] for doc_id, row in actual.items()
    } == expected
    assert actual[3]["bits_per_symbol"] < actual[4]["bits_per_symbol"]


def test_ppm_probabilities_sum_to_one_in_seen_and_unseen_contexts(spark):
    model = fit_ppm(documents(spark, make_doc_rows([generate_text(1, 300)])), order=3)
    contexts = [int.from_bytes(context) for context in (b" th", b"qth", b"qqh", b"qqq")]
    keys = [
        {"key": 256 * context + symbol} for context in contexts for symbol in range(256)
    ]
    ngrams_df = create_local_dataframe(spark, keys, "key long")
    totals = Counter()
    for row in collect_rows(gram_log_probabilities(ngrams_df, model)):
        totals[row["key"] // 256] += 10 ** row["value"]
    assert list(totals.values()) == pytest.approx([1] * 4)


def test_untrained_ppm_uses_eight_bits_per_symbol(spark):
    scores = collect_rows(
        score_with_ppm(
            documents(spark, make_doc_rows(["abc"])), fit_ppm(documents(spark, []))
        )
    )
    assert scores[0]["code_bits"] == pytest.approx(32)
    with pytest.raises(GleaneryError):
        fit_ppm(documents(spark, []), order=7)


def test_unigram_scores_match_reference_sql_when_vocabulary_exceeds_broadcast_limit(
    spark,
):
    docs = documents(
        spark,
        make_doc_rows(
            [
                *EDGE_CASE_TEXTS,
                "END end " + "x" * 100,
                *(generate_text(seed, 50) for seed in range(9)),
            ]
        ),
    )
    training_df = docs.filter("doc_id % 3 > 0")
    scores_df = score_with_unigrams(docs, training_df, broadcast_words=10).selectExpr(
        "doc_key.doc_id", "*"
    )
    expected = run_sql_statement(
        "unigram_scores", documents=docs.toArrow(), training=training_df.toArrow()
    )
    assert_same_rows(collect_rows(scores_df), expected)


def test_scores_match_reference_sql_on_stored_documents(spark, data_dir):
    doc_rows = stored_rows(data_dir, "documents")
    actual = collect_rows(language_model_scores(spark, data_dir))
    training_table = pa.Table.from_pylist(
        [row for row in doc_rows if assign_fold(row["doc_id"], 7) != 2]
    )
    assert_same_rows(
        actual,
        run_sql_statement(
            "unigram_scores",
            documents=pa.Table.from_pylist(doc_rows),
            training=training_table,
        ),
    )
    assert all(
        row["held_out"] == (assign_fold(row["doc_id"], 7) == 2) and row["score"] < 0
        for row in actual
    )
