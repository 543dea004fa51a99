from collections import Counter

import numpy as np
import pytest

from gleanery.llm.language import drop_rejected, fit_language_model, identify_languages
from gleanery.llm.queries import document_languages
from tests.llm.corpora import (
    collect_by_doc_id,
    documents,
    assign_fold,
    make_doc_rows,
    generate_text,
)
from tests.support import assert_same_rows, collect_rows, stored_rows, collect_column


@pytest.fixture(scope="module")
def labelled(spark):
    """Build labelled training documents in which language 'two' uses two scripts."""
    variants = [("one", "aa"), ("two", "bb"), ("two", "cc")]
    rows = [
        (lang, generate_text((variant, n), 2 + n, variant))
        for lang, variant in variants
        for n in range(60)
    ]
    rows += [(None, generate_text(0, 50)), ("one", None), ("digits", "123")]
    return documents(
        spark,
        [
            {"doc_id": doc_id, "lang": lang, "text": text}
            for doc_id, (lang, text) in enumerate(rows)
        ],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled)


def test_fits_separate_centroids_per_script(spark, labelled, model):
    texts = [generate_text("new", 50, variant) for variant in ("aa", "bb", "cc")] + [
        generate_text("loud", 50, "bb").upper()
    ]
    predictions = collect_by_doc_id(
        identify_languages(documents(spark, make_doc_rows(texts, lang="wrong")), model)
    )
    assert [predictions[doc_id]["language"] for doc_id in range(4)] == [
        "one",
        "two",
        "two",
        "two",
    ]
    assert not any(row["rejected"] for row in predictions.values())
    single_centroid = collect_by_doc_id(
        identify_languages(
            documents(spark, make_doc_rows(texts)), fit_language_model(labelled, 1)
        )
    )
    assert all(
        predictions[doc_id]["similarity"] > single_centroid[doc_id]["similarity"] + 0.15
        for doc_id in (1, 2)
    )


def test_rejects_texts_with_low_similarity_or_no_letters(spark, model):
    texts = [
        generate_text("kept", 400),
        generate_text("short", 3),
        "qux wiwi jyjy fofo dydy " * 9,
        "한국어 문장 " * 20,
        "42 !?",
        "",
        None,
    ]
    docs = documents(spark, make_doc_rows(texts))
    predictions = collect_by_doc_id(identify_languages(docs, model))
    assert [predictions[doc_id]["rejected"] for doc_id in range(7)] == [
        False,
        False,
        True,
        True,
        True,
        True,
        True,
    ]
    assert [predictions[doc_id]["language"] == "und" for doc_id in range(7)] == [
        False
    ] * 4 + [True] * 3
    assert collect_column(drop_rejected(docs, model), "text", "doc_id") == texts[:2]


def test_model_is_independent_of_row_order(labelled, model):
    refitted_model = fit_language_model(labelled.orderBy("text").coalesce(1))
    assert np.array_equal(refitted_model.centroids, model.centroids)
    assert np.array_equal(refitted_model.min_similarity, model.min_similarity)


def test_predictions_are_independent_of_centroid_block_size(
    labelled, model, monkeypatch
):
    monkeypatch.setattr("gleanery.llm.language.CENTROIDS_PER_BLOCK", 4)
    multi_block_model = fit_language_model(labelled)
    assert len(multi_block_model.further) == 2
    actual, expected = (
        collect_rows(identify_languages(labelled, fitted_model))
        for fitted_model in (multi_block_model, model)
    )
    assert_same_rows(actual, expected, tolerance=1e-5)


def test_similarity_matches_reference_cosine_and_ties_break_alphabetically(spark):
    def count_char_ngrams(text):
        padded = f" {text} "
        ngrams = (
            padded[start : start + size]
            for size in (1, 2, 3)
            for start in range(len(padded) - size + 1)
        )
        return Counter(
            ngram for ngram in ngrams if ngram.strip() and ngram[1:-1] != " "
        )

    def compute_tfidf(text):
        doc_freq = {
            ngram: sum(
                ngram in count_char_ngrams(doc) for doc in training_texts.values()
            )
            for ngram in count_char_ngrams(text)
        }
        weights = {
            ngram: tf**0.5 * (1 + np.log(4 / (1 + doc_freq[ngram])))
            for ngram, tf in count_char_ngrams(text).items()
        }
        return {
            ngram: weight / np.linalg.norm(list(weights.values()))
            for ngram, weight in weights.items()
        }

    training_texts = {"b": "abc abd", "a": "abc abd", "c": "xy zy"}
    training_df = documents(
        spark, [{"lang": lang, "text": text} for lang, text in training_texts.items()]
    )
    test_df = documents(spark, make_doc_rows(["abd x", "zy ab"]))
    for row in collect_rows(
        identify_languages(test_df, fit_language_model(training_df))
    ):
        doc_weights = compute_tfidf(row["text"]).items()
        cosines = {
            lang: sum(w * compute_tfidf(text).get(ngram, 0) for ngram, w in doc_weights)
            for lang, text in training_texts.items()
        }
        assert row["language"] == max(sorted(cosines), key=cosines.get)
        assert row["similarity"] == pytest.approx(max(cosines.values()), abs=1e-5)


def test_model_without_labels_rejects_only_texts_with_no_letters(spark):
    docs = documents(spark, make_doc_rows(["some words", "7"]))
    predictions = collect_by_doc_id(identify_languages(docs, fit_language_model(docs)))
    assert [
        (predictions[doc_id]["language"], predictions[doc_id]["rejected"])
        for doc_id in range(2)
    ] == [("und", False), ("und", True)]


def test_held_out_accuracy_on_stored_documents(spark, data_dir):
    labels = {row["doc_id"]: row["lang"] for row in stored_rows(data_dir, "documents")}
    held_out = [
        row
        for row in collect_rows(document_languages(spark, data_dir))
        if row["held_out"]
    ]
    assert {row["doc_id"] for row in held_out} == {
        doc_id for doc_id in labels if assign_fold(doc_id, 5) == 0
    }
    assert (
        np.mean(
            [
                row["lang_pred"] == labels[row["doc_id"]] and not row["rejected"]
                for row in held_out
            ]
        )
        > 0.97
    )
    assert all(0 <= row["score"] <= 1 for row in held_out)
