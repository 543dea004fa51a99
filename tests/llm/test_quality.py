import random

import numpy as np
import pyarrow as pa
import pytest

from gleanery.execution import create_local_dataframe
from gleanery.llm.quality import apply_host_rules, fit_beta_prior
from gleanery.llm.queries import host_quality
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    write_tables,
    make_doc_rows,
    generate_text,
    run_sql_statement,
)
from tests.support import assert_same_rows, collect_rows, stored_rows


def test_metrics_match_sql_reference_on_edge_case_texts(spark, tmp_path):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e x a b c d e",
        "a b c d e",
        "a b c d e",
        "A b c d e a b c d e",
        "a b c d a b c d",
    ]
    docs = documents(spark, make_doc_rows(texts))
    result_df = host_quality(spark, write_tables(tmp_path, documents=docs))
    assert_same_rows(
        collect_rows(result_df),
        run_sql_statement("quality_measures", documents=docs.toArrow()),
    )


def test_metrics_match_sql_reference_on_stored_documents(spark, data_dir):
    docs_table = pa.Table.from_pylist(stored_rows(data_dir, "documents"))
    actual = collect_rows(host_quality(spark, data_dir))
    assert_same_rows(
        actual, run_sql_statement("quality_measures", documents=docs_table)
    )
    assert not any(row["kept"] and row["base_failed"] for row in actual)


def test_blocks_host_only_with_sufficient_evidence(spark):
    host_counts = {"spam": (60, 15), "unlucky": (2, 1), None: (30, 2)} | {
        f"fine{n}": (n % 3, 18) for n in range(40)
    }
    rows = [
        {
            "source": host,
            "text": "too short" if n < n_failing else generate_text((host, n), 30),
        }
        for host, (n_failing, n_passing) in host_counts.items()
        for n in range(n_failing + n_passing)
    ]
    actual = collect_rows(apply_host_rules(documents(spark, rows)))
    assert {row["host"] for row in actual if row["host_blocked"]} == {"spam"}
    assert all(
        row["kept"] == (row["n_words"] == 30 and row["host"] != "spam")
        for row in actual
    )
    rates = {row["host"]: row["host_rate"] for row in actual}
    assert (
        0 < rates["fine0"] < rates["unlucky"] < 0.5 < rates["spam"] < 0.8
        and rates[None] is None
    )


def test_repeat_counts_and_smoothed_rates_match_python_reference(spark):
    rng = random.Random(5)
    vocab_sizes = {"a": 3, "b": 3, "c": 4, "d": 9}
    docs_by_host = {
        host: [rng.choices("pqrstuvwx"[:size], k=40) for _ in range(20)]
        for host, size in vocab_sizes.items()
    }

    def count_repeated_words(words):
        ngrams = [words[start : start + 5] for start in range(len(words) - 4)]
        return len(
            {
                start + offset
                for start, ngram in enumerate(ngrams)
                if ngrams.count(ngram) > 1
                for offset in range(5)
            }
        )

    rows = [
        {"source": host, "text": " ".join(words)}
        for host, host_docs in docs_by_host.items()
        for words in host_docs
    ]
    actual = collect_rows(
        apply_host_rules(
            documents(
                spark, [row | {"doc_id": doc_id} for doc_id, row in enumerate(rows)]
            )
        )
    )
    repeat_counts = np.array(
        [
            list(map(count_repeated_words, host_docs))
            for host_docs in docs_by_host.values()
        ]
    )
    failed = repeat_counts > 8
    between_var = 20 * failed.mean(axis=1).var(ddof=1)
    within_var = failed.var(axis=1, ddof=1).mean()
    prior_weight = max(2, 20 * within_var / (between_var - within_var))
    rates = (failed.sum(axis=1) + prior_weight * failed.mean()) / (20 + prior_weight)
    expected = [
        {"doc_id": doc_id, "n_repeat_words": n, "host_rate": rates[doc_id // 20]}
        for doc_id, n in enumerate(repeat_counts.flat)
    ]
    assert_same_rows(actual, expected)


def test_warning_counts_as_host_failure_without_dropping_document(spark):
    texts = [
        generate_text(1, 30).replace(" ", " ||| "),
        *(generate_text(seed, 30) for seed in range(5)),
    ]
    actual = collect_rows(
        apply_host_rules(documents(spark, make_doc_rows(texts, source="host"))).orderBy(
            "doc_id"
        )
    )
    assert (
        actual[0]["failed_rules"],
        actual[0]["host_failures"],
        actual[0]["kept"],
    ) == (["symbol_heavy"], 1, True)


def test_recovers_beta_prior_from_simulated_hosts(spark):
    rng = np.random.default_rng(3)
    doc_counts = rng.integers(1, 200, 4000)
    failure_counts = rng.binomial(doc_counts, rng.beta(3, 9, len(doc_counts)))
    rows = [
        {"host_docs": int(n_docs), "host_failures": int(n_failures)}
        for n_docs, n_failures in zip(doc_counts, failure_counts)
    ]
    prior = fit_beta_prior(
        create_local_dataframe(spark, rows, "host_docs long, host_failures long")
    )
    assert prior == (pytest.approx(0.25, rel=0.05), pytest.approx(12, rel=0.1))
