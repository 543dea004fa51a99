"""Test every operator and pipeline stage against shared edge-case tables."""

from collections import Counter

import pytest
from pyspark.sql.functions import col, expr, lit

import corpus_pipeline
from gleanery.llm.bpe import encode_texts
from gleanery.llm.decontamination import find_contamination
from gleanery.llm.jaccard import jaccard_join
from gleanery.llm.language import fit_language_model, identify_languages
from gleanery.llm.main_text import extract_main_text
from gleanery.llm.personal_data import find_personal_data
from gleanery.llm.ppm import fit_ppm, score_with_ppm
from gleanery.llm.quality import apply_host_rules
from gleanery.llm.queries import multilingual_vocabulary
from gleanery.llm.substrings import remove_repeated_substrings
from gleanery.llm.toxicity import fit_toxicity_model, score_toxicity
from gleanery.llm.unigrams import score_with_unigrams
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_benchmark_df,
    documents,
    write_tables,
    make_doc_rows,
    generate_text,
)

OPERATORS = {
    "ppm": lambda docs: score_with_ppm(docs, fit_ppm(docs)),
    "unigrams": lambda docs: score_with_unigrams(docs, docs).withColumn(
        "doc_id", col("doc_key.doc_id")
    ),
    "bpe": lambda docs: encode_texts(docs, multilingual_vocabulary()),
    "language": lambda docs: identify_languages(docs, fit_language_model(docs)),
    "quality": apply_host_rules,
    "toxicity": lambda docs: score_toxicity(
        docs, fit_toxicity_model(docs, docs.withColumn("toxic", docs.doc_id % 2))
    ),
    "contamination": lambda docs: find_contamination(
        docs, make_benchmark_df(docs.sparkSession, ["two words", generate_text(1, 12)])
    ),
    "personal data": find_personal_data,
    "jaccard": jaccard_join,
    "substrings": remove_repeated_substrings,
    "main text": lambda docs: extract_main_text(docs.withColumn("html", col("text"))),
}
CONFLICTING_COLUMNS = """key count found row value rank tie start host draw language similarity rejected n_words n_tokens token_ids
    spans kept kept_text removed_ranges hit_ranges toxicity component_id n_shingles bands doc_key decoded a.b""".split()


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Return documents with null and duplicate IDs, duplicate rows, a very long text and deliberately invalid UTF-8."""
    duplicate = {
        "doc_id": 50,
        "text": f"{generate_text(1, 40)} ann@example.com",
        "lang": "aa",
        "source": "host",
    }
    rows = [
        *make_doc_rows(EDGE_CASE_TEXTS),
        duplicate,
        duplicate,
        duplicate | {"text": generate_text(2, 40)},
        {"text": generate_text(3, 40)},
        {},
    ]
    docs = documents(
        spark,
        [
            *rows,
            {"doc_id": 60, "text": generate_text(4, 400_000), "lang": "aa"},
            {"doc_id": 70},
        ],
    )
    return docs.withColumn(
        "text", expr("if(doc_id <=> 70, cast(x'6162ff20c3' AS string), text)")
    )


def collect_rows(df):
    return [row.asDict() for row in df.collect()]


def with_conflicting_columns(docs):
    return docs.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, lit("clash")))


def to_row_multiset(rows, columns):
    row_values = (
        [
            round(row[name], 5) if isinstance(row[name], float) else row[name]
            for name in columns
        ]
        for row in rows
    )
    return Counter(map(str, row_values))


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_preserve_rows_and_tolerate_conflicting_columns(odd_docs, name):
    baseline_df = OPERATORS[name](odd_docs)
    rows = collect_rows(baseline_df)
    assert to_row_multiset(rows, ["doc_id"]) == to_row_multiset(
        collect_rows(odd_docs.select("doc_id")), ["doc_id"]
    )
    assert sorted(
        to_row_multiset(
            [row for row in rows if row["doc_id"] == 50], baseline_df.columns
        ).values()
    ) == [1, 2]
    rows_with_conflicts = collect_rows(
        OPERATORS[name](with_conflicting_columns(odd_docs))
    )
    assert to_row_multiset(rows_with_conflicts, baseline_df.columns) == to_row_multiset(
        rows, baseline_df.columns
    )


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_empty_table(spark, name):
    assert collect_rows(OPERATORS[name](documents(spark, []))) == []


@pytest.mark.parametrize("name", OPERATORS)
def test_operators_handle_all_null_or_blank_texts(spark, name):
    assert (
        len(
            collect_rows(
                OPERATORS[name](
                    documents(spark, make_doc_rows([None, "", " \n"], lang="aa"))
                )
            )
        )
        == 3
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_stages_preserve_input_columns(spark, odd_docs, tmp_path, name, stage):
    tables_dir = write_tables(
        tmp_path, benchmark=make_benchmark_df(spark, ["two words"])
    )
    docs = with_conflicting_columns(odd_docs)
    result_df = stage(spark, docs, tables_dir)
    rows = collect_rows(result_df)
    assert {50, 60, None} <= {row["doc_id"] for row in rows}
    if stage is not corpus_pipeline.tokenize:
        assert result_df.dtypes == docs.dtypes and all(
            row[column] == "clash" for row in rows for column in CONFLICTING_COLUMNS
        )
    assert collect_rows(stage(spark, documents(spark, []), tables_dir)) == []
