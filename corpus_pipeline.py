"""Turn raw documents into training tokens: filter by language, deduplicate, decontaminate, redact and encode.

Each stage takes the session, the previous stage's output, and the table directory. Its result is written as Parquet
to the checkpoint directory and read back, so losing an executor never recomputes more than one stage. A stage's
intermediate files are deleted as soon as it finishes.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from gleanery.execution import stage_result
from gleanery.llm.batches import (
    repartition_small_corpus,
    temp_column_name,
    sanitize_text,
)
from gleanery.llm.bpe import encode_texts
from gleanery.llm.decontamination import decontaminate
from gleanery.llm.jaccard import drop_near_duplicates
from gleanery.llm.language import drop_rejected, fit_language_model
from gleanery.llm.personal_data import redact_personal_data
from gleanery.llm.queries import multilingual_vocabulary
from gleanery.sources.tables import read_table


def _apply_text_transform(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a text transform and update ``n_chars`` for rows whose text length changed."""
    original_length_col = temp_column_name()
    transformed_df = transform(
        repartition_small_corpus(docs).withColumn(original_length_col, length("text"))
    )
    n_chars = when(
        length("text") != col(original_length_col), length("text")
    ).otherwise(col("n_chars"))
    return transformed_df.withColumn("n_chars", n_chars).drop(original_length_col)


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or matches no language learned from the corpus labels.

    Long texts are not truncated, and duplicate rows are kept or dropped together. Extra columns are preserved, and
    empty input yields empty output.
    """
    return drop_rejected(repartition_small_corpus(docs), fit_language_model(docs))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents, keeping the smallest id per near-duplicate cluster and one copy of duplicate rows.

    Texts are clustered at 80% Jaccard similarity over five-word shingles. Null and empty texts never match and are
    kept, and null ids sort last. Long texts are not truncated, extra columns are preserved, and empty input yields
    empty output.
    """
    return drop_near_duplicates(docs)


def remove_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove benchmark passages and drop documents that consist mostly of them.

    Null and empty texts are kept, long texts are not truncated, and duplicate rows get the same result. ``n_chars`` is
    required and is updated when the text length changes. Extra columns are preserved, and empty input yields empty
    output.
    """
    return _apply_text_transform(
        docs, lambda df: decontaminate(df, read_table(spark, sf_dir, "benchmark"))
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put a mark in place of each piece of personal data.

    Every row stays, repeated ones too. A null text stays null, and a long one is read whole. ``n_chars``, which must be
    there, follows a changed text. Extra columns stay, and no rows give no rows.
    """
    return _apply_text_transform(docs, redact_personal_data)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as ``token_ids`` and flag whether they decode back to the text.

    Null and empty texts produce no tokens, long texts are not truncated, and duplicate rows get the same result. Extra
    columns are dropped, and empty input yields empty output.
    """
    encoded_df = encode_texts(
        repartition_small_corpus(docs), multilingual_vocabulary(), decode=True
    )
    round_trips = (col("decoded") == sanitize_text().cast("binary")).alias(
        "round_trips"
    )
    return encoded_df.select(
        "doc_id", "lang", "source", "n_tokens", "token_ids", round_trips
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_per_group),
    ("decontamination", remove_benchmark_passages),
    ("pii", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage_func in STAGES:
        docs = stage_result(spark, partial(stage_func, spark, docs, sf_dir))
    return docs
