"""Unigram language model with add-one (Laplace) smoothing, used as the baseline for PPM scores."""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, log10, octet_length, zeroifnull

from gleanery.execution import stage
from gleanery.llm.frequencies import count_keys, most_frequent, sum_per_text
from gleanery.llm.words import split_words

# Words are lowercased, so none can collide with this token.
END_TOKEN = "END"
BROADCAST_WORDS = 500_000
BROADCAST_WORD_BYTES = 32


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words = split_words(
        pc.binary_join_element_wise(
            pc.ascii_lower(texts.cast(pa.string())), END_TOKEN, " "
        )
    )
    return words.values, words.offsets


def score_with_unigrams(
    docs: DataFrame, train_docs: DataFrame, broadcast_words: int = BROADCAST_WORDS
) -> DataFrame:
    """Return ``doc_key``, ``n_tokens``, ``n_known``, ``train_tokens`` and ``base_score`` (log10 probability) per row.

    Texts are tokenized into ASCII-lowercased words plus an end token. Given N training tokens and a vocabulary of size
    V, a token seen c times has probability (c + 1) / (N + V + 1).

    A null or empty text yields only the end token, and long texts are not truncated. Duplicate rows are each counted
    and get the same score. Other columns are ignored, and empty input returns no rows.
    """
    counts = stage(count_keys(train_docs, _tokenize, "string"))
    total_tokens, vocab_size = counts.agg(
        zeroifnull(F.sum("count")), count("*")
    ).first()
    log_counts = counts.withColumn("value", log10(col("count") + 1))
    frequent_tokens = most_frequent(
        log_counts.filter(octet_length("key") <= BROADCAST_WORD_BYTES), broadcast_words
    )
    return sum_per_text(docs, _tokenize, frequent_tokens, lambda _: log_counts).select(
        "doc_key",
        col("n_keys").alias("n_tokens"),
        col("n_valued").alias("n_known"),
        lit(total_tokens).cast("long").alias("train_tokens"),
        (
            col("total") - col("n_keys") * math.log10(total_tokens + vocab_size + 1)
        ).alias("base_score"),
    )
