"""Find candidate documents for a keyword using an inverted index of character n-grams.

N-grams of up to three characters are indexed, so keywords of any length are supported. Only candidates, the documents
with the keyword's rarest n-grams, are read and verified. Extra postings cost time but do not affect the results.
"""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    collect_list,
    explode,
    expr,
    lit,
    pmod,
)

from gleanery.execution import limit_arrow_batch_size, join_large, stage
from gleanery.functions.batched import map_rows
from gleanery.operators.common.groups import top_per_key

GRAM_LENGTH = 3
GRAMS_PER_KEYWORD = 4
# Sorting uses about 60 bytes for each posting that a task buffers.
MAX_BUFFERED_POSTINGS = 500_000
KEYWORDS_PER_ROW = 1_000_000

_BITS_PER_CHARACTER = 21


def _encode_ngrams(text: str) -> list[np.ndarray]:
    """Return one array of n-grams per length, starting at 0. Each n-gram's characters are bit-packed into an int64."""
    char_codes = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.int64) + 1
    ngrams = [np.zeros(len(text) + 1, np.int64)]
    for length in range(min(GRAM_LENGTH, len(text))):
        ngrams.append(ngrams[-1][:-1] << _BITS_PER_CHARACTER | char_codes[length:])
    return ngrams


def _build_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_postings_batch(
        ids: list[int], ngrams: list[np.ndarray]
    ) -> pa.RecordBatch:
        flat_ids = np.repeat(ids, list(map(len, ngrams)))
        flat_ngrams = np.concatenate(ngrams)
        order = np.argsort(flat_ngrams, kind="stable")
        unique_ngrams, offsets, counts = np.unique(
            flat_ngrams[order], return_index=True, return_counts=True
        )
        posting_lists = pa.ListArray.from_arrays(
            np.append(offsets, len(order)), flat_ids[order]
        )
        return pa.record_batch(
            [unique_ngrams, counts, posting_lists],
            ["gram", "documents", "document_ids"],
        )

    ids, ngrams, num_buffered = [], [], 0
    for document_id, text in (row for batch in batches for row in zip(*batch.columns)):
        ids.append(document_id.as_py())
        ngrams.append(
            np.unique(np.concatenate([[0], *_encode_ngrams(text.as_py())[1:]]))
        )
        if (num_buffered := num_buffered + len(ngrams[-1])) >= MAX_BUFFERED_POSTINGS:
            yield build_postings_batch(ids, ngrams)
            ids, ngrams, num_buffered = [], [], 0
    if ids:
        yield build_postings_batch(ids, ngrams)


def gram_postings(texts: DataFrame) -> DataFrame:
    """Index ``document_id, text`` as ``gram, documents, document_ids``. Frequent n-grams span many bounded rows."""
    limit_arrow_batch_size(texts.sparkSession)
    schema = "gram bigint, documents bigint, document_ids array<bigint>"
    return (
        texts.select("document_id", "text").dropna().mapInArrow(_build_postings, schema)
    )


def _longest_grams(keyword: str, wildcards: bool) -> list[int]:
    literals = re.split("[%_]", keyword) if wildcards else [keyword]
    return np.unique(
        np.concatenate([_encode_ngrams(literal)[-1] for literal in literals])
    ).tolist()


def keyword_grams(keywords: DataFrame, wildcards: bool = False) -> DataFrame:
    """Return ``keyword, gram`` for the longest n-grams of each distinct non-empty keyword, split on any wildcards."""
    ngrams = map_rows(_longest_grams, "array<bigint>", "keyword", lit(wildcards))
    distinct_keywords = keywords.filter("keyword != ''").select("keyword").distinct()
    return stage(
        distinct_keywords.withColumn("gram", ngrams).withColumn("gram", explode("gram"))
    )


def candidate_keywords(ngrams: DataFrame, postings: DataFrame) -> DataFrame:
    """Look up :func:`keyword_grams` in the postings and return the candidate ``keywords`` for each ``document_id``."""
    postings = join_large(
        postings, ngrams.select("gram").distinct(), "gram", "left_semi"
    )
    frequencies = ngrams.join(
        postings.groupBy("gram").agg(F.sum("documents").alias("documents")),
        "gram",
        "left",
    )
    rarest = top_per_key(
        frequencies, ["keyword"], ["documents", "gram"], GRAMS_PER_KEYWORD
    )
    rarest = rarest.withColumn(
        "needed", F.max("rank").over(Window.partitionBy("keyword"))
    ).drop("documents")
    exploded = join_large(postings, rarest, "gram").withColumn(
        "document_id", explode("document_ids")
    )
    bitmasks = exploded.groupBy("keyword", "needed", "document_id").agg(
        expr("bit_or(shiftleft(1, rank)) AS found")
    )
    candidates = bitmasks.filter("bit_count(found) = needed")
    # Hash keywords into buckets to limit row size for documents with many candidate keywords.
    num_buckets = (
        1 + ngrams.agg(approx_count_distinct("keyword")).first()[0] // KEYWORDS_PER_ROW
    )
    bucketed = candidates.groupBy("document_id", pmod(F.hash("keyword"), num_buckets))
    return stage(
        bucketed.agg(collect_list("keyword").alias("keywords")).select(
            "document_id", "keywords"
        )
    )
