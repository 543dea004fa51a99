"""Exact substring deduplication: remove repeated passages from a corpus, keeping the first occurrence."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    lit,
    struct,
    xxhash64,
)

from gleanery.errors import GleaneryError
from gleanery.functions.batched import map_rows
from gleanery.llm.batches import (
    left_join_results,
    repartition_small_corpus,
    sanitize_text,
    with_struct_fields,
)
from gleanery.llm.spans import RANGES_TYPE, merge_ranges_column, replace_ranges
from gleanery.llm.super_kmers import BUCKET_BYTES, find_repeated_windows
from gleanery.llm.words import word_boundaries

MAX_RANK = (1 << 63) - 1


def _remove(text: str, ranges: list[dict]) -> tuple[int, int, str]:
    if not ranges:
        return len(text.encode().split()), 0, text
    starts = [*word_boundaries(text)[0], len(text)]
    kept_text = replace_ranges(
        text, ((starts[span["start"]], starts[span["end"]], "") for span in ranges)
    )
    return (
        len(starts) - 1,
        sum(span["end"] - span["start"] for span in ranges),
        kept_text,
    )


def remove_repeated_substrings(
    docs: DataFrame, window_words: int = 20, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Add or overwrite the columns ``removed_ranges`` (word offsets), ``n_words``, ``n_removed`` and ``kept_text``.

    A word and its trailing whitespace are removed if the word is in a window that also occurs earlier, either in a
    document with a smaller id or in the same document. Windows are matched against the input, before any removal.

    Null texts are treated as empty, and texts shorter than one window are kept. Null ids sort last. Different texts
    with the same id are ordered by hash, while duplicate rows count as one document and get the same result. Texts
    are never truncated, and empty input returns no rows.
    """
    if window_words < 1:
        raise GleaneryError("A window needs at least one word.")
    sort_keys = coalesce(col("doc_id").cast("long"), lit(MAX_RANK)).alias(
        "rank"
    ), xxhash64("text").alias("tie")
    texts = repartition_small_corpus(docs.select("doc_id", "text")).select(
        *sort_keys, sanitize_text().alias("text")
    )
    repeats = find_repeated_windows(texts, window_words, bucket_bytes)

    word_range = struct(
        "start", (col("start") + col("count") + window_words - 1).alias("end")
    )
    ranges = repeats.groupBy(struct("rank", "tie").alias("key")).agg(
        collect_set(word_range).alias("ranges")
    )
    annotated = left_join_results(
        docs,
        ranges.select("key", merge_ranges_column("ranges").alias("removed_ranges")),
        struct(*sort_keys),
    )
    annotated = annotated.withColumn(
        "removed_ranges", coalesce("removed_ranges", array().cast(RANGES_TYPE))
    )
    result_type = "struct<n_words: long, n_removed: long, kept_text: string>"
    return with_struct_fields(
        annotated, map_rows(_remove, result_type, sanitize_text(), "removed_ranges")
    )
