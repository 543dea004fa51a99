"""Count keys, such as words or n-grams, over a corpus, and sum per-key values for each text.

The key table grows with the corpus, so it is never broadcast in full. A bounded number of the most frequent keys are
sent to the tasks, which resolve most occurrences with a map-side lookup. The remaining keys are joined, with no hot
keys left to skew the join. The size of the lookup table affects only performance, never the result.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    floor,
    log2,
    monotonically_increasing_id,
    zeroifnull,
)

from gleanery.execution import stage
from gleanery.llm.batches import (
    doc_key,
    map_text_slices,
    slice_batches,
    repartition_small_corpus,
    sanitize_text,
)
from gleanery.llm.ragged import segment_sums, to_lists

# Returns the flattened keys for a slice of texts, and each text's offset into them.
KeyExtractor = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

MAX_PENDING_KEYS = 1_500_000
LOOKUP_SLICE_BYTES = 4 << 20


def _merge_counts(counts: list[pa.Table]) -> pa.Table:
    merged = (
        pa.concat_tables(counts)
        .group_by("key", use_threads=False)
        .aggregate([("count", "sum")])
    )
    return pa.table({"key": merged["key"], "count": merged["count_sum"]})


def count_keys(docs: DataFrame, extract_keys: KeyExtractor, key_type: str) -> DataFrame:
    """Return each ``key`` in the texts with its ``count``, pre-aggregating each partition in bounded memory."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending = []
        for batch in slice_batches(batches):
            pending.append(
                pa.table(
                    pc.value_counts(extract_keys(batch["text"])[0]).flatten(),
                    ["key", "count"],
                )
            )
            if sum(map(len, pending)) > MAX_PENDING_KEYS:
                pending = [_merge_counts(pending)]
                if len(pending[0]) > MAX_PENDING_KEYS * 2 // 3:
                    yield from pending.pop().to_batches(100_000)
        if pending:
            yield from _merge_counts(pending).to_batches(100_000)

    texts = repartition_small_corpus(docs.select("doc_id", "text")).select(
        sanitize_text().alias("text")
    )
    partial_counts = texts.mapInArrow(count_partition, f"key {key_type}, count long")
    return partial_counts.groupBy("key").agg(F.sum("count").alias("count"))


def most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return at most ``limit`` rows with the highest ``count``, using a histogram cutoff to avoid sorting the rows."""
    bucket = floor(log2("count") * 8)
    cumulative_rows = 0
    for bucket_id, n_rows in sorted(
        counts.groupBy(bucket).agg(count("*")).collect(), reverse=True
    ):
        cumulative_rows += n_rows
        if cumulative_rows > limit:
            return counts.filter(bucket > bucket_id)
    return counts


def sum_per_text(
    docs: DataFrame,
    extract_keys: KeyExtractor,
    frequent: DataFrame,
    lookup_rare_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return each row's ``doc_key``, ``n_keys``, ``n_valued`` (keys with a value) and ``total`` (sum of the values).

    ``frequent`` must be a small lookup table of ``key`` and ``value``. ``lookup_rare_keys`` receives the remaining
    distinct keys and returns the same two columns for those that have a value.
    """
    lookup_table = frequent.select("key", "value").toArrow()
    frequent_keys = lookup_table["key"].combine_chunks()
    frequent_values = np.append(lookup_table["value"].to_numpy(), 0.0)

    def lookup_frequent_keys(texts: pa.Array) -> tuple:
        keys, offsets = extract_keys(texts)
        indices = pc.index_in(keys, frequent_keys).fill_null(-1).to_numpy()
        rare_positions = np.flatnonzero(indices < 0)
        rare_keys = to_lists(
            keys.take(rare_positions), np.searchsorted(rare_positions, offsets)
        )
        return (
            np.diff(offsets),
            segment_sums(indices >= 0, offsets),
            segment_sums(frequent_values[indices], offsets),
            rare_keys,
        )

    fields = f"n_keys long, n_valued long, total double, rare array<{dict(frequent.dtypes)['key']}>"
    lookup_result = map_text_slices(
        lookup_frequent_keys, fields, sanitize_text(), LOOKUP_SLICE_BYTES
    )
    rows = repartition_small_corpus(docs.select("doc_id", "text")).select(
        doc_key().alias("doc_key"), lookup_result.alias("found")
    )
    rows = stage(
        rows.select(monotonically_increasing_id().alias("row"), "doc_key", "found.*")
    )

    rare_occurrences = rows.select("row", explode("rare").alias("key"))
    rare_values = rare_occurrences.join(
        lookup_rare_keys(rare_occurrences.select("key").distinct()), "key"
    )
    rare_totals = rare_values.groupBy("row").agg(
        count("*").alias("n_rest"), F.sum("value").alias("rest")
    )
    return rows.join(rare_totals, "row", "left").select(
        "doc_key",
        "n_keys",
        (col("n_valued") + zeroifnull("n_rest")).alias("n_valued"),
        (col("total") + zeroifnull("rest")).alias("total"),
    )
