"""Bound the length of frequent phrases at each word position before shuffling any word windows.

A phrase is never more frequent than its unigrams, bigrams or trigrams. Counting these by hash gives upper bounds, so a
window can be replaced with padding from the first word that would take it below the minimum count. This preserves the
counts of all frequent phrases and collapses the many unique windows into a few that can be aggregated map-side.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame

from gleanery.execution import input_bytes, stage
from gleanery.llm.batches import map_text_slices, slice_batches, sanitize_text
from gleanery.llm.key_filter import key_filter, might_contain
from gleanery.llm.ragged import from_lists, run_offsets, segment_sums, to_lists
from gleanery.llm.words import Words, mix, split_words, utf8_buffers, window_hashes

SEGMENT_DELIMITERS = ".,;:!?\n\v\f\r"
WORD_DELIMITERS = " \t"
MAX_SKETCH_NGRAM = 3

MAX_BUFFERED_KEYS = 4_000_000
INPUT_BYTES_PER_RANGE = 2 << 20

_KEY_BITS = 40
_FEWEST_RANGE_BITS = 9
_MOST_RANGE_BITS = 24
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)
_IS_SEGMENT_DELIMITER = np.isin(np.arange(256), list(SEGMENT_DELIMITERS.encode()))


def _tokenize_with_ngram_keys(
    texts: pa.Array,
) -> tuple[Words, np.ndarray, list[np.ndarray]]:
    """Return lowercased words and, per position, the remaining segment length and the 1-, 2- and 3-gram hash keys."""
    data, byte_offsets = utf8_buffers(texts)
    lowercased = pa.LargeStringArray.from_buffers(
        len(texts), pa.py_buffer(byte_offsets), pa.py_buffer(_LOWER_CASE[data])
    )
    words = split_words(lowercased, SEGMENT_DELIMITERS + WORD_DELIMITERS)
    segment_offsets = np.union1d(
        np.searchsorted(words.starts, np.flatnonzero(_IS_SEGMENT_DELIMITER[data])),
        words.offsets,
    )
    remaining = np.repeat(segment_offsets[1:], np.diff(segment_offsets)) - np.arange(
        len(words.starts)
    )
    hashes = words.hashes()
    keys = (
        mix(window_hashes(hashes, width), width)
        for width in range(1, MAX_SKETCH_NGRAM + 1)
    )
    return (
        words,
        remaining,
        [(key >> np.uint64(64 - _KEY_BITS)).view(np.int64) for key in keys],
    )


def _packed_counts(
    low_bits: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield batches of partial n-gram counts for a partition, packed into one row of arrays per key range."""

    def count_and_pack(buffered_keys: list[np.ndarray]) -> pa.RecordBatch:
        keys, counts = np.unique(np.concatenate(buffered_keys), return_counts=True)
        offsets = run_offsets(keys >> low_bits)
        list_columns = (
            to_lists(values.astype(np.int32), offsets)
            for values in (keys % (1 << low_bits), counts)
        )
        return pa.record_batch(
            [keys[offsets[:-1]] >> low_bits << low_bits, *list_columns],
            ["start", "keys", "counts"],
        )

    buffered_keys = []
    for batch in slice_batches(batches):
        _, remaining, keys_by_width = _tokenize_with_ngram_keys(batch["text"])
        buffered_keys += [
            ngram_keys[remaining >= width]
            for width, ngram_keys in enumerate(keys_by_width, start=1)
        ]
        if sum(map(len, buffered_keys)) >= MAX_BUFFERED_KEYS:
            yield count_and_pack(buffered_keys)
            buffered_keys = []
    if buffered_keys:
        yield count_and_pack(buffered_keys)


def _build_frequent_key_filter(docs: DataFrame, min_count: int) -> Broadcast:
    """Build a broadcast membership filter that accepts every n-gram key occurring at least ``min_count`` times."""

    def find_frequent_keys(packed: pa.Table) -> pa.Table:
        keys, counts = (
            from_lists(packed[name].combine_chunks())[0].astype(np.int64)
            for name in ("keys", "counts")
        )
        keys, counts = np.divmod(np.sort(keys << 32 | counts), 1 << 32)
        offsets = run_offsets(keys)
        return pa.table(
            {
                "key": packed["start"][0].as_py()
                + keys[offsets[:-1]][segment_sums(counts, offsets) >= min_count]
            }
        )

    n_ranges = input_bytes(docs) // INPUT_BYTES_PER_RANGE
    range_bits = min(_MOST_RANGE_BITS, max(_FEWEST_RANGE_BITS, n_ranges.bit_length()))
    schema = "start long, keys array<int>, counts array<int>"
    packed = docs.select(sanitize_text().alias("text")).mapInArrow(
        partial(_packed_counts, _KEY_BITS - range_bits), schema
    )
    return key_filter(
        stage(packed.groupBy("start").applyInArrow(find_frequent_keys, "key long"))
    )


def _phrase_length_bounds(
    texts: pa.Array, bitmap: Broadcast, max_words: int
) -> tuple[pa.Array, pa.Array]:
    words, remaining, keys_by_width = _tokenize_with_ngram_keys(texts)
    max_lengths = np.zeros(len(remaining), np.int16)
    may_be_frequent = np.ones(len(remaining), bool)
    for width in range(1, max_words + 1):
        may_be_frequent = (
            may_be_frequent & np.roll(may_be_frequent, -1) & (remaining >= width)
        )
        for ngram_keys in keys_by_width[width - 1 : width]:
            may_be_frequent &= might_contain(bitmap, ngram_keys)
        max_lengths += may_be_frequent
    return to_lists(words.values, words.offsets), to_lists(max_lengths, words.offsets)


def words_with_phrase_bounds(docs: DataFrame, min_count: int, max_words: int) -> Column:
    """Tokenize the ``text`` column of ``docs`` into ``struct<words, reaches>``, lowercasing ASCII letters only.

    For each word, ``reaches`` bounds the length of any phrase that starts there and occurs at least ``min_count`` times
    in ``docs``. The bound is at most ``max_words`` and never extends past punctuation or a line break.
    """
    bitmap = _build_frequent_key_filter(docs, min_count)
    schema = "words array<string>, reaches array<smallint>"
    return map_text_slices(
        lambda texts: _phrase_length_bounds(texts, bitmap, max_words),
        schema,
        sanitize_text(),
    )
