"""Find every word window that duplicates an earlier one, using super-k-mer partitioning.

A window's minimiser is its short word n-gram (m-mer) with the smallest hash, so equal windows have equal minimisers.
Consecutive windows usually share a minimiser and are shuffled to its bucket as a single string, a super-k-mer. This
reduces the shuffle size from about twenty times the text size to about three.

Three measures mitigate bucket skew, even for a passage that appears in a third of the corpus. Frequent m-mers are never
used as minimisers. Super-k-mers are deduplicated within each slice before the shuffle. Buckets that are still too large
for memory are processed in chunks, and the first occurrences from each chunk are reconciled in a regular aggregation.
"""

import itertools
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, octet_length, struct, zeroifnull

from gleanery.execution import stage
from gleanery.llm.batches import arrow_schema, slice_batches
from gleanery.llm.frequencies import most_frequent
from gleanery.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from gleanery.llm.words import (
    Words,
    mix,
    repeated_windows,
    split_words,
    utf8_buffers,
    window_hashes,
)

MER_WORDS = 4
SLICE_BYTES = 4 << 20
BUCKET_BYTES = 4 << 20
BUCKETS_PER_TASK = 4
MAX_HOT_MERS = 200_000
MIN_HOT_COUNT_IN_SLICE = 4
MINIMIZER_SENTINEL = np.iinfo(np.uint64).max

# ``window`` is null for a run of ``count`` repeated windows. Otherwise the row is its first occurrence in a chunk.
WINDOW_MATCH_SCHEMA = "rank long, tie long, start int, count int, window string"


class _SuperKmers(NamedTuple):
    """Runs of ``count`` windows starting at word ``start`` of a document. Known repeats are shuffled without text."""

    rank: np.ndarray
    tie: np.ndarray
    start: np.ndarray
    count: np.ndarray
    n_words: np.ndarray


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    minima, current_width = values.copy(), 1
    while current_width < width:
        step = min(current_width, width - current_width)
        minima[:-step] = np.minimum(minima[:-step], minima[step:])
        current_width += step
    return minima


def _join_word_runs(
    words: Words, starts: np.ndarray, lengths: np.ndarray
) -> list[bytes]:
    """Join each run of words into a byte string, with one space after every word."""
    data, offsets = utf8_buffers(pc.binary_join_element_wise(words.values, "", " "))
    joined = data.tobytes()
    return [
        joined[start:end]
        for start, end in zip(
            offsets[starts].tolist(), offsets[starts + lengths].tolist()
        )
    ]


@dataclass(frozen=True)
class _SuperKmerPartitioner:
    """Splits texts into super-k-mers and serialises them by bucket."""

    width: int
    n_buckets: int
    hot_mers: pa.Array

    def _minimisers(self, words: Words, starts: np.ndarray) -> np.ndarray:
        hashes = words.hashes()
        mer_words = min(MER_WORDS, self.width)
        mers = mix(window_hashes(hashes, mer_words))
        mers[
            pc.is_in(mers.view(np.int64), self.hot_mers).to_numpy(zero_copy_only=False)
        ] = MINIMIZER_SENTINEL
        minimisers = _sliding_minimum(mers, self.width - mer_words + 1)[starts]
        # Fall back to the hash of the whole window if all of its m-mers are hot.
        if (is_hot := minimisers == MINIMIZER_SENTINEL).any():
            minimisers[is_hot] = window_hashes(hashes, self.width)[starts[is_hot]]
        return minimisers

    def pack(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Pack texts sorted by (``rank``, ``tie``) into one compressed row per bucket, dropping duplicate rows."""
        batch = batch.take(
            run_offsets(batch["rank"].to_numpy(), batch["tie"].to_numpy())[:-1]
        )
        words = split_words(batch["text"])
        starts, offsets = words.windows(self.width)
        minimisers = self._minimisers(words, starts)
        window_rows = parent_indices(offsets)
        kmer_offsets = run_offsets(minimisers, window_rows)
        kmer_texts = _join_word_runs(
            words, starts[kmer_offsets[:-1]], np.diff(kmer_offsets) + self.width - 1
        )
        seen = {}
        kmer_indices = np.arange(len(kmer_texts))
        is_first = (
            np.fromiter(map(seen.setdefault, kmer_texts, itertools.count()), np.int64)
            == kmer_indices
        )

        run_starts = run_offsets(
            np.where(is_first, kmer_indices, -1), window_rows[kmer_offsets[:-1]]
        )
        counts = np.diff(kmer_offsets[run_starts])
        run_starts = run_starts[:-1]
        first_windows = kmer_offsets[run_starts]
        run_rows = window_rows[kmer_offsets[run_starts]]
        is_first = is_first[run_starts]
        rank = batch["rank"].to_numpy()[run_rows]
        tie = batch["tie"].to_numpy()[run_rows]
        start = starts[first_windows] - words.offsets[run_rows]
        n_words = is_first * (counts + self.width - 1)
        buckets = (
            np.where(is_first, mix(minimisers[first_windows]), mix(rank ^ tie))
            % self.n_buckets
        ).astype(np.int32)

        order = np.argsort(buckets, kind="stable")
        kmer_table = np.array(_SuperKmers(rank, tie, start, counts, n_words))
        bucket_offsets = run_offsets(buckets[order])
        compress = zstandard.ZstdCompressor(1).compress
        positions = []
        strings = []
        for indices in (
            order[low:high] for low, high in itertools.pairwise(bucket_offsets.tolist())
        ):
            positions.append(compress(kmer_table[:, indices].tobytes()))
            strings.append(
                compress(
                    b"".join(
                        map(
                            kmer_texts.__getitem__,
                            run_starts[indices[is_first[indices]]].tolist(),
                        )
                    )
                )
            )
        columns = [
            buckets[order[bucket_offsets[:-1]]],
            pa.array(positions, pa.binary()),
            pa.array(strings, pa.binary()),
        ]
        return pa.record_batch(columns, ["bucket", "places", "strings"])


def _chunk_bucket(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[tuple[list, list, bool]]:
    """Yield a bucket's position tables and strings in chunks, with a flag for whether the chunk is the whole bucket."""
    decompress = zstandard.ZstdDecompressor().decompress
    positions = []
    strings = []
    chunk_bytes = 0
    is_whole_bucket = True
    for batch in batches:
        for packed_positions, packed_strings in zip(
            batch["places"].to_pylist(), batch["strings"].to_pylist()
        ):
            if chunk_bytes > max_bytes:
                yield positions, strings, False
                positions = []
                strings = []
                chunk_bytes = 0
                is_whole_bucket = False
            positions.append(
                np.frombuffer(decompress(packed_positions), np.int64).reshape(
                    len(_SuperKmers._fields), -1
                )
            )
            strings.append(decompress(packed_strings))
            chunk_bytes += len(strings[-1]) + positions[-1].nbytes
    yield positions, strings, is_whole_bucket


def _find_repeats_in_chunk(
    positions: list[np.ndarray], strings: list[bytes], is_whole_bucket: bool, width: int
) -> Iterator[list]:
    kmers = _SuperKmers(*np.concatenate(positions, axis=1))
    is_known_repeat = kmers.n_words == 0
    yield [column[is_known_repeat] for column in kmers[:4]] + [
        pa.nulls(int(is_known_repeat.sum()))
    ]

    words = split_words(pa.array([b"".join(strings)]))
    order = np.lexsort((kmers.start, kmers.tie, kmers.rank))
    order = order[~is_known_repeat[order]]
    kmer_indices = np.repeat(order, kmers.count[order])
    window_offsets = concat_ranges(np.zeros_like(order), kmers.count[order])
    windows = np.stack(
        [
            kmers.rank[kmer_indices],
            kmers.tie[kmer_indices],
            kmers.start[kmer_indices] + window_offsets,
        ]
    )
    starts = lengths_to_offsets(kmers.n_words)[kmer_indices] + window_offsets
    duplicates, originals = repeated_windows(words.numbers(), starts, width)
    # Windows from duplicate rows have the same position, so they do not count as repeats of each other.
    repeats = duplicates[(windows[:, duplicates] != windows[:, originals]).any(axis=0)]
    repeat_offsets = run_offsets(
        kmer_indices[repeats], repeats - np.arange(len(repeats))
    )
    yield [
        *windows[:, repeats[repeat_offsets[:-1]]],
        np.diff(repeat_offsets),
        pa.nulls(len(repeat_offsets) - 1),
    ]

    if not is_whole_bucket:
        first_occurrences = np.delete(np.arange(len(starts)), duplicates)
        for indices in np.array_split(
            first_occurrences, 1 + len(first_occurrences) // 50_000
        ):
            yield [
                *windows[:, indices],
                np.ones_like(indices),
                _join_word_runs(words, starts[indices], np.full_like(indices, width)),
            ]


def _find_hot_mers(texts: DataFrame, width: int, min_count: int) -> pa.Array:
    """Find m-mers frequent enough to skew a bucket. The selection affects only partitioning, never the result."""

    def count_mers_per_slice(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            mers = np.sort(
                mix(
                    window_hashes(
                        split_words(batch["text"]).hashes(), min(MER_WORDS, width)
                    )
                )
            )
            group_offsets = run_offsets(mers)
            counts = pa.record_batch(
                {
                    "mer": mers[group_offsets[:-1]].view(np.int64),
                    "count": np.diff(group_offsets),
                }
            )
            yield counts.filter(np.diff(group_offsets) >= MIN_HOT_COUNT_IN_SLICE)

    counts = texts.select("text").mapInArrow(
        count_mers_per_slice, "mer long, count long"
    )
    hot_mers = (
        counts.groupBy("mer")
        .agg(F.sum("count").alias("count"))
        .filter(col("count") >= min_count)
    )
    return (
        most_frequent(stage(hot_mers), MAX_HOT_MERS)
        .select("mer")
        .toArrow()["mer"]
        .combine_chunks()
    )


def find_repeated_windows(
    texts: DataFrame, width: int, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Return runs of ``count`` windows that also occur earlier, starting at word ``start`` of text (``rank``, ``tie``).

    ``texts`` must have the non-null columns ``rank``, ``tie`` and ``text``. The first two form the sort key, which only
    duplicate rows may share.
    """
    windows_per_kmer = (width - min(MER_WORDS, width) + 2) / 2
    text_bytes = texts.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
    packed_bytes = text_bytes * (windows_per_kmer + width - 1) / windows_per_kmer
    n_tasks = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_buckets = max(BUCKETS_PER_TASK * n_tasks, int(packed_bytes / bucket_bytes))
    # An m-mer is hot if it would grow a bucket by 25%, assuming about six bytes per word.
    hot_threshold = max(
        MIN_HOT_COUNT_IN_SLICE, int(text_bytes / 6 / windows_per_kmer / n_buckets / 4)
    )
    partitioner = _SuperKmerPartitioner(
        width, n_buckets, _find_hot_mers(texts, width, hot_threshold)
    )

    def find_repeats_in_bucket(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in _chunk_bucket(batches, 3 * bucket_bytes):
            yield from (
                pa.record_batch(columns, schema=schema)
                for columns in _find_repeats_in_chunk(*chunk, width)
            )

    schema = arrow_schema(WINDOW_MATCH_SCHEMA)
    # Sorting also makes slicing deterministic, so a retried task sends the same data to each bucket.
    packed = (
        texts.select("rank", "tie", "text")
        .sortWithinPartitions("rank", "tie")
        .mapInArrow(
            lambda batches: map(partitioner.pack, slice_batches(batches, SLICE_BYTES)),
            "bucket int, places binary, strings binary",
        )
    )
    matches = stage(
        packed.groupBy("bucket").applyInArrow(
            find_repeats_in_bucket, WINDOW_MATCH_SCHEMA
        )
    )

    position = struct("rank", "tie", "start")
    candidates = matches.filter("window IS NOT NULL")
    earliest = candidates.groupBy("window").agg(F.min(position).alias("earliest"))
    cross_chunk_repeats = (
        candidates.join(earliest, "window")
        .filter(position != col("earliest"))
        .drop("earliest")
    )
    return (
        matches.filter("window IS NULL").unionByName(cross_chunk_repeats).drop("window")
    )
