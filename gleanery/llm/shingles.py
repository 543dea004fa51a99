"""Hashed word shingle sets, with the size bands and partition signatures derived from a Jaccard threshold."""

import math
from dataclasses import dataclass
from fractions import Fraction
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gleanery.errors import GleaneryError
from gleanery.llm.ragged import (
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
)
from gleanery.llm.words import mix, split_words, window_hashes

MIN_BAND_RATIO = Fraction(3, 2)
MAX_SET_SIZE = 1 << 31


class SizeBandEntries(NamedTuple):
    """Assignments of sets to size bands: each set's own band and, as a visitor, the band below if it may match there.

    A matching set in that band differs by at most ``max_distance`` shingles. Each band splits the hash range into more
    partitions than that, so matching sets are identical in many partitions. ``signatures`` holds one value per
    partition, which is odd if and only if the partition is empty.
    """

    sets: np.ndarray
    is_visitor: np.ndarray
    max_distance: np.ndarray
    signatures: np.ndarray
    offsets: np.ndarray


class ShingleSets(NamedTuple):
    """The distinct 64-bit shingle hashes of each text in a batch, in ascending order."""

    shingles: np.ndarray
    offsets: np.ndarray

    def fingerprints(self) -> np.ndarray:
        """Return a 128-bit hash of each set as a row of two int64 values."""
        digests = map(
            xxhash.xxh3_128_digest, np.split(self.shingles, self.offsets[1:-1])
        )
        return np.frombuffer(b"".join(digests), "<i8").reshape(-1, 2)


@dataclass(frozen=True)
class JaccardCriterion:
    """Matches texts whose shingles of ``words`` words have a Jaccard similarity of at least ``threshold``."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.fraction <= 1:
            raise GleaneryError(
                "A shingle needs a word, and the threshold must be above 0 and at most 1."
            )

    @property
    def fraction(self) -> Fraction:
        """The threshold as a fraction, so that floating-point error does not exclude pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def links(self, overlap: np.ndarray, total_size: np.ndarray) -> np.ndarray:
        """Return whether each pair meets the threshold, given its intersection size and the sum of its set sizes."""
        return (
            overlap * self.fraction.denominator
            >= (total_size - overlap) * self.fraction.numerator
        )

    def sets(self, texts: pa.Array) -> ShingleSets:
        """Build shingle sets from ASCII-lowercased texts. A non-blank text with too few words yields one shingle."""
        words = split_words(pc.ascii_lower(texts))
        hashes = words.hashes()
        counts = np.diff(words.offsets)
        windows = window_hashes(hashes, self.words)
        for count in set(counts[(0 < counts) & (counts < self.words)].tolist()):
            starts = words.offsets[:-1][counts == count]
            windows[starts] = window_hashes(
                hashes[concat_ranges(starts, np.full_like(starts, count))], count
            )[::count]
        counts = np.where(counts > 0, np.maximum(counts - self.words + 1, 1), 0)
        shingles = mix(windows[concat_ranges(words.offsets[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        distinct_indices = run_offsets(shingles, parent_indices(offsets))[:-1]
        return ShingleSets(
            shingles[distinct_indices], np.searchsorted(distinct_indices, offsets)
        )

    def _band_starts(self) -> np.ndarray:
        starts = [1]
        while starts[-1] <= MAX_SET_SIZE:
            starts.append(
                math.ceil(starts[-1] * max(MIN_BAND_RATIO, 1 / self.fraction))
            )
        return np.array(starts)

    def entries(self, sets: ShingleSets) -> SizeBandEntries:
        """Return one or two entries per non-empty set, in order. A pair is compared in the band of its smaller set."""
        numerator, denominator = self.fraction.as_integer_ratio()
        sizes = np.diff(sets.offsets)
        band_starts = self._band_starts()
        own_band, min_band = (
            np.searchsorted(
                band_starts, [sizes, -(-sizes * numerator // denominator)], "right"
            )
            - 1
        )
        n_bands = np.where(sizes > 0, own_band - min_band + 1, 0)
        set_indices = parent_indices(lengths_to_offsets(n_bands))
        bands = concat_ranges(min_band, n_bands)
        sizes = sizes[set_indices]
        max_sizes = band_starts[bands + 1] - 1
        max_distance, band_distance = (
            np.array([np.minimum(sizes, max_sizes), max_sizes])
            * (denominator - numerator)
            // numerator
        )
        n_partitions = (3 * band_distance + 3) // 2
        offsets = lengths_to_offsets(n_partitions)

        shingles = sets.shingles[concat_ranges(sets.offsets[set_indices], sizes)]
        partition_indices = np.repeat(offsets[:-1], sizes) + (
            (shingles >> 33).view(np.int64) * np.repeat(n_partitions, sizes) >> 31
        )
        signatures = mix(concat_ranges(bands << 40, n_partitions))
        np.add.at(signatures, partition_indices, shingles)
        signatures = signatures.view(np.int64) | 1
        signatures[partition_indices] &= ~1
        return SizeBandEntries(
            set_indices,
            bands < own_band[set_indices],
            max_distance,
            signatures,
            offsets,
        )
