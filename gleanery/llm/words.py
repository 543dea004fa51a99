"""Vectorized word tokenization and sliding windows (n-grams) over a batch of texts."""

import itertools
import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from gleanery.llm.ragged import lengths_to_offsets, concat_ranges, run_offsets, to_lists

SPACE = r"\x20\x09-\x0D"

# The multipliers of the SplitMix64 generator.
GOLDEN, MIX_FIRST, MIX_SECOND = map(
    np.uint64, (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)
)


def utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of the texts and their byte offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


class Words(NamedTuple):
    """A tokenized batch of texts: the words, their byte ranges in the batch, and each text's offset into the words."""

    values: pa.Array
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def numbers(self) -> np.ndarray:
        """Return a dictionary-encoded id per word. Ids are only comparable within this batch."""
        return self.values.dictionary_encode().indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash per word that is stable across batches."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(map(xxhash.xxh3_64_intdigest, distinct), np.uint64)[
            encoded.indices.to_numpy()
        ]

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every ``width``-word window within a text, and each text's offset into the windows."""
        counts = np.maximum(np.diff(self.offsets) - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def joined(
        self, start_indices: np.ndarray, counts: np.ndarray, separator: str
    ) -> pa.Array:
        """Join ``counts[i]`` words from ``start_indices[i]`` onward with ``separator``, for each window ``i``."""
        return pc.binary_join(
            to_lists(
                self.values.take(concat_ranges(start_indices, counts)),
                lengths_to_offsets(counts),
            ),
            separator,
        )


def split_words(texts: pa.Array, separators: str = SPACE) -> Words:
    """Split texts on ``separators``, given as the body of an ASCII-only regex character class."""
    is_word_byte = np.ones(256, bool)
    is_word_byte[
        list(b"".join(re.findall(f"[{separators}]".encode(), bytes(range(128)))))
    ] = False
    data, bounds = utf8_buffers(texts)
    word_mask = is_word_byte[data]
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[1:] & word_mask[:-1]
    continues_word[bounds] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    buffers = pa.py_buffer(
        lengths_to_offsets(ends - starts).astype(np.int32)
    ), pa.py_buffer(data[word_mask])
    return Words(
        pa.StringArray.from_buffers(len(starts), *buffers),
        starts,
        ends,
        np.searchsorted(starts, bounds),
    )


def word_boundaries(text: str, separators: str = SPACE) -> tuple[list[int], list[int]]:
    """Return the start and end offsets of the words in ``text``, in code points."""
    boundaries = list(
        itertools.accumulate(map(len, re.split(f"([^{separators}]+)", text)))
    )
    return boundaries[:-1:2], boundaries[1::2]


def mix(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash integers to unsigned 64-bit values with the bijective SplitMix64 mixer."""
    mixed = (values.astype(np.uint64) + np.uint64(seed + 1)) * GOLDEN
    for shift, multiplier in ((30, MIX_FIRST), (27, MIX_SECOND)):
        mixed ^= mixed >> np.uint64(shift)
        mixed *= multiplier
    return mixed ^ (mixed >> np.uint64(31))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return a polynomial hash of the ``width`` hashes from each position. Undefined for windows that run past the end."""
    combined = hashes.copy()
    for step in range(1, width):
        combined *= GOLDEN
        combined[:-step] += hashes[step:]
    return combined


def repeated_windows(
    tokens: np.ndarray, starts: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices into ``starts`` of duplicate windows, and of the first occurrence of each.

    Windows are sorted by hash and then compared token by token. A hash collision triggers a retry with a new seed, so
    the result is exact.
    """
    for seed in itertools.count():
        hashes = window_hashes(mix(tokens, seed), width)[starts]
        order = np.argsort(hashes)
        group_offsets = run_offsets(hashes[order])
        first_idx = np.empty_like(order)
        first_idx[order] = np.repeat(
            np.minimum.reduceat(order, group_offsets[:-1]), np.diff(group_offsets)
        )
        duplicate_idx = np.flatnonzero(first_idx != np.arange(len(first_idx)))
        duplicate_starts, original_starts = (
            starts[duplicate_idx],
            starts[first_idx[duplicate_idx]],
        )
        if all(
            np.array_equal(
                tokens[step:][duplicate_starts], tokens[step:][original_starts]
            )
            for step in range(width)
        ):
            return duplicate_idx, first_idx[duplicate_idx]


def coverage_mask(starts: np.ndarray, ends: np.ndarray, length: int) -> np.ndarray:
    """Return a boolean mask of size ``length`` marking the positions covered by at least one range."""
    deltas = np.bincount(starts, minlength=length + 1) - np.bincount(
        ends, minlength=length + 1
    )
    return np.cumsum(deltas[:length]) > 0
