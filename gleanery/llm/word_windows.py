"""Extract candidate terms for toxicity scoring: single words and concatenated windows of adjacent words."""

import itertools
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import lower, regexp_replace, when

from gleanery.llm.ragged import parent_indices
from gleanery.llm.words import Words, mix, utf8_buffers, window_hashes

# Longer tokens are treated as multiple words written without spaces.
MAX_WORD_LENGTH = 32
# Word separator. The kernel sees it as one inserted character, which also lets it learn that a word pair is harmless.
GAP = "-"
_UNSEGMENTED_SCRIPTS = (
    r"\p{IsHan}\p{IsHiragana}\p{IsKatakana}\p{IsThai}\p{IsLao}\p{IsKhmer}\p{IsMyanmar}"
)


def normalize_text(text: Column) -> Column:
    """Lowercase, replace non-alphanumerics with spaces, and split overlong tokens and unsegmented scripts into characters."""
    cleaned = regexp_replace(lower(text), r"[^\p{L}\p{M}\p{N} ]++", " ")
    long_token_pattern = rf"(?<![^ ])[^ ](?=[^ ]{{{MAX_WORD_LENGTH}}})|\G(?!\A)[^ ]"
    segmented = regexp_replace(
        regexp_replace(cleaned, long_token_pattern, "$0 "),
        f"[{_UNSEGMENTED_SCRIPTS}]",
        " $0 ",
    )
    # Fast path: nearly all texts pass this cheap check and skip two slow regex passes.
    skip_segmentation = text.rlike(
        rf"\A(?:[^\s\x{{e00}}-\x{{10ffff}}]{{0,{MAX_WORD_LENGTH}}}+(?:\s|\z))*+\z"
    )
    return when(skip_segmentation, cleaned).otherwise(segmented)


class Windows(NamedTuple):
    """Windows of consecutive words, each given by the index of its first word and its word count."""

    firsts: np.ndarray
    counts: np.ndarray

    def strings(self, words: Words) -> pa.Array:
        """Join each window's words with ``GAP``, or with no separator if they are all single characters."""
        joined = words.joined(self.firsts, self.counts, GAP)
        is_spelled_out = pc.equal(pc.utf8_length(joined), pa.array(2 * self.counts - 1))
        return pc.if_else(is_spelled_out, pc.replace_substring(joined, GAP, ""), joined)


def all_windows(words: Words, max_words: int) -> tuple[Windows, np.ndarray]:
    """Return all windows of 2 to ``max_words`` consecutive words within each text, and their hashes."""
    hashes = words.hashes()
    widths = range(2, max_words + 1)
    starts = [words.windows(width)[0] for width in widths]
    keys = np.concatenate(
        [
            mix(window_hashes(hashes, width)[indices])
            for width, indices in zip(widths, starts)
        ]
    )
    return Windows(
        np.concatenate(starts), np.repeat(widths, list(map(len, starts)))
    ), keys.view(np.int64)


@dataclass(frozen=True)
class Outlines:
    """Signatures for prefiltering windows. Each packs a term's two-byte prefix, two-byte suffix and an allowed length."""

    packed: np.ndarray

    @classmethod
    def of(cls, terms: Iterable[str], max_gaps: int) -> "Outlines":
        """Build signatures that allow up to ``max_gaps`` inserted characters of each term's average byte width."""
        stripped = (term.replace(GAP, "") for term in terms)
        encoded = ((term.encode(), len(term)) for term in stripped if len(term) > 1)
        packed = {
            int.from_bytes(term_bytes[:2] + term_bytes[-2:]) << 16 | length
            for term_bytes, n_chars in encoded
            for length in range(
                len(term_bytes),
                len(term_bytes) + max_gaps * len(term_bytes) // n_chars + 1,
            )
        }
        return cls(np.array(sorted(packed), np.int64))

    def windows(self, words: Words) -> Windows:
        """Return the windows of two or more words whose concatenation matches a signature."""
        data, bounds = utf8_buffers(words.values)
        data, max_length_by_prefix = np.append(data, np.uint8(0)), np.zeros(
            1 << 16, np.int64
        )
        np.maximum.at(max_length_by_prefix, self.packed >> 32, self.packed & 0xFFFF)

        def read_byte_pairs(positions: np.ndarray) -> np.ndarray:
            return data[positions].astype(np.int64) << 8 | data[positions + 1]

        prefixes = read_byte_pairs(bounds[:-1])
        text_ends = words.offsets[1:][parent_indices(words.offsets)]
        starts = np.flatnonzero(max_length_by_prefix[prefixes])
        matches = []
        for width in itertools.count(2):
            starts = starts[starts + width <= text_ends[starts]]
            starts = starts[
                bounds[starts + width] - bounds[starts]
                <= max_length_by_prefix[prefixes[starts]]
            ]
            byte_ends = bounds[starts + width]
            signatures = (
                prefixes[starts] << 32
                | read_byte_pairs(byte_ends - 2) << 16
                | byte_ends - bounds[starts]
            )
            matched_starts = starts[np.isin(signatures, self.packed)]
            matches.append((matched_starts, np.full(len(matched_starts), width)))
            if not len(starts):
                return Windows(*map(np.concatenate, zip(*matches)))
