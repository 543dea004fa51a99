"""Model-free text embeddings using feature hashing: L2-normalised counts of words and character bigrams.

A text yields about one token per character, so exploding and hashing in SQL would cost one SHA-256 per character.
Counting within an Arrow batch hashes each distinct token once and avoids a shuffle.
"""

import hashlib
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from gleanery.functions.text import WHITE_SPACE

DIMENSIONS = 384
_CODE_POINT_BITS = 21
# Counting tokens uses about 60 bytes of memory per character.
_CHARS_PER_BATCH = 500_000


def vectors_to_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length vectors to a matrix with one row per vector."""
    return (
        pc.list_flatten(vectors)
        .to_numpy()
        .astype(np.float64, copy=False)
        .reshape(len(vectors), -1)
    )


def matrix_to_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert the rows of a matrix to an Arrow column of vectors."""
    return pa.ListArray.from_arrays(
        np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1], matrix.ravel()
    )


def _hash_to_buckets(tokens: Iterable[str], dimensions: int) -> np.ndarray:
    digest_prefixes = b"".join(
        hashlib.sha256(token.encode()).digest()[:4] for token in tokens
    )
    return np.frombuffer(digest_prefixes, ">u4").astype(np.int64) % dimensions


def _word_feature_indexes(texts: list[str], dimensions: int) -> np.ndarray:
    """Return the index of each word in the flattened texts-by-buckets matrix."""
    cleaned = pc.replace_substring_regex(
        pa.array(texts, pa.large_string()), f"[{WHITE_SPACE.replace(' ', '')}]", " "
    )
    tokens = pc.split_pattern(cleaned, " ")
    words = tokens.flatten().dictionary_encode()
    word_ids = words.indices.to_numpy()
    buckets = _hash_to_buckets(words.dictionary.to_pylist(), dimensions)
    is_word = pc.binary_length(words.dictionary).to_numpy() > 0
    return (pc.list_parent_indices(tokens).to_numpy() * dimensions + buckets[word_ids])[
        is_word[word_ids]
    ]


def _bigram_feature_indexes(texts: list[str], dimensions: int) -> np.ndarray:
    """Return the index of each character bigram in the flattened texts-by-buckets matrix."""
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), "<u4").astype(
        np.int64
    )
    row_offsets = np.repeat(
        np.arange(len(texts)) * dimensions, [len(text) for text in texts]
    )
    bigrams = pa.array(
        code_points[:-1] << _CODE_POINT_BITS | code_points[1:]
    ).dictionary_encode()
    code_point_pairs = (
        divmod(bigram, 1 << _CODE_POINT_BITS)
        for bigram in bigrams.dictionary.to_numpy().tolist()
    )
    buckets = _hash_to_buckets(
        (chr(first) + chr(second) for first, second in code_point_pairs), dimensions
    )
    return (row_offsets[1:] + buckets[bigrams.indices.to_numpy()])[
        row_offsets[:-1] == row_offsets[1:]
    ]


def _embed(texts: list[str], dimensions: int) -> np.ndarray:
    indexes = np.concatenate(
        [
            _word_feature_indexes(texts, dimensions),
            _bigram_feature_indexes(texts, dimensions),
        ]
    )
    counts = (
        np.bincount(indexes, minlength=len(texts) * dimensions)
        .reshape(-1, dimensions)
        .astype(np.float64)
    )
    return (
        counts
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", counts, counts)), 1.0)[:, None]
    )


def hash_embedding(text: Column | str, dimensions: int = DIMENSIONS) -> Column:
    """Compute a case-insensitive ``array<double>`` embedding. Null or blank text produces a zero vector."""

    @arrow_udf("array<double>")
    def embed(batch: pa.Array) -> pa.Array:
        texts = [
            (value or "").lower().strip(WHITE_SPACE) for value in batch.to_pylist()
        ]
        sub_batch_ids = np.cumsum([len(value) for value in texts]) // _CHARS_PER_BATCH
        bounds = [*np.unique(sub_batch_ids, return_index=True)[1], len(texts)]
        matrix = np.empty((len(texts), dimensions))
        for start, end in zip(bounds, bounds[1:]):
            matrix[start:end] = _embed(texts[start:end], dimensions)
        return matrix_to_vectors(matrix)

    return embed(text)
