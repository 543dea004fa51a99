"""The gap-weighted subsequence kernel (Lodhi et al., 2002) and an SVM trained on its Nystroem features."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pandas as pd

from gleanery.llm.ragged import (
    slices_by_weight,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    run_offsets,
    segment_sums,
)
from gleanery.llm.words import GOLDEN, mix

# Each occurrence is packed into one integer sort key: string index, subsequence hash and gap count.
HASH_BITS, GAP_BITS = 44, 4
CHARS_PER_BATCH = 8192
NEWTON_STEPS = 50
# Caps the rows per feature matrix, regardless of the number of training examples.
EXAMPLES_PER_BLOCK = 6_000


class SubsequenceFeatures(NamedTuple):
    """The distinct subsequences of each string and their weights, as an L2-normalised sparse vector."""

    subsequences: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray


def _batch_slices(strings: Sequence[str]) -> list[slice]:
    return list(
        slices_by_weight(np.fromiter(map(len, strings), np.int64) + 2, CHARS_PER_BATCH)
    )


@dataclass(frozen=True)
class SubsequenceKernel:
    """Compares strings, padded with a space at each end, by their shared subsequences of the given ``lengths``.

    An occurrence's weight is multiplied by ``decay`` for each skipped character. At most ``max_gaps`` characters may be
    skipped in total, which keeps the cost linear in the string length.
    """

    lengths: tuple[int, ...] = (3,)
    decay: float = 0.8
    max_gaps: int = 3

    def features(self, strings: Sequence[str]) -> SubsequenceFeatures:
        """Compute vectors whose inner products equal the normalised kernel. Requires fewer than 65,536 strings."""
        padded = [f" {string} " for string in strings]
        char_hashes = mix(np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32))
        string_indices = parent_indices(
            lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
        ).astype(np.uint64)
        key_prefix, partial_hashes, key_chunks = (
            string_indices << (HASH_BITS + GAP_BITS),
            [(0, char_hashes * GOLDEN)],
            [],
        )
        for length in range(1, max(self.lengths) + 1):
            for last_offset, hashes in partial_hashes if length in self.lengths else ():
                keys = (
                    key_prefix[: len(hashes)]
                    | (hashes >> (64 - HASH_BITS) << GAP_BITS)
                    | (last_offset + 1 - length)
                )
                key_chunks.append(
                    keys[string_indices[: len(hashes)] == string_indices[last_offset:]]
                )
            partial_hashes = [
                (
                    next_offset,
                    (
                        hashes[: len(char_hashes[next_offset:])]
                        + char_hashes[next_offset:]
                    )
                    * GOLDEN,
                )
                for last_offset, hashes in (
                    partial_hashes if length < max(self.lengths) else ()
                )
                for next_offset in range(last_offset + 1, length + self.max_gaps + 1)
            ]
        keys = np.sort(np.concatenate(key_chunks))
        group_offsets = run_offsets(keys >> GAP_BITS)
        weights = segment_sums(
            (self.decay ** np.arange(1 << GAP_BITS))[
                keys.view(np.int64) & ((1 << GAP_BITS) - 1)
            ],
            group_offsets,
        )
        keys = (keys[group_offsets[:-1]] >> GAP_BITS).view(np.int64)
        offsets = np.searchsorted(keys, np.arange(len(strings) + 1) << HASH_BITS)
        norms = np.sqrt(segment_sums(weights * weights, offsets))
        return SubsequenceFeatures(
            keys & ((1 << HASH_BITS) - 1),
            weights / np.repeat(norms, np.diff(offsets)),
            offsets,
        )

    def occurrences(
        self, strings: Sequence[str]
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the subsequence hash, string index and weight of each feature, for any number of strings."""
        batches = (
            (batch.start, self.features(strings[batch]))
            for batch in _batch_slices(strings) or [slice(0, 0)]
        )
        parts = (
            (
                features.subsequences,
                parent_indices(features.offsets) + start,
                features.weights,
            )
            for start, features in batches
        )
        return tuple(map(np.concatenate, zip(*parts)))

    def matrix(
        self,
        strings: Sequence[str],
        landmarks: Sequence[str],
        groups: np.ndarray | None = None,
    ) -> np.ndarray:
        """Compute the kernel matrix between strings (rows) and landmarks (columns).

        If given, ``groups`` maps each landmark to a column index, and each column is the sum over its landmarks.
        """
        groups = np.arange(len(landmarks)) if groups is None else groups
        n_columns = groups.max(initial=-1) + 1
        hashes, landmark_indices, weights = self.occurrences(landmarks)
        pairs, inverse = np.unique(
            np.stack([hashes, groups[landmark_indices]], axis=1),
            axis=0,
            return_inverse=True,
        )
        hashes, columns, weights = (
            pairs[:, 0].copy(),
            pairs[:, 1],
            np.bincount(inverse.ravel(), weights),
        )
        kernel_matrix = np.empty((len(strings), n_columns))
        for batch in _batch_slices(strings):
            features = self.features(strings[batch])
            starts, ends = (
                np.searchsorted(hashes, features.subsequences, side)
                for side in ("left", "right")
            )
            counts = ends - starts
            matches = concat_ranges(starts, ends - starts)
            flat_indices = (
                np.repeat(parent_indices(features.offsets) * n_columns, counts)
                + columns[matches]
            )
            products = np.repeat(features.weights, counts) * weights[matches]
            kernel_matrix[batch] = np.bincount(
                flat_indices, products, kernel_matrix[batch].size
            ).reshape(-1, n_columns)
        return kernel_matrix


@dataclass(frozen=True)
class KernelMachine:
    """The decision function ``bias + sum(coefficient * kernel(string, landmark))``.

    The sum is precomputed as one weight per subsequence, so prediction cost is independent of the number of landmarks.
    """

    kernel: SubsequenceKernel
    subsequences: pd.Index
    weights: np.ndarray
    bias: float

    @classmethod
    def of(
        cls,
        kernel: SubsequenceKernel,
        landmarks: Sequence[str],
        coefficients: np.ndarray,
        bias: float,
    ):
        """Build a model from landmarks and their coefficients."""
        hashes, landmark_indices, weights = kernel.occurrences(landmarks)
        subsequences, inverse = np.unique(hashes, return_inverse=True)
        weights = np.bincount(
            inverse, weights * coefficients[landmark_indices], len(subsequences) + 1
        )
        return cls(kernel, pd.Index(subsequences), weights, bias)

    def margins(self, strings: Sequence[str]) -> np.ndarray:
        """Return the decision value of each string. A magnitude of at least 1 indicates a confident prediction."""
        margins = np.full(len(strings), self.bias, float)
        for batch in _batch_slices(strings):
            features = self.kernel.features(strings[batch])
            weights = self.weights[self.subsequences.get_indexer(features.subsequences)]
            margins[batch] += segment_sums(weights * features.weights, features.offsets)
        return margins


def _block_slices(count: int) -> list[slice]:
    return [
        slice(start, start + EXAMPLES_PER_BLOCK)
        for start in range(0, count, EXAMPLES_PER_BLOCK)
    ]


def _fit_linear_svm(
    get_feature_block: Callable[[int], np.ndarray],
    labels: np.ndarray,
    costs: np.ndarray,
    bias: float,
) -> np.ndarray:
    """Minimise half the squared norm plus the weighted squared hinge losses by Newton's method (Chapelle, 2007).

    ``get_feature_block`` returns the block starting at a row index. The normal equations are accumulated per block.
    """

    def objective(point: tuple[np.ndarray, np.ndarray]) -> float:
        return (
            point[0] @ point[0] / 2 + costs @ np.maximum(1 - labels * point[1], 0) ** 2
        )

    weights, margins, blocks = (
        np.zeros(get_feature_block(0).shape[1]),
        np.full(len(labels), bias),
        _block_slices(len(labels)),
    )
    for _ in range(NEWTON_STEPS):
        hessian = np.eye(len(weights))
        rhs = np.zeros(len(weights))
        for block in blocks:
            is_support = labels[block] * margins[block] < 1
            support_vectors = get_feature_block(block.start)[is_support]
            weighted = support_vectors.T * (2 * costs[block][is_support])
            hessian = hessian + weighted @ support_vectors
            rhs = rhs + weighted @ (labels[block][is_support] - bias)
        step = np.linalg.solve(hessian, rhs) - weights
        margin_step = np.concatenate(
            [get_feature_block(block.start) @ step for block in blocks]
        )
        candidate = min(
            ((weights + step / 2**n, margins + margin_step / 2**n) for n in range(12)),
            key=objective,
        )
        if objective(candidate) >= objective((weights, margins)) * (1 - 1e-6):
            break
        weights, margins = candidate
    return weights


def fit_nystrom_svm(
    kernel: SubsequenceKernel,
    strings: Sequence[str],
    labels: np.ndarray,
    costs: np.ndarray,
    landmarks: Sequence[Sequence[str]],
) -> KernelMachine:
    """Fit a support vector machine in the span of the landmarks (Williams and Seeger, 2001).

    Each landmark is the sum of one or more strings in the kernel's feature space. The bias is fixed at -1, so a string
    that is not similar to any landmark is confidently classified as negative.
    """
    landmark_strings = [string for landmark in landmarks for string in landmark]
    groups = parent_indices(
        lengths_to_offsets(np.fromiter(map(len, landmarks), np.int64))
    )
    gram_matrix = np.zeros((len(landmarks), len(landmarks)))
    for block in _block_slices(len(landmark_strings)):
        np.add.at(
            gram_matrix,
            groups[block],
            kernel.matrix(landmark_strings[block], landmark_strings, groups),
        )
    eigenvalues, eigenvectors = np.linalg.eigh(gram_matrix)
    whitening = eigenvectors[:, eigenvalues > 1e-8] / np.sqrt(
        eigenvalues[eigenvalues > 1e-8]
    )

    @lru_cache(maxsize=1)
    def get_feature_block(start: int) -> np.ndarray:
        return (
            kernel.matrix(
                strings[start : start + EXAMPLES_PER_BLOCK], landmark_strings, groups
            )
            @ whitening
        )

    weights = _fit_linear_svm(get_feature_block, labels, costs, -1.0)
    return KernelMachine.of(
        kernel, landmark_strings, (whitening @ weights)[groups], -1.0
    )
