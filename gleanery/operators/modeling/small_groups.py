"""Train trees for many small groups in one vectorised batch.

For a group of a few dozen rows, per-call overhead dominates the cost of array operations. To amortise it, the groups'
rows are concatenated and each node of each group gets a batch-wide index, its *slot*. The resulting trees match
those that :class:`Trees` grows for each group separately.
"""

from collections.abc import Sequence
from dataclasses import replace

import numpy as np

from gleanery.operators.modeling.histograms import (
    MIN_CHILD_WEIGHT,
    MIN_RELATIVE_GAIN,
    Block,
    Trees,
    drawn_features,
    is_drawn,
    node_values,
    runs,
)

# Groups are batched up to this many cells, which fits in the CPU cache and keeps all cumulative sums exact.
MAX_CELLS_PER_BATCH = 60_000

_BIN_BITS = 8


def _find_best_splits(
    bin_keys: np.ndarray,
    grad_hess: np.ndarray,
    node_totals: np.ndarray,
    num_features: int,
    l2_penalty: float,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the slots with enough gain to split, and the best feature and threshold for each.

    ``bin_keys`` has one row of packed (slot, feature, bin) keys per sample. ``grad_hess`` (per sample) and
    ``node_totals`` (per slot) hold the negative gradient in the real part and the Hessian in the imaginary part.
    """
    sample_bits = len(bin_keys).bit_length()
    entries = np.sort(
        (bin_keys << sample_bits) + np.arange(len(bin_keys))[:, None], axis=None
    )
    bin_keys = entries >> sample_bits
    (ends,) = np.append(bin_keys[1:] != bin_keys[:-1], True).nonzero()
    bin_keys = bin_keys[ends]
    cumulative = grad_hess[entries & ((1 << sample_bits) - 1)].cumsum()[ends]
    starts, histogram_runs = runs(bin_keys >> _BIN_BITS)
    slots = bin_keys // (num_features << _BIN_BITS)
    left = cumulative - np.append(0, cumulative)[starts][histogram_runs]
    right = node_totals[slots] - left

    def score(sums: np.ndarray) -> np.ndarray:
        return node_values(sums.real, sums.imag, l2_penalty) * sums.real

    parent_scores = score(node_totals)[slots]
    gains = np.where(
        np.minimum(left.imag, right.imag) >= MIN_CHILD_WEIGHT,
        score(left) + score(right) - parent_scores,
        0,
    )
    starts, slot_runs = runs(slots)
    (candidates,) = (gains == np.maximum.reduceat(gains, starts)[slot_runs]).nonzero()
    best = candidates[runs(slot_runs[candidates])[0]]
    best = best[gains[best] > MIN_RELATIVE_GAIN * parent_scores[best]]
    return slots[best], *np.divmod(
        bin_keys[best] % (num_features << _BIN_BITS), 1 << _BIN_BITS
    )


def _grow_trees(
    bins: np.ndarray,
    slots: np.ndarray,
    grad_hess: np.ndarray,
    depth: int,
    tree_ids: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Grow trees and return each sample's leaf and leaf value. Samples are the rows of ``bins``, repeated per tree.

    ``slots`` gives each sample's root. Samples with zero ``grad_hess`` are routed through the splits without affecting
    them. For a random forest, ``tree_ids`` gives the tree index of each root.
    """
    num_features = bins.shape[1]
    l2_penalty = float(tree_ids is None)
    samples, nodes = np.arange(len(slots)), np.ones(slots[-1] + 1, np.int64)
    offsets, bins = samples % len(bins) * num_features, bins.ravel()
    leaves = np.empty(len(slots), np.int32)
    leaf_values = np.empty(len(slots))
    for level in range(depth + 1):
        np.add.at(node_totals := np.zeros(len(nodes), complex), slots, grad_hess)
        predictions = node_values(node_totals.real, node_totals.imag, l2_penalty)[slots]
        leaves[samples], leaf_values[samples] = nodes[slots], predictions
        can_split = (node_totals.imag >= 2 * MIN_CHILD_WEIGHT) & (level < depth)
        if tree_ids is not None:
            # Without L2 regularisation, splitting a node whose samples all have the same gradient yields no gain.
            can_split &= (
                np.bincount(
                    slots, (grad_hess.real != predictions) * grad_hess.imag, len(nodes)
                )
                > 0
            )
        (active,) = (can_split[slots] & (grad_hess != 0)).nonzero()
        if not len(active):
            break
        features = np.arange(num_features)
        if tree_ids is not None:
            sampled_features = drawn_features(
                ((tree_ids << depth) + nodes)[can_split], num_features
            )
            features = sampled_features.take(
                (can_split.cumsum() - 1)[slots[active]], axis=0
            )
        histogram_ids = slots[active][:, None] * num_features + features
        positions = offsets[active][:, None] + features
        bin_keys = (histogram_ids << _BIN_BITS) + bins[positions]
        split_slots, features, thresholds = _find_best_splits(
            bin_keys, grad_hess[active], node_totals, num_features, l2_penalty
        )

        split_indexes = np.full(len(nodes), -1)
        split_indexes[split_slots] = np.arange(len(split_slots))
        parents = split_indexes[slots]
        (routed,) = (parents >= 0).nonzero()
        samples, offsets, grad_hess, parents = (
            array[routed] for array in (samples, offsets, grad_hess, parents)
        )
        slots = 2 * parents + (bins[offsets + features[parents]] > thresholds[parents])
        nodes = (2 * nodes[split_slots, None] + (0, 1)).ravel()
        tree_ids = None if tree_ids is None else tree_ids[split_slots].repeat(2)
    return leaves, leaf_values


class SmallGroups:
    """A batch of single-block groups and their untrained ``boosted`` trees, with the same feature count and loss."""

    def __init__(
        self, blocks: Sequence[Block], boosted: Sequence[Trees], means: Sequence[float]
    ) -> None:
        self.hashes, self.is_training, self.y, self.bins = map(
            np.concatenate, zip(*(block[:4] for block in blocks))
        )
        self.count = len(blocks)
        self.groups = np.arange(len(blocks)).repeat([len(block.y) for block in blocks])
        group_stats = np.array(
            [(mean, trees.start, trees.scale) for mean, trees in zip(means, boosted)]
        )
        self.means, base_scores, scales = group_stats.T.take(self.groups, axis=1)
        self.boosted = replace(boosted[0], start=base_scores, scale=scales)
        # Scale each group's gradients by a power of two so groups of any magnitude sum without rounding error.
        self.units = 2.0 ** np.frexp(scales)[1]

    def boosted_estimates(self, with_leaves: bool) -> tuple[np.ndarray, np.ndarray]:
        """Return each row's gradient boosting estimate and, if ``with_leaves``, the leaf per tree and row."""
        scores, leaves = np.zeros(len(self.y)), []
        for _ in self.boosted.numbers:
            neg_gradients, hessians = self.boosted.pulls_and_weights(
                self.y, self.boosted.estimates(scores)
            )
            grad_hess = np.where(
                self.is_training, neg_gradients / self.units + 1j * hessians, 0
            )
            nodes, leaf_values = _grow_trees(
                self.bins, self.groups, grad_hess, self.boosted.depth
            )
            scores += (self.boosted.rate or 1.0) * leaf_values * self.units
            leaves += [nodes] * with_leaves
        return self.boosted.estimates(scores), np.array(leaves, np.int32).reshape(
            len(leaves), len(self.y)
        )

    def forest_estimates(self, tree_count: int, depth: int) -> np.ndarray:
        """Return each row's estimate, averaged over the trees in its group's random forest."""
        neg_gradients, hessians = replace(
            self.boosted, is_logistic=False
        ).pulls_and_weights(self.y, self.means)
        grad_hess = neg_gradients / self.units + 1j * hessians
        scores = np.zeros(len(self.y))
        batch_size = max(1, MAX_CELLS_PER_BATCH // self.bins.size)
        for tree_ids in np.split(
            np.arange(tree_count), range(batch_size, tree_count, batch_size)
        ):
            bagged_grad_hess = np.where(
                self.is_training & is_drawn(tree_ids, self.hashes), grad_hess, 0
            )
            slots = np.arange(len(tree_ids))[:, None] * self.count + self.groups
            _, leaf_values = _grow_trees(
                self.bins,
                slots.ravel(),
                bagged_grad_hess.ravel(),
                depth,
                tree_ids.repeat(self.count),
            )
            scores = sum(leaf_values.reshape(slots.shape) * self.units, scores)
        return (scores + self.means * tree_count) / tree_count
