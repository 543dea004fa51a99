"""Exact maximum inner product search within one task, based on LEMP (Teflioudi, Gemulla and Mykytiuk, 2015).

An inner product is the product of two norms and a cosine. Within a bucket of vectors of similar norm, an anchor's score
threshold therefore implies a minimum cosine. If that exceeds 1, the bucket is pruned. Otherwise it bounds each
coordinate of a match's direction, and only vectors within the bounds on all focus coordinates are scored.
"""

from typing import NamedTuple

import numpy as np

from gleanery.llm.ragged import run_offsets

BUCKET_ROWS = 512
ANCHORS_PER_BATCH = 1024
FOCUS_COORDINATES = 3
# When at least this fraction of pairs are candidates, a matrix product is faster than gathering them pair by pair.
DENSE_SHARE = 1 / 32

LOWEST = int(np.iinfo(np.int64).min)
HIGHEST = int(np.iinfo(np.int64).max)
# Bounds are widened by this much, so that rounding errors can add a candidate but never drop one.
_TOLERANCE = 1e-6
# Coordinates lie in [-1, 1], so offsetting successive lists by this step packs them into one sorted array per bucket.
_LIST_STEP = 4.0


class Points(NamedTuple):
    """Integer vectors, one per row, with their ids, label codes and L2 norms."""

    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of(cls, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray) -> "Points":
        """Build points from the vectors, computing their L2 norms."""
        return cls(
            ids,
            labels,
            vectors,
            np.sqrt(np.einsum("ij,ij->i", vectors, vectors, dtype=float)),
        )

    def take(self, rows: np.ndarray) -> "Points":
        """Return the points at the given row indices."""
        return Points(*(column[rows] for column in self))

    def directions(self) -> np.ndarray:
        """Return the L2-normalized vectors. Zero vectors are unchanged."""
        return self.vectors / np.maximum(self.lengths, 1)[:, None]


class Focus(NamedTuple):
    """Each anchor's largest-magnitude coordinates and its angle to each of those axes."""

    coordinates: np.ndarray
    angles: np.ndarray

    @classmethod
    def of(cls, anchors: Points) -> "Focus":
        """Select each anchor's largest-magnitude coordinates, since they prune the most candidates."""
        directions = anchors.directions()
        coordinates = np.argsort(-np.abs(directions), axis=1)[:, :FOCUS_COORDINATES]
        return cls(
            coordinates,
            np.arccos(np.take_along_axis(directions, coordinates, axis=1).clip(-1, 1)),
        )


class Bucket:
    """Vectors of similar norm, indexed by a sorted list of normalized values for each coordinate."""

    def __init__(self, points: Points) -> None:
        self.points = points
        values = np.ascontiguousarray(points.directions().T)
        order = np.argsort(values, axis=1)
        self._lists = (
            np.take_along_axis(values, order, axis=1)
            + _LIST_STEP * np.arange(len(values))[:, None]
        ).ravel()
        self._places = np.empty(order.shape, np.uint16)
        np.put_along_axis(
            self._places, order, np.arange(order.shape[1], dtype=np.uint16), axis=1
        )

    def least_cosines(
        self, anchor_norms: np.ndarray, min_scores: np.ndarray
    ) -> np.ndarray:
        """Return, per anchor, the minimum cosine a vector in this bucket needs to reach the score threshold."""
        best_case_norm_products = (
            np.where(
                min_scores > 0, self.points.lengths.max(), self.points.lengths.min()
            )
            * anchor_norms
        )
        zero_norm_defaults = np.where(min_scores > 0, np.inf, -np.inf)
        return (
            np.divide(
                min_scores,
                best_case_norm_products,
                out=zero_norm_defaults,
                where=best_case_norm_products > 0,
            )
            - _TOLERANCE
        )

    def candidates(self, focus: Focus, min_cosines: np.ndarray) -> np.ndarray:
        """Return an anchor-by-vector mask of the vectors within the feasible range of every focus coordinate."""
        size = len(self.points.ids)
        max_angles = np.arccos(min_cosines.clip(-1, 1))[:, None]
        lower_bounds = np.cos(np.minimum(focus.angles + max_angles, np.pi)) - _TOLERANCE
        upper_bounds = np.cos(np.maximum(focus.angles - max_angles, 0)) + _TOLERANCE
        starts, stops = (
            (
                np.searchsorted(self._lists, bound + _LIST_STEP * focus.coordinates)
                - size * focus.coordinates
            )
            for bound in (lower_bounds, upper_bounds)
        )
        feasible = np.ones((len(max_angles), size), bool)
        for coordinate, start, stop in zip(
            focus.coordinates.T, starts.T.astype(np.uint16), stops.T.astype(np.uint16)
        ):
            ranks = self._places[coordinate]
            feasible &= (ranks >= start[:, None]) & (ranks < stop[:, None])
        return feasible

    def verify(
        self, anchors: Points, candidates: np.ndarray, min_scores: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the anchor index, vector index and exact score of each candidate that meets its anchor's threshold."""
        if np.count_nonzero(candidates) < DENSE_SHARE * candidates.size:
            anchor_idx, vector_idx = np.nonzero(candidates)
            scores = np.einsum(
                "ij,ij->i", anchors.vectors[anchor_idx], self.points.vectors[vector_idx]
            )
            meets_threshold = scores >= min_scores[anchor_idx]
            return (
                anchor_idx[meets_threshold],
                vector_idx[meets_threshold],
                scores[meets_threshold],
            )
        candidate_idx = np.flatnonzero(candidates.any(axis=0))
        # Doubles multiply much faster than integers, and are just as exact while all sums stay below 2 ** 53.
        dtype = (
            float
            if anchors.lengths.max() * self.points.lengths.max() < 2**52
            else np.int64
        )
        scores = (
            anchors.vectors.astype(dtype)
            @ self.points.vectors[candidate_idx].astype(dtype).T
        ).astype(np.int64)
        anchor_idx, vector_idx = np.nonzero(
            candidates[:, candidate_idx] & (scores >= min_scores[:, None])
        )
        return anchor_idx, candidate_idx[vector_idx], scores[anchor_idx, vector_idx]


class TopMatches:
    """The running top-k matches per anchor and score band, ranked by descending score and then ascending id."""

    def __init__(self, floors: np.ndarray, ceilings: np.ndarray, limit: int) -> None:
        self._bands, self._limit = floors.shape[1], limit
        self._floors = np.where(floors <= ceilings, floors, HIGHEST)
        self._ceilings = ceilings
        self._scores, self._ids = np.zeros((2, floors.size, limit), np.int64)
        self._is_filled = np.zeros((floors.size, limit), bool)

    def least_scores(self) -> np.ndarray:
        """Return, per anchor, the minimum score needed to enter any band. The threshold rises as bands fill up."""
        return self._floors.min(axis=1, initial=HIGHEST)

    def offer(
        self, anchor_idx: np.ndarray, ids: np.ndarray, scores: np.ndarray
    ) -> None:
        """Merge each match into the top-k of every band that contains its score."""
        in_band = (scores[:, None] >= self._floors[anchor_idx]) & (
            scores[:, None] <= self._ceilings[anchor_idx]
        )
        match_idx, band_idx = np.nonzero(in_band)
        slots = anchor_idx[match_idx] * self._bands + band_idx
        affected_slots = np.unique(slots)
        existing_idx, existing_ranks = np.nonzero(self._is_filled[affected_slots])
        slots = np.concatenate([slots, affected_slots[existing_idx]])
        scores = np.concatenate(
            [
                scores[match_idx],
                self._scores[affected_slots[existing_idx], existing_ranks],
            ]
        )
        ids = np.concatenate(
            [ids[match_idx], self._ids[affected_slots[existing_idx], existing_ranks]]
        )

        order = np.lexsort((ids, -scores, slots))
        starts = run_offsets(slots[order])
        ranks = np.arange(len(order)) - np.repeat(starts[:-1], np.diff(starts))
        top_idx = order[ranks < self._limit]
        ranks = ranks[ranks < self._limit]
        target = slots[top_idx], ranks
        self._scores[target], self._ids[target], self._is_filled[target] = (
            scores[top_idx],
            ids[top_idx],
            True,
        )
        kth_idx = top_idx[ranks == self._limit - 1]
        self._floors.flat[slots[kth_idx]] = scores[kth_idx]

    def matches(self) -> tuple[np.ndarray, ...]:
        """Return the anchor index, band, id and score of every retained match."""
        slots, _ = np.nonzero(self._is_filled)
        return (
            *np.divmod(slots, self._bands),
            self._ids[self._is_filled],
            self._scores[self._is_filled],
        )


def search(
    points: Points, anchors: Points, top_matches: TopMatches, same_label: bool
) -> int:
    """Update ``top_matches`` with each anchor's matches in ``points`` and return the number of candidates verified.

    A match must share the anchor's label if ``same_label`` is true, and have a different label otherwise. Vectors with
    large norms are scanned first, as they raise the thresholds soonest. Self-matches (same id) are excluded.
    """
    order = np.lexsort((points.ids, -points.lengths, points.labels * same_label))
    focus, n_verified = Focus.of(anchors), 0
    for start in range(0, len(order), BUCKET_ROWS):
        bucket = Bucket(points.take(order[start : start + BUCKET_ROWS]))
        min_scores = top_matches.least_scores()
        min_cosines = bucket.least_cosines(anchors.lengths, min_scores)
        may_match = (min_cosines <= 1) & (
            np.isin(anchors.labels, bucket.points.labels) if same_label else True
        )
        active_idx = np.flatnonzero(may_match)
        for batch_idx in (
            active_idx[i : i + ANCHORS_PER_BATCH]
            for i in range(0, len(active_idx), ANCHORS_PER_BATCH)
        ):
            batch_anchors = anchors.take(batch_idx)
            candidates = bucket.candidates(
                Focus(focus.coordinates[batch_idx], focus.angles[batch_idx]),
                min_cosines[batch_idx],
            )
            candidates &= (
                batch_anchors.labels[:, None] == bucket.points.labels
            ) == same_label
            anchor_idx, vector_idx, scores = bucket.verify(
                batch_anchors, candidates, min_scores[batch_idx]
            )
            not_self = batch_anchors.ids[anchor_idx] != bucket.points.ids[vector_idx]
            top_matches.offer(
                batch_idx[anchor_idx[not_self]],
                bucket.points.ids[vector_idx[not_self]],
                scores[not_self],
            )
            n_verified += np.count_nonzero(candidates)
    return n_verified
