"""Nearest-centroid search does not materialize the full distance matrix."""

import numpy as np

from gleanery.operators.retrieval.approximate import _find_nearest_centroids
from tests.memory import MB, measure_peak_memory


def test_finds_nearest_centroids_with_bounded_memory():
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(5_000, 4))
    centroids = rng.normal(size=(2_000, 4))
    (nearest, distances), peak_bytes = measure_peak_memory(
        lambda: _find_nearest_centroids(vectors, centroids, 3)
    )
    assert peak_bytes < 10 * MB
    for vector, nearest_ids, nearest_distances in zip(
        vectors, nearest, distances, strict=True
    ):
        all_distances = ((centroids - vector) ** 2).sum(axis=1)
        assert set(nearest_ids) == set(all_distances.argsort()[:3]) and np.allclose(
            nearest_distances, all_distances[nearest_ids]
        )
