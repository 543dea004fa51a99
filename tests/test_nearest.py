"""Test that each task emits only candidates that can still be among a query's top-k nearest neighbors."""

import numpy as np
import pyarrow as pa

from gleanery.functions.embedding import matrix_to_vectors
from gleanery.operators.retrieval.nearest import _build_chunk_matcher


def test_prunes_candidates_across_small_batches_and_preserves_ties():
    rng = np.random.default_rng(2)
    vectors = np.tile(rng.normal(size=(500, 3)), (4, 1))
    ids = rng.permutation(2_000)
    chunks = pa.table(
        {
            "document_id": ids,
            "chunk_index": np.ones_like(ids),
            "embedding": matrix_to_vectors(vectors),
        }
    )
    query = {
        "request_id": 1,
        "embedding": [0.0] * 3,
        "scope_column": None,
        "scope_values": [0],
    }
    matcher = _build_chunk_matcher(5, pa.Table.from_pylist([query]))
    hits = pa.concat_tables(
        matcher(chunks.slice(start, 27)) for start in range(0, 2_000, 27)
    )
    top_ids = hits.sort_by([("closeness", "ascending"), ("document_id", "ascending")])[
        "document_id"
    ][:5]
    assert (
        top_ids.to_pylist()
        == ids[np.lexsort((ids, (vectors**2).sum(axis=1)))[:5]].tolist()
    )
    assert len(hits) < 100
