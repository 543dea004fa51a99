"""Embedding processes a batch in slices to limit peak memory."""

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F

from gleanery.functions.embedding import hash_embedding, vectors_to_matrix
from tests.memory import MB, measure_peak_memory
from tests.naive import documents


def test_embeds_large_batch_with_bounded_memory(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _: lambda func: func)
    texts = [f"word {i} " * 500 for i in range(500)]
    vectors, peak_bytes = measure_peak_memory(lambda: hash_embedding(pa.array(texts)))
    np.testing.assert_allclose(
        vectors_to_matrix(vectors)[::37], list(map(documents.embed, texts[::37]))
    )
    assert peak_bytes < 40 * MB
