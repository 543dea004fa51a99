"""Test that a task builds postings in bounded memory, regardless of the number of texts."""

import numpy as np
import pyarrow as pa

from gleanery.operators.catalog.postings import _build_postings
from tests.memory import MB, measure_peak_memory


def test_builds_millions_of_postings_in_bounded_memory():
    texts = pa.record_batch(
        {
            "document_id": np.arange(1_000),
            "text": ["".join(map(chr, range(1_000, 2_000)))] * 1_000,
        }
    )

    def count_ngrams_per_document() -> np.ndarray:
        return sum(
            np.bincount(batch["document_ids"].flatten(), minlength=1_000)
            for batch in _build_postings([texts])
        )

    counts, peak_bytes = measure_peak_memory(count_ngrams_per_document)
    assert set(counts) == {1 + 1_000 + 999 + 998}
    assert peak_bytes < 50 * MB
