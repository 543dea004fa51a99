"""A size-bounded, single-hash Bloom filter that lets tasks test whether hashed keys may be in a table of any size."""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

# The bitmap is capped at 32 MB. A fuller bitmap gives more false positives, but never false negatives.
MAX_FILTER_BITS = 1 << 28
FILTER_BITS_PER_KEY = 64


def key_filter(keys: DataFrame) -> Broadcast:
    """Build and broadcast a bitmap of a staged table's ``key`` column, which must be a well-distributed bigint hash."""
    n_bits = min(
        MAX_FILTER_BITS, 64 << (keys.count() * FILTER_BITS_PER_KEY // 64).bit_length()
    )
    bitmap_words = keys.groupBy(expr(f"int(pmod(key, {n_bits}) DIV 64) AS place"))
    bitmap_words = bitmap_words.agg(
        expr("bit_or(shiftleft(1L, int(pmod(key, 64)))) AS bits")
    ).toArrow()
    bitmap = np.zeros(n_bits // 64, np.int64)
    bitmap[bitmap_words["place"].to_numpy()] = bitmap_words["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(bitmap)


def might_contain(bitmap: Broadcast, keys: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the 64-bit keys that pass a :func:`key_filter`."""
    keys = keys.view(np.int64)
    return (bitmap.value[(keys >> 6) & (len(bitmap.value) - 1)] >> (keys & 63)) & 1 == 1
