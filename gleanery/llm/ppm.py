"""Score texts with a byte-level prediction by partial matching (PPM) model.

The model predicts each byte from the longest context seen in training. If the byte is unseen in that context, it
applies an escape probability, estimated by method C (Moffat, 1990) as distinct / (total + distinct), and backs off to a
context one byte shorter, excluding symbols already ruled out. Past the empty context it falls back to a uniform
distribution over the remaining symbols.

The trie is stored as a DataFrame with one row per context, so it scales to any size without pruning.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    coalesce,
    col,
    collect_list,
    explode,
    expr,
    lit,
    log10,
    map_from_entries,
    map_keys,
    size,
    sort_array,
    struct,
    transform_values,
    when,
)

from gleanery.errors import GleaneryError
from gleanery.execution import stage
from gleanery.llm.frequencies import count_keys, most_frequent, sum_per_text
from gleanery.llm.words import utf8_buffers

SYMBOLS = 256
# This byte never occurs in valid UTF-8. It marks the end of each text and pads the context before its start.
BOUNDARY = 0xFF
MAX_ORDER = 6
MAX_BROADCAST_GRAMS = 1_000_000


@dataclass(frozen=True)
class PpmModel:
    """A fitted PPM model.

    ``grams`` holds n-gram counts, with each symbol and its longest context packed into one integer ``key``. For each
    ``context``, ``trie`` holds the ``log_probabilities`` of observed symbols and the ``log_escape`` for unseen ones.
    """

    order: int
    fold_case: bool
    grams: DataFrame
    trie: DataFrame


def _pack_ngrams(
    texts: pa.Array, order: int, fold_case: bool
) -> tuple[pa.Array, np.ndarray]:
    data, byte_offsets = utf8_buffers(pc.ascii_lower(texts) if fold_case else texts)
    symbols = np.insert(data, byte_offsets[1:], BOUNDARY)
    offsets = byte_offsets + np.arange(len(byte_offsets))
    packed = np.zeros((len(symbols), 8), np.uint8)
    for lag in range(order + 1):
        packed[:, lag] = symbols
        symbols = np.roll(symbols, 1)
        symbols[offsets[:-1]] = BOUNDARY
    return pa.array(packed.view("<i8").ravel()), offsets


def _context_key(history: str, depth: str) -> Column:
    """Return the last ``depth`` bytes of a packed history, prefixed with a sentinel bit that encodes the length."""
    return expr(
        f"shiftleft(1L, 8 * ({depth})) + pmod({history}, shiftleft(1L, 8 * ({depth})))"
    )


def _explode_contexts(ngrams: DataFrame, depths: range) -> DataFrame:
    """Explode each n-gram into one row per ``depth``, with its ``symbol`` and the ``context`` at that depth."""
    exploded = ngrams.withColumn("depth", explode(lit(list(depths)).cast("array<int>")))
    return exploded.withColumns(
        {
            "context": _context_key("shiftright(key, 8)", "depth"),
            "symbol": col("key") % SYMBOLS,
        }
    )


def _build_trie(ngrams: DataFrame, order: int) -> DataFrame:
    edges = (
        _explode_contexts(ngrams, range(order + 1))
        .groupBy("context", "depth", "symbol")
        .agg(F.sum("count").alias("count"))
    )
    counts = map_from_entries(collect_list(struct("symbol", "count"))).alias("counts")
    nodes = stage(
        edges.groupBy("context", "depth").agg(
            counts, (F.sum("count") + F.count("*")).alias("mass")
        )
    )

    parents = nodes.selectExpr(
        "context AS parent", "counts AS parent_counts", "mass AS parent_mass"
    )
    parent_key = when(col("depth") > 0, _context_key("context", "depth - 1"))
    # All of a context's symbols also occur in its parent. Excluding them renormalizes the parent's distribution by a
    # factor that depends only on the context, so that factor is folded into the escape probability.
    excluded_mass = aggregate(
        map_keys("counts"),
        lit(0).cast("long"),
        lambda acc, symbol: acc + col("parent_counts")[symbol],
    )
    remaining_prob = coalesce(
        (col("parent_mass") - excluded_mass) / col("parent_mass"),
        1 - size("counts") / SYMBOLS,
    )
    nodes_with_parents = nodes.withColumn("parent", parent_key).join(
        parents, "parent", "left"
    )
    return nodes_with_parents.select(
        "context",
        "depth",
        transform_values("counts", lambda _, count: log10(count / col("mass"))).alias(
            "log_probabilities"
        ),
        log10(size("counts") / col("mass") / remaining_prob).alias("log_escape"),
    )


def fit_ppm(docs: DataFrame, order: int = 4, fold_case: bool = True) -> PpmModel:
    """Fit a PPM model on all texts with contexts of up to ``order`` bytes. ``fold_case`` lowercases ASCII letters.

    Rows are not deduplicated, and a null or empty text contributes only its end marker. Empty input produces a uniform
    model.
    """
    if not 0 <= order <= MAX_ORDER:
        raise GleaneryError(f"The order must be between 0 and {MAX_ORDER}.")
    ngrams = stage(
        count_keys(
            docs, partial(_pack_ngrams, order=order, fold_case=fold_case), "long"
        )
    )
    return PpmModel(order, fold_case, ngrams, stage(_build_trie(ngrams, order)))


def gram_log_probabilities(ngrams: DataFrame, model: PpmModel) -> DataFrame:
    """Return the conditional log10 probability (``value``) of the last byte of each distinct packed n-gram ``key``."""
    # Every backoff path hits the 257 contexts of depth 0 or 1, so broadcast them to avoid a skewed join.
    shallow_nodes = _explode_contexts(ngrams, range(2)).join(
        broadcast(model.trie.filter("depth < 2")), ["context", "depth"], "left"
    )
    deep_nodes = _explode_contexts(ngrams, range(2, model.order + 1)).join(
        model.trie, ["context", "depth"]
    )
    backoff_step = struct(
        "depth", col("log_probabilities")[col("symbol")].alias("seen"), "log_escape"
    )
    log_probability = aggregate(
        sort_array(collect_list(backoff_step)),
        lit(-math.log10(SYMBOLS)),
        lambda acc, node: coalesce(node["seen"], node["log_escape"] + acc, acc),
    )
    return (
        shallow_nodes.unionByName(deep_nodes)
        .groupBy("key")
        .agg(log_probability.alias("value"))
    )


def score_with_ppm(
    docs: DataFrame, model: PpmModel, max_broadcast_grams: int = MAX_BROADCAST_GRAMS
) -> DataFrame:
    """Score each document with a PPM model.

    Returns ``doc_id``, ``doc_key``, ``n_symbols``, ``log10_probability``, ``code_bits`` and ``bits_per_symbol``.

    The symbols are the text's bytes, without truncation, plus an end marker, so a null or empty text has one symbol.
    Duplicate rows and null IDs are scored normally, and extra columns are ignored. Empty input produces empty output.
    """
    frequent_ngrams = _explode_contexts(
        most_frequent(model.grams, max_broadcast_grams),
        range(model.order, model.order + 1),
    )
    frequent_ngrams = frequent_ngrams.join(model.trie, "context").selectExpr(
        "key", "log_probabilities[symbol] AS value"
    )
    extract_ngrams = partial(_pack_ngrams, order=model.order, fold_case=model.fold_case)
    totals = sum_per_text(
        docs,
        extract_ngrams,
        frequent_ngrams,
        lambda rare_ngrams: stage(gram_log_probabilities(rare_ngrams, model)),
    )
    bits = -col("total") * math.log2(10)
    return totals.select(
        "doc_key.doc_id",
        "doc_key",
        col("n_keys").alias("n_symbols"),
        col("total").alias("log10_probability"),
        bits.alias("code_bits"),
        (bits / col("n_keys")).alias("bits_per_symbol"),
    )
