"""Identify languages with a nearest-centroid classifier.

Each text is an L2-normalized TF-IDF vector of hashed character n-grams. Term frequencies are square-rooted so that a
foreign passage contributes in proportion to its share of the text. Each language has several centroids, fitted by
spherical k-means, to cover different scripts or styles. A text is rejected as an outlier if it is much further from
its nearest centroid than training texts of similar length are from theirs.
"""

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    avg,
    col,
    floor,
    get,
    least,
    lit,
    log2,
    max_by,
    min_by,
    pmod,
    stddev_pop,
    struct,
    xxhash64,
)

from gleanery.execution import stage
from gleanery.functions.columns import union_all
from gleanery.llm.batches import (
    left_join_results,
    doc_key,
    map_text_slices,
    slice_batches,
    repartition_small_corpus,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gleanery.llm.ragged import (
    slices_by_weight,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    run_offsets,
    segment_sums,
    to_lists,
)

UNDETERMINED = "und"
FEATURE_BITS = 15
FEATURES = 1 << FEATURE_BITS
# Centroids are shipped to tasks in blocks of this size (64 MiB). Each block requires one pass over the data.
CENTROIDS_PER_BLOCK = 512
# Texts are bucketed into length bands by log2 of their letter count.
LENGTH_BANDS = 32
MIN_BAND_TEXTS = 5
# Weights are summed in fixed point with this resolution, so centroids do not depend on task order.
WEIGHT_UNIT = 2.0**-24
HASH_MULTIPLIER = np.uint32(0x9E3779B1)
SLICE_BYTES = 256 << 10
PRODUCTS_PER_STEP = 1 << 20

PREDICTION_FIELDS = (
    "language string, similarity double, n_letters long, rejected boolean"
)


class _SparseVectors(NamedTuple):
    """Sparse vectors in CSR layout: feature indices, weights and row offsets."""

    features: np.ndarray
    weights: np.ndarray
    offsets: np.ndarray

    def times(self, centroids: np.ndarray) -> np.ndarray:
        products = np.empty((len(self.offsets) - 1, centroids.shape[1]), np.float32)
        for row, (start, end) in enumerate(
            zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist())
        ):
            products[row] = self.weights[start:end] @ centroids.take(
                self.features[start:end], axis=0
            )
        return products


@dataclass(frozen=True)
class LanguageModel:
    """A fitted language identification model.

    ``centroids`` has one unit-norm column per centroid, and ``owner`` maps each to its index in ``languages``.
    ``min_similarity`` holds the rejection thresholds, with a row per language and a column per length band.
    ``further`` holds additional blocks for the languages that do not fit in this block of centroids.
    """

    languages: tuple[str, ...]
    idf: np.ndarray
    centroids: np.ndarray
    owner: np.ndarray
    min_similarity: np.ndarray
    further: tuple["LanguageModel", ...] = ()


def _count_ngrams(texts: pa.Array) -> tuple[_SparseVectors, np.ndarray]:
    """Return each text's hashed lowercase 1- to 3-gram counts and letter count. Word boundaries count as spaces."""
    padded = [f" {text} " for text in texts.to_pylist()]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.intp
    )
    text_offsets = lengths_to_offsets(np.fromiter(map(len, padded), np.int64))
    char_counts = np.bincount(code_points)
    lowercase = np.zeros(len(char_counts), np.uint32)
    is_letter = np.zeros(len(char_counts), bool)
    for code_point in np.flatnonzero(char_counts).tolist():
        if (category := unicodedata.category(chr(code_point))[0]) in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category == "L",
            )

    letters = lowercase[code_points]
    row_prefixes = parent_indices(text_offsets).astype(np.uint32) << FEATURE_BITS
    is_word_char = letters > 0
    hashes = np.zeros_like(letters)
    keys = []
    for shift, is_ngram in enumerate(
        (is_word_char, is_word_char[:-1] | is_word_char[1:], is_word_char[1:-1])
    ):
        hashes = hashes[: len(is_ngram)]
        hashes = ((hashes ^ (hashes >> 15)) + letters[shift:] + 1) * HASH_MULTIPLIER
        keys.append(
            (row_prefixes[: len(is_ngram)] | (hashes >> (32 - FEATURE_BITS)))[is_ngram]
        )
    keys = np.sort(np.concatenate(keys))
    group_offsets = run_offsets(keys)
    keys = keys[group_offsets[:-1]]
    offsets = np.searchsorted(keys >> FEATURE_BITS, np.arange(len(text_offsets)))
    return _SparseVectors(
        (keys % FEATURES).astype(np.int32), np.diff(group_offsets), offsets
    ), segment_sums(is_letter[code_points], text_offsets)


def _vectorize(texts: pa.Array, idf: np.ndarray) -> tuple[_SparseVectors, np.ndarray]:
    counts, n_letters = _count_ngrams(texts)
    weights = np.sqrt(counts.weights, dtype=np.float32) * idf[counts.features]
    norms = np.sqrt(segment_sums(weights * weights, counts.offsets))
    return (
        counts._replace(weights=weights / np.repeat(norms, np.diff(counts.offsets))),
        n_letters,
    )


def _merge_partial_sums(partial_sums: DataFrame, n_cells: int) -> np.ndarray:
    """Sum the per-task ``amount`` values by ``cell`` into a dense array."""
    totals = partial_sums.groupBy("cell").agg(F.sum("amount").alias("amount")).toArrow()
    return np.bincount(totals["cell"].to_numpy(), totals["amount"].to_numpy(), n_cells)


def _to_sparse_batch(values: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {"cell": np.flatnonzero(values), "amount": values[values != 0]}
    )


def _inverse_document_frequencies(labelled: DataFrame, n_texts: int) -> np.ndarray:
    def count_doc_frequencies(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(FEATURES, np.int64)
        for batch in slice_batches(batches, SLICE_BYTES):
            counts += np.bincount(
                _count_ngrams(batch["text"])[0].features, minlength=FEATURES
            )
        yield _to_sparse_batch(counts)

    frequencies = _merge_partial_sums(
        labelled.select("text").mapInArrow(
            count_doc_frequencies, "cell long, amount long"
        ),
        FEATURES,
    )
    return (1 + np.log((1 + n_texts) / (1 + frequencies))).astype(np.float32)


def _update_centroids(
    sample: DataFrame, centroids: np.ndarray, centroid_labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run one k-means iteration for all languages at once, dropping the centroids of empty clusters."""

    def sum_clusters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(centroids.size, np.int64)
        for batch in batches:
            for rows in slices_by_weight(
                batch["features"].value_lengths().to_numpy(), PRODUCTS_PER_STEP
            ):
                vectors = _SparseVectors(
                    from_lists(batch["features"][rows])[0],
                    *from_lists(batch["weights"][rows]),
                )
                is_same_language = (
                    batch["language_no"][rows].to_numpy()[:, None] == centroid_labels
                )
                nearest = np.where(
                    is_same_language, vectors.times(centroids), -1
                ).argmax(axis=1)
                cells = (
                    vectors.features * len(centroid_labels)
                    + nearest[parent_indices(vectors.offsets)]
                )
                np.add.at(
                    totals, cells, (vectors.weights / WEIGHT_UNIT).astype(np.int64)
                )
        yield _to_sparse_batch(totals)

    totals = _merge_partial_sums(
        sample.mapInArrow(sum_clusters, "cell long, amount long"), centroids.size
    ).reshape(centroids.shape)
    norms = np.linalg.norm(totals, axis=0)
    return (
        np.ascontiguousarray(totals[:, norms > 0] / norms[norms > 0], np.float32),
        centroid_labels[norms > 0],
    )


def _cluster(
    texts: DataFrame, idf: np.ndarray, centroids_per_language: int, n_iterations: int
) -> tuple[np.ndarray, np.ndarray]:
    def vectorize(texts: pa.Array) -> tuple:
        vectors, n_letters = _vectorize(texts, idf)
        return (
            to_lists(vectors.features, vectors.offsets),
            to_lists(vectors.weights, vectors.offsets),
            n_letters,
        )

    schema = "features array<int>, weights array<float>, n_letters long"
    vectors = with_struct_fields(
        texts, map_text_slices(vectorize, schema, col("text"), SLICE_BYTES)
    )
    sample = stage(vectors.filter("n_letters > 0").drop("text"))
    seed_groups = sample.groupBy(
        "language_no", pmod(F.hash("draw"), centroids_per_language).alias("slot")
    )
    seeds = sorted(
        seed_groups.agg(
            *(min_by(name, "draw").alias(name) for name in ("features", "weights"))
        ).collect()
    )
    centroids = np.zeros((FEATURES, len(seeds)), np.float32)
    centroid_labels = np.array([seed[0] for seed in seeds], np.int64)
    for i, seed in enumerate(seeds):
        centroids[seed.features, i] = seed.weights
    for _ in range(n_iterations if seeds else 0):
        centroids, centroid_labels = _update_centroids(
            sample, centroids, centroid_labels
        )
    return centroids, centroid_labels


def _calibrate(
    labelled: DataFrame,
    model: LanguageModel,
    reject_deviations: float,
    reject_ratio: float,
) -> LanguageModel:
    """Set rejection thresholds per language and length band. Bands with too few texts inherit from the next shorter."""
    correct_predictions = identify_languages(labelled, model).filter(
        "language = lang AND n_letters > 0"
    )
    bands = correct_predictions.groupBy(
        "language_no", floor(log2("n_letters")).alias("band")
    )
    mean = avg("similarity")
    stddev = stddev_pop("similarity")
    min_similarity = F.round(
        least(mean - reject_deviations * stddev, reject_ratio * mean), 6
    )
    blocks = model, *model.further
    thresholds = np.concatenate([block.min_similarity for block in blocks])
    for language_idx, band, n_texts, threshold in sorted(
        bands.agg(F.count("*"), min_similarity).collect()
    ):
        if n_texts >= MIN_BAND_TEXTS:
            thresholds[language_idx, band:] = threshold
    thresholds_by_block = np.split(
        thresholds, np.cumsum([len(block.languages) for block in blocks])
    )
    first, *rest = (
        replace(block, min_similarity=values)
        for block, values in zip(blocks, thresholds_by_block)
    )
    return replace(first, further=tuple(rest))


def fit_language_model(
    docs: DataFrame,
    centroids_per_language: int = 4,
    sample_per_language: int = 2000,
    n_iterations: int = 4,
    reject_deviations: float = 4.0,
    reject_ratio: float = 0.5,
) -> LanguageModel:
    """Fit a model on the ``text`` of rows with a non-null ``lang``. Rows are not deduplicated.

    Centroids are fitted with ``n_iterations`` of k-means on a hash-based sample of about ``sample_per_language`` texts
    per language. Document frequencies and rejection thresholds are computed without sampling. A text is rejected only
    if its similarity is both ``reject_deviations`` standard deviations below the mean for its language and length band,
    and below ``reject_ratio`` times that mean.
    """
    labelled = docs.filter(col("lang").isNotNull()).select(
        "doc_id", col("lang").cast("string"), "text"
    )
    doc_counts = dict(sorted(labelled.groupBy("lang").count().collect()))
    language_idx = (
        array_position(lit(list(doc_counts)).cast("array<string>"), col("lang")).cast(
            "int"
        )
        - 1
    )
    sample_hash = xxhash64("doc_id", "text") / 2.0**64 + 0.5
    labelled = repartition_small_corpus(labelled).withColumns(
        {"text": sanitize_text(), "language_no": language_idx, "draw": sample_hash}
    )
    idf = _inverse_document_frequencies(labelled, sum(doc_counts.values()))

    sample_rates = lit(
        [sample_per_language / count for count in doc_counts.values()]
    ).cast("array<double>")
    sampled = labelled.filter(col("draw") <= get(sample_rates, "language_no")).select(
        "language_no", "draw", "text"
    )
    languages_per_block = max(1, CENTROIDS_PER_BLOCK // centroids_per_language)

    def fit_block(start: int) -> LanguageModel:
        languages = tuple(doc_counts)[start : start + languages_per_block]
        local_idx = col("language_no") - start
        block_sample = sampled.filter(
            local_idx.between(0, languages_per_block - 1)
        ).withColumn("language_no", local_idx)
        centroids, centroid_labels = _cluster(
            block_sample, idf, centroids_per_language, n_iterations
        )
        return LanguageModel(
            languages,
            idf,
            centroids,
            centroid_labels,
            np.zeros((len(languages), LENGTH_BANDS)),
        )

    first, *rest = map(
        fit_block, range(0, max(1, len(doc_counts)), languages_per_block)
    )
    return _calibrate(
        labelled, replace(first, further=tuple(rest)), reject_deviations, reject_ratio
    )


def _predict_language(model: LanguageModel) -> Column:
    def classify(texts: pa.Array) -> tuple:
        vectors, n_letters = _vectorize(texts, model.idf)
        is_blank = n_letters == 0
        if not len(model.owner):
            return (
                [UNDETERMINED] * len(texts),
                np.zeros(len(texts)),
                n_letters,
                is_blank,
            )
        cosines = vectors.times(model.centroids)
        nearest = model.owner[cosines.argmax(axis=1)]
        similarity = np.where(is_blank, 0, cosines.max(axis=1).clip(0, 1))
        thresholds = model.min_similarity[
            nearest, np.log2(np.maximum(n_letters, 1)).astype(int)
        ]
        languages = pa.array([*model.languages, UNDETERMINED]).take(
            np.where(is_blank, len(model.languages), nearest)
        )
        return (
            languages,
            similarity.astype(float),
            n_letters,
            is_blank | (similarity < thresholds),
        )

    return map_text_slices(classify, PREDICTION_FIELDS, sanitize_text(), SLICE_BYTES)


def _with_prediction(
    docs: DataFrame, prediction_col: str, model: LanguageModel
) -> DataFrame:
    """Add ``prediction_col``, a ``PREDICTION_FIELDS`` struct taken from the block with the nearest centroid."""
    if not model.further:
        return docs.withColumn(prediction_col, _predict_language(model))
    block_predictions = (
        stage(
            docs.select(
                doc_key().alias("key"),
                lit(-i).alias("precedence"),
                _predict_language(block).alias("verdict"),
            )
        )
        for i, block in enumerate([replace(model, further=()), *model.further])
    )
    best_prediction = max_by(
        "verdict", struct("verdict.similarity", "precedence")
    ).alias(prediction_col)
    return left_join_results(
        docs, union_all(*block_predictions).groupBy("key").agg(best_prediction)
    )


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add ``language``, the cosine ``similarity`` to its nearest centroid, ``n_letters`` and ``rejected``.

    Each row is classified from its full text alone, and existing columns with these names are replaced. A rejected text
    keeps its nearest language, and ties go to the language that sorts first. A null text or one without letters is
    labelled ``und`` with similarity 0 and rejected. A model with no centroids labels all other texts ``und`` without
    rejecting them. Empty input returns no rows.
    """
    prediction_col = temp_column_name()
    return with_struct_fields(
        _with_prediction(docs, prediction_col, model), col(prediction_col)
    ).drop(prediction_col)


def drop_rejected(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Filter out the rows that :func:`identify_languages` rejects, leaving the rest unchanged."""
    prediction_col = temp_column_name()
    return (
        _with_prediction(docs, prediction_col, model)
        .filter(~col(prediction_col)["rejected"])
        .drop(prediction_col)
    )
