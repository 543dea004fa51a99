"""Score toxicity with a subsequence-kernel SVM that is robust to obfuscations such as ``idiiot`` and ``s t u p i d``.

The model is trained on labelled sentences or longer texts. A single insult makes a whole text toxic, so each text is
treated as a bag of terms and gets the maximum term score (multiple-instance learning; Andrews et al., 2002). The terms
are its words, plus the multi-word windows whose prefix and suffix match a known insult. Positive examples are the words
and phrases that best explain the toxic labels, and negative examples are all terms with no evidence of toxicity.

Term counting, positive selection and hard negative mining over the full vocabulary are distributed with Spark. Only the
positives from the sampled texts and the mined negatives are collected to the driver to fit the SVM.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    desc,
    lit,
    row_number,
    try_divide,
    when,
    xxhash64,
)

from gleanery.execution import (
    run_concurrently,
    join_large,
    create_local_dataframe,
    stage,
)
from gleanery.llm.batches import (
    map_text_partitions,
    map_text_slices,
    slice_batches,
    repartition_small_corpus,
    sanitize_text,
    with_struct_fields,
)
from gleanery.llm.key_filter import key_filter, might_contain
from gleanery.llm.ragged import parent_indices, run_offsets
from gleanery.llm.string_kernel import KernelMachine, SubsequenceKernel, fit_nystrom_svm
from gleanery.llm.word_windows import Outlines, Windows, all_windows, normalize_text
from gleanery.llm.words import Words, split_words

FULL_SUPPORT_TEXTS = 20
# Assumed fraction of texts containing an insult that are mislabelled as clean.
LABEL_NOISE = 0.05
MAX_CLEAN_SHARE = 0.3
MAX_REMEMBERED_WORDS = 600_000
SLICE_BYTES = 3 << 20
# Sigmoid slope that maps a margin of 1 (a confident prediction) to a score of 0.95.
SCORE_STEEPNESS = 3.0


@dataclass(frozen=True)
class TrainingSettings:
    """Size limits and misclassification costs for training.

    Larger labelled sets are hash-sampled down to about ``sampled_texts``, and all positive terms in the sample are used.
    Positives share up to half of the ``landmarks``; the rest go to the hardest negatives. Each of the ``mining_steps``
    adds up to ``negatives_per_step`` words to the working set. The costs trade off errors against margin width, and grow
    with a word's support (its number of texts). A positive supported by a single text has too little weight to matter
    unless similar words reinforce it. Texts that no single word explains fall back to phrases of up to ``phrase_words``.
    """

    sampled_texts: int = 50_000
    landmarks: int = 768
    mining_steps: int = 4
    negatives_per_step: int = 1000
    positive_cost: float = 0.3
    negative_cost: float = 3.0
    phrase_words: int = 4
    kernel: SubsequenceKernel = SubsequenceKernel()


@dataclass(frozen=True)
class ToxicityModel:
    """One SVM for single words and one for the multi-word windows that match ``outlines``.

    Both use the same positives but mine negatives separately, since two adjacent harmless words can spell a rare insult.
    """

    words: KernelMachine
    windows: KernelMachine
    outlines: Outlines


# Selects the word windows to use as terms from a batch of texts.
WindowSelector = Callable[[Words], Windows]


def _unigram_windows(words: Words) -> Windows:
    return Windows(np.arange(len(words.starts)), np.ones(len(words.starts), int))


def _bags_of_terms(
    texts: pa.Array, selector: WindowSelector
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return a batch's distinct terms, and its deduplicated (text index, term index) pairs as two arrays."""
    words = split_words(texts)
    windows = selector(words)
    encoded = windows.strings(words).dictionary_encode()
    pairs = np.sort(
        (parent_indices(words.offsets)[windows.firsts] << 32)
        + encoded.indices.to_numpy()
    )
    pairs = pairs[run_offsets(pairs)[:-1]]
    return encoded.dictionary, pairs >> 32, pairs & 0xFFFFFFFF


def _vocabulary(
    texts: DataFrame, selector: WindowSelector, evidence: Column
) -> DataFrame:
    """Return one row per selected term (``word``), with its ``toxic`` and ``clean`` text counts and ``evidence``."""

    def count_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            terms, text_idx, term_idx = _bags_of_terms(batch["text"], selector)
            is_toxic = batch["is_toxic"].to_numpy(zero_copy_only=False)[text_idx]
            toxic, clean = (
                np.bincount(term_idx[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch({"word": terms, "toxic": toxic, "clean": clean})

    counts = (
        repartition_small_corpus(texts)
        .mapInArrow(count_texts, "word string, toxic long, clean long")
        .groupBy("word")
    )
    counts = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    return stage(counts.withColumn("evidence", evidence))


def _log_likelihood_ratio(n_toxic: int, n_clean: int) -> Column:
    """Return the log-likelihood ratio of a word's label counts: the word makes a text toxic vs. has no effect."""
    base_rate = (n_toxic + 0.5) / (n_toxic + n_clean + 1)
    return col("toxic") * np.log((1 - LABEL_NOISE) / base_rate) + col("clean") * np.log(
        LABEL_NOISE / (1 - base_rate)
    )


def _candidate_terms(
    toxic_texts: DataFrame, selector: WindowSelector, vocabulary: DataFrame
) -> DataFrame:
    """Return the vocabulary rows with positive evidence, once for each ``text_no`` that contains the term."""

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, SLICE_BYTES):
            terms, text_idx, term_idx = _bags_of_terms(batch["text"], selector)
            yield pa.record_batch(
                {
                    "text_no": batch["text_no"].take(text_idx),
                    "word": terms.take(term_idx),
                }
            )

    text_terms = toxic_texts.select("text", "text_no").mapInArrow(
        explode_terms, "text_no long, word string"
    )
    return stage(join_large(text_terms, vocabulary.filter("evidence > 0"), "word"))


def _phrase_keys(
    max_words: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches):
        keys, counts = np.unique(
            all_windows(split_words(batch["text"]), max_words)[1], return_counts=True
        )
        yield pa.record_batch({"key": keys, "count": counts})


def _recurring_phrase_selector(texts: DataFrame, max_words: int) -> WindowSelector:
    """Build a selector for all phrases that occur more than once in ``texts``. False positives are possible."""
    counts = (
        texts.select("text")
        .mapInArrow(partial(_phrase_keys, max_words), "key long, count long")
        .groupBy("key")
    )
    recurring_filter = key_filter(
        stage(counts.agg(F.sum("count").alias("count")).filter("count > 1"))
    )

    def select_recurring(words: Words) -> Windows:
        windows, keys = all_windows(words, max_words)
        mask = might_contain(recurring_filter, keys)
        return Windows(windows.firsts[mask], windows.counts[mask])

    return select_recurring


def _select_toxic_terms(
    candidates: DataFrame, is_significant: Column
) -> dict[str, float]:
    """Map the terms that explain toxic texts to their support (weighted text count), in descending order of support.

    Each text gives full weight to its term with the highest evidence. Its other significant terms get less weight the
    more of them there are, so a widely copied toxic text does not turn all of its words into positives.
    """
    text_window = Window.partitionBy("text_no")
    rank = row_number().over(text_window.orderBy(desc("evidence"), "word"))
    n_others = count_if(is_significant).over(text_window) - 1
    weighted = candidates.withColumn(
        "share",
        when(rank == 1, 1.0).when(is_significant, try_divide(lit(1), n_others**2)),
    )
    support = weighted.groupBy("word").agg(
        F.round(F.sum("share"), 6).alias("texts"), F.max("evidence").alias("evidence")
    )
    rows = sorted(
        support.filter("texts >= 1").collect(),
        key=lambda row: (-row.texts, -row.evidence, row.word),
    )
    return {row.word: row.texts for row in rows}


def _group_into_landmarks(positives: list[str], limit: int) -> list[list[str]]:
    """Split the positives into at most ``limit`` contiguous groups.

    Every positive is included, since one left out of the landmarks could only be learned if it resembled another.
    """
    n_groups = max(1, min(limit, len(positives)))
    return [
        positives[i * len(positives) // n_groups : (i + 1) * len(positives) // n_groups]
        for i in range(n_groups)
    ]


def _mine_hard_negatives(
    clean_words: DataFrame, svm: KernelMachine, known_words: list[str], limit: int
) -> dict[str, int]:
    margin = map_text_slices(
        lambda words: [svm.margins(words.to_pylist())], "margin double", col("word")
    )
    excluded = broadcast(
        create_local_dataframe(
            clean_words.sparkSession,
            ({"word": word} for word in known_words),
            "word string",
        )
    )
    scored = with_struct_fields(
        clean_words.join(excluded, "word", "left_anti"), margin
    ).filter("margin > -1")
    return dict(
        scored.orderBy(desc("margin"), "word")
        .limit(limit)
        .select("word", "clean")
        .collect()
    )


def _fit_kernel_machine(
    positives: dict[str, float], vocabulary: DataFrame, settings: TrainingSettings
) -> KernelMachine:
    """Fit an SVM on the positives, mining hard negatives from the vocabulary terms with no evidence of toxicity."""
    if not positives:
        return KernelMachine.of(settings.kernel, [], np.zeros(0), -1.0)
    landmarks, negatives = (
        _group_into_landmarks(list(positives), settings.landmarks // 2),
        {},
    )

    def fit_svm() -> KernelMachine:
        labels = np.repeat([1.0, -1.0], [len(positives), len(negatives)])
        support = np.minimum(
            [*positives.values(), *negatives.values()], FULL_SUPPORT_TEXTS
        )
        costs = (
            np.where(labels > 0, settings.positive_cost, settings.negative_cost)
            * support**2
        )
        return fit_nystrom_svm(
            settings.kernel, [*positives, *negatives], labels, costs, landmarks
        )

    clean_words = repartition_small_corpus(vocabulary.filter("evidence <= 0"))
    svm = fit_svm()
    for steps_left in range(settings.mining_steps, 0, -1):
        hard_negatives = _mine_hard_negatives(
            clean_words, svm, [*positives, *negatives], settings.negatives_per_step
        )
        if not hard_negatives:
            break
        negatives |= hard_negatives
        landmarks += [[word] for word in hard_negatives][
            : (settings.landmarks - len(landmarks)) // steps_left
        ]
        svm = fit_svm()
    return svm


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Train on the texts whose ``doc_id`` has a non-null ``toxic`` value (0 or 1) in ``labels``.

    Conflicting labels for a document resolve to toxic, and examples are deduplicated by text and label. If no toxic
    text contains a word, the model classifies everything as clean.
    """
    labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    labels = labels.agg(F.max(col("toxic").cast("boolean")).alias("is_toxic"))
    hash_fraction = xxhash64("doc_id") / 2.0**64 + 0.5
    sampled_labels = labels.filter(
        hash_fraction * labels.count() <= settings.sampled_texts
    )
    texts = join_large(
        repartition_small_corpus(docs.select("doc_id", "text")),
        sampled_labels,
        "doc_id",
    )
    texts = texts.select(
        normalize_text(sanitize_text()).alias("text"), "is_toxic"
    ).distinct()
    texts = stage(texts.withColumn("text_no", xxhash64("text")))

    evidence = _log_likelihood_ratio(
        *texts.agg(count_if("is_toxic"), count_if(~col("is_toxic"))).first()
    )
    vocabulary = _vocabulary(texts, _unigram_windows, evidence)
    toxic_texts = texts.filter("is_toxic")
    is_significant = col("evidence") > float(np.log(1 + vocabulary.count()))
    # A word that is also common in clean texts, such as part of a toxic phrase, cannot explain the label on its own.
    is_discriminative = col("clean") <= MAX_CLEAN_SHARE * (col("toxic") + col("clean"))
    candidates = _candidate_terms(toxic_texts, _unigram_windows, vocabulary)
    unexplained = stage(
        toxic_texts.join(
            candidates.filter(is_discriminative & is_significant),
            "text_no",
            "left_anti",
        )
    )
    phrase_selector = _recurring_phrase_selector(unexplained, settings.phrase_words)
    if not (
        toxic_phrases := _vocabulary(texts, phrase_selector, evidence).filter(
            is_discriminative & is_significant
        )
    ).isEmpty():
        phrase_candidates = _candidate_terms(
            unexplained, phrase_selector, toxic_phrases
        )
        candidates = candidates.join(
            phrase_candidates.select("text_no"), "text_no", "left_anti"
        ).unionByName(phrase_candidates)
    positives = _select_toxic_terms(candidates, is_significant)
    outlines = Outlines.of(positives, settings.kernel.max_gaps)
    svms = run_concurrently(
        docs.sparkSession,
        lambda: _fit_kernel_machine(positives, vocabulary, settings),
        lambda: _fit_kernel_machine(
            positives, _vocabulary(texts, outlines.windows, evidence), settings
        ),
    )
    return ToxicityModel(*svms, outlines)


def _cached_margin_scorer(svm: KernelMachine) -> Callable[[pa.Array], np.ndarray]:
    """Return a function that computes the SVM margins of terms, memoized in a bounded cache."""
    cached_terms, margins = pa.array([], pa.string()), np.zeros(0)

    def get_margins(terms: pa.Array) -> np.ndarray:
        nonlocal cached_terms, margins
        n_cached = len(cached_terms) if len(cached_terms) <= MAX_REMEMBERED_WORDS else 0
        encoded = pa.concat_arrays([cached_terms[:n_cached], terms]).dictionary_encode()
        cached_terms = encoded.dictionary
        margins = np.append(
            margins[:n_cached], svm.margins(cached_terms[n_cached:].to_pylist())
        )
        return margins[encoded.indices[n_cached:].to_numpy()]

    return get_margins


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add or replace ``toxicity`` (0 to 1, decision threshold 0.5) and ``worst_word``, the highest-scoring term.

    Each row is scored on its text alone, without truncation, and empty input returns no rows. ``worst_word`` may be a
    multi-word window; ties go to the first occurrence. A text that is null or has no words gets the bias-only score
    (about 0.05) and a null ``worst_word``.
    """

    def score_partition(slices: Iterator[pa.Array]) -> Iterator[tuple]:
        score_words = _cached_margin_scorer(model.words)
        score_windows = _cached_margin_scorer(model.windows)
        for texts in slices:
            words = split_words(texts)
            windows = model.outlines.windows(words)
            window_terms = windows.strings(words)
            starts = np.append(np.arange(len(words.starts)), windows.firsts)
            order = np.argsort(starts, kind="stable")
            margins = np.append(score_words(words.values), score_windows(window_terms))[
                order
            ]
            terms = pa.concat_arrays([words.values, window_terms])
            offsets = np.searchsorted(starts[order], words.offsets)

            has_words = np.diff(offsets) > 0
            max_margins = np.full(len(texts), model.words.bias)
            max_margins[has_words] = np.maximum.reduceat(
                margins, offsets[:-1][has_words]
            )
            max_indices = np.append(
                np.flatnonzero(margins == max_margins[parent_indices(offsets)]),
                len(margins),
            )
            max_indices = pa.array(
                max_indices[np.searchsorted(max_indices, offsets[:-1])], mask=~has_words
            )
            yield (1 + np.tanh(SCORE_STEEPNESS * max_margins / 2)) / 2, terms.take(
                pa.array(order).take(max_indices)
            )

    prediction = map_text_partitions(
        score_partition,
        "toxicity double, worst_word string",
        normalize_text(sanitize_text()),
        SLICE_BYTES,
    )
    return with_struct_fields(docs, prediction)
