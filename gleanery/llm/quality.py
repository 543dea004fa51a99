"""Score hosts by how often their documents fail quality rules, and flag the documents of blocked hosts.

Raw failure rates are unreliable for hosts with few documents. A beta prior is therefore fitted to the rates of all
hosts (empirical Bayes), and each host is scored by its posterior, which shrinks small hosts towards the corpus rate.
"""

from collections.abc import Mapping
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    regexp_count,
    size,
    split,
    sqrt,
    when,
)

from gleanery.execution import join_large, stage
from gleanery.llm.batches import (
    map_text_slices,
    repartition_small_corpus,
    sanitize_text,
    with_struct_fields,
)
from gleanery.llm.ragged import parent_indices, segment_sums
from gleanery.llm.words import SPACE, coverage_mask, repeated_windows, split_words

REPEAT_WINDOW = 5
SYMBOLS = "#*$%&|<>"

# SQL predicates on document metrics. Any failure counts against the host; a fatal one also rejects the document.
FATAL_RULES = {
    "too_short": "n_words < 10",
    "repetitive": "100 * n_repeat_words > 20 * n_words",
}
WARNING_RULES = {
    "symbol_heavy": "100 * n_symbols > 10 * word_chars",
    "repeated_lines": "100 * n_dup_lines > 30 * n_lines",
}

# Lower and upper bounds on the prior's effective sample size, in documents.
PRIOR_WEIGHT_RANGE = (2.0, 1e6)


class BetaPrior(NamedTuple):
    """A beta prior over failure rates, parameterized by its mean and effective sample size in documents."""

    mean: float
    weight: float


def _count_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(texts)
    starts, _ = words.windows(REPEAT_WINDOW)
    doc_word_keys = (parent_indices(words.offsets) << 32) + words.numbers()
    repeat_starts = starts[
        np.concatenate(repeated_windows(doc_word_keys, starts, REPEAT_WINDOW))
    ]
    return np.diff(words.offsets), segment_sums(
        coverage_mask(repeat_starts, repeat_starts + REPEAT_WINDOW, len(doc_word_keys)),
        words.offsets,
    )


def measure_texts(docs: DataFrame) -> DataFrame:
    """Add the metric columns used by the quality rules. All are 0 for a null or blank text.

    ``n_words`` and ``word_chars`` count words and their code points, and ``n_symbols`` counts ``SYMBOLS`` characters.
    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``n_repeat_words`` counts words covered by a 5-gram that occurs more than once in the text.
    """
    text = sanitize_text()
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{SPACE}]"))
    metrics = {
        "word_chars": length(text) - regexp_count(text, lit(f"[{SPACE}]")),
        "n_symbols": regexp_count(text, lit(f"[{SYMBOLS}]")),
        "n_lines": size(lines),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
    }
    with_word_counts = with_struct_fields(
        docs, map_text_slices(_count_words, "n_words long, n_repeat_words long", text)
    )
    return with_word_counts.withColumns(
        {name: metric.cast("long") for name, metric in metrics.items()}
    )


def fit_beta_prior(hosts: DataFrame) -> BetaPrior:
    """Fit a beta prior to ``host_docs`` and ``host_failures`` by the method of moments.

    The weight is estimated from the between-host and within-host variance. It falls back to the minimum when the two
    cannot be separated, such as with a single host or one document per host.
    """
    n_hosts, n_docs, n_failures, sum_squared_docs, explained_sum_squares = (
        hosts.selectExpr(
            "count(*)",
            "sum(host_docs)",
            "sum(host_failures)",
            "sum(pow(host_docs, 2))",
            "sum(pow(host_failures, 2) / host_docs)",
        ).first()
    )
    min_weight, max_weight = PRIOR_WEIGHT_RANGE
    mean = n_failures / n_docs if n_hosts else 0.0
    if n_hosts < 2 or n_docs == n_hosts or mean in (0, 1):
        return BetaPrior(mean, min_weight)
    between_var = (explained_sum_squares - n_failures * mean) / (n_hosts - 1)
    within_var = (n_failures - explained_sum_squares) / (n_docs - n_hosts)
    effective_host_size = (n_docs - sum_squared_docs / n_docs) / (n_hosts - 1)
    weight = (
        effective_host_size * within_var / (between_var - within_var)
        if between_var > within_var
        else max_weight
    )
    return BetaPrior(mean, min(max(weight, min_weight), max_weight))


def compute_host_quality(
    rule_results: DataFrame, max_failure_rate: float = 0.5, z_score: float = 2.0
) -> DataFrame:
    """Aggregate ``failed_rules`` into counts, ``host_rate`` and ``host_blocked`` for each non-null ``host``.

    A host is blocked if its posterior mean failure rate exceeds ``max_failure_rate`` and is more than ``z_score``
    posterior standard deviations above the corpus rate.
    """
    counts = count("*").alias("host_docs"), count_if(size("failed_rules") > 0).alias(
        "host_failures"
    )
    hosts = stage(
        rule_results.filter(col("host").isNotNull()).groupBy("host").agg(*counts)
    )
    prior = fit_beta_prior(hosts)
    posterior_weight = col("host_docs") + prior.weight
    rate = (col("host_failures") + prior.mean * prior.weight) / posterior_weight
    is_outlier = (
        rate - z_score * sqrt(rate * (1 - rate) / (posterior_weight + 1)) > prior.mean
    )
    return hosts.withColumns(
        {"host_rate": rate, "host_blocked": (rate > max_failure_rate) & is_outlier}
    )


def apply_host_rules(
    docs: DataFrame,
    host: Column | str = "source",
    max_failure_rate: float = 0.5,
    fatal_rules: Mapping[str, str] = FATAL_RULES,
    warning_rules: Mapping[str, str] = WARNING_RULES,
) -> DataFrame:
    """Evaluate the quality rules for each document and join the results with its host's statistics.

    Returns ``doc_id``, ``host``, the metrics, ``failed_rules``, ``failed_fatally``, the host statistics and ``kept``.

    ``host`` is a column name or an expression, such as the host part of a URL. A document is kept unless it fails a
    fatal rule or its host is blocked. Null or empty texts fail ``too_short``, and documents with a null host are only
    subject to document-level rules. Rows are not deduplicated, extra columns are ignored, and empty input produces
    empty output. Texts are not shuffled.
    """
    host = (col(host) if isinstance(host, str) else host).cast("string").alias("host")

    def get_failed_rules(rules: Mapping[str, str]) -> Column:
        names = array(
            *(when(expr(condition), name) for name, condition in rules.items())
        )
        return array_compact(names.cast("array<string>"))

    metrics = stage(
        measure_texts(
            repartition_small_corpus(docs.select("doc_id", host, "text"))
        ).drop("text")
    )
    rule_results = metrics.withColumns(
        {
            "failed_rules": get_failed_rules({**fatal_rules, **warning_rules}),
            "failed_fatally": size(get_failed_rules(fatal_rules)) > 0,
        }
    )
    with_host_quality = join_large(
        rule_results,
        compute_host_quality(rule_results, max_failure_rate),
        "host",
        "left",
    ).fillna({"host_blocked": False})
    return with_host_quality.withColumn(
        "kept", ~col("failed_fatally") & ~col("host_blocked")
    )
