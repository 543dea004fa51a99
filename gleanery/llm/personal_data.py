"""Find personal data by bootstrapping from the identifiers that can be validated.

Valid email addresses, IP addresses, card numbers and phone numbers are the seeds. An identifier's shape and the words
around it are its lexical patterns, and patterns and identifiers form a bipartite graph. Confidence flows back and forth
in it: a pattern is trusted if nearly all that it holds is known to be of one kind, and then vouches for the rest. So
``call me on {}`` finds the phone numbers that lack a country code, and these reveal further patterns.

Given seeds are found in any form. Trusted contexts then propose whatever else fills their slot: a short number or, if
they have held names, any word. The graph is scored again, so a context that ordinary words fill too loses its trust.
"""

import bisect
import math
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    zeroifnull,
)

from gleanery.execution import stage
from gleanery.functions.batched import map_rows
from gleanery.llm.batches import (
    left_join_results,
    doc_key,
    map_text_partitions,
    repartition_small_corpus,
    temp_column_name,
    sanitize_text,
)
from gleanery.llm.identifiers import (
    LexiconMatcher,
    Span,
    candidate_spans,
    lexical_patterns,
    validated_spans,
)
from gleanery.llm.spans import merge_ranges, replace_ranges

SPANS = "array<struct<start: int, end: int, kind: string, confidence: double, is_validated: boolean>>"
# Seeds and contexts are sent to tasks in batches of about this size. Each batch requires one scan of the corpus.
MATCHER_BATCH_BYTES = 4 << 20

_IDENTIFIER_HINT_PATTERN = "[0-9@]"
_MENTIONS = "array<struct<kind: string, start: int, end: int, value: string, patterns: array<string>>>"


@dataclass(frozen=True)
class BootstrapSettings:
    """Iteration limit and confidence settings for bootstrapping.

    A pattern's confidence is the Wilson lower bound, with z-score ``deviations``, on the fraction of its distinct
    values that are of one kind. With the defaults, a pattern needs at least five values to be trusted.
    """

    max_iterations: int = 4
    min_confidence: float = 0.55
    deviations: float = 2.0


@dataclass(frozen=True)
class Lexicon:
    """Trusted ``patterns`` and known ``instances`` (keyed by ``value``), each with a ``kind`` and a ``confidence``."""

    patterns: DataFrame
    instances: DataFrame


def _spans_to_mentions(text: str, spans: list[Span]) -> list[tuple]:
    return [
        (*span, text[span.start : span.end].lower(), lexical_patterns(text, span))
        for span in spans
    ]


def _mentions(text: str) -> list[tuple]:
    validated = validated_spans(text)
    return _spans_to_mentions(text, [*validated, *candidate_spans(text, validated)])


def _extract_additional_mentions(
    sought: list[str], filler: str | None, slices: Iterator[pa.Array]
) -> Iterator[list]:
    """Match seeds or context slots, skipping overlaps with validated spans and, for slots, with candidate spans."""
    matcher = LexiconMatcher([], sought) if filler else LexiconMatcher(sought, [])

    def extract_from_text(text: str) -> list[tuple]:
        matches = {
            span
            for span in matcher.spans(text)
            if re.search(filler or "", text[span.start : span.end])
        }
        if not matches:
            return []
        validated = validated_spans(text)
        covered = merge_ranges(
            span[1:]
            for span in validated + (candidate_spans(text, validated) if filler else [])
        )
        indexed_matches = (
            (span, bisect.bisect_left(covered, (span.end,))) for span in matches
        )
        return _spans_to_mentions(
            text,
            [
                span
                for span, idx in indexed_matches
                if not idx or covered[idx - 1][1] <= span.start
            ],
        )

    return ([list(map(extract_from_text, texts.to_pylist()))] for texts in slices)


def _find_lexicon_mentions(
    docs: DataFrame, terms: DataFrame, filler: str | None = None
) -> Iterator[DataFrame]:
    """Yield staged batches of mentions of ``terms``: literal values, or contexts whose slot matches ``filler``."""
    terms, texts = terms.toDF("text").filter(
        "text != ''"
    ).distinct(), repartition_small_corpus(docs.select("doc_id", "text"))
    n_batches = math.ceil(
        terms.agg(zeroifnull(F.sum(octet_length("text")))).first()[0]
        / MATCHER_BATCH_BYTES
    )
    for batch_id in range(n_batches):
        if batch_terms := [
            row.text
            for row in terms.filter(
                pmod(F.hash("text"), n_batches) == batch_id
            ).collect()
        ]:
            extract = partial(_extract_additional_mentions, batch_terms, filler)
            matches = map_text_partitions(
                extract, f"mentions {_MENTIONS}", sanitize_text()
            ).alias("found")
            yield stage(
                texts.select(doc_key().alias("key"), matches).select(
                    "key", inline("found.mentions")
                )
            )


def find_identifier_mentions(docs: DataFrame) -> DataFrame:
    """Return one row per mention: document ``key``, ``kind`` (if validated), offsets, ``value`` and ``patterns``."""
    texts = repartition_small_corpus(docs.select("doc_id", "text")).filter(
        sanitize_text().rlike(_IDENTIFIER_HINT_PATTERN)
    )
    mentions = texts.select(
        doc_key().alias("key"),
        map_rows(_mentions, _MENTIONS, sanitize_text()).alias("found"),
    )
    return mentions.select("key", inline("found"))


def _wilson_lower_bound(successes: Column, trials: Column, z_score: float) -> Column:
    z_squared = z_score**2
    variance = greatest(successes * (1 - successes / trials), lit(0.0)) + z_squared / 4
    return (successes + z_squared / 2 - z_score * sqrt(variance)) / (trials + z_squared)


def _most_confident_kind_per_key(df: DataFrame, key: str) -> DataFrame:
    return (
        df.groupBy(key)
        .agg(F.max(struct("confidence", "kind")).alias("best"))
        .select(key, "best.*")
    )


def bootstrap_lexicon(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> Lexicon:
    """Score the pattern-value graph until no new values are found or the iteration limit is reached.

    ``seeds`` may supply additional known entities by ``value`` and ``kind``. Edges are deduplicated, so duplicate
    documents do not inflate confidence.
    """
    seed_values = mentions.select("value", "kind")
    if seeds is not None:
        seed_values = seed_values.union(seeds.select(lower("value"), "kind"))
    instances = stage(
        _most_confident_kind_per_key(
            seed_values.dropna().withColumn("confidence", lit(1.0)), "value"
        )
    )
    edges = stage(
        mentions.select(explode("patterns").alias("pattern"), "value").distinct()
    )
    pattern_sizes = edges.groupBy("pattern").agg(count("*").alias("n_values"))
    confidence = F.round(
        _wilson_lower_bound(col("support"), col("n_values"), settings.deviations), 9
    )

    n_known = instances.count()
    for _ in range(max(1, settings.max_iterations)):
        support = (
            edges.join(instances, "value")
            .groupBy("pattern", "kind")
            .agg(F.sum("confidence").alias("support"))
        )
        scored = support.join(pattern_sizes, "pattern").withColumn(
            "confidence", confidence
        )
        patterns = stage(
            _most_confident_kind_per_key(
                scored.filter(col("confidence") >= settings.min_confidence), "pattern"
            )
        )
        inferred = edges.join(patterns, "pattern").drop("pattern")
        instances = stage(
            _most_confident_kind_per_key(instances.unionByName(inferred), "value")
        )
        n_before, n_known = n_known, instances.count()
        if n_known == n_before:
            break
    return Lexicon(patterns, instances)


def _candidate_spans(
    docs: DataFrame, mentions: DataFrame, lexicon: Lexicon
) -> Iterator[DataFrame]:
    contexts = lexicon.patterns.select("pattern").filter(
        "array_contains(split(pattern, ' '), '{}')"
    )
    if contexts.isEmpty():
        return
    word_patterns = mentions.filter(~col("value").rlike(_IDENTIFIER_HINT_PATTERN))
    word_patterns = stage(
        word_patterns.select(explode("patterns").alias("pattern")).distinct()
    )
    yield from _find_lexicon_mentions(
        docs, contexts.join(word_patterns, "pattern", "left_semi"), "."
    )
    candidate_docs = docs.filter(sanitize_text().rlike(_IDENTIFIER_HINT_PATTERN))
    yield from _find_lexicon_mentions(
        candidate_docs,
        contexts.join(word_patterns, "pattern", "left_anti"),
        _IDENTIFIER_HINT_PATTERN,
    )


def find_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
    name: str = "spans",
) -> DataFrame:
    """Add the column ``name``, or replace it: the ranges of code points that hold personal data, in text order.

    Each has its ``kind`` and ``confidence``. ``is_validated`` tells a match of a kind's own form from a mention, in any
    context, of a value that was given as a seed or discovered. A null or empty text has no spans. Repeated rows get the
    same spans, also with a null id, and no rows give no rows.
    """
    mentions = stage(find_identifier_mentions(docs))
    if seeds is not None:
        mentions = reduce(
            DataFrame.union,
            _find_lexicon_mentions(docs, seeds.select(lower("value"))),
            mentions,
        )
    lexicon = bootstrap_lexicon(mentions, seeds, settings)
    if candidate_batches := [
        batch
        for batch in _candidate_spans(docs, mentions, lexicon)
        if not batch.isEmpty()
    ]:
        mentions = reduce(DataFrame.union, candidate_batches, mentions)
        lexicon = bootstrap_lexicon(mentions, seeds, settings)
    instances = lexicon.instances
    validated = mentions.filter("kind IS NOT NULL").withColumns(
        {"confidence": lit(1.0), "is_validated": lit(True)}
    )
    discovered = mentions.filter("kind IS NULL").drop("kind").join(instances, "value")
    detections = validated.unionByName(
        discovered.withColumn("is_validated", lit(False))
    )
    spans = sort_array(
        collect_set(struct("start", "end", "kind", "confidence", "is_validated"))
    )
    annotated = left_join_results(
        docs, detections.groupBy("key").agg(spans.alias(name))
    )
    return annotated.withColumn(name, coalesce(col(name), array().cast(SPANS)))


def _redact(text: str, found: list[dict]) -> str:
    spans = [(span["kind"], span["start"], span["end"]) for span in found]
    # Two adjacent numbers parse as one that is too long to validate, so redacting one can expose the other.
    while spans:
        text = replace_ranges(
            text, ((start, end, f"[{kind.upper()}]") for kind, start, end in spans)
        )
        spans = validated_spans(text)
    return text


def redact_personal_data(
    docs: DataFrame,
    seeds: DataFrame | None = None,
    settings: BootstrapSettings = BootstrapSettings(),
) -> DataFrame:
    """Replace each personal data span with a placeholder such as ``[EMAIL]``, preserving other data and null texts."""
    spans_col = temp_column_name()
    redacted = map_rows(
        _redact, "string", when(size(spans_col) > 0, sanitize_text()), spans_col
    )
    return (
        find_personal_data(docs, seeds, settings, spans_col)
        .withColumn("text", coalesce(redacted, "text"))
        .drop(spans_col)
    )
