"""Find collocations: phrases that occur far more often than the frequencies of their parts would predict.

Only maximum-length windows are counted: one starts at every word and is null-padded at the end of its text segment.
Every shorter phrase is a prefix of such windows, so a single ROLLUP over their counts gives the n-gram counts for all
lengths and, at its last level, the total word count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    coalesce,
    col,
    concat_ws,
    desc,
    expr,
    get,
    grouping_id,
    isnotnull,
    lit,
    pmod,
    posexplode,
    when,
)

from gleanery.execution import stage
from gleanery.llm.batches import repartition_small_corpus
from gleanery.llm.phrase_sketch import words_with_phrase_bounds
from gleanery.operators.common.groups import top_per_key

UNKNOWN_LANGUAGE = "und"
# Each language's phrases are first ranked within this many hash buckets, so no single task sorts them all.
RANKING_BUCKETS = 256


@dataclass(frozen=True)
class PhraseSettings:
    """Thresholds for candidate phrases: 2 to ``max_words`` words and at least ``min_count`` occurrences per language.

    A candidate is dropped if a longer one containing it accounts for at least ``absorbed_at_percent`` of its count.
    """

    max_words: int = 5
    min_count: int = 100
    absorbed_at_percent: int = 100


def count_phrases(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return ``lang, n_words, phrase, count`` for n-grams occurring at least ``min_count`` times, including overlaps.

    The empty phrase (``n_words = 0``) holds the language's total word count. Phrases do not cross punctuation or
    line breaks. Edge cases are handled as in :func:`find_collocations`.
    """
    lang = coalesce(col("lang").cast("string"), lit(UNKNOWN_LANGUAGE)).alias("lang")
    texts = repartition_small_corpus(docs.select("doc_id", "text", "lang"))
    texts = texts.select(
        lang,
        words_with_phrase_bounds(texts, settings.min_count, settings.max_words).alias(
            "split"
        ),
    )
    starts = texts.select(
        "lang", "split.words", posexplode("split.reaches").alias("pos", "reach")
    )
    # Indexing ahead in each text's word array is equivalent to LEAD but avoids a sort and a shuffle.
    leads = {
        f"word_{offset + 1}": when(
            col("reach") > offset, get("words", col("pos") + offset)
        )
        for offset in range(settings.max_words)
    }
    window_counts = starts.withColumns(leads).groupBy("lang", *leads).count()
    n_words = (settings.max_words - bit_count(grouping_id())).alias("n_words")
    prefixes = window_counts.rollup("lang", *leads).agg(
        n_words, F.sum("count").alias("count")
    )
    # Drop null-padded prefixes, which only repeat part of a shorter prefix's count, and the grand total row.
    unpadded = prefixes.filter(
        col("n_words") == sum(isnotnull(name).cast("int") for name in leads)
    )
    frequent = unpadded.filter(
        (col("count") >= settings.min_count) | (col("n_words") == 0)
    )
    return frequent.select(
        "lang", "n_words", concat_ws(" ", *leads).alias("phrase"), "count"
    )


def _drop_subsumed_phrases(candidates: DataFrame, percent: int) -> DataFrame:
    """Drop candidates subsumed by a longer one. Counts never grow with length, so checking one extra word is enough."""
    subphrases = "explode(array(substring_index(phrase, ' ', n_words - 1), substring_index(phrase, ' ', 1 - n_words)))"
    longer_counts = candidates.filter("n_words > 2").selectExpr(
        "lang", f"{subphrases} AS phrase", "count"
    )
    longer_counts = longer_counts.groupBy("lang", "phrase").agg(
        F.max("count").alias("longer_count")
    )
    joined = candidates.join(longer_counts, ["lang", "phrase"], "left")
    return joined.filter(
        f"longer_count IS NULL OR 100 * longer_count < {percent} * count"
    ).drop("longer_count")


def find_collocations(
    docs: DataFrame, settings: PhraseSettings = PhraseSettings()
) -> DataFrame:
    """Return ``lang, phrase, count, left_count, right_count, total_words, score`` for each non-subsumed candidate.

    Each two-way split of a phrase scores floor(1000 * count * total_words / (left_count * right_count)), computed
    exactly. The lowest-scoring split is used, with ties broken by the earliest position.

    Null ``text`` is treated as empty and null ``lang`` as ``und``. Texts are never truncated, duplicate rows are all
    counted, and other columns are ignored. Input with no frequent phrases, including empty input, produces no rows.
    """
    counts = stage(count_phrases(docs, settings))
    splits = _drop_subsumed_phrases(
        counts.filter("n_words >= 2"), settings.absorbed_at_percent
    )
    splits = splits.withColumn("cut", expr("explode(sequence(1, n_words - 1))"))
    for name, index in {"left_count": "cut", "right_count": "cut - n_words"}.items():
        parts = counts.selectExpr("lang", "phrase AS part", f"count AS {name}")
        splits = splits.withColumn(
            "part", expr(f"substring_index(phrase, ' ', {index})")
        ).join(parts, ["lang", "part"])
    splits = splits.join(
        counts.filter("n_words = 0")
        .groupBy("lang")
        .agg(F.sum("count").alias("total_words")),
        "lang",
    )
    score = "(1000 * CAST(count AS decimal(19)) * total_words) DIV (CAST(left_count AS decimal(19)) * right_count)"
    min_score_split = expr(
        f"min(struct({score} AS score, cut, left_count, right_count)) AS weakest"
    )
    scored = splits.groupBy("lang", "phrase", "count", "total_words").agg(
        min_score_split
    )
    return scored.select(
        "lang",
        "phrase",
        "count",
        "weakest.left_count",
        "weakest.right_count",
        "total_words",
        "weakest.score",
    )


def top_collocations(collocations: DataFrame, top_k: int) -> DataFrame:
    """Return the ``top_k`` collocations per language, with ``rank`` by descending score and count, then UTF-8 order."""
    order = [desc("score"), desc("count"), "phrase"]
    bucketed = collocations.withColumn("share", pmod(F.hash("phrase"), RANKING_BUCKETS))
    top_per_bucket = top_per_key(bucketed, ["lang", "share"], order, top_k).drop(
        "share"
    )
    return top_per_key(top_per_bucket, ["lang"], order, top_k).withColumn(
        "rank", col("rank").cast("long")
    )
