"""Match questions to documents by title and display name."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import concat_ws, desc, explode, expr, nullifzero

from gleanery.execution import (
    broadcast_if_small,
    run_concurrently,
    materialize,
    materialize_statistics,
)
from gleanery.functions.tokens import (
    MIN_TOKEN_LENGTH,
    search_tokens,
    with_synonyms,
    tokenize,
)
from gleanery.operators.common.groups import top_per_key

MATCHED_TITLES = 5
EQUAL_TOKEN_POINTS, PARTIAL_TOKEN_POINTS = 3, 1

_ANCHOR_LENGTH = 4


def _document_name() -> Column:
    return concat_ws(" ", "display_name", "title")


def name_tokens(documents: DataFrame) -> DataFrame:
    """Return ``document_id, token, is_synonym`` for the search tokens of each document's display name and title."""
    tokenized = documents.select(
        "document_id", tokenize(_document_name()).alias("written")
    )
    tokens = tokenized.withColumn("token", explode(with_synonyms("written")))
    return tokens.selectExpr(
        "document_id", "token", "NOT array_contains(written, token) AS is_synonym"
    )


def _find_substring_pairs(tokens: DataFrame, substrings: DataFrame) -> DataFrame:
    """Return the pairs from two single-column vocabularies in which the first token contains the second.

    A token can only contain another if it contains that token's prefix, which allows an equi-join on n-grams.
    """
    (outer,), (inner,) = tokens.columns, substrings.columns
    ngrams_sql = f"""flatten(transform(
        sequence({MIN_TOKEN_LENGTH}, least({_ANCHOR_LENGTH}, length({outer}))),
        size -> transform(sequence(1, length({outer}) - size + 1), start -> substring({outer}, start, size))))"""
    ngrams = tokens.selectExpr(
        outer, f"explode(array_distinct({ngrams_sql})) AS anchor"
    )
    prefixes = substrings.selectExpr(
        inner, f"left({inner}, {_ANCHOR_LENGTH}) AS anchor"
    )
    return (
        ngrams.join(prefixes, "anchor")
        .filter(f"contains({outer}, {inner})")
        .drop("anchor")
    )


def _score_token_pairs(query_tokens: DataFrame, title_tokens: DataFrame) -> DataFrame:
    """Return ``asked, named, points`` for each pair of question and title tokens where one contains the other."""
    pairs = _find_substring_pairs(query_tokens, title_tokens).unionByName(
        _find_substring_pairs(title_tokens, query_tokens).filter("asked != named")
    )
    return pairs.withColumn(
        "points",
        expr(f"if(asked = named, {EQUAL_TOKEN_POINTS}, {PARTIAL_TOKEN_POINTS})"),
    )


def match_titles(
    questions: DataFrame, documents: DataFrame, limit: int = MATCHED_TITLES
) -> DataFrame:
    """Return ``request_id, rank, document_id, score`` for the documents whose names best match each question.

    Each question token is scored once, using its best match. A question with a category only matches documents in that
    category. Ties are broken by highest document id.
    """
    query_tokens = questions.select(
        "request_id",
        nullifzero("category_id").alias("only_category"),
        explode(search_tokens("request_text")).alias("asked"),
    )
    title_tokens = documents.select(
        "document_id",
        "category_id",
        explode(search_tokens(_document_name())).alias("named"),
    )
    query_tokens, title_tokens = run_concurrently(
        documents.sparkSession,
        lambda: materialize_statistics(query_tokens),
        lambda: materialize(title_tokens),
    )
    token_pairs = materialize_statistics(
        _score_token_pairs(
            query_tokens.select("asked").distinct(),
            title_tokens.select("named").distinct(),
        )
    )

    # Documents with the same category and matches score equally for every question, so only the ``limit`` highest ids
    # can be selected. Pruning the rest limits join fan-out on common tokens.
    matches = title_tokens.join(broadcast_if_small(token_pairs), "named").groupBy(
        "document_id", "category_id"
    )
    matches = matches.agg(
        expr("sort_array(collect_set(struct(asked, points)), false) AS matches")
    )
    candidates = top_per_key(
        matches, ["category_id", "matches"], [desc("document_id")], limit
    )
    best_matches = (
        "filter(matches, (match, no) -> NOT match.asked <=> get(matches, no - 1).asked)"
    )
    scores = (
        candidates.selectExpr("document_id", "category_id", f"inline({best_matches})")
        .join(broadcast_if_small(query_tokens), "asked")
        .filter("only_category IS NULL OR only_category = category_id")
        .groupBy("request_id", "document_id")
        .agg(expr("int(sum(points)) AS score"))
    )
    top_hits = top_per_key(
        scores, ["request_id"], [desc("score"), desc("document_id")], limit
    )
    return top_hits.select("request_id", "rank", "document_id", "score")
