"""Filter the catalog listing by category and keyword for a batch of requests."""

from collections import defaultdict
from collections.abc import Callable

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    lower,
    zeroifnull,
)

from gleanery.execution import join_large, stage
from gleanery.functions.text import empty_to_null, null_to_empty, strip
from gleanery.operators.catalog.listing import newest_first
from gleanery.operators.catalog.long_texts import split_into_passages
from gleanery.operators.catalog.names import with_inferred_name
from gleanery.operators.catalog.postings import (
    candidate_keywords,
    gram_postings,
    keyword_grams,
)
from gleanery.operators.common.ordering import with_row_number
from gleanery.operators.common.request_scan import scan_if_broadcastable

NO_CATEGORY = "카테고리 없음"

_DISPLAY_COLUMNS = (
    "document_id",
    "category_id",
    "created_at",
    "shown_name",
    "category_name",
)
_MATCH_SCHEMA = """document_id bigint, category_id bigint, created_at timestamp_ntz, shown_name string, category_name string,
    request_id bigint"""


def _build_list_matcher(requests: pa.Table) -> Callable[[pa.Table], pa.Table]:
    requests_by_keyword = defaultdict(list)
    automaton = ahocorasick.Automaton()
    for index, keyword in enumerate(requests["keyword"].to_pylist()):
        requests_by_keyword[keyword].append(index)
        automaton.add_word(keyword, keyword)
    automaton.make_automaton()
    requested_categories = requests["category_id"].to_numpy()

    def match_batch(documents: pa.Table) -> pa.Table:
        is_match = np.zeros((len(documents), len(requests)), bool)
        is_match[:, requests_by_keyword[""]] = True
        for row, text in zip(
            is_match, documents["text"].to_pylist() if len(automaton) else ()
        ):
            keywords = {keyword for _, keyword in automaton.iter(text)}
            row[
                [
                    index
                    for keyword in keywords
                    for index in requests_by_keyword[keyword]
                ]
            ] = True
        document_categories = documents["category_id"].fill_null(0).to_numpy()
        is_match &= (requested_categories == 0) | (
            document_categories[:, None] == requested_categories
        )
        document_indexes, request_indexes = np.nonzero(is_match)
        matched_documents = documents.drop_columns("text").take(document_indexes)
        return matched_documents.append_column(
            "request_id", requests["request_id"].take(request_indexes)
        )

    return match_batch


def _matches_by_postings(documents: DataFrame, filters: DataFrame) -> DataFrame:
    """Match any number of filters using the inverted index. Documents join on their own category and on 0 (all)."""
    candidates = candidate_keywords(
        keyword_grams(filters), stage(gram_postings(documents))
    )
    match_sql = "array_append(filter(coalesce(keywords, array()), keyword -> contains(text, keyword)), '')"
    hits = (
        join_large(documents, candidates, "document_id", "left")
        .withColumn("keywords", expr(match_sql))
        .drop("text")
    )
    hits = hits.withColumn("keyword", explode("keywords")).drop("keywords").distinct()
    keyed_hits = hits.withColumn(
        "wanted", expr("explode(array_distinct(array(zeroifnull(category_id), 0)))")
    )
    matches = join_large(
        stage(keyed_hits),
        filters.withColumnRenamed("category_id", "wanted"),
        ["keyword", "wanted"],
    )
    return matches.drop("keyword", "wanted")


def _find_matches(documents: DataFrame, filters: DataFrame) -> DataFrame:
    scan_matches = scan_if_broadcastable(
        documents, filters, _build_list_matcher, _MATCH_SCHEMA
    )
    return (
        _matches_by_postings(stage(documents), filters)
        if scan_matches is None
        else scan_matches
    )


def _matches_in_parts(
    first_parts: DataFrame, parts: DataFrame, filters: DataFrame
) -> DataFrame:
    """Match filters against multipart documents by splitting their full text into overlapping passages."""
    later_parts = parts.filter("part_no > 0").select(
        "document_id", "part_no", lower("content").alias("content")
    )
    texts = stage(later_parts.union(first_parts.select("document_id", lit(0), "text")))
    max_keyword_length = filters.agg(F.max(length("keyword"))).first()[0] or 1
    passages = split_into_passages(texts, max_keyword_length).selectExpr(
        "document_id", "content AS text"
    )
    enriched = join_large(
        passages, first_parts.select(*_DISPLAY_COLUMNS), "document_id"
    ).select(*_DISPLAY_COLUMNS, "text")
    return _find_matches(enriched, filters).distinct()


def filter_document_list(
    requests: DataFrame,
    documents: DataFrame,
    categories: DataFrame,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Return the documents matching each request, numbered newest first overall and within each category.

    A request filters on ``category_id`` unless it is null or 0. Its stripped ``request_text`` must be a
    case-insensitive substring of the shown name, title, category name and content joined by spaces. Multipart
    documents are matched across all of their ``parts``.
    """
    category_names = categories.select("category_id", "category_name")
    enriched = join_large(
        with_inferred_name(documents), category_names, "category_id", "left"
    )
    enriched = enriched.withColumn(
        "shown_name", coalesce(empty_to_null("display_name"), "inferred_name")
    )
    text = lower(
        concat_ws(" ", "shown_name", "title", "category_name", "content")
    ).alias("text")
    listing = enriched.fillna({"category_name": NO_CATEGORY})
    keyword = lower(strip(null_to_empty("request_text"))).alias("keyword")
    filters = requests.select(
        "request_id", keyword, zeroifnull("category_id").alias("category_id")
    )

    if parts is None:
        matches = stage(_find_matches(listing.select(*_DISPLAY_COLUMNS, text), filters))
    else:
        single_part = listing.filter("part_count IS NULL").select(
            *_DISPLAY_COLUMNS, text
        )
        first_parts = stage(
            listing.filter("part_count IS NOT NULL").select(*_DISPLAY_COLUMNS, text)
        )
        matches = stage(
            _find_matches(single_part, filters).unionByName(
                _matches_in_parts(first_parts, parts, filters)
            )
        )
    order = newest_first(matches)
    numbered = stage(with_row_number(matches, "position", order, per=["request_id"]))
    numbered = with_row_number(
        numbered, "category_position", order, per=["request_id", "category_id"]
    )
    return numbered.select(
        "request_id",
        "document_id",
        "position",
        "category_position",
        "shown_name",
        "category_name",
    )
