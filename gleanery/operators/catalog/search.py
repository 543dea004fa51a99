"""Run a batch of keyword searches.

A batch small enough to broadcast takes a single scan of the catalog. For larger batches, or catalogs with stored
postings, keyword n-grams are joined to the postings and only the candidate documents are verified.
"""

import re
import unicodedata
from collections import Counter, defaultdict
from collections.abc import Callable
from functools import partial

import ahocorasick
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat_ws, desc, lit

from gleanery.execution import join_large, materialize, stage
from gleanery.functions.batched import map_rows
from gleanery.functions.text import null_to_empty
from gleanery.operators.catalog.listing import RECENT_DOCUMENTS, newest_first
from gleanery.operators.catalog.long_texts import (
    KEYWORD_PAIR_KEY,
    find_keywords_in_parts,
    split_into_passages,
)
from gleanery.operators.catalog.postings import (
    GRAM_LENGTH,
    candidate_keywords,
    gram_postings,
    keyword_grams,
)
from gleanery.operators.common.groups import top_per_key
from gleanery.operators.common.ordering import with_row_number
from gleanery.operators.common.request_scan import scan_if_broadcastable

# Fields searched for each scope. Any other scope searches all fields.
SCOPE_FIELDS = {"title": ("title", "display_name"), "content": ("content",)}
SEARCHED_FIELDS = ("title", "display_name", "content")

_LISTING_COLUMNS = ("document_id", "title", "created_at")
_COMBINING_MARKS = r"[\N{COMBINING GRAVE ACCENT}-\N{COMBINING LATIN SMALL LETTER X}]"
_ACCENTED_LETTER = re.compile("[À-ɏḀ-ỿ]")
_LATIN_COMBINING_MARKS = re.compile(f"{_COMBINING_MARKS}(?<=[a-z].){_COMBINING_MARKS}*")


def _fold(text: str) -> str:
    """Lowercase the text and strip accents from Latin letters. Hangul syllables are not decomposed."""
    unaccented = _ACCENTED_LETTER.sub(
        lambda match: unicodedata.normalize("NFD", match[0])[0], text.lower()
    )
    return _LATIN_COMBINING_MARKS.sub("", unaccented).replace("ς", "σ")


def _build_keyword_matcher(
    recent: int, searches: pa.Table
) -> Callable[[pa.Table], pa.Table]:
    """Build an Aho-Corasick matcher that scans each text once, regardless of the number of searches."""
    search_lookup: dict[tuple[str, str], list[int]] = defaultdict(list)
    match_all_searches = []
    automaton = ahocorasick.Automaton()
    for index, search in enumerate(searches.to_pylist()):
        if keyword := _fold(search["request_text"] or ""):
            automaton.add_word(keyword, keyword)
            for field in SCOPE_FIELDS.get(search["search_scope"], SEARCHED_FIELDS):
                search_lookup[field, keyword].append(index)
        else:
            match_all_searches.append(index)
    automaton.make_automaton()
    only_recent = {
        index for index, flag in enumerate(searches["only_recent"].to_pylist()) if flag
    }

    def match_batch(documents: pa.Table) -> pa.Table:
        # Sort newest first so that searches for recent documents can stop once they reach their limit.
        documents = documents.sort_by(
            [("created_at", "descending"), ("document_id", "descending")]
        )
        document_indexes = []
        search_indexes = []
        hit_counts = Counter()
        completed = set()
        for index, texts in enumerate(documents.select(SEARCHED_FIELDS).to_pylist()):
            hits = set(match_all_searches)
            for field, text in texts.items():
                keywords = (
                    {keyword for _, keyword in automaton.iter(_fold(text))}
                    if text and search_lookup
                    else ()
                )
                hits.update(
                    *(search_lookup.get((field, keyword), ()) for keyword in keywords)
                )
            hits -= completed
            hit_counts.update(hits & only_recent)
            completed.update(
                search for search in hits & only_recent if hit_counts[search] >= recent
            )
            document_indexes += [index] * len(hits)
            search_indexes += hits
        search_rows = searches.select(["request_id", "only_recent"]).take(
            pa.array(search_indexes, pa.int64())
        )
        document_rows = documents.select(["document_id", "title", "created_at"]).take(
            pa.array(document_indexes, pa.int64())
        )
        return pa.table(
            search_rows.columns + document_rows.columns,
            search_rows.column_names + document_rows.column_names,
        )

    return match_batch


def _fold_column(text: Column | str) -> Column:
    return map_rows(_fold, "string", text)


def _select_search_fields(documents: DataFrame) -> DataFrame:
    return documents.select("document_id", "created_at", *SEARCHED_FIELDS)


def _fold_parts(parts: DataFrame) -> DataFrame:
    """Fold case and accents per part. Parts end on line boundaries, so this is equivalent to folding the full text."""
    return stage(parts.withColumn("content", _fold_column("content")))


def document_postings(
    documents: DataFrame, parts: DataFrame | None = None
) -> DataFrame:
    """Build n-gram postings for all searchable text in the documents and their ``parts``."""
    texts = documents.select(
        "document_id", _fold_column(concat_ws("\n", *SEARCHED_FIELDS)).alias("text")
    )
    if parts is not None:
        texts = texts.union(
            split_into_passages(_fold_parts(parts), GRAM_LENGTH).drop("start")
        )
    return gram_postings(texts)


def _only_recent() -> Column:
    return col("search_scope").eqNullSafe("recent").alias("only_recent")


def with_keywords(searches: DataFrame) -> DataFrame:
    """Return the searches with a ``keyword`` column normalized for matching."""
    keyword = _fold_column(null_to_empty("request_text")).alias("keyword")
    return stage(searches.select("request_id", "search_scope", _only_recent(), keyword))


def keyword_hits(
    candidates: DataFrame,
    documents: DataFrame,
    parts: DataFrame | None = None,
    wildcards: bool = False,
) -> DataFrame:
    """Verify ``candidate_keywords``, returning one row per ``keyword`` and document with ``in_<field>`` match flags."""
    folded = {f"folded_{field}": _fold_column(field) for field in SEARCHED_FIELDS}
    texts = join_large(
        _select_search_fields(documents), candidates, "document_id"
    ).withColumns(folded)
    predicate = (
        r"{} LIKE '%' || replace(keyword, '\\', '\\\\') || '%'"
        if wildcards
        else "contains({}, keyword)"
    )
    flags_sql = ", ".join(
        f"{predicate.format(name)} AS in_{field}"
        for name, field in zip(folded, SEARCHED_FIELDS)
    )
    hits = texts.selectExpr(
        *_LISTING_COLUMNS,
        f"inline(transform(keywords, keyword -> struct(keyword AS keyword, {flags_sql})))",
    )
    if parts is None:
        return hits
    hits = stage(hits)
    unmatched = hits.filter("NOT in_content").select(KEYWORD_PAIR_KEY)
    parts = join_large(
        parts, unmatched.select("document_id").distinct(), "document_id", "left_semi"
    )
    part_hits = find_keywords_in_parts(
        unmatched, _fold_parts(parts), wildcards
    ).withColumn("in_parts", lit(True))
    hits = join_large(hits, part_hits, KEYWORD_PAIR_KEY, "left")
    return hits.withColumn("in_content", coalesce("in_parts", "in_content")).drop(
        "in_parts"
    )


def ranked_hits(
    requests: DataFrame,
    hits: DataFrame,
    documents: DataFrame,
    recent: int = RECENT_DOCUMENTS,
) -> DataFrame:
    """Rank hits for :func:`with_keywords` requests. An empty keyword matches all ``documents`` without reading text."""
    if not requests.filter("keyword = ''").isEmpty():
        match_all_flags = (f"true AS in_{field}" for field in SEARCHED_FIELDS)
        hits = hits.unionByName(
            documents.selectExpr(*_LISTING_COLUMNS, "'' AS keyword", *match_all_flags)
        )

    def matches_any(fields: tuple[str, ...]) -> str:
        return " OR ".join(f"in_{field}" for field in fields)

    hits = stage(hits.filter(matches_any(SEARCHED_FIELDS)))
    order = [desc("created_at"), desc("document_id")]
    scope_cases = " ".join(
        f"WHEN '{scope}' THEN {matches_any(fields)}"
        for scope, fields in SCOPE_FIELDS.items()
    )
    uncapped_hits = join_large(hits, requests.filter("NOT only_recent"), "keyword")
    uncapped_hits = uncapped_hits.filter(
        f"CASE search_scope {scope_cases} ELSE true END"
    )
    recent_hits = (
        top_per_key(hits, ["keyword"], order, recent)
        .drop("rank")
        .join(requests.filter("only_recent"), "keyword")
    )
    return _rank_matches(
        uncapped_hits.unionByName(recent_hits).select(
            "request_id", "only_recent", *_LISTING_COLUMNS
        ),
        recent,
    )


def _rank_matches(matches: DataFrame, recent: int) -> DataFrame:
    matches = materialize(matches)
    uncapped_hits = matches.filter("NOT only_recent")
    uncapped_hits = with_row_number(
        uncapped_hits, "rank", newest_first(uncapped_hits), per=["request_id"]
    )
    order = [desc("created_at"), desc("document_id")]
    recent_hits = top_per_key(
        matches.filter("only_recent"), ["request_id"], order, recent
    )
    return uncapped_hits.unionByName(recent_hits).select(
        "request_id", "document_id", "rank", "title"
    )


def search_documents(
    searches: DataFrame,
    documents: DataFrame,
    recent: int = RECENT_DOCUMENTS,
    wildcards: bool = False,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Return the documents that contain each search's ``request_text``, with their ``rank`` from newest to oldest.

    Matching is literal and ignores case and accents. An empty keyword matches everything, and the "recent" scope keeps
    only the latest ``recent`` matches. With ``wildcards``, ``%`` matches any sequence of characters and ``_`` a single
    character. Multipart documents are searched in all of their ``parts``, including across part boundaries.
    """
    schema = "request_id bigint, only_recent boolean, document_id bigint, title string, created_at timestamp_ntz"
    scan_requests = searches.select(
        "request_id", "request_text", "search_scope", _only_recent()
    )
    matcher = partial(_build_keyword_matcher, recent)
    is_scannable = parts is None and not wildcards
    if (
        is_scannable
        and (
            matches := scan_if_broadcastable(
                _select_search_fields(documents), scan_requests, matcher, schema
            )
        )
        is not None
    ):
        return _rank_matches(matches, recent)
    requests = with_keywords(searches)
    candidates = candidate_keywords(
        keyword_grams(requests, wildcards), stage(document_postings(documents, parts))
    )
    return ranked_hits(
        requests,
        keyword_hits(candidates, documents, parts, wildcards),
        documents,
        recent,
    )
