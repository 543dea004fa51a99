"""Documents stored in parts are listed, searched, measured, marked and modelled as if each were one value."""

import json
import random
import re

import pytest

from gleanery.cli import main
from gleanery.execution import create_local_dataframe
from gleanery.jobs.questions import highlight_sources
from gleanery.jobs.search import filter_catalog
from gleanery.operators.catalog.filtering import filter_document_list
from gleanery.operators.catalog.listing import corpus_dashboard
from gleanery.operators.catalog.search import search_documents
from gleanery.operators.retrieval.highlights import highlight_evidence, highlight_pages
from gleanery.sources.warehouse import Overwrite
from tests.support import assert_same_rows, make_timestamp, collect_rows, table

# Alphabet for synthetic text, including letters whose lowercase form is longer or context-dependent.
LETTERS = ["a", "B", " ", "İ", "Σ", "한", "🦊", ","]


def random_lines(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return [
        "".join(rng.choices(LETTERS, k=rng.randrange(12))) + "\n" for _ in range(count)
    ]


def store_documents(warehouse, texts: dict[int, list[str]], suffix: str = "txt"):
    """Store each document in the given parts, or inline if it has only one. Return all documents in inline form."""
    spark = warehouse.spark
    inline_rows = [
        {
            "document_id": doc_id,
            "title": f"T{doc_id}.{suffix}",
            "content": "".join(doc_parts),
            "category_id": doc_id % 3 or None,
        }
        | {"created_at": make_timestamp(1 + doc_id % 2)}
        for doc_id, doc_parts in texts.items()
    ]
    catalog_rows = [
        (
            row | {"content": doc_parts[0], "part_count": len(doc_parts)}
            if doc_parts[1:]
            else row
        )
        for row, doc_parts in zip(inline_rows, texts.values())
    ]
    part_rows = [
        {"document_id": doc_id, "part_no": part_no, "content": content}
        for doc_id, doc_parts in texts.items()
        for part_no, content in enumerate(doc_parts if doc_parts[1:] else [])
    ]
    warehouse.commit(
        library_docs=Overwrite(table(spark, "library_docs", catalog_rows)),
        document_parts=Overwrite(table(spark, "document_parts", part_rows)),
        categories=Overwrite(
            table(spark, "categories", [{"category_id": 1, "category_name": "Notes"}])
        ),
    )
    return table(spark, "library_docs", inline_rows)


def make_citations_df(spark, citations: list[tuple[int, list[str]]]):
    rows = [
        {"request_id": i, "document_id": doc_id, "passages": passages}
        for i, (doc_id, passages) in enumerate(citations)
    ]
    return create_local_dataframe(
        spark, rows, "request_id bigint, document_id bigint, passages array<string>"
    )


def concat_pages(pages) -> list[dict]:
    merged_by_key = {}
    for page in sorted(collect_rows(pages), key=lambda page: page["page_no"]):
        key = {name: page[name] for name in ("request_id", "document_id")}
        merged_row = merged_by_key.setdefault(
            tuple(key.values()), key | {"mark_count": 0, "marked_text": ""}
        )
        merged_row["mark_count"] += page["mark_count"]
        merged_row["marked_text"] += page["marked_text"]
    return list(merged_by_key.values())


@pytest.fixture
def texts(monkeypatch):
    monkeypatch.setattr("gleanery.operators.catalog.long_texts.PART_CHARS", 8)
    return {doc_id: random_lines(doc_id, 50 + doc_id) for doc_id in range(4)} | {
        4: ["".join(random_lines(4, 30))],
        5: [""],
    }


@pytest.fixture
def requests(spark, texts):
    contents = ["".join(doc_parts) for doc_parts in texts.values()]
    keywords = [
        text[start:][:length]
        for text in contents
        for start in (3, 150, -9)
        for length in (3, 7, 60)
    ]
    cross_field_keyword = f".txt notes {contents[1][:40]}"
    filters = [
        (keyword, category_id)
        for keyword in (*keywords, cross_field_keyword, None, "absent")
        for category_id in (None, 1)
    ]
    rows = [
        {
            "request_id": i,
            "request_kind": "search",
            "request_text": keyword,
            "category_id": category_id,
        }
        for i, (keyword, category_id) in enumerate(filters)
    ]
    return table(spark, "user_requests", rows)


@pytest.mark.parametrize(
    "most_requests", [1_000, 3], ids=["by one scan", "by postings"]
)
def test_filter_catalog_matches_on_full_content(
    warehouse, texts, requests, monkeypatch, most_requests
):
    inline_df = store_documents(warehouse, texts)
    categories = warehouse.read("categories")
    expected = collect_rows(filter_document_list(requests, inline_df, categories))
    assert len(expected) > requests.count() / 2
    monkeypatch.setattr(
        "gleanery.operators.common.request_scan.MAX_BROADCAST_REQUESTS", most_requests
    )
    assert_same_rows(collect_rows(filter_catalog(warehouse, requests)), expected)


def test_search_without_stored_postings_scans_all_parts(warehouse, texts, requests):
    expected = collect_rows(
        search_documents(requests, store_documents(warehouse, texts))
    )
    result_df = search_documents(
        requests, warehouse.read("library_docs"), parts=warehouse.read("document_parts")
    )
    assert_same_rows(collect_rows(result_df), expected)


def test_dashboard_counts_all_parts(spark, warehouse, texts, tmp_path):
    expected = corpus_dashboard(
        store_documents(warehouse, texts), warehouse.read("categories")
    )
    assert (
        main(["dashboard", warehouse.root, "--output", str(tmp_path / "figures")]) == 0
    )
    assert_same_rows(
        collect_rows(spark.read.parquet(str(tmp_path / "figures"))),
        collect_rows(expected),
    )


def test_concatenated_pages_match_highlighted_inline_document(spark, warehouse):
    texts = {
        1: random_lines(1, 600),
        2: random_lines(2, 90) * 7,
        3: ["a\n", "b"],
        4: ["".join(random_lines(4, 200))],
    }
    inline_df = store_documents(warehouse, texts)
    contents = {doc_id: "".join(doc_parts) for doc_id, doc_parts in texts.items()}
    offsets = (0, 640, 977, 1_003, 1_811, 2_999)
    citations = [
        (doc_id, [text[offset:][:500], text[offset + 400 :][:500]])
        for doc_id, text in contents.items()
        for offset in offsets
    ]
    sources = make_citations_df(spark, [*citations, (1, []), (9, ["unknown document"])])
    expected = collect_rows(highlight_evidence(sources, inline_df))
    assert max(row["mark_count"] for row in expected) > 100
    assert_same_rows(concat_pages(highlight_sources(warehouse, sources)), expected)
    short_pages = highlight_pages(
        sources, warehouse.read("document_parts"), page_chars=1_000
    )
    assert_same_rows(
        concat_pages(short_pages), [row for row in expected if row["document_id"] != 4]
    )


def test_pagination_of_repeated_lines_limits_page_size_and_preserves_text(
    spark, warehouse
):
    store_documents(warehouse, {1: ["1,2,345\n" * 100] * 9})
    sources = make_citations_df(spark, [(1, ["1,2,345\n" * 5])])
    pages = (
        highlight_pages(sources, warehouse.read("document_parts"), page_chars=1_000)
        .orderBy("page_no")
        .collect()
    )
    plain_texts = [re.sub("</?mark>", "", page.marked_text) for page in pages]
    assert (
        "".join(plain_texts) == "1,2,345\n" * 900
        and max(map(len, plain_texts)) <= 2_030
    )
    assert sum(page.mark_count for page in pages) >= 900 // 4 - len(pages)


def test_cli_highlights_evidence_in_later_part(spark, warehouse, tmp_path):
    store_documents(
        warehouse,
        {
            1: [
                "nothing of note\n" * 600,
                "the okapi lives in the forest and eats its leaves\n" * 12,
            ]
        },
    )
    ask_request = {
        "request_id": 1,
        "request_kind": "ask",
        "request_text": "the okapi lives in the forest",
    }
    search_request = {
        "request_id": 2,
        "request_kind": "search",
        "request_text": "NOTE\nthe okapi",
    }
    requests_path, highlights_path, listing_path = (
        str(tmp_path / name) for name in ("requests", "marked", "listed")
    )
    table(spark, "user_requests", [ask_request, search_request]).write.parquet(
        requests_path
    )
    assert (
        main(["ask", requests_path, warehouse.root])
        == main(["highlight", warehouse.root, highlights_path])
        == 0
    )
    last_page = spark.read.parquet(highlights_path).filter("page_no = 1").first()
    assert re.search("<mark>[^<]*okapi", last_page.marked_text)
    assert main(["filter-list", requests_path, warehouse.root, listing_path]) == 0
    assert [row[:2] for row in spark.read.parquet(listing_path).collect()] == [(2, 1)]
