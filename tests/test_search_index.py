"""Test that inverted index search is exact, reflects catalog changes and reads only candidate documents."""

import random
import re
from itertools import permutations
from pathlib import Path

import pytest

from gleanery.jobs.search import search_catalog, sync_postings
from gleanery.operators.catalog.search import search_documents
from gleanery.plans import catalog
from gleanery.sources.warehouse import Replace
from tests.support import assert_same_rows, collect_rows, table


def documents(spark, contents: dict[int, str]):
    rows = [
        {"document_id": doc_id, "title": f"note {doc_id}", "content": text}
        for doc_id, text in contents.items()
    ]
    return table(spark, "library_docs", rows)


def make_search_requests_df(spark, *keywords):
    requests = [
        (keyword, scope)
        for keyword in keywords
        for scope in ("title", "content", "recent", None)
    ]
    rows = [
        {"request_id": i, "request_text": text, "search_scope": scope}
        for i, (text, scope) in enumerate(requests)
    ]
    return table(spark, "user_requests", rows)


@pytest.mark.parametrize(
    "query", [catalog.search_documents, catalog.filter_document_list]
)
def test_falls_back_to_postings_join_above_broadcast_limit(
    spark, data_dir, monkeypatch, new_events, query
):
    expected = collect_rows(query(spark, data_dir))
    monkeypatch.setattr(
        "gleanery.operators.common.request_scan.MAX_BROADCAST_REQUESTS", 3
    )
    assert_same_rows(collect_rows(query(spark, data_dir)), expected)
    assert not any(
        "CoGroup" in event.get("physicalPlanDescription", "") for event in new_events()
    )


def test_postings_stay_in_sync_with_catalog(spark, warehouse):
    requests_df = make_search_requests_df(
        spark,
        "",
        None,
        "e",
        "É",
        "한",
        "ze",
        "zebra",
        "abcabd",
        "lion",
        "note 2",
        "🦊",
        "%",
    )
    initial_docs = {
        1: "A zebra",
        2: "abc cab bca abd",
        3: "한글 café",
        **dict.fromkeys(range(10, 17), "e"),
    }
    warehouse.commit(
        library_docs=Replace(documents(spark, initial_docs), ["document_id"])
    )
    sync_postings(warehouse)
    deleted_df = documents(spark, {3: ""})
    warehouse.commit(
        library_docs=Replace(
            documents(spark, {1: "A lion 🦊", 4: "ZEBRAS"}), ["document_id"], deleted_df
        )
    )

    expected = collect_rows(
        search_documents(requests_df, warehouse.read("library_docs"))
    )
    assert_same_rows(collect_rows(search_catalog(warehouse, requests_df)), expected)
    version = warehouse.version
    postings_df = warehouse.read("search_grams").selectExpr(
        "explode(document_ids) AS id"
    )
    assert (
        postings_df.filter("id = 10").count()
        == postings_df.filter("id = 12").count()
        < 30
    )
    sync_postings(warehouse)
    assert warehouse.version == version
    sync_postings(warehouse, rebuild=True)
    assert (
        warehouse.read("search_grams")
        .filter("array_contains(document_ids, 3)")
        .isEmpty()
    )


def test_selective_search_prunes_ngram_and_document_partitions(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr("gleanery.sources.warehouse.PARTITION_BYTES", 1)
    monkeypatch.setattr("gleanery.sources.warehouse.MAX_PARTITIONS", 8)
    docs_df = documents(
        spark, {i * 100: "an okapi" if i == 7 else "nothing rare" for i in range(40)}
    )
    warehouse.commit(library_docs=Replace(docs_df, ["document_id"]))
    sync_postings(warehouse)
    rare_ngram = (ord("o") + 1 << 42) + (ord("k") + 1 << 21) + ord("a") + 1
    for name, predicate in {
        "library_docs": "document_id = 700",
        "search_grams": f"gram = {rare_ngram}",
    }.items():
        df = warehouse.read(name)
        pruned_files = set(df.inputFiles()) - set(
            warehouse.read(name, holding=df.filter(predicate)).inputFiles()
        )
        assert len(pruned_files) >= 6
        for file in pruned_files:
            Path(file.removeprefix("file://")).write_bytes(b"deliberately unreadable")
    assert {
        row.document_id
        for row in search_catalog(
            warehouse, make_search_requests_df(spark, "OKA")
        ).collect()
    } == {700}


def test_wildcards_apply_only_when_enabled(spark):
    docs_df = documents(
        spark, {1: "100% sure", 2: "100\nand sure", 3: "a\\b", 4: "axb"}
    )
    keywords = ["0%sure", "0% s", "a_b", "a\\b", "_" * 12]
    rows = [{"request_id": i, "request_text": text} for i, text in enumerate(keywords)]
    results = (
        search_documents(table(spark, "user_requests", rows), docs_df, wildcards=flag)
        for flag in (False, True)
    )
    literal_matches, wildcard_matches = (
        {row[:2] for row in df.collect()} for df in results
    )
    assert literal_matches == {(1, 1), (3, 3)}
    assert wildcard_matches == {
        (0, 1),
        (0, 2),
        (1, 1),
        (1, 2),
        (2, 3),
        (2, 4),
        (3, 3),
        (4, 2),
    }


@pytest.mark.parametrize("wildcards", [False, True])
def test_keywords_match_across_multiple_document_parts(
    spark, warehouse, monkeypatch, wildcards
):
    monkeypatch.setattr("gleanery.operators.catalog.long_texts.PART_CHARS", 8)
    rng = random.Random(4)
    alphabet = ["a", "B", "e\N{COMBINING ACUTE ACCENT}", "🦊", ".", "\\", "(", "_", "%"]
    doc_lines = {
        i: [
            "".join(rng.choices(alphabet, k=rng.randrange(5))) + "\n" for _ in range(60)
        ]
        for i in range(6)
    }
    texts = {doc_id: "".join(lines) for doc_id, lines in doc_lines.items()}
    excerpts = [
        text[start:][:length]
        for text in texts.values()
        for start in (7, 80)
        for length in (2, 3, 6, 40)
    ]
    spanning_patterns = [
        f"{a}%{b}"
        for text in texts.values()
        for a, b in permutations([text[:6], text[-7:-4] + "_"])
    ]
    keywords = [
        re.sub("%.*%", "%", excerpt, flags=re.DOTALL)
        for excerpt in excerpts + spanning_patterns
    ]
    requests_df = make_search_requests_df(
        spark, *keywords, "%", "a%a", "🦊_.%(_\\", "ab%ba%ab"
    )

    parts = [
        {"document_id": doc_id, "part_no": part_no, "content": line}
        for doc_id, lines in doc_lines.items()
        for part_no, line in enumerate(lines)
    ]
    first_parts_df = documents(
        spark, {doc_id: lines[0] for doc_id, lines in doc_lines.items()}
    ).fillna(60, "part_count")
    warehouse.commit(
        library_docs=Replace(first_parts_df, ["document_id"]),
        document_parts=Replace(table(spark, "document_parts", parts), ["document_id"]),
    )
    expected = collect_rows(
        search_documents(requests_df, documents(spark, texts), wildcards=wildcards)
    )
    assert len(expected) > len(keywords)
    assert_same_rows(
        collect_rows(search_catalog(warehouse, requests_df, wildcards)), expected
    )
