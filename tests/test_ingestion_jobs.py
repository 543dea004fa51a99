"""Test the stored output of ingestion and collection jobs, including reruns. The API key is a dummy value."""

import json
import random

import pytest
from gleanery.jobs.collection import CollectionSettings, collect, summarize_feeds
from gleanery.operators.catalog.lineage import stored_cleaning_reports
from gleanery.operators.common.groups import deduplicate_by_id
from gleanery.sources.warehouse import Overwrite
from tests.odd_tables import API_KEY, HUB_URL, payload
from tests.support import make_timestamp, collect_rows, table, collect_column, make_zip


def files(warehouse):
    rows = collect_rows(warehouse.read("files"))
    assert len({row["path"] for row in rows}) == len(rows)
    return {row["path"]: row["content"].decode() for row in rows}


def read_log_values(warehouse, log_table, field):
    return [
        (row["delivery_id"], row[field])
        for row in collect_rows(warehouse.read(log_table).orderBy("delivery_id"))
    ]


def make_archive_row(archive_id, day, dataset_ref, csv_text):
    return {
        "archive_id": archive_id,
        "fetched_at": make_timestamp(day),
        "dataset_ref": dataset_ref,
        "body": make_zip({f"{day}.csv": csv_text}),
    }


def test_raw_and_url_encoded_api_keys_are_never_stored(spark, warehouse):
    def make_echo_payload(payload_id, sent_key, echoed_key, url_column="request_url"):
        records = [
            {"day": 1, echoed_key: "a", "note": f"key {echoed_key}"},
            {"day": 2, echoed_key: "b", "note": None},
        ]
        url_fields = {url_column: f"https://a.example/?token={sent_key}"}
        return payload(
            records, payload_id=payload_id, dataset_name=str(payload_id), **url_fields
        )

    rows = [
        make_echo_payload(1, "abcd%2Befgh%3D%3D", "abcd+efgh=="),
        make_echo_payload(2, "qz7", "qz7"),
    ]
    rows.append(make_echo_payload(3, "in-feed", "in-feed", "api_url"))
    settings = CollectionSettings(index_summaries=True, key_parameter="token")
    assert (
        collect(
            warehouse, payloads=table(spark, "api_payloads", rows), settings=settings
        ).count()
        == 3
    )
    for table_name in (
        "files",
        "run_manifests",
        "collection_log",
        "library_docs",
        "chunks",
    ):
        stored_text = str(collect_rows(warehouse.read(table_name)))
        assert not any(
            key in stored_text for key in ("efgh", "qz7", "in-feed")
        ), table_name


def test_deduplication_shuffles_only_rows_with_duplicate_ids(
    spark, monkeypatch, shuffled_bytes
):
    monkeypatch.setattr("gleanery.execution.CHEAP_SHUFFLE_BYTES", 0)
    monkeypatch.setattr("gleanery.execution.FULL_SPLIT_BYTES", 0)
    rows = [
        {"fetch_id": i, "body": random.Random(i).randbytes(10_000)}
        for i in [*range(200), 0, 1, 2]
    ]
    raw_df = table(spark, "web_fetches", rows)
    assert len(collect_rows(deduplicate_by_id(raw_df, "fetch_id"))) == 200
    assert 30_000 < shuffled_bytes() < 100_000


def test_collect_handles_out_of_order_days_and_is_idempotent(spark, warehouse):
    existing_doc = {
        "document_id": 5,
        "title": "old",
        "content": "x",
        "category_id": 9,
        "created_at": make_timestamp(1),
    }
    existing_doc |= {"source_type": "kaggle", "source_url": f"{HUB_URL}o/a"}
    warehouse.commit(
        library_docs=Overwrite(table(spark, "library_docs", [existing_doc]))
    )
    archives = table(
        spark,
        "dataset_archives",
        [
            make_archive_row(1, 2, "o/a", "x\n" + "1\n2\n" * 9),
            make_archive_row(2, 3, "o/a", "x\n3"),
        ],
    )
    responses = [
        payload([{"v": day}], payload_id=10 + day, fetched_at=make_timestamp(day, 23))
        for day in (2, 3)
    ]
    payloads = table(spark, "api_payloads", [*responses, payload("{", payload_id=20)])

    collect(warehouse, archives, payloads, days=[make_timestamp(3).date()])
    assert read_log_values(warehouse, "collection_log", "outcome") == [
        (2, "updated"),
        (13, "inserted"),
    ]
    for _ in range(2):
        collect(warehouse, archives, payloads)
        documents = warehouse.read("library_docs").select(
            "document_id", "content", "category_id", "created_at"
        )
        assert sorted(map(tuple, documents.collect())) == [
            (5, "x\n3\n", 9, make_timestamp(1)),
            (6, "v\n3\n", 10, make_timestamp(3, 23)),
        ]
    expected_statuses = dict.fromkeys([1, 2, 12, 13], "saved") | {20: "no_records"}
    assert (
        dict(read_log_values(warehouse, "collection_log", "status"))
        == expected_statuses
    )
    assert warehouse.read("collection_log").count() == 5
    assert collect_column(warehouse.read("chunks"), "chunk_id", "chunk_id") == [
        "5-0",
        "5-1",
    ]
    assert set(
        collect_column(warehouse.read("library_docs"), "processed_path", "document_id")
    ) <= set(files(warehouse))
    reports = stored_cleaning_reports(
        warehouse.read("library_docs"), warehouse.read("run_manifests")
    )
    assert [(row.document_id, row.rows_after) for row in reports.collect()] == [(6, 1)]


def test_indexes_feed_summary_instead_of_rows(spark, warehouse):
    records = [
        {"day": "2024-05-01", "level": 10, "rare": 1},
        {"level": 30},
        {"day": "2024-05-03"},
        {"level": 20},
    ]
    raw_df = table(spark, "api_payloads", [payload(records, payload_id=1)])
    collect(
        warehouse, payloads=raw_df, settings=CollectionSettings(index_summaries=False)
    )
    assert warehouse.read("chunks").count() == 0

    summary = summarize_feeds(warehouse, raw_df).first().summary
    for substring in (
        "air quality",
        "https://api.example/air",
        "2025-01-02",
        "rare",
        "day, level",
        "fill_numeric_median",
    ):
        assert substring in summary
    assert (
        '"mean":20.0' in summary
        and '"latest":"2024-05-03 00:00:00"' in summary
        and API_KEY not in summary
    )
    assert (
        summary[:100]
        in collect_column(warehouse.read("chunks"), "text", "chunk_index")[0]
    )
    assert (
        warehouse.read("library_docs").count()
        == warehouse.read("collection_log").count()
        == 1
    )
