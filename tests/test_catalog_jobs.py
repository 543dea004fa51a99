"""Edits keep the catalog and its index in sync."""

import pytest

from gleanery.jobs import catalog, indexing, questions
from gleanery.operators.catalog.categories import requested_categories
from gleanery.operators.retrieval.index import build_index
from gleanery.plans.workspace import create_warehouse
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Replace
from tests.support import assert_same_rows, collect_rows, table, collect_column


@pytest.fixture
def indexed(spark, odd_dir):
    warehouse = create_warehouse(spark, odd_dir, "library_docs", "categories")
    indexing.sync_index(warehouse)
    return warehouse


def test_edits_are_idempotent_and_index_matches_full_rebuild(spark, odd_dir, indexed):
    edits = read_table(spark, odd_dir, "catalog_edits")

    def create_categories(warehouse, edit_log):
        catalog.ensure_categories(warehouse, requested_categories(edit_log))

    def run_and_snapshot(job):
        job(indexed, edits)
        return collect_rows(indexed.read("library_docs")), collect_rows(
            indexed.read("categories")
        )

    document_jobs = (
        catalog.merge_seed_documents,
        catalog.refresh_documents,
        catalog.rename_documents,
    )
    for job in (create_categories, *document_jobs, catalog.delete_categories):
        for first_run, second_run in zip(run_and_snapshot(job), run_and_snapshot(job)):
            assert_same_rows(second_run, first_run)
    # Category ID 4 is skipped because a document still references it.
    assert dict(indexed.read("categories").drop("created_at").collect()) == {
        1: "Weather",
        3: "Unused",
        5: "Fresh",
    }
    assert_same_rows(
        collect_rows(indexed.read("chunks")),
        collect_rows(build_index(indexed.read("library_docs"))),
    )


def test_up_to_date_index_is_reused(indexed):
    indexing.sync_approximate_index(indexed)
    version = indexed.version
    indexing.sync_approximate_index(indexed)
    assert indexed.version == version


def test_answers_reflect_document_updated_after_indexing(spark, indexed):
    updated_df = table(
        spark,
        "library_docs",
        [{"document_id": 16, "title": "zebra.txt", "content": "Zebras have stripes."}],
    )
    indexed.commit(library_docs=Replace(updated_df, ["document_id"]))
    requests = table(
        spark, "user_requests", [{"request_id": 1, "request_text": "100% zebra?"}]
    )

    for _ in range(2):
        (answer,) = questions.answer_questions(indexed, requests).collect()
    assert (answer.scope, answer.hit_count) == ("title", 1)
    assert answer.prompt.index("100% zebra?") < answer.prompt.index(answer.context)
    assert collect_column(indexed.read("sources"), "excerpts", "source_no") == [
        ["...Zebras have stripes...."]
    ]


def test_sync_index_skips_content_scan_when_catalog_is_unchanged(indexed, new_events):
    new_events()
    indexing.sync_index(indexed)
    assert not any(
        "content" in event.get("physicalPlanDescription", "") for event in new_events()
    )


def test_updated_document_is_assigned_to_existing_cells(spark, indexed):
    indexing.sync_approximate_index(indexed)
    cells_version = indexed.changed_in("cells")
    updated_df = table(
        spark,
        "library_docs",
        [{"document_id": 16, "title": "zebra.txt", "content": "Stripes."}],
    )
    indexed.commit(
        library_docs=Replace(
            updated_df,
            ["document_id"],
            cleared=updated_df.selectExpr("1L AS document_id"),
        )
    )
    _, assigned_chunks = indexing.sync_approximate_index(indexed)
    assert indexed.changed_in("cells") == cells_version
    assert_same_rows(
        collect_rows(build_index(indexed.read("library_docs"))),
        collect_rows(assigned_chunks.drop("cell")),
    )
