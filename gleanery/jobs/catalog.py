"""Jobs that apply an edit log to the stored catalog and read individual documents as tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gleanery.execution import run_concurrently, create_local_dataframe, stage
from gleanery.functions.columns import ROW_ID
from gleanery.jobs.indexing import read_document_parts, build_upsert_changes
from gleanery.operators.catalog import edits as edit_operators
from gleanery.operators.catalog.categories import (
    deleted_category_ids,
    detach_documents,
    new_categories,
)
from gleanery.operators.catalog.ids import fill_ids
from gleanery.operators.profiling.documents import document_as_table
from gleanery.sources.warehouse import Overwrite, Warehouse


def last_category_id(warehouse: Warehouse) -> int:
    """Return the highest category ID across categories and documents, so new categories never reuse a dangling ID."""
    return max(
        warehouse.highest_id(table_name, "category_id")
        for table_name in ("categories", "library_docs")
    )


def _edited_documents(
    warehouse: Warehouse, edits: DataFrame, edit_kind: str
) -> DataFrame:
    return warehouse.read(
        "library_docs", holding=edits.filter(col("edit_kind") == edit_kind)
    )


def rename_documents(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Apply the latest rename edit to each document and reindex it. Return the renamed documents."""
    with warehouse.exclusive_run():
        renamed = stage(
            edit_operators.apply_rename_edits(
                _edited_documents(warehouse, edits, "rename"), edits
            )
        )
        warehouse.commit(**build_upsert_changes(warehouse, renamed))
    return renamed


def refresh_documents(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Update documents with their latest content and reindex them. Return the refreshed documents."""
    with warehouse.exclusive_run():
        refreshed = stage(
            edit_operators.apply_refresh_edits(
                _edited_documents(warehouse, edits, "refresh"), edits
            )
        )
        warehouse.commit(**build_upsert_changes(warehouse, refreshed))
    return refreshed


def merge_seed_documents(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Upsert the bundled seed CSV files, indexing only new or changed ones. Return one row per file."""
    with warehouse.exclusive_run():
        documents = warehouse.read("library_docs")
        seeded, max_id = run_concurrently(
            warehouse.spark,
            lambda: stage(edit_operators.apply_seed_edits(documents, edits)),
            lambda: warehouse.highest_id("library_docs", "document_id"),
        )
        changed = seeded.filter(col("outcome") != edit_operators.UNCHANGED)
        warehouse.commit(
            **build_upsert_changes(
                warehouse,
                stage(fill_ids(changed, "document_id", max_id, unique_by=["title"])),
            )
        )
    return seeded


def ensure_categories(
    warehouse: Warehouse, requested_categories: DataFrame
) -> DataFrame:
    """Create the requested categories that do not exist yet. Return the resulting categories."""
    with warehouse.exclusive_run():
        categories = warehouse.read("categories")
        added_categories = new_categories(
            categories, requested_categories, last_category_id(warehouse)
        )
        warehouse.commit(categories=Overwrite(categories.unionByName(added_categories)))
    return warehouse.read("categories")


def delete_categories(warehouse: Warehouse, edits: DataFrame) -> DataFrame:
    """Delete categories and detach their documents in the same commit. Return the detached documents."""
    with warehouse.exclusive_run():
        categories = warehouse.read("categories")
        deleted_ids = deleted_category_ids(categories, edits)
        detached = stage(detach_documents(warehouse.read("library_docs"), deleted_ids))
        remaining_categories = categories.join(deleted_ids, "category_id", "left_anti")
        warehouse.commit(
            categories=Overwrite(remaining_categories),
            **build_upsert_changes(warehouse, detached)
        )
    return detached


def read_document_table(
    warehouse: Warehouse, document_id: int, key: str = ROW_ID
) -> DataFrame:
    """Read a CSV document of any size as a typed DataFrame with row numbers in ``key``, scanning only its partition."""
    lookup_keys = create_local_dataframe(
        warehouse.spark, [{"document_id": document_id}], "document_id bigint"
    )
    document = warehouse.read("library_docs", holding=lookup_keys).filter(
        col("document_id") == document_id
    )
    return document_as_table(
        document, document_id, key, read_document_parts(warehouse, document)
    )
