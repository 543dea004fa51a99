"""Keep the stored chunk index in sync with the catalog."""

from pyspark.sql import DataFrame

from gleanery.execution import join_large, materialize, repartition_if_small
from gleanery.operators.retrieval.approximate import assign_cells, train_cells
from gleanery.operators.retrieval.index import build_index, index_status
from gleanery.sources.tables import conform_to_schema
from gleanery.sources.warehouse import Append, Change, Overwrite, Replace, Warehouse

DOCUMENT_KEY = ["document_id"]
# Retrain once the chunk count grows by this factor, at which point the index needs twice as many cells.
RETRAINING_GROWTH = 4

_INDEX_TABLES = ("library_docs", "chunks")
_INDEXED = "chunks as of"
_CELLS_FILLED = "cell_chunks as of"
_CELLS_TRAINED_FOR = "chunks behind the cells"


def read_document_parts(warehouse: Warehouse, documents: DataFrame) -> DataFrame | None:
    """Read the ``document_parts`` rows for the given documents, or return None if the table does not exist."""
    if not warehouse.has("document_parts"):
        return None
    multipart_docs = documents.dropna(subset="part_count")
    return _filter_by_documents(
        warehouse.read("document_parts", holding=multipart_docs), multipart_docs
    )


def build_parts_changes(
    warehouse: Warehouse, updated_docs: DataFrame, parts: DataFrame | None = None
) -> dict[str, Change]:
    """Build the change, if any, that replaces the updated documents' parts, or deletes them if ``parts`` is None."""
    if parts is None and not warehouse.has("document_parts"):
        return {}
    stale_parts = _filter_by_documents(
        warehouse.read("document_parts", holding=updated_docs), updated_docs
    )
    return {
        "document_parts": Replace(
            stale_parts.limit(0) if parts is None else parts,
            DOCUMENT_KEY,
            cleared=stale_parts,
        )
    }


def build_upsert_changes(
    warehouse: Warehouse, documents: DataFrame
) -> dict[str, Change]:
    """Build the changes that upsert documents and replace all their chunks. Only these documents are embedded."""
    chunks = build_index(documents, parts=read_document_parts(warehouse, documents))
    return {
        "library_docs": Replace(
            conform_to_schema(documents, "library_docs"), DOCUMENT_KEY
        ),
        "chunks": Replace(chunks, DOCUMENT_KEY, within=documents),
        **build_parts_changes(warehouse, documents.filter("part_count IS NULL")),
    }


def build_append_changes(documents: DataFrame) -> dict[str, Change]:
    """Like :func:`build_upsert_changes`, but for new documents only, so no partition is rewritten."""
    return {
        "library_docs": Append(conform_to_schema(documents, "library_docs")),
        "chunks": Append(build_index(documents)),
    }


def sync_index(warehouse: Warehouse) -> DataFrame:
    """Build the index if it is missing, otherwise reindex only documents with stale chunks. Return the index.

    Only partitions written since the last call are checked, so nothing is scanned if none have changed.
    """
    warehouse.refresh()
    if warehouse.notes.get(_INDEXED, -1) < max(
        map(warehouse.changed_in, _INDEX_TABLES)
    ):
        with warehouse.exclusive_run():
            warehouse.commit(
                {_INDEXED: warehouse.version + 1}, **_build_index_repairs(warehouse)
            )
    return warehouse.read("chunks")


def _filter_by_documents(df: DataFrame, documents: DataFrame) -> DataFrame:
    return join_large(df, documents.select(DOCUMENT_KEY), DOCUMENT_KEY, "left_semi")


def _build_index_repairs(warehouse: Warehouse) -> dict[str, Change]:
    def build_chunks(documents: DataFrame) -> DataFrame:
        return build_index(
            repartition_if_small(documents),
            parts=read_document_parts(warehouse, documents),
        )

    if not warehouse.has("chunks"):
        return {"chunks": Overwrite(build_chunks(warehouse.read("library_docs")))}
    documents, chunks = warehouse.read_changed(
        warehouse.notes.get(_INDEXED, 0), *_INDEX_TABLES
    )
    stale_docs = materialize(
        index_status(documents, chunks).filter("state != 'current'")
    )
    if stale_docs.isEmpty():
        return {}
    return {
        "chunks": Replace(
            build_chunks(_filter_by_documents(documents, stale_docs)),
            DOCUMENT_KEY,
            within=stale_docs,
        )
    }


def sync_approximate_index(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Update and return the stored ``cells`` and ``cell_chunks`` tables.

    New chunks are assigned to existing cells. Cells are retrained only when growth exceeds ``RETRAINING_GROWTH``.
    """
    sync_index(warehouse)
    if warehouse.notes.get(_CELLS_FILLED, -1) < warehouse.changed_in("chunks"):
        with warehouse.exclusive_run():
            index = warehouse.read("chunks")
            notes = {_CELLS_FILLED: warehouse.version + 1}
            if (chunk_count := index.count()) > RETRAINING_GROWTH * warehouse.notes.get(
                _CELLS_TRAINED_FOR, -1
            ):
                cells = train_cells(index)
                assignments = assign_cells(index, cells)
                changes = {
                    "cells": Overwrite(cells.hint("rebalance")),
                    "cell_chunks": Overwrite(assignments),
                }
                warehouse.commit(notes | {_CELLS_TRAINED_FOR: chunk_count}, **changes)
            else:
                changed, stale = warehouse.read_changed(
                    warehouse.notes[_CELLS_FILLED], "chunks", "cell_chunks"
                )
                assignments = assign_cells(changed, warehouse.read("cells"))
                affected_ids = changed.select(DOCUMENT_KEY).union(
                    stale.select(DOCUMENT_KEY)
                )
                warehouse.commit(
                    notes,
                    cell_chunks=Replace(assignments, DOCUMENT_KEY, within=affected_ids),
                )
    return warehouse.read("cells"), warehouse.read("cell_chunks")
