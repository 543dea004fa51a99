"""Search the stored catalog using ``search_grams``, an inverted index partitioned by n-gram.

Postings are append-only. Stale postings from a document's previous text remain as candidates that the exact match
rejects, so an update never has to rewrite the table. ``search_fingerprints`` tracks which texts have been indexed.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import isnotnull, struct, to_json, when, xxhash64

from gleanery.execution import (
    join_large,
    repartition_if_small,
    stage,
    null_safe_anti_join,
)
from gleanery.jobs.indexing import DOCUMENT_KEY, read_document_parts
from gleanery.operators.catalog import search
from gleanery.operators.catalog.filtering import filter_document_list
from gleanery.operators.catalog.postings import candidate_keywords, keyword_grams
from gleanery.sources.warehouse import Append, Overwrite, Replace, Warehouse

_POSTINGS_SYNC_MARKER = "search_grams as of"


def sync_postings(warehouse: Warehouse, rebuild: bool = False) -> None:
    """Append postings for new and changed documents. With ``rebuild``, rewrite all postings and drop stale ones."""
    warehouse.refresh()
    if not rebuild and warehouse.notes.get(
        _POSTINGS_SYNC_MARKER, -1
    ) >= warehouse.changed_in("library_docs"):
        return
    with warehouse.exclusive_run():
        (documents,) = warehouse.read_changed(
            0 if rebuild else warehouse.notes.get(_POSTINGS_SYNC_MARKER, 0),
            "library_docs",
        )
        # Later parts can change without the catalog row changing, so any parts update invalidates multipart documents.
        parts_version = when(
            isnotnull("part_count"), warehouse.changed_in("document_parts")
        )
        fingerprint = xxhash64(
            to_json(struct(*search.SEARCHED_FIELDS)), parts_version
        ).alias("fingerprint")
        pending = stage(documents.select("document_id", fingerprint))
        if not rebuild and warehouse.has("search_fingerprints"):
            pending = stage(
                null_safe_anti_join(
                    pending, warehouse.read("search_fingerprints", holding=pending)
                )
            )
            documents = join_large(
                documents, pending.select(DOCUMENT_KEY), DOCUMENT_KEY, "left_semi"
            )
        postings = search.document_postings(
            repartition_if_small(documents), read_document_parts(warehouse, documents)
        )
        warehouse.commit(
            {_POSTINGS_SYNC_MARKER: warehouse.version + 1},
            search_grams=Overwrite(postings) if rebuild else Append(postings),
            search_fingerprints=(
                Overwrite(pending) if rebuild else Replace(pending, DOCUMENT_KEY)
            ),
        )


def search_catalog(
    warehouse: Warehouse, searches: DataFrame, wildcards: bool = False
) -> DataFrame:
    """Sync the postings, then search the catalog. The result is the same as that of ``search_documents``.

    Postings are read only from the keyword n-grams' partitions, and content only from the candidates' partitions.
    """
    sync_postings(warehouse)
    requests = search.with_keywords(searches)
    grams = keyword_grams(requests, wildcards)
    candidates = candidate_keywords(
        grams, warehouse.read("search_grams", holding=grams)
    )
    documents = warehouse.read("library_docs", holding=candidates)
    hits = search.keyword_hits(
        candidates, documents, read_document_parts(warehouse, documents), wildcards
    )
    return search.ranked_hits(requests, hits, warehouse.read("library_docs"))


def filter_catalog(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Apply ``filter_document_list`` to the full stored content, without using the stored postings."""
    documents = warehouse.read("library_docs")
    parts = read_document_parts(warehouse, documents)
    return filter_document_list(
        requests, repartition_if_small(documents), warehouse.read("categories"), parts
    )
