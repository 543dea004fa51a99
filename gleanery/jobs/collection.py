"""Scheduled collection job: ingest archives and API responses, merge them into the catalog and index them.

Multiple days are processed in one pass, with the same result as running them sequentially. ``collection_log`` records
every delivery and its outcome, so a rerun or restart skips deliveries that were already processed.

``document_sources`` maps each source to its documents and records which delivery each document contains. This lets a
run read only the partitions for its own sources, documents and hours, regardless of catalog and log size.
"""

import datetime
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from gleanery.errors import GleaneryError
from gleanery.execution import (
    limit_arrow_batch_size,
    run_concurrently,
    coalesce_if_tiny,
    is_costly_to_shuffle,
    join_large,
    materialize_statistics,
    repartition_if_small,
    stage,
    null_safe_anti_join,
)
from gleanery.functions.inline_tables import filter_without_pushdown
from gleanery.functions.urls import API_KEY_PARAMETER, DATASET_HUB
from gleanery.jobs.catalog import last_category_id
from gleanery.jobs.indexing import DOCUMENT_KEY, build_parts_changes
from gleanery.jobs.ingestion import not_yet_logged
from gleanery.jobs.zones import filing, with_storage_uri
from gleanery.operators.catalog import merging
from gleanery.operators.catalog.categories import new_categories, with_category_id
from gleanery.operators.catalog.ids import fill_ids
from gleanery.operators.cleaning.missing_rules import DEFAULT_RULES, MissingValueRules
from gleanery.operators.common.groups import deduplicate_by_id, last_per_key
from gleanery.operators.ingestion import runs
from gleanery.operators.ingestion.archives import archive_runs
from gleanery.operators.ingestion.payloads import (
    payload_runs,
    validate_payloads,
    extract_api_keys,
)
from gleanery.operators.retrieval.index import build_index
from gleanery.sources.tables import conform_to_schema
from gleanery.sources.warehouse import Append, Change, Replace, Warehouse

_SOURCES_SYNC_MARKER = "document_sources as of"
_SOURCE_KEY = ["source_type", "source_url", "title", "document_id"]


@dataclass(frozen=True)
class CollectionSettings:
    """Configuration for the collection job.

    ``category`` is assigned to newly collected datasets. For API tables, only summaries are indexed, never rows.
    ``key_parameter`` is the URL parameter holding the API key, whose value must not be stored.
    """

    category: str = "배치 수집 데이터"
    index_summaries: bool = False
    rules: MissingValueRules = DEFAULT_RULES
    hub: str = DATASET_HUB
    key_parameter: str = API_KEY_PARAMETER


DEFAULT_SETTINGS = CollectionSettings()


def collect(
    warehouse: Warehouse,
    archives: DataFrame | None = None,
    payloads: DataFrame | None = None,
    days: Sequence[datetime.date] | None = None,
    settings: CollectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Process new deliveries for the given days (all days by default). Return the inserted and updated documents."""
    if archives is None and payloads is None:
        raise GleaneryError("There is nothing to collect without archives or payloads.")

    def get_pending(
        deliveries: DataFrame, id_column: str, source_type: str
    ) -> DataFrame:
        batch = deliveries if days is None else _filter_by_days(deliveries, days)
        return deduplicate_by_id(
            not_yet_logged(warehouse, "collection_log", batch, id_column, source_type),
            id_column,
        )

    def process_archives() -> runs.Runs:
        pending = get_pending(archives, "archive_id", runs.DATASET).withColumn(
            "category_name", lit(settings.category)
        )
        return archive_runs(pending, settings.hub)

    def process_payloads() -> runs.Runs:
        sanitized = extract_api_keys(
            get_pending(payloads, "payload_id", runs.API), settings.key_parameter
        )
        return payload_runs(
            sanitized, settings.rules, summarize=settings.index_summaries
        )

    with warehouse.exclusive_run():
        sources = {process_archives: archives, process_payloads: payloads}
        results = run_concurrently(
            warehouse.spark,
            *(handler for handler, df in sources.items() if df is not None),
        )
        return _merge(warehouse, reduce(runs.Runs.union, results), are_unlogged=True)


def summarize_feeds(
    warehouse: Warehouse,
    payloads: DataFrame,
    settings: CollectionSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Ingest only the latest valid payload of each feed and index its ``summary``. Return the feeds' documents."""
    limit_arrow_batch_size(payloads.sparkSession)
    with warehouse.exclusive_run():
        validated = validate_payloads(
            extract_api_keys(repartition_if_small(payloads), settings.key_parameter),
            settings.rules,
        )
        feed_key = ["api_url", "title"]
        order_by = ["fetched_at", "payload_id"]
        saved = filter_without_pushdown(validated, col("status") == runs.SAVED).select(
            *feed_key, *order_by
        )
        latest = join_large(
            payloads,
            stage(last_per_key(saved, feed_key, order_by).select("payload_id")),
            "payload_id",
        )
        sanitized = extract_api_keys(
            deduplicate_by_id(latest, "payload_id"), settings.key_parameter
        )
        return _merge(
            warehouse,
            payload_runs(sanitized, settings.rules, summarize=True),
            are_unlogged=False,
        )


def _filter_by_days(deliveries: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """Filter to the given days using range predicates on ``fetched_at``, which are pushed down to the Parquet scan."""
    predicates = (
        f"fetched_at >= timestamp_ntz'{day:%Y-%m-%d}' AND fetched_at < timestamp_ntz'{day:%Y-%m-%d}' + INTERVAL 1 DAY"
        for day in days
    )
    return deliveries.filter(" OR ".join(predicates) or "false")


def _prefilter_by_keys(
    stored_df: DataFrame, batch_df: DataFrame, key: str
) -> DataFrame:
    """Semi-join a large stored table against the batch's keys to reduce it before any shuffle."""
    if not is_costly_to_shuffle(stored_df):
        return stored_df
    return join_large(stored_df, batch_df.select(key).distinct(), key, "left_semi")


def _find_missing_sources(warehouse: Warehouse) -> DataFrame:
    """Return the rows missing from ``document_sources`` because other jobs wrote to the catalog since the last run."""
    (changed_docs,) = warehouse.read_changed(
        warehouse.notes.get(_SOURCES_SYNC_MARKER, 0), "library_docs"
    )
    sources = conform_to_schema(
        merging.collected_documents(changed_docs), "document_sources"
    )
    if not warehouse.has("document_sources") or changed_docs.isLocal():
        return sources
    return stage(
        null_safe_anti_join(
            sources,
            warehouse.read("document_sources", holding=sources).select(_SOURCE_KEY),
        )
    )


def _plan_upserts(
    warehouse: Warehouse, saved: DataFrame, missing_sources: DataFrame
) -> DataFrame:
    """Plan upserts with the catalog as the source of truth, since documents may have been changed or deleted since
    they were recorded in ``document_sources``.
    """
    sources = _prefilter_by_keys(
        warehouse.read("document_sources", holding=saved).union(missing_sources),
        saved,
        "source_url",
    )
    merge_keys = merging.with_merge_key(saved).select("merge_key").distinct()
    matched = merging.with_merge_key(sources).join(merge_keys, "merge_key", "left_semi")
    documents = _prefilter_by_keys(
        warehouse.read("library_docs", holding=matched), matched, "document_id"
    )
    return materialize_statistics(merging.plan_merge(documents, saved, sources))


def _build_merge_changes(
    warehouse: Warehouse, merged_runs: runs.Runs
) -> dict[str, Change]:
    """Build the catalog and index changes. For API feeds, only the summary is indexed, never the rows."""
    documents, parts = merged_runs
    if parts is not None:
        doc_keys = documents.dropna(subset="part_count").selectExpr(
            *runs.RUN, "processed_path AS path", "document_id"
        )
        parts = join_large(parts, doc_keys, [*runs.RUN, "path"])
        parts = parts.selectExpr("document_id", "part_no", "string(content) AS content")
    summary = (
        col("summary") if "summary" in documents.columns else lit(None).cast("string")
    )
    indexable = documents.filter((col("source_type") != runs.API) | summary.isNotNull())
    return {
        "library_docs": Replace(
            conform_to_schema(documents, "library_docs"), DOCUMENT_KEY
        ),
        "chunks": Replace(
            build_index(indexable, indexed_text=summary, parts=parts),
            DOCUMENT_KEY,
            within=documents,
        ),
        **build_parts_changes(warehouse, documents, parts),
    }


def _merge(warehouse: Warehouse, batch: runs.Runs, are_unlogged: bool) -> DataFrame:
    """Write the files, documents, categories, chunks and log entries for a batch of runs in a single commit."""
    deliveries = batch.rows
    categories = warehouse.read("categories")
    missing_sources = _find_missing_sources(warehouse)
    saved = deliveries.filter(col("status") == runs.SAVED)
    requested_categories = saved.selectExpr("category_name", "fetched_at AS created_at")
    plan, max_id, added_categories = run_concurrently(
        warehouse.spark,
        lambda: _plan_upserts(warehouse, saved, missing_sources),
        lambda: warehouse.highest_id("library_docs", "document_id"),
        lambda: new_categories(
            categories, requested_categories, last_category_id(warehouse)
        ),
    )
    plan_with_ids = fill_ids(plan, "document_id", max_id, unique_by=["merge_key"])
    merged = merging.upsert_documents(
        with_category_id(saved, categories.unionByName(added_categories)), plan_with_ids
    )
    merged = stage(with_storage_uri(merged, warehouse))

    # Retain files for every version of a feed, but only for the latest download of a dataset.
    is_feed = col("source_type") == runs.API
    has_datasets = "archive_id" in deliveries.columns
    retained_runs = saved.filter(is_feed).unionByName(
        merged.filter(~is_feed).select(saved.columns)
    )
    outcomes = merging.delivery_outcomes(deliveries, plan)
    if not are_unlogged:
        outcomes = not_yet_logged(
            warehouse, "collection_log", outcomes, "delivery_id", runs.API
        )
    changes = {
        **filing(
            warehouse,
            batch.only(retained_runs),
            in_new_slots=are_unlogged and not has_datasets,
        ),
        **_build_merge_changes(warehouse, batch.only(merged)),
        "document_sources": Replace(
            conform_to_schema(merged, "document_sources").union(missing_sources),
            _SOURCE_KEY,
        ),
        "collection_log": Append(conform_to_schema(outcomes, "collection_log")),
    }
    if not added_categories.isEmpty():
        changes["categories"] = Append(coalesce_if_tiny(added_categories))
    warehouse.commit({_SOURCES_SYNC_MARKER: warehouse.version + 1}, **changes)
    return merged
