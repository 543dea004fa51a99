"""Queries on the document catalog and its edit log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from gleanery.execution import repartition_if_small
from gleanery.jobs import catalog as jobs
from gleanery.jobs.search import search_catalog
from gleanery.operators.catalog import filtering, lineage, listing, names, search
from gleanery.operators.catalog.categories import requested_categories
from gleanery.plans.workspace import create_warehouse
from gleanery.sources.tables import read_table


def _read_documents_and_table(
    spark: SparkSession, data_dir: str, other: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "library_docs"), read_table(
        spark, data_dir, other
    )


def list_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all documents, newest first, numbered overall and within each category."""
    return listing.list_documents(
        *_read_documents_and_table(spark, data_dir, "categories")
    )


def recent_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most recent documents."""
    return listing.recent_documents(
        *_read_documents_and_table(spark, data_dir, "categories")
    )


def documents_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank categories by document count."""
    return listing.documents_per_category(
        *_read_documents_and_table(spark, data_dir, "categories")
    )


def corpus_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report catalog totals, daily growth and the distribution of document lengths."""
    return listing.corpus_dashboard(
        *_read_documents_and_table(spark, data_dir, "categories")
    )


def search_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all saved keyword searches and return the results, newest first."""
    documents, requests = _read_documents_and_table(spark, data_dir, "user_requests")
    return search.search_documents(
        requests.filter("request_kind = 'search'"), repartition_if_small(documents)
    )


def indexed_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write an n-gram inverted index of the catalog and run all saved keyword searches against it."""
    searches = read_table(spark, data_dir, "user_requests").filter(
        "request_kind = 'search'"
    )
    return search_catalog(create_warehouse(spark, data_dir, "library_docs"), searches)


def filter_document_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the document list by each saved search's category and keyword."""
    documents, requests = _read_documents_and_table(spark, data_dir, "user_requests")
    searches = requests.filter("request_kind = 'search'")
    categories = read_table(spark, data_dir, "categories")
    return filtering.filter_document_list(
        searches, repartition_if_small(documents), categories
    )


def display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a human-readable name for each document."""
    return names.display_names(read_table(spark, data_dir, "library_docs"))


def csv_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the column summary that is prepended to every chunk of a CSV document."""
    return names.csv_context(
        repartition_if_small(read_table(spark, data_dir, "library_docs"))
    )


def match_manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document to the manifest of the run that produced it."""
    return lineage.match_manifests(
        *_read_documents_and_table(spark, data_dir, "run_manifests")
    )


def resolve_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve the lineage of each document."""
    return lineage.resolve_lineage(
        *_read_documents_and_table(spark, data_dir, "run_manifests")
    )


def stored_cleaning_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cleaning report recorded for each API document at ingestion."""
    return lineage.stored_cleaning_reports(
        *_read_documents_and_table(spark, data_dir, "run_manifests")
    )


def rename_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the requested renames, and list every document's name with the edit that set it."""
    warehouse = create_warehouse(spark, data_dir, "library_docs")
    renamed = jobs.rename_documents(
        warehouse, read_table(spark, data_dir, "catalog_edits")
    )
    current_names = warehouse.read("library_docs").select("document_id", "display_name")
    return current_names.join(
        renamed.select("document_id", "edit_id"), "document_id", "left"
    )


def merge_seed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the bundled CSV files into the catalog and report the outcome for each."""
    warehouse = create_warehouse(spark, data_dir, "library_docs")
    return jobs.merge_seed_documents(
        warehouse, read_table(spark, data_dir, "catalog_edits")
    ).selectExpr(
        *(
            "title",
            "document_id AS stored_id",
            "outcome",
            "display_name",
            "content",
            "category_id",
        ),
        *("source_type", "source_url", "file_path", "processed_path"),
    )


def ensure_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create any missing categories requested by users and feeds, and list all categories."""
    warehouse = create_warehouse(spark, data_dir, "categories")
    existing = warehouse.read("categories").selectExpr(
        "category_id", "category_id AS stored_id"
    )
    requested = requested_categories(
        *(
            read_table(spark, data_dir, name)
            for name in ("catalog_edits", "api_payloads")
        )
    )
    categories = jobs.ensure_categories(warehouse, requested).join(
        existing, "category_id", "left"
    )
    return categories.selectExpr(
        "category_id", "stored_id", "category_name", "stored_id IS NULL AS is_new"
    )


def delete_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the requested categories, and list every document with its resulting category."""
    warehouse = create_warehouse(spark, data_dir, "library_docs", "categories")
    detached = jobs.delete_categories(
        warehouse, read_table(spark, data_dir, "catalog_edits")
    )
    documents = listing.with_category_name(
        warehouse.read("library_docs"), warehouse.read("categories")
    )
    return documents.join(
        detached.selectExpr("document_id", "true AS detached"), "document_id", "left"
    ).select(
        "document_id",
        "category_id",
        "category_name",
        isnotnull("detached").alias("was_detached"),
    )
