"""Queries on landed API responses, dataset archives, web pages and uploads."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.jobs import collection, ingestion
from gleanery.operators.catalog.listing import with_category_name
from gleanery.operators.catalog.merging import INSERTED, UPDATED, run_summary
from gleanery.operators.common.groups import deduplicate_by_id
from gleanery.operators.ingestion import archives, file_names, pages, payloads, runs
from gleanery.plans.workspace import create_warehouse
from gleanery.sources.tables import read_table
from gleanery.sources.warehouse import Warehouse


def _read_payloads(
    spark: SparkSession, data_dir: str, condition: str = "true"
) -> DataFrame:
    return deduplicate_by_id(
        read_table(spark, data_dir, "api_payloads").filter(condition), "payload_id"
    )


def _read_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_id(
        read_table(spark, data_dir, "dataset_archives"), "archive_id"
    )


def _read_fetches(spark: SparkSession, data_dir: str) -> DataFrame:
    return deduplicate_by_id(read_table(spark, data_dir, "web_fetches"), "fetch_id")


def json_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the record fields from each JSON response."""
    return payloads.record_cells(
        _read_payloads(spark, data_dir, "response_format = 'json'")
    )


def xml_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the record fields from each XML response."""
    return payloads.record_cells(
        _read_payloads(spark, data_dir, "response_format != 'json'")
    )


def clean_api_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cells of each valid API response after applying its missing-value strategy."""
    return payloads.cleaned_cells(_read_payloads(spark, data_dir))


def ingest_api_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate, clean and store API responses, and return the status of each."""
    return ingestion.ingest_api_payloads(
        create_warehouse(spark, data_dir), read_table(spark, data_dir, "api_payloads")
    )


def api_summary_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate and index a short summary of each feed's latest table."""
    feeds = collection.summarize_feeds(
        create_warehouse(spark, data_dir), read_table(spark, data_dir, "api_payloads")
    )
    return feeds.selectExpr(
        *("api_url", "title", "payload_id"),
        *(
            "dropped_list AS dropped_columns",
            "kept_list AS kept_columns",
            "size(actions) AS action_count",
            "summary",
        ),
    )


def archive_first_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first CSV file in each downloaded archive."""
    return archives.first_csv_members(_read_archives(spark, data_dir))


def preprocess_archive_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the preprocessed table cells of each valid archive."""
    return archives.preprocessed_cells(_read_archives(spark, data_dir))


def ingest_dataset_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preprocess all archives, store the latest per dataset, and return the status of each archive."""
    raw_archives = read_table(spark, data_dir, "dataset_archives")
    return ingestion.ingest_dataset_archives(
        create_warehouse(spark, data_dir), raw_archives
    )


def normalize_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalized URL, host and folder name for each fetch."""
    return pages.normalize_urls(
        read_table(spark, data_dir, "web_fetches").select("fetch_id", "url").distinct()
    )


def decode_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the decoded text and detected charset of each fetched page."""
    return pages.decode_pages(_read_fetches(spark, data_dir))


def page_blocks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the headings, paragraphs and list items from each page."""
    return pages.page_blocks(_read_fetches(spark, data_dir))


def page_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the cells of all tables on each page."""
    return pages.page_tables(_read_fetches(spark, data_dir))


def page_table_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert each page's first data table to CSV text."""
    return pages.page_table_csv(_read_fetches(spark, data_dir))


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the readable text from each page."""
    return pages.page_text(_read_fetches(spark, data_dir))


def ingest_web_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid fetches as indexed documents, and return the status of each fetch."""
    return ingestion.ingest_web_pages(
        create_warehouse(spark, data_dir), read_table(spark, data_dir, "web_fetches")
    )


def unique_file_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign a unique storage name to each uploaded file."""
    return file_names.unique_file_names(read_table(spark, data_dir, "uploads"))


def ingest_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest valid notes and files as indexed documents, and return the status of each upload."""
    return ingestion.ingest_uploads(
        create_warehouse(spark, data_dir), read_table(spark, data_dir, "uploads")
    )


def _ingest_all_sources(
    spark: SparkSession, data_dir: str
) -> tuple[Warehouse, DataFrame]:
    warehouse = create_warehouse(spark, data_dir, "library_docs", "categories")
    raw_tables = (
        read_table(spark, data_dir, name)
        for name in ("dataset_archives", "api_payloads")
    )
    return warehouse, collection.collect(warehouse, *raw_tables)


def daily_collection_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scheduled collection for all days, and count each day's successes and failures."""
    warehouse, _ = _ingest_all_sources(spark, data_dir)
    return run_summary(warehouse.read("collection_log"))


def upsert_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert all deliveries into the catalog, and return the merge outcome for each resulting document."""
    warehouse, merged = _ingest_all_sources(spark, data_dir)
    merge_outcomes = merged.selectExpr(
        "document_id",
        "delivery_id",
        f"if(stored IS NULL, '{INSERTED}', '{UPDATED}') AS outcome",
        f"if(source_type = '{runs.API}', category_name, null) AS requested_category",
    )
    catalog = with_category_name(
        warehouse.read("library_docs"), warehouse.read("categories")
    )
    return catalog.join(merge_outcomes, "document_id", "left").selectExpr(
        f"if(outcome = '{INSERTED}', null, document_id) AS stored_id",
        "coalesce(outcome, 'kept') AS outcome",
        *("source_type", "source_url", "title"),
        "coalesce(requested_category, category_name) AS category_name",
        "delivery_id",
    )
