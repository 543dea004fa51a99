"""Schemas of the service's landing and warehouse tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "api_payloads": """
        payload_id bigint, fetched_at timestamp_ntz, dataset_name string, category_name string, api_url string,
        request_url string, response_format string, target_column string, required_columns array<string>,
        http_status int, body binary""",
    "dataset_archives": "archive_id bigint, fetched_at timestamp_ntz, dataset_ref string, body binary",
    "web_fetches": """
        fetch_id bigint, fetched_at timestamp_ntz, url string, category_id bigint, http_status int,
        content_type string, body binary""",
    "uploads": """
        upload_id bigint, submitted_at timestamp_ntz, category_id bigint, title string, display_name string,
        typed_text string, file_name string, body binary, page_texts array<string>""",
    "categories": "category_id bigint, category_name string, created_at timestamp_ntz",
    "library_docs": """
        document_id bigint, title string, display_name string, content string, category_id bigint,
        source_type string, source_url string, file_path string, processed_path string, metadata_path string,
        storage_uri string, created_at timestamp_ntz, part_count int""",
    "document_parts": "document_id bigint, part_no int, content string",
    "document_sources": """
        source_type string, source_url string, title string, document_id bigint, fetched_at timestamp_ntz,
        delivery_id bigint""",
    "run_manifests": "metadata_path string, manifest_json string",
    "catalog_edits": """
        edit_id bigint, edited_at timestamp_ntz, edit_kind string, document_id bigint, category_id bigint,
        new_name string, title string, legacy_title string, file_path string, content string""",
    "user_requests": """
        request_id bigint, requested_at timestamp_ntz, request_kind string, request_text string,
        category_id bigint, search_scope string""",
    "station_readings": """
        row_id bigint, observed_at timestamp_ntz, report_no string, station_code string, region_name string,
        day_of_week int, temperature double, humidity int, wind_speed double, precipitation double,
        pressure double, snow_depth double, visibility string, cloud_cover string, ground_temp string,
        inspected_on string, unit_system string, remark string, sky string, dust_value double""",
    "subscribers": """
        row_id bigint, age int, gender int, calls int, internet_usage double, monthly_charge double,
        customer_support_calls int, contract_length int, data_usage double, sms_usage int,
        payment_method_credit_card int, payment_method_paypal int, region_north int, region_south int,
        region_west int, churn int""",
    "heart_exams": """
        row_id bigint, age int, sex string, chestpaintype string, restingbp int, cholesterol int, fastingbs int,
        restingecg string, maxhr int, exerciseangina string, oldpeak double, st_slope string, heartdisease int""",
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "chunks": """
        chunk_id string, document_id bigint, chunk_index int, title string, original_title string,
        category_id bigint, text string, fingerprint bigint, embedding array<double>""",
    "stored_names": "stored_name string",
    "search_grams": "gram bigint, documents bigint, document_ids array<bigint>",
    "search_fingerprints": "document_id bigint, fingerprint bigint",
    "files": """
        slot string, fetched_at timestamp_ntz, delivery_id bigint, stored_in int, path string, part_no int,
        content binary""",
    "ingest_log": """
        source_type string, delivery_id bigint, fetched_at timestamp_ntz, status string, source_url string,
        title string, file_path string, document_id bigint""",
    "collection_log": """
        source_type string, delivery_id bigint, fetched_at timestamp_ntz, status string, source_url string,
        title string, rows_after bigint, outcome string""",
}

# Expressions the warehouse hashes to assign rows to partitions. New rows have similar ids and timestamps, so these keys
# cluster them into few partitions. A slot that later runs overwrite must not be partitioned by fetch time.
_NEIGHBOURING_IDS = "document_id DIV 64"
_SAME_HOUR = "left(string(fetched_at), 13)"
_SLOT = f"if(slot RLIKE '^(public_data|data_files)/', {_SAME_HOUR}, slot)"
PARTITION_KEYS = {
    **dict.fromkeys(
        ("library_docs", "chunks", "cell_chunks", "search_fingerprints"),
        _NEIGHBOURING_IDS,
    ),
    **dict.fromkeys(("ingest_log", "collection_log"), _SAME_HOUR),
    "document_parts": "document_id",
    "document_sources": "struct(source_url, if(source_type = 'public_data', title, ''))",
    "files": _SLOT,
    "run_manifests": f"coalesce({_SLOT}, metadata_path)",
    "search_grams": "gram",
    "stored_names": "regexp_replace(stored_name, '[_0-9]+', '')",
    "station_trend": "day",
}


def conform_to_schema(df: DataFrame, table_name: str) -> DataFrame:
    """Conform a DataFrame to the named table's schema, filling missing columns with null."""
    return df.to(StructType.fromDDL(SCHEMAS[table_name]))


def read_parquet(spark: SparkSession, table_name: str, *paths: str) -> DataFrame:
    """Read Parquet files with the named table's schema, or infer the schema if none is declared.

    A declared schema avoids a pass over the footers and supports schema evolution: a column added later is null for
    rows from older files.
    """
    reader = (
        spark.read.schema(SCHEMAS[table_name]) if table_name in SCHEMAS else spark.read
    )
    return reader.parquet(*paths)


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of the named table under ``data_dir``."""
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read the named table from ``data_dir``."""
    return read_parquet(spark, table_name, table_path(data_dir, table_name))
