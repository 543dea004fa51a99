"""Trace documents back to the ingestion runs that produced them."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    explode,
    flatten,
    from_json,
    inline,
    isnotnull,
    left,
    length,
    lit,
    min_by,
    regexp_replace,
    replace,
    struct,
    when,
)

from gleanery.execution import join_large
from gleanery.functions.columns import union_all
from gleanery.functions.names import last_segment
from gleanery.functions.text import concat_text, empty_to_null, null_to_empty
from gleanery.functions.urls import DATASET_HUB
from gleanery.operators.catalog.listing import NOT_KNOWN
from gleanery.operators.ingestion import runs

BUNDLED_TITLE = "customer_churn.csv"
BUNDLED_PATH = f"data/{BUNDLED_TITLE}"
SUMMARIZED_ACTIONS = 8
REPORT_COUNTS = (
    "rows_before",
    "rows_after",
    "missing_total_before",
    "missing_total_after",
    "dropped_rows",
)

# Read all fields as strings so that an unexpected type cannot make a manifest fail to parse.
_MANIFEST_FIELDS = (
    "source",
    "title",
    "url",
    "dataset_id",
    "processed_file",
    "collected_at",
)
_REPORT_TYPE = f"""missing_report struct<
    {", ".join(f"{name}: bigint" for name in REPORT_COUNTS)},
    dropped_columns: array<string>, actions: array<struct<column: string, action: string, value: string>>>"""


def parse_manifests(manifests: DataFrame) -> DataFrame:
    """Return the path, raw JSON and main fields of each manifest that is a valid JSON object."""
    # ``from_json`` stops after the first value. Wrapping the object in an array makes trailing content a parse error.
    parsed_array = from_json(
        concat_text("[", col("manifest_json"), "]"),
        f"array<struct<{', '.join(f'{name}: string' for name in _MANIFEST_FIELDS)}>>",
        {"allowSingleQuotes": "false"},
    )
    json_objects = manifests.filter(
        col("manifest_json").rlike(r"(?s)\A\s*+\{.*\}\s*+\z")
    )
    single_object = flatten(
        F.filter(array(parsed_array), lambda parsed: array_size(parsed) == 1)
    )
    return json_objects.select(
        col("metadata_path").alias("manifest_path"),
        "manifest_json",
        inline(single_object),
    )


def _with_manifest(
    documents: DataFrame, manifests: DataFrame, *fields: Column | str
) -> DataFrame:
    """Add ``matched_by`` and ``manifest``, a struct of the given fields of each document's manifest.

    Match on the stored path, falling back to the title. Manifests are exploded by candidate title and deduplicated to
    the highest-priority one per title, so both lookups are equi-joins that cannot fan out.
    """
    parsed = parse_manifests(manifests).withColumn("found", struct(*fields))
    by_path = parsed.selectExpr("manifest_path", "found AS by_path")
    page_title = null_to_empty("title")
    titles = array(
        last_segment(null_to_empty("processed_file")),
        concat_text(page_title, ".csv"),
        concat_text(page_title, ".txt"),
    )
    path = col("manifest_path")
    zone_conditions = (
        path.startswith(f"{runs.PROCESSED_ZONE}/{source}/")
        for source in (runs.WEB, runs.DATASET)
    )
    by_title = (
        parsed.select("found", path, explode(titles).alias("title"))
        .groupBy("title")
        .agg(
            min_by(
                "found", struct(*(~in_zone for in_zone in zone_conditions), path)
            ).alias("by_title")
        )
    )
    # Most documents have no path. Exclude them from the path join so null keys do not skew a single partition.
    has_path = isnotnull("metadata_path")
    joined = join_large(
        documents.filter(has_path), by_path, col("metadata_path") == path, "left"
    )
    joined = union_all(joined, documents.filter(~has_path))
    matched_by = "CASE WHEN by_path IS NOT NULL THEN 'path' WHEN by_title IS NOT NULL THEN 'title' ELSE 'none' END"
    return join_large(joined, by_title, "title", "left").selectExpr(
        *documents.columns,
        f"{matched_by} AS matched_by",
        "coalesce(by_path, by_title) AS manifest",
    )


def match_manifests(documents: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return each document's manifest, if any, and how it was matched."""
    matched = _with_manifest(
        documents, manifests, "manifest_path", "source", "processed_file"
    )
    return matched.select("document_id", "matched_by", "manifest.*")


def resolve_lineage(
    documents: DataFrame, manifests: DataFrame, hub_url: str = DATASET_HUB
) -> DataFrame:
    """Return each document's lineage and the ``rule`` that resolved it. Legacy rows have no stored lineage."""
    title = col("title")
    url = empty_to_null("manifest.url")

    def build_lineage(
        rule: str,
        source: Column | str,
        origin: Column | str,
        processed_file: Column | str = "",
    ) -> Column:
        values = {
            "rule": rule,
            "source": source,
            "origin": origin,
            "processed_file": null_to_empty(lit(processed_file)),
        }
        return struct(*(lit(value).alias(name) for name, value in values.items()))

    def build_manifest_lineage(source: str, default_origin: Column) -> Column:
        return build_lineage(
            "manifest",
            source,
            coalesce(url, default_origin),
            col("manifest.processed_file"),
        )

    stored_origin = coalesce(
        empty_to_null("source_url"), empty_to_null("file_path"), title
    )
    stored_file = coalesce(empty_to_null("processed_path"), "file_path")
    dataset_id = replace(
        left(title, length(title) - len(runs.PROCESSED_SUFFIX)), lit("__"), lit("/")
    )
    manifest_source = col("manifest.source")
    dataset_url = concat_text(hub_url, null_to_empty("manifest.dataset_id"))
    resolved = (
        when(
            col("source_type") != "",
            build_lineage("stored", col("source_type"), stored_origin, stored_file),
        )
        .when(
            title == BUNDLED_TITLE,
            build_lineage("bundled", runs.SEED, BUNDLED_PATH, BUNDLED_PATH),
        )
        .when(
            manifest_source == runs.WEB,
            build_manifest_lineage(runs.CRAWL, lit(NOT_KNOWN)),
        )
        .when(
            manifest_source == runs.DATASET,
            build_manifest_lineage(runs.DATASET, dataset_url),
        )
        .when(
            title.endswith(runs.PROCESSED_SUFFIX),
            build_lineage("name", runs.DATASET, concat_text(hub_url, dataset_id)),
        )
        .otherwise(build_lineage("fallback", runs.UPLOAD, title))
    )
    matched = _with_manifest(
        documents, manifests, "source", "url", "dataset_id", "processed_file"
    )
    return matched.select("document_id", resolved.alias("lineage")).select(
        "document_id", "lineage.*"
    )


def stored_cleaning_reports(documents: DataFrame, manifests: DataFrame) -> DataFrame:
    """Return the cleaning report recorded in each API document's manifest at ingestion time."""
    # Quote numeric fill values to preserve their formatting; the JSON reader would otherwise reformat them.
    quoted_json = regexp_replace(
        "manifest_json", r'("value"\s*+:\s*+)(-?[0-9][0-9.eE+-]*+)', '$1"$2"'
    )
    report = when(
        col("source") == runs.API,
        from_json(quoted_json, _REPORT_TYPE)["missing_report"],
    ).alias("report")
    matched = _with_manifest(
        documents, manifests, "source", "collected_at", report
    ).select("document_id", "manifest.*")
    action_sql = (
        "concat_ws('', step.column, ': ', step.action, '(' || step.value || ')')"
    )
    return matched.filter(col("source") == runs.API).selectExpr(
        "document_id",
        "collected_at",
        *(f"coalesce(report.{name}, 0) AS {name}" for name in REPORT_COUNTS),
        "concat_ws(', ', report.dropped_columns) AS dropped_columns",
        "coalesce(array_size(report.actions), 0) AS action_count",
        f"concat_ws(' / ', transform(slice(report.actions, 1, {SUMMARIZED_ACTIONS}), step -> {action_sql}))"
        " AS action_summary",
    )
