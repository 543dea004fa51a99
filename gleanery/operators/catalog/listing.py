"""Build catalog listings and dashboard metrics."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, expr, isnull, lit

from gleanery.execution import materialize
from gleanery.functions.names import has_csv_title
from gleanery.functions.parsing import format_to_minute
from gleanery.operators.common.ordering import Order, with_rank, with_row_number
from gleanery.operators.exploration.distributions import histograms

UNCATEGORIZED = "미분류"
NOT_KNOWN = "알 수 없음"
RECENT_DOCUMENTS = 5
MIN_LENGTH_BINS, MAX_LENGTH_BINS = 3, 8


def newest_first(df: DataFrame) -> Order:
    """Return the catalog sort order: creation time descending, nulls last, ties broken by descending id."""
    return Order(df, "created_at", "document_id", descending=True)


def with_category_name(documents: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_name``, which is null for a document whose category is missing or unknown."""
    return documents.join(
        categories.select("category_id", "category_name"), "category_id", "left"
    )


def _as_list_rows(
    documents: DataFrame, categories: DataFrame, *position_columns: str
) -> DataFrame:
    return with_category_name(documents, categories).select(
        "document_id",
        *position_columns,
        "title",
        "category_id",
        coalesce("category_name", lit(UNCATEGORIZED)).alias("category_name"),
        coalesce(format_to_minute(col("created_at")), lit(NOT_KNOWN)).alias("saved_at"),
        has_csv_title("title").alias("is_csv"),
    )


def list_documents(documents: DataFrame, categories: DataFrame) -> DataFrame:
    """List every document with its newest-first ``position`` in the catalog and within its category."""
    order = newest_first(documents)
    numbered = with_row_number(
        documents.select("document_id", "title", "category_id", "created_at"),
        "position",
        order,
    )
    numbered = with_row_number(
        numbered, "category_position", order, per=["category_id"]
    )
    return _as_list_rows(numbered, categories, "position", "category_position")


def recent_documents(
    documents: DataFrame, categories: DataFrame, limit: int = RECENT_DOCUMENTS
) -> DataFrame:
    """Return the ``limit`` most recent documents as listing rows."""
    return _as_list_rows(
        documents.orderBy(desc("created_at"), desc("document_id")).limit(limit),
        categories,
    )


def documents_per_category(documents: DataFrame, categories: DataFrame) -> DataFrame:
    """Rank categories by document count, including empty categories and one row for any uncategorized documents."""
    counts = documents.groupBy(col("category_id").alias("counted_id")).count()
    joined = categories.join(counts, col("category_id") == col("counted_id"), "full")
    totals = joined.groupBy(
        "category_id",
        coalesce("category_name", lit(UNCATEGORIZED)).alias("category_name"),
    )
    totals = totals.agg(expr("coalesce(sum(count), 0) AS document_count"))
    ranked = with_rank(
        totals, [-col("document_count"), isnull("category_id"), "category_id"]
    )
    return ranked.select("rank", *totals.columns)


def _document_sizes(documents: DataFrame, parts: DataFrame | None) -> DataFrame:
    length = F.length("content")
    is_csv = has_csv_title("title").alias("is_csv")
    sizes = documents.select(
        "document_id", length.alias("length"), is_csv, "created_at"
    )
    if parts is not None:
        totals = parts.groupBy("document_id").agg(F.sum(length).alias("whole_length"))
        sizes = sizes.join(totals, "document_id", "left").withColumn(
            "length", coalesce("whole_length", "length")
        )
    return sizes.select("length", "is_csv", "created_at")


def corpus_dashboard(
    documents: DataFrame, categories: DataFrame, parts: DataFrame | None = None
) -> DataFrame:
    """Return totals, daily document counts and a document length histogram as ``section, label, value`` rows.

    The length of a multipart document is the total length of its ``parts``.
    """
    # Materialize so the content is scanned only once; downstream steps need just three small columns.
    sizes = materialize(_document_sizes(documents, parts))
    num_bins = min(
        MAX_LENGTH_BINS, max(MIN_LENGTH_BINS, len(sizes.take(MAX_LENGTH_BINS)))
    )
    totals = sizes.selectExpr(
        "count(*) AS documents",
        "count_if(is_csv) AS csv_documents",
        "coalesce(sum(length), 0) AS characters",
    )
    sections = [
        totals.unpivot([], totals.columns, "label", "value").selectExpr(
            "'total' AS section", "*"
        ),
        categories.selectExpr("'total'", "'categories'", "count(*)"),
        sizes.dropna()
        .groupBy(expr("date(created_at) AS day"))
        .count()
        .selectExpr("'day'", "string(day)", "count"),
        histograms(sizes, {"length": num_bins}).selectExpr(
            "'length'", "string(bin)", "row_count"
        ),
    ]
    return reduce(DataFrame.union, sections)
