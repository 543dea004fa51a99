"""Derive display names and column summaries from a document's title and CSV header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    array_size,
    coalesce,
    col,
    format_string,
    isnotnull,
    lit,
    regexp_extract,
    size,
    split,
    transform,
    when,
)

from gleanery.functions.inline_tables import is_numeric_column
from gleanery.functions.names import inferred_name, has_csv_title
from gleanery.functions.text import concat_text, empty_to_null, strip
from gleanery.sources.csv_text import csv_table

# Summaries infer column types from only the first rows of a document.
PREVIEW_ROWS = 20


def _with_csv_preview(documents: DataFrame) -> DataFrame:
    """Add ``opening``, an inline table with the header and first rows of a parseable CSV document."""
    return documents.withColumn(
        "opening", csv_table(when(has_csv_title("title"), col("content")), PREVIEW_ROWS)
    )


def with_inferred_name(documents: DataFrame) -> DataFrame:
    """Add ``inferred_name``, a readable name derived from the title and any CSV header."""
    enriched = _with_csv_preview(documents).withColumn(
        "inferred_name", inferred_name("title", col("opening.name"))
    )
    return enriched.drop("opening")


def display_names(documents: DataFrame) -> DataFrame:
    """Return each document's ``inferred_name`` and ``shown_name``, which prefers the stored display name."""
    shown_name = coalesce(empty_to_null("display_name"), "inferred_name").alias(
        "shown_name"
    )
    return with_inferred_name(documents).select(
        "document_id", "inferred_name", shown_name
    )


def with_csv_summary(documents: DataFrame) -> DataFrame:
    """Add ``is_readable``, ``column_count`` and ``summary``, which lists a CSV document's columns by type.

    If the CSV cannot be parsed, column names are inferred from its first line. Non-CSV documents get an empty summary.
    """
    is_readable = isnotnull("opening")
    first_line = when(
        has_csv_title("title"), regexp_extract("content", r"\A[^\r\n]*+", 0)
    ).otherwise("")
    column_names = coalesce(
        "opening.name", array_remove(transform(split(first_line, ","), strip), "")
    )
    numeric_columns = F.filter(
        "opening",
        lambda column: (array_size(column["cells"]) > 0)
        & is_numeric_column(column["cells"]),
    )

    def format_line(label: str, values: Column) -> Column:
        return concat_text(
            f"{label}: ",
            coalesce(empty_to_null(array_join(values, ", ")), lit("없음")),
            "\n",
        )

    overview = concat_text(
        "CSV 데이터 요약\n",
        format_line("컬럼 목록", col("names")),
        format_string("컬럼 개수: %d개\n", size("names")),
    )
    type_summary = concat_text(
        format_line("수치형 컬럼", col("numeric")),
        format_line("범주형 컬럼", array_except("names", "numeric")),
    )
    summary = (
        when(is_readable, concat_text(overview, type_summary))
        .when(size("names") > 0, overview)
        .otherwise("")
    )
    return (
        _with_csv_preview(documents)
        .withColumns({"names": column_names, "numeric": numeric_columns["name"]})
        .withColumns(
            {
                "is_readable": is_readable,
                "column_count": size("names"),
                "summary": summary,
            }
        )
        .drop("opening", "names", "numeric")
    )


def csv_context(documents: DataFrame) -> DataFrame:
    """Return the column summary of each CSV document."""
    summarized = with_csv_summary(documents.filter(has_csv_title("title")))
    return summarized.select("document_id", "is_readable", "column_count", "summary")
