"""Ingest fetched web pages by extracting the first data table, falling back to the readable text."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    array_size,
    coalesce,
    col,
    concat_ws,
    get,
    isnotnull,
    isnull,
    length,
    lit,
    lower,
    nullifzero,
    posexplode,
    regexp_replace,
    sequence,
    substring,
    transform,
    try_element_at,
    when,
    zip_with,
)

from gleanery.functions import arrays
from gleanery.functions.inline_tables import rows_to_csv
from gleanery.functions.names import inferred_name
from gleanery.functions.parsing import strip_number_formatting
from gleanery.functions.text import (
    concat_text,
    first_match,
    empty_to_null,
    null_to_empty,
    strip,
)
from gleanery.functions.urls import normalize_url, url_host, url_slug
from gleanery.operators.ingestion import runs
from gleanery.sources.charsets import decoded_page
from gleanery.sources.html import PAGE_FIELDS, parsed_page

MAX_TEXT_BLOCKS = 250
MIN_TEXT_LENGTH = 30
MIN_TABLE_ROWS = 2
MAX_TITLE_LENGTH = 80

REPORT_COLUMNS = (
    "fetch_id",
    "source_url",
    "status",
    "title",
    "content",
    "table_count",
    "block_count",
)


def normalize_urls(fetches_df: DataFrame) -> DataFrame:
    """Return each fetch's normalized ``source_url``, ``host`` and directory ``slug``; all are null unless ``is_valid``."""
    url = col("source_url")
    return fetches_df.withColumn("source_url", normalize_url("url")).select(
        "fetch_id",
        url.isNotNull().alias("is_valid"),
        url,
        url_host(url).alias("host"),
        url_slug(url).alias("slug"),
    )


def decode_pages(fetches_df: DataFrame) -> DataFrame:
    """Decode each non-null response body and return ``fetch_id, charset, html``."""
    decoded_df = fetches_df.dropna(subset="body").withColumn(
        "page", decoded_page("body", "content_type")
    )
    return decoded_df.select("fetch_id", "page.*")


def _parse_pages(
    fetches_df: DataFrame, *fields: str, recover_unclosed: bool = False
) -> DataFrame:
    page = parsed_page(
        "body", "content_type", *fields, recover_unclosed=recover_unclosed
    )
    return fetches_df.dropna(subset="body").withColumn("page", page)


def page_blocks(fetches_df: DataFrame, recover_unclosed: bool = False) -> DataFrame:
    """Return one row per heading, paragraph and list item, in document order.

    Elements without a closing tag are included only if ``recover_unclosed`` is set.
    """
    pages_df = _parse_pages(fetches_df, "blocks", recover_unclosed=recover_unclosed)
    blocks_df = pages_df.select("fetch_id", posexplode("page.blocks"))
    return blocks_df.selectExpr("fetch_id", "pos + 1 AS block_no", "col.*")


def page_tables(fetches_df: DataFrame) -> DataFrame:
    """Explode every HTML table into one row per cell."""
    return (
        _parse_pages(fetches_df, "tables")
        .selectExpr("fetch_id", "posexplode(page.tables)")
        .selectExpr("fetch_id", "pos + 1 AS table_no", "posexplode(col)")
        .selectExpr("fetch_id", "table_no", "pos + 1 AS row_no", "posexplode(col)")
        .selectExpr(
            "fetch_id", "table_no", "row_no", "pos + 1 AS column_no", "col AS cell"
        )
    )


def normalize_cell(cell: Column) -> Column:
    """Remove bracketed notes from a table cell, and strip separators and the percent sign if it is numeric."""

    def normalize_if_numeric(text: Column) -> Column:
        return coalesce(
            first_match(
                strip_number_formatting(text), r"\A(-?[0-9]++(?:\.[0-9]++)?)\z"
            ),
            text,
        )

    return arrays.bind(
        strip(regexp_replace(cell, r"\[[^\]]++\]", "")), normalize_if_numeric
    )


def _with_first_table(pages_df: DataFrame) -> DataFrame:
    """Extract each page's first table with at least ``MIN_TABLE_ROWS`` rows.

    Add its ``table_no``, normalized and padded ``table_rows``, and ``csv_text``.
    """
    has_min_rows = transform(
        "page.tables", lambda rows: array_size(rows) >= MIN_TABLE_ROWS
    )
    rows = try_element_at("page.tables", "table_no")
    column_count = array_max(transform(rows, array_size))

    def pad_and_normalize_rows(positions: Column) -> Column:
        return transform(
            rows,
            lambda row: zip_with(
                row, positions, lambda cell, _: normalize_cell(null_to_empty(cell))
            ),
        )

    return (
        pages_df.withColumn(
            "table_no", nullifzero(array_position(has_min_rows, True).cast("int"))
        )
        .withColumn(
            "table_rows",
            arrays.bind(sequence(lit(1), column_count), pad_and_normalize_rows),
        )
        .withColumn("csv_text", rows_to_csv(col("table_rows"), line_end="\r\n"))
    )


def page_table_csv(fetches_df: DataFrame) -> DataFrame:
    """Convert each page's first table with a header and a data row to CSV, skipping pages without one."""
    pages_df = _parse_pages(fetches_df, "tables").filter(
        f"exists(page.tables, rows -> size(rows) >= {MIN_TABLE_ROWS})"
    )
    return _with_first_table(pages_df).selectExpr(
        "fetch_id",
        "table_no",
        "size(table_rows) AS row_count",
        "size(table_rows[0]) AS column_count",
        "csv_text",
    )


def _with_text(pages_df: DataFrame, max_blocks: int) -> DataFrame:
    """Add ``text`` built from the title, description, URL and case-insensitively deduplicated ``kept_blocks``."""
    blocks = col("page.blocks.text")
    distinct_indexes = F.slice(
        arrays.first_occurrence_indexes(transform(blocks, lower)), 1, max_blocks
    )
    header_lines = [
        concat_text("제목: ", empty_to_null("page.title")),
        concat_text("요약: ", empty_to_null("page.description")),
        concat_text("출처 URL: ", col("source_url")),
        lit("본문:"),
    ]
    deduplicated_df = pages_df.withColumn(
        "kept_blocks", arrays.take(blocks, distinct_indexes)
    )
    return deduplicated_df.withColumn(
        "text", concat_ws("\n\n", *header_lines, "kept_blocks")
    )


def page_text(fetches_df: DataFrame, max_blocks: int = MAX_TEXT_BLOCKS) -> DataFrame:
    """Extract the readable text from every page with a valid URL."""
    valid_df = fetches_df.withColumn("source_url", normalize_url("url")).dropna(
        subset="source_url"
    )
    return _with_text(
        _parse_pages(valid_df, "title", "description", "blocks"), max_blocks
    ).selectExpr(
        "fetch_id",
        "page.title AS page_title",
        "page.description",
        "size(kept_blocks) AS kept_blocks",
        "text",
    )


def page_runs(fetches_df: DataFrame, max_blocks: int = MAX_TEXT_BLOCKS) -> DataFrame:
    """Convert fetches to runs that include ``REPORT_COLUMNS``. All fetches of a URL share one ``slot``."""
    url = col("source_url")
    body = when(url.isNotNull() & runs.was_answered(), col("body"))
    pages_df = fetches_df.withColumn("source_url", normalize_url("url"))
    pages_df = pages_df.withColumn(
        "page", parsed_page(body, "content_type", *PAGE_FIELDS)
    )
    pages_df = _with_text(_with_first_table(pages_df), max_blocks)
    status = (
        when(url.isNull(), "bad_url")
        .when(isnull("page"), "fetch_failed")
        .when(isnotnull("table_no"), "csv_table")
        .when(length("text") < MIN_TEXT_LENGTH, "too_short")
        .otherwise("text")
    )
    slug = url_slug(url)
    page_title = coalesce(empty_to_null("page.title"), url_host(url))
    has_table = isnotnull("table_no")
    document_columns = {
        "title": concat_text(
            substring(page_title, 1, MAX_TITLE_LENGTH),
            when(has_table, ".csv").otherwise(".txt"),
        ),
        "content": coalesce("csv_text", "text"),
        "table_count": array_size("page.tables"),
        "block_count": array_size("page.blocks"),
    }
    is_accepted = col("status").isin("csv_table", "text")
    file_name = concat_text(slug, when(has_table, "_table.csv").otherwise(".txt"))
    with_paths_df = pages_df.withColumn("status", status).withColumns(
        {
            **{
                name: when(is_accepted, value)
                for name, value in document_columns.items()
            },
            "delivery_id": col("fetch_id"),
            "source_type": lit(runs.CRAWL),
            "slot": concat_text(f"{runs.WEB}/", slug),
            "file_path": runs.zone_path(runs.RAW_ZONE, runs.WEB, slug, "page.html"),
            "processed_path": runs.zone_path(
                runs.PROCESSED_ZONE, runs.WEB, slug, file_name
            ),
            "metadata_path": runs.zone_path(
                runs.PROCESSED_ZONE, runs.WEB, slug, "metadata.json"
            ),
        }
    )
    manifest = runs.manifest(
        source=lit(runs.WEB),
        url=url,
        title=page_title,
        crawled_at="fetched_at",
        raw_file="file_path",
        processed_file="processed_path",
        document_type="status",
        table_count="table_count",
        text_block_count="block_count",
    )
    run_columns = {
        "display_name": inferred_name("title", get("table_rows", 0)),
        "raw_files": array(runs.file_entry(col("file_path"), col("page.html"))),
        "manifest_json": manifest,
        "part_count": lit(None).cast("int"),
    }
    return with_paths_df.withColumns(run_columns).drop(
        "body", "page", "table_rows", "csv_text", "kept_blocks", "text"
    )
