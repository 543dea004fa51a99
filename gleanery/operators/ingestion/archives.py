"""Ingest datasets downloaded as ZIP archives."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_size,
    arrays_zip,
    col,
    expr,
    isnotnull,
    lit,
    posexplode,
    when,
)

from gleanery.execution import join_large, materialize_statistics, stage
from gleanery.functions import arrays
from gleanery.functions.inline_tables import (
    explode_cells,
    null_cells,
    row_count,
    table_to_csv,
)
from gleanery.functions.names import inferred_name, last_segment
from gleanery.functions.parts import repartition_and_stage_parts
from gleanery.functions.text import concat_text
from gleanery.functions.urls import DATASET_HUB, dataset_slug, normalize_dataset_id
from gleanery.operators.cleaning.inline import preprocess_inline_tables
from gleanery.operators.cleaning.long_tables import (
    preprocess_long_tables,
    preprocessed_csv,
)
from gleanery.operators.ingestion import runs
from gleanery.sources.archives import first_csv_member, read_first_csv_parts
from gleanery.sources.charsets import utf8_text
from gleanery.sources.csv_ranges import parse_parts
from gleanery.sources.csv_text import csv_table

COUNT_COLUMNS = (
    "column_count",
    "rows_before",
    "rows_after",
    "nulls_before",
    "nulls_after",
    "zeros_as_missing",
)
REPORT_COLUMNS = ("archive_id", "dataset_id", "status", "title", *COUNT_COLUMNS)

_ARCHIVE_ERROR_SQL = "CASE WHEN member IS NULL THEN 'bad_archive' WHEN member.path IS NULL THEN 'no_csv' END"
_IS_LONG = "member.path IS NOT NULL AND member.content IS NULL"


def first_csv_members(archives_df: DataFrame) -> DataFrame:
    """Report whether each archive contains a CSV file, with the path, size and checksum of the first one."""
    return archives_df.withColumn(
        "member", first_csv_member("body", with_content=False)
    ).selectExpr(
        "archive_id",
        f"coalesce({_ARCHIVE_ERROR_SQL}, 'ok') AS status",
        "member.csv_members",
        "member.path AS member_path",
        "member.byte_count",
        "member.sha256 AS content_sha256",
    )


def _extract_csv_member(archives_df: DataFrame, hub_url: str) -> DataFrame:
    """Add ``dataset_id``, the first CSV ``member`` and an ``is_long`` flag for members too large for an inline table."""
    normalized_df = archives_df.withColumn(
        "dataset_id", normalize_dataset_id("dataset_ref", hub_url)
    )
    member = first_csv_member(when(col("dataset_id").contains("/"), col("body")))
    return normalized_df.withColumn("member", member).withColumn(
        "is_long", expr(_IS_LONG)
    )


def _with_inline_tables(extracted_df: DataFrame) -> DataFrame:
    return extracted_df.drop("body").withColumn(
        "table", csv_table(utf8_text(col("member.content")))
    )


def _stage_member_parts(
    archives_df: DataFrame, long_archives_df: DataFrame
) -> DataFrame:
    selected_df = join_large(
        archives_df, long_archives_df.select("archive_id"), "archive_id", "left_semi"
    )
    return repartition_and_stage_parts(
        read_first_csv_parts(selected_df, "archive_id"), "table_id"
    )


def _preprocess_long(parts_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse CSV member parts and apply :func:`preprocess_long_tables`, skipping unreadable members."""
    text = when(col("part_no") == 0, utf8_text(col("content"))).otherwise(
        col("content").cast("string")
    )
    undecodable_ids_df = materialize_statistics(
        parts_df.filter("NOT is_valid_utf8(string(content))")
        .select("table_id")
        .distinct()
    )
    decoded_df = join_large(
        parts_df, undecodable_ids_df, "table_id", "left_anti"
    ).withColumn("content", text)
    return preprocess_long_tables(*parse_parts(decoded_df))


def preprocessed_cells(archives_df: DataFrame, hub_url: str = DATASET_HUB) -> DataFrame:
    """Return one row per cell remaining after preprocessing, with its numeric or text value."""
    extracted_df = _extract_csv_member(archives_df, hub_url)
    tables_df = preprocess_inline_tables(
        _with_inline_tables(extracted_df).select("archive_id", "table")
    )
    inline_cells_df = explode_cells(
        tables_df,
        "archive_id",
        col("kept_rows"),
        number_value="numbers",
        text_value="texts",
    )
    if (
        long_ids_df := materialize_statistics(
            extracted_df.filter("is_long").select("archive_id")
        )
    ).isEmpty():
        return inline_cells_df
    _, rows_df = _preprocess_long(_stage_member_parts(archives_df, long_ids_df))
    long_cells_df = rows_df.select(
        "table_id", "row_no", posexplode(arrays_zip("names", "numbers", "texts"))
    )
    return inline_cells_df.union(
        long_cells_df.selectExpr("table_id", "row_no", "pos + 1", "col.*")
    )


def archive_runs(archives_df: DataFrame, hub_url: str = DATASET_HUB) -> runs.Runs:
    """Convert archives to staged runs that include ``REPORT_COLUMNS``. All downloads of a dataset share one ``slot``."""

    def process_long_archives(long_archives_df: DataFrame) -> runs.Runs:
        raw_parts_df = _stage_member_parts(archives_df, long_archives_df)
        tables_df, rows_df = _preprocess_long(raw_parts_df)
        processed_parts_df = stage(preprocessed_csv(tables_df, rows_df))
        results_df = tables_df.join(
            runs.opening(processed_parts_df).hint("merge"), "table_id"
        )
        results_df = results_df.withColumnRenamed("table_id", "archive_id")
        metadata_df = long_archives_df.select(
            *archives_df.drop("body").columns, "dataset_id", "is_long", "member_path"
        )
        metadata_df = metadata_df.selectExpr(
            "*", "string(null) AS flaw", "binary(null) AS raw_content"
        )
        runs_df = _to_runs(
            metadata_df.join(results_df.hint("merge"), "archive_id", "left"), hub_url
        )
        return runs.long_runs(
            runs_df, file_path=raw_parts_df, processed_path=processed_parts_df
        )

    return runs.staged_runs(
        _to_runs(
            _preprocess_inline(_extract_csv_member(archives_df, hub_url)), hub_url
        ),
        process_long_archives,
    )


def _preprocess_inline(extracted_df: DataFrame) -> DataFrame:
    tables_df = preprocess_inline_tables(
        _with_inline_tables(extracted_df).withColumn("raw_table", col("table"))
    )
    return tables_df.withColumns(
        {
            "member_path": col("member.path"),
            "flaw": expr(
                f"if(NOT contains(dataset_id, '/'), 'bad_ref', {_ARCHIVE_ERROR_SQL})"
            ),
            "raw_content": when(isnotnull("table"), col("member.content")),
            "content": table_to_csv(col("table")),
            "columns": expr(
                "transform(table, c -> struct(c.name, c.zeros, c.numbers IS NOT NULL AS is_numeric))"
            ),
            "rows_before": row_count("raw_table").cast("bigint"),
            "rows_after": array_size("kept_rows").cast("bigint"),
            "nulls_before": null_cells("raw_table"),
            "nulls_after": null_cells("table"),
        }
    ).drop("member", "table", "raw_table", "kept_rows")


def _to_runs(results_df: DataFrame, hub_url: str) -> DataFrame:
    tables_df = results_df.withColumn(
        "status",
        expr(f"coalesce(flaw, if(columns IS NULL, 'bad_csv', '{runs.SAVED}'))"),
    )
    slug = dataset_slug("dataset_id")
    title = when(col("status") == runs.SAVED, concat_text(slug, runs.PROCESSED_SUFFIX))
    with_paths_df = tables_df.withColumns(
        {
            "delivery_id": col("archive_id"),
            "source_type": lit(runs.DATASET),
            "source_url": concat_text(hub_url, col("dataset_id")),
            "title": title,
            "display_name": inferred_name(title, col("columns.name")),
            "slot": concat_text(f"{runs.DATASET}/", col("dataset_id")),
            "file_path": runs.zone_path(
                runs.RAW_ZONE, runs.DATASET, slug, last_segment("member_path")
            ),
            "processed_path": runs.zone_path(
                runs.PROCESSED_ZONE, runs.DATASET, slug, title
            ),
            "metadata_path": runs.zone_path(
                runs.PROCESSED_ZONE, runs.DATASET, slug, "metadata.json"
            ),
            "column_count": array_size("columns"),
            "zeros_as_missing": arrays.total("columns.zeros"),
        }
    )
    summary_sql = f"""struct(
        {", ".join(COUNT_COLUMNS)}, rows_before - rows_after AS dropped_duplicates,
        filter(arrays_zip(columns.name, columns.zeros), c -> c.zeros > 0) AS zeros_per_column,
        filter(columns, c -> c.is_numeric).name AS numeric_columns,
        filter(columns, c -> NOT c.is_numeric).name AS categorical_columns)"""
    manifest = runs.manifest(
        source="source_type",
        dataset_id="dataset_id",
        url="source_url",
        downloaded_at="fetched_at",
        archive_member="member_path",
        raw_file="file_path",
        processed_file="processed_path",
        preprocess=expr(summary_sql),
    )
    raw_files = array(runs.file_entry(col("file_path"), col("raw_content")))
    runs_df = with_paths_df.withColumns(
        {"raw_files": raw_files, "manifest_json": manifest}
    )
    return runs_df.drop("flaw", "raw_content", "columns")
