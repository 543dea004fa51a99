"""Equivalents of the :mod:`gleanery.operators.cleaning.inline` jobs for tables too large to process as one value.

Each table spans many rows that share a ``table_id``, and its statistics are aggregated by that key.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    bool_and,
    coalesce,
    col,
    expr,
    lit,
    min_by,
    posexplode,
    row_number,
    sha2,
    struct,
    transform,
    when,
    zip_with,
)

from gleanery.execution import broadcast_if_small, materialize_statistics, stage
from gleanery.functions.inline_tables import csv_cell, format_numbers, rows_to_csv
from gleanery.functions.parsing import is_plain_number, plain_number, recognise_date
from gleanery.functions.parts import collect_sorted, lines_to_parts
from gleanery.functions.running import Scan
from gleanery.functions.text import strip, text_array
from gleanery.operators.cleaning.imputation import MISSING
from gleanery.operators.cleaning.inline import (
    is_impossible_zero_column,
    cleaning_actions,
    is_heart_table,
    tidy_name,
)
from gleanery.operators.cleaning.missing_rules import (
    DROP_COLUMN,
    FILL_DATES,
    FILL_MEDIAN,
    PARSE_DATES,
    MissingValueRules,
    normalized_name_sql,
    fill_text,
)
from gleanery.operators.common.quantiles import QUARTILES, exact_quantiles

_COLUMN = ["table_id", "column_no"]
_ROW = ["table_id", "row_no"]
_IS_KEPT = f"action IS DISTINCT FROM '{DROP_COLUMN}'"

# Masks a string column so that it is safe to persist.
Mask = Callable[[Column], Column]


def _collect_columns_per_table(columns_df: DataFrame, *fields: str) -> DataFrame:
    """Collect the given fields of each column into an ordered ``columns`` array per ``table_id``."""
    return materialize_statistics(
        columns_df.groupBy("table_id").agg(
            collect_sorted("column_no", struct(*fields)).alias("columns")
        )
    )


def _explode_cells(rows_df: DataFrame, array_col: str) -> DataFrame:
    cells_df = rows_df.select("table_id", posexplode(array_col))
    return cells_df.selectExpr("table_id", "pos + 1 AS column_no", "col AS value")


def _medians(numbers_df: DataFrame) -> DataFrame:
    return exact_quantiles(
        numbers_df.filter("value IS NOT NULL"), _COLUMN, {"fill_number": 0.5}
    ).drop("value_count")


def _infer_column_types(headers_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Return each column's normalized ``name``, input row and null counts, and ``is_numeric`` and ``no_zeros`` flags."""
    normalized_df = headers_df.select(
        "table_id", transform("cells", tidy_name).alias("names")
    )
    names_df = normalized_df.withColumn("is_heart", is_heart_table("names")).select(
        "table_id", "is_heart", posexplode("names")
    )
    names_df = names_df.selectExpr(
        "table_id", "is_heart", "pos + 1 AS column_no", "col AS name"
    )
    stats_df = (
        _explode_cells(rows_df, "cells")
        .groupBy(_COLUMN)
        .agg(
            bool_and(is_plain_number("value")).alias("is_numeric"),
            expr("count(*) AS rows_before"),
            expr("count_if(value IS NULL) AS nulls_before"),
        )
    )
    columns_df = names_df.join(stats_df, _COLUMN, "left").fillna(
        {"is_numeric": True, "rows_before": 0, "nulls_before": 0}
    )
    return materialize_statistics(
        columns_df.withColumn(
            "no_zeros", is_impossible_zero_column(col("name")) & col("is_heart")
        )
    )


def _deduplicate_rows(rows_df: DataFrame, columns_df: DataFrame) -> DataFrame:
    """Return the distinct rows as ``numbers`` and ``texts`` arrays, each null at columns of the other type."""

    def parse_if_numeric(cell: Column, column: Column) -> Column:
        return when(column["is_numeric"], plain_number(cell))

    typed_df = rows_df.join(
        broadcast_if_small(_collect_columns_per_table(columns_df, "is_numeric")),
        "table_id",
    ).withColumns(
        {
            "numbers": zip_with("cells", "columns", parse_if_numeric),
            "texts": expr(
                "zip_with(cells, columns, (cell, c) -> if(c.is_numeric, null, cell))"
            ),
        }
    )
    return typed_df.groupBy("table_id", "numbers", "texts").agg(
        F.min("row_no").alias("row_no")
    )


def preprocess_long_tables(
    headers_df: DataFrame, rows_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Apply the ``preprocess_inline_tables`` steps to the headers and rows of ``CsvTables``.

    Returns the tables, with their counts and ``columns``, and the deduplicated rows, with ``names``, ``numbers`` and
    ``texts`` arrays that have one element per column.
    """
    columns_df = _infer_column_types(headers_df, rows_df)
    deduplicated_df = stage(_deduplicate_rows(rows_df, columns_df))
    numeric_columns_df = broadcast_if_small(
        materialize_statistics(
            columns_df.filter("is_numeric").select(*_COLUMN, "no_zeros")
        )
    )
    numbers_df = (
        _explode_cells(deduplicated_df, "numbers")
        .join(numeric_columns_df, _COLUMN)
        .withColumn("is_zero", expr("no_zeros AND value = 0"))
    )
    numbers_df = numbers_df.withColumn("value", expr("if(is_zero, null, value)"))
    null_counts = numbers_df.filter("value IS NULL").groupBy(_COLUMN)
    null_counts = materialize_statistics(
        null_counts.agg(expr("count(*) AS gaps"), expr("count_if(is_zero) AS zeros"))
    )
    medians_df = _medians(
        numbers_df.join(broadcast_if_small(null_counts), _COLUMN, "left_semi")
    )
    columns_df = materialize_statistics(
        columns_df.join(null_counts, _COLUMN, "left")
        .join(medians_df, _COLUMN, "left")
        .fillna(0, ["gaps", "zeros"])
    )

    metadata_df = _collect_columns_per_table(
        columns_df, "name", "zeros", "is_numeric", "no_zeros", "fill_number"
    )
    counts_df = columns_df.groupBy("table_id").agg(
        expr("max(rows_before) AS rows_before"),
        expr("sum(nulls_before) AS nulls_before"),
        expr("sum(if(fill_number IS NULL, gaps, 0)) AS nulls_after"),
    )
    rows_after_df = deduplicated_df.groupBy("table_id").agg(
        expr("count(*) AS rows_after")
    )
    tables_df = (
        metadata_df.join(counts_df, "table_id")
        .join(rows_after_df, "table_id", "left")
        .fillna(0, "rows_after")
    )

    def clean_string(cell: Column, column: Column) -> Column:
        return when(~column["is_numeric"], coalesce(strip(cell), lit(MISSING)))

    impute_sql = "(x, c) -> coalesce(if(c.no_zeros AND x = 0, null, x), c.fill_number)"
    return tables_df, deduplicated_df.join(
        broadcast_if_small(metadata_df), "table_id"
    ).select(
        "table_id",
        "row_no",
        col("columns.name").alias("names"),
        expr(f"zip_with(numbers, columns, {impute_sql}) AS numbers"),
        zip_with("texts", "columns", clean_string).alias("texts"),
    )


def preprocessed_csv(tables_df: DataFrame, rows_df: DataFrame) -> DataFrame:
    """Serialize :func:`preprocess_long_tables` output to CSV with a header, as ``table_id, part_no, content``."""
    cells = zip_with(
        "texts",
        format_numbers(col("numbers")),
        lambda text, number: coalesce(text, number),
    )
    headers_df = tables_df.selectExpr(
        "table_id", "0 AS row_no", "columns.name AS cells"
    )
    lines_df = headers_df.union(rows_df.select("table_id", "row_no", cells))
    return lines_to_parts(
        lines_df.withColumn("line", rows_to_csv(array("cells"))), "table_id"
    )


def _numbered_names(tables_df: DataFrame) -> DataFrame:
    """Explode each table's ``names`` into ``table_id, column_no, name`` rows."""
    return _explode_cells(tables_df, "names").withColumnRenamed("value", "name")


def prepare_table_metadata(
    tables_df: DataFrame, rules: MissingValueRules, mask: Mask = coalesce
) -> DataFrame:
    """Prepare ``table_id, names, target`` for :func:`clean_long_tables`, applying ``mask`` to the column names.

    Preserves what the rules need from the unmasked names: the target's position and each name's identifier keywords.
    """
    keywords_template = f"array_join(filter({text_array(rules.identifier_keywords)}, word -> contains({{}}, word)), ' ')"
    return materialize_statistics(
        tables_df.select(
            "table_id",
            expr(
                f"transform(names, name -> {keywords_template.format(normalized_name_sql('name'))}) AS keywords"
            ),
            expr("int(array_position(names, target)) AS target_no"),
            transform("names", lambda name: mask(name)).alias("shown"),
        ).withColumnRenamed("shown", "names")
    )


def stage_cells(cells_df: DataFrame, mask: Mask = coalesce) -> DataFrame:
    """Mask ``table_id, row_no, column_no, cell`` rows, repartition across all cores and stage them for reuse.

    If ``mask`` changes a cell, ``hidden`` preserves what the rules need: its hash and any parsed number or date.
    """
    cell = col("cell")
    num_partitions = cells_df.sparkSession.sparkContext.defaultParallelism
    parsed_values = plain_number(cell).alias("number"), recognise_date("cell").alias(
        "date"
    )
    cell_metadata = struct(sha2(cell, 256).alias("digest"), *parsed_values)
    masked_df = cells_df.withColumn("shown", mask(cell)).withColumn(
        "hidden", when(col("shown") != cell, cell_metadata)
    )
    return stage(
        masked_df.selectExpr(*_ROW, "column_no", "shown AS cell", "hidden").repartition(
            num_partitions, *_ROW
        )
    )


def _cell_as_number() -> Column:
    return coalesce("hidden.number", plain_number("cell"))


def _cell_as_date() -> Column:
    return coalesce("hidden.date", recognise_date("cell"))


def _rows_with_target(tables_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    targets_df = materialize_statistics(tables_df.select("table_id", "target_no"))
    joined_df = cells_df.join(broadcast_if_small(targets_df), "table_id")
    return (
        joined_df.filter(
            "target_no IS NULL OR column_no = target_no AND cell IS NOT NULL"
        )
        .select(_ROW)
        .distinct()
    )


def _plan_column_actions(
    columns_df: DataFrame, values_df: DataFrame, rules: MissingValueRules
) -> DataFrame:
    """Count nulls per column, profile the columns that have any, and assign each an ``action`` and fill value."""
    counts_df = values_df.groupBy(_COLUMN).agg(expr("count(*) AS value_count"))
    columns_df = columns_df.join(counts_df, _COLUMN, "left").fillna(0, "value_count")
    columns_df = materialize_statistics(
        columns_df.withColumn("null_count", expr("int(rows_after - value_count)"))
    )
    values_to_profile_df = values_df.join(
        broadcast_if_small(materialize_statistics(columns_df.filter("null_count > 0"))),
        _COLUMN,
        "left_semi",
    )
    distinct_df = values_to_profile_df.groupBy(*_COLUMN, "cell", "hidden").agg(
        expr("count(*) AS frequency")
    )
    distinct_df = stage(
        distinct_df.withColumns(
            {"is_number": _cell_as_number().isNotNull(), "date": _cell_as_date()}
        )
    )
    stats_df = distinct_df.groupBy(_COLUMN).agg(
        expr("count(*) AS distinct_count"),
        expr("sum(if(is_number, frequency, 0)) AS number_count"),
        expr("min_by(cell, struct(-frequency, cell)) AS mode"),
    )
    format_counts = distinct_df.filter("date.time IS NOT NULL").groupBy(
        *_COLUMN, "date.layout_no"
    )
    format_counts = format_counts.agg(
        expr("sum(frequency) AS date_count"),
        expr("any(date.time != date(date.time)) AS timed"),
    )
    best_format_df = format_counts.groupBy(_COLUMN).agg(
        expr("max(struct(date_count, -layout_no, layout_no, timed)) AS best")
    )
    best_format_df = best_format_df.select(
        *_COLUMN, "best.date_count", "best.layout_no", "best.timed"
    )

    stats = expr(
        "struct(keywords AS name, null_count, value_count, distinct_count, number_count, date_count)"
    )
    profiled_df = columns_df.join(stats_df, _COLUMN, "left").join(
        best_format_df, _COLUMN, "left"
    )
    planned_df = materialize_statistics(
        profiled_df.withColumn("action", rules.action(stats))
    )
    numeric_columns_df = broadcast_if_small(
        materialize_statistics(planned_df.filter(col("action") == FILL_MEDIAN))
    )
    medians_df = _medians(
        values_df.join(numeric_columns_df, _COLUMN, "left_semi").withColumn(
            "value", _cell_as_number()
        )
    )
    planned_df = planned_df.withColumn(
        "fill_text", fill_text(col("action"), col("mode"))
    )
    return materialize_statistics(planned_df.join(medians_df, _COLUMN, "left"))


def _fill_missing_values(cells_df: DataFrame) -> DataFrame:
    """Compute the imputed ``text``, ``number`` or ``time`` of cells already joined to their column's planned action."""
    is_date = coalesce(col("action").isin(FILL_DATES, PARSE_DATES), lit(False))
    non_dates_df = cells_df.filter(~is_date).withColumns(
        {
            "text": expr(
                "if(action IS NULL OR fill_text IS NOT NULL, coalesce(cell, fill_text), null)"
            ),
            "number": when(
                col("action") == FILL_MEDIAN, coalesce(_cell_as_number(), "fill_number")
            ),
        }
    )
    non_dates_df = non_dates_df.withColumn(
        "cell", coalesce("text", format_numbers(array("number"))[0])
    )

    dates_df = cells_df.filter(is_date).withColumn("date", _cell_as_date())
    time_sql = "if(date.layout_no = layout_no, date.time, null) AS time"
    dates_df = stage(
        dates_df.selectExpr(
            *_COLUMN, "row_no", "kept_no", "name", "action", "timed", time_sql
        )
    )
    first_dates_df = materialize_statistics(
        dates_df.dropna(subset="time")
        .groupBy(_COLUMN)
        .agg(min_by("time", "row_no").alias("earliest"))
    )
    dates_df = Scan.by_number(_COLUMN, "row_no").last_before(
        dates_df, "earlier", col("time")
    )
    fill_time = when(col("action") == FILL_DATES, coalesce("earlier", "earliest"))
    dates_df = dates_df.join(
        broadcast_if_small(first_dates_df), _COLUMN, "left"
    ).withColumn("time", coalesce("time", fill_time))
    dates_df = dates_df.withColumn(
        "cell", expr("if(timed, string(time), string(date(time)))")
    )
    filled_df = non_dates_df.unionByName(dates_df, allowMissingColumns=True)
    return filled_df.select(
        *_ROW,
        col("kept_no").alias("column_no"),
        "name",
        "cell",
        "text",
        "number",
        "time",
    )


def clean_long_tables(
    tables_df: DataFrame, cells_df: DataFrame, rules: MissingValueRules
) -> tuple[DataFrame, DataFrame]:
    """Apply the ``clean_inline_tables`` steps to the output of :func:`prepare_table_metadata` and :func:`stage_cells`.

    Null cells may be omitted if every row has at least one cell. Omitted cells are only generated for retained columns.
    Returns the tables, with ``rows_after``, ``actions`` and the retained ``names``, and all retained cells, with
    their column's ``name`` and new position, their ``text``, ``number`` or ``time``, and its string form ``cell``.
    """
    retained_rows_df = stage(_rows_with_target(tables_df, cells_df))
    values_df = cells_df.dropna(subset="cell").join(retained_rows_df, _ROW, "left_semi")
    rows_after_df = materialize_statistics(
        retained_rows_df.groupBy("table_id").agg(expr("count(*) AS rows_after"))
    )
    names_df = _explode_cells(
        tables_df.withColumn("both", arrays_zip("names", "keywords")), "both"
    )
    names_df = names_df.selectExpr(*_COLUMN, "value.names AS name", "value.keywords")
    columns_df = _plan_column_actions(
        names_df.join(rows_after_df, "table_id"), values_df, rules
    )

    new_column_no = row_number().over(
        Window.partitionBy("table_id").orderBy("column_no")
    )
    retained_columns_df = materialize_statistics(
        columns_df.filter(_IS_KEPT).withColumn("kept_no", new_column_no)
    )
    cell_keys_df = retained_rows_df.join(
        broadcast_if_small(materialize_statistics(retained_columns_df.select(_COLUMN))),
        "table_id",
    )
    # Force a sort-merge join: cells compress so well that their file size could trigger an automatic broadcast.
    dense_cells_df = cell_keys_df.join(
        values_df.hint("merge"), [*_ROW, "column_no"], "left"
    )
    filled_df = _fill_missing_values(
        dense_cells_df.join(broadcast_if_small(retained_columns_df), _COLUMN)
    )

    actions_df = _collect_columns_per_table(
        columns_df, "name", "action", "null_count", "fill_text", "fill_number"
    )
    rows_before_df = cells_df.groupBy("table_id").agg(
        F.max("row_no").alias("rows_before")
    )
    summary_df = (
        tables_df.join(actions_df, "table_id")
        .join(rows_after_df, "table_id")
        .join(rows_before_df, "table_id")
    )
    summary_df = summary_df.withColumnRenamed("columns", "table").withColumn(
        "_target", expr("get(names, target_no - 1)")
    )
    summary_df = summary_df.withColumn(
        "_dropped_rows", expr("int(rows_before - rows_after)")
    )
    retained_names = expr(f"filter(table, c -> c.{_IS_KEPT}).name AS names")
    return (
        materialize_statistics(
            summary_df.select(
                "table_id",
                "rows_after",
                retained_names,
                cleaning_actions().alias("actions"),
            )
        ),
        filled_df,
    )


def column_statistics(cells_df: DataFrame) -> DataFrame:
    """Summarize the cells from :func:`clean_long_tables` as ``table_id, statistics``, with one element per column."""
    stats_df = cells_df.groupBy(*_COLUMN, "name").agg(
        expr("int(count(cell)) AS value_count"),
        expr("if(min(number) = max(number), min(number), avg(number)) AS mean"),
        expr("stddev_samp(number) AS std"),
        expr("min(number) AS min"),
        expr("max(number) AS max"),
        expr("string(min(time)) AS earliest"),
        expr("string(max(time)) AS latest"),
    )
    frequencies_df = (
        cells_df.dropna(subset="text")
        .groupBy(*_COLUMN, "text")
        .agg(expr("int(count(*)) AS frequency"))
    )
    string_stats_df = frequencies_df.groupBy(_COLUMN).agg(
        expr("int(count(*)) AS distinct_count"),
        expr(
            "min_by(struct(frequency, text AS value), struct(-frequency, text)) AS top"
        ),
    )
    numbers_df = cells_df.selectExpr(*_COLUMN, "number AS value").filter(
        "value IS NOT NULL"
    )
    quartiles_df = exact_quantiles(numbers_df, _COLUMN, QUARTILES).drop("value_count")
    columns_df = stats_df.join(string_stats_df, _COLUMN, "left").join(
        quartiles_df, _COLUMN, "left"
    )
    stats_sql = """struct(name AS column, value_count, distinct_count, top, mean, std,
        min, array(q1, median, q3) AS quartiles, max, earliest, latest)"""
    return columns_df.groupBy("table_id").agg(
        collect_sorted("column_no", expr(stats_sql)).alias("statistics")
    )


def cells_to_csv(tables_df: DataFrame, cells_df: DataFrame) -> DataFrame:
    """Serialize tables to CSV as ``table_id, part_no, content``, with ``names`` as the header. Null cells may be omitted."""
    headers_df = _numbered_names(tables_df).selectExpr(
        "table_id", "0 AS row_no", "column_no", "name AS cell"
    )
    rows = headers_df.unionByName(cells_df.select(headers_df.columns)).groupBy(_ROW)
    rows = rows.agg(expr("sort_array(collect_list(struct(column_no, cell))) AS fields"))
    column_counts_df = broadcast_if_small(
        materialize_statistics(tables_df.selectExpr("table_id", "size(names) AS width"))
    )
    delimiters_sql = (
        "repeat(',', field.column_no - coalesce(get(fields, no - 1).column_no, 1))"
    )
    fields_sql = f"transform(fields, (field, no) -> concat_ws('', {delimiters_sql}, {csv_cell('field.cell', 'width')}))"
    line_sql = f"concat_ws('', {fields_sql}, repeat(',', width - element_at(fields, -1).column_no))"
    return lines_to_parts(
        rows.join(column_counts_df, "table_id").withColumn("line", expr(line_sql)),
        "table_id",
    )
