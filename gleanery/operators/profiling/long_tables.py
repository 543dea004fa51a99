"""Infer column types and roles for CSV documents that are too large for an inline table.

All documents are processed together and every statistic is aggregated by document and column, so no single task limits
the number or size of documents. Types are inferred from each column's distinct raw values, each parsed once.
"""

from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bool_and,
    col,
    expr,
    posexplode,
    size,
    struct,
    when,
    zip_with,
)

from gleanery.execution import (
    broadcast_if_small,
    join_large,
    materialize_statistics,
    stage,
)
from gleanery.functions import arrays
from gleanery.functions.inline_tables import format_numbers
from gleanery.functions.parsing import (
    parse_formatted_number,
    is_plain_number,
    recognise_date,
)
from gleanery.functions.parts import collect_sorted
from gleanery.operators.cleaning.coercion import MIN_PARSED_SHARE
from gleanery.operators.cleaning.inline import is_impossible_zero_column, is_heart_table
from gleanery.operators.profiling import roles
from gleanery.sources.csv_ranges import CsvTables

COLUMN_KEYS = ["document_id", "position"]
ROWS_PER_BLOCK = 1_000


def join_metadata(
    rows: DataFrame, metadata: DataFrame, join_key: str | list[str] = "document_id"
) -> DataFrame:
    """Join rows to per-document or per-column metadata, broadcasting the metadata if it is small enough."""
    return rows.join(broadcast_if_small(materialize_statistics(metadata)), join_key)


def explode_column_numbers(rows: DataFrame, array_column: str = "numbers") -> DataFrame:
    """Explode ``array_column`` into ``document_id, position, value`` rows, dropping nulls."""
    cells = rows.select("document_id", posexplode(array_column)).filter(
        "col IS NOT NULL"
    )
    return cells.selectExpr("document_id", "pos + 1 AS position", "col AS value")


def _parse_cell(cell: Column, reading: Column) -> Column:
    """Parse a cell into ``struct<number, text>``. The text is canonical, or null if invalid for the column type."""

    def format_datetime(date: Column) -> Column:
        text = when(reading["is_timed"], date["time"].cast("string"))
        text = text.otherwise(date["time"].cast("date").cast("string"))
        return when(date["layout_no"] == reading["layout_no"], text)

    def with_text(number: Column) -> Column:
        text = when(reading["kind"] == roles.NUMERIC, format_numbers(array(number))[0])
        text = text.when(
            reading["kind"] == roles.DATE,
            arrays.bind(recognise_date(cell), format_datetime),
        ).otherwise(cell)
        return struct(number.alias("number"), text.alias("text"))

    # Adding zero normalizes -0.0 to 0.0.
    return arrays.bind(
        when(reading["kind"] == roles.NUMERIC, parse_formatted_number(cell) + 0.0),
        with_text,
    )


class LongTables:
    """Parsed tables of large or multipart CSV documents. Each view is computed on first access and cached."""

    def __init__(self, parsed: CsvTables, documents: DataFrame) -> None:
        self._headers, self._rows = (
            table.withColumnRenamed("table_id", "document_id") for table in parsed
        )
        self._documents = documents

    @cached_property
    def named(self) -> DataFrame:
        """``document_id, title, display_name`` of non-empty documents, with a ``table`` of column names only."""
        headers = self._headers.join(
            self._rows.filter("row_no = 1"), "document_id", "left_semi"
        )
        names = headers.selectExpr(
            "document_id",
            "transform(cells, name -> named_struct('name', name)) AS table",
        )
        return materialize_statistics(
            join_large(
                self._documents.select("document_id", "title", "display_name"),
                names,
                "document_id",
            )
        )

    @cached_property
    def _spellings(self) -> DataFrame:
        cells = self._rows.select("document_id", posexplode("cells"))
        grouped_cells = cells.groupBy(
            "document_id", expr("pos + 1 AS position"), expr("col AS cell")
        )
        return stage(grouped_cells.agg(expr("count(*) AS frequency")))

    @cached_property
    def _readings(self) -> DataFrame:
        """Each column's inferred type (``reading``): its kind and, for dates, the format and a time-of-day flag."""
        cell = col("cell")
        parsed = self._spellings.withColumns(
            {"number": parse_formatted_number(cell), "date": recognise_date(cell)}
        )
        format_stats = parsed.groupBy(*COLUMN_KEYS, "date.layout_no").agg(
            expr("sum(frequency) AS cells"),
            expr("sum(nvl2(number, frequency, 0)) AS numbers"),
            expr("sum(nvl2(date.time, frequency, 0)) AS dates"),
            expr("any(date.time != date(date.time)) AS is_timed"),
            bool_and(is_plain_number(cell)).alias("is_plain"),
        )
        kind_sql = f"""CASE
            WHEN every(is_plain) IS NOT FALSE OR sum(numbers) / sum(cells) >= {MIN_PARSED_SHARE}D THEN '{roles.NUMERIC}'
            WHEN max(dates) / sum(cells) >= {MIN_PARSED_SHARE}D THEN '{roles.DATE}'
            ELSE '{roles.CATEGORICAL}'
        END"""
        type_sql = f"struct({kind_sql} AS kind, max_by(layout_no, dates) AS layout_no, max_by(is_timed, dates) AS is_timed)"
        return materialize_statistics(
            format_stats.groupBy(COLUMN_KEYS).agg(expr(type_sql).alias("reading"))
        )

    @cached_property
    def values(self) -> DataFrame:
        """``document_id, position, kind, number, text, frequency`` for each distinct value, including null."""
        raw_values = self._spellings.join(
            broadcast_if_small(self._readings), COLUMN_KEYS
        )
        typed_values = raw_values.withColumn(
            "typed", _parse_cell(col("cell"), col("reading"))
        )
        value_counts = typed_values.groupBy(*COLUMN_KEYS, "reading.kind", "typed").agg(
            expr("sum(frequency) AS frequency")
        )
        return stage(value_counts.select(*COLUMN_KEYS, "kind", "typed.*", "frequency"))

    @cached_property
    def columns(self) -> DataFrame:
        """One row per column with the ``name, stats, role`` of a classified inline column, plus extra statistics.

        The ``numbers`` and ``times`` arrays hold only the minimum and maximum.
        """
        time_sql = f"if(kind = '{roles.DATE}', CAST(text AS timestamp_ntz), null)"
        mean_sql = (
            "try_divide(sum(number * frequency), sum(nvl2(number, frequency, 0)))"
        )
        column_stats = self.values.groupBy(*COLUMN_KEYS, "kind").agg(
            expr("sum(frequency) AS row_count"),
            expr("sum(nvl2(text, frequency, 0)) AS value_count"),
            expr("count(text) AS distinct_count"),
            expr("min(nvl2(text, frequency, null)) AS smallest_class"),
            expr("sum(if(number = 0, frequency, 0)) AS zero_count"),
            expr(f"if(min(number) = max(number), min(number), {mean_sql}) AS mean"),
            expr(
                f"if(kind = '{roles.NUMERIC}', array(min(number), max(number)), null) AS numbers"
            ),
            expr(
                f"if(kind = '{roles.DATE}', array(min({time_sql}), max({time_sql})), null) AS times"
            ),
        )
        headers = self._headers.withColumns(
            {"is_heart": is_heart_table("cells"), "width": size("cells")}
        )
        headers = headers.select(
            "document_id", "is_heart", "width", posexplode("cells").alias("pos", "name")
        )
        stats_sql = """struct(name AS column_name, position, kind, position = width AS is_last,
            row_count, value_count, distinct_count)"""
        columns = headers.withColumn("position", expr("pos + 1")).join(
            column_stats, COLUMN_KEYS
        )
        return materialize_statistics(
            columns.withColumn("stats", expr(stats_sql)).select(
                *(
                    *COLUMN_KEYS,
                    "name",
                    "stats",
                    "numbers",
                    "times",
                    "mean",
                    "smallest_class",
                    "zero_count",
                ),
                roles.role(col("stats")).alias("role"),
                (is_impossible_zero_column(col("name")) & col("is_heart")).alias(
                    "no_zeros"
                ),
            )
        )

    @cached_property
    def outlines(self) -> DataFrame:
        """:attr:`columns` collected into one ``table`` per ``document_id``, compatible with the inline table rules."""
        fields = struct(*self.columns.drop("document_id").columns)
        return materialize_statistics(
            self.columns.groupBy("document_id").agg(
                collect_sorted("position", fields).alias("table")
            )
        )

    @cached_property
    def rows(self) -> DataFrame:
        """Typed rows: ``document_id, row_no``, plus ``numbers`` and ``texts`` arrays with one element per column."""
        column_types = self._readings.groupBy("document_id").agg(
            collect_sorted("position", "reading").alias("readings")
        )
        parsed_cells = zip_with("cells", "readings", _parse_cell).alias("cells")
        typed_rows = stage(
            join_metadata(self._rows, column_types).select(
                "document_id", "row_no", parsed_cells
            )
        )
        return typed_rows.selectExpr(
            "document_id", "row_no", "cells.number AS numbers", "cells.text AS texts"
        )

    def in_blocks(self, documents: DataFrame) -> DataFrame:
        """Expand ``documents`` (one row per document) to one row per block of data rows, held in a typed ``table``."""
        grouped_rows = join_metadata(self.rows, documents).groupBy(
            *documents.columns, expr(f"row_no DIV {ROWS_PER_BLOCK}")
        )
        blocks = join_metadata(
            grouped_rows.agg(expr("collect_list(struct(numbers, texts)) AS block")),
            self.outlines,
        )
        table_sql = """transform(table, (c, no) -> named_struct(
            'name', c.name,
            'cells', transform(block, r -> r.texts[no]),
            'numbers', if(c.numbers IS NULL, null, transform(block, r -> r.numbers[no])),
            'times', CAST(null AS array<timestamp_ntz>)))"""
        return blocks.selectExpr(*documents.columns, f"{table_sql} AS table")
