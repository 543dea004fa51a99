"""Parse large CSV text in parallel, even when quoted fields contain line breaks.

The input is split into parts at line boundaries. A part alone does not show whether it starts inside a quoted field, so
its final quote state is computed for both cases: each part preserves, flips or resets the incoming state. A prefix
scan over these transitions resolves each part's actual state. If a part starts mid-record, the remainder of that
record is moved to the part where the record began.
"""

from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    expr,
    left,
    length,
    max_by,
    struct,
    when,
)

from gleanery.execution import coalesce_if_tiny, join_large, stage
from gleanery.functions.batched import flat_map_rows, map_rows
from gleanery.functions.parts import collect_sorted
from gleanery.functions.running import Scan
from gleanery.functions.text import first_match, text_array
from gleanery.sources.csv_text import NULL_TOKENS, read_records, unique_names

# A field is quoted only if it starts with a quote. Text after the closing quote belongs to the same field.
_AFTER_OPENING_QUOTE = r'(?:[^"]++|"")*+"[^,\r\n]*+'
_CELL = rf'(?>"{_AFTER_OPENING_QUOTE}|[^",\r\n][^,\r\n]*+|)'
ANY_RECORD = rf"{_CELL}(?:,{_CELL})*+"
_ENDS_OUTSIDE_QUOTES = rf"(?:[,\r\n]{_CELL})*+\z"

_PART_KEY_COLUMNS = ["table_id", "span", "part_no"]
_TEXT_ORDER_SCAN = Scan(["table_id"], "span", "part_no")


class CsvTables(NamedTuple):
    """Parsed tables: unique column names as ``table_id, cells``, and 1-based rows as ``table_id, row_no, cells``."""

    headers: DataFrame
    rows: DataFrame


def _compute_quote_states(parts: DataFrame) -> DataFrame:
    """Flag parts that end inside quotes. If one starts inside, its first ``head_length`` chars belong to ``owner``."""
    text = col("content")
    head = first_match(
        "content", rf"\A({_AFTER_OPENING_QUOTE}(?:,{_CELL})*+(?:[\r\n]|\z))"
    )
    transitions = parts.select(
        *_PART_KEY_COLUMNS,
        (~text.rlike(rf"\A{_CELL}{_ENDS_OUTSIDE_QUOTES}")).alias("from_outside"),
        (~text.rlike(rf"\A{_AFTER_OPENING_QUOTE}{_ENDS_OUTSIDE_QUOTES}")).alias(
            "from_inside"
        ),
        length(head).alias("head_length"),
        length(text).alias("length"),
    )
    scan = _TEXT_ORDER_SCAN
    flips = expr("int(from_outside AND NOT from_inside)")
    scanned = scan.sum_before(coalesce_if_tiny(stage(transitions)), "flips", flips)
    reset = expr("if(from_outside = from_inside, int(from_inside) + flips, null)")
    scanned = scan.last_before(scanned, "reset", reset)
    scanned = scanned.withColumn(
        "begins_inside", expr("(zeroifnull(reset) + flips) % 2 = 1")
    )
    has_record_start = expr("NOT begins_inside OR head_length IS NOT NULL")
    return scan.last_before(
        scanned, "owner", when(has_record_start, struct("span", "part_no"))
    ).selectExpr(
        *_PART_KEY_COLUMNS,
        "if(begins_inside, from_inside, from_outside) AS ends_inside",
        "if(begins_inside, coalesce(head_length, length), null) AS head_length",
        "owner",
    )


def align_parts_to_records(parts: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Align materialized ``table_id, span, part_no, content`` parts to record boundaries.

    Returns the aligned parts and the ``table_id`` of each input excluded because it ends inside a quoted field.
    """
    states = stage(_compute_quote_states(parts))
    sort_key = struct("span", "part_no")
    final_states = states.groupBy("table_id").agg(
        max_by("ends_inside", sort_key).alias("is_open")
    )
    unclosed = stage(final_states.filter("is_open").select("table_id"))
    valid_parts = join_large(parts, unclosed, "table_id", "left_anti")
    parts_with_state = join_large(
        valid_parts, states.dropna(subset="head_length"), _PART_KEY_COLUMNS, "left"
    )
    remainders = parts_with_state.dropna(subset="head_length").groupBy(
        "table_id", "owner"
    )
    remainders = remainders.agg(
        concat_ws("", collect_sorted(sort_key, left("content", "head_length"))).alias(
            "rest"
        )
    )
    joined = join_large(
        parts_with_state,
        stage(remainders.select("table_id", "owner.*", "rest")),
        _PART_KEY_COLUMNS,
        "left",
    )
    content = (
        "concat_ws('', substr(content, zeroifnull(head_length) + 1), rest) AS content"
    )
    return joined.selectExpr(*_PART_KEY_COLUMNS, content), unclosed


def _parse_part_records(
    table_id: int, part_no: int, content: str
) -> Iterator[tuple[int, tuple]]:
    for index, cells in enumerate(read_records(content)):
        yield len(cells) + sum(map(len, cells)), (
            table_id,
            part_no,
            index,
            len(cells),
            cells,
        )


def parse_parts(parts: DataFrame) -> CsvTables:
    """Parse materialized ``table_id, part_no, content`` parts into the same cells as ``parse_csv`` on the full text.

    Inputs with no header, an unclosed quote or a row with more fields than the header are dropped.
    """
    scan = Scan.by_number(["table_id"], "part_no")
    aligned, _ = align_parts_to_records(parts.withColumn("span", expr(scan.span)))
    schema = "table_id bigint, part_no int, index int, width int, cells array<string>"
    records = stage(
        flat_map_rows(
            aligned.select("table_id", "part_no", "content"),
            _parse_part_records,
            schema,
        )
    )

    counts = records.groupBy("table_id", "part_no").agg(
        expr("count(*) AS count"), expr("max(width) AS widest")
    )
    counts = stage(scan.sum_before(counts, "records_before", col("count")))
    numbered = join_large(
        records,
        counts.select("table_id", "part_no", "records_before"),
        ["table_id", "part_no"],
    )
    max_widths = counts.groupBy("table_id").agg(F.max("widest").alias("width"))
    headers = numbered.filter("records_before = 0 AND index = 0").join(
        max_widths, ["table_id", "width"]
    )
    headers = stage(
        headers.select(
            "table_id", map_rows(unique_names, "array<string>", "cells").alias("cells")
        )
    )

    rows = join_large(
        numbered, headers.selectExpr("table_id", "size(cells) AS names"), "table_id"
    )
    values = f"transform(cells, cell -> if(array_contains({text_array(sorted(NULL_TOKENS))}, cell), null, cell))"
    padded = f"concat({values}, array_repeat(string(null), names - width)) AS cells"
    rows = rows.selectExpr("table_id", "int(records_before + index) AS row_no", padded)
    return CsvTables(headers, rows.filter("row_no > 0"))
