"""Parse JSON and XML responses of unknown schema into records, inline tables or cells.

Spark's built-in readers need the path or row tag in advance and do not preserve key order, which matters here.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from gleanery.functions.batched import flat_map_rows, map_rows
from gleanery.functions.inline_tables import TABLE_TYPE
from gleanery.sources.record_streams import Record, stream_records

# An inline table stores all cells (records x fields) in one value, so larger tables are read as one row per cell.
MAX_TABLE_CELLS = 2_000_000

_CELL_OVERHEAD = 16


def _iter_table_records(body: bytes, response_format: str) -> Iterator[Record]:
    records = stream_records(body, response_format)
    if response_format == "json":
        return records
    return ({name: cell or None for name, cell in record.items()} for record in records)


def parse_table(
    body: bytes, response_format: str, max_cells: int = MAX_TABLE_CELLS
) -> tuple:
    """Return the row count, each column's name and null count, and the inline table.

    Above ``max_cells``, records are only counted and the table is None.
    """
    columns, non_null_counts, records, row_count = {}, Counter(), [], 0
    for row_count, record in enumerate(
        _iter_table_records(body, response_format), start=1
    ):
        columns |= record
        non_null_counts.update(
            [name for name, cell in record.items() if cell is not None]
        )
        if row_count * len(columns) <= max_cells:
            records.append(record)
    table = (
        [(name, [record.get(name) for record in records]) for name in columns]
        if len(records) == row_count
        else None
    )
    return (
        row_count,
        [(name, row_count - non_null_counts[name]) for name in columns],
        table,
    )


def _read_records(
    table_id: int, body: bytes | None, response_format: str
) -> Iterator[tuple[int, tuple]]:
    for record_no, record in enumerate(
        stream_records(body or b"", response_format), start=1
    ):
        size = sum(
            _CELL_OVERHEAD + len(name) + len(cell or "")
            for name, cell in record.items()
        )
        yield _CELL_OVERHEAD + size, (table_id, record_no, record)


def _read_cells(
    table_id: int, body: bytes, response_format: str
) -> Iterator[tuple[int, tuple]]:
    column_numbers: dict[str, int] = {}
    for row_no, record in enumerate(
        _iter_table_records(body, response_format), start=1
    ):
        cells = [
            (column_numbers.setdefault(name, len(column_numbers) + 1), cell)
            for name, cell in record.items()
        ]
        for column_no, cell in cells or [(1, None)]:
            yield _CELL_OVERHEAD + len(cell or ""), (table_id, row_no, column_no, cell)


def parse_response_records(responses_df: DataFrame, id_column: str) -> DataFrame:
    """Return the id, ``record_no`` and ``fields`` map of every record. Python workers emit size-bounded batches."""
    schema = f"{id_column} bigint, record_no int, fields map<string, string>"
    return flat_map_rows(
        responses_df.select(id_column, "body", "response_format"), _read_records, schema
    )


def parse_response_table(body: Column | str, response_format: Column | str) -> Column:
    """Parse a response into ``struct<row_count, fields, table>``, with columns in order of first appearance.

    ``fields`` has each column's ``name`` and ``null_count``; missing fields and empty XML elements are null. Above
    ``MAX_TABLE_CELLS`` the inline ``table`` is null; use :func:`parse_response_cells` to get the cells.
    """
    result_type = f"struct<row_count: int, fields: array<struct<name: string, null_count: int>>, table: {TABLE_TYPE}>"
    return map_rows(
        parse_table, result_type, body, response_format, lit(MAX_TABLE_CELLS)
    )


def parse_response_cells(responses_df: DataFrame, id_column: str) -> DataFrame:
    """Return the :func:`parse_response_table` tables as ``table_id, row_no, column_no, cell`` rows, numbered from 1.

    Missing fields produce no row, but a record with no fields produces a null cell in the first column.
    """
    schema = "table_id bigint, row_no int, column_no int, cell string"
    return flat_map_rows(
        responses_df.select(id_column, "body", "response_format"), _read_cells, schema
    )
