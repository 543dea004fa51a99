"""Parse CSV text stored in a column."""

import csv
import io
import itertools
from collections.abc import Iterator

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit

from gleanery.functions.batched import map_rows
from gleanery.functions.inline_tables import TABLE_TYPE
from gleanery.functions.text import WHITE_SPACE, first_match

# Strings parsed as null, matching the pandas defaults.
NULL_TOKENS = {
    "",
    "NA",
    "N/A",
    "n/a",
    "NULL",
    "null",
    "NaN",
    "nan",
    "-NaN",
    "-nan",
    "None",
    "<NA>",
    "#N/A",
    "#NA",
    "#N/A N/A",
    "1.#IND",
    "-1.#IND",
    "1.#QNAN",
    "-1.#QNAN",
}
_MAX_FIELD_SIZE = 2**31 - 1

_CELL = r'(?:"(?:[^"]++|"")*+"|[^",\r\n][^,\r\n]*+|)'
RECORD = f"{_CELL}(?:,{_CELL})*+"
_BLANK_LINES = rf"(?:[{WHITE_SPACE}]*[\r\n])?+"


def unique_names(header: list[str]) -> list[str]:
    """Build unique column names from a header: ``a,a,`` becomes ``a``, ``a.1`` and ``Unnamed: 2``."""
    base_names = [name or f"Unnamed: {index}" for index, name in enumerate(header)]
    reserved_names = set(base_names)
    suffixes: dict[str, Iterator[int]] = {}
    names = []
    for name in base_names:
        if name in suffixes:
            names.append(
                next(
                    candidate
                    for i in suffixes[name]
                    if (candidate := f"{name}.{i}") not in reserved_names
                )
            )
        else:
            suffixes[name] = itertools.count(1)
            names.append(name)
    return names


def read_records(text: str) -> Iterator[list[str]]:
    """Yield CSV records, skipping blank lines. A bare CR also ends a line. An unclosed quote raises ``csv.Error``."""
    last_line = None

    def iter_lines() -> Iterator[str]:
        nonlocal last_line
        for last_line in io.StringIO(text, newline=""):
            yield last_line
        last_line = None

    csv.field_size_limit(_MAX_FIELD_SIZE)
    for record in csv.reader(iter_lines()):
        if last_line is None:
            raise csv.Error("The text ends inside a quoted cell.")
        if len(record) > 1 or last_line.strip(WHITE_SPACE):
            yield record


def parse_csv(
    text: str, max_rows: int | None = None
) -> list[tuple[str, list[str | None]]] | None:
    """Return each column's name and cells, or None for a missing header, unclosed quote or row with too many fields."""
    records = read_records(text)
    try:
        header = next(records, None)
        rows = list(itertools.islice(records, max_rows))
    except csv.Error:
        return None
    if header is None or any(len(row) > len(header) for row in rows):
        return None
    columns = itertools.zip_longest(unique_names(header), *rows)
    return [
        (name, [None if cell in NULL_TOKENS else cell for cell in cells])
        for name, *cells in columns
    ]


def csv_table(text: Column | str, max_rows: int | None = None) -> Column:
    """Parse CSV text into an inline table, or null if it is malformed. Short rows are padded with nulls.

    With ``max_rows``, only the required lines are sent to Python, provided that they are well formed.
    """
    if max_rows is not None:
        text = coalesce(
            first_match(
                text, rf"\A((?:{_BLANK_LINES}{RECORD}[\r\n]){{{max_rows + 1}}})"
            ),
            text,
        )
    return map_rows(parse_csv, TABLE_TYPE, text, lit(max_rows).cast("int"))
