"""Parsing, profiling and imputation helpers. A table is a dict mapping column names to lists of values."""

import datetime
import re
import statistics
from collections import Counter

from pandas._libs.parsers import STR_NA_VALUES

DATE_FORMATS = [
    "%Y-%m-%d",
    "%Y-%m-%d %H:%M:%S",
    "%Y-%m-%dT%H:%M:%S",
    "%Y/%m/%d",
    "%Y.%m.%d",
    "%m/%d/%Y",
    "%Y%m%d",
]
ID_LIKE = "id|index|no|number|seq|code|cd|key|serial|address|region|주소|지역|시도|시군구|법정동|행정동|코드|번호|식별"
TARGET_LIKE = (
    "^y$|target|label|class|outcome|result|status|flag|return|churn|survived|disease|default|fraud|success|price|"
    "amount|sales|revenue|score|rating|value"
)
CSV_CELL = re.compile(r'(?:"((?:[^"]|"")*+)"|(?!"))([^,\r\n]*)(,|\r\n?|\n|\Z)')


def drop_nulls(values):
    return [value for value in values if value is not None]


def median(values):
    return float(statistics.median(drop_nulls(values))) if drop_nulls(values) else None


def fill_nulls(values, fill_value):
    return [fill_value if value is None else value for value in values]


def squash(name):
    return re.sub("[_ ]", "", name.lower())


def number(cell):
    is_number = cell is not None and re.fullmatch(
        r"[+-]?(\d+\.?\d*|\.\d+)(e[+-]?\d+)?", cell.strip(), re.A | re.I
    )
    return float(cell) if is_number else None


def parse_formatted_number(cell):
    return (
        None
        if cell is None
        else number(re.sub(r"(?s)\[.*?\]|[,%]", "", cell).replace("−", "-"))
    )


def is_numeric_column(cells):
    return None not in map(number, drop_nulls(cells))


def _parse_timestamp(cell, fmt):
    try:
        timestamp = datetime.datetime.strptime(cell.strip(), fmt)
    except ValueError:
        return None
    return (
        timestamp
        if timestamp.strftime(fmt.replace("%Y", f"{timestamp.year:04}")) == cell.strip()
        else None
    )


def dates(cells):
    """Parse the cells as timestamps using the date format that matches the most cells."""
    candidates = {cell for cell in drop_nulls(cells) if cell.strip()[:1].isdigit()}
    lookups = [
        {cell: _parse_timestamp(cell, fmt) for cell in candidates}
        for fmt in DATE_FORMATS
    ]
    return max(
        ([lookup.get(cell) for cell in cells] for lookup in lookups),
        key=lambda parsed: len(drop_nulls(parsed)),
    )


def read_csv(text, max_rows=None):
    rows, fields, row_start, position = [], [], 0, 0
    while (position < len(text) or fields) and (
        max_rows is None or len(rows) <= max_rows
    ):
        cell_match = CSV_CELL.match(text, position)
        if cell_match is None:
            return None
        fields.append((cell_match[1] or "").replace('""', '"') + cell_match[2])
        position = cell_match.end()
        if cell_match[3] != ",":
            rows += [fields] if text[row_start:position].strip() else []
            fields, row_start = [], position
    if not rows or max(map(len, rows)) > len(rows[0]):
        return None
    header = [name or f"Unnamed: {index}" for index, name in enumerate(rows[0])]
    return {
        f"{name}.{header[:index].count(name)}".removesuffix(".0"): [
            row[index] if index < len(row) and row[index] not in STR_NA_VALUES else None
            for row in rows[1:]
        ]
        for index, name in enumerate(header)
    }


def count_rows(table):
    return len(next(iter(table.values()), []))


def select_rows(table, indexes):
    return {
        name: [values[index] for index in indexes] for name, values in table.items()
    }


def distinct_row_indexes(columns):
    return sorted(
        {row: index for index, row in reversed(list(enumerate(zip(*columns))))}.values()
    )


def infer_column_type(cells):
    """Infer whether a text column is numeric, date or categorical, and return its kind and parsed values."""
    numbers = [parse_formatted_number(cell) for cell in cells]
    if len(drop_nulls(numbers)) * 10 >= len(cells) * 6:
        return "numeric", numbers
    timestamps = dates(cells)
    return (
        ("date", timestamps)
        if len(drop_nulls(timestamps)) * 10 >= len(cells) * 6
        else ("categorical", cells)
    )


def profile(typed_columns):
    """Return a profile for each column of ``{name: (kind, values)}``, including its role and target score."""
    profiles = []
    for position, (name, (kind, values)) in enumerate(typed_columns.items(), start=1):
        n_rows = len(values)
        n_distinct = len(set(drop_nulls(values)))
        normalized_name = squash(name)
        is_id = (
            n_distinct >= 10 and n_distinct * 10 >= n_rows * 7
            if normalized_name.endswith(("id", "no"))
            else n_distinct == n_rows > 20
        )
        role = (
            "identifier"
            if is_id or normalized_name in "id idx index no number seq".split()
            else "constant" if n_distinct < 2 else kind
        )
        task = (
            "regression"
            if kind == "numeric" and (n_distinct > 10 or n_distinct * 5 > n_rows)
            else "classification"
        )
        score = (
            8
            if re.search(TARGET_LIKE, normalized_name)
            else -4 * (n_distinct * 5 > n_rows * 4)
        )
        score += (
            5
            if n_distinct == 2
            else (
                2
                if task == "regression"
                else 3 * (n_distinct <= min(20, max(3, n_rows // 3)))
            )
        )
        score += 2 * (position == len(typed_columns))
        profiles.append(
            {
                "column_name": name,
                "position": position,
                "kind": kind,
                "role": role,
                "task": task,
                "score": score,
            }
            | {"null_count": values.count(None), "distinct_count": n_distinct}
        )
    return profiles


def rank_target_candidates(profiles):
    candidates = [
        column
        for column in profiles
        if column["role"] in ("numeric", "categorical") and column["score"] > 0
    ]
    return sorted(candidates, key=lambda column: -column["score"])[:8]


def handle_missing_values(name, values):
    """Apply the missing-value rules to one column and return (action, fill value, resulting values)."""
    non_null = drop_nulls(values)
    if len(non_null) == len(values):
        return None, None, values
    if len(non_null) * 10 <= len(values) * 3:
        return "drop_column", None, None
    is_text = isinstance(non_null[0], str)
    timestamps = (
        dates(values)
        if is_text
        else values if isinstance(non_null[0], datetime.datetime) else []
    )
    if len(drop_nulls(timestamps)) * 10 >= len(non_null) * 6:
        last_valid = drop_nulls(timestamps)[0]
        return (
            "datetime_ffill_bfill",
            None,
            [last_valid := timestamp or last_valid for timestamp in timestamps],
        )
    if (
        re.search(ID_LIKE, re.sub("[_-]", "", name.lower()))
        or len(set(non_null)) * 20 >= len(non_null) * 19 >= 380
    ):
        return (
            "fill_identifier_unknown",
            "Unknown",
            [str(value) for value in fill_nulls(values, "Unknown")],
        )
    numbers = [number(value) for value in values] if is_text else values
    if len(drop_nulls(numbers)) * 10 >= len(non_null) * 8:
        return (
            "fill_numeric_median",
            median(numbers),
            [float(value) for value in fill_nulls(numbers, median(numbers))],
        )
    mode = Counter(sorted(non_null)).most_common(1)[0][0]
    return "fill_categorical_mode", mode, fill_nulls(values, mode)


def pick(row, *names):
    return {name: row[name] for name in names}
