"""Parse numbers and dates from strings and format timestamps, independently of the session time zone."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    coalesce,
    expr,
    get,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    substring,
    translate,
    when,
)

from gleanery.functions.text import first_match

# Stricter than a cast, which also accepts '1d', '12f' and 'nan'.
PLAIN_NUMBER = (
    r"(?U)\A\s*+([+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?)\s*+\z"
)

# Supported date formats, in order of preference. No string matches more than one.
DATE_FORMATS = (
    "yyyy-MM-dd",
    "yyyy-MM-dd HH:mm:ss",
    "yyyy-MM-ddTHH:mm:ss",
    "yyyy/MM/dd",
    "yyyy.MM.dd",
    "MM/dd/yyyy",
    "yyyyMMdd",
)

_DATE_FIELD_PATTERNS = {
    "yyyy": "(?!0000)[0-9]{4}",
    "MM": "(?:0[1-9]|1[0-2])",
    "dd": "(?:0[1-9]|[12][0-9]|3[01])",
    "HH": "(?:[01][0-9]|2[0-3])",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
    ".": r"\.",
}


def null_if_starts_with_letter(name: str) -> Column:
    """Null out values of the named column that start with a letter, as a cheap prefilter for numbers and dates."""
    return expr(
        f"if({name} >= '가' OR {name} BETWEEN 'a' AND '{{' OR {name} >= 'A' AND {name} < '[', null, {name})"
    )


def is_plain_number(text: Column | str) -> Column:
    """Check whether the text is a decimal number with an optional sign and exponent."""
    return regexp_like(text, lit(PLAIN_NUMBER))


def plain_number(text: Column | str) -> Column:
    """Parse a plain number as a double, or return null if it is invalid."""
    return first_match(text, PLAIN_NUMBER).cast("double")


def strip_number_formatting(text: Column | str) -> Column:
    """Remove thousands separators and percent signs, and convert Unicode minus signs to ASCII."""
    return replace(
        replace(replace(text, lit(",")), lit("%")), lit("\N{MINUS SIGN}"), lit("-")
    )


def parse_formatted_number(text: Column) -> Column:
    """Parse a formatted number such as ``8,100[2]`` or ``35%`` (parsed as 35), or return null if it is invalid."""
    without_footnotes = when(
        text.contains("["), regexp_replace(text, r"\[[^\]]*+\]", "")
    )
    return plain_number(strip_number_formatting(coalesce(without_footnotes, text)))


def _date_format_regex(*formats: str) -> str:
    pattern = re.sub(
        r"yyyy|MM|dd|HH|mm|ss|\.",
        lambda field: _DATE_FIELD_PATTERNS[field[0]],
        "|".join(formats),
    )
    return rf"(?U)\A\s*+({pattern})\s*+\z"


def _date_rewrite_rule(date_format: str) -> tuple[str, str, str]:
    """Return the SQL function name and two arguments that rewrite a ``date_format`` string into a castable form."""
    match date_format:
        case "MM/dd/yyyy":
            return "regexp_replace", "(..)/(..)/(....)", "$3-$1-$2"
        case "yyyyMMdd":
            return "regexp_replace", "(....)(..)(..)", "$1-$2-$3"
        case _:
            return "replace", date_format[len("yyyy")], "-"


def parse_date(text: Column, date_format: str) -> Column:
    """Parse text in ``date_format``, one of ``DATE_FORMATS``, as a timestamp. Return null for an invalid date."""
    function_name, *args = _date_rewrite_rule(date_format)
    matched_text = first_match(text, _date_format_regex(date_format))
    return call_function(function_name, matched_text, *map(lit, args)).try_cast(
        "timestamp_ntz"
    )


def recognise_date(text: Column | str) -> Column:
    """Detect the date format and return ``struct<layout_no, layout, time>``, or null if not in ``DATE_FORMATS``.

    ``time`` is null if the text matches a format but is not a valid calendar date.
    """
    cast_sql = "try_cast({}(fitting, '{}', '{}') AS timestamp_ntz)"
    when_clauses = (
        f"WHEN fitting RLIKE r'{_date_format_regex(fmt)}' "
        f"THEN named_struct('layout_no', {i}, 'layout', '{fmt}', 'time', {cast_sql.format(*_date_rewrite_rule(fmt))})"
        for i, fmt in enumerate(DATE_FORMATS)
    )
    matches = regexp_extract_all(text, lit(_date_format_regex(*DATE_FORMATS)))
    return get(
        call_function(
            "transform", matches, expr(f"fitting -> CASE {' '.join(when_clauses)} END")
        ),
        0,
    )


def format_to_minute(timestamp: Column) -> Column:
    """Format a timestamp to minute precision, e.g. ``2025-01-31 06:00``."""
    return substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm"))


def run_stamp(timestamp: Column) -> Column:
    """Format a timestamp for use in file names, e.g. ``20250131_060000``."""
    return translate(
        substring(timestamp.cast("string"), 1, len("yyyy-MM-dd HH:mm:ss")), " -:", "_"
    )
