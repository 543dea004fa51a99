"""String expressions that handle all Unicode whitespace. Spark's built-in ``trim`` only removes ASCII spaces."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    get,
    lit,
    lower,
    nullif,
    regexp_extract_all,
    regexp_replace,
    translate,
    trim,
)

# Code points with the Unicode White_Space property.
_SPACES = [
    *range(0x09, 0x0E),
    0x20,
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
WHITE_SPACE = "".join(map(chr, _SPACES))


def strip(text: Column | str) -> Column:
    """Remove leading and trailing whitespace."""
    return btrim(text, lit(WHITE_SPACE))


def collapse_whitespace(text: Column | str) -> Column:
    """Collapse each run of whitespace to a single space and trim the result."""
    return trim(regexp_replace(text, r"(?U)\s+", " "))


def empty_to_null(text: Column | str) -> Column:
    """Replace empty strings with null."""
    return nullif(text, lit(""))


def null_to_empty(text: Column | str) -> Column:
    """Replace nulls with empty strings."""
    return coalesce(text, lit(""))


def is_blank(text: Column | str) -> Column:
    """Check whether the text is null, empty or only whitespace."""
    return ~null_to_empty(text).rlike(r"(?U)\S")


def squash(name: Column | str) -> Column:
    """Normalise a name for keyword matching by lowercasing it and removing underscores and spaces."""
    return translate(lower(name), "_ ", "")


def text_array(texts: Iterable[str]) -> str:
    """Build a SQL array of string literals."""
    literals = (
        "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'" for text in texts
    )
    return f"CAST(array({', '.join(literals)}) AS array<string>)"


def contains_any_sql(text: str, words: Iterable[str]) -> str:
    """Build a SQL predicate that checks whether the expression ``text`` contains any of the literal ``words``."""
    return f"exists({text_array(words)}, word -> contains({text}, word))"


def first_match(text: Column | str, pattern: str) -> Column:
    """Extract the first capture group of the first regex match, or null if there is no match."""
    return get(regexp_extract_all(text, lit(pattern)), 0)


def concat_text(*parts: Column | str) -> Column:
    """Concatenate columns and string literals. The result is null if any input is null."""
    return concat(*map(lit, parts))
