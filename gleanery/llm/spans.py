"""Utilities for merging, removing and replacing text ranges."""

from collections.abc import Iterable

from pyspark.sql import Column

from gleanery.functions.batched import map_rows

RANGES_TYPE = "array<struct<start: int, end: int>>"


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge overlapping or adjacent ranges and return them in sorted order. Ends are exclusive."""
    merged = []
    for start, end in sorted(ranges):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def merge_ranges_column(ranges: Column | str) -> Column:
    """Apply :func:`merge_ranges` to a column of type ``RANGES_TYPE``."""
    return map_rows(
        lambda spans: merge_ranges((span["start"], span["end"]) for span in spans),
        RANGES_TYPE,
        ranges,
    )


def replace_ranges(text: str, replacements: Iterable[tuple[int, int, str]]) -> str:
    """Replace each range of code points. Overlapping ranges are merged and use the first range's replacement."""
    parts, cursor = [], 0
    for start, end, replacement in sorted(replacements):
        if start >= cursor:
            parts += text[cursor:start], replacement
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]
