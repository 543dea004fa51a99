"""Split text into overlapping chunks, and build excerpts and highlights from retrieved chunks."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_remove,
    concat,
    concat_ws,
    flatten,
    format_string,
    length,
    lit,
    regexp_extract_all,
    regexp_replace,
    replace,
    substring,
    transform,
    when,
)

from gleanery.functions.text import concat_text, first_match, is_blank, strip

CHUNK_SIZE = 500
CHUNK_OVERLAP = 100
EXCERPT_LENGTH = 120
SLICE_LENGTH = 30
MIN_SLICE_LENGTH = 10
MARK_OPEN, MARK_CLOSE = "<mark>", "</mark>"

# Format string and matching regex for the marker line that starts each page of a PDF's text.
PAGE_MARKER_FORMAT = "[페이지 %02d]\n"
PAGE_MARKER = r"\[페이지 ([0-9]+)\]\n?"


def join_pages(pages: Column | str) -> Column:
    """Concatenate the non-blank pages, prefixing each with a marker that holds its original page number."""

    def add_page_marker(page: Column, index: Column) -> Column:
        return when(
            ~is_blank(page),
            concat(format_string(PAGE_MARKER_FORMAT, index + 1), strip(page)),
        )

    return array_join(transform(pages, add_page_marker), "\n\n")


def text_windows(
    text: Column | str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Split text into overlapping windows, stripping each one and dropping those left empty."""
    if not 0 <= overlap < size:
        raise ValueError("The overlap must be at least 0 and less than the chunk size.")
    # A single regex scan is linear in the text length; ``substring`` would rescan from the start for every window.
    windows = regexp_extract_all(
        text, lit(f"(?s)\\G(?=(.{{{overlap + 1},{size}}}+)).{{1,{size - overlap}}}+")
    )
    return array_remove(transform(windows, strip), "")


def split_into_chunks(
    text: Column | str, size: int = CHUNK_SIZE, overlap: int = CHUNK_OVERLAP
) -> Column:
    """Return the text as a single chunk if it fits, otherwise split it with :func:`text_windows`."""
    return when(length(text) <= size, array(text)).otherwise(
        text_windows(text, size, overlap)
    )


def strip_page_markers(body: Column | str) -> Column:
    """Remove page markers and surrounding whitespace from a chunk's body."""
    return strip(regexp_replace(body, PAGE_MARKER, ""))


def build_excerpt(body: Column | str) -> Column:
    """Build an excerpt from the start of a chunk, prefixed by its first page number, if any: ``page 03. ...abc...``."""
    page = regexp_replace(
        concat_text("0", first_match(body, PAGE_MARKER)), r"\A0+(?=..)", ""
    )
    excerpt = strip(substring(strip_page_markers(body), 1, EXCERPT_LENGTH))
    return concat_ws(
        "", concat_text("page ", page, ". "), concat_text("...", excerpt, "...")
    )


def evidence_slices(passages: Column | str) -> Column:
    """Split passages into short substrings for matching, since a passage may contain text absent from its document."""
    pattern = lit(f"(?s)\\G(.{{{SLICE_LENGTH}}})(?=.)")
    slices = transform(
        flatten(transform(passages, lambda text: regexp_extract_all(text, pattern))),
        strip,
    )
    return F.filter(slices, lambda snippet: length(snippet) >= MIN_SLICE_LENGTH)


def highlight_slices(content: Column | str, slices: Column | str) -> Column:
    """Wrap every occurrence of each slice in ``<mark>`` tags, applying the slices in order."""
    return aggregate(
        slices,
        content,
        lambda acc, snippet: replace(
            acc, snippet, concat_text(MARK_OPEN, snippet, MARK_CLOSE)
        ),
    )
