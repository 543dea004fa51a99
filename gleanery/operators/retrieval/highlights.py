"""Highlight retrieved passages in their source documents, including documents too long for a single value.

Text stored in parts is re-split into pages, which are highlighted in parallel. Each page boundary shifts forward to the
first offset that does not split a slice match. Adjacent pages overlap around the boundary, so they compute the same
offset independently.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, when

from gleanery.execution import join_large
from gleanery.functions.chunks import (
    MARK_CLOSE,
    MARK_OPEN,
    SLICE_LENGTH,
    evidence_slices,
    highlight_slices,
)
from gleanery.functions.parts import PART_CHARS, overlapping_blocks

# Maximum shift of a page boundary, in characters. Bounds the page size even if one line repeats indefinitely.
MAX_CUT_SHIFT = 1_000


def _select_evidence_slices(sources: DataFrame) -> DataFrame:
    return sources.select(
        "request_id", "document_id", evidence_slices("passages").alias("slices")
    )


def _apply_highlights(df: DataFrame, *extra_columns: str) -> DataFrame:
    return df.withColumn(
        "marked_text", highlight_slices("content", "slices")
    ).selectExpr(
        "request_id",
        "document_id",
        *extra_columns,
        f"(octet_length(marked_text) - octet_length(content)) DIV {len(MARK_OPEN + MARK_CLOSE)} AS mark_count",
        "marked_text",
    )


def _find_safe_split_offset(offset: int) -> Column:
    """Find the first offset in ``content``, from ``offset + SLICE_LENGTH``, that splits no match of ``slices``."""
    start = offset + SLICE_LENGTH
    context = "substr(content, place - length(piece) + 2, 2 * length(piece) - 2)"
    offset_if_safe = (
        f"if(exists(slices, piece -> contains({context}, piece)), null, place)"
    )
    offsets = f"sequence({start}, {start + MAX_CUT_SHIFT})"
    return expr(
        f"coalesce(aggregate({offsets}, int(null), (found, place) -> coalesce(found, {offset_if_safe})), {start})"
    )


def highlight_evidence(sources: DataFrame, documents: DataFrame) -> DataFrame:
    """Return each cited document's full text with the retrieved passages highlighted, and the highlight count."""
    return _apply_highlights(
        join_large(
            documents.select("document_id", "content"),
            _select_evidence_slices(sources),
            "document_id",
        )
    )


def highlight_pages(
    sources: DataFrame, parts: DataFrame, page_chars: int = PART_CHARS
) -> DataFrame:
    """Highlight documents stored in ``parts`` like :func:`highlight_evidence`, with one row per zero-based ``page_no``.

    Concatenating the pages in order gives the full highlighted document. A page boundary can split a match only if
    overlapping matches leave no gap for ``MAX_CUT_SHIFT`` characters, or a slice matches an earlier highlight's tag.
    No text is lost in either case.
    """
    if page_chars < MAX_CUT_SHIFT:
        raise ValueError(
            f"A page needs at least {MAX_CUT_SHIFT} characters, so that no cut can overtake the next."
        )
    cited_parts = join_large(
        parts, sources.select("document_id").distinct(), "document_id", "left_semi"
    )
    blocks = overlapping_blocks(
        cited_parts, "document_id", page_chars, MAX_CUT_SHIFT + 2 * SLICE_LENGTH
    )
    pages = join_large(
        blocks.withColumnRenamed("block_no", "page_no"),
        _select_evidence_slices(sources),
        "document_id",
    )
    start = when(col("page_no") > 0, _find_safe_split_offset(0)).otherwise(0)
    pages = pages.withColumns(
        {"start": start, "end": _find_safe_split_offset(page_chars)}
    )
    return _apply_highlights(
        pages.withColumn("content", expr("substr(content, start + 1, end - start)")),
        "page_no",
    )
