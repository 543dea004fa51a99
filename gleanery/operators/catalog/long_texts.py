"""Find keywords of any length in texts that are stored in parts, without putting a text together.

The texts are cut into blocks that overlap by the longest keyword, so each occurrence is whole in one block. With
wildcards, a keyword is a chain of pieces that may lie any distance apart. One pass per piece then finds the earliest
end of that piece behind the end of the one before, which loses no match.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, get, size

from gleanery.execution import join_large, stage
from gleanery.functions.parts import PART_CHARS, overlapping_blocks

KEYWORD_PAIR_KEY = ["document_id", "keyword"]

_PATTERN = r"r'(?s)\A.*?' || replace(regexp_replace(piece, r'[\p{Punct}&&[^_]]', r'\\$0'), '_', '.')"
_END_OF_PATTERN = f"nullif(length(regexp_extract(rest, {_PATTERN}, 0)), 0)"
_END_OF_LITERAL = "nullif(instr(rest, piece), 0) + length(piece) - 1"


def split_into_passages(parts: DataFrame, match_length: int) -> DataFrame:
    """Split parts into ``document_id, start, content`` blocks so any ``match_length``-character span fits in one."""
    stride = max(PART_CHARS, match_length)
    blocks = overlapping_blocks(parts, "document_id", stride, match_length - 1)
    return blocks.selectExpr("document_id", f"block_no * {stride} AS start", "content")


def find_keywords_in_parts(
    candidates: DataFrame, parts: DataFrame, wildcards: bool = False
) -> DataFrame:
    """Filter distinct ``document_id, keyword`` pairs to those whose keyword occurs in the document's parts.

    With ``wildcards``, ``%`` matches any sequence of characters and ``_`` matches a single character.
    """
    segments_sql = (
        "array_remove(split(keyword, '%'), '')" if wildcards else "array(keyword)"
    )
    match_state = join_large(
        candidates, parts.select("document_id").distinct(), "document_id", "left_semi"
    )
    match_state = stage(
        match_state.selectExpr(
            *KEYWORD_PAIR_KEY, f"{segments_sql} AS pieces", "0L AS reached"
        )
    )
    agg_exprs = (
        "max(size(pieces))",
        "max(array_max(transform(pieces, piece -> length(piece))))",
    )
    num_passes, max_length = match_state.selectExpr(*agg_exprs).first()
    if not num_passes:
        return match_state.select(KEYWORD_PAIR_KEY)

    blocks = (
        split_into_passages(parts, max_length)
        if num_passes == 1
        else stage(split_into_passages(parts, max_length))
    )
    end_sql = f"if({wildcards} AND contains(piece, '_'), {_END_OF_PATTERN}, {_END_OF_LITERAL})"
    for index in range(num_passes):
        joined = join_large(
            blocks, match_state.filter(size("pieces") > index), "document_id"
        )
        remaining_text = expr(
            "substr(content, int(least(greatest(reached - start, 0), length(content))) + 1)"
        )
        joined = joined.withColumns(
            {"piece": get("pieces", index), "rest": remaining_text}
        )
        next_state = joined.groupBy(*KEYWORD_PAIR_KEY, "pieces").agg(
            expr(f"min(greatest(reached, start) + {end_sql}) AS reached")
        )
        match_state = stage(
            match_state.filter(size("pieces") <= index).union(
                next_state.dropna(subset="reached")
            )
        )
    return match_state.select(KEYWORD_PAIR_KEY)
