"""Helpers for texts too large for a single value, stored as contiguous ``part_no, content`` rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    concat_ws,
    explode,
    expr,
    length,
    lit,
    named_struct,
    posexplode,
    regexp_extract_all,
    row_number,
    sort_array,
)

from gleanery.execution import (
    broadcast_if_small,
    join_large,
    materialize_statistics,
    stage,
)
from gleanery.functions.running import Scan

# Spark reads Parquet in batches of 4,096 rows, so that many parts must fit in a task's memory.
PART_CHARS = 8 << 10
# The first part of a table must contain enough lines to infer its name and describe its columns.
HEAD_LINES = 25


def collect_sorted(order: Column | str, value: Column | str) -> Column:
    """Aggregate a bounded number of values into an array, sorted by the unique sort key ``order``."""
    return sort_array(
        collect_list(named_struct(lit("order"), order, lit("value"), value))
    )["value"]


def split_into_parts(texts: DataFrame, key: str) -> DataFrame:
    """Split texts into ``key, part_no, content`` rows at the first line break after every ``PART_CHARS`` characters."""
    pattern = rf"(?s).{{1,{PART_CHARS}}}+(?:(?<=[\r\n])|[^\r\n]*+.?)"
    return texts.select(
        key,
        posexplode(regexp_extract_all("content", lit(pattern), 0)).alias(
            "part_no", "content"
        ),
    )


def repartition_and_stage_parts(parts: DataFrame, key: str) -> DataFrame:
    """Repartition and materialise parts so downstream work uses all cores, even if a single task produced them."""
    return stage(
        parts.repartition(
            parts.sparkSession.sparkContext.defaultParallelism, key, "part_no"
        )
    )


def lines_to_parts(lines: DataFrame, key: str) -> DataFrame:
    """Group ``row_no, line`` rows into ``key, part_no, content`` parts of about ``PART_CHARS``, keeping lines whole."""
    line_no = row_number().over(Window.partitionBy(key).orderBy("row_no"))
    numbered = lines.select(key, "row_no", line_no.alias("line_no"))
    head_ends = (
        numbered.filter(col("line_no") <= HEAD_LINES)
        .groupBy(key)
        .agg(F.max("row_no").alias("opening_end"))
    )
    terminated = lines.selectExpr(key, "row_no", r"line || '\n' AS line").join(
        broadcast_if_small(materialize_statistics(head_ends)), key
    )
    # Cap each line's counted length at the part size so that no part number is skipped.
    capped_length = expr(
        f"least(length(line), if(row_no < opening_end, {PART_CHARS // HEAD_LINES}, {PART_CHARS}))"
    )
    with_offsets = Scan.by_number([key], "row_no").sum_before(
        terminated, "start", capped_length
    )
    parts = with_offsets.groupBy(key, expr(f"int(start DIV {PART_CHARS}) AS part_no"))
    return parts.agg(concat_ws("", collect_sorted("row_no", "line")).alias("content"))


def overlapping_blocks(
    parts: DataFrame, key: str, step: int, overlap: int
) -> DataFrame:
    """Re-split texts into ``key, block_no, content`` rows of ``step`` characters, each extended by ``overlap``."""
    lengths = parts.select(key, "part_no", length("content").alias("length"))
    offsets = Scan.by_number([key], "part_no").sum_before(
        lengths, "start", col("length")
    )
    block_range_sql = f"sequence(greatest(start - {overlap}, 0) DIV {step}, (start + length - 1) DIV {step})"
    segments = join_large(parts, offsets, [key, "part_no"]).filter("length > 0")
    segments = segments.withColumn("block_no", explode(expr(block_range_sql)))
    start_sql = f"greatest(block_no * {step} - start, 0)"
    end_sql = f"least((block_no + 1) * {step} + {overlap} - start, length)"
    segment = expr(
        f"substr(content, int({start_sql} + 1), int({end_sql} - {start_sql}))"
    )
    return segments.groupBy(key, "block_no").agg(
        concat_ws("", collect_sorted("part_no", segment)).alias("content")
    )
