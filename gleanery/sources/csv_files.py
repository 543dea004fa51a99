"""Read and write one large table as a folder of CSV files."""

import itertools
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    from_csv,
    lit,
    posexplode,
    regexp_extract_all,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType, StructField, StructType

from gleanery.errors import UnusableTableError
from gleanery.execution import SMALL_SPLIT_BYTES, input_bytes, join_large, stage
from gleanery.functions import parts
from gleanery.functions.columns import ROW_POSITION, quoted, scan_position
from gleanery.functions.parsing import PLAIN_NUMBER
from gleanery.sources.csv_ranges import ANY_RECORD, align_parts_to_records
from gleanery.sources.csv_text import NULL_TOKENS, RECORD, unique_names

# RFC 4180: quotes are escaped by doubling, backslashes are literal and whitespace is preserved.
DIALECT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}
# Files up to this size are not split if there are enough of them to keep all cores busy.
MAX_UNSPLIT_BYTES = 256 << 20

_INTEGER_PATTERN = r"(?U)\A\s*+[+-]?[0-9]++\s*+\z"
_TYPES_BY_WIDTH = ("bigint", "double", "string")
_CORRUPT_RECORD_COLUMN = "_irregular_line"
_SAMPLE_ROWS = 20
_PART_SCHEMA = pa.schema(
    {
        "table_id": pa.string(),
        "span": pa.int64(),
        "part_no": pa.int64(),
        "content": pa.binary(),
    }
)


def write_csv_table(df: DataFrame, path: str) -> None:
    """Write a new folder of CSV files, each with a header and minimal quoting. Nulls are written as empty fields."""
    df.write.options(**DIALECT).csv(path, header=True)


def _pack_lines(
    part_bytes: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Concatenate the lines of each file split into parts. Part numbers increase monotonically within a task."""
    part_counter = itertools.count()
    for batch in filter(len, batches):
        files, spans, lines = batch.columns
        size_buckets = np.cumsum(pc.binary_length(lines).to_numpy()) // part_bytes
        keys = np.stack(
            [
                files.dictionary_encode().indices.to_numpy(),
                spans.to_numpy(),
                size_buckets,
            ]
        )
        starts = np.flatnonzero(np.diff(keys, prepend=-1).any(axis=0))
        contents = pc.binary_join(
            pa.ListArray.from_arrays([*starts, len(lines)], lines), b""
        )
        part_numbers = list(itertools.islice(part_counter, len(starts)))
        yield pa.record_batch(
            [files.take(starts), spans.take(starts), part_numbers, contents],
            _PART_SCHEMA,
        )


def _read_in_ranges(spark: SparkSession, path: str, names: list[str]) -> DataFrame:
    """Read multiline CSV files as string columns, with the same parallelism as a plain text scan."""
    lines = spark.read.text(path, lineSep="\n")
    lines = lines.selectExpr(
        "_metadata.file_path",
        "_metadata.file_block_start",
        r"binary(value || '\n') AS line",
    )
    packed = lines.mapInArrow(
        partial(_pack_lines, parts.PART_CHARS), from_arrow_schema(_PART_SCHEMA)
    )
    aligned, unclosed = align_parts_to_records(
        stage(packed.withColumn("content", expr("make_valid_utf8(string(content))")))
    )
    if truncated_file := unclosed.first():
        raise UnusableTableError(
            f"{truncated_file.table_id} ends inside a quoted cell."
        )
    record_matches = regexp_extract_all(
        "content", lit(rf"\G[\r\n]*+(?!\z)({ANY_RECORD})"), 1
    )
    records = aligned.select(
        "table_id", "span", "part_no", posexplode(record_matches).alias("pos", "record")
    )

    header_positions = aligned.where(
        col("content").rlike(r"[^\r\n]") & (col("span") == 0)
    ).groupBy("table_id", "span")
    header_positions = stage(
        header_positions.agg(F.min("part_no").alias("part_no"), lit(0).alias("pos"))
    )
    join_keys = ["table_id", "span", "part_no", "pos"]
    schema = ", ".join(
        f"{name} string"
        for name in (*(f"c{i}" for i in range(len(names))), _CORRUPT_RECORD_COLUMN)
    )
    cells = from_csv(
        "record",
        schema,
        DIALECT | {"columnNameOfCorruptRecord": _CORRUPT_RECORD_COLUMN},
    ).alias("cells")
    if (
        records.where("span = 0 AND pos = 0")
        .join(header_positions, join_keys)
        .select(cells)
        .distinct()
        .count()
        > 1
    ):
        raise UnusableTableError(f"The files in {path} have different headers.")
    rows = join_large(records, header_positions, join_keys, "left_anti").select(
        cells, struct(*join_keys).alias(ROW_POSITION)
    )
    return rows.select("cells.*", ROW_POSITION).toDF(
        *names, _CORRUPT_RECORD_COLUMN, ROW_POSITION
    )


def _has_oversized_file(spark: SparkSession, path: str) -> bool:
    lines = spark.read.text(path)
    max_task_bytes = max(
        SMALL_SPLIT_BYTES,
        1.5 * input_bytes(lines) / spark.sparkContext.defaultParallelism,
    )
    return not lines.where(
        col("_metadata.file_size") > min(int(max_task_bytes), MAX_UNSPLIT_BYTES)
    ).isEmpty()


def read_csv_table(
    spark: SparkSession, path: str, multi_line: bool | None = None, placed: bool = False
) -> DataFrame:
    """Read CSV files with a common header and infer their schema.

    Null tokens become null and short rows are padded; a row with more values than the header is an error. Each
    column is cast to the narrowest of bigint, double and string that fits all its values. Large files are split across
    tasks, even if fields contain line breaks. If ``multi_line`` is None, it is detected by scanning the lines.

    If ``placed`` is true, append a ``ROW_POSITION`` column that sorts rows in their original file order.
    """
    if multi_line is None:
        line = col("value")
        is_partial_record = line.contains('"') & ~line.rlike(rf"\A{RECORD}\z")
        # In single-line mode, Spark would also drop a row consisting of one whitespace-only field.
        multi_line = (
            not spark.read.text(path)
            .where(is_partial_record | line.rlike(r"\A[\x00-\x20]+\z"))
            .isEmpty()
        )
    sample_rows = (
        spark.read.options(**DIALECT).csv(path, multiLine=multi_line).take(_SAMPLE_ROWS)
    )
    if not sample_rows:
        raise UnusableTableError(f"There is no CSV header in {path}.")
    header = [name or "" for name in sample_rows[0]]
    names = unique_names(header)
    if multi_line and _has_oversized_file(spark, path):
        raw_df = _read_in_ranges(spark, path, names)
    else:
        schema = StructType(
            [
                StructField(name, StringType())
                for name in (*names, _CORRUPT_RECORD_COLUMN)
            ]
        )
        reader = spark.read.options(
            **DIALECT,
            columnPruning=False,
            columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        )
        raw_df = reader.csv(
            path,
            schema,
            header=True,
            multiLine=multi_line,
            enforceSchema=names != header,
        )
        raw_df = raw_df.withColumn(ROW_POSITION, scan_position()) if placed else raw_df
    # One non-numeric value makes a column a string, so the sample lets most text columns skip full type inference.
    data_rows = [row for row in sample_rows if row != sample_rows[0]]
    numeric_candidates = [
        name
        for i, name in enumerate(names)
        if not any(_is_clearly_text(row[i]) for row in data_rows)
    ]
    extended_schema = ", ".join(f"c{i} string" for i in range(len(names) + 1))
    extra_field = from_csv(_CORRUPT_RECORD_COLUMN, extended_schema, DIALECT)[
        f"c{len(names)}"
    ]
    malformed_count, *type_indices = raw_df.agg(
        count(extra_field), *map(_infer_type_index, numeric_candidates)
    ).first()
    if malformed_count:
        raise UnusableTableError(
            f"{malformed_count} rows have more values than the header has names."
        )
    return raw_df.selectExpr(
        *_build_cast_exprs(names, dict(zip(numeric_candidates, type_indices))),
        *[ROW_POSITION] * placed,
    )


def with_inferred_types(raw_df: DataFrame) -> DataFrame:
    """Cast string columns to their inferred types, using the same rules as :func:`read_csv_table`."""
    type_indices = raw_df.agg(*map(_infer_type_index, raw_df.columns)).first()
    return raw_df.selectExpr(
        *_build_cast_exprs(raw_df.columns, dict(zip(raw_df.columns, type_indices)))
    )


def _is_clearly_text(cell: str | None) -> bool:
    try:
        float("nan" if cell is None or cell in NULL_TOKENS else cell)
    except ValueError:
        return True
    return False


def _is_null_sql(column: str) -> str:
    return f"({column} IS NULL OR {column} IN ({', '.join(map(repr, sorted(NULL_TOKENS)))}))"


def _infer_type_index(name: str) -> Column:
    """Return the ``_TYPES_BY_WIDTH`` index of the narrowest type that fits a column, or of double if it is empty."""
    column = quoted(name)
    fits_bigint = (
        f"octet_length({column}) < 19 OR try_cast({column} AS bigint) IS NOT NULL"
    )
    return expr(f"""coalesce(max(CASE
            WHEN {_is_null_sql(column)} THEN null
            WHEN {column} RLIKE r'{_INTEGER_PATTERN}' AND ({fits_bigint}) THEN 0
            WHEN {column} RLIKE r'{PLAIN_NUMBER}' THEN 1
            ELSE 2
        END), 1)""")


def _build_cast_exprs(names: list[str], type_indices: dict[str, int]) -> list[str]:
    """Build SQL casts to the types from :func:`_infer_type_index`. Columns without a type index remain strings."""

    def build_cast_expr(name: str) -> str:
        column = quoted(name)
        data_type = _TYPES_BY_WIDTH[type_indices.get(name, -1)]
        # A cast only ignores ASCII whitespace.
        numeric_cast = rf"coalesce(try_cast({column} AS {data_type}), {data_type}(regexp_replace({column}, r'(?U)\s', '')))"
        return f"if({_is_null_sql(column)}, null, {column if data_type == 'string' else numeric_cast}) AS {column}"

    return list(map(build_cast_expr, names))
