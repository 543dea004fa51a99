"""Data quality checks from :mod:`gleanery.operators.profiling.audits`, run as row aggregations on long tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, struct

from gleanery.execution import stage
from gleanery.functions.parts import collect_sorted
from gleanery.operators.cleaning.imputation import MISSING
from gleanery.operators.common.groups import top_per_key
from gleanery.operators.common.quantiles import exact_quantiles, quartiles
from gleanery.operators.profiling.long_tables import (
    COLUMN_KEYS,
    LongTables,
    explode_column_numbers,
    join_metadata,
)

_ZERO_TO_NULL_SQL = "if(c.no_zeros AND x = 0, null, x)"


def _with_column_metadata(rows: DataFrame, columns: DataFrame) -> DataFrame:
    """Add a ``columns`` array to each row, holding the metadata for every column of its table."""
    fields = struct(*columns.drop(*COLUMN_KEYS).columns)
    return join_metadata(
        rows,
        columns.groupBy("document_id").agg(
            collect_sorted("position", fields).alias("columns")
        ),
    )


def _with_medians(columns: DataFrame, rows: DataFrame, condition: str) -> DataFrame:
    """Add the ``median`` of each column matching ``condition``, excluding sentinel zeros."""
    numbers = join_metadata(
        explode_column_numbers(rows),
        columns.filter(condition).select(*COLUMN_KEYS, "no_zeros"),
        COLUMN_KEYS,
    )
    medians = exact_quantiles(
        numbers.filter("NOT (no_zeros AND value = 0)"), COLUMN_KEYS, {"median": 0.5}
    )
    return columns.drop("median").join(medians.drop("value_count"), COLUMN_KEYS, "left")


def _before(rows: DataFrame, columns: DataFrame) -> DataFrame:
    imputed_sql = (
        f"zip_with(numbers, columns, (x, c) -> coalesce({_ZERO_TO_NULL_SQL}, c.median))"
    )
    return _with_column_metadata(rows, columns).withColumn("basis", expr(imputed_sql))


def _compute_outlier_bounds(tables: LongTables) -> DataFrame:
    """Compute IQR fences per column, after imputing zeros and nulls in ``no_zeros`` columns with the median."""
    has_missing = "stats.value_count < stats.row_count OR no_zeros AND zero_count > 0"
    columns = tables.columns.selectExpr(
        *COLUMN_KEYS,
        "no_zeros",
        "numbers IS NULL AS is_text",
        f"{has_missing} AS has_gaps",
    )
    columns = _with_medians(columns, tables.rows, "no_zeros")
    bounds = quartiles(
        explode_column_numbers(_before(tables.rows, columns), "basis"), COLUMN_KEYS
    ).filter("q3 > q1")
    return stage(
        columns.join(
            bounds.select(*COLUMN_KEYS, "low_fence", "high_fence"), COLUMN_KEYS, "left"
        )
    )


def _clean_rows(rows: DataFrame, columns: DataFrame) -> DataFrame:
    deduplicated = stage(rows.select("document_id", "numbers", "texts").distinct())
    imputed_sql = (
        f"zip_with(numbers, columns, (x, c) -> coalesce({_ZERO_TO_NULL_SQL}, c.median))"
    )
    clipped_sql = "CASE WHEN x < c.low_fence THEN c.low_fence WHEN x > c.high_fence THEN c.high_fence ELSE x END"
    texts_sql = f"transform(columns, (c, no) -> if(c.is_text, coalesce(texts[no], '{MISSING}'), string(basis[no])))"
    cleaned = _with_column_metadata(
        deduplicated, _with_medians(columns, deduplicated, "has_gaps")
    )
    cleaned = cleaned.withColumn(
        "basis", expr(f"zip_with({imputed_sql}, columns, (x, c) -> {clipped_sql})")
    )
    return cleaned.withColumns({"numbers": col("basis"), "texts": expr(texts_sql)})


def _count_quality_issues(rows: DataFrame) -> DataFrame:
    """Count nulls and duplicate rows in ``texts``, sentinel zeros in ``numbers`` and outliers in ``basis``."""

    def count_cells_sql(array_column: str, condition: str) -> str:
        return f"sum(size(filter(zip_with({array_column}, columns, (x, c) -> {condition}), holds -> holds)))"

    metrics = {
        "null_cells": count_cells_sql("texts", "x IS NULL"),
        "sentinel_zeros": count_cells_sql("numbers", "c.no_zeros AND x = 0"),
        "duplicate_rows": "count(*) - 1",
        "iqr_outliers": count_cells_sql("basis", "x < c.low_fence OR x > c.high_fence"),
        "row_count": "count(*)",
    }
    group_counts = rows.groupBy("document_id", "texts").agg(
        *(expr(sql).alias(name) for name, sql in metrics.items())
    )
    return group_counts.groupBy("document_id").agg(
        *(F.sum(name).alias(name) for name in metrics)
    )


def audit(tables: LongTables) -> DataFrame:
    """Return one row per table with its row count and data quality issue counts."""
    return _count_quality_issues(_before(tables.rows, _compute_outlier_bounds(tables)))


def audit_cleaning(tables: LongTables) -> DataFrame:
    """Compare each :func:`audit` metric before and after cleaning, as ``document_id, item, before, after``."""
    columns = _compute_outlier_bounds(tables)
    before = _count_quality_issues(_before(tables.rows, columns)).unpivot(
        "document_id", None, "item", "before"
    )
    after = _count_quality_issues(_clean_rows(tables.rows, columns)).unpivot(
        "document_id", None, "item", "after"
    )
    return before.join(after, ["document_id", "item"])


def worst_columns(tables: LongTables, limit: int) -> DataFrame:
    """Return each table's columns with the most missing values, counting both nulls and sentinel zeros."""
    missing_count_sql = (
        "stats.row_count - stats.value_count + if(no_zeros, zero_count, 0)"
    )
    incomplete_columns = tables.columns.withColumn(
        "missing_count", expr(missing_count_sql)
    ).filter("missing_count > 0")
    return top_per_key(
        incomplete_columns, ["document_id"], [desc("missing_count"), "position"], limit
    ).selectExpr(
        "document_id",
        "rank",
        "stats.column_name",
        "missing_count",
        "missing_count / stats.row_count AS missing_share",
    )
