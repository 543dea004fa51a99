"""Automatically preprocess a downloaded dataset and audit the effect on data quality."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gleanery.errors import UnusableTableError
from gleanery.execution import run_concurrently, materialize
from gleanery.functions.columns import (
    ROW_ID,
    nan_to_null,
    numeric_columns,
    columns_except,
    quoted,
    squashed,
)
from gleanery.functions.text import WHITE_SPACE, strip
from gleanery.operators.cleaning.duplicates import drop_duplicate_rows
from gleanery.operators.cleaning.encoding import factorize
from gleanery.operators.cleaning.imputation import (
    as_category,
    fill_numbers,
    impute_median,
    sentinels_to_null,
)
from gleanery.operators.cleaning.outliers import (
    Fences,
    count_outlier_cells,
    clip_to_fences,
    column_fences,
)
from gleanery.operators.cleaning.reports import before_after_report
from gleanery.operators.common.quantiles import column_medians
from gleanery.operators.profiling.missing import worst_columns

# The HEART_SIGNATURE columns identify a heart disease dataset, where a zero in IMPOSSIBLE_ZEROS means "not measured".
HEART_SIGNATURE = ("age", "cholesterol", "maxhr", "heartdisease")
IMPOSSIBLE_ZEROS = ("cholesterol", "restingbp")

AUDITED_OUTLIER_COLUMNS = 4
AUDITED_WORST_COLUMNS = 10


@dataclass(frozen=True)
class PreprocessingResult:
    """A preprocessed table and a summary of its counts before and after preprocessing."""

    table: DataFrame
    summary: DataFrame


@dataclass(frozen=True)
class PreprocessingAudit(PreprocessingResult):
    """A preprocessing result that also lists the input columns with the most nulls and sentinel zeros."""

    worst_columns: DataFrame


def _normalize_name(name: str) -> str:
    return name.strip(WHITE_SPACE).lower().replace(" ", "_")


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Trim and lowercase the column names, replacing spaces with underscores."""
    columns = list(map(_normalize_name, df.columns))
    if len(set(columns)) < len(columns):
        raise UnusableTableError("Some column names differ only in case or spacing.")
    return df.toDF(*columns)


def impossible_zero_columns(df: DataFrame) -> list[str]:
    """Infer from the column names which numeric columns use zero as a missing-value sentinel."""
    if not set(HEART_SIGNATURE) <= set(map(squashed, df.columns)):
        return []
    return [name for name in numeric_columns(df) if name.lower() in IMPOSSIBLE_ZEROS]


def _cell_count_sql(columns: Sequence[str], condition: str) -> str:
    return " + ".join(
        [*(f"if({quoted(name)} {condition}, 1, 0)" for name in columns), "0"]
    )


def _collect_totals(df: DataFrame, metrics: dict[str, str]) -> dict[str, int]:
    return dict(
        zip(
            metrics,
            df.selectExpr(
                *(f"coalesce(sum({expr}), 0)" for expr in metrics.values())
            ).first(),
        )
    )


def preprocess(
    df: DataFrame, zero_columns: Sequence[str] | None = None, order_by: str = ROW_ID
) -> PreprocessingResult:
    """Normalize column names, deduplicate (keeping the first row), then impute sentinel zeros and nulls.

    Numeric columns are filled with the exact median after deduplication; others are filled with ``missing`` and trimmed.
    """
    df = normalize_column_names(df)
    order_by = _normalize_name(order_by)
    zero_columns = impossible_zero_columns(df) if zero_columns is None else zero_columns
    columns = columns_except(df, order_by)
    numeric_names = numeric_columns(df, order_by)
    deduped_df = materialize(drop_duplicate_rows(df, order_by, count_as="_removed"))
    nullified_df = sentinels_to_null(deduped_df.drop("_removed"), zero_columns)
    metrics = {
        "kept": "1",
        "removed": "_removed",
        "nulls": f"(1 + _removed) * ({_cell_count_sql(columns, 'IS NULL')})",
    }
    zero_metrics = {
        f"zeros in {name}": _cell_count_sql([name], "= 0") for name in zero_columns
    }
    medians, totals = run_concurrently(
        df.sparkSession,
        lambda: column_medians(nullified_df, numeric_names),
        lambda: _collect_totals(deduped_df, metrics | zero_metrics),
    )
    text_exprs = {
        name: strip(as_category(name)) for name in columns if name not in numeric_names
    }
    counts = {
        "rows": (totals["kept"] + totals["removed"], totals["kept"]),
        "columns": (len(columns), len(columns)),
        "null_cells": (
            totals["nulls"],
            totals["kept"] * (len(numeric_names) - len(medians)),
        ),
        "repeats dropped": (0, totals["removed"]),
        **{metric: (totals[metric], 0) for metric in zero_metrics},
    }
    processed_df = fill_numbers(nullified_df, numeric_names, medians).withColumns(
        text_exprs
    )
    return PreprocessingResult(
        processed_df, before_after_report(df.sparkSession, counts)
    )


def audit_preprocessing(
    df: DataFrame,
    zero_columns: Sequence[str] | None = None,
    outlier_columns: Sequence[str] | None = None,
    order_by: str = ROW_ID,
) -> PreprocessingAudit:
    """Clean a table into an all-numeric one and report data quality metrics before and after.

    Cleaning deduplicates rows, imputes sentinel zeros and nulls with medians, clips the outlier columns (by default
    the first four numeric ones) and label-encodes text. IQR fences are computed on all input rows with only
    ``zero_columns`` imputed, so that sentinel zeros are not also counted as outliers.
    """
    spark, df = df.sparkSession, nan_to_null(df)
    numeric_names = numeric_columns(df, order_by)
    zero_columns = impossible_zero_columns(df) if zero_columns is None else zero_columns
    outlier_columns = (
        numeric_names[:AUDITED_OUTLIER_COLUMNS]
        if outlier_columns is None
        else outlier_columns
    )
    nullified_df = sentinels_to_null(df, zero_columns)
    deduped_df = materialize(drop_duplicate_rows(df, order_by, count_as="_removed"))
    nullified_deduped_df = sentinels_to_null(deduped_df.drop("_removed"), zero_columns)

    def compute_fences() -> tuple[Fences, DataFrame]:
        baseline_df = impute_median(nullified_df, zero_columns)
        return column_fences(baseline_df, outlier_columns), baseline_df

    (fences, baseline_df), medians, encoded_df = run_concurrently(
        spark,
        compute_fences,
        lambda: column_medians(nullified_deduped_df, numeric_names),
        lambda: factorize(
            nullified_deduped_df, columns_except(df, order_by, *numeric_names), order_by
        ),
    )
    cleaned_df = materialize(
        clip_to_fences(fill_numbers(encoded_df, numeric_names, medians), fences)
    )
    cleaned_deduped_df = drop_duplicate_rows(cleaned_df, order_by, count_as="_removed")
    before, after = run_concurrently(
        spark,
        lambda: _count_quality_issues(
            deduped_df.drop(order_by), zero_columns, baseline_df, fences
        ),
        lambda: _count_quality_issues(
            cleaned_deduped_df.drop(order_by), zero_columns, cleaned_df, fences
        ),
    )
    summary_df = before_after_report(
        spark, {metric: (before[metric], after[metric]) for metric in before}
    )
    return PreprocessingAudit(
        cleaned_df,
        summary_df,
        worst_columns(nullified_df.drop(order_by), AUDITED_WORST_COLUMNS),
    )


def _count_quality_issues(
    deduped_df: DataFrame,
    zero_columns: Sequence[str],
    outlier_source_df: DataFrame,
    fences: Fences,
) -> dict[str, int]:
    """Compute a table's data quality metrics from its deduplicated rows and their ``_removed`` duplicate counts."""
    columns = columns_except(deduped_df, "_removed")
    numeric_names = numeric_columns(deduped_df, "_removed")
    metrics = {
        "rows": "1 + _removed",
        "null_cells": f"(1 + _removed) * ({_cell_count_sql(columns, 'IS NULL')})",
        "sentinel_zeros": f"(1 + _removed) * ({_cell_count_sql(zero_columns, '= 0')})",
        "duplicate_rows": "_removed",
    }
    counts = _collect_totals(deduped_df, metrics)
    outlier_count = (
        outlier_source_df.agg(F.sum(count_outlier_cells(fences))).first()[0] or 0
    )
    return counts | {
        "iqr_outliers": outlier_count,
        "adjustments": counts["sentinel_zeros"] + outlier_count,
        "numeric_columns": len(numeric_names),
        "text_columns": len(columns) - len(numeric_names),
    }
