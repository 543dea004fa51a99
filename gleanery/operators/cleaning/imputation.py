"""Helpers for imputing missing values."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, lit, nullif

from gleanery.functions.columns import column, quoted
from gleanery.operators.common.quantiles import column_medians

MISSING = "missing"


def as_category(name: str) -> Column:
    """Cast a column to string, replacing nulls with the ``missing`` category."""
    return expr(f"coalesce(string({quoted(name)}), '{MISSING}')")


def sentinels_to_null(
    df: DataFrame, column_names: Sequence[str], sentinel: Any = 0
) -> DataFrame:
    """Replace a missing-value sentinel with null in the given columns."""
    return df.withColumns(
        {name: nullif(column(name), lit(sentinel)) for name in column_names}
    )


def fill_numbers(
    df: DataFrame, column_names: Sequence[str], fill_values: Mapping[str, float]
) -> DataFrame:
    """Cast the given columns to double and replace nulls and NaN with their fill value, or null if there is none."""
    return df.withColumns(
        {
            name: coalesce(
                expr(f"nanvl(double({quoted(name)}), null)"), lit(fill_values.get(name))
            )
            for name in column_names
        }
    )


def impute_median(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Cast the given columns to double and impute missing values with each column's exact median."""
    return fill_numbers(df, column_names, column_medians(df, column_names))
