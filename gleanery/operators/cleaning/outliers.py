"""Detect and clip outliers using interquartile range (IQR) fences."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit, when

from gleanery.execution import broadcast_if_small, materialize_statistics
from gleanery.functions.columns import ROW_ID, column, melt, melt_numbers, nan_to_null
from gleanery.operators.common.quantiles import column_quartiles

Fences = Mapping[str, tuple[float, float]]

# Skip columns with zero IQR, where every value other than the median would count as an outlier.
_HAS_SPREAD = "q3 > q1"


def _clip(value: Column, low: Column | float, high: Column | float) -> Column:
    return when(value < low, low).when(value > high, high).otherwise(value)


def column_fences(df: DataFrame, columns: Sequence[str], exact: bool = True) -> Fences:
    """Return the lower and upper fence of each given column with a nonzero IQR."""
    quartiles_df = column_quartiles(df, columns, exact).filter(_HAS_SPREAD)
    return {
        row.column_name: (row.low_fence, row.high_fence)
        for row in quartiles_df.collect()
    }


def count_outlier_cells(fences: Fences) -> Column:
    """Count the values in each row that lie strictly outside their fences."""
    return sum(
        (
            when(~column(name).between(*bounds), 1).otherwise(0)
            for name, bounds in fences.items()
        ),
        lit(0),
    )


def clip_to_fences(df: DataFrame, fences: Fences) -> DataFrame:
    """Clip each outlier to the nearest fence, preserving nulls."""
    return df.withColumns(
        {name: _clip(column(name), *bounds) for name, bounds in fences.items()}
    )


def clip_outliers(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Cast the columns to double, clip them to their fences and add ``clipped_cells``. No rows are dropped."""
    fences = column_fences(df, columns, exact)
    doubles_df = nan_to_null(df).withColumns(
        {name: column(name).cast("double") for name in columns}
    )
    return clip_to_fences(
        doubles_df.withColumn("clipped_cells", count_outlier_cells(fences)), fences
    )


def outlier_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return ``column_name, low_fence, high_fence, outliers`` for each given column with a nonzero IQR."""
    fences_df = materialize_statistics(
        column_quartiles(df, columns).filter(_HAS_SPREAD)
    )
    return (
        melt_numbers(df, columns)
        .join(broadcast_if_small(fences_df), "column_name")
        .groupBy("column_name", "low_fence", "high_fence")
        .agg(expr("count_if(value < low_fence OR value > high_fence) AS outliers"))
    )


def impute_and_clip_cells(
    df: DataFrame, columns: Sequence[str], key: str = ROW_ID, exact: bool = True
) -> DataFrame:
    """Impute medians and clip outliers, returning one row per cell with ``original``, ``cleaned`` and the quartiles."""
    quartiles_df = materialize_statistics(column_quartiles(df, columns, exact))
    value = col("value")
    clipped = when(expr(_HAS_SPREAD), _clip(value, col("low_fence"), col("high_fence")))
    cleaned = coalesce(clipped, value, "median")
    cells_df = melt(nan_to_null(df), columns, [key], "double").join(
        broadcast_if_small(quartiles_df), "column_name", "left"
    )
    return cells_df.select(
        key,
        "column_name",
        value.alias("original"),
        cleaned.alias("cleaned"),
        "q1",
        "median",
        "q3",
    )
