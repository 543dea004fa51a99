"""Compare measures across the groups of a categorical column."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    expr,
    inline,
    min_by,
    size,
    struct,
)

from gleanery.execution import materialize_statistics
from gleanery.functions.columns import column, melt, nan_to_null, quoted
from gleanery.operators.common.ordering import with_rank

MAX_COMPARED_CLASSES = 12


def group_means(
    df: DataFrame, keys: Sequence[Column], measures: Sequence[str]
) -> DataFrame:
    """Return ``row_count`` and each measure's mean per group, excluding null keys. Supports streaming DataFrames."""
    valid_df = nan_to_null(df)
    for key in keys:
        valid_df = valid_df.filter(key.isNotNull())
    return valid_df.groupBy(*keys).agg(
        expr("count(*) AS row_count"), *(avg(quoted(m)).alias(m) for m in measures)
    )


def means_by_target(
    df: DataFrame,
    target: str,
    measures: Sequence[str],
    max_classes: int = MAX_COMPARED_CLASSES,
) -> DataFrame:
    """Return the means per target class, or no rows if there are too many classes for a meaningful comparison."""
    means_df = group_means(df, [column(target)], measures)
    classes_df = means_df.limit(max_classes + 1).agg(
        collect_list(struct("*")).alias("classes")
    )
    return classes_df.filter(size("classes") <= max_classes).select(inline("classes"))


def weekday_means(
    df: DataFrame, weekday_column: str, measures: Sequence[str]
) -> DataFrame:
    """Return the means per day of week. ``is_peak`` flags the day with the highest mean of the first measure."""
    means_df = materialize_statistics(
        group_means(df, [column(weekday_column)], measures).drop("row_count")
    )
    first_measure = column(measures[0])
    day = column(weekday_column)
    peak_day = (
        means_df.filter(first_measure.isNotNull())
        .agg(min_by(day, struct(-first_measure, day)))
        .scalar()
    )
    return means_df.withColumn("is_peak", day.eqNullSafe(peak_day))


def category_rates(
    df: DataFrame, category_columns: Sequence[str], outcome: str
) -> DataFrame:
    """Return ``column_name, category, row_count, rate``, where ``rate`` is the mean of a 0/1 outcome per category."""
    labeled_df = df.withColumn("_outcome", column(outcome)).dropna(subset="_outcome")
    cells_df = (
        melt(labeled_df, category_columns, ["_outcome"])
        .dropna()
        .withColumnRenamed("value", "category")
    )
    groups = cells_df.groupBy("column_name", "category")
    return groups.agg(expr("count(*) AS row_count"), expr("avg(_outcome) AS rate"))


def rate_by_category(
    df: DataFrame, category_columns: Sequence[str], outcome: str
) -> DataFrame:
    """Return :func:`category_rates` with each category's ``rank`` within its column, highest rate first."""
    return with_rank(
        category_rates(df, category_columns, outcome),
        [-col("rate"), "category"],
        per=["column_name"],
    )
