"""Univariate distributions: class balance, histograms, box-plot statistics and value counts."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last, broadcast, col, desc, expr

from gleanery.execution import broadcast_if_small, materialize_statistics
from gleanery.functions.columns import (
    column,
    lookup_setting,
    melt,
    melt_numbers,
    nan_to_null,
    quoted,
)
from gleanery.operators.common.column_stats import aggregate_numbers
from gleanery.operators.common.groups import top_per_key
from gleanery.operators.common.quantiles import QUARTILES, quartiles

# A target is imbalanced if its minority class has less than this share of the rows.
MIN_BALANCED_SHARE = 0.35
TARGET_BINS, FEATURE_BINS = 20, 18
TOP_TARGET_VALUES, TOP_CATEGORY_VALUES = 20, 12
BOX_METRICS = (*QUARTILES, "low_whisker", "high_whisker", "outliers")


def class_balance(dfs_by_target: Mapping[str, DataFrame]) -> DataFrame:
    """Compute class counts, class shares and an imbalance flag for each target column from its own DataFrame."""
    labels_df = reduce(
        DataFrame.union,
        (melt(nan_to_null(df), [target]) for target, df in dfs_by_target.items()),
    )
    counts_df = (
        labels_df.dropna()
        .toDF("target", "label")
        .groupBy("target", "label")
        .agg(expr("count(*) AS row_count"))
    )
    totals_df = counts_df.groupBy("target").agg(
        expr("sum(row_count) AS total"), expr("min(row_count) AS smallest")
    )
    # Safe to broadcast: one row per target.
    return counts_df.join(broadcast(totals_df), "target").selectExpr(
        *counts_df.columns,
        "row_count / total AS share",
        "smallest / total AS minority_share",
        f"smallest / total < {MIN_BALANCED_SHARE} AS is_imbalanced",
    )


def histograms(df: DataFrame, bins_by_column: Mapping[str, int]) -> DataFrame:
    """Compute an equal-width histogram from the minimum to the maximum of each given column, including empty bins."""
    values_df = melt_numbers(df, list(bins_by_column))
    padding_expr = "if(min({0}) = max({0}), 0.5D, 0D)"
    bounds_df = aggregate_numbers(
        df,
        list(bins_by_column),
        low="min({0}) - " + padding_expr,
        high="max({0}) + " + padding_expr,
    )
    bounds_df = materialize_statistics(
        bounds_df.withColumn("bins", lookup_setting(bins_by_column).cast("int"))
    )
    binned_df = values_df.join(broadcast_if_small(bounds_df), "column_name").selectExpr(
        "column_name",
        "int(least(bins, 1 + floor(try_divide(bins * (value - low), high - low)))) AS bin",
    )
    counts_df = binned_df.groupBy("column_name", "bin").count()
    all_bins_df = bounds_df.withColumn("bin", expr("explode(sequence(1, bins))"))
    # Safe to broadcast: at most one row per column and bin.
    return all_bins_df.join(
        broadcast(counts_df), ["column_name", "bin"], "left"
    ).selectExpr(
        "column_name",
        "bin",
        "low + (high - low) * (bin - 1) / bins AS bin_low",
        "low + (high - low) * bin / bins AS bin_high",
        "coalesce(count, 0) AS row_count",
    )


def box_stats(
    df: DataFrame, columns: Sequence[str], by: str | None = None
) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count for each given column, optionally grouped by ``by``."""
    group_keys = ["_group"] if by else []
    input_df = (
        df.withColumn("_group", column(by)).dropna(subset=group_keys) if by else df
    )
    stats_df = grouped_box_stats(
        melt_numbers(input_df, columns, group_keys), ["column_name", *group_keys]
    )
    return stats_df.withColumnRenamed("_group", by) if by else stats_df


def grouped_box_stats(values_df: DataFrame, group_keys: list[str]) -> DataFrame:
    """Compute ``value_count`` and the ``BOX_METRICS`` per group from the non-null numeric column ``value``."""
    quartiles_df = materialize_statistics(quartiles(values_df, group_keys))
    is_inlier = "value BETWEEN low_fence AND high_fence"
    return (
        values_df.join(broadcast_if_small(quartiles_df), group_keys)
        .groupBy(*group_keys, "value_count", *QUARTILES)
        .agg(
            expr(f"min(if({is_inlier}, value, null)) AS low_whisker"),
            expr(f"max(if({is_inlier}, value, null)) AS high_whisker"),
            expr(f"count_if(NOT ({is_inlier})) AS outliers"),
        )
    )


def top_values(df: DataFrame, limits: Mapping[str, int]) -> DataFrame:
    """Return each given column's most frequent values as strings. Nulls are counted and rank last in a tie."""
    values_df = melt(nan_to_null(df.select(*map(quoted, limits))), list(limits))
    counts_df = values_df.groupBy("column_name", "value").agg(
        expr("count(*) AS row_count")
    )
    order_by = [desc("row_count"), asc_nulls_last("value")]
    ranked_df = top_per_key(counts_df, ["column_name"], order_by, max(limits.values()))
    return ranked_df.filter(col("rank") <= lookup_setting(limits)).select(
        "column_name", "rank", "value", "row_count"
    )
