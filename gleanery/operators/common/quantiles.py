"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects all distinct values of a group in one task. This module builds a histogram instead,
then repeatedly splits the bucket containing each target rank until its min equals its max. Values with few decimal
places resolve in one pass and arbitrary doubles in two or three. No pass shuffles the raw values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, posexplode, zeroifnull

from gleanery.execution import broadcast_if_small, materialize_statistics
from gleanery.functions.arrays import interpolation_sql
from gleanery.functions.columns import melt_numbers
from gleanery.operators.common.column_stats import aggregate_numbers

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
FENCE_FACTOR = 1.5
# A KLL sketch of this size has a rank error below 0.02% with 99% confidence, and almost never as high as 0.1%.
SKETCH_SIZE = 16_384

_BUCKETS = 16_384
# Bounds are unknown on the first pass, so use log-scale buckets, which suit data of any magnitude.
_FIRST_BUCKET = f"signum(value) * rint(log1p(abs(double(value))) * {_BUCKETS})"
_NEXT_BUCKET = f"rint((value - low) / (high - low) * {_BUCKETS})"
_CONTAINS_RANK = "rank >= before AND rank < before + size"


def _count_buckets(df: DataFrame, keys: Sequence[str], bucket_expr: str) -> DataFrame:
    """Return each bucket's size and bounds, and the number of values that precede it in its group."""
    buckets_df = df.groupBy(*keys, expr(bucket_expr)).agg(
        expr("count(*) AS size"), expr("min(value) AS low"), expr("max(value) AS high")
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("low")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return buckets_df.withColumn(
        "before", zeroifnull(F.sum("size").over(preceding_window))
    )


def order_statistics(df: DataFrame, keys: Sequence[str], ranks: Column) -> DataFrame:
    """Return the values at the given ranks in each group, as ``keys, value_count, slot, value``.

    ``df`` must have non-null ``keys`` and a non-null numeric ``value`` column. ``ranks`` is an array of 0-based
    ranks and may depend on the keys and on ``value_count``; ``slot`` is the index into that array.
    """
    search_keys = [*keys, "value_count", "slot"]

    def select_target_buckets(buckets_df: DataFrame) -> DataFrame:
        return buckets_df.filter(_CONTAINS_RANK).selectExpr(
            *search_keys, "rank - before AS rank", "low", "high"
        )

    buckets_df = _count_buckets(df, keys, _FIRST_BUCKET)
    buckets_df = buckets_df.withColumn(
        "value_count", F.sum("size").over(Window.partitionBy(*keys))
    )
    bounds_df = materialize_statistics(
        select_target_buckets(
            buckets_df.select("*", posexplode(ranks).alias("slot", "rank"))
        )
    )
    while not (unresolved_df := bounds_df.filter("low < high")).isEmpty():
        candidates_df = df.join(
            broadcast_if_small(materialize_statistics(unresolved_df)), list(keys)
        ).filter("value BETWEEN low AND high")
        refined_df = select_target_buckets(
            _count_buckets(candidates_df, [*search_keys, "rank"], _NEXT_BUCKET)
        )
        bounds_df = materialize_statistics(
            bounds_df.filter("low = high").unionByName(refined_df)
        )
    return (bounds_df.coalesce(1) if bounds_df.isLocal() else bounds_df).selectExpr(
        *search_keys, "low AS value"
    )


def exact_quantiles(
    df: DataFrame, keys: Sequence[str], probabilities: dict[str, float]
) -> DataFrame:
    """Return ``keys, value_count`` and one linearly interpolated quantile per name in ``probabilities``."""
    positions = {
        name: f"(value_count - 1) * double({probability})"
        for name, probability in probabilities.items()
    }
    ranks = expr(
        f"array({', '.join(f'floor({pos}), ceil({pos})' for pos in positions.values())})"
    )
    slot_value_sql = "max(if(slot = {}, value, null))".format
    quantile_exprs = [
        expr(
            f"{interpolation_sql(slot_value_sql(2 * i), slot_value_sql(2 * i + 1), position)} AS {name}"
        )
        for i, (name, position) in enumerate(positions.items())
    ]
    return (
        order_statistics(df, keys, ranks)
        .groupBy(*keys, "value_count")
        .agg(*quantile_exprs)
    )


def _with_fences(quartiles_df: DataFrame) -> DataFrame:
    scaled_iqr = f"double({FENCE_FACTOR}) * (q3 - q1)"
    return quartiles_df.selectExpr(
        "*", f"q1 - {scaled_iqr} AS low_fence", f"q3 + {scaled_iqr} AS high_fence"
    )


def quartiles(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return ``keys, value_count, q1, median, q3`` and the IQR fences for outlier detection."""
    return _with_fences(exact_quantiles(df, keys, QUARTILES))


def column_quartiles(
    df: DataFrame, columns: Sequence[str], exact: bool = True
) -> DataFrame:
    """Compute :func:`quartiles` per ``column_name``. Approximate quartiles take one pass and are not interpolated."""
    if exact:
        return quartiles(melt_numbers(df, columns), ["column_name"])
    sketches_df = aggregate_numbers(
        df, columns, sketch=f"kll_sketch_agg_double({{0}}, {SKETCH_SIZE})"
    )
    estimates = (
        f"kll_sketch_get_quantile_double(sketch, double({p})) AS {name}"
        for name, p in QUARTILES.items()
    )
    return _with_fences(
        sketches_df.selectExpr("column_name", "value_count", *estimates)
    )


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each given column, omitting all-null columns."""
    if not columns:
        return {}
    medians_df = exact_quantiles(
        melt_numbers(df, columns), ["column_name"], {"median": 0.5}
    )
    return {row.column_name: row.median for row in medians_df.collect()}
