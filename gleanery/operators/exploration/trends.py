"""Time series aggregations of numeric measures."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, expr, get, inline, isnull, lit

from gleanery.functions.columns import column, nan_to_null, quoted
from gleanery.operators.common.groups import top_rows
from gleanery.operators.exploration.comparisons import group_means


def daily_trend(
    df: DataFrame,
    time_column: str,
    measures: Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``row_count`` and each measure's mean by ``day`` and any ``group_keys``, omitting days with no rows."""
    return group_means(
        df,
        [*map(column, group_keys), column(time_column).cast("date").alias("day")],
        measures,
    )


def daily_totals(
    df: DataFrame,
    time_column: str,
    measures: Sequence[str],
    group_keys: Sequence[str] = (),
) -> DataFrame:
    """Compute partial aggregates for the :func:`daily_trend` groups: ``row_count``, plus ``sums`` and ``counts`` arrays."""
    valid_df = (
        nan_to_null(df)
        .withColumn("day", column(time_column).cast("date"))
        .dropna(subset=[*map(quoted, group_keys), "day"])
    )
    return valid_df.groupBy(*map(quoted, group_keys), "day").agg(
        count("*").alias("row_count"),
        array(*(F.sum(column(name).cast("double")) for name in measures)).alias("sums"),
        array(*(count(column(name)) for name in measures)).alias("counts"),
    )


def merge_daily_totals(
    totals_df: DataFrame, group_keys: Sequence[str], measures: Sequence[str]
) -> DataFrame:
    """Merge partial aggregates from :func:`daily_totals` and compute the means for each group."""
    indexes = range(len(measures))
    array_sums = (
        array(*(F.sum(col(name)[i]) for i in indexes)).alias(name)
        for name in ("sums", "counts")
    )
    merged_df = totals_df.groupBy(*group_keys).agg(
        F.sum("row_count").alias("row_count"), *array_sums
    )
    return merged_df.withColumns(
        {measures[i]: expr(f"try_divide(sums[{i}], counts[{i}])") for i in indexes}
    )


def trend_volatility(
    df: DataFrame, time_column: str, measures: Sequence[str]
) -> DataFrame:
    """Rank measures by the sample standard deviation of their daily means, and report the date range covered."""
    volatility_structs_sql = ", ".join(
        f"struct({i} AS position, count({name}) AS day_count, stddev_samp({name}) AS volatility)"
        for i, name in enumerate(map(quoted, measures))
    )
    summary_df = daily_trend(df, time_column, measures).selectExpr(
        "min(day) AS first_day",
        "max(day) AS last_day",
        f"array({volatility_structs_sql}) AS spreads",
    )
    sort_keys = [isnull("volatility"), -col("volatility"), "position"]
    return top_rows(
        summary_df.select("first_day", "last_day", inline("spreads")),
        sort_keys,
        len(measures),
    ).select(
        get(lit(list(measures)), "position").alias("column_name"),
        *("day_count", "volatility", "rank", "first_day", "last_day"),
    )
