"""Select numeric measure columns and rank them by mean."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gleanery.functions.columns import ROW_ID, numeric_columns
from gleanery.operators.common.column_stats import aggregate_numbers
from gleanery.operators.common.groups import top_rows

# Numeric columns that hold row identifiers or date/time parts rather than measures.
NON_MEASURE_NAMES = (
    "id",
    "year",
    "quarter",
    "month",
    "week",
    "day",
    "weekday",
    "day_of_week",
    "hour",
    "minute",
    "second",
)
TOP_MEASURES = 8


def measure_columns(df: DataFrame, key_column: str = ROW_ID) -> list[str]:
    """Return the numeric columns excluding IDs and date/time parts, or all numeric columns if none remain."""
    numeric_names = numeric_columns(df, key_column)
    return [
        name for name in numeric_names if name.lower() not in NON_MEASURE_NAMES
    ] or numeric_names


def top_numeric_columns(
    df: DataFrame, measures: Sequence[str], limit: int = TOP_MEASURES
) -> DataFrame:
    """Return the top measures by mean. ``is_widest`` flags the one with the largest ``max - mean``."""
    stats_df = aggregate_numbers(df, measures, mean="avg({0})", max="max({0})")
    top_df = top_rows(stats_df, [-col("mean"), "position"], limit).select(
        "rank", "column_name", "mean", "max"
    )
    summary_df = top_df.selectExpr(
        "collect_list(struct(*)) AS rows",
        "min_by(rank, struct(mean - max, rank)) AS widest",
    )
    return summary_df.selectExpr("inline(rows)", "widest").selectExpr(
        *top_df.columns, "rank = widest AS is_widest"
    )
