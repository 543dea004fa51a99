"""Summary statistics for every column of a large table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, lit

from gleanery.execution import create_local_dataframe
from gleanery.functions.columns import (
    column,
    melt,
    nan_to_null,
    numeric_columns,
    columns_except,
    quoted,
    time_columns,
    union_all,
)
from gleanery.operators.common.column_stats import aggregate_columns, aggregate_numbers
from gleanery.operators.common.quantiles import QUARTILES, column_quartiles
from gleanery.operators.profiling import roles

PREVIEWED_COLUMNS = 8
# 2^14 HyperLogLog registers give a standard error of 0.8%.
SKETCH_BITS = 14

_DESCRIBE_SCHEMA = """
    column_name string, value_count bigint, distinct_count bigint, top_value string, top_count bigint,
    mean double, std double, min double, q1 double, median double, q3 double, max double,
    earliest timestamp_ntz, latest timestamp_ntz"""


def describe_table(table: DataFrame) -> DataFrame:
    """Compute exact statistics by type: mode for text, moments and quartiles for numbers, range for timestamps."""
    numeric_cols = numeric_columns(table)
    time_cols = time_columns(table)
    numeric_aggs = {
        "mean": "avg({0})",
        "std": "stddev_samp({0})",
        "min": "min({0})",
        "max": "max({0})",
    }
    time_aggs = {
        "earliest": "CAST(min({0}) AS timestamp_ntz)",
        "latest": "CAST(max({0}) AS timestamp_ntz)",
    }
    default_rows = ({"column_name": name, "value_count": 0} for name in table.columns)
    stats_dfs = [
        create_local_dataframe(table.sparkSession, default_rows, _DESCRIBE_SCHEMA),
        aggregate_numbers(table, numeric_cols, **numeric_aggs),
        column_quartiles(table, numeric_cols).select("column_name", *QUARTILES),
        aggregate_columns(table, time_cols, value_count="count({0})", **time_aggs),
    ]
    if text_cols := columns_except(table, *numeric_cols, *time_cols):
        stats_dfs.append(_describe_text_columns(table, text_cols))
    combined = union_all(*stats_dfs)
    return combined.groupBy("column_name").agg(
        *(expr(f"max({name}) AS {name}") for name in stats_dfs[0].columns[1:])
    )


def _describe_text_columns(table: DataFrame, column_names: Sequence[str]) -> DataFrame:
    value_counts = (
        melt(table, column_names).dropna().groupBy("column_name", "value").count()
    )
    return value_counts.groupBy("column_name").agg(
        expr("sum(count) AS value_count"),
        expr("count(*) AS distinct_count"),
        expr("min_by(value, struct(-count, value)) AS top_value"),
        expr("max(count) AS top_count"),
    )


def approximate_profile(table: DataFrame) -> DataFrame:
    """Compute exact value and null counts, and estimate distinct counts and quartiles. Only sketches are shuffled."""
    hash_exprs = (
        f"if({name} IS NULL, null, xxhash64({name})) AS {name}"
        for name in map(quoted, table.columns)
    )
    count_aggs = {
        "value_count": "count({0})",
        "null_count": "count(*) - count({0})",
        "distinct_estimate": f"hll_sketch_estimate(hll_sketch_agg({{0}}, {SKETCH_BITS}))",
    }
    counts = aggregate_columns(
        nan_to_null(table).selectExpr(*hash_exprs), table.columns, **count_aggs
    )
    # Small enough to broadcast: one row per numeric column.
    quartiles = broadcast(
        column_quartiles(table, numeric_columns(table), exact=False).drop("value_count")
    )
    return counts.join(quartiles, "column_name", "left").select(
        "column_name", *count_aggs, *QUARTILES
    )


def table_overview(table: DataFrame, profile: DataFrame) -> DataFrame:
    """Summarize a typed table and its classified columns in one row: size, column kinds, null counts and date range."""
    columns = sorted(profile.collect(), key=lambda row: row.position)
    kinds = [row.kind for row in columns]
    period_candidates = [
        column(row.column_name).cast("date")
        for row in columns
        if row.kind == roles.DATE
    ] + [
        column(row.column_name).try_cast("bigint")
        for row in columns
        if row.kind == roles.NUMERIC and row.column_name.lower() == "year"
    ]
    period_column = period_candidates[0] if period_candidates else lit(None)
    row_count = columns[0].row_count
    null_count = sum(row.null_count for row in columns)
    return table.agg(
        lit(row_count).cast("bigint").alias("row_count"),
        lit(len(columns)).alias("column_count"),
        *(
            lit(kinds.count(kind)).alias(f"{kind}_columns")
            for kind in (roles.NUMERIC, roles.DATE, roles.CATEGORICAL)
        ),
        lit(sum(row.role == roles.IDENTIFIER for row in columns)).alias(
            "identifier_columns"
        ),
        lit(null_count).cast("bigint").alias("null_cells"),
        lit(null_count / max(row_count * len(columns), 1)).alias("null_share"),
        lit(", ".join(row.column_name for row in columns[:PREVIEWED_COLUMNS])).alias(
            "first_columns"
        ),
        F.min(period_column).cast("string").alias("period_start"),
        F.max(period_column).cast("string").alias("period_end"),
    )
