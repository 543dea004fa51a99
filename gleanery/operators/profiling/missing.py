"""Missing-value statistics for a table."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gleanery.operators.common.column_stats import null_counts
from gleanery.operators.common.groups import top_rows

TOP_MISSING_COLUMNS = 5


def missing_stats(table: DataFrame, max_rank: int = TOP_MISSING_COLUMNS) -> DataFrame:
    """Return each column's ``null_count`` and ``null_ratio``, with a ``top_rank`` for those with the most nulls."""
    counts = null_counts(table, table.columns)
    return top_rows(
        counts, [-col("null_count"), "position"], len(table.columns)
    ).selectExpr(
        "column_name",
        "null_count",
        "null_count / greatest(row_count, 1) AS null_ratio",
        f"if(null_count > 0 AND rank <= {max_rank}, rank, null) AS top_rank",
    )


def worst_columns(table: DataFrame, limit: int = TOP_MISSING_COLUMNS) -> DataFrame:
    """Return :func:`missing_stats` for the top ``limit`` columns by null count, excluding those without nulls."""
    return missing_stats(table, limit).filter("top_rank IS NOT NULL")
