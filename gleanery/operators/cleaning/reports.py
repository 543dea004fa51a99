"""Shared summary report format for cleaning jobs."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from gleanery.execution import create_local_dataframe


def before_after_report(
    spark: SparkSession, counts: Mapping[str, tuple[int, int]]
) -> DataFrame:
    """Return ``item, count_before, count_after`` with one row per metric."""
    rows = (
        {"item": metric, "count_before": before, "count_after": after}
        for metric, (before, after) in counts.items()
    )
    return create_local_dataframe(
        spark, rows, "item string, count_before bigint, count_after bigint"
    )
