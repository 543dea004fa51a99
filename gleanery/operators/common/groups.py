"""Deduplication and top-N per key. Each operator reduces its input before the shuffle to avoid skew from hot keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    expr,
    posexplode,
    row_number,
    sort_array,
    struct,
)

from gleanery.execution import (
    limit_arrow_batch_size,
    is_costly_to_shuffle,
    materialize_and_measure,
    repartition_if_small,
)


def deduplicate_by_id(df: DataFrame, id_column: str) -> DataFrame:
    """Keep one row per id, partitioned for expensive per-row work. Rows that share an id must be identical.

    For large tables, duplicate ids are found by scanning only the id column, and only their rows are shuffled.
    """
    limit_arrow_batch_size(df.sparkSession)
    if is_costly_to_shuffle(df):
        duplicate_ids_df, can_broadcast = materialize_and_measure(
            df.groupBy(id_column).count().filter("count > 1").drop("count")
        )
        if can_broadcast:
            unique_df, duplicates_df = (
                df.join(broadcast(duplicate_ids_df), id_column, how)
                for how in ("left_anti", "left_semi")
            )
            return repartition_if_small(
                unique_df.unionByName(duplicates_df.dropDuplicates([id_column]))
            )
    return repartition_if_small(df).dropDuplicates([id_column])


def _extreme_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], agg_func: str
) -> DataFrame:
    # Aggregate each column separately rather than as one struct, so that column pruning still applies to the scan.
    agg_exprs = [
        f"{agg_func}({name}, struct({', '.join(order)})) AS {name}"
        for name in df.columns
        if name not in keys
    ]
    return df.groupBy(*keys).agg(*map(expr, agg_exprs)).select(df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Return the last row per key, sorted by the ``order`` columns. Only identical rows may tie."""
    return _extreme_per_key(df, keys, order, "max_by")


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key, sorted by the ``order`` columns. Only identical rows may tie."""
    return _extreme_per_key(df, keys, order, "min_by")


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows per key with their ``rank``. Spark applies the limit within each task first."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank", rank).filter(col("rank") <= limit)


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order`` (nulls first) with their ``rank``."""
    keyed_df = df.select(struct(*order).alias("sort_key"), struct("*").alias("row"))
    top_df = (
        keyed_df.orderBy("sort_key")
        .limit(limit)
        .agg(sort_array(collect_list(struct("*"))).alias("best"))
    )
    return top_df.select(posexplode("best.row")).select(
        (col("pos") + 1).alias("rank"), "col.*"
    )
