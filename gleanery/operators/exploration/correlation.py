"""Pearson correlations with pairwise deletion of missing values."""

from collections.abc import Iterator, Sequence
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from gleanery.execution import create_local_dataframe
from gleanery.functions.columns import quoted
from gleanery.functions.text import text_array
from gleanery.operators.common.groups import top_rows
from gleanery.operators.exploration.measures import TOP_MEASURES

_MOMENTS = ("n", "mean_x", "mean_y", "xx", "xy", "yy")
_PARTIAL_SCHEMA = "pair_no bigint, " + ", ".join(f"{name} double" for name in _MOMENTS)


def _compute_partial_moments(
    numeric_df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute the count, means and centred sums of products of each column pair's complete rows, per partition.

    A SQL aggregation would update a dozen accumulators per pair and row; Arrow batches need only a few dot products.
    """

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        # Shift by each pair's first observation for numerical stability, and so a constant column's sums are exactly 0.
        shifts = np.zeros((len(pairs), 2))
        sums = np.zeros((len(pairs), len(_MOMENTS)))
        for batch in batches:
            values = {
                name: batch[name].to_numpy(zero_copy_only=False)
                for name in batch.column_names
            }
            valid_masks = {
                name: ~np.isnan(column_values) for name, column_values in values.items()
            }
            for i, (column_a, column_b) in enumerate(pairs):
                pair_mask = valid_masks[column_a] & valid_masks[column_b]
                x = values[column_a][pair_mask]
                y = values[column_b][pair_mask]
                if len(x) and not sums[i, 0]:
                    shifts[i] = x[0], y[0]
                x, y = x - shifts[i, 0], y - shifts[i, 1]
                sums[i] += len(x), x.sum(), y.sum(), x @ x, x @ y, y @ y
        pair_indices = np.flatnonzero(sums[:, 0])
        (n, x, y, xx, xy, yy), (shift_x, shift_y) = (
            sums[pair_indices].T,
            shifts[pair_indices].T,
        )
        moments = [
            n,
            shift_x + x / n,
            shift_y + y / n,
            xx - x * x / n,
            xy - x * y / n,
            yy - y * y / n,
        ]
        yield pa.record_batch([pair_indices, *moments], ["pair_no", *_MOMENTS])

    return numeric_df.mapInArrow(aggregate_partition, _PARTIAL_SCHEMA)


def _compute_pairwise_correlations(
    df: DataFrame, pairs: Sequence[tuple[str, str]]
) -> DataFrame:
    """Compute ``pair_no, column_a, column_b, pair_count, r`` for each column pair in a single pass."""
    aliases = {
        name: f"v{i}"
        for i, name in enumerate(dict.fromkeys(name for pair in pairs for name in pair))
    }
    numeric_df = df.selectExpr(
        *(f"double({quoted(name)}) AS {alias}" for name, alias in aliases.items())
    )
    partials_df = _compute_partial_moments(
        numeric_df, [(aliases[a], aliases[b]) for a, b in pairs]
    )
    # Add an empty partial aggregate per pair so that pairs with no complete rows still appear in the result.
    empty_partials = ({"pair_no": i, "n": 0.0} for i in range(len(pairs)))
    partials_df = partials_df.union(
        create_local_dataframe(
            df.sparkSession, empty_partials, _PARTIAL_SCHEMA
        ).coalesce(1)
    )
    offset_exprs = (
        f"mean_{axis} - min(mean_{axis}) OVER (PARTITION BY pair_no) AS {axis}"
        for axis in "xy"
    )
    merge_exprs = (
        expr(
            f"sum({a}{b} + n * {a} * {b}) - try_divide(sum(n * {a}) * sum(n * {b}), sum(n)) AS {a}{b}"
        )
        for a, b in ("xx", "xy", "yy")
    )
    moments_df = (
        partials_df.selectExpr("*", *offset_exprs)
        .groupBy("pair_no")
        .agg(expr("bigint(sum(n)) AS pair_count"), *merge_exprs)
    )
    return moments_df.selectExpr(
        "pair_no",
        f"{text_array(column_a for column_a, _ in pairs)}[pair_no] AS column_a",
        f"{text_array(column_b for _, column_b in pairs)}[pair_no] AS column_b",
        "pair_count",
        "nanvl(try_divide(xy, sqrt(xx * yy)), null) AS r",
    )


def correlation_matrix(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Return one row per ordered pair of measures. ``is_strongest`` flags the strongest off-diagonal correlation."""
    upper_triangle_df = _compute_pairwise_correlations(
        df, list(combinations_with_replacement(measures, 2))
    ).selectExpr(
        "collect_list(struct(*)) AS pairs",
        "min_by(pair_no, struct(-abs(r), pair_no)) FILTER (WHERE column_a != column_b AND r IS NOT NULL) AS strongest",
    )
    symmetric_df = upper_triangle_df.selectExpr(
        "inline(pairs)", "strongest"
    ).selectExpr(
        "*",
        "explode(if(column_a = column_b, array(false), array(false, true))) AS mirrored",
    )
    return symmetric_df.selectExpr(
        "if(mirrored, column_b, column_a) AS column_a",
        "if(mirrored, column_a, column_b) AS column_b",
        "pair_count",
        "r",
        "pair_no <=> strongest AND NOT mirrored AS is_strongest",
    )


def top_target_correlations(
    df: DataFrame, target: str, measures: Sequence[str], limit: int = TOP_MEASURES
) -> DataFrame:
    """Return the top measures by absolute correlation with the target, excluding the target itself."""
    correlations_df = _compute_pairwise_correlations(
        df, [(name, target) for name in measures if name != target]
    ).dropna()
    top_df = top_rows(correlations_df, [-F.abs("r"), "pair_no"], limit)
    return top_df.selectExpr("rank", "column_a AS column_name", "pair_count", "r")
