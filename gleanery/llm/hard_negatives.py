"""Mine triplets for contrastive training: an anchor, a same-label positive, and a hard negative with another label.

Vectors are quantized to integers so that scores and ties are exact. Rows and anchors are each hash-partitioned by id
into blocks of bounded size, so frequent labels or vectors cannot cause skew. Every anchor block searches every row
block through its length buckets, and only the top matches of each block pair (tile) are shuffled. Nothing is broadcast.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    expr,
    floor,
    forall,
    isnotnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from gleanery.errors import UnusableTableError
from gleanery.execution import stage
from gleanery.llm.batches import arrow_schema
from gleanery.llm.length_buckets import HIGHEST, LOWEST, TopMatches, Points, search
from gleanery.llm.ragged import from_lists
from gleanery.operators.common.groups import top_per_key

COMPONENTS_PER_BLOCK = 4 << 20
ROWS_PER_BLOCK = 100_000

_MATCH_SCHEMA = "anchor_id long, band int, match_id long, score long"


@dataclass(frozen=True)
class MiningSettings:
    """Triplet mining settings, including the number of positives per anchor and of negatives per positive.

    A negative must score between ``least_percent`` and ``most_percent`` of its positive's score: a lower score is too
    easy to learn from, and a higher one suggests a wrong label. A component x is quantized to floor(``scale`` * x).
    """

    positives: int = 5
    negatives: int = 3
    least_percent: int = 50
    most_percent: int = 95
    scale: int = 256


def _quantize_embeddings(df: DataFrame, is_anchor: Column, scale: int) -> DataFrame:
    components = col("embedding").cast("array<double>")
    is_finite = forall(components, lambda x: coalesce(F.abs(x) < math.inf, lit(False)))
    vector = transform(components, lambda x: floor(x * scale)).alias("vector")
    row = struct(
        "label", vector, coalesce(is_anchor, lit(False)).alias("is_anchor")
    ).alias("row")
    valid_df = df.filter(isnotnull("vec_id") & isnotnull("label") & is_finite)
    by_id = valid_df.select(col("vec_id").cast("long"), row).groupBy("vec_id")
    return by_id.agg(F.min("row").alias("row")).select("vec_id", "row.*")


def _pad_to_matrix(
    lists: pa.ChunkedArray, width: int, fill_value: int = 0
) -> np.ndarray:
    values, offsets = from_lists(lists.combine_chunks())
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < np.diff(offsets)[:, None]] = values
    return matrix


@dataclass(frozen=True)
class _Tiling:
    """The number of row and anchor blocks, and the maximum vector dimension."""

    row_blocks: int
    anchor_blocks: int
    width: int

    @classmethod
    def of(cls, points: DataFrame) -> "_Tiling":
        max_abs_sql = "greatest(double(array_max(vector)), -double(array_min(vector)))"
        n_rows, n_anchors, width, score_bound = points.selectExpr(
            "count(*)",
            "count_if(is_anchor)",
            "max(size(vector))",
            f"max(size(vector) * pow({max_abs_sql}, 2))",
        ).first()
        if (score_bound or 0) >= HIGHEST:
            raise UnusableTableError(
                "The scores of such large components may not fit 64 bits; use a smaller scale."
            )
        block_size = max(1, min(ROWS_PER_BLOCK, COMPONENTS_PER_BLOCK // (width or 1)))
        parallelism = points.sparkSession.sparkContext.defaultParallelism
        return cls(
            max(parallelism, math.ceil(n_rows / block_size)),
            max(1, math.ceil(n_anchors / block_size)),
            width or 1,
        )

    def best_matches(
        self, points: DataFrame, anchors: DataFrame, limit: int, same_label: bool
    ) -> DataFrame:
        """Return the top ``limit`` ranked matches per anchor and score band, bounded by ``floors`` and ``ceilings``."""
        width = self.width
        schema = arrow_schema(_MATCH_SCHEMA)
        block_counts = {
            "row_block": self.row_blocks,
            "anchor_block": self.anchor_blocks,
        }

        def group_by_tile(df: DataFrame, block_col: str, other_block_col: str):
            # Both sides share a lineage, so re-alias the columns to avoid ambiguous references.
            bucketed = df.toDF(*df.columns).withColumn(
                block_col, pmod(xxhash64("vec_id"), block_counts[block_col])
            )
            replicated = bucketed.withColumn(
                other_block_col,
                explode(sequence(lit(0), lit(block_counts[other_block_col] - 1))),
            )
            tiles = replicated.withColumn(
                "tile", expr(f"bigint(row_block) * {self.anchor_blocks} + anchor_block")
            )
            # Tiles are small but expensive, so fix the partition count to stop Spark from coalescing them by size.
            return (
                tiles.drop(*block_counts)
                .repartition(2 * self.row_blocks, "tile")
                .groupBy("tile")
            )

        def search_tile(candidates: pa.Table, queries: pa.Table) -> pa.Table:
            if not (candidates.num_rows and queries.num_rows):
                return schema.empty_table()
            labels = pa.concat_arrays(
                candidates["label"].chunks + queries["label"].chunks
            ).dictionary_encode()
            candidate_points, query_points = (
                Points.of(
                    table["vec_id"].to_numpy(),
                    codes,
                    _pad_to_matrix(table["vector"], width),
                )
                for table, codes in zip(
                    (candidates, queries),
                    np.split(labels.indices.to_numpy(), [candidates.num_rows]),
                )
            )
            n_bands = int(
                queries["floors"].combine_chunks().value_lengths().to_numpy().max()
            )
            top_matches = TopMatches(
                _pad_to_matrix(queries["floors"], n_bands),
                _pad_to_matrix(queries["ceilings"], n_bands, LOWEST),
                limit,
            )
            search(candidate_points, query_points, top_matches, same_label)
            query_indices, *match_columns = top_matches.matches()
            return pa.table(
                [query_points.ids[query_indices], *match_columns], names=schema.names
            ).cast(schema)

        tiles = group_by_tile(points, "row_block", "anchor_block").cogroup(
            group_by_tile(anchors, "anchor_block", "row_block")
        )
        tile_matches = tiles.applyInArrow(search_tile, _MATCH_SCHEMA)
        return top_per_key(
            tile_matches, ["anchor_id", "band"], [desc("score"), "match_id"], limit
        )


def _percent_of(score: str, percent: int, rounding: str) -> str:
    return f"bigint({rounding}(CAST({score} AS decimal(19)) * {percent} * 0.01))"


def mine_hard_negatives(
    df: DataFrame, is_anchor: Column, settings: MiningSettings = MiningSettings()
) -> DataFrame:
    """Mine training triplets from a DataFrame with ``vec_id``, ``embedding`` and ``label`` columns.

    The output columns are ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    A row's score is its integer inner product with the anchor. An anchor's positives are the top-scoring other rows
    with the same label. Each positive's negatives are the top-scoring rows with a different label within its score
    band; a positive that scores below zero has none. The search is exact, and ties are broken by the smaller id.

    Rows with a null id, label or vector, or with a null or non-finite component, are ignored. Vectors may be empty or
    very long, and shorter ones are zero-padded. Rows are deduplicated by id, keeping the smallest by label and vector.
    Other columns are only used to evaluate ``is_anchor``, and empty input returns no rows.
    """
    points = stage(_quantize_embeddings(df, is_anchor, settings.scale))
    tiling = _Tiling.of(points)
    anchors = points.filter("is_anchor").drop("is_anchor")
    points = points.drop("is_anchor")
    unbounded_anchors = anchors.withColumns(
        {"floors": lit([LOWEST]), "ceilings": lit([HIGHEST])}
    )
    positives = tiling.best_matches(
        points, unbounded_anchors, settings.positives, same_label=True
    )
    positives = stage(
        positives.selectExpr(
            "anchor_id",
            "rank - 1 AS band",
            "match_id AS positive_id",
            "score AS positive_score",
        )
    )
    scores = expr("sort_array(collect_list(positive_score), false) AS scores")
    bands = positives.groupBy(col("anchor_id").alias("vec_id")).agg(scores)
    bands = bands.selectExpr(
        "vec_id",
        f"transform(scores, score -> {_percent_of('score', settings.least_percent, 'ceil')}) AS floors",
        f"transform(scores, score -> {_percent_of('score', settings.most_percent, 'floor')}) AS ceilings",
    )
    negatives = tiling.best_matches(
        points, anchors.join(bands.hint("merge"), "vec_id"), settings.negatives, False
    )
    return negatives.join(positives.hint("merge"), ["anchor_id", "band"]).selectExpr(
        "anchor_id",
        "positive_id",
        "rank",
        "match_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )
