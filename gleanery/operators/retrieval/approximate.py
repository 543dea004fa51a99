"""Approximate nearest-neighbour search with an inverted file (IVF) index: each question probes a few cells of chunks.

See Jégou, Douze and Schmid, "Product quantization for nearest neighbor search" (2011), section IV. Vectors are not
quantized here, so every reported distance is exact.

The cell count grows with the square root of the index size, and cells are grouped into regions of about
``CELLS_PER_REGION``. Only the region centroids are broadcast, about 2,000 for a trillion chunks. Vectors are cogrouped
with the cells of their region, which requires a shuffle unless the index has a single region.
"""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    ceil,
    col,
    collect_list,
    count_distinct,
    explode_outer,
    expr,
    inline,
    lit,
    pmod,
    posexplode,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import StructType

from gleanery.execution import join_large, materialize, materialize_statistics
from gleanery.functions.embedding import (
    hash_embedding,
    matrix_to_vectors,
    vectors_to_matrix,
)
from gleanery.operators.common.groups import top_per_key
from gleanery.operators.retrieval.index import Embedder
from gleanery.operators.retrieval.nearest import (
    RETRIEVED_CHUNKS,
    nearest_in_scope,
    squared_distances,
)

CELLS_PER_REGION = 1_024
VECTORS_PER_GROUP = 10_000

# Centroids use fixed-point sums so that they do not depend on task completion order.
_FIXED_POINT_SCALE = 1 << 24
_MAX_DISTANCES_PER_BATCH = 250_000
_PROBE_TYPE = pa.struct({"cell": pa.int64(), "cell_distance": pa.float64()})


def _find_nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the indices and squared distances of up to ``k`` nearest centroids for each vector."""
    k = min(k, len(centroids))
    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(centroids))
    nearest = np.empty((len(vectors), k), np.int64)
    distances = np.empty((len(vectors), k))
    for start in range(0, len(vectors), batch_size):
        batch = slice(start, start + batch_size)
        batch_distances = squared_distances(vectors[batch], centroids)
        nearest[batch] = np.argpartition(batch_distances, k - 1)[:, :k]
        distances[batch] = np.take_along_axis(batch_distances, nearest[batch], axis=1)
    return nearest, distances


def _explode_nearest_centroids(centroids: DataFrame, id_column: str, k: int) -> Column:
    """Explode the ids of each embedding's ``k`` nearest ``centroids``, which must be small enough to broadcast."""
    table = centroids.select(id_column, "centroid").toArrow().sort_by(id_column)
    ids = table[id_column].to_numpy()
    broadcast = centroids.sparkSession.sparkContext.broadcast(table["centroid"])

    @arrow_udf("array<bigint>")
    def find_centroid_ids(vectors: pa.Array) -> pa.Array:
        nearest, _ = _find_nearest_centroids(
            vectors_to_matrix(vectors), vectors_to_matrix(broadcast.value), k
        )
        return matrix_to_vectors(ids[nearest])

    return explode_outer(find_centroid_ids("embedding"))


def _compute_centroids(vectors: DataFrame, key: str, vector_column: str) -> DataFrame:
    """Return ``key, centroid`` with the element-wise mean of ``vector_column`` for each key."""
    components = vectors.select(key, posexplode(vector_column)).groupBy(key, "pos")
    means = components.agg(
        expr(
            f"sum(bigint(col * {_FIXED_POINT_SCALE})) / count(*) / {_FIXED_POINT_SCALE} AS mean"
        )
    )
    return means.groupBy(key).agg(
        expr("sort_array(collect_list(struct(pos, mean))).mean AS centroid")
    )


def _with_nearest_cells(
    df: DataFrame, cells: DataFrame, k: int = 1, region_count: int = 1
) -> DataFrame:
    """Expand each row to its ``k`` nearest cells in each of its ``region_count`` nearest regions.

    Adds ``cell`` and ``cell_distance``. The distance is reported as 0 if the index has a single region.
    """
    if cells.select("region").distinct().count() <= 1:
        return df.withColumn(
            "cell", _explode_nearest_centroids(cells, "cell", k)
        ).withColumn("cell_distance", lit(0.0))
    regions = _compute_centroids(cells, "region", "centroid")
    routed = materialize(
        df.withColumn(
            "region", _explode_nearest_centroids(regions, "region", region_count)
        )
    )
    # Safe to collect: one row per region.
    salt_counts = (
        routed.groupBy("region")
        .agg(ceil(F.count("*") / VECTORS_PER_GROUP).alias("groups"))
        .toArrow()
    )
    spark = df.sparkSession
    salted, replicas = (
        side.join(F.broadcast(spark.createDataFrame(salt_counts)), "region")
        for side in (routed, cells)
    )
    salted = salted.withColumn("group", pmod(xxhash64(*df.columns), "groups"))
    replicas = replicas.withColumn("group", expr("explode(sequence(0L, groups - 1))"))
    input_columns = df.columns

    def find_nearest_cells(vectors: pa.Table, region_cells: pa.Table) -> pa.Table:
        region_cells = region_cells.sort_by("cell")
        ids = region_cells["cell"].to_numpy()
        centroids = vectors_to_matrix(region_cells["centroid"])
        results = []
        for batch in filter(len, vectors["embedding"].chunks):
            nearest, distances = _find_nearest_centroids(
                vectors_to_matrix(batch), centroids, k
            )
            probes = pa.StructArray.from_arrays(
                [ids[nearest.ravel()], distances.ravel()], fields=list(_PROBE_TYPE)
            )
            results.append(
                pa.ListArray.from_arrays(
                    np.arange(len(batch) + 1) * nearest.shape[1], probes
                )
            )
        return vectors.select(input_columns).append_column(
            "visits", pa.chunked_array(results, pa.list_(_PROBE_TYPE))
        )

    schema = StructType(df.schema.toNullable().fields).add(
        "visits", from_arrow_type(pa.list_(_PROBE_TYPE))
    )
    assigned = (
        salted.groupBy("region", "group")
        .cogroup(replicas.groupBy("region", "group"))
        .applyInArrow(find_nearest_cells, schema)
    )
    return assigned.select(*input_columns, inline("visits"))


def _assign_regions(cells: DataFrame, region_count: int) -> DataFrame:
    """Assign cells to regions seeded by the lowest cell ids, a pseudo-random sample because the ids are hashes."""
    cells = materialize(cells)
    if region_count <= 1:
        return cells.withColumn("region", lit(0).cast("bigint"))
    region = _explode_nearest_centroids(
        cells.orderBy("cell").limit(region_count), "cell", 1
    )
    return materialize(
        cells.withColumn("embedding", col("centroid"))
        .withColumn("region", region)
        .drop("embedding")
    )


def train_cells(
    index: DataFrame, density: float = 2.0, seeding_chunks_per_cell: int = 32
) -> DataFrame:
    """Cluster the chunks into about ``density * sqrt(chunk_count)`` cells and return ``cell, centroid, region``.

    K-means is seeded with chunks sampled by hash, so it is deterministic. It runs one iteration on a sample of
    ``seeding_chunks_per_cell`` chunks per cell, then one on all chunks.
    """
    chunk_count = index.count()
    cell_count = math.ceil(density * math.sqrt(chunk_count))
    region_count = math.ceil(cell_count / CELLS_PER_REGION)
    hashed = index.select(
        xxhash64("document_id", "chunk_index").alias("draw"), "embedding"
    )
    sample = materialize(
        hashed.where(
            pmod("draw", max(chunk_count, 1)) < cell_count * seeding_chunks_per_cell
        )
    )
    seeds = sample.groupBy(pmod(xxhash64("draw"), max(cell_count, 1)))
    seeds = seeds.agg(
        expr("min(draw) AS cell"), expr("min_by(embedding, draw) AS centroid")
    )
    cells = _assign_regions(seeds.select("cell", "centroid"), region_count)
    for chunks in (sample, hashed) if chunk_count else ():
        cells = _assign_regions(
            _compute_centroids(_with_nearest_cells(chunks, cells), "cell", "embedding"),
            region_count,
        )
    return cells


def assign_cells(index: DataFrame, cells: DataFrame) -> DataFrame:
    """Return ``cell, document_id, chunk_index, embedding``, clustered by cell to enable data skipping on read."""
    assigned = _with_nearest_cells(
        index.select("document_id", "chunk_index", "embedding"), cells
    ).drop("cell_distance")
    # Unlike ``repartition``, a rebalance splits a skewed cell across partitions.
    return assigned.hint("rebalance", "cell").sortWithinPartitions("cell")


def approximate_nearest_chunks(
    questions: DataFrame,
    cells: DataFrame,
    cell_chunks: DataFrame,
    limit: int = RETRIEVED_CHUNKS,
    probe_factor: float = 2.5,
    embed: Embedder = hash_embedding,
) -> DataFrame:
    """Return each question's nearest chunks, probing only its nearest cells.

    Out of n regions, and then n cells, each question probes ``probe_factor * sqrt(n)``, but at least ``2 * limit``.
    """
    queries = materialize(
        questions.select("request_id", embed(col("request_text")).alias("embedding"))
    )
    counts = cells.agg(F.count("*"), count_distinct("region")).first()
    cell_count, region_count = (
        math.ceil(max(2 * limit, probe_factor * math.sqrt(count))) for count in counts
    )
    probes = _with_nearest_cells(
        queries.where(lit(counts[0] > 0)), cells, cell_count, region_count
    ).drop("embedding")
    probes = materialize(
        top_per_key(probes, ["request_id"], ["cell_distance", "cell"], cell_count)
    )
    scopes = probes.groupBy("request_id").agg(
        collect_list("cell").alias("scope_values")
    )

    probed_cells = materialize_statistics(probes.select("cell").distinct())
    if probed_cells.isLocal():
        candidates = cell_chunks.where(
            f"cell IN ({', '.join(str(row.cell) for row in probed_cells.collect()) or 'null'})"
        )
    else:
        candidates = join_large(cell_chunks, probed_cells, "cell", "left_semi")
    scoped_queries = queries.join(scopes, "request_id").withColumn(
        "scope_column", lit("cell")
    )
    return nearest_in_scope(scoped_queries, candidates, limit, ["cell"])
