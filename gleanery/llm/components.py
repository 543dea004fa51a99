"""Connected components by iterative graph contraction.

Each task contracts its edges into star graphs. Stars that share a node are then connected by an edge between their
centres, which leaves a much smaller graph for the next iteration. No task ever needs all the edges of a node.
"""

import itertools
import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, min_by, xxhash64

from gleanery.execution import stage
from gleanery.llm.words import mix

EDGES_PER_TASK = 1_000_000


def min_reachable_nodes(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the smallest reachable node for each node (0 to ``n_nodes`` - 1) of an in-memory graph."""
    parents = np.arange(n_nodes)
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(parents, grandparents := parents[parents]):
            parents = grandparents
        left, right = parents[left], parents[right]
        left, right = left[left != right], right[left != right]
    return parents


def _build_star_edges(edges: pa.Table, seed: int) -> pa.RecordBatch:
    endpoints = np.concatenate([column.to_numpy() for column in edges.columns])
    # Choose centres in random order: in id order, a chain could shrink by only one node per iteration.
    _, first_indices, node_indices = np.unique(
        mix(endpoints, seed), return_index=True, return_inverse=True
    )
    nodes = endpoints[first_indices]
    return pa.record_batch(
        {
            "node": nodes,
            "centre": nodes[
                min_reachable_nodes(len(nodes), *np.split(node_indices, 2))
            ],
        }
    )


def _contract_edges(
    batches: Iterator[pa.RecordBatch], seed: int, limit: int
) -> Iterator[pa.RecordBatch]:
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= limit:
            yield _build_star_edges(pa.Table.from_batches(buffer), seed)
            buffer = []
    if buffer:
        yield _build_star_edges(pa.Table.from_batches(buffer), seed)


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Label each ``node`` with a representative node of its ``component``.

    ``edges`` must consist of two non-null long columns.
    """
    levels = []
    for seed in itertools.count():
        stars = stage(
            edges.mapInArrow(
                partial(_contract_edges, seed=seed, limit=edges_per_task),
                "node long, centre long",
            )
        )
        component = min_by("centre", xxhash64("centre", lit(seed))).alias("component")
        levels.append(stage(stars.groupBy("node").agg(component)))
        cross_edges = stars.join(levels[-1], "node").filter("centre != component")
        edges = stage(cross_edges.select("component", "centre").distinct())
        n_partitions = math.ceil(edges.count() / edges_per_task)
        if not n_partitions:
            break
        edges = (
            edges.repartitionByRange(n_partitions, "component", "centre")
            if n_partitions > 1
            else edges.coalesce(1)
        )

    labels = levels.pop()
    for level in reversed(levels):
        merged = level.join(labels.toDF("component", "merged"), "component", "left")
        labels = stage(
            merged.select("node", coalesce("merged", "component").alias("component"))
        )
    return labels
