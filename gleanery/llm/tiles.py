"""Compare the shingle sets in each neighbourhood using tiles of bounded size.

Each neighbourhood is split into blocks, and a tile is a pair of blocks, so even a very large neighbourhood is
distributed across the cluster. Within a tile, each set is hashed into a bitmap. The Hamming distance between two
bitmaps is a lower bound on the size of the sets' symmetric difference (Sandes et al., 2020), which gives an upper bound
on their overlap. Pairs that pass this filter are verified exactly. A tile returns one row per matched set, not per pair.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    count_if,
    explode,
    greatest,
    least,
    lit,
    max_by,
    pmod,
    sequence,
    when,
)

from gleanery.execution import join_large, stage
from gleanery.llm.components import connected_components, min_reachable_nodes
from gleanery.llm.ragged import (
    slices_by_weight,
    from_lists,
    lengths_to_offsets,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from gleanery.llm.shingles import JaccardCriterion

MIN_BLOCK_SETS, BLOCK_SETS = 32, 1024
BLOCK_SHINGLES = 500_000
MAX_ALL_PAIRS_BLOCKS = 4
BITS_PER_SHINGLE = 2
ELEMENTS_PER_BATCH = 1 << 19

LINK_SCHEMA = "set_no long, reaches long, n_links long"


def _differences_from_majority(
    shingles: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Encode each set as the sorted ids of its symmetric difference with the shingles found in most of the tile's sets.

    This preserves pairwise distances and makes the arrays for near-duplicates very short.
    """
    n_sets = len(offsets) - 1
    _, shingle_ids, counts = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    majority_keys = (np.arange(n_sets)[:, None] << 32) + np.flatnonzero(
        2 * counts > n_sets
    )
    differences = np.setxor1d(
        (parent_indices(offsets) << 32) + shingle_ids,
        majority_keys.ravel(),
        assume_unique=True,
    )
    return differences & 0xFFFFFFFF, lengths_to_offsets(
        np.bincount(differences >> 32, minlength=n_sets)
    )


def _build_bitmaps(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Build one bitmap per set as a row of 64-bit words. Each value is the rank of a hash and flips one bit."""
    n_sets = len(offsets) - 1
    n_words = 1 + BITS_PER_SHINGLE * int(np.diff(offsets).max()) // 64
    bitmaps = np.zeros(n_sets * n_words, np.int64)
    bits = values % (64 * n_words)
    np.bitwise_xor.at(
        bitmaps, parent_indices(offsets) * n_words + (bits >> 6), 1 << (bits & 63)
    )
    return bitmaps.view(np.uint64).reshape(n_sets, n_words)


def _intersection_sizes(
    values: np.ndarray, offsets: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Compute the exact overlap of each pair of sorted arrays by binary-searching the right for the left's values."""
    sizes = np.diff(offsets)[left]
    overlaps = np.empty(len(left), np.int64)
    sorted_keys = np.append(
        (parent_indices(offsets) << 32) + values, np.iinfo(np.int64).max
    )
    for batch in slices_by_weight(sizes, ELEMENTS_PER_BATCH):
        probe_keys = (
            np.repeat(right[batch] << 32, sizes[batch])
            + values[concat_ranges(offsets[left[batch]], sizes[batch])]
        )
        overlaps[batch] = segment_sums(
            sorted_keys[np.searchsorted(sorted_keys, probe_keys)] == probe_keys,
            lengths_to_offsets(sizes[batch]),
        )
    return overlaps


def _find_similar_pairs(
    tile: pa.Table, resemblance: JaccardCriterion
) -> Iterator[np.ndarray]:
    shingles, offsets = from_lists(tile["shingles"].combine_chunks())
    sizes = np.diff(offsets)
    is_visitor = tile["is_visitor"].to_numpy()
    block = tile["block"].to_numpy()
    values, offsets = _differences_from_majority(shingles, offsets)
    bitmaps = _build_bitmaps(values, offsets)
    lengths = np.diff(offsets)
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    rows = np.flatnonzero(block == low)
    columns = np.flatnonzero(block == high)
    earlier, earlier_offsets = from_lists(tile["earlier"].combine_chunks())
    earlier = np.unique(earlier, return_inverse=True)[1]

    for batch in slices_by_weight(
        np.full(len(rows), bitmaps[columns].size), ELEMENTS_PER_BATCH
    ):
        batch_rows = rows[batch, None]
        total_size = sizes[batch_rows] + sizes[columns]
        hamming_distance = np.bitwise_count(bitmaps[batch_rows] ^ bitmaps[columns]).sum(
            2, int
        )
        is_candidate = ~(is_visitor[batch_rows] & is_visitor[columns]) & (
            (batch_rows < columns) | (low != high)
        )
        left, right = np.nonzero(
            is_candidate
            & resemblance.links((total_size - hamming_distance) // 2, total_size)
        )
        total_size = total_size[left, right]
        left = batch_rows[left, 0]
        right = columns[right]
        if len(earlier):
            is_first_comparison = (
                _intersection_sizes(earlier, earlier_offsets, left, right) == 0
            )
            total_size = total_size[is_first_comparison]
            left = left[is_first_comparison]
            right = right[is_first_comparison]
        distance = (
            lengths[left]
            + lengths[right]
            - 2 * _intersection_sizes(values, offsets, left, right)
        )
        yield np.stack([left, right])[
            :, resemblance.links((total_size - distance) // 2, total_size)
        ]


def _compare_tile(tile: pa.Table, resemblance: JaccardCriterion) -> pa.Table:
    pairs = np.concatenate(
        [np.empty((2, 0), int), *_find_similar_pairs(tile, resemblance)], axis=1
    )
    set_ids = tile["set_no"].to_numpy()
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, pairs.ravel(), tile["copies"].to_numpy()[pairs[::-1].ravel()])
    links = pa.table(
        {
            "set_no": set_ids,
            "reaches": set_ids[min_reachable_nodes(len(tile), *pairs)],
            "n_links": n_links,
        }
    )
    return links.filter(n_links > 0)


def _compare_blocks(
    member_entries: DataFrame,
    block: Column,
    paired_blocks: Column,
    resemblance: JaccardCriterion,
) -> DataFrame:
    """Assign entries to ``block`` and compare it with each of its ``paired_blocks``. The pairing must be symmetric."""
    exploded = member_entries.withColumn("block", block).withColumn(
        "other", explode(paired_blocks)
    )
    tile_keys = least("block", "other").alias("low"), greatest("block", "other").alias(
        "high"
    )
    tiles = exploded.select(
        "neighbourhood",
        *tile_keys,
        "block",
        "set_no",
        "copies",
        "is_visitor",
        "shingles",
        "earlier",
    )
    tiles = tiles.groupBy("neighbourhood", "low", "high")
    return stage(
        tiles.applyInArrow(lambda tile: _compare_tile(tile, resemblance), LINK_SCHEMA)
    )


def _blocks_needed(block_sets: float, condition: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed by the members matching ``condition``."""
    total_shingles = F.sum(when(condition, col("n_shingles")))
    return ceil(
        greatest(count_if(condition) / block_sets, total_shingles / BLOCK_SHINGLES)
    ).cast("int")


def _block_indices(n_blocks: Column) -> Column:
    return when(n_blocks > 0, sequence(lit(0), n_blocks - 1))


def _plan_blocks(members: DataFrame, block_sets: int) -> DataFrame:
    """Add ``n_sets`` and ``n_blocks`` to each member, dropping neighbourhoods with only one set.

    The block count is high enough to bound memory per tile and to give each neighbourhood a share of the tasks
    proportional to its share of all pairs.
    """
    grouped = members.groupBy("neighbourhood")
    total_pairs = grouped.count().agg(F.sum(col("count") ** 2 / 2)).first()[0] or 1
    pairs_per_task = total_pairs / int(
        members.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    n_blocks = _blocks_needed(
        min(block_sets, max(MIN_BLOCK_SETS, pairs_per_task**0.5)), lit(True)
    )
    sizes = stage(
        grouped.agg(count("*").alias("n_sets"), n_blocks.alias("n_blocks")).filter(
            "n_sets > 1"
        )
    )
    return members.join(sizes, "neighbourhood")


def _neighbourhood_members(entries: DataFrame, neighbourhoods: DataFrame) -> DataFrame:
    return stage(
        entries.select("entry", "set_no", "n_shingles").join(neighbourhoods, "entry")
    )


def _join_entries_to_members(entries: DataFrame, members: DataFrame) -> DataFrame:
    return join_large(entries, members.drop("set_no", "n_shingles"), "entry")


def compare_in_tiles(
    entries: DataFrame,
    neighbourhoods: DataFrame,
    resemblance: JaccardCriterion,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return a row per tile and matched set: ``set_no``, a connected set (``reaches``) and a match count (``n_links``).

    ``entries`` must have ``entry``, ``set_no``, ``is_visitor``, the sorted ``shingles`` and the number of ``copies`` of
    the set, each of which counts as a match. Every pair is verified in exactly one tile.
    """
    member_entries = _join_entries_to_members(
        entries,
        _plan_blocks(_neighbourhood_members(entries, neighbourhoods), block_sets),
    )
    return _compare_blocks(
        member_entries,
        pmod(F.hash("set_no"), "n_blocks"),
        _block_indices(col("n_blocks")),
        resemblance,
    )


def connect_in_tiles(
    entries: DataFrame,
    neighbourhoods: DataFrame,
    resemblance: JaccardCriterion,
    block_sets: int = BLOCK_SETS,
) -> DataFrame:
    """Return edges with the same connected components as :func:`compare_in_tiles`, without counting every match.

    In a large neighbourhood, each block is first compared only with itself and block 0, which connects most of a
    near-duplicate cluster at linear cost. A second pass compares all pairs except those within the largest component.
    """
    members = _plan_blocks(_neighbourhood_members(entries, neighbourhoods), block_sets)
    block = col("block")
    n_blocks = col("n_blocks")
    is_large = col("n_sets") > MAX_ALL_PAIRS_BLOCKS * block_sets
    paired_blocks = when(is_large & (block > 0), array(lit(0), block)).otherwise(
        _block_indices(n_blocks)
    )
    links = _compare_blocks(
        _join_entries_to_members(entries, members),
        pmod(F.hash("set_no"), n_blocks),
        paired_blocks,
        resemblance,
    )
    if members.filter(is_large).isEmpty():
        return links

    components = connected_components(links.select("set_no", "reaches")).toDF(
        "set_no", "component"
    )
    members = members.filter(is_large).join(components, "set_no", "left")
    members = stage(members.withColumn("component", coalesce("component", "set_no")))
    component_sizes = (
        members.groupBy("neighbourhood", "component").count().groupBy("neighbourhood")
    )
    members = members.join(
        stage(component_sizes.agg(max_by("component", "count").alias("largest"))),
        "neighbourhood",
    )
    is_outside_largest = col("component") != col("largest")
    n_outer_blocks = col("outer")
    n_inner_blocks = col("inner")
    block_counts = members.groupBy("neighbourhood").agg(
        _blocks_needed(block_sets, is_outside_largest).alias("outer"),
        _blocks_needed(block_sets, ~is_outside_largest).alias("inner"),
    )
    members = members.join(
        stage(block_counts.filter(n_outer_blocks > 0)), "neighbourhood"
    )
    block = when(is_outside_largest, pmod(F.hash("set_no"), n_outer_blocks)).otherwise(
        n_outer_blocks + pmod(F.hash("set_no"), n_inner_blocks)
    )
    paired_blocks = _block_indices(
        when(is_outside_largest, n_outer_blocks + n_inner_blocks).otherwise(
            n_outer_blocks
        )
    )
    return links.union(
        _compare_blocks(
            _join_entries_to_members(entries, members),
            block,
            paired_blocks,
            resemblance,
        )
    )
