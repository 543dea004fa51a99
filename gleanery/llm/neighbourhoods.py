"""Generate candidate groups within a size band for the similarity join, with no false negatives.

Self-joining a whole band would be quadratic in the corpus size. Similar sets must agree on many of their parts (the
pigeonhole filter of Arasu et al., 2006), which allows two pruning steps. First, a set that shares too few part
signatures with the rest of the corpus cannot have a match; this eliminates most sets. Second, a remaining set can only
match a set that shares one of its rarest signatures (the prefix filter). Each connected component of the resulting
graph is a neighbourhood.

A long chain of texts also forms one component, although few of its pairs share a signature. Such a sparse neighbourhood
is split into small overlapping ones, each centred on the lowest entry ID for one or more signatures.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    explode,
    greatest,
    lit,
    pmod,
    posexplode,
    size,
    sort_array,
    struct,
    xxhash64,
)

from gleanery.execution import stage
from gleanery.llm.batches import slice_batches, sanitize_text
from gleanery.llm.components import connected_components
from gleanery.llm.ragged import from_lists, parent_indices, run_offsets, to_lists
from gleanery.llm.shingles import JaccardCriterion
from gleanery.llm.words import mix

SIGNATURES_PER_BUCKET = 1_000_000
MIN_BUCKETS = 512
SLICE_BYTES = 2 << 20
NO_OWNER = 0


def _has_other_owner(signatures: np.ndarray, owners: np.ndarray) -> np.ndarray:
    order = np.argsort(signatures)
    offsets = run_offsets(signatures[order])
    owners = owners[order]
    has_multiple_owners = np.minimum.reduceat(
        owners, offsets[:-1]
    ) != np.maximum.reduceat(owners, offsets[:-1])
    is_shared = np.empty(len(order), bool)
    is_shared[order] = np.repeat(has_multiple_owners, np.diff(offsets))
    return is_shared


def _pack_signatures(
    batches: Iterator[pa.RecordBatch], resemblance: JaccardCriterion, n_buckets: int
) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, SLICE_BYTES):
        sets = resemblance.sets(batch["text"].unique())
        entries = resemblance.entries(sets)
        is_nonempty = entries.signatures & 1 == 0
        signatures = entries.signatures[is_nonempty].view(np.uint64)
        owners = (sets.fingerprints()[entries.sets, 0] ^ entries.is_visitor)[
            parent_indices(entries.offsets)[is_nonempty]
        ]

        # Signatures shared within this slice may be hot keys, so salt them per slice to avoid skew. Send one unsalted
        # placeholder to each signature's original bucket so that owners in other slices still count it as shared.
        is_shared = _has_other_owner(signatures, owners)
        placeholders = np.unique(signatures[is_shared])
        signatures[is_shared] = mix(signatures[is_shared] ^ signatures.sum())
        signatures = np.append(signatures, placeholders)
        owners = np.append(owners, np.full(len(placeholders), NO_OWNER))

        # 32 bits are enough within a bucket: a hash collision only adds a false positive that a later step rejects.
        buckets = ((signatures >> 32) % n_buckets).astype(np.int32)
        order = np.argsort(buckets, kind="stable")
        offsets = run_offsets(buckets[order])
        list_columns = to_lists(signatures[order].astype(np.int32), offsets), to_lists(
            owners[order], offsets
        )
        yield pa.record_batch(
            [buckets[order[offsets[:-1]]], *list_columns],
            ["bucket", "signatures", "owners"],
        )


def _count_shared(bucket: pa.Table) -> pa.Table:
    signatures, owners = (
        from_lists(bucket[name].combine_chunks())[0]
        for name in ("signatures", "owners")
    )
    matched_owners = owners[_has_other_owner(signatures, owners) & (owners != NO_OWNER)]
    return pa.table(
        list(np.unique(matched_owners, return_counts=True)), ["owner", "n_shared"]
    )


def count_shared_parts(
    docs: DataFrame, resemblance: JaccardCriterion, n_signatures: int
) -> DataFrame:
    """Return an upper bound (``n_shared``) on the number of non-empty parts each entry shares with other sets.

    Entries with a count of zero are omitted. Rows are keyed by ``owner``: the first half of the set's fingerprint, with
    the lowest bit flipped if ``is_visitor`` is set.
    """
    n_buckets = max(MIN_BUCKETS, n_signatures // SIGNATURES_PER_BUCKET)
    # Sort for determinism: a retried task must produce the same slices to send the same rows to each bucket.
    packed = (
        docs.select(sanitize_text().alias("text"))
        .sortWithinPartitions(xxhash64("text"))
        .mapInArrow(
            partial(_pack_signatures, resemblance=resemblance, n_buckets=n_buckets),
            "bucket int, signatures array<int>, owners array<long>",
        )
    )
    counts = packed.groupBy("bucket").applyInArrow(
        _count_shared, "owner long, n_shared long"
    )
    return counts.groupBy("owner").agg(F.sum("n_shared").alias("n_shared"))


def _split_sparse_neighbourhoods(
    edges: DataFrame, members: DataFrame, block_size: int
) -> DataFrame:
    """Split each large neighbourhood into overlapping ones if that shuffles fewer sets to the comparison tiles."""
    unsplit = members.withColumn("earlier", array().cast("array<long>"))
    cost = col("count") * ceil(col("count") / block_size)
    oversized = (
        members.groupBy("neighbourhood").count().filter(col("count") > block_size)
    )
    if (
        oversized := stage(oversized.select("neighbourhood", cost.alias("whole_cost")))
    ).isEmpty():
        return unsplit
    oversized_edges = edges.join(members.join(oversized, "neighbourhood"), "entry")
    centres = stage(
        oversized_edges.groupBy("signature").agg(F.min("entry").alias("centre"))
    )
    assignments = stage(
        oversized_edges.join(centres, "signature").drop("signature").distinct()
    )
    sizes = (
        assignments.groupBy("neighbourhood", "whole_cost", "centre")
        .count()
        .groupBy("neighbourhood", "whole_cost")
    )
    sparse = stage(
        sizes.agg(F.sum(cost).alias("cost"))
        .filter("cost < whole_cost")
        .select("neighbourhood")
    )
    entry_centres = assignments.join(sparse, "neighbourhood").groupBy("entry")
    entry_centres = entry_centres.agg(sort_array(collect_list("centre")).alias("own"))
    split = entry_centres.select("*", posexplode("own")).selectExpr(
        "entry", "col", "slice(own, 1, pos)"
    )
    # An unsplit neighbourhood uses one of its own nodes as its ID, so it cannot collide with a centre from another.
    return (
        unsplit.join(sparse, "neighbourhood", "left_anti")
        .select(unsplit.columns)
        .union(split)
    )


def find_neighbourhoods(entries: DataFrame, block_size: int) -> DataFrame:
    """Return one row per candidate ``entry`` and ``neighbourhood``, based on ``signatures`` and ``max_distance``.

    ``earlier`` lists the entry's neighbourhoods with a lower ID. Each pair is assigned to the lowest one it shares.
    """
    entry_signatures = entries.select("entry", explode("signatures").alias("signature"))
    shared_signatures = stage(
        entry_signatures.groupBy("signature").count().filter("count > 1")
    )
    # A match shares at least one of any max_distance + 1 signatures. All entries use the same global sort order, so
    # the prefixes of matching entries overlap. Unshared signatures sort first and are omitted.
    sort_key = struct(pmod("signature", 2).alias("is_empty"), "count", "signature")
    suffix_length = (
        (size("signatures") - col("max_distance") - 1).cast("int").alias("spare")
    )
    ranked = entries.select("entry", suffix_length, "signatures").withColumn(
        "signature", explode("signatures")
    )
    ranked = ranked.drop("signatures").join(shared_signatures, "signature")
    ranked = ranked.groupBy("entry", "spare").agg(
        sort_array(collect_list(sort_key))["signature"].alias("shared")
    )
    prefix = F.slice("shared", 1, greatest(size("shared") - col("spare"), lit(0)))
    # Entry IDs are non-negative, so setting the sign bit on signatures distinguishes the two node types.
    edges = ranked.select("entry", explode(prefix).alias("signature"))
    edges = stage(
        edges.select(
            "entry", col("signature").bitwiseOR(lit(-(1 << 63))).alias("signature")
        )
    )
    members = stage(
        connected_components(edges).filter("node >= 0").toDF("entry", "neighbourhood")
    )
    return _split_sparse_neighbourhoods(edges, members, block_size)
