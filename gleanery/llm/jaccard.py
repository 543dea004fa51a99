"""Exact Jaccard similarity self-join on word shingles, and near-duplicate clustering.

Identical sets are deduplicated first. The distinct sets are assigned to size bands (``shingles``), pruned to those
that can have a match (``neighbourhoods``), and compared by bitmap and then exactly (``tiles``).
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    inline,
    isnull,
    lit,
    min_by,
    monotonically_increasing_id,
    struct,
    when,
    zeroifnull,
)

from gleanery.execution import join_large, stage
from gleanery.llm.batches import (
    left_join_results,
    doc_key,
    map_text_slices,
    repartition_small_corpus,
    temp_column_name,
    sanitize_text,
    with_struct_fields,
)
from gleanery.llm.components import connected_components
from gleanery.llm.neighbourhoods import count_shared_parts, find_neighbourhoods
from gleanery.llm.ragged import segment_sums, to_lists
from gleanery.llm.shingles import SizeBandEntries, JaccardCriterion
from gleanery.llm.tiles import BLOCK_SETS, compare_in_tiles, connect_in_tiles

SUMMARY_FIELDS = """n_shingles long, set_hash long, set_check long,
    bands array<struct<is_visitor: boolean, max_distance: long, detail: long>>"""
CONTENT_FIELDS = """shingles array<long>,
    bands array<struct<is_visitor: boolean, max_distance: long, detail: array<long>>>"""


def _bands(
    entries: SizeBandEntries, detail: np.ndarray | pa.Array, n_sets: int
) -> pa.Array:
    field_names = ["is_visitor", "max_distance", "detail"]
    structs = pa.StructArray.from_arrays(
        [entries.is_visitor, entries.max_distance, detail], field_names
    )
    return to_lists(structs, np.searchsorted(entries.sets, np.arange(n_sets + 1)))


def _summarize_shingle_sets(texts: pa.Array, resemblance: JaccardCriterion) -> tuple:
    """Return each set's size, fingerprint and number of non-empty parts per band."""
    sets = resemblance.sets(texts)
    entries = resemblance.entries(sets)
    n_parts = segment_sums(entries.signatures & 1 == 0, entries.offsets)
    return (
        np.diff(sets.offsets),
        *sets.fingerprints().T,
        _bands(entries, n_parts, len(texts)),
    )


def _compute_shingles_and_signatures(
    texts: pa.Array, resemblance: JaccardCriterion
) -> tuple:
    """Return each set's shingles and its signatures per band."""
    sets = resemblance.sets(texts)
    entries = resemblance.entries(sets)
    signatures = to_lists(entries.signatures, entries.offsets)
    return to_lists(sets.shingles.view(np.int64), sets.offsets), _bands(
        entries, signatures, len(texts)
    )


def _load_candidate_entries(
    texts: DataFrame, sets: DataFrame, resemblance: JaccardCriterion
) -> DataFrame:
    """Return the entries that share enough parts to have a match, with shingles recomputed from one text per set."""
    entries = sets.select("*", inline("bands")).withColumnRenamed("detail", "n_parts")
    shared_counts = count_shared_parts(
        texts, resemblance, entries.agg(zeroifnull(F.sum("n_parts"))).first()[0]
    )
    owner = col("set_hash").bitwiseXOR(col("is_visitor").cast("long"))
    entries = entries.withColumn("owner", owner).join(shared_counts, "owner", "left")
    entries = entries.filter(
        zeroifnull("n_shared") >= col("n_parts") - col("max_distance")
    )
    candidate_sets = entries.groupBy("key", "set_no", "copies", "n_shingles").agg(
        collect_list("is_visitor").alias("open")
    )

    candidate_texts = join_large(texts, candidate_sets, "key").dropDuplicates(
        ["set_no"]
    )
    content = map_text_slices(
        partial(_compute_shingles_and_signatures, resemblance=resemblance),
        CONTENT_FIELDS,
        sanitize_text(),
    )
    shingled = with_struct_fields(candidate_texts, content)
    candidate_entries = shingled.select("*", inline("bands")).filter(
        array_contains("open", col("is_visitor"))
    )
    entry_id = (2 * col("set_no") + col("is_visitor").cast("long")).alias("entry")
    signatures = col("detail").alias("signatures")
    return candidate_entries.select(
        entry_id,
        "set_no",
        "copies",
        "n_shingles",
        "is_visitor",
        "max_distance",
        "shingles",
        signatures,
    )


def jaccard_join(
    docs: DataFrame,
    resemblance: JaccardCriterion = JaccardCriterion(),
    block_sets: int = BLOCK_SETS,
    count_links: bool = True,
) -> DataFrame:
    """Return each row's ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` (its number of near-duplicates).

    ``component_id`` is the smallest id in the row's connected component, and ``component_key`` is that document's
    ``doc_key``. Null ids sort last. A null or blank text has an empty set and no links. Identical rows are linked like
    any other duplicates, other columns are ignored, and empty input returns no rows. The result is exact unless two
    shingles in a document pair have a 64-bit hash collision.

    Counting links between distinct near-duplicates requires comparing every pair. Disabling ``count_links`` gives the
    same components at a much lower cost for very large clusters, and ``n_links`` is then null for rows with any links.
    """
    texts = repartition_small_corpus(docs.select("doc_id", "text")).select(
        doc_key().alias("key"), "text"
    )
    summary = map_text_slices(
        partial(_summarize_shingle_sets, resemblance=resemblance),
        SUMMARY_FIELDS,
        sanitize_text(),
    )
    doc_summaries = stage(with_struct_fields(texts, summary).drop("text"))

    min_key = min_by("key", struct(isnull("key.doc_id"), "key"))
    sets = doc_summaries.filter("n_shingles > 0").groupBy(
        "set_hash", "set_check", "n_shingles", "bands"
    )
    sets = sets.agg(count("*").alias("copies"), min_key.alias("key"))
    sets = stage(sets.withColumn("set_no", monotonically_increasing_id()))

    entries = stage(_load_candidate_entries(texts, sets, resemblance))
    find_links = compare_in_tiles if count_links else connect_in_tiles
    links = find_links(
        entries, find_neighbourhoods(entries, block_sets), resemblance, block_sets
    )
    components = connected_components(links.select("set_no", "reaches")).toDF(
        "set_no", "component"
    )
    representatives = (
        sets.join(components, "set_no")
        .groupBy("component")
        .agg(min_key.alias("component_key"))
    )
    linked = components.join(stage(representatives), "component")
    linked = linked.join(
        links.groupBy("set_no").agg(F.sum("n_links").alias("n_links")), "set_no"
    )

    set_results = sets.join(linked, "set_no", "left").select(
        "set_hash",
        "set_check",
        coalesce("component_key", "key").alias("component_key"),
        (col("copies") - 1 + zeroifnull("n_links")).alias("n_links"),
    )
    component_key = coalesce("component_key", "key")
    n_links = zeroifnull("n_links")
    return doc_summaries.join(
        stage(set_results), ["set_hash", "set_check"], "left"
    ).select(
        "key.doc_id",
        "n_shingles",
        component_key["doc_id"].alias("component_id"),
        when(lit(count_links) | (n_links == 0), n_links).alias("n_links"),
        col("key").alias("doc_key"),
        component_key.alias("component_key"),
    )


def drop_near_duplicates(
    docs: DataFrame, resemblance: JaccardCriterion = JaccardCriterion()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster, preserving all columns.

    Identical rows are deduplicated too. Rows without words have no links, so they are all kept.
    """
    linked = jaccard_join(docs, resemblance, count_links=False).filter(
        "n_links IS NULL"
    )
    is_representative = (col("doc_key") == col("component_key")).alias("is_first")
    key_counts = linked.groupBy(col("doc_key").alias("key"), is_representative).count()
    duplicates = stage(key_counts.filter("count > 1 OR NOT is_first"))
    keep_col = temp_column_name()
    flagged_docs = left_join_results(
        docs, duplicates.select("key", col("is_first").alias(keep_col))
    )
    retained_docs = flagged_docs.filter(isnull(keep_col)).drop(keep_col)
    if duplicates.filter("is_first").isEmpty():
        return retained_docs
    return retained_docs.union(
        flagged_docs.filter(col(keep_col))
        .withColumn(keep_col, doc_key())
        .dropDuplicates([keep_col])
        .drop(keep_col)
    )
