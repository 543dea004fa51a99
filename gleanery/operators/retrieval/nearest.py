"""Exact nearest-neighbour search for a batch of questions, in one scan of the index."""

from collections import defaultdict
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, expr, isnotnull, when, xxhash64

from gleanery.execution import limit_arrow_batch_size
from gleanery.functions.embedding import hash_embedding, vectors_to_matrix
from gleanery.operators.common.groups import top_per_key
from gleanery.operators.common.request_scan import scan_for_requests
from gleanery.operators.retrieval.index import Embedder

RETRIEVED_CHUNKS = 5
# Distances equal to this many decimals are ties, so rankings do not depend on floating-point summation order.
TIE_DECIMALS = 9
TITLE_SCOPE = "title"
CATEGORY_SCOPE = "category"
FULL_SCOPE = "all"

_RANKING_COLUMNS = ["closeness", "document_id", "chunk_index"]


def _build_chunk_matcher(
    limit: int, questions: pa.Table
) -> Callable[[pa.Table], pa.Table]:
    """Build a stateful matcher that returns each question's top chunks in a batch, pruned against earlier batches."""
    request_ids = questions["request_id"].to_numpy()
    query_vectors = vectors_to_matrix(questions["embedding"])
    best_distances = np.full((len(query_vectors), limit), np.inf)
    queries_by_scope: dict[str | None, dict] = defaultdict(lambda: defaultdict(list))
    for index, scope in enumerate(
        questions.select(["scope_column", "scope_values"]).to_pylist()
    ):
        for value in scope["scope_values"] if scope["scope_column"] else [None]:
            queries_by_scope[scope["scope_column"]][value].append(index)

    def iter_scope_groups(
        keys: pd.DataFrame,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of the questions and chunks that share each scope value."""
        for column, queries_by_value in queries_by_scope.items():
            chunks_by_value = (
                keys.groupby(column).indices if column else {None: np.arange(len(keys))}
            )
            for value in chunks_by_value.keys() & queries_by_value.keys():
                yield np.array(queries_by_value[value]), chunks_by_value[value]

    def match_batch(chunks: pa.Table) -> pa.Table:
        keys = chunks.drop_columns("embedding").to_pandas()
        chunk_vectors = vectors_to_matrix(chunks["embedding"])
        matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
        for query_idx, chunk_idx in iter_scope_groups(keys):
            distances = squared_distances(
                query_vectors[query_idx], chunk_vectors[chunk_idx]
            )
            best_distances[query_idx] = np.partition(
                np.hstack([best_distances[query_idx], distances]), limit - 1, axis=1
            )[:, :limit]
            cutoff = (
                best_distances[query_idx].max(axis=1, keepdims=True, initial=0)
                + 2 * 10.0**-TIE_DECIMALS
            )
            rows, columns = np.nonzero(distances <= cutoff)
            matches.append(
                (query_idx[rows], chunk_idx[columns], distances[rows, columns])
            )
        query_idx, chunk_idx, distances = map(np.concatenate, zip(*matches))
        hits = keys[["document_id", "chunk_index"]].iloc[chunk_idx]
        hits = hits.assign(
            request_id=request_ids[query_idx],
            distance=distances,
            closeness=distances.round(TIE_DECIMALS),
        )
        return pa.Table.from_pandas(
            hits.sort_values(_RANKING_COLUMNS).groupby("request_id").head(limit),
            preserve_index=False,
        )

    return match_batch


def squared_distances(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute pairwise squared Euclidean distances between the rows of two matrices."""
    distances = left @ right.T
    distances *= -2
    distances += np.einsum("ij,ij->i", left, left)[:, None]
    distances += np.einsum("ij,ij->i", right, right)
    return np.maximum(distances, 0, out=distances)


def nearest_in_scope(
    questions: DataFrame, index: DataFrame, limit: int, scope_columns: list[str]
) -> DataFrame:
    """Return ``request_id, rank, document_id, chunk_index, distance`` for each question's nearest chunks.

    Each question must have an ``embedding``. It searches the chunks whose ``scope_column`` (one of ``scope_columns``)
    is in its ``scope_values``, or all chunks if ``scope_column`` is null. Ties are broken by lowest document id, then
    lowest chunk index.
    """
    limit_arrow_batch_size(index.sparkSession)
    columns = dict.fromkeys(["document_id", "chunk_index", *scope_columns, "embedding"])
    hits = scan_for_requests(
        index.select(
            xxhash64("document_id", "chunk_index").alias("chunk_key"), *columns
        ),
        questions.select("request_id", "embedding", "scope_column", "scope_values"),
        partial(_build_chunk_matcher, limit),
        "document_id bigint, chunk_index int, request_id bigint, distance double, closeness double",
    )
    top_hits = top_per_key(hits, ["request_id"], _RANKING_COLUMNS, limit)
    return top_hits.select(
        "request_id", "rank", "document_id", "chunk_index", "distance"
    )


def nearest_chunks(
    questions: DataFrame,
    index: DataFrame,
    limit: int = RETRIEVED_CHUNKS,
    embed: Embedder = hash_embedding,
) -> DataFrame:
    """Return each question's nearest chunks across the whole index."""
    unscoped = questions.selectExpr(
        "*", "string(null) AS scope_column", "array(0) AS scope_values"
    )
    return nearest_in_scope(
        unscoped.withColumn("embedding", embed(col("request_text"))), index, limit, []
    )


def scope_questions(questions: DataFrame, title_matches: DataFrame) -> DataFrame:
    """Add each question's ``scope``: title-matched ``document_ids``, falling back to category, then all documents."""
    # The collected list stays small because ``match_titles`` returns only a few documents per question.
    matched_ids = title_matches.groupBy("request_id").agg(
        collect_list("document_id").alias("document_ids")
    )
    scope = when(isnotnull("document_ids"), TITLE_SCOPE).when(
        col("category_id") != 0, CATEGORY_SCOPE
    )
    return questions.join(matched_ids, "request_id", "left").withColumn(
        "scope", scope.otherwise(FULL_SCOPE)
    )


def scoped_retrieval(
    scoped_questions: DataFrame,
    index: DataFrame,
    limit: int = RETRIEVED_CHUNKS,
    embed: Embedder = hash_embedding,
) -> DataFrame:
    """Return each question's nearest chunks within its scope. An empty scope returns no rows."""
    scope_column = f"CASE scope WHEN '{TITLE_SCOPE}' THEN 'document_id' WHEN '{CATEGORY_SCOPE}' THEN 'category_id' END"
    questions = scoped_questions.withColumns(
        {
            "embedding": embed(col("request_text")),
            "scope_column": expr(scope_column),
            "scope_values": expr("coalesce(document_ids, array(category_id))"),
        }
    )
    hits = nearest_in_scope(questions, index, limit, ["document_id", "category_id"])
    hits_with_scope = hits.join(
        scoped_questions.select("request_id", "scope"), "request_id"
    )
    return hits_with_scope.select(
        "request_id", "rank", "scope", "document_id", "chunk_index", "distance"
    )
