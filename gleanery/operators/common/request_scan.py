"""Match a batch of requests against a large table in one scan, without materializing their cross join."""

import math
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import explode, lit, pmod, sequence
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.execution import MAX_BROADCAST_BYTES

# A factory that takes a set of requests and returns a function that finds their matches in a batch of rows.
Matcher = Callable[[pa.Table], Callable[[pa.Table], pa.Table]]

MAX_BROADCAST_REQUESTS = 10_000
ROWS_PER_TILE = 10_000
MAX_MATCHES_PER_BATCH = 4_000_000


def _get_request_count_and_block_size(requests_df: DataFrame) -> tuple[int, int]:
    """Return the request count and the maximum number of requests to send to a task at once."""
    request_count, size_bytes = requests_df.selectExpr(
        "count(*)", "coalesce(sum(octet_length(to_json(struct(*)))), 1)"
    ).first()
    return request_count, max(
        1,
        min(MAX_BROADCAST_REQUESTS, request_count * MAX_BROADCAST_BYTES // size_bytes),
    )


def scan_if_broadcastable(
    df: DataFrame, requests_df: DataFrame, matcher: Matcher, schema: str
) -> DataFrame | None:
    """Match requests like :func:`scan_for_requests`, but return None if they are too large to broadcast."""
    request_count, block_size = _get_request_count_and_block_size(requests_df)
    return (
        _scan_with_broadcast(
            df, requests_df, request_count, matcher, StructType.fromDDL(schema)
        )
        if request_count <= block_size
        else None
    )


def scan_for_requests(
    df: DataFrame, requests_df: DataFrame, matcher: Matcher, schema: str
) -> DataFrame:
    """Return all matches between requests and rows, with the given schema. Each input's first column must be its id.

    If the requests are small enough, they are broadcast to avoid shuffling the table. Otherwise both sides are
    hash-partitioned into bounded blocks, and each pair of request block and row block is matched separately.
    """
    request_count, block_size = _get_request_count_and_block_size(requests_df)
    if request_count > block_size:
        return _scan_in_tiles(
            df, requests_df, matcher, StructType.fromDDL(schema), block_size
        )
    return _scan_with_broadcast(
        df, requests_df, request_count, matcher, StructType.fromDDL(schema)
    )


def _scan_with_broadcast(
    df: DataFrame,
    requests_df: DataFrame,
    request_count: int,
    matcher: Matcher,
    result_schema: StructType,
) -> DataFrame:
    arrow_schema = to_arrow_schema(result_schema)
    if request_count == 0:
        return df.sparkSession.createDataFrame(
            arrow_schema.empty_table(), result_schema
        )
    broadcast_requests = df.sparkSession.sparkContext.broadcast(requests_df.toArrow())

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _iter_match_batches(
            batches, broadcast_requests.value, matcher, arrow_schema
        )

    return df.mapInArrow(scan_partition, result_schema)


def _iter_match_batches(
    batches: Iterable[pa.RecordBatch],
    requests: pa.Table,
    matcher: Matcher,
    arrow_schema: pa.Schema,
) -> Iterator[pa.RecordBatch]:
    """Match rows in slices small enough for the result to fit in memory even if every request matches every row."""
    match = matcher(requests)
    slice_size = max(1, MAX_MATCHES_PER_BATCH // requests.num_rows)
    for batch in batches:
        for start in range(0, batch.num_rows, slice_size):
            yield from match(
                pa.Table.from_batches([batch.slice(start, slice_size)])
            ).cast(arrow_schema).to_batches()


def _scan_in_tiles(
    df: DataFrame,
    requests_df: DataFrame,
    matcher: Matcher,
    result_schema: StructType,
    block_size: int,
) -> DataFrame:
    arrow_schema = to_arrow_schema(result_schema)
    block_counts = {
        "_row_block": max(1, math.ceil(df.count() / ROWS_PER_TILE)),
        "_request_block": math.ceil(requests_df.count() / block_size),
    }

    def group_by_tile(input_df: DataFrame, block_key: str, replica_key: str):
        bucketed_df = input_df.withColumn(
            block_key, pmod(F.hash(input_df.columns[0]), block_counts[block_key])
        )
        return bucketed_df.withColumn(
            replica_key, explode(sequence(lit(0), lit(block_counts[replica_key] - 1)))
        ).groupBy(*block_counts)

    def match_tile(row_block: pa.Table, request_block: pa.Table) -> pa.Table:
        if request_block.num_rows == 0:
            return arrow_schema.empty_table()
        return pa.Table.from_batches(
            _iter_match_batches(
                row_block.to_batches(), request_block, matcher, arrow_schema
            ),
            arrow_schema,
        )

    tiles = group_by_tile(df, "_row_block", "_request_block").cogroup(
        group_by_tile(requests_df, "_request_block", "_row_block")
    )
    return tiles.applyInArrow(match_tile, result_schema)
