"""Helpers for checkpointing and staging intermediate results, size-aware joins and concurrent Spark actions."""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any
from urllib.parse import urlsplit

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from gleanery.errors import GleaneryError
from gleanery.functions.columns import quoted

CHECKPOINT_SETTING = "spark.checkpoint.dir"
_STAGING_SCOPE = "gleanery.stagingScope"
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "1m"

# Size limits for collecting to the driver, for broadcasting, and for shuffles too cheap to be worth avoiding.
SMALL_RESULT_ROWS = 10_000
MAX_BROADCAST_BYTES = 64 << 20
CHEAP_SHUFFLE_BYTES = 32 << 20

SMALL_SPLIT_BYTES = 4 << 20
FULL_SPLIT_BYTES = 32 << 20
MAX_CONCURRENT_ACTIONS = 8


def get_checkpoint_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it gets a temporary folder that goes when Python exits.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None)
    current_dir = sc.getCheckpointDir()
    if configured_dir and (
        current_dir is None or urlsplit(configured_dir).path not in current_dir
    ):
        sc.setCheckpointDir(configured_dir)
    elif current_dir is None:
        if not sc.master.startswith("local"):
            raise GleaneryError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share."
            )
        temp_dir = tempfile.mkdtemp(prefix="gleanery-")
        atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
        sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_staging_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory."""
    return f"{get_checkpoint_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as a reliable checkpoint, which survives executor loss."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def stage(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in the checkpoint directory, so that downstream reads can prune columns.

    The files survive executor loss and are deleted when the :func:`staging_scope` or the application ends.
    """
    return _stage_in_scope(
        df.sparkSession.sparkContext.getLocalProperty(_STAGING_SCOPE), df
    )


def stage_result(spark: SparkSession, compute: Callable[[], DataFrame]) -> DataFrame:
    """:func:`stage` the result of ``compute``, then delete any intermediate files it staged."""
    parent_scope = spark.sparkContext.getLocalProperty(_STAGING_SCOPE)
    with staging_scope(spark):
        return _stage_in_scope(parent_scope, compute())


def _stage_in_scope(scope: str | None, df: DataFrame) -> DataFrame:
    spark = df.sparkSession
    staging_dir = (
        f"{scope}/{uuid.uuid4().hex}" if scope else new_staging_path(spark, "stage")
    )
    df.write.parquet(staging_dir)
    if not scope:
        fs, path = _resolve_hadoop_path(spark, staging_dir)
        fs.deleteOnExit(path)
    return spark.read.schema(df.schema).parquet(staging_dir)


@contextmanager
def staging_scope(spark: SparkSession) -> Iterator[str]:
    """Delete files staged within the block on exit, so that they do not accumulate in a long-running stream.

    Yields the scope's new directory, which callers can also use for their own temporary files.
    """
    sc = spark.sparkContext
    staging_dir = new_staging_path(spark, "stages")
    parent_scope = sc.getLocalProperty(_STAGING_SCOPE)
    sc.setLocalProperty(_STAGING_SCOPE, staging_dir)
    try:
        yield staging_dir
    finally:
        sc.setLocalProperty(_STAGING_SCOPE, parent_scope)
        fs, path = _resolve_hadoop_path(spark, staging_dir)
        fs.delete(path, True)


def _resolve_hadoop_path(spark: SparkSession, directory: str) -> tuple:
    path = spark._jvm.org.apache.hadoop.fs.Path(directory)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def materialize_statistics(stats_df: DataFrame) -> DataFrame:
    """Materialize a narrow statistics table as a local relation if it is small, otherwise as a checkpoint."""
    head = stats_df.limit(SMALL_RESULT_ROWS + 1).toArrow()
    if head.num_rows > SMALL_RESULT_ROWS or head.nbytes > MAX_BROADCAST_BYTES:
        return materialize(stats_df)
    return stats_df.sparkSession.createDataFrame(head, stats_df.schema)


def broadcast_if_small(stats_df: DataFrame) -> DataFrame:
    """Broadcast a :func:`materialize_statistics` result that passed its size check. Larger ones use a shuffle join."""
    return broadcast(stats_df) if stats_df.isLocal() else stats_df


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of settings or statistics whose size is known to Spark. Missing fields are null."""
    struct = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct)), struct
    )


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Callable[[], dict[str, Any]]]:
    """Attach SQL aggregates as observed metrics, without triggering an extra job.

    Returns the observed DataFrame and a function that retrieves the metrics once it has been written.
    """
    if not aggregates:
        return rows, dict
    observation = Observation()
    observed_df = rows.observe(
        observation, *(expr(sql).alias(name) for name, sql in aggregates.items())
    )
    return observed_df, lambda: observation.get


def _input_sizes(rows: DataFrame) -> list[tuple[str, int]]:
    jvm_leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    leaves = (jvm_leaves.apply(i) for i in range(jvm_leaves.size()))
    return [(leaf.nodeName(), int(leaf.stats().sizeInBytes())) for leaf in leaves]


def input_bytes(rows: DataFrame) -> int:
    """Return a DataFrame's total input size without running a job, using Spark's estimate for non-file sources."""
    return sum(size for _, size in _input_sizes(rows))


def file_bytes(rows: DataFrame) -> int:
    """Return :func:`input_bytes` excluding checkpoints, whose sizes can be arbitrarily overestimated."""
    return sum(
        size for node_name, size in _input_sizes(rows) if node_name != "LogicalRDD"
    )


def is_costly_to_shuffle(rows: DataFrame) -> bool:
    """Return whether the input is large enough that avoiding a shuffle justifies an extra job."""
    return input_bytes(rows) > CHEAP_SHUFFLE_BYTES


def _is_tiny(rows: DataFrame) -> bool:
    return input_bytes(rows) <= min(SMALL_SPLIT_BYTES, CHEAP_SHUFFLE_BYTES)


def coalesce_if_tiny(rows: DataFrame) -> DataFrame:
    """Coalesce an input of a few megabytes to one partition, so that grouping it needs no shuffle."""
    return rows.coalesce(1) if _is_tiny(rows) else rows


def materialize_and_measure(rows: DataFrame) -> tuple[DataFrame, bool]:
    """:func:`materialize` a DataFrame and check in the same pass whether it is small enough to broadcast."""
    columns = ", ".join(map(quoted, rows.columns))
    observed_df, get_metrics = observe_metrics(
        rows, size=f"coalesce(sum(octet_length(to_json(struct({columns})))), 0)"
    )
    return materialize(observed_df), get_metrics()["size"] <= MAX_BROADCAST_BYTES


def join_large(
    large_df: DataFrame,
    other_df: DataFrame,
    on: str | list[str] | Column,
    how: str = "inner",
) -> DataFrame:
    """Join a table that is costly to shuffle with one that is usually, but not always, small.

    Adaptive query execution (AQE) would learn the size of ``other_df`` only after starting to shuffle ``large_df``, so
    ``other_df`` is materialized and measured first, and broadcast if it fits. Otherwise both sides are shuffled and
    AQE splits any skewed key in ``large_df``, which it could not do if an aggregation fed the join directly.
    """
    if is_costly_to_shuffle(large_df):
        other_df, can_broadcast = materialize_and_measure(other_df)
        other_df = broadcast(other_df) if can_broadcast else other_df
    return large_df.join(other_df, on, how)


def null_safe_anti_join(rows: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Anti-join ``rows`` against ``keys_df`` on all columns of ``keys_df``, treating nulls as equal."""
    key = F.struct(*keys_df.columns)
    excluded_df = keys_df.select(F.struct(*keys_df.columns).alias("_unwanted"))
    if _is_tiny(rows) and _is_tiny(keys_df):
        # A sort-merge join of two single partitions needs no extra job. An anti-join would be pushed below coalesce.
        joined_df = rows.coalesce(1).join(
            excluded_df.coalesce(1).distinct().hint("merge"),
            key == col("_unwanted"),
            "left",
        )
        return joined_df.where("_unwanted IS NULL").drop("_unwanted")
    return join_large(
        rows, excluded_df.distinct(), key == col("_unwanted"), "left_anti"
    )


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the Arrow batch size unless already configured, since Python workers hold several copies of each batch."""
    if spark.conf.get(BATCH_SETTING, None) is None:
        spark.conf.set(BATCH_SETTING, BATCH_BYTES)


def repartition_if_small(rows: DataFrame, light_work: bool = False) -> DataFrame:
    """Repartition a small input, which may be a single row group, across all cores before expensive per-row work.

    Rows are hash-partitioned by the first column, usually an id. Larger inputs get enough partitions from the scan and
    are not shuffled. ``light_work`` lowers the size threshold for work that costs little more than the shuffle.
    """
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    is_small = input_bytes(rows) < num_cores * (
        SMALL_SPLIT_BYTES if light_work else FULL_SPLIT_BYTES
    )
    return rows.repartition(num_cores, quoted(rows.columns[0])) if is_small else rows


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]
