"""Read plain folders of files into the schemas of the service's landing tables.

Spark's file listing skips empty files and names that start with a dot or an underscore, so the executors list and
read the files directly. The folder must be on a file system that PyArrow can open.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    lit,
    regexp_replace,
    shiftrightunsigned,
    substring_index,
    timestamp_millis,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from gleanery.execution import FULL_SPLIT_BYTES, create_local_dataframe, materialize
from gleanery.functions.names import last_segment
from gleanery.sources.filesystem import Folder, resolve_arrow_filesystem
from gleanery.sources.tables import conform_to_schema

# Opening a file costs about as much as reading this many bytes.
_OPEN_COST_BYTES = 64 << 10
_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "is_folder": pa.bool_(),
        "millis": pa.int64(),
        "length": pa.int64(),
    }
)


def _list_folders(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_filesystem(uri)
    for folder in (path for batch in batches for path in batch["path"].to_pylist()):
        entries = [
            (
                f"{folder}/{info.base_name}",
                not info.is_file,
                (info.mtime_ns or 0) // 1_000_000,
                info.size,
            )
            for info in file_system.get_file_info(FileSelector(root + folder))
            if info.type in (FileType.File, FileType.Directory)
        ]
        yield pa.RecordBatch.from_struct_array(
            pa.array(entries, pa.struct(_ENTRY_SCHEMA))
        )


def _read_bodies(
    uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = resolve_arrow_filesystem(uri)

    def read_bytes(path: str) -> bytes:
        with file_system.open_input_stream(root + path, compression=None) as stream:
            return stream.read()

    for batch in batches:
        yield batch.append_column(
            "body", pa.array(map(read_bytes, batch["path"].to_pylist()), pa.binary())
        )


def _read_files(spark: SparkSession, folder: str, suffix: str = "") -> DataFrame:
    """Read files recursively. Each ``path`` is relative to the folder and has a leading slash.

    A file's id is stable until the file changes, so ingesting the folder again is idempotent.
    """
    uri = Folder(spark, folder).uri
    parallelism = spark.sparkContext.defaultParallelism
    level_dfs = []
    folders_df = create_local_dataframe(spark, [{"path": ""}], "path string")
    while not folders_df.isEmpty():
        entries_df = folders_df.mapInArrow(
            partial(_list_folders, uri), from_arrow_schema(_ENTRY_SCHEMA)
        )
        level_dfs.append(materialize(entries_df))
        folders_df = level_dfs[-1].where("is_folder").repartition(parallelism, "path")

    files_df = reduce(DataFrame.union, level_dfs).where(
        ~col("is_folder") & col("path").endswith(suffix)
    )
    cost_bytes = files_df.agg(F.sum(col("length") + _OPEN_COST_BYTES)).first()[0] or 0
    metadata_df = files_df.repartition(
        max(parallelism, math.ceil(cost_bytes / FULL_SPLIT_BYTES)), "path"
    ).select(
        shiftrightunsigned(
            xxhash64(concat(lit(uri), "path"), timestamp_millis("millis"), "length"), 1
        ),
        expr("timestampadd(MILLISECOND, millis, timestamp_ntz'1970-01-01')"),
        "path",
    )
    schema = "id long, time timestamp_ntz, path string, body binary"
    return metadata_df.toDF("id", "time", "path").mapInArrow(
        partial(_read_bodies, uri), schema
    )


def read_upload_folder(
    spark: SparkSession, folder: str, category_id: int | None = None
) -> DataFrame:
    """Return one ``uploads`` row per file. A PDF has no text until ``page_texts`` is populated upstream."""
    uploads_df = _read_files(spark, folder).select(
        col("id").alias("upload_id"),
        col("time").alias("submitted_at"),
        lit(category_id).cast("bigint").alias("category_id"),
        last_segment("path").alias("file_name"),
        "body",
    )
    return conform_to_schema(uploads_df, "uploads")


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """One ``dataset_archives`` row per file ``owner/name.zip`` or, directly in the folder, ``owner__name.zip``."""
    path = regexp_replace(
        regexp_replace("path", r"\A/|\.zip\z", ""), r"\A([^/]+?)__([^/]+)\z", "$1/$2"
    )
    return _read_files(spark, folder, ".zip").select(
        col("id").alias("archive_id"),
        col("time").alias("fetched_at"),
        substring_index(path, "/", -2).alias("dataset_ref"),
        "body",
    )
