"""Store web pages as WARC records in seekable Zstandard bundles, with full scans and lookups by record id.

An archive is a directory. ``bundles`` holds ``.warc.zst`` files that executors read and write directly, so the file
system must be supported by PyArrow. ``index`` is a Parquet table that maps each record to its bundle, frame and offset
within the frame. Spark commits the index last and all reads go through it, so orphan files from failed tasks are ignored.
"""

import datetime
import itertools
import math
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    length,
    lit,
    md5,
    nullif,
    regexp_replace,
    replace,
    sha1,
    sha2,
    struct,
    to_json,
    unhex,
    when,
)

from gleanery.execution import join_large, stage
from gleanery.llm.batches import (
    SLICE_BYTES,
    SLICE_ROWS,
    arrow_schema,
    repartition_small_corpus,
    sanitize_text,
)
from gleanery.llm.seekable import FrameReader, FrameWriter
from gleanery.llm.warc_records import (
    RECORD_SCHEMA,
    RESPONSE,
    REVISIT,
    WarcRecord,
    base32,
    read_record,
    write_record,
)
from gleanery.sources.filesystem import Folder, resolve_arrow_filesystem

NO_URL = "about:blank"
FRAMES_PER_TASK = 256

_INDEX_SCHEMA = "record_id string, record_type string, page_id long, url string, bundle string, frame int, offset int"


@dataclass(frozen=True)
class ArchiveSettings:
    """Archive write options. Frames roll over at ``frame_bytes`` and bundles at ``bundle_bytes``.

    Larger frames compress better, and smaller ones make a single record cheaper to fetch. Identical payloads are
    deduplicated unless they are shorter than ``min_revisit_bytes``.
    """

    frame_bytes: int = 256 << 10
    bundle_bytes: int = 1 << 30
    level: int = 3
    min_revisit_bytes: int = 0


def _target_uri() -> Column:
    """Return a header-safe URL with whitespace percent-encoded, or ``NO_URL`` if it is missing."""
    url = sanitize_text("url")
    for character in "\t\n\r ":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit(NO_URL))


def _record_id(page_col: str) -> Column:
    """Derive a deterministic UUID from a page's id, URL and payload, so task retries write the same records."""
    digest = md5(to_json(struct(col(page_col).alias("page"), "payload_key")))
    return regexp_replace(
        digest, r"(.{8})(.{4}).(.{3}).(.{3})(.{12})", "urn:uuid:$1-$2-8$3-8$4-$5"
    )


def _plan_records(
    pages: DataFrame, captured_at: datetime.datetime, min_revisit_bytes: int
) -> DataFrame:
    """Build each page's record fields, with the digest as raw bytes. Only digests are shuffled to find duplicates."""
    page = struct(
        col("page_id").cast("long").alias("page_id"), _target_uri().alias("url")
    ).alias("page")
    keyed = pages.select(page, sanitize_text("html").cast("binary").alias("payload"))
    # SHA-1 collisions can be crafted, so use SHA-256 as the deduplication key.
    keyed = keyed.withColumn("payload_key", unhex(sha2("payload", 256)))
    groups = keyed.filter(length("payload") >= min_revisit_bytes).groupBy("payload_key")
    duplicates = groups.agg(
        F.max("page").alias("original"), count("*").alias("copies")
    ).filter("copies > 1")
    is_revisit = col("page") != col("original")
    return join_large(keyed, duplicates.drop("copies"), "payload_key", "left").select(
        _record_id("page").alias("record_id"),
        when(is_revisit, REVISIT).otherwise(RESPONSE).alias("record_type"),
        "page.*",
        lit(f"{captured_at.astimezone(datetime.UTC):%Y-%m-%dT%H:%M:%SZ}").alias(
            "captured_at"
        ),
        length("payload").alias("payload_bytes"),
        unhex(sha1("payload")).alias("payload_digest"),
        when(is_revisit, _record_id("original")).alias("refers_to_record"),
        when(is_revisit, col("original.url")).alias("refers_to_url"),
        when(is_revisit, None).otherwise(col("payload")).alias("payload"),
    )


def _rows(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
    return (row for batch in batches for row in zip(*batch.to_pydict().values()))


def _to_record_batches(
    rows: Iterable[tuple], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of bounded size. Assumes that only the last column can be large."""
    buffered_rows, buffered_bytes = [], 0
    for row in rows:
        buffered_rows.append(row)
        buffered_bytes += len(row[-1]) if isinstance(row[-1], bytes) else 0
        if buffered_bytes >= SLICE_BYTES or len(buffered_rows) == SLICE_ROWS:
            yield pa.record_batch(list(zip(*buffered_rows)), schema)
            buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield pa.record_batch(list(zip(*buffered_rows)), schema)


def _pack_frames(
    records: Iterable[WarcRecord], frame_bytes: int
) -> Iterator[tuple[bytes, list[tuple[WarcRecord, int]]]]:
    """Yield each frame's content with its (record, offset) pairs. A record never spans frames."""
    content, entries = bytearray(), []
    for record in records:
        entries.append((record, len(content)))
        content += write_record(record)
        if len(content) >= frame_bytes:
            yield content, entries
            content, entries = bytearray(), []
    if entries:
        yield content, entries


def _write_bundles(
    uri: str, records: Iterable[WarcRecord], settings: ArchiveSettings
) -> Iterator[tuple]:
    """Write a task's records and yield their index rows. Each bundle is renamed from a temporary path once complete."""
    file_system, folder = resolve_arrow_filesystem(uri)
    frames = _pack_frames(records, settings.frame_bytes)
    for first_frame in frames:
        bundle_name = f"{uuid.uuid4().hex}.warc.zst"
        temp_path = f"{folder}/{uuid.uuid4().hex}.open"
        file_system.create_dir(folder)
        with file_system.open_output_stream(temp_path, compression=None) as stream:
            writer = FrameWriter(stream, settings.level)
            for content, entries in itertools.chain([first_frame], frames):
                frame = writer.add(content)
                for record, offset in entries:
                    yield record.record_id, record.record_type, record.page_id, record.url, bundle_name, frame, offset
                if stream.tell() >= settings.bundle_bytes:
                    break
            writer.finish()
        file_system.move(temp_path, f"{folder}/{bundle_name}")


def _read_frames(
    uri: str, locations: Iterable[tuple[str, int, list[int] | None]]
) -> Iterator[WarcRecord]:
    """Yield each frame's records at the given offsets, or all of them for None. Expects locations grouped by bundle."""
    file_system, folder = resolve_arrow_filesystem(uri)
    for bundle, frames in itertools.groupby(locations, itemgetter(0)):
        with file_system.open_input_file(f"{folder}/{bundle}") as file:
            reader = FrameReader(file)
            for _, frame, offsets in frames:
                content, position = reader.read(frame), 0
                yield from (read_record(content, offset)[0] for offset in offsets or ())
                while offsets is None and position < len(content):
                    record, position = read_record(content, position)
                    yield record


@dataclass(frozen=True)
class WebArchive:
    """Reader for an archive written to ``folder`` by :func:`write_archive`."""

    spark: SparkSession
    folder: str

    @property
    def index(self) -> DataFrame:
        """The index table: ``record_id, record_type, page_id, url, bundle, frame, offset`` for every record."""
        return self.spark.read.schema(_INDEX_SCHEMA).parquet(f"{self.folder}/index")

    def records(self) -> DataFrame:
        """Read all records from the bundles. Large bundles are split across tasks by frame."""
        frames = self.index.filter("offset = 0").select("bundle", "frame")
        return self._read(frames.withColumn("offsets", lit(None).cast("array<int>")))

    def fetch(self, record_ids: DataFrame) -> DataFrame:
        """Return one record per distinct ``record_id``, skipping unknown ids. Only frames with a match are read."""
        locations = join_large(
            self.index,
            record_ids.select("record_id").distinct(),
            "record_id",
            "left_semi",
        )
        locations = locations.groupBy("record_id").agg(
            expr("min(struct(bundle, frame, offset)) AS place")
        )
        # collect_list is safe because a frame holds a bounded number of records.
        frames = (
            locations.select("place.*")
            .groupBy("bundle", "frame")
            .agg(collect_list("offset").alias("offsets"))
        )
        return self._read(stage(frames))

    def listing(self) -> DataFrame:
        """Return :meth:`records` without payloads. For a revisit, ``refers_to`` is the original response's ``page_id``."""
        records = stage(self.records().drop("payload"))
        referenced_ids = records.selectExpr("refers_to_record AS record_id").distinct()
        responses = join_large(records, referenced_ids, "record_id", "left_semi")
        return _resolve_revisits(
            records,
            responses.selectExpr("record_id", "page_id AS refers_to").distinct(),
        )

    def pages(self) -> DataFrame:
        """Return ``page_id, url, html`` for every record, resolving revisits to their original payloads."""
        records = stage(self.records())
        responses = self.fetch(records.selectExpr("refers_to_record AS record_id"))
        resolved = _resolve_revisits(
            records, responses.selectExpr("record_id", "payload AS original")
        )
        return resolved.selectExpr(
            "page_id", "url", "string(coalesce(payload, original)) AS html"
        )

    def _read(self, frames: DataFrame) -> DataFrame:
        uri = f"{Folder(self.spark, self.folder).uri}/bundles"
        schema = arrow_schema(RECORD_SCHEMA)
        n_partitions = max(
            self.spark.sparkContext.defaultParallelism,
            math.ceil(frames.count() / FRAMES_PER_TASK),
        )
        # Hash several short frame ranges into each partition to reduce skew.
        partitioned = frames.repartition(
            n_partitions, "bundle", expr(f"frame DIV {FRAMES_PER_TASK // 16}")
        )
        ordered = partitioned.sortWithinPartitions("bundle", "frame")
        return ordered.mapInArrow(
            lambda batches: _to_record_batches(
                _read_frames(uri, _rows(batches)), schema
            ),
            RECORD_SCHEMA,
        )


def _resolve_revisits(records: DataFrame, responses: DataFrame) -> DataFrame:
    """Left join each revisit to the response it references. Other records bypass the join."""
    revisits = records.filter(col("record_type") == REVISIT)
    responses = responses.withColumnRenamed("record_id", "refers_to_record")
    resolved = join_large(revisits, responses, "refers_to_record", "left")
    return records.filter(col("record_type") != REVISIT).unionByName(
        resolved, allowMissingColumns=True
    )


def write_archive(
    pages: DataFrame,
    folder: str,
    captured_at: datetime.datetime | None = None,
    settings: ArchiveSettings = ArchiveSettings(),
) -> WebArchive:
    """Write one record per ``page_id, url, html`` row to a new directory. ``captured_at`` defaults to the current time.

    Among pages with identical payloads, the one with the largest (id, URL) is stored as the response and the others as
    revisits; null ids sort lowest. Duplicate rows produce identical records.

    A null ``html`` is stored as an empty payload, and a very long one can fill a frame by itself. A null or empty
    ``url`` is written as ``about:blank``, and whitespace in URLs is percent-encoded. Other columns are ignored, and
    empty input produces an archive with no bundles.
    """
    target = Folder(pages.sparkSession, folder)
    target.require_unused()
    uri = f"{target.uri}/bundles"
    schema = arrow_schema(_INDEX_SCHEMA)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        raw_records = itertools.starmap(WarcRecord, _rows(batches))
        records = (
            record._replace(payload_digest=base32(record.payload_digest))
            for record in raw_records
        )
        return _to_record_batches(_write_bundles(uri, records, settings), schema)

    pages = repartition_small_corpus(pages.select("page_id", "url", "html"))
    captured_at = captured_at or datetime.datetime.now()
    index = _plan_records(pages, captured_at, settings.min_revisit_bytes).mapInArrow(
        write_partition, _INDEX_SCHEMA
    )
    index.write.parquet(f"{target.uri}/index")
    return WebArchive(pages.sparkSession, target.uri)
