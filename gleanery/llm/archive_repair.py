"""Identify the unrecoverable pages of a corrupt web archive and recover the rest, even if the index is missing.

A bundle's seek table locates its frames, and each frame can be validated and read independently. A corrupt frame thus
loses only its own records, and a large bundle can be split across tasks. The archive is never modified.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from gleanery.execution import join_large, create_local_dataframe, stage
from gleanery.functions.batched import flat_map_rows
from gleanery.llm.seekable import DamagedArchiveError, FrameReader
from gleanery.llm.warc_records import read_record
from gleanery.llm.web_archive import FRAMES_PER_TASK, WebArchive
from gleanery.sources.filesystem import Folder, resolve_arrow_filesystem

UNREADABLE = "unreadable"
RESPONSE_LOST = "response_lost"

_FRAME_RANGE_SCHEMA = "bundle string, first int, end int, error string"
_SCAN_RESULT_SCHEMA = "bundle string, frame int, offset int, record_id string, refers_to_record string, error string"
_ROW_BYTES = 200


def _list_frame_ranges(uri: str, bundle: str) -> Iterator[tuple[int, tuple]]:
    file_system, folder = resolve_arrow_filesystem(uri)
    try:
        with file_system.open_input_file(f"{folder}/{bundle}") as file:
            frame_count = len(FrameReader(file))
    except DamagedArchiveError as error:
        yield _ROW_BYTES, (bundle, None, None, str(error))
    else:
        for first in range(0, frame_count, FRAMES_PER_TASK):
            yield _ROW_BYTES, (
                bundle,
                first,
                min(first + FRAMES_PER_TASK, frame_count),
                None,
            )


def _scan_frame(reader: FrameReader, frame: int) -> Iterator[tuple]:
    try:
        content, offset = reader.read(frame), 0
        while offset < len(content):
            record, end = read_record(content, offset)
            yield frame, offset, record.record_id, record.refers_to_record, None
            offset = end
    except DamagedArchiveError as error:
        yield frame, None, None, None, str(error)


def _scan_frame_range(
    uri: str, bundle: str, first: int, end: int
) -> Iterator[tuple[int, tuple]]:
    file_system, folder = resolve_arrow_filesystem(uri)
    with file_system.open_input_file(f"{folder}/{bundle}") as file:
        reader = FrameReader(file)
        for frame in range(first, end):
            yield from (
                (_ROW_BYTES, (bundle, *row)) for row in _scan_frame(reader, frame)
            )


def scan_bundles(archive: WebArchive) -> DataFrame:
    """Return ``bundle, frame, offset, record_id, refers_to_record`` for every valid record, without using the index.

    A corrupt frame produces a row with an ``error`` instead; a bundle with no seek table produces one whose frame is
    also null. Complete bundles left by failed tasks are scanned too. An archive with no bundles produces no rows.
    """
    spark = archive.spark
    folder = Folder(archive.spark, archive.folder)
    if not folder.has("bundles"):
        return create_local_dataframe(spark, [], _SCAN_RESULT_SCHEMA)
    uri = f"{folder.uri}/bundles"
    files = (
        spark.read.format("binaryFile").option("pathGlobFilter", "*.warc.zst").load(uri)
    )
    ranges = stage(
        flat_map_rows(
            files.select("_metadata.file_name"),
            partial(_list_frame_ranges, uri),
            _FRAME_RANGE_SCHEMA,
        )
    )
    readable = ranges.filter("error IS NULL").drop("error")
    scanned = flat_map_rows(
        readable.repartition(max(1, readable.count())),
        partial(_scan_frame_range, uri),
        _SCAN_RESULT_SCHEMA,
    )
    bundle_errors = ranges.dropna(subset="error").select("bundle", "error")
    return stage(scanned.unionByName(bundle_errors, allowMissingColumns=True))


def find_unrecoverable_pages(archive: WebArchive, scan_results: DataFrame) -> DataFrame:
    """Return ``record_id, page_id, url, reason`` for indexed pages that :func:`scan_bundles` shows are unrecoverable.

    The reason is ``unreadable`` if the record has no valid copy, and ``response_lost`` for a valid revisit record
    that refers to an unreadable one.
    """
    valid = scan_results.filter("error IS NULL")
    valid_ids = valid.select("record_id")
    indexed = archive.index.select("record_id", "page_id", "url")
    referenced_ids = (
        valid.selectExpr("refers_to_record AS record_id").dropna().distinct()
    )
    missing_ids = referenced_ids.join(valid_ids, "record_id", "left_anti").toDF(
        "refers_to_record"
    )
    orphans = join_large(
        valid.dropna(subset="refers_to_record"), missing_ids, "refers_to_record"
    ).select("record_id")
    unreadable = indexed.join(valid_ids, "record_id", "left_anti").withColumn(
        "reason", lit(UNREADABLE)
    )
    return unreadable.union(
        indexed.join(orphans, "record_id", "left_semi").withColumn(
            "reason", lit(RESPONSE_LOST)
        )
    )


@dataclass(frozen=True)
class _ScannedArchive(WebArchive):
    """An archive that uses the scanned locations of its valid records as its index and reads each record once."""

    places: DataFrame

    @property
    def index(self) -> DataFrame:
        return self.places

    def records(self) -> DataFrame:
        return self.fetch(self.places)


def recover_pages(archive: WebArchive, scan_results: DataFrame) -> DataFrame:
    """Return ``page_id, url, html`` for every page that :func:`scan_bundles` found intact, ready for ``write_archive``.

    The index is not required. Without it, duplicate rows are indistinguishable from the output of failed tasks, so
    pages are deduplicated.
    """
    return (
        _ScannedArchive(
            archive.spark, archive.folder, scan_results.filter("error IS NULL")
        )
        .pages()
        .dropna(subset="html")
    )
