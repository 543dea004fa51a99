"""Test web archive round trips and conformance to the WARC and seekable Zstandard formats."""

import base64
import datetime
import hashlib
import io
import struct
from collections import Counter

import pytest
import zstandard
from pyspark.sql.functions import lit

from gleanery.errors import GleaneryError
from gleanery.execution import create_local_dataframe
from gleanery.llm.queries import archived_pages
from gleanery.llm.web_archive import ArchiveSettings, write_archive
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_text
from tests.support import assert_same_rows, collect_rows, stored_rows

SMALL_FILE_SETTINGS = ArchiveSettings(frame_bytes=4_000, bundle_bytes=6_000)
NEW_YEAR = datetime.datetime(2025, 1, 1, tzinfo=datetime.UTC)
# Synthetic page content that mimics a WARC record header.
FAKE_WARC_HEADER = "\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
TEXTS = [
    *EDGE_CASE_TEXTS,
    FAKE_WARC_HEADER,
    generate_text(0, 400_000),
    *(generate_text(seed, 200) for seed in range(150)),
    *["one"] * 60,
    FAKE_WARC_HEADER,
]
PAGES = [
    {"page_id": page_id, "url": f"https://a.example/{page_id}/한", "html": html}
    for page_id, html in enumerate(TEXTS)
]


def pages(spark, rows):
    return create_local_dataframe(spark, rows, "page_id long, url string, html string")


def expected_archive_records(rows, min_revisit_bytes=0):
    payloads = {row["page_id"]: (row["html"] or "").encode() for row in rows}
    max_id_by_payload = {
        payload: page_id for page_id, payload in sorted(payloads.items())
    }
    for page_id, payload in payloads.items():
        is_revisit = (
            max_id_by_payload[payload] != page_id and len(payload) >= min_revisit_bytes
        )
        yield {
            "page_id": page_id,
            "payload_bytes": len(payload),
            "payload_digest": base64.b32encode(hashlib.sha1(payload).digest()).decode(),
            "record_type": "revisit" if is_revisit else "response",
            "refers_to": max_id_by_payload[payload] if is_revisit else None,
        }


def read_frames(bundle: bytes) -> list[bytes]:
    """Return the compressed frames listed in the seek table, parsed per the seekable Zstandard specification."""
    frame_count, descriptor, magic = struct.unpack("<IBI", bundle[-9:])
    table_offset = len(bundle) - 9 - 12 * frame_count
    assert (descriptor, magic) == (0x80, 0x8F92EAB1)
    assert struct.unpack_from("<II", bundle, table_offset - 8) == (
        0x184D2A5E,
        12 * frame_count + 9,
    )
    stream = io.BytesIO(bundle)
    frames = [
        stream.read(struct.unpack_from("<I", bundle, table_offset + 12 * i)[0])
        for i in range(frame_count)
    ]
    assert stream.tell() == table_offset - 8
    return frames


@pytest.fixture
def archive(spark, tmp_path):
    conflicting_columns = dict.fromkeys(
        "page payload payload_key original record_id frame a.b".split(), lit("clash")
    )
    return write_archive(
        pages(spark, PAGES).withColumns(conflicting_columns),
        str(tmp_path / "my pages"),
        NEW_YEAR,
        SMALL_FILE_SETTINGS,
    )


def test_pages_round_trip(archive):
    assert_same_rows(
        collect_rows(archive.pages()),
        [row | {"html": row["html"] or ""} for row in PAGES],
    )
    assert_same_rows(
        collect_rows(archive.listing()), list(expected_archive_records(PAGES))
    )


def test_respects_min_revisit_bytes_without_broadcast_joins(
    spark, tmp_path, nothing_is_small
):
    archive = write_archive(
        pages(spark, PAGES),
        str(tmp_path),
        settings=ArchiveSettings(min_revisit_bytes=4),
    )
    assert_same_rows(
        collect_rows(archive.listing()), list(expected_archive_records(PAGES, 4))
    )


def test_index_locates_records_in_independent_frames(archive, tmp_path):
    bundles = {
        path.name: path.read_bytes()
        for path in (tmp_path / "my pages/bundles").iterdir()
    }
    frames = {
        name: list(map(zstandard.decompress, read_frames(bundle)))
        for name, bundle in bundles.items()
    }
    assert (
        len(bundles) > archive.spark.sparkContext.defaultParallelism
        or max(map(len, frames.values())) > 1
    )
    for name, bundle in bundles.items():
        decompressed = (
            zstandard.ZstdDecompressor()
            .stream_reader(bundle, read_across_frames=True)
            .read()
        )
        assert name.endswith(".warc.zst") and decompressed == b"".join(frames[name])
    for row in archive.index.collect():
        header, _, rest = frames[row.bundle][row.frame][row.offset :].partition(
            b"\r\n\r\n"
        )
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ") for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-01T00:00:00Z")
        assert fields["WARC-Record-ID"] == f"<{row.record_id}>"
        assert (
            ("WARC-Refers-To" in fields)
            == ("WARC-Profile" in fields)
            == (row.record_type == "revisit")
        )
        assert rest[int(fields["Content-Length"]) :].startswith(b"\r\n\r\n")


def test_fetch_reads_only_target_frame_and_full_scan_detects_corruption(
    archive, tmp_path
):
    target_df = archive.index.filter("page_id = 50")
    index_entry = target_df.first()
    for path in (tmp_path / "my pages/bundles").iterdir():
        frames = read_frames(bundle := path.read_bytes())
        # Deliberately zero out all frames except the target frame.
        corrupted = b"".join(
            (
                frame
                if (path.name, i) == (index_entry.bundle, index_entry.frame)
                else bytes(len(frame))
            )
            for i, frame in enumerate(frames)
        )
        path.write_bytes(corrupted + bundle[len(corrupted) :])
    assert [
        row.payload.decode()
        for row in archive.fetch(target_df.union(target_df)).collect()
    ] == [TEXTS[50]]
    with pytest.raises(Exception, match="cannot be decompressed"):
        archive.records().collect()


def test_ignores_orphaned_bundles_and_rejects_overwrite(spark, archive, tmp_path):
    bundle = next((tmp_path / "my pages/bundles").iterdir())
    bundle.with_name("left-behind.warc.zst").write_bytes(bundle.read_bytes())
    assert archive.records().count() == len(PAGES)
    with pytest.raises(GleaneryError):
        write_archive(pages(spark, PAGES), archive.folder)


def test_handles_nulls_ties_and_duplicate_rows(spark, tmp_path):
    rows = [{"page_id": 2, "url": "b", "html": "x"}] * 2
    rows += [
        {"page_id": 2, "url": "a b\r\nWARC-Type: c", "html": "x"},
        {"url": "", "html": "x"},
        {},
    ]
    listing_df = write_archive(pages(spark, rows), str(tmp_path)).listing()
    assert Counter(
        map(
            tuple,
            listing_df.select("page_id", "url", "record_type", "refers_to").collect(),
        )
    ) == {
        (2, "b", "response", None): 2,
        (2, "a%20b%0D%0AWARC-Type:%20c", "revisit", 2): 1,
        (None, "about:blank", "revisit", 2): 1,
        (None, "about:blank", "response", None): 1,
    }


def test_handles_empty_table(spark, tmp_path):
    archive = write_archive(pages(spark, []), str(tmp_path))
    assert collect_rows(archive.listing()) == collect_rows(archive.pages()) == []


def test_query_matches_reference_on_stored_pages(spark, data_dir):
    assert_same_rows(
        collect_rows(archived_pages(spark, data_dir)),
        list(expected_archive_records(stored_rows(data_dir, "pages"))),
    )
