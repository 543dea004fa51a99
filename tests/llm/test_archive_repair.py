"""Test that archive corruption loses only the affected pages. All corruption here is injected deliberately."""

import pytest

from gleanery.llm.archive_repair import (
    RESPONSE_LOST,
    UNREADABLE,
    find_unrecoverable_pages,
    recover_pages,
    scan_bundles,
)
from gleanery.llm.web_archive import write_archive
from tests.llm.corpora import generate_text
from tests.llm.test_web_archive import SMALL_FILE_SETTINGS, read_frames, pages
from tests.support import assert_same_rows, collect_rows

TEXTS = [None, "", *(generate_text(seed, 200) for seed in range(150)), *["one"] * 40]
PAGES = [
    {"page_id": page_id, "url": f"https://a.example/{page_id}", "html": html}
    for page_id, html in enumerate(TEXTS)
]


@pytest.fixture
def archive(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("gleanery.llm.archive_repair.FRAMES_PER_TASK", 2)
    return write_archive(
        pages(spark, PAGES), str(tmp_path / "my pages"), settings=SMALL_FILE_SETTINGS
    )


def expected_pages_without(lost_page_ids) -> list[dict]:
    return [
        row | {"html": row["html"] or ""}
        for row in PAGES
        if row["page_id"] not in lost_page_ids
    ]


def test_recovers_pages_from_seek_tables_when_index_is_corrupt(archive, tmp_path):
    index_rows = collect_rows(
        archive.index.select("bundle", "frame", "offset", "record_id")
    )
    for path in (tmp_path / "my pages/index").glob("*.parquet"):
        path.write_bytes(b"unreadable")
    bundle_path = next((tmp_path / "my pages/bundles").iterdir())
    bundle_path.with_name("left-behind.warc.zst").write_bytes(bundle_path.read_bytes())
    scanned_df = scan_bundles(archive)
    assert_same_rows(
        collect_rows(scanned_df.filter("bundle != 'left-behind.warc.zst'")), index_rows
    )
    assert_same_rows(
        collect_rows(recover_pages(archive, scanned_df)), expected_pages_without([])
    )


def test_loses_only_pages_in_corrupt_frames_and_their_revisits(archive, tmp_path):
    index_rows = archive.index.orderBy("page_id").collect()
    bundles_dir = tmp_path / "my pages/bundles"
    response = index_rows[-1]
    content = bytearray((bundles_dir / response.bundle).read_bytes())
    content[sum(map(len, read_frames(content)[: response.frame + 1])) - 6] ^= 0xFF
    (bundles_dir / response.bundle).write_bytes(content)
    truncated_path = next(
        bundles_dir / row.bundle
        for row in index_rows[2:]
        if row.bundle not in (response.bundle, index_rows[1].bundle)
    )
    truncated_path.write_bytes(truncated_path.read_bytes()[:-5])

    scanned_df = scan_bundles(archive)
    corrupt_frames = {(response.bundle, response.frame), (truncated_path.name, None)}
    assert {
        (row.bundle, row.frame) for row in scanned_df.dropna(subset="error").collect()
    } == corrupt_frames
    unreadable_ids = {
        row.page_id
        for row in index_rows
        if corrupt_frames & {(row.bundle, row.frame), (row.bundle, None)}
    }
    response_ids = {html or "": page_id for page_id, html in enumerate(TEXTS)}
    expected = {
        page_id: RESPONSE_LOST
        for page_id, html in enumerate(TEXTS)
        if response_ids[html or ""] in unreadable_ids
    }
    expected |= dict.fromkeys(unreadable_ids, UNREADABLE)
    assert RESPONSE_LOST in expected.values()
    assert {
        row.page_id: row.reason
        for row in find_unrecoverable_pages(archive, scanned_df).collect()
    } == expected
    assert_same_rows(
        collect_rows(recover_pages(archive, scanned_df)),
        expected_pages_without(expected),
    )


def test_empty_archive_returns_no_rows(spark, tmp_path):
    archive = write_archive(pages(spark, []), str(tmp_path))
    scanned_df = scan_bundles(archive)
    assert (
        collect_rows(find_unrecoverable_pages(archive, scanned_df))
        == collect_rows(recover_pages(archive, scanned_df))
        == []
    )
