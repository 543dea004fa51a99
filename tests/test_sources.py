"""Test source readers and decoders. The malformed inputs are synthetic."""

import json
import random

import pytest

from gleanery.errors import UnusableTableError
from gleanery.execution import create_local_dataframe
from gleanery.operators.common.ordering import with_line_numbers
from gleanery.operators.ingestion.pages import page_blocks
from gleanery.sources.archives import read_first_csv
from gleanery.sources.csv_files import read_csv_table, write_csv_table
from gleanery.sources.csv_text import csv_table, parse_csv, unique_names
from gleanery.sources.folders import read_archive_folder, read_upload_folder
from gleanery.sources.html import parsed_page
from gleanery.sources.record_streams import stream_records
from gleanery.sources.tables import read_parquet
from tests.support import (
    assert_same_rows,
    collect_rows,
    table,
    collect_column,
    make_zip,
)


def test_csv_round_trip_preserves_values_and_types(spark, tmp_path):
    texts = [
        " padded ",
        'say "hi"',
        "a,b",
        "two\nlines",
        "cr\r\nlf",
        "back\\",
        '\\"',
        "#hash",
        "한글🦊",
        " ",
        None,
    ]
    rows = [
        {"id": 2**62 + i, "text.value": text, "ratio": i / 7 or None}
        for i, text in enumerate(texts)
    ]
    source_df = create_local_dataframe(
        spark, rows, "`text.value` string, id bigint, ratio double"
    ).repartition(3)
    write_csv_table(source_df, str(tmp_path / "csv"))
    loaded_df = read_csv_table(spark, str(tmp_path / "csv"))
    assert loaded_df.dtypes == source_df.dtypes
    assert_same_rows(collect_rows(loaded_df), rows, tolerance=0)


def test_csv_schema_is_inferred_from_all_rows(spark, tmp_path):
    lines = [
        "a,a,,d,void",
        *["1,1,1,NA,"] * 3_000,
        " 2 ,2.5,1d,99999999999999999999",
        "3",
    ]
    (tmp_path / "t.csv").write_text("\r\n".join(lines))
    df = read_csv_table(spark, str(tmp_path))
    assert dict(df.dtypes) == {
        "a": "bigint",
        "a.1": "double",
        "Unnamed: 2": "string",
        "d": "double",
        "void": "double",
    }
    assert [tuple(row) for row in df.filter("a > 1").collect()] == [
        (2, 2.5, "1d", 1e20, None),
        (3, *[None] * 4),
    ]


@pytest.mark.parametrize("text", ["a,b\n1,2\n1,2,3\n", ""])
def test_rejects_csv_with_missing_header_or_extra_fields(spark, tmp_path, text):
    (tmp_path / "t.csv").write_text(text)
    with pytest.raises(UnusableTableError):
        read_csv_table(spark, str(tmp_path))


def test_line_numbers_are_ordered_by_file_name_not_size(spark, tmp_path):
    for name, numbers in {
        "a": range(3),
        "b": range(3, 500),
        "c": range(500, 520),
    }.items():
        (tmp_path / f"{name}.csv").write_text("\n".join(map(str, ["n", *numbers])))
    assert collect_column(
        with_line_numbers(read_csv_table(spark, str(tmp_path))), "n", "row_id"
    ) == list(range(520))


def test_deduplicated_header_names_do_not_collide_with_existing_names():
    assert unique_names(["a", "a", "a.1", "", "a"]) == [
        "a",
        "a.2",
        "a.1",
        "Unnamed: 3",
        "a.3",
    ]


def test_parses_very_long_csv_field():
    assert parse_csv("a\n" + "x" * 500_000) == [("a", ["x" * 500_000])]


def test_catalog_reads_support_schema_evolution(spark, tmp_path):
    docs_df = table(
        spark,
        "library_docs",
        [{"document_id": 1}, {"document_id": 2, "source_type": ""}],
    )
    docs_df.filter("document_id = 1").select("document_id", "title").write.parquet(
        str(tmp_path / "old")
    )
    docs_df.filter("document_id = 2").write.parquet(str(tmp_path / "new"))
    combined_df = read_parquet(
        spark, "library_docs", str(tmp_path / "old"), str(tmp_path / "new")
    )
    assert_same_rows(collect_rows(combined_df), collect_rows(docs_df))
    assert (
        read_parquet(spark, "library_docs", str(tmp_path / "old")).columns
        == docs_df.columns
    )


def test_reads_folders_as_landing_tables(spark, tmp_path):
    (tmp_path / "owner").mkdir()
    for name in ("owner/first.zip", "other__second.zip", "메모 1.txt"):
        (tmp_path / name).write_bytes(name.encode())
    archives = collect_rows(read_archive_folder(spark, str(tmp_path)))
    assert {row["dataset_ref"] for row in archives} == {"owner/first", "other/second"}
    uploads = collect_rows(read_upload_folder(spark, str(tmp_path), category_id=4))
    assert {(row["file_name"], row["category_id"]) for row in uploads} >= {
        ("메모 1.txt", 4),
        ("first.zip", 4),
    }
    assert_same_rows(
        collect_rows(read_upload_folder(spark, str(tmp_path), category_id=4)), uploads
    )


def test_large_csv_file_is_split_into_multiple_partitions(spark, tmp_path):
    (tmp_path / "t.csv").write_text(
        "n,text\n" + "".join(f'{n},"say ""{n}"", {"x" * 500}"\n' for n in range(20_000))
    )
    df = read_csv_table(spark, str(tmp_path))
    assert (
        df.rdd.getNumPartitions() > 1
        and df.filter("startswith(text, 'say \"' || n || '\", ')").count() == 20_000
    )


def test_truncating_csv_before_parsing_preserves_leading_rows(spark):
    rng = random.Random(1)
    tokens = ["a", ",", '"', '""', "\n", "\r\n", "\r", " ", "\u3000", '"x\n,"', "b\n"]
    texts = ["".join(rng.choices(tokens, k=16)) for _ in range(3_000)]
    df = create_local_dataframe(
        spark, [{"text": text} for text in texts], "text string"
    )
    for text, parsed in df.select("text", csv_table("text", 2)).collect():
        assert (parsed and list(map(tuple, parsed))) == parse_csv(text, 2), text


def test_bare_carriage_return_terminates_row_unless_quoted():
    assert parse_csv('a\r1\r"2\r3"') == [("a", ["1", "2\r3"])]


@pytest.mark.parametrize(
    ("body", "response_format", "records"),
    [
        (b'[{"n": NaN}]', "json", [{"n": "NaN"}]),
        (b"[" * 100_000, "json", []),
        (
            json.dumps([{"half": chr(0xD800), "whole": "🦊"}]).encode(),
            "json",
            [{"half": "\N{REPLACEMENT CHARACTER}", "whole": "🦊"}],
        ),
        (
            b'[{"n": 1E+2, "big": 123456789012345678901}]',
            "json",
            [{"n": "1E+2", "big": "123456789012345678901"}],
        ),
        (
            '<?xml version="1.0" encoding="EUC-KR"?><r><a>값</a></r>'.encode("euc-kr"),
            "xml",
            [{"a": "값"}],
        ),
        (
            '<?xml version="1.0" encoding="UTF-8"?><r><a>값</a></r>'.encode("euc-kr"),
            "xml",
            [],
        ),
        (b'<?xml version="1.0" encoding="x-none"?><r><a>1</a></r>', "xml", []),
        (
            b'<!DOCTYPE r [<!ENTITY e SYSTEM "file:///etc/hostname">]><r><a>&e;</a></r>',
            "xml",
            [],
        ),
    ],
    ids=[
        "NaN",
        "too deep",
        "surrogates",
        "numbers",
        "legacy charset",
        "wrong charset",
        "unknown charset",
        "entity",
    ],
)
def test_handles_edge_case_responses(body, response_format, records):
    assert list(stream_records(body, response_format)) == records


def test_rejects_archive_with_corrupt_member():
    corrupt_zip = bytearray(make_zip({"notes.txt": "n" * 500, "t.csv": "a\n1"}))
    corrupt_zip[42] ^= 0xFF
    assert read_first_csv(bytes(corrupt_zip)) is None


def test_preserves_content_before_malformed_html(spark):
    fetches_df = table(
        spark, "web_fetches", [{"body": b"<meta name><p>1<2 holds</p><![bogus <p>cut"}]
    )
    page = fetches_df.select(parsed_page("body", "content_type", "blocks")).first()[0]
    assert [block.text for block in page.blocks] == ["1<2 holds"]


@pytest.mark.parametrize(
    "flaw",
    ["<![foo]>", "<![ ]>", "<![CDATA[ never closed >", f"&#{'9' * 5_000};"],
    ids=lambda flaw: flaw[:9],
)
def test_preserves_content_after_malformed_html(spark, flaw):
    html = f"<p>aa</p>{flaw}<p>bb</p><table><tr><td>c</td></tr></table>"
    fetches_df = table(spark, "web_fetches", [{"body": html.encode()}])
    page = fetches_df.select(
        parsed_page("body", "content_type", "blocks", "tables")
    ).first()[0]
    assert ([block.text for block in page.blocks], page.tables) == (
        ["aa", "bb"],
        [[["c"]]],
    )


def test_unclosed_blocks_are_recovered_only_when_enabled(spark):
    fetches_df = table(
        spark, "web_fetches", [{"body": b"<li>first<li>second</li><p>last"}]
    )
    actual = [
        collect_column(page_blocks(fetches_df, recover), "text", "block_no")
        for recover in (False, True)
    ]
    assert actual == [["second"], ["first", "second", "last"]]
