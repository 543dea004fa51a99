"""CSV parsing returns the same rows regardless of split boundaries. The malformed inputs are synthetic."""

import random

import pytest
from pyspark.sql.functions import spark_partition_id

from gleanery.errors import UnusableTableError
from gleanery.operators.common.ordering import with_line_numbers
from gleanery.operators.profiling.documents import expand_csv_documents
from gleanery.sources.csv_files import read_csv_table
from tests.support import assert_same_rows, collect_rows, table


def test_split_and_unsplit_documents_produce_same_cells(spark, monkeypatch, tiny_parts):
    rng = random.Random(2)
    tokens = [
        "a",
        ",",
        '"',
        '""',
        "\n",
        "\r\n",
        "\r",
        " ",
        "NA",
        '"x\n,"',
        "한\n",
        '\n"',
    ]
    texts = [
        "p,q,,p,r\n" * (i % 4 > 0) + "".join(rng.choices(tokens, k=i % 40))
        for i in range(1_500)
    ]
    rows = [
        {"document_id": doc_id, "title": "t.CSV", "content": text}
        for doc_id, text in enumerate(texts)
    ]
    documents = table(spark, "library_docs", rows)
    expected = collect_rows(expand_csv_documents(documents))
    monkeypatch.setattr("gleanery.operators.profiling.documents.MAX_INLINE_BYTES", 0)
    monkeypatch.setattr("gleanery.functions.parts.PART_CHARS", 2)
    assert 500 < len({row["document_id"] for row in expected}) < 1_300
    assert_same_rows(collect_rows(expand_csv_documents(documents)), expected)


def test_large_multiline_csv_is_read_in_multiple_partitions(spark, tmp_path):
    notes = [
        f'say "{i}",\r\n\n{i},"looks like a row"\n' + "x" * 500 for i in range(20_000)
    ]
    notes[9_000:9_003] = ["line\n" * 1_500_000, " ", "back\\"]
    lines = (
        f'{i},"{note.replace(chr(34), 2 * chr(34))}",5" disk'
        for i, note in enumerate(notes)
    )
    (tmp_path / "t.csv").write_text(
        "﻿n,note,size\r\n" + "\r\n".join(lines) + "\n\n20000", newline=""
    )
    df = read_csv_table(spark, str(tmp_path), placed=True)
    assert df.select(spark_partition_id()).distinct().count() > 1
    expected = [
        {"row_id": i + 1, "n": i, "note": note, "size": '5" disk'}
        for i, note in enumerate(notes)
    ]
    short_row = {"row_id": 20_001, "n": 20_000, "note": None, "size": None}
    assert_same_rows(collect_rows(with_line_numbers(df)), [*expected, short_row])


@pytest.mark.parametrize(
    "second",
    ['a,b\n1,"open\n', "a,c\n1,2\n", "a,b\n1,2,3\n"],
    ids=["cut", "header", "overlong"],
)
def test_split_read_rejects_invalid_files(spark, tmp_path, monkeypatch, second):
    monkeypatch.setattr("gleanery.sources.csv_files.MAX_UNSPLIT_BYTES", 0)
    (tmp_path / "1.csv").write_text('a,b\n1,"two\nlines"\n')
    (tmp_path / "2.csv").write_text(second)
    with pytest.raises(UnusableTableError):
        read_csv_table(spark, str(tmp_path))
