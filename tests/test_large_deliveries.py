"""Tables too large to inline are stored, indexed, searched, profiled and exported in parts, alongside small tables."""

import pytest
from gleanery.jobs.collection import collect
from gleanery.operators.retrieval.index import document_chunks
from tests.support import assert_same_rows, make_timestamp, collect_rows, table

LARGE_CSV = "no,note\n" + "".join(f'{i},"row {i}\n값 {i * 7}"\n' for i in range(900))
PART_CHARS = 2_000


@pytest.mark.usefixtures("tiny_parts")
def test_multipart_and_inline_documents_produce_same_chunks(spark, monkeypatch):
    monkeypatch.setattr("gleanery.operators.retrieval.index.CHUNKS_PER_BLOCK", 2)
    texts = [
        " short ",
        "a" * 500,
        "한🦊x" * 700,
        "b" + " " * 2_000 + "c",
        *(LARGE_CSV[:n] for n in (501, 900, 901, 1650)),
    ]
    documents = [
        {"document_id": doc_id, "title": "t.txt", "content": text}
        for doc_id, text in enumerate(texts)
    ]
    parts = [
        {
            "document_id": doc_id,
            "part_no": start // 70,
            "content": text[start : start + 70],
        }
        for doc_id, text in enumerate(texts)
        for start in range(0, len(text), 70)
    ]
    multipart_df = table(
        spark,
        "library_docs",
        [row | {"content": "", "part_count": 1} for row in documents],
    )
    expected = document_chunks(table(spark, "library_docs", documents)).drop(
        "fingerprint"
    )
    assert_same_rows(
        collect_rows(
            document_chunks(multipart_df, parts=table(spark, "document_parts", parts))
        ),
        collect_rows(expected),
    )
