import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from gleanery.llm.batches import (
    LONG_TEXT_SETTINGS,
    map_text_slices,
    slice_batches,
    repartition_small_corpus,
    sanitize_text,
    with_struct_fields,
)
from tests.support import collect_rows


def slice_texts(texts, batch_size, max_bytes):
    record_batch = pa.record_batch({"text": pa.array(texts, pa.string())})
    batches = (
        record_batch.slice(start, batch_size)
        for start in range(0, len(texts) + 1, batch_size)
    )
    return [
        text_slice["text"].to_pylist()
        for text_slice in slice_batches(batches, max_bytes)
    ]


@settings(deadline=None, database=None)
@given(
    st.lists(st.text("aé", max_size=12), max_size=40),
    st.integers(1, 9),
    st.integers(1, 30),
)
def test_slices_are_lossless_bounded_and_independent_of_batch_size(
    texts, batch_size, max_bytes
):
    slices = slice_texts(texts, batch_size, max_bytes)
    assert sum(slices, []) == texts and all(slices)
    assert all(
        len(text_slice) == 1 or len("".join(text_slice).encode()) <= max_bytes
        for text_slice in slices
    )
    assert slices == slice_texts(texts, 100, max_bytes)


def test_results_align_with_rows_when_slice_spans_multiple_batches(spark):
    def get_ids_and_slice_sizes(texts):
        return [int(text[:3]) for text in texts.to_pylist()], [len(texts)] * len(texts)

    docs = spark.range(100, 200, numPartitions=1).selectExpr(
        "id", "repeat(string(id), 100000) AS text"
    )
    result_df = with_struct_fields(
        docs,
        map_text_slices(
            get_ids_and_slice_sizes,
            "own long, beside long",
            sanitize_text(),
            21_000_000,
        ),
    )
    rows = collect_rows(result_df.drop("text"))
    assert all(row["own"] == row["id"] for row in rows)
    assert sorted(row["beside"] for row in rows) == [30] * 30 + [70] * 70


def test_preserves_explicit_session_config(spark):
    session, (batch_bytes_key, vectored_reads_key) = (
        spark.newSession(),
        LONG_TEXT_SETTINGS,
    )
    session.conf.set(batch_bytes_key, "3m")
    repartition_small_corpus(session.range(1))
    assert (
        session.conf.get(batch_bytes_key),
        session.conf.get(vectored_reads_key),
    ) == ("3m", "false")
