import corpus_pipeline
from gleanery.llm.bpe import decode_tokens
from gleanery.llm.queries import multilingual_vocabulary
from tests.llm.corpora import (
    make_benchmark_df,
    collect_by_doc_id,
    documents,
    write_tables,
    mutate_text,
    make_doc_rows,
    generate_text,
)


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean = [generate_text(seed, 150) for seed in range(30)]
    benchmark_item = generate_text("item", 25)
    # The email address is synthetic.
    contaminated = f"{generate_text('a', 90)} {benchmark_item} {generate_text('b', 60)}"
    pii_text = f"{generate_text('c', 150)} ann@example.com"
    texts = [
        *clean,
        contaminated,
        pii_text,
        clean[0],
        mutate_text(clean[1], 1, 2),
        "1234 5678",
        None,
    ]
    rows = [
        *make_doc_rows(texts, lang="aa"),
        {"doc_id": 99, "text": generate_text("foreign", 150, "cc")},
    ]
    tables_dir = write_tables(
        tmp_path,
        documents=documents(spark, rows),
        benchmark=make_benchmark_df(spark, [benchmark_item]),
    )

    rows_by_id = collect_by_doc_id(
        decode_tokens(corpus_pipeline.run(spark, tables_dir), multilingual_vocabulary())
    )
    expected = [
        *clean,
        contaminated.replace(benchmark_item, ""),
        pii_text.replace("ann@example.com", "[EMAIL]"),
    ]
    assert {
        doc_id: row["decoded"].decode() for doc_id, row in rows_by_id.items()
    } == dict(enumerate(expected))
    assert all(row["round_trips"] for row in rows_by_id.values())


def test_redaction_updates_n_chars_only_for_modified_texts(spark):
    docs = documents(
        spark,
        make_doc_rows(["to ann@example.com", "nothing private", None], n_chars=99),
    )
    redacted = collect_by_doc_id(corpus_pipeline.redact(spark, docs, ""))
    assert [redacted[doc_id]["n_chars"] for doc_id in range(3)] == [10, 99, 99]
