import hashlib
import itertools
import random
import struct

import pytest
import tiktoken

from gleanery.errors import GleaneryError
from gleanery.llm.bpe import Vocabulary, decode_tokens, encode_texts
from gleanery.llm.queries import multilingual_vocabulary, token_round_trips
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    documents,
    make_doc_rows,
    generate_text,
)
from tests.support import collect_rows, stored_rows, collect_column

BYTE_VOCABULARY = {bytes([value]): value for value in range(256)}


def make_reference_encoder(vocabulary):
    encoding = tiktoken.Encoding(
        "own",
        pat_str=vocabulary.pattern,
        mergeable_ranks=vocabulary.ranks,
        special_tokens={},
    )
    return lambda text: encoding.encode_ordinary(text or "")


def assert_round_trips(docs, vocabulary):
    encode = make_reference_encoder(vocabulary)
    for row in collect_rows(
        decode_tokens(encode_texts(docs.coalesce(1), vocabulary), vocabulary)
    ):
        assert row["token_ids"] == encode(row["text"]), row["doc_id"]
        assert (row["n_tokens"], row["decoded"]) == (
            len(row["token_ids"]),
            (row["text"] or "").encode(),
        )


def test_edge_cases_and_long_words_match_tiktoken(spark):
    long_words = [
        "a" * 20_001,
        "=" * 999 + "-" * 777,
        " " * 3000 + "x",
        generate_text(1, 300).replace(" ", ""),
        "한글" * 400,
    ]
    texts = [*EDGE_CASE_TEXTS, "I'll say it's <|endoftext|>, don'T I?", *long_words]
    assert_round_trips(
        documents(spark, make_doc_rows(texts)), multilingual_vocabulary()
    )


def test_round_trips_with_shuffled_merge_ranks(spark):
    rng = random.Random(5)
    tokens = [
        bytes(letters)
        for length in range(2, 6)
        for letters in itertools.product(b"abc", repeat=length)
    ]
    ranks = BYTE_VOCABULARY | {
        token: rank for rank, token in enumerate(rng.sample(tokens, 200), 256)
    }
    texts = [
        "".join(rng.choices("abc", k=length))
        for length in [*range(1, 60), 5, 5, 5, 300, 400]
    ]
    assert_round_trips(documents(spark, make_doc_rows(texts)), Vocabulary(ranks))


def test_word_cache_eviction_between_slices_does_not_affect_encoding(
    spark, monkeypatch
):
    monkeypatch.setattr("gleanery.llm.bpe.MAX_REMEMBERED_WORDS", 100)
    monkeypatch.setattr("gleanery.llm.batches.SLICE_ROWS", 2)
    assert_round_trips(
        documents(spark, make_doc_rows(generate_text(seed, 30) for seed in range(12))),
        multilingual_vocabulary(),
    )


def test_decode_handles_empty_null_and_unknown_token_ids(spark):
    token_id_lists = [[104, 105], [], None, [104, 999], [None], [255]]
    tokens_df = spark.createDataFrame(
        enumerate(token_id_lists), "n int, token_ids array<long>"
    )
    assert collect_column(
        decode_tokens(tokens_df, Vocabulary(BYTE_VOCABULARY)), "decoded", "n"
    ) == [b"hi", b"", b"", None, None, b"\xff"]


def test_vocabulary_must_cover_all_bytes():
    with pytest.raises(GleaneryError):
        Vocabulary({b"a": 0})


def test_digests_match_reference_on_stored_documents(spark, data_dir):
    actual = collect_by_doc_id(token_round_trips(spark, data_dir))
    encode = make_reference_encoder(multilingual_vocabulary())
    for row in stored_rows(data_dir, "documents"):
        token_ids = encode(row["text"])
        assert actual[row["doc_id"]] == {
            "doc_id": row["doc_id"],
            "n_tokens": len(token_ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(token_ids)}I", *token_ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256((row["text"] or "").encode()).hexdigest(),
        }
