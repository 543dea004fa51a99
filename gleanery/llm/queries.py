"""Queries that run each corpus operator on a directory of tables and summarize the results as counts and digests."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    array_remove,
    col,
    concat_ws,
    crc32,
    lit,
    regexp_replace,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    trim,
)

from gleanery.execution import new_staging_path
from gleanery.llm.batches import repartition_small_corpus
from gleanery.llm.bpe import Vocabulary, encode_texts
from gleanery.llm.collocations import top_collocations, find_collocations
from gleanery.llm.decontamination import find_contamination
from gleanery.llm.identifiers import VALIDATED_KINDS
from gleanery.llm.jaccard import jaccard_join
from gleanery.llm.language import fit_language_model, identify_languages
from gleanery.llm.main_text import extract_main_text
from gleanery.llm.personal_data import find_personal_data
from gleanery.llm.ppm import fit_ppm, score_with_ppm
from gleanery.llm.quality import apply_host_rules
from gleanery.llm.shingles import JaccardCriterion
from gleanery.llm.substrings import remove_repeated_substrings
from gleanery.llm.toxicity import fit_toxicity_model, score_toxicity
from gleanery.llm.unigrams import score_with_unigrams
from gleanery.llm.web_archive import write_archive
from gleanery.sources.tables import read_table

VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"
PHRASES_PER_LANGUAGE = 2000


def multilingual_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the multilingual byte-level BPE vocabulary from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    return Vocabulary.read(
        Path(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def in_fold(fold: int, n_folds: int) -> Column:
    """Return a predicate selecting one of ``n_folds`` folds by CRC32 of ``doc_id``, which any engine can reproduce."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % n_folds).eqNullSafe(
        fold
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under PPM and a unigram baseline, both trained on 6/7 of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(2, 7)
    train_docs = docs.filter(~held_out)
    baseline = score_with_unigrams(docs, train_docs).dropDuplicates(["doc_key"])
    scores = score_with_ppm(docs, fit_ppm(train_docs)).withColumnRenamed(
        "log10_probability", "score"
    )
    columns = (
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
        "bits_per_symbol",
    )
    return scores.join(baseline, "doc_key").select(
        "doc_id", held_out.alias("held_out"), *columns
    )


def token_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's BPE token count and the digests of its token IDs and decoded bytes."""
    docs = repartition_small_corpus(read_table(spark, data_dir, "documents"))
    digests = sha2("token_ids", 256).alias("ids_sha256"), sha2("decoded", 256).alias(
        "decoded_sha256"
    )
    encoded = encode_texts(docs, multilingual_vocabulary(), packed=True, decode=True)
    return encoded.select("doc_id", "n_tokens", *digests)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's predicted language and cosine similarity, using centroids fitted on 80% of the corpus."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    predictions = identify_languages(
        repartition_small_corpus(docs), fit_language_model(docs.filter(~held_out))
    )
    predictions = predictions.withColumnsRenamed(
        {"language": "lang_pred", "similarity": "score"}
    )
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "rejected"
    )


def host_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the document-level and host-level filters."""
    results = apply_host_rules(read_table(spark, data_dir, "documents"))
    metric_columns = (
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    )
    return results.select(
        "doc_id",
        *metric_columns,
        col("failed_fatally").alias("base_failed"),
        "kept",
        "host_rate",
        "host_blocked",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a string-kernel classifier trained on 80% of the labels."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(0, 5)
    model = fit_toxicity_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    scored = score_toxicity(repartition_small_corpus(docs), model).withColumnRenamed(
        "toxicity", "score"
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", predicted, "worst_word"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document's word overlap with benchmark items, matching on 10-grams or on entire shorter items."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return find_contamination(repartition_small_corpus(docs), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
    )


def _span_list(spans: Column) -> Column:
    """Serialize spans as comma-separated ``kind:start:end``, sorted in ``VALIDATED_KINDS`` order and then by start."""

    def to_sortable_struct(span: Column) -> Column:
        label = concat_ws(":", span["kind"], span["start"], span["end"])
        rank = array_position(lit(list(VALIDATED_KINDS)), span["kind"])
        return struct(
            rank.alias("rank"), span["start"].alias("start"), label.alias("label")
        )

    return array_join(sort_array(transform(spans, to_sortable_struct))["label"], ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each document's validated identifiers, counted by kind and as a digest, and all its spans of personal data."""
    validated = F.filter("spans", lambda span: span["is_validated"])
    counts = [
        (size(validated) - size(array_remove(validated["kind"], kind)))
        .cast("long")
        .alias(f"n_{kind}")
        for kind in VALIDATED_KINDS
    ]
    digest = sha2(_span_list(validated), 256).alias("base_sha256")
    serialized_spans = _span_list(col("spans")).alias("spans")
    return find_personal_data(read_table(spark, data_dir, "documents")).select(
        "doc_id", *counts, digest, serialized_spans
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and match count, at Jaccard similarity >= 0.9 on 3-word shingles."""
    joined = jaccard_join(
        read_table(spark, data_dir, "documents"),
        JaccardCriterion(words=3, threshold=0.9),
    )
    return joined.select("doc_id", "n_shingles", "component_id", "n_links")


def repeated_substrings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's count of words in previously seen 20-grams and a digest of its deduplicated text."""
    normalized_text = trim(regexp_replace("kept_text", r"\s\s+|[\x09-\x0D]", " "))
    deduplicated = remove_repeated_substrings(
        repartition_small_corpus(read_table(spark, data_dir, "documents"))
    )
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )


def page_main_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = repartition_small_corpus(read_table(spark, data_dir, "pages"))
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def phrase_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top collocations for each language.

    ``a`` is the phrase count, ``l`` and ``r`` are the counts of its left and right parts, and ``n`` is the language's
    total word count.
    """
    top_phrases = top_collocations(
        find_collocations(read_table(spark, data_dir, "documents")),
        PHRASES_PER_LANGUAGE,
    )
    counts = "count AS a", "left_count AS l", "right_count AS r", "total_words AS n"
    return top_phrases.selectExpr("lang", "rank", "phrase", *counts, "score")


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to a web archive with payload deduplication, then read back and list its records."""
    archive = write_archive(
        read_table(spark, data_dir, "pages"), new_staging_path(spark, "web-archive")
    )
    return archive.listing().select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )
