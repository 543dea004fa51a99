"""Queries that index documents and retrieve evidence for stored user questions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import isnotnull

from gleanery.execution import join_large, repartition_if_small
from gleanery.jobs import indexing, questions
from gleanery.jobs.catalog import refresh_documents
from gleanery.operators.retrieval import highlights, index, nearest, titles
from gleanery.plans.workspace import create_warehouse
from gleanery.sources.tables import read_table


def _read_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "user_requests").filter("request_kind = 'ask'")


def chunk_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split long texts into overlapping chunks."""
    return index.chunk_texts(
        repartition_if_small(read_table(spark, data_dir, "documents")), "doc_id", "text"
    )


def hash_embedding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the non-zero weights of each document's embedding."""
    return index.embedding_weights(
        repartition_if_small(read_table(spark, data_dir, "documents")), "doc_id", "text"
    )


def build_chunk_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and store the index of the whole catalog."""
    return indexing.sync_index(create_warehouse(spark, data_dir, "library_docs")).drop(
        "fingerprint"
    )


def reindex_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the index, apply document content updates, and return the resulting chunks."""
    warehouse = create_warehouse(spark, data_dir, "library_docs")
    indexing.sync_index(warehouse)
    refreshed = refresh_documents(
        warehouse, read_table(spark, data_dir, "catalog_edits")
    )
    rebuilt = refreshed.selectExpr("document_id", "true AS rebuilt")
    chunks = join_large(warehouse.read("chunks"), rebuilt, "document_id", "left")
    return chunks.select(
        "chunk_id",
        "document_id",
        "chunk_index",
        "text",
        isnotnull("rebuilt").alias("is_rebuilt"),
    )


def search_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract search tokens from each document's names."""
    return titles.name_tokens(read_table(spark, data_dir, "library_docs"))


def match_titles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five documents whose names best match each question."""
    return titles.match_titles(
        _read_questions(spark, data_dir), read_table(spark, data_dir, "library_docs")
    )


def nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question using exact nearest neighbor search over the whole catalog."""
    chunks = index.build_index(
        repartition_if_small(read_table(spark, data_dir, "library_docs"))
    )
    return nearest.nearest_chunks(_read_questions(spark, data_dir), chunks)


def approx_nearest_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top five chunks per question from a stored approximate nearest neighbor index."""
    warehouse = create_warehouse(spark, data_dir, "library_docs")
    return questions.find_nearest(
        warehouse, _read_questions(spark, data_dir), approximate=True
    )


def scoped_retrieval(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrieve five chunks per question from the documents it names, falling back to its category, then the catalog."""
    _, hits = questions.retrieve(
        create_warehouse(spark, data_dir, "library_docs"),
        _read_questions(spark, data_dir),
    )
    return hits


def answer_questions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build one grounded prompt for each question."""
    return questions.answer_questions(
        create_warehouse(spark, data_dir, "library_docs"),
        _read_questions(spark, data_dir),
    )


def answer_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the documents to cite for each question, with excerpts."""
    return questions.find_sources(
        create_warehouse(spark, data_dir, "library_docs"),
        _read_questions(spark, data_dir),
    )


def highlight_evidence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full text of each cited document with the retrieved passages highlighted."""
    return highlights.highlight_evidence(
        answer_sources(spark, data_dir), read_table(spark, data_dir, "library_docs")
    )
