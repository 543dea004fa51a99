"""Prepare a batch of questions for answering."""

from pyspark.sql import DataFrame

from gleanery.execution import run_concurrently, materialize
from gleanery.jobs.indexing import (
    read_document_parts,
    sync_approximate_index,
    sync_index,
)
from gleanery.operators.retrieval.answers import (
    build_prompts,
    cited_sources,
    with_chunk_text,
)
from gleanery.operators.retrieval.approximate import approximate_nearest_chunks
from gleanery.operators.retrieval.highlights import highlight_evidence, highlight_pages
from gleanery.operators.retrieval.nearest import (
    nearest_chunks,
    scope_questions,
    scoped_retrieval,
)
from gleanery.operators.retrieval.titles import match_titles
from gleanery.sources.warehouse import Replace, Warehouse


def find_nearest(
    warehouse: Warehouse, questions: DataFrame, approximate: bool = False
) -> DataFrame:
    """Find each question's nearest chunks in the full index, which is persisted for reuse by later batches."""
    if approximate:
        return approximate_nearest_chunks(questions, *sync_approximate_index(warehouse))
    return nearest_chunks(questions, sync_index(warehouse))


def retrieve(warehouse: Warehouse, questions: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Sync the stored index, then return the scoped questions and their retrieval hits."""
    documents = warehouse.read("library_docs")
    index, scoped_questions = run_concurrently(
        warehouse.spark,
        lambda: sync_index(warehouse),
        lambda: materialize(
            scope_questions(questions, match_titles(questions, documents))
        ),
    )
    return scoped_questions, scoped_retrieval(scoped_questions, index)


def find_sources(warehouse: Warehouse, questions: DataFrame) -> DataFrame:
    """Return the documents to cite for each question, with their passages and excerpts."""
    _, hits = retrieve(warehouse, questions)
    return cited_sources(with_chunk_text(hits, warehouse.read("chunks")))


def highlight_sources(warehouse: Warehouse, sources: DataFrame) -> DataFrame:
    """Highlight the passages in the cited documents, by ``page_no``. Only these documents' partitions are read.

    A multipart document has multiple pages; any other document has only page 0.
    """
    documents = warehouse.read("library_docs", holding=sources)
    highlighted = highlight_evidence(sources, documents.filter("part_count IS NULL"))
    pages = highlighted.selectExpr(
        "request_id", "document_id", "0L AS page_no", "mark_count", "marked_text"
    )
    parts = read_document_parts(
        warehouse, documents.join(sources, "document_id", "left_semi")
    )
    return (
        pages if parts is None else pages.unionByName(highlight_pages(sources, parts))
    )


def answer_questions(warehouse: Warehouse, questions: DataFrame) -> DataFrame:
    """Store one grounded prompt per question in ``prompts`` and its citations in ``sources``; return ``prompts``."""
    scoped_questions, hits = retrieve(warehouse, questions)
    evidence = materialize(with_chunk_text(hits, warehouse.read("chunks")))
    with warehouse.exclusive_run():
        warehouse.commit(
            prompts=Replace(
                build_prompts(scoped_questions, evidence),
                ["request_id"],
                within=scoped_questions,
            ),
            sources=Replace(
                cited_sources(evidence), ["request_id"], within=scoped_questions
            ),
        )
    return warehouse.read("prompts")
