"""Build prompts and citations from retrieved chunks. Assumes only a few hits per question."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    collect_list,
    expr,
    format_string,
    instr,
    isnotnull,
    sort_array,
    struct,
    substr,
    when,
)

from gleanery.execution import join_large
from gleanery.functions.chunks import build_excerpt, strip_page_markers
from gleanery.functions.text import null_to_empty
from gleanery.operators.retrieval.index import BODY_LABEL

CONTEXT_BLOCK_TEMPLATE = "[문서 %d]\n제목: %s\nchunk: %d\n내용:\n%s"
NO_HITS_NOTICE = "관련 문서를 찾지 못했습니다."
PROMPT_TEMPLATE = (
    "Answer in the language of the question, in plain paragraphs, using nothing but the numbered documents. "
    "If they do not settle the question, say what is missing.\n\nQuestion:\n%s\n\nDocuments:\n%s"
)


def _collect_in_rank_order(value: Column) -> Column:
    return sort_array(collect_list(struct("rank", value.alias("value"))))["value"]


def with_chunk_text(hits: DataFrame, index: DataFrame) -> DataFrame:
    """Add each hit's ``title`` and ``text``. Joining them last avoids carrying chunk text through the search."""
    chunk_texts = index.select("document_id", "chunk_index", "title", "text")
    return join_large(chunk_texts, hits, ["document_id", "chunk_index"])


def build_prompts(
    scoped_requests: DataFrame,
    retrieved_chunks: DataFrame,
    template: str = PROMPT_TEMPLATE,
) -> DataFrame:
    """Return one row per question with its ``context`` and ``prompt``, or a ``notice`` if it has no hits.

    ``template`` has one ``%s`` for the question and one for the context. No language model is called.
    """
    context_block = format_string(
        CONTEXT_BLOCK_TEMPLATE, "rank", "title", "chunk_index", "text"
    )
    contexts = retrieved_chunks.groupBy("request_id").agg(
        expr("int(count(*)) AS hit_count"),
        expr("size(collect_set(document_id)) AS source_count"),
        array_join(_collect_in_rank_order(context_block), "\n\n").alias("context"),
    )
    has_context = isnotnull("context")
    return (
        scoped_requests.join(contexts, "request_id", "left")
        .fillna(0, ["hit_count", "source_count"])
        .select(
            *("request_id", "scope", "hit_count", "source_count", "context"),
            when(
                has_context,
                format_string(template, null_to_empty("request_text"), "context"),
            ).alias("prompt"),
            when(~has_context, NO_HITS_NOTICE).alias("notice"),
        )
    )


def cited_sources(retrieved_chunks: DataFrame) -> DataFrame:
    """Return one row per question and cited document, numbered by best hit, with rank-ordered passages and excerpts."""
    body = substr("text", instr("text", BODY_LABEL) + len(BODY_LABEL))
    sources = retrieved_chunks.repartition("request_id").groupBy(
        "request_id", "document_id", "title"
    )
    sources = sources.agg(
        F.min("rank").alias("best_rank"),
        F.min("distance").alias("distance"),
        _collect_in_rank_order(strip_page_markers(body)).alias("passages"),
        _collect_in_rank_order(build_excerpt(body)).alias("excerpts"),
    )
    return sources.selectExpr(
        "request_id",
        "row_number() OVER (PARTITION BY request_id ORDER BY best_rank) AS source_no",
        *("document_id", "title", "distance", "passages", "excerpts"),
    )
