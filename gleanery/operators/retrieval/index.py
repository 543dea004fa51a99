"""Cut documents into labelled chunks and embed them. Only a document that is stored in parts needs a shuffle."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    expr,
    isnotnull,
    length,
    lit,
    posexplode,
    size,
    when,
)

from gleanery.execution import limit_arrow_batch_size, join_large, stage
from gleanery.functions.chunks import (
    CHUNK_OVERLAP,
    CHUNK_SIZE,
    split_into_chunks,
    text_windows,
)
from gleanery.functions.embedding import hash_embedding
from gleanery.functions.parts import overlapping_blocks
from gleanery.functions.running import Scan
from gleanery.functions.text import concat_text, is_blank, empty_to_null, strip
from gleanery.operators.catalog.names import with_csv_summary

# Any expression or UDF that maps a text column to a column of fixed-length vectors.
Embedder = Callable[[Column], Column]

# These labels are embedded as part of the chunk text, so changing one requires rebuilding the index.
TITLE_LABEL = "제목:"
FILE_NAME_LABEL = "원본 파일명:"
BODY_LABEL = "내용:"
CSV_ROWS_LABEL = "CSV 행 데이터 일부:"
UNTITLED = "제목 없음"

CHUNKS_PER_BLOCK = 20


def chunk_texts(texts: DataFrame, key: str, text_column: str) -> DataFrame:
    """Split each text into chunks and return ``key, chunk_index, chunk``."""
    chunks = texts.select(key, posexplode(split_into_chunks(text_column)))
    return chunks.select(key, expr("pos + 1 AS chunk_index"), col("col").alias("chunk"))


def embedding_weights(texts: DataFrame, key: str, text_column: str) -> DataFrame:
    """Return ``key, bucket, weight`` for the non-zero weights of each text's hashed embedding."""
    return texts.select(
        key, posexplode(hash_embedding(text_column)).alias("bucket", "weight")
    ).filter("weight != 0")


def document_fingerprint() -> Column:
    """Hash all the columns that a document's chunks depend on."""
    return expr(
        "xxhash64(title, coalesce(display_name, ''), coalesce(category_id, 0), content) AS fingerprint"
    )


def _chunk_parts(parts: DataFrame) -> DataFrame:
    """Chunk multipart texts as if unsplit, returning each block's ``pieces`` and its chunk offset ``pieces_before``."""
    blocks = overlapping_blocks(
        parts,
        "document_id",
        CHUNKS_PER_BLOCK * (CHUNK_SIZE - CHUNK_OVERLAP),
        CHUNK_OVERLAP,
    )
    chunks = when(col("block_no") == 0, split_into_chunks("content")).otherwise(
        text_windows("content")
    )
    chunked = stage(
        blocks.select("document_id", "block_no", chunks.alias("pieces")).withColumn(
            "count", size("pieces")
        )
    )
    scan = Scan.by_number(["document_id"], "block_no")
    offsets = scan.sum_before(chunked.drop("pieces"), "pieces_before", col("count"))
    return join_large(chunked, offsets.drop("count"), ["document_id", "block_no"])


def document_chunks(
    documents: DataFrame,
    indexed_text: Column | None = None,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Split catalog documents into chunks, each prefixed with the document name to make it self-contained.

    Every chunk of a CSV document repeats its column summary, and the first chunk's body is only that summary. Where
    ``indexed_text`` is not null, it overrides the document's content and is indexed as plain text. A document with a
    ``part_count`` is read from ``parts`` and produces the same chunks as if it were stored as a single value.
    """
    text_override = lit(None).cast("string") if indexed_text is None else indexed_text
    is_multipart = (
        lit(False)
        if parts is None
        else isnotnull("part_count") & text_override.isNull()
    )
    columns = (
        "document_id",
        "title",
        "display_name",
        "category_id",
        "content",
        is_multipart.alias("is_parted"),
    )
    prepared = with_csv_summary(
        documents.select(
            *columns, document_fingerprint(), text_override.alias("substitute")
        )
    ).select(
        "document_id",
        strip(
            coalesce(
                empty_to_null("display_name"), empty_to_null("title"), lit(UNTITLED)
            )
        ).alias("title"),
        strip("title").alias("original_title"),
        expr("coalesce(category_id, 0) AS category_id"),
        "fingerprint",
        expr("if(substitute IS NULL AND summary != '', summary, null) AS summary"),
        expr("coalesce(substitute, content) AS content"),
        "is_parted",
    )
    metadata_columns = prepared.drop("content").columns
    summary_placeholder = expr("if(summary IS NULL, array(), array(string(null)))")
    exploded = posexplode(
        concat(summary_placeholder, split_into_chunks("content"))
    ).alias("pos", "piece")
    chunks = prepared.filter("NOT is_parted").select(*metadata_columns, exploded)
    if parts is not None:
        blocks = join_large(
            _chunk_parts(parts),
            prepared.filter("is_parted").select(metadata_columns),
            "document_id",
        )
        is_first = col("block_no") == 0
        exploded = posexplode(
            when(is_first, concat(summary_placeholder, "pieces")).otherwise(
                col("pieces")
            )
        )
        offset = (
            when(is_first, 0)
            .otherwise(col("pieces_before") + size(summary_placeholder))
            .alias("first")
        )
        multipart_chunks = blocks.select(
            *metadata_columns, offset, exploded.alias("pos", "piece")
        )
        chunks = chunks.union(
            multipart_chunks.select(
                *metadata_columns, expr("int(first + pos)"), "piece"
            )
        )
    file_name = expr("if(original_title IN ('', title), null, original_title)")
    text = concat_ws(
        "\n",
        concat_text(f"{TITLE_LABEL} ", col("title")),
        concat_text(f"{FILE_NAME_LABEL} ", file_name),
        expr("'chunk ' || string(pos + 1)"),
        concat_text(
            f"{BODY_LABEL} ", concat_ws(f"\n{CSV_ROWS_LABEL}\n", "summary", "piece")
        ),
    )
    return chunks.select(
        expr("string(document_id) || '-' || string(pos) AS chunk_id"),
        "document_id",
        expr("pos + 1 AS chunk_index"),
        *("title", "original_title", "category_id"),
        text.alias("text"),
        "fingerprint",
    )


def build_index(
    documents: DataFrame,
    embed: Embedder = hash_embedding,
    indexed_text: Column | None = None,
    parts: DataFrame | None = None,
) -> DataFrame:
    """Chunk documents with :func:`document_chunks` and add an ``embedding`` column."""
    limit_arrow_batch_size(documents.sparkSession)
    return document_chunks(documents, indexed_text, parts).withColumn(
        "embedding", embed(col("text"))
    )


def index_status(documents: DataFrame, index: DataFrame) -> DataFrame:
    """Return ``document_id, chunk_count, state``, where the state is current, stale, missing or orphaned."""
    indexed = index.groupBy("document_id").agg(
        expr("count(*) AS chunks"), expr("min(fingerprint) AS indexed_as")
    )
    has_no_chunks = (is_blank("content") & (length("content") > CHUNK_SIZE)).alias(
        "has_no_chunks"
    )
    state = """CASE
        WHEN fingerprint IS NULL THEN 'orphaned'
        WHEN indexed_as IS NULL THEN if(has_no_chunks, 'current', 'missing')
        ELSE if(fingerprint = indexed_as, 'current', 'stale')
    END"""
    joined = documents.select(
        "document_id", document_fingerprint(), has_no_chunks
    ).join(indexed, "document_id", "full")
    return joined.selectExpr(
        "document_id", "coalesce(chunks, 0) AS chunk_count", f"{state} AS state"
    )
