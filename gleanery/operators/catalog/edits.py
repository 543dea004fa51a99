"""Apply an edit log to the catalog. Each function returns only the affected documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, isnull, lit, struct, when

from gleanery.execution import join_large
from gleanery.functions.text import is_blank, empty_to_null, strip
from gleanery.operators.catalog.names import with_inferred_name
from gleanery.operators.common.groups import first_per_key, last_per_key
from gleanery.operators.ingestion import runs

INSERTED = "inserted"
CHANGED = "changed"
UNCHANGED = "unchanged"


def _latest_edits(edits: DataFrame, edit_kind: str, key: str) -> DataFrame:
    matching_edits = edits.filter(col("edit_kind") == edit_kind).dropna(subset=key)
    return last_per_key(matching_edits, [key], ["edited_at", "edit_id"])


def apply_rename_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Apply each document's latest rename and add its ``edit_id``. A blank name restores the inferred name."""
    renames = _latest_edits(edits, "rename", "document_id").select(
        "document_id", "edit_id", "new_name"
    )
    renamed = with_inferred_name(join_large(documents, renames, "document_id"))
    new_name = coalesce(empty_to_null(strip("new_name")), "inferred_name")
    return renamed.withColumn("display_name", new_name).select(
        *documents.columns, "edit_id"
    )


def apply_refresh_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Replace each document's content with the latest non-null content from its refresh edits."""
    contents = _latest_edits(
        edits.dropna(subset="content"), "refresh", "document_id"
    ).select("document_id", "content")
    refreshed = documents.drop("content").join(contents, "document_id")
    return refreshed.withColumn("part_count", lit(None).cast("int")).select(
        documents.columns
    )


def _match_seeds(documents: DataFrame, seeds: DataFrame) -> DataFrame:
    """Match seeds to documents one-to-one by title, then by legacy title, returning ``edit_id, document_id``."""
    oldest_per_title = documents.groupBy("title").agg(
        F.min("document_id").alias("document_id")
    )
    seed_titles = seeds.selectExpr(
        "edit_id", "posexplode(array(title, legacy_title)) AS (preference, title)"
    )
    candidates = first_per_key(
        seed_titles.join(oldest_per_title, "title").drop("title"),
        ["edit_id"],
        ["preference"],
    )
    return first_per_key(candidates, ["document_id"], ["preference", "edit_id"]).drop(
        "preference"
    )


def apply_seed_edits(documents: DataFrame, edits: DataFrame) -> DataFrame:
    """Return one document per bundled CSV file with its upsert ``outcome``. ``document_id`` is null for inserts.

    A seed overwrites title, content and category, but fills the display name and lineage only where they are blank.
    """
    seeds = _latest_edits(edits.filter(~is_blank("content")), "bundle", "title")
    matched = join_large(documents, _match_seeds(documents, seeds), "document_id")
    existing = matched.select("edit_id", struct(*documents.columns).alias("stored"))

    def fill_if_empty(name: str, fallback: Column | str) -> Column:
        return coalesce(empty_to_null(f"stored.{name}"), fallback)

    fields = {name: col(f"stored.{name}") for name in documents.columns} | {
        "title": col("title"),
        "content": strip("content"),
        "part_count": lit(None).cast("int"),
        "category_id": col("category_id"),
        "display_name": fill_if_empty("display_name", "new_name"),
        "source_type": fill_if_empty("source_type", lit(runs.SEED)),
        **{
            name: fill_if_empty(name, "file_path")
            for name in ("source_url", "file_path", "processed_path")
        },
        "created_at": expr("if(stored IS NULL, edited_at, stored.created_at)"),
    }
    merged = seeds.join(existing, "edit_id", "left").withColumns(fields)
    outcome = when(isnull("stored"), INSERTED).when(
        struct(*documents.columns) == col("stored"), UNCHANGED
    )
    return merged.select(
        *documents.columns, outcome.otherwise(CHANGED).alias("outcome")
    )
