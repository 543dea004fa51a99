"""Upsert ingested datasets and API tables into the catalog, keeping one current document per source."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, max_by, struct, when

from gleanery.execution import coalesce_if_tiny, join_large
from gleanery.functions.columns import union_all
from gleanery.operators.ingestion import runs

FAILED = "failed"
INSERTED = "inserted"
UPDATED = "updated"
DELIVERY_KEY = ["source_type", "delivery_id"]
DELIVERY_ORDER = ["fetched_at", "delivery_id"]


def with_merge_key(df: DataFrame) -> DataFrame:
    """Add ``merge_key``: the source type and URL, plus the title for API feeds because they may share a URL."""
    key_sql = f"struct(source_type, source_url, if(source_type = '{runs.API}', title, '') AS title)"
    return df.withColumn("merge_key", expr(key_sql))


def collected_documents(documents: DataFrame) -> DataFrame:
    """Return the API and dataset documents, which are the ones a delivery can update."""
    return documents.filter(col("source_type").isin(runs.API, runs.DATASET))


def _stored_documents(documents: DataFrame) -> DataFrame:
    preserved_fields = struct(
        "document_id", "display_name", "category_id", "created_at"
    )
    return with_merge_key(collected_documents(documents)).select(
        "merge_key", preserved_fields.alias("stored")
    )


def merge_targets(documents: DataFrame) -> DataFrame:
    """Return the oldest ``stored`` document per ``merge_key`` as the upsert target, without reading its content."""
    return (
        _stored_documents(documents)
        .groupBy("merge_key")
        .agg(F.min("stored").alias("stored"))
    )


def plan_merge(
    documents: DataFrame, saved_deliveries: DataFrame, history: DataFrame
) -> DataFrame:
    """Build a merge plan with one narrow row per ``merge_key`` in the saved deliveries, using a single aggregation.

    Each row holds the ``stored`` document and its ``document_id``, if any, the ``first`` and ``last`` delivery, and
    ``is_news``, which is false if ``history`` shows that a later delivery has already been merged.
    """
    sort_key = struct(*DELIVERY_ORDER)
    incoming = with_merge_key(saved_deliveries).select(
        "merge_key", sort_key.alias("new")
    )
    already_merged = with_merge_key(history).select(
        "merge_key", sort_key.alias("merged")
    )
    plan = coalesce_if_tiny(
        union_all(incoming, already_merged, _stored_documents(documents))
    ).groupBy("merge_key")
    plan = plan.agg(
        F.min("new").alias("first"),
        F.max("new").alias("last"),
        expr("coalesce(max(new) >= max(merged), true) AS is_news"),
        F.min("stored").alias("stored"),
    )
    return plan.dropna(subset="first").select("*", "stored.document_id")


def upsert_documents(deliveries: DataFrame, plan: DataFrame) -> DataFrame:
    """Build each planned key's document from its latest delivery. Every ``plan`` row must have a ``document_id``.

    Existing documents keep their id and creation time. Datasets also keep their name and category; feeds replace them.
    """
    latest_deliveries = plan.filter("is_news").selectExpr(
        "merge_key.source_type",
        "last.delivery_id",
        "document_id",
        "stored",
        "first.fetched_at AS first_fetched_at",
    )
    is_existing_dataset = f"stored IS NOT NULL AND source_type = '{runs.DATASET}'"
    return join_large(deliveries, latest_deliveries, DELIVERY_KEY).withColumns(
        {
            "display_name": expr(
                f"if({is_existing_dataset}, stored.display_name, display_name)"
            ),
            "category_id": expr(
                f"if({is_existing_dataset}, stored.category_id, category_id)"
            ),
            "created_at": expr(
                "if(stored IS NULL, first_fetched_at, stored.created_at)"
            ),
        }
    )


def delivery_outcomes(deliveries: DataFrame, plan: DataFrame) -> DataFrame:
    """Add each delivery's ``outcome``. Only the first saved delivery for a new merge key counts as an insert."""
    inserts = plan.filter("stored IS NULL").selectExpr(
        "merge_key.source_type", "first.delivery_id", "true AS inserts"
    )
    outcome = (
        when(col("status") != runs.SAVED, FAILED)
        .when(col("inserts"), INSERTED)
        .otherwise(UPDATED)
    )
    return (
        deliveries.join(inserts, DELIVERY_KEY, "left")
        .withColumn("outcome", outcome)
        .drop("inserts")
    )


def run_summary(log: DataFrame) -> DataFrame:
    """Count successes, failures, inserts and updates per day and source type."""
    return log.groupBy(expr("date(fetched_at) AS run_day"), "source_type").agg(
        expr(f"count_if(outcome != '{FAILED}') AS succeeded"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in (FAILED, INSERTED, UPDATED)
        ),
    )


def latest_versions(log: DataFrame) -> DataFrame:
    """Return the ``latest`` saved delivery, the number of ``versions`` and ``was_inserted`` for each ``merge_key``."""
    saved_deliveries = with_merge_key(log.filter(col("status") == runs.SAVED))
    latest = max_by(struct(*log.columns), struct(*DELIVERY_ORDER))
    return saved_deliveries.groupBy("merge_key").agg(
        latest.alias("latest"),
        expr("count(*) AS versions"),
        expr(f"any(outcome = '{INSERTED}') AS was_inserted"),
    )
