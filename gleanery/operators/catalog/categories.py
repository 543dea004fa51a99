"""Create and delete categories."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, lower, struct

from gleanery.execution import coalesce_if_tiny, join_large, materialize_statistics
from gleanery.functions.columns import union_all
from gleanery.functions.text import strip
from gleanery.operators.catalog.ids import fill_ids


def _category_join_key(name: Column | str = "category_name") -> Column:
    """Return a case-insensitive join key for a category name."""
    return lower(name).alias("_same_name")


def requested_categories(
    edits: DataFrame | None = None, payloads: DataFrame | None = None
) -> DataFrame:
    """Return ``category_name, created_at`` for every category requested by user edits or API feeds."""
    requests = []
    if edits is not None:
        requests.append(
            edits.filter("edit_kind = 'create_category'").select(
                "new_name", "edited_at"
            )
        )
    if payloads is not None:
        requests.append(payloads.select("category_name", "fetched_at"))
    return reduce(DataFrame.union, requests).toDF("category_name", "created_at")


def new_categories(
    categories: DataFrame, requested: DataFrame, last_id: int
) -> DataFrame:
    """Return rows for the requested categories that do not exist yet, assigning ids after ``last_id``.

    Each category keeps the spelling of its earliest request.
    """
    valid_requests = requested.withColumn(
        "category_name", strip("category_name")
    ).filter("category_name != ''")
    keyed_requests = valid_requests.select(
        _category_join_key(), struct("created_at", "category_name").alias("request")
    )
    combined = coalesce_if_tiny(
        union_all(keyed_requests, categories.select(_category_join_key()))
    )
    by_name = combined.groupBy("_same_name").agg(
        F.min("request").alias("first"), expr("any(request IS NULL) AS taken")
    )
    missing = by_name.filter("NOT taken")
    new_rows = materialize_statistics(
        missing.selectExpr(
            "bigint(null) AS category_id", "first.category_name", "first.created_at"
        )
    )
    return fill_ids(new_rows, "category_id", last_id, ["category_name"])


def with_category_id(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add ``category_id`` by looking up each row's ``category_name``. Unmatched rows get null."""
    id_lookup = (
        coalesce_if_tiny(categories)
        .groupBy(_category_join_key())
        .agg(F.min("category_id").alias("category_id"))
    )
    keyed = df.select("*", _category_join_key(strip("category_name")))
    return join_large(keyed, id_lookup, "_same_name", "left").drop("_same_name")


def deleted_category_ids(categories: DataFrame, edits: DataFrame) -> DataFrame:
    """Return the ``category_id`` of every existing category that an edit deletes."""
    requested_ids = (
        edits.filter("edit_kind = 'delete_category'").select("category_id").distinct()
    )
    return categories.select("category_id").join(
        requested_ids, "category_id", "left_semi"
    )


def detach_documents(documents: DataFrame, deleted_ids: DataFrame) -> DataFrame:
    """Return the documents in deleted categories, with ``category_id`` set to null."""
    affected = join_large(documents, deleted_ids, "category_id", "left_semi")
    return affected.withColumn("category_id", lit(None).cast("bigint")).select(
        documents.columns
    )
