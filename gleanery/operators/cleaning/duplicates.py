"""Deduplicate rows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from gleanery.functions.columns import ROW_ID, nan_to_null, columns_except, quoted


def drop_duplicate_rows(
    df: DataFrame, order_by: str = ROW_ID, count_as: str | None = None
) -> DataFrame:
    """Deduplicate on all columns except ``order_by``, keeping the first row. Nulls and NaN compare equal.

    ``count_as`` names an added column with the number of duplicates removed for each retained row. Partial
    aggregation combines duplicates within each task before the shuffle, so heavily duplicated rows cause no skew.
    """
    grouped = nan_to_null(df).groupBy(*map(quoted, columns_except(df, order_by)))
    count_exprs = [(count("*") - 1).alias(count_as)] if count_as else []
    deduplicated_df = grouped.agg(F.min(quoted(order_by)).alias(order_by), *count_exprs)
    return deduplicated_df.select(
        *map(quoted, df.columns), *([count_as] if count_as else [])
    )
