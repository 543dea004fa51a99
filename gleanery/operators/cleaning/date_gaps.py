"""Forward-fill and backward-fill missing dates in row order."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gleanery.functions.columns import ROW_ID, column
from gleanery.operators.common.ordering import forward_backward_fill


def fill_dates(df: DataFrame, date_col: str, order_by: str = ROW_ID) -> DataFrame:
    """Add ``filled_at``, the date after forward and backward fill, and ``filled_from``: own, earlier or later."""
    current_row = column(order_by)
    source_row = col("_source")
    fill_exprs = {
        "filled_at": column(date_col),
        "_source": when(column(date_col).isNotNull(), current_row),
    }
    filled_from = (
        when(source_row == current_row, "own")
        .when(source_row < current_row, "earlier")
        .when(source_row > current_row, "later")
    )
    return (
        forward_backward_fill(df, fill_exprs, order_by)
        .withColumn("filled_from", filled_from)
        .drop("_source")
    )
