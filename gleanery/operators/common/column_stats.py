"""Compute statistics for any number of columns of any type in a single pass."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit
from pyspark.sql.types import DecimalType, LongType

from gleanery.errors import UnusableTableError
from gleanery.functions.columns import (
    nan_to_null,
    numeric_columns,
    quoted,
    time_columns,
)
from gleanery.functions.text import text_array

_VALUE_COLUMN_TYPES = {
    "number": "double",
    "digits": "string",
    "text": "string",
    "time": "timestamp_ntz",
}


def _typed_cells(
    table: DataFrame, names: Sequence[str], keep: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per cell, with a 1-based column ``position`` and the value in ``number``, ``text`` or ``time``.

    ``digits`` distinguishes longs and decimals that become equal when cast to double.
    """
    if not names:
        raise UnusableTableError("The table has no data columns.")
    field_by_column = dict.fromkeys(numeric_columns(table), "number") | dict.fromkeys(
        time_columns(table), "time"
    )
    stack_rows = []
    for position, name in enumerate(names, start=1):
        value_fields = {field_by_column.get(name, "text")}
        if isinstance(table.schema[name].dataType, (LongType, DecimalType)):
            value_fields.add("digits")
        casts = (
            f"CAST({quoted(name) if field in value_fields else 'null'} AS {dtype})"
            for field, dtype in _VALUE_COLUMN_TYPES.items()
        )
        stack_rows.append(f"{position}, {', '.join(casts)}")
    stack_expr = f"stack({len(stack_rows)}, {', '.join(stack_rows)}) AS (position, {', '.join(_VALUE_COLUMN_TYPES)})"
    return nan_to_null(table).selectExpr(*keep, stack_expr)


def value_counts(
    table: DataFrame, names: Sequence[str], condition: Column | None = None
) -> DataFrame:
    """Return each column's distinct values, as ``number``, ``text`` or ``time``, with ``is_null`` and ``frequency``.

    ``chosen`` is the frequency within the rows that satisfy ``condition``.
    """
    cells_df = _typed_cells(
        table.withColumn("_chosen", lit(True) if condition is None else condition),
        names,
        keep=["_chosen"],
    )
    counts_df = cells_df.groupBy("position", *_VALUE_COLUMN_TYPES).agg(
        expr("count(*) AS frequency"), expr("count_if(_chosen) AS chosen")
    )
    return counts_df.withColumns(
        {
            "column_name": expr(f"element_at({text_array(names)}, position)"),
            "is_null": expr("number IS NULL AND text IS NULL AND time IS NULL"),
        }
    )


def aggregate_columns(
    table: DataFrame, names: Sequence[str], **aggregates: str
) -> DataFrame:
    """Return ``position``, ``column_name`` and the SQL aggregates per column. ``{0}`` is the column placeholder."""

    def struct_sql(position: int, column_sql: str) -> str:
        fields = (
            f"{aggregate.format(column_sql)} AS {name}"
            for name, aggregate in aggregates.items()
        )
        return f"struct({position} AS position, {', '.join(fields)})"

    structs = [
        struct_sql(position, quoted(name))
        for position, name in enumerate(names, start=1)
    ]
    aggregated_df = table.selectExpr(
        f"array({', '.join(structs or [struct_sql(1, 'double(null)')])}) AS entries"
    )
    exploded_df = aggregated_df.selectExpr("inline(entries)")
    stats_df = exploded_df.selectExpr(
        "position",
        f"element_at({text_array(names)}, position) AS column_name",
        *aggregates,
    )
    return stats_df if names else stats_df.limit(0)


def aggregate_numbers(
    table: DataFrame, names: Sequence[str], **aggregates: str
) -> DataFrame:
    """Run :func:`aggregate_columns` on doubles with NaN as null, adding ``value_count`` and omitting all-null columns."""
    doubles_df = table.selectExpr(
        *(f"nanvl(double({name}), null) AS {name}" for name in map(quoted, names))
    )
    return aggregate_columns(
        doubles_df, names, value_count="count({0})", **aggregates
    ).filter("value_count > 0")


def null_counts(table: DataFrame, names: Sequence[str]) -> DataFrame:
    """Return ``position, column_name, row_count, null_count`` for each given column. NaN counts as null."""
    return aggregate_columns(
        nan_to_null(table),
        names,
        row_count="count(*)",
        null_count="count(*) - count({0})",
    )
