"""Helpers for selecting and reshaping the columns of a DataFrame whose schema is not known in advance."""

from collections.abc import Collection, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    input_file_block_start,
    input_file_name,
    lit,
    map_from_arrays,
    monotonically_increasing_id,
    struct,
    try_element_at,
)
from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    FloatType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from gleanery.errors import UnusableTableError
from gleanery.functions.text import text_array

# Default name of the unique row number column that defines row order. It is not a data column.
ROW_ID = "row_id"
# Name of the helper column used to sort rows in source file order.
ROW_POSITION = "_place"

_TIME_TYPES = (TimestampNTZType, TimestampType, DateType)


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its exact name. Unlike ``col``, this does not treat dots as nested field access."""
    return col(quoted(name))


def scan_position() -> Column:
    """Return the ``ROW_POSITION`` sort key. Only valid for rows read directly from a file scan."""
    return struct(
        input_file_name(), input_file_block_start(), monotonically_increasing_id()
    )


def require_columns(df: DataFrame, *names: str) -> None:
    """Raise ``UnusableTableError`` if any of the named columns is missing."""
    if missing := [name for name in dict.fromkeys(names) if name not in df.columns]:
        raise UnusableTableError(
            f"The table has no column named {', '.join(map(repr, missing))}."
        )


def squashed(name: str) -> str:
    """Normalise a column name by lowercasing it and removing underscores and spaces."""
    return name.lower().replace("_", "").replace(" ", "")


def find_column(names: Sequence[str], *candidates: str) -> str | None:
    """Return the column name for the first candidate that matches, ignoring case, underscores and spaces."""
    return next(
        (
            name
            for candidate in candidates
            for name in names
            if squashed(name) == squashed(candidate)
        ),
        None,
    )


def _columns_of_type(
    df: DataFrame, data_types: type | tuple[type, ...], exclude: Collection[str]
) -> list[str]:
    return [
        field.name
        for field in df.schema
        if isinstance(field.dataType, data_types) and field.name not in exclude
    ]


def columns_except(df: DataFrame, *exclude: str) -> list[str]:
    """Return all column names except those in ``exclude``."""
    return _columns_of_type(df, DataType, exclude)


def numeric_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the names of the numeric columns."""
    return _columns_of_type(df, NumericType, exclude)


def text_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the names of the string columns."""
    return _columns_of_type(df, StringType, exclude)


def time_columns(df: DataFrame, *exclude: str) -> list[str]:
    """Return the names of the date and timestamp columns."""
    return _columns_of_type(df, _TIME_TYPES, exclude)


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN with null in floating-point columns, so missing values have a single representation."""
    float_columns = set(_columns_of_type(df, (DoubleType, FloatType), ()))
    templates = {True: "if(isnan({0}), null, {0}) AS {0}", False: "{0}"}
    return df.selectExpr(
        *(templates[name in float_columns].format(quoted(name)) for name in df.columns)
    )


def union_all(*dfs: DataFrame) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def melt(
    df: DataFrame,
    names: Sequence[str],
    id_columns: Sequence[str] = (),
    data_type: str = "string",
) -> DataFrame:
    """Unpivot the named columns to long format: the ``id_columns``, ``column_name`` and ``value``.

    Long format lets a single expression process any number of columns in one pass.
    """
    quoted_ids = [quoted(name) for name in id_columns]
    if not names:
        return df.limit(0).selectExpr(
            *quoted_ids, "'' AS column_name", f"CAST(null AS {data_type}) AS value"
        )
    values = [
        expr(f"CAST({name} AS {data_type}) AS {name}") for name in map(quoted, names)
    ]
    return df.unpivot(quoted_ids, values, "column_name", "value")


def melt_numbers(
    df: DataFrame, names: Sequence[str], id_columns: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns as doubles with :func:`melt`, dropping null and NaN values."""
    return melt(df, names, id_columns, "double").filter(
        "value IS NOT NULL AND NOT isnan(value)"
    )


def lookup_setting(
    settings: Mapping[str, Any], name: Column | str = "column_name"
) -> Column:
    """Look up each row's setting by ``name`` (by default a melted row's source column). Return null if not found."""
    if not settings:
        return lit(None)
    return try_element_at(
        map_from_arrays(expr(text_array(settings)), lit(list(settings.values()))), name
    )
