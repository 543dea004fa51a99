"""Helpers for tables embedded in a single value, such as a CSV document, an API response or an archive member.

These tables are numerous and each has its own schema, so they cannot be separate DataFrames. An inline table is an
``array<struct<name, cells>>`` with one element per column, stored in the DataFrame column ``table``. Each table stays
within its source row, so it is processed in isolation and without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    array_join,
    array_size,
    arrays_zip,
    coalesce,
    concat,
    explode,
    expr,
    forall,
    get,
    inline,
    lit,
    posexplode_outer,
    transform,
    when,
)

from gleanery.functions import arrays
from gleanery.functions.arrays import Expression
from gleanery.functions.parsing import is_plain_number
from gleanery.functions.text import concat_text

TABLE_TYPE = "array<struct<name: string, cells: array<string>>>"


def row_count(table: Column | str = "table") -> Column:
    """Return the number of data rows, or null if the table has no columns."""
    return array_size(get(table, 0)["cells"])


def null_cells(table: str = "table") -> Column:
    """Count the null cells in an inline table."""
    return expr(
        f"aggregate({table}.cells, 0L, (sum, cells) -> sum + size(filter(cells, cell -> cell IS NULL)))"
    )


def with_column_fields(
    tables: DataFrame, without: Sequence[str] = (), **fields: Expression
) -> DataFrame:
    """Add, replace or drop struct fields on every column of each inline table, similar to ``withColumns``."""

    def update_fields(column: Column) -> Column:
        result = column
        for name, expression in fields.items():
            result = result.withField(name, expression(column))
        return result.dropFields(*without) if without else result

    return tables.withColumn("table", transform("table", update_fields))


def filter_without_pushdown(tables: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown. With ``where``, the optimizer would inline expensive upstream expressions."""
    return tables.select(
        "*", explode(when(condition, array(lit(True)))).alias("_kept")
    ).drop("_kept")


def is_numeric_column(cells: Column) -> Column:
    """Check whether all non-null cells are plain numbers."""
    return forall(array_compact(cells), is_plain_number)


def format_numbers(numbers: Column) -> Column:
    """Format numbers as strings. Equal values format identically, and whole numbers have no decimal point."""
    format_sql = "if(x = rint(x) AND abs(x) < 1e15, string(bigint(x)), string(x))"
    return arrays.bind(numbers, f"xs -> transform(xs, x -> {format_sql})")


def format_timestamps(timestamps: Column) -> Column:
    """Convert timestamps to strings in a single format, omitting the time if all values are at midnight."""
    date_sql = "transform(times, t -> string(date(t)))"
    timestamp_sql = "transform(times, t -> string(t))"
    return arrays.bind(
        timestamps,
        f"times -> if(exists(times, t -> t != date(t)), {timestamp_sql}, {date_sql})",
    )


def value_texts(column: Column) -> Column:
    """Return a typed column's values as strings, from the first non-null of ``numbers``, ``times`` and ``cells``."""
    return coalesce(
        format_numbers(column["numbers"]),
        format_timestamps(column["times"]),
        column["cells"],
    )


def explode_cells(
    tables: DataFrame, key: str, row_indexes: Column, **fields: str
) -> DataFrame:
    """Explode to one row per cell: ``key``, ``row_no``, ``column_no``, ``column_name`` and the aliased array fields."""
    # Use an outer explode so the optimizer does not evaluate each table a second time for an emptiness check.
    columns = tables.select(
        key, row_indexes.alias("row_index"), posexplode_outer("table")
    ).dropna(subset="pos")
    field_exprs = (
        f"coalesce(col.{field}, array()) AS {name}" for name, field in fields.items()
    )
    columns = columns.selectExpr(
        key,
        "row_index",
        "pos + 1 AS column_no",
        "col.name AS column_name",
        *field_exprs,
    )
    cells = columns.select(
        key, "column_no", "column_name", inline(arrays_zip("row_index", *fields))
    )
    return cells.select(
        key, expr("row_index + 1 AS row_no"), "column_no", "column_name", *fields
    )


def transpose(columns: Column) -> Column:
    """Transpose equal-length column arrays into row arrays."""
    return arrays.bind(
        columns,
        "cs -> transform(get(cs, 0), (cell, no) -> transform(cs, cells -> get(cells, no)))",
    )


def csv_cell(cell: str, num_columns: str) -> str:
    """Build SQL that applies minimal quoting to a string cell in a CSV row of ``num_columns`` cells."""
    # Also quote a blank cell in a single-column row, or the line would be skipped when the CSV is read back.
    needs_quotes = rf"""{cell} RLIKE '[,"\r\n]' OR {num_columns} = 1 AND NOT coalesce({cell} RLIKE r'(?U)\S', false)"""
    quoted = f"""concat_ws('', '"', replace({cell}, '"', '""'), '"')"""
    return f"if({needs_quotes}, {quoted}, {cell})"


def rows_to_csv(rows: Column, line_end: str = "\n") -> Column:
    """Serialise rows of strings to CSV with minimal quoting and no trailing line ending. Nulls become empty cells."""
    line_sql = f"array_join(transform(cells, cell -> {csv_cell('cell', 'size(cells)')}), ',', '')"
    return array_join(
        arrays.bind(rows, f"rows -> transform(rows, cells -> {line_sql})"), line_end
    )


def table_to_csv(table: Column) -> Column:
    """Serialise an inline table to CSV with a header row."""
    return concat_text(
        rows_to_csv(concat(array(table["name"]), transpose(table["cells"]))), "\n"
    )
