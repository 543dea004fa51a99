"""Cleaning jobs for large numbers of small tables, using per-table statistics.

See :mod:`gleanery.functions.inline_tables` for how these tables are represented.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_size,
    coalesce,
    col,
    exists,
    expr,
    get,
    isnull,
    lit,
    lower,
    transform,
    translate,
    try_divide,
    when,
)

from gleanery.functions import arrays
from gleanery.functions.inline_tables import (
    is_numeric_column,
    format_numbers,
    with_column_fields,
    format_timestamps,
    transpose,
)
from gleanery.functions.parsing import (
    parse_formatted_number,
    plain_number,
    recognise_date,
)
from gleanery.functions.text import empty_to_null, squash, strip, text_array
from gleanery.operators.cleaning.coercion import MIN_PARSED_SHARE
from gleanery.operators.cleaning.imputation import MISSING
from gleanery.operators.cleaning.missing_rules import (
    DEFAULT_RULES,
    DROP_COLUMN,
    DROP_ROWS,
    FILL_DATES,
    FILL_MEDIAN,
    PARSE_DATES,
    MissingValueRules,
    fill_text,
)
from gleanery.operators.cleaning.preprocess import HEART_SIGNATURE, IMPOSSIBLE_ZEROS
from gleanery.operators.common.quantiles import FENCE_FACTOR


def _parse_times_in_best_format(cells: Column) -> Column:
    """Parse the cells as timestamps using their most common date format. Non-matching cells become null."""

    def select_format(dates: Column, format_index: Column) -> Column:
        return transform(
            dates, lambda date: when(date["layout_no"] == format_index, date["time"])
        )

    def select_best_format(dates: Column) -> Column:
        valid_dates = F.filter(dates, lambda date: date["time"].isNotNull())
        return arrays.bind(
            arrays.mode(valid_dates["layout_no"])["value"],
            lambda best_index: select_format(dates, best_index),
        )

    return arrays.bind(transform(cells, recognise_date), select_best_format)


def coerce_inline_types(
    tables_df: DataFrame, min_ratio: float = MIN_PARSED_SHARE
) -> DataFrame:
    """Parse each column into ``numbers`` or ``times`` based on its inferred type. Fields that do not apply are null."""

    def null_if_below_threshold(parsed: Column) -> Column:
        return when(
            try_divide(arrays.value_count(parsed), array_size(parsed)) >= min_ratio,
            parsed,
        )

    def parse_numbers(column: Column) -> Column:
        # Adding zero normalizes -0.0 to 0.0; ``array_distinct`` would otherwise treat them as different values.
        parsed = transform(
            column["cells"], lambda cell: parse_formatted_number(cell) + 0.0
        )
        return when(is_numeric_column(column["cells"]), parsed).otherwise(
            arrays.bind(parsed, null_if_below_threshold)
        )

    def parse_timestamps(column: Column) -> Column:
        return when(
            column["numbers"].isNull(),
            arrays.bind(
                _parse_times_in_best_format(column["cells"]), null_if_below_threshold
            ),
        )

    return with_column_fields(
        with_column_fields(tables_df, numbers=parse_numbers), times=parse_timestamps
    )


def clean_inline_tables(
    tables_df: DataFrame, target_col: str, rules: MissingValueRules = DEFAULT_RULES
) -> DataFrame:
    """Apply the missing-value rules to every table. ``target_col`` holds each table's target column name, if any.

    Each output column has exactly one of ``texts``, ``numbers`` and ``times``, with its string form in ``cells``.
    Adds ``kept_rows``, the original indexes of the retained rows, and ``actions``, the cleaning steps in order.
    """
    target_cells = arrays.find(
        "table", lambda column: column["name"] == col("_target")
    )["cells"]
    retained_indexes = coalesce(
        arrays.non_null_indexes(target_cells), arrays.indexes(get("table", 0)["cells"])
    )
    tables_df = tables_df.withColumn("_target", empty_to_null(target_col))
    tables_df = tables_df.withColumns(
        {
            "kept_rows": retained_indexes,
            "_dropped_rows": arrays.null_count(target_cells),
        }
    )
    tables_df = with_column_fields(
        tables_df, cells=lambda column: arrays.take(column["cells"], "kept_rows")
    )
    planned_df = (
        _plan_column_actions(tables_df, rules)
        .withColumn("actions", cleaning_actions())
        .drop("_target", "_dropped_rows")
    )
    retained_columns = F.filter(
        "table", lambda column: ~column["action"].eqNullSafe(DROP_COLUMN)
    )
    return _fill_missing_values(planned_df.withColumn("table", retained_columns))


def _plan_column_actions(tables_df: DataFrame, rules: MissingValueRules) -> DataFrame:
    """Profile the columns that contain nulls, and assign each an ``action`` and fill value."""
    tables_df = with_column_fields(
        tables_df,
        null_count=lambda column: arrays.null_count(column["cells"]),
        gappy=lambda column: when(exists(column["cells"], isnull), column["cells"]),
    )
    tables_df = with_column_fields(
        tables_df,
        numbers=lambda column: transform(column["gappy"], plain_number),
        times=lambda column: _parse_times_in_best_format(column["gappy"]),
    )
    tables_df = with_column_fields(
        tables_df,
        without=["gappy"],
        value_count=lambda column: arrays.value_count(column["gappy"]),
        distinct_count=lambda column: arrays.distinct_count(column["gappy"]),
        number_count=lambda column: arrays.value_count(column["numbers"]),
        date_count=lambda column: arrays.value_count(column["times"]),
    )
    tables_df = with_column_fields(
        tables_df,
        without=["value_count", "distinct_count", "number_count", "date_count"],
        action=rules.action,
    )
    return with_column_fields(
        tables_df,
        fill_number=lambda column: when(
            column["action"] == FILL_MEDIAN, arrays.median(column["numbers"])
        ),
        fill_text=lambda column: fill_text(
            column["action"], arrays.mode(column["cells"])["value"]
        ),
    )


def cleaning_actions() -> Column:
    """Build an ``array<struct<column, action, missing_before, value>>`` of row drops, column drops, then fills.

    The entries are derived from ``_target``, ``_dropped_rows`` and the planned action of each column in ``table``.
    """
    column_actions_sql = """transform(table, c -> named_struct(
        'column', c.name, 'action', c.action, 'missing_before', c.null_count,
        'value', coalesce(c.fill_text, string(c.fill_number))))"""
    row_action_sql = f"struct(_target AS column, '{DROP_ROWS}' AS action, _dropped_rows AS missing_before, null AS value)"
    return expr(f"""concat(
            filter(array({row_action_sql}), step -> step.missing_before > 0),
            filter({column_actions_sql}, step -> step.action = '{DROP_COLUMN}'),
            filter({column_actions_sql}, step -> step.action != '{DROP_COLUMN}'))""")


def _fill_missing_values(tables_df: DataFrame) -> DataFrame:
    def fill_timestamps(column: Column) -> Column:
        filled = when(
            column["action"] == FILL_DATES,
            arrays.forward_backward_fill(column["times"]),
        )
        return filled.when(column["action"] == PARSE_DATES, column["times"])

    def fill_numbers(column: Column) -> Column:
        return when(
            column["action"] == FILL_MEDIAN,
            arrays.fill_nulls(column["numbers"], column["fill_number"]),
        )

    def fill_strings(column: Column) -> Column:
        is_string = column["action"].isNull() | column["fill_text"].isNotNull()
        return when(is_string, arrays.fill_nulls(column["cells"], column["fill_text"]))

    def format_cells(column: Column) -> Column:
        return coalesce(
            column["texts"],
            format_numbers(column["numbers"]),
            format_timestamps(column["times"]),
        )

    fields_to_drop = ["cells", "null_count", "action", "fill_number", "fill_text"]
    return with_column_fields(
        with_column_fields(
            tables_df,
            without=fields_to_drop,
            texts=fill_strings,
            numbers=fill_numbers,
            times=fill_timestamps,
        ),
        cells=format_cells,
    )


def tidy_name(name: Column) -> Column:
    """Normalize a column name: trim it, lowercase it and replace spaces with underscores."""
    return translate(lower(strip(name)), " ", "_")


def is_heart_table(names_col: str) -> Column:
    """Check whether the column names match the heart examination schema."""
    return (
        array_size(
            array_except(
                expr(text_array(HEART_SIGNATURE)), transform(names_col, squash)
            )
        )
        == 0
    )


def is_impossible_zero_column(name: Column) -> Column:
    """Check whether zero is a missing-value sentinel in this column of a heart examination table."""
    return lower(name).isin(*IMPOSSIBLE_ZEROS)


def preprocess_inline_tables(tables_df: DataFrame) -> DataFrame:
    """Normalize column names, deduplicate rows, set impossible zeros to null and impute nulls in every table.

    Each output column has either ``numbers`` or ``texts``, its string form in ``cells`` and the count of replaced
    zeros in ``zeros``. Adds ``kept_rows``, the original index of the first occurrence of each distinct row.
    """
    tables_df = with_column_fields(
        tables_df,
        name=lambda column: tidy_name(column["name"]),
        numbers=lambda column: when(
            is_numeric_column(column["cells"]), transform(column["cells"], plain_number)
        ),
    )
    normalized_cells = transform(
        "table",
        lambda column: coalesce(format_numbers(column["numbers"]), column["cells"]),
    )
    tables_df = with_column_fields(
        tables_df.withColumn(
            "kept_rows", arrays.first_occurrence_indexes(transpose(normalized_cells))
        ),
        cells=lambda column: when(
            column["numbers"].isNull(), arrays.take(column["cells"], "kept_rows")
        ),
        numbers=lambda column: arrays.take(column["numbers"], "kept_rows"),
    )
    tables_df = with_column_fields(
        null_impossible_zeros(tables_df),
        without=["cells"],
        numbers=lambda column: fill_nulls_with_median(column["numbers"]),
        texts=lambda column: transform(
            column["cells"], lambda cell: coalesce(strip(cell), lit(MISSING))
        ),
    )
    return with_column_fields(
        tables_df,
        cells=lambda column: coalesce(
            column["texts"], format_numbers(column["numbers"])
        ),
    )


def null_impossible_zeros(tables_df: DataFrame) -> DataFrame:
    """Replace impossible zeros in ``numbers`` with null, adding a ``no_zeros`` flag and ``zeros`` count per column."""
    flagged_df = with_column_fields(
        tables_df,
        no_zeros=lambda column: is_impossible_zero_column(column["name"])
        & is_heart_table("table.name"),
    )
    zero_count_sql = (
        "c -> coalesce(array_size(filter(c.numbers, x -> c.no_zeros AND x = 0)), 0)"
    )
    return with_column_fields(
        flagged_df,
        zeros=lambda column: arrays.bind(column, zero_count_sql),
        numbers=lambda column: arrays.bind(
            column, "c -> transform(c.numbers, x -> if(c.no_zeros AND x = 0, null, x))"
        ),
    )


def fill_nulls_with_median(numbers: Column) -> Column:
    """Replace the nulls in a numeric array with its median."""
    return arrays.fill_nulls(
        numbers, when(exists(numbers, isnull), arrays.median(numbers))
    )


def outlier_count(numbers: Column) -> Column:
    """Count the values outside the IQR fences. Return null if the IQR is zero or undefined."""

    def count_outliers(quartiles: Column) -> Column:
        q1, q3 = quartiles[0], quartiles[1]
        margin = (q3 - q1) * FENCE_FACTOR
        return when(
            q3 > q1,
            arrays.count(
                numbers, lambda number: ~number.between(q1 - margin, q3 + margin)
            ),
        )

    return arrays.bind(arrays.quantiles(numbers, [0.25, 0.75]), count_outliers)
