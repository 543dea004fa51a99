"""Missing-value handling for a large table: profile all columns together, build a plan, then apply one projection."""

from collections.abc import Sequence
from dataclasses import asdict, dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, get, isnotnull, lit

from gleanery.errors import UnusableTableError
from gleanery.execution import create_local_dataframe, repartition_if_small
from gleanery.functions.columns import (
    ROW_ID,
    column,
    nan_to_null,
    columns_except,
    quoted,
    require_columns,
    text_columns,
)
from gleanery.functions.parsing import (
    DATE_FORMATS,
    is_plain_number,
    parse_date,
    plain_number,
    recognise_date,
    null_if_starts_with_letter,
)
from gleanery.operators.cleaning.missing_rules import (
    DEFAULT_RULES,
    DROP_COLUMN,
    DROP_ROWS,
    FILL_DATES,
    FILL_MEDIAN,
    FILL_MODE,
    FILL_UNKNOWN,
    PARSE_DATES,
    MissingValueRules,
    fill_text,
)
from gleanery.operators.cleaning.reports import before_after_report
from gleanery.operators.common.column_stats import aggregate_columns, value_counts
from gleanery.operators.common.ordering import forward_backward_fill
from gleanery.operators.common.quantiles import column_medians


@dataclass(frozen=True)
class CleaningStep:
    """A cleaning action on one column, with its null count before (``null_count``) and after (``nulls_left``)."""

    column_name: str
    action: str
    null_count: int
    fill_number: float | None = None
    fill_text: str | None = None
    layout: str | None = None
    nulls_left: int = 0


@dataclass(frozen=True)
class CleaningPlan:
    """The steps the missing-value job applies to a table. Its reports require no additional scan."""

    kept_rows: DataFrame
    order_by: str
    steps: list[CleaningStep]
    rows_before: int
    nulls_before: dict[str, int]

    def _columns(self, action: str) -> list[str]:
        return [step.column_name for step in self.steps if step.action == action]

    @property
    def rows_after(self) -> int:
        """The row count after cleaning."""
        return self.rows_before - sum(
            step.null_count for step in self.steps if step.action == DROP_ROWS
        )

    @property
    def nulls_after(self) -> dict[str, int]:
        """The null count of each retained column after cleaning."""
        remaining = {step.column_name: step.nulls_left for step in self.steps}
        dropped = self._columns(DROP_COLUMN)
        return {
            name: remaining.get(name, 0)
            for name in self.nulls_before
            if name not in dropped
        }

    def apply(self) -> DataFrame:
        """Apply the plan and return the cleaned DataFrame."""
        fill_exprs = {
            step.column_name: expr
            for step in self.steps
            if (expr := self._filled(step)) is not None
        }
        date_exprs = {
            name: fill_exprs.pop(name, column(name))
            for name in self._columns(FILL_DATES)
        }
        df = self.kept_rows.drop(*self._columns(DROP_COLUMN))
        return (
            forward_backward_fill(df, date_exprs, self.order_by) if date_exprs else df
        ).withColumns(fill_exprs)

    def _filled(self, step: CleaningStep) -> Column | None:
        col = column(step.column_name)
        if step.action in (FILL_DATES, PARSE_DATES) and step.layout:
            return parse_date(col, step.layout)
        if step.action == FILL_UNKNOWN:
            return coalesce(col.cast("string"), lit(step.fill_text))
        if step.action == FILL_MEDIAN:
            return coalesce(
                _as_number(self.kept_rows, step.column_name), lit(step.fill_number)
            )
        if step.action == FILL_MODE:
            return coalesce(
                col,
                lit(step.fill_text).try_cast(
                    self.kept_rows.schema[step.column_name].dataType
                ),
            )
        return None

    def actions(self) -> DataFrame:
        """Return one row per step, in the order the steps are applied."""
        schema = "step int, column_name string, action string, null_count bigint, fill_number double, fill_text string"
        rows = (
            {"step": i, **asdict(step)} for i, step in enumerate(self.steps, start=1)
        )
        return create_local_dataframe(self.kept_rows.sparkSession, rows, schema)

    def summary(self) -> DataFrame:
        """Return the row, column and null cell counts before and after cleaning."""
        counts = {
            "rows": (self.rows_before, self.rows_after),
            "columns": (len(self.nulls_before), len(self.nulls_after)),
            "null_cells": (
                sum(self.nulls_before.values()),
                sum(self.nulls_after.values()),
            ),
        }
        return before_after_report(self.kept_rows.sparkSession, counts)

    def null_report(self) -> DataFrame:
        """Return each column's null count and ratio before and after cleaning (null after, for dropped columns)."""
        after = self.nulls_after
        rows = (
            {"column_name": name, "before": n, "after": after.get(name)}
            for name, n in self.nulls_before.items()
        )
        return create_local_dataframe(
            self.kept_rows.sparkSession,
            rows,
            "column_name string, before bigint, after bigint",
        ).select(
            "column_name",
            F.col("before").alias("nulls_before"),
            (F.col("before") / max(self.rows_before, 1)).alias("ratio_before"),
            F.col("after").alias("nulls_after"),
            (F.col("after") / max(self.rows_after, 1)).alias("ratio_after"),
        )


def plan_cleaning(
    df: DataFrame,
    target: str | None = None,
    required_columns: Sequence[str] = (),
    rules: MissingValueRules = DEFAULT_RULES,
    order_by: str = ROW_ID,
) -> CleaningPlan:
    """Build a plan that drops rows with a null target, drops sparse columns, then imputes the rest by type."""
    require_columns(df, order_by, *filter(None, [target, *required_columns]))
    columns = columns_except(df, order_by)
    if not columns:
        raise UnusableTableError("The table has no data columns.")
    valid_df = nan_to_null(df)
    if target:
        valid_df = valid_df.filter(column(target).isNotNull())
    is_valid = (
        f"{quoted(target)} IS NOT NULL".replace("{", "{{").replace("}", "}}")
        if target
        else "true"
    )
    aggregates = {
        "row_count": "count(*)",
        "null_count": "count_if({0} IS NULL)",
        "kept_rows": f"count_if({is_valid})",
    }
    aggregates["gaps"] = f"count_if({is_valid} AND {{0}} IS NULL)"
    stats = aggregate_columns(nan_to_null(df), columns, **aggregates).collect()
    nulls_before = {row.column_name: row.null_count for row in stats}
    # Value counts are only needed for retained columns that contain nulls.
    stats_with_nulls = [row for row in stats if row.gaps]
    sparse_stats = [
        row
        for row in stats_with_nulls
        if row.gaps / row.kept_rows >= rules.drop_threshold
    ]
    steps = [
        CleaningStep(row.column_name, DROP_COLUMN, row.gaps) for row in sparse_stats
    ]
    if fill_columns := [
        row.column_name for row in stats_with_nulls if row not in sparse_stats
    ]:
        steps += [
            CleaningStep(**row.asDict())
            for row in _plan_column_actions(valid_df, fill_columns, rules).collect()
        ]
    steps.sort(
        key=lambda step: (step.action != DROP_COLUMN, columns.index(step.column_name))
    )
    numeric_exprs = {
        step.column_name: _as_number(valid_df, step.column_name)
        for step in steps
        if step.action == FILL_MEDIAN
    }
    medians = column_medians(valid_df.withColumns(numeric_exprs), list(numeric_exprs))
    steps = [replace(step, fill_number=medians.get(step.column_name)) for step in steps]
    if nulls_before.get(target):
        steps.insert(0, CleaningStep(target, DROP_ROWS, nulls_before[target]))
    return CleaningPlan(valid_df, order_by, steps, stats[0].row_count, nulls_before)


def _as_number(df: DataFrame, name: str) -> Column:
    return (
        plain_number(column(name))
        if name in text_columns(df)
        else column(name).cast("double")
    )


def _plan_column_actions(
    df: DataFrame, columns: Sequence[str], rules: MissingValueRules
) -> DataFrame:
    """Return each column's ``CleaningStep`` fields except the median, parsing each distinct value only once."""
    candidate = null_if_starts_with_letter("text")
    type_checks = {
        "date": recognise_date(candidate),
        "is_number": isnotnull("number") | is_plain_number(candidate),
    }
    counts_df = value_counts(
        repartition_if_small(df, light_work=True), columns
    ).withColumns(type_checks)

    def count_sql(condition: str) -> str:
        return f"sum(if({condition}, frequency, 0))"

    format_counts = [
        count_sql(f"date.layout_no = {i} AND date.time IS NOT NULL")
        for i in range(len(DATE_FORMATS))
    ]
    stats_df = counts_df.groupBy(F.col("column_name").alias("name")).agg(
        F.expr(f"{count_sql('is_null')} AS null_count"),
        F.expr(f"{count_sql('NOT is_null')} AS value_count"),
        F.expr("count_if(NOT is_null) AS distinct_count"),
        F.expr(f"{count_sql('is_number')} AS number_count"),
        F.expr(
            f"greatest({count_sql('time IS NOT NULL')}, {', '.join(format_counts)}) AS date_count"
        ),
        F.expr(f"array({', '.join(format_counts)}) AS layout_counts"),
        F.expr(
            "min_by(text, struct(-frequency, text)) FILTER (WHERE text IS NOT NULL) AS mode"
        ),
    )
    best_format_index = F.expr("int(array_position(layout_counts, date_count)) - 1")
    return stats_df.withColumn("action", rules.action(F.expr("struct(*)"))).select(
        F.col("name").alias("column_name"),
        "action",
        "null_count",
        fill_text(F.col("action"), F.col("mode")).alias("fill_text"),
        get(lit(list(DATE_FORMATS)), best_format_index).alias("layout"),
        F.expr(
            f"if(action = '{PARSE_DATES}', null_count + value_count - date_count, 0) AS nulls_left"
        ),
    )
