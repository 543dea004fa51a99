"""Select the target column, infer the task type (regression or classification) and check that it is trainable."""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import (
    array_min,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    nullifzero,
    transform,
    try_element_at,
    when,
)

from gleanery.errors import UnusableTableError
from gleanery.functions import arrays
from gleanery.functions.columns import (
    ROW_ID,
    column,
    find_column,
    nan_to_null,
    numeric_columns,
    columns_except,
    require_columns,
)
from gleanery.functions.inline_tables import value_texts
from gleanery.functions.text import squash
from gleanery.operators.exploration.distributions import MIN_BALANCED_SHARE
from gleanery.operators.profiling import roles
from gleanery.operators.profiling.columns import classify_columns, recommend_targets
from gleanery.operators.profiling.documents import (
    Documents,
    best_target_position,
    classified_tables,
    csv_documents,
    build_report,
)
from gleanery.operators.profiling.long_tables import LongTables

# Column names that are always used as the target when present, in order of preference.
KNOWN_TARGETS = ("churn", "heartdisease")
MIN_ROWS = 10
MAX_CLASSES = 50
OK = "ok"

TASK_COLUMNS = (
    "target_column",
    "usable_rows",
    "distinct_values",
    "task",
    "verdict",
    "stratify",
)


def _with_task_and_verdict(target_stats: DataFrame) -> DataFrame:
    """Derive the task and verdict from ``target_column, kind, usable_rows, distinct_values, smallest_class``."""
    stats = expr(
        "struct(kind, usable_rows AS row_count, distinct_values AS distinct_count)"
    )
    has_task = f"usable_rows >= {MIN_ROWS} AND distinct_values >= 2"
    verdict_sql = f"""CASE
        WHEN target_column IS NULL THEN 'no_target'
        WHEN usable_rows < {MIN_ROWS} THEN 'too_few_rows'
        WHEN distinct_values < 2 THEN 'one_value'
        WHEN task = '{roles.REGRESSION}' THEN '{OK}'
        WHEN distinct_values > least({MAX_CLASSES}, greatest(10, usable_rows DIV 2)) THEN 'too_many_classes'
        WHEN usable_rows < 20 AND smallest_class < 2 THEN 'rare_class'
        ELSE '{OK}'
    END"""
    is_classification = f"task <=> '{roles.CLASSIFICATION}'"
    can_stratify = "smallest_class >= 2 AND distinct_values <= 3 * usable_rows DIV 10"
    return target_stats.withColumn(
        "task", when(expr(has_task), roles.task(stats))
    ).selectExpr(
        "*",
        f"{verdict_sql} AS verdict",
        f"{is_classification} AND verdict = '{OK}' AND {can_stratify} AS stratify",
        f"if({is_classification}, smallest_class / usable_rows < {MIN_BALANCED_SHARE}, null) AS is_imbalanced",
    )


def choose_target(df: DataFrame, key: str = ROW_ID) -> str:
    """Return a column matching ``KNOWN_TARGETS`` if there is one, otherwise the highest-scoring candidate."""
    names = columns_except(df, key)
    if known := find_column(names, *KNOWN_TARGETS):
        return known
    if best := recommend_targets(classify_columns(df, names).profile, limit=1).first():
        return best.column_name
    raise UnusableTableError(
        "No column of the table is suitable as a prediction target."
    )


def require_task(df: DataFrame, target: str) -> Row:
    """Return ``TASK_COLUMNS`` and ``is_imbalanced`` for one large table. Raise if the target is not trainable."""
    require_columns(df, target)
    label_counts = (
        nan_to_null(df)
        .filter(column(target).isNotNull())
        .groupBy(column(target).alias("label"))
        .count()
    )
    target_stats = label_counts.agg(
        lit(target).alias("target_column"),
        lit(
            roles.NUMERIC if target in numeric_columns(df) else roles.CATEGORICAL
        ).alias("kind"),
        expr("coalesce(sum(count), 0) AS usable_rows"),
        expr("count(*) AS distinct_values"),
        expr("min(count) AS smallest_class"),
    )
    task = _with_task_and_verdict(target_stats).first()
    if task.verdict != OK:
        raise UnusableTableError(
            f"Cannot learn {target!r} ({task.usable_rows} rows, {task.distinct_values} values): {task.verdict}."
        )
    return task


def _with_target(classified: DataFrame) -> DataFrame:
    names = transform("table.name", squash)
    known_positions = (
        nullifzero(array_position(names, name).cast("int")) for name in KNOWN_TARGETS
    )
    with_target = classified.withColumn(
        "target",
        try_element_at("table", coalesce(*known_positions, best_target_position())),
    )
    target_stats = {
        "target_column": col("target.name"),
        "kind": col("target.stats.kind"),
        "usable_rows": col("target.stats.value_count").cast("bigint"),
        "distinct_values": col("target.stats.distinct_count").cast("bigint"),
    }
    return with_target.withColumns(target_stats)


def _infer_inline_tasks(tables: DataFrame) -> DataFrame:
    labelled = _with_target(classified_tables(tables)).withColumn(
        "labels", value_texts(col("target"))
    )
    return _with_task_and_verdict(
        labelled.withColumn(
            "smallest_class", array_min(arrays.frequencies("labels")["frequency"])
        )
    )


def document_tasks(documents: DataFrame) -> DataFrame:
    """Return the classified ``table``, its ``target`` column and ``TASK_COLUMNS`` for each of the ``csv_documents``."""
    return _infer_inline_tasks(csv_documents(documents))


def judge_documents(documents: Documents) -> DataFrame:
    """Return ``document_id`` and ``TASK_COLUMNS`` for every readable CSV document, regardless of size."""

    def infer_long_tasks(tables: LongTables) -> DataFrame:
        with_target = _with_target(tables.outlines).withColumn(
            "smallest_class", col("target.smallest_class")
        )
        return _with_task_and_verdict(with_target).select("document_id", *TASK_COLUMNS)

    return build_report(
        documents,
        lambda tables: _infer_inline_tasks(tables).select("document_id", *TASK_COLUMNS),
        infer_long_tasks,
    )
