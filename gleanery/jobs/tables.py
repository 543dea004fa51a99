"""Jobs that process a single large table. Each writes its result and reports to a new ``output`` directory."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame

from gleanery.errors import UnusableTableError
from gleanery.execution import run_concurrently
from gleanery.functions.columns import ROW_ID
from gleanery.operators.cleaning.missing_rules import DEFAULT_RULES, MissingValueRules
from gleanery.operators.cleaning.missing_values import CleaningPlan, plan_cleaning
from gleanery.operators.cleaning.preprocess import audit_preprocessing, preprocess
from gleanery.operators.exploration.domains import subject_report
from gleanery.operators.exploration.reports import explore
from gleanery.operators.modeling.features import Features
from gleanery.sources.csv_files import write_csv_table


def _write(output: str, **tables: DataFrame) -> DataFrame:
    """Write each table as Parquet to ``<output>/<name>``, then read back and return the first one."""
    first_name, first_table = next(iter(tables.items()))
    spark = first_table.sparkSession
    run_concurrently(
        spark,
        *(
            partial(table.write.parquet, f"{output}/{name}")
            for name, table in tables.items()
        ),
    )
    return spark.read.schema(first_table.schema).parquet(f"{output}/{first_name}")


def _build_reports(plan: CleaningPlan) -> dict[str, DataFrame]:
    reports = {
        "actions": plan.actions(),
        "summary": plan.summary(),
        "column_nulls": plan.null_report(),
    }
    return {name: report.coalesce(1) for name, report in reports.items()}


def report_missing_values(
    table: DataFrame,
    output: str,
    target: str | None = None,
    required_columns: Sequence[str] = (),
    rules: MissingValueRules = DEFAULT_RULES,
    order_by: str = ROW_ID,
) -> DataFrame:
    """Dry-run :func:`clean_missing_values`: write only its reports and return the planned actions."""
    return _write(
        output,
        **_build_reports(
            plan_cleaning(table, target, required_columns, rules, order_by)
        ),
    )


def clean_missing_values(
    table: DataFrame,
    output: str,
    target: str | None = None,
    required_columns: Sequence[str] = (),
    rules: MissingValueRules = DEFAULT_RULES,
    order_by: str = ROW_ID,
) -> DataFrame:
    """Write ``cleaned`` with its ``actions``, ``summary`` and ``column_nulls``. Raise if the result would be empty."""
    plan = plan_cleaning(table, target, required_columns, rules, order_by)
    if not (plan.rows_after and plan.nulls_after):
        raise UnusableTableError(
            "Cleaning would leave no rows or no columns, so nothing was saved."
        )
    return _write(output, cleaned=plan.apply(), **_build_reports(plan))


def preprocess_table(
    table: DataFrame, output: str, order_by: str = ROW_ID
) -> DataFrame:
    """Write the preprocessed table as CSV to ``processed``, with its ``summary``."""
    result = preprocess(table, order_by=order_by)
    run_concurrently(
        table.sparkSession,
        lambda: write_csv_table(result.table, f"{output}/processed"),
        lambda: result.summary.coalesce(1).write.parquet(f"{output}/summary"),
    )
    return result.table


def audit_table(table: DataFrame, output: str, order_by: str = ROW_ID) -> DataFrame:
    """Write the audit ``summary``, the ``cleaned`` table and the ``worst_columns``. Return the summary."""
    audit = audit_preprocessing(table, order_by=order_by)
    return _write(
        output,
        summary=audit.summary.coalesce(1),
        cleaned=audit.table,
        worst_columns=audit.worst_columns,
    )


def explore_table(table: DataFrame, output: str, key: str = ROW_ID) -> DataFrame:
    """Write the exploration ``report`` and its supporting findings. Return the report.

    Customer churn and heart disease tables also get a domain-specific ``subject_report``.
    """
    exploration = explore(table, key)
    findings = {
        name: finding.coalesce(1)
        for name, finding in vars(exploration).items()
        if name != "report"
    }
    if (domain_report := subject_report(table)) is not None:
        findings["subject_report"] = domain_report
    return _write(output, report=exploration.report.hint("rebalance"), **findings)


def prepare_features(
    table: DataFrame, output: str, target: str | None = None, key: str = ROW_ID
) -> DataFrame:
    """Write the feature ``matrix`` and the ``feature_names`` in matching order. Return the matrix."""
    features = Features.by_role(table, target, key).encode()
    return _write(
        output, matrix=features.matrix(), feature_names=features.listing().coalesce(1)
    )
