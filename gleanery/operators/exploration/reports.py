"""Exploratory data analysis reports in long format, so that a single table holds the data for every chart."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import reduce

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, expr, when

from gleanery.execution import (
    run_concurrently,
    create_local_dataframe,
    materialize_statistics,
    repartition_if_small,
    stage,
)
from gleanery.functions.columns import ROW_ID, column, lookup_setting, melt
from gleanery.operators.cleaning.imputation import as_category
from gleanery.operators.exploration import distributions
from gleanery.operators.exploration.comparisons import (
    category_rates,
    group_means,
    means_by_target,
)
from gleanery.operators.exploration.correlation import (
    correlation_matrix,
    top_target_correlations,
)
from gleanery.operators.exploration.measures import (
    TOP_MEASURES,
    measure_columns,
    top_numeric_columns,
)
from gleanery.operators.modeling.odds import odds_ratios
from gleanery.operators.profiling import roles
from gleanery.operators.profiling.columns import classify_columns, recommend_targets
from gleanery.operators.profiling.statistics import table_overview

LEADING_FEATURES = 4
LEADING_MEASURES = 3
MAX_CATEGORY_VALUES = 30
WEEKDAY_NAMES = ("day_of_week", "weekday", "day_name")

_REPORT_SCHEMA = "section string, column_name string, label string, value double"


@dataclass(frozen=True)
class ExplorationResult:
    """An exploration report and the profiling results that determined its contents."""

    report: DataFrame
    overview: DataFrame
    column_roles: DataFrame
    target_candidates: DataFrame
    feature_boxes: DataFrame


@dataclass(frozen=True)
class _ColumnSelection:
    """The columns selected for a report. Sections whose columns are missing are skipped."""

    target: str | None
    task: str | None
    target_is_continuous: bool
    measures: list[str]
    features: list[str]
    category: str | None
    date: str | None
    weekday: str | None


def explore(df: DataFrame, key: str = ROW_ID) -> ExplorationResult:
    """Profile a table, select a target, features and a category by column role, and build an exploration report."""
    spark = df.sparkSession
    classification = classify_columns(
        repartition_if_small(df, light_work=True).drop(key)
    )
    typed_df = classification.conversions.apply(df.drop(key))
    profile_df = materialize_statistics(classification.profile)
    candidates_df = materialize_statistics(recommend_targets(profile_df))
    selection = _select_report_columns(
        typed_df, profile_df.collect(), candidates_df.filter("rank = 1").first()
    )
    staged_df, selection, original_names = _stage_with_positional_names(
        typed_df, selection
    )
    box_stats_df, *sections = run_concurrently(
        spark,
        lambda: materialize_statistics(
            distributions.box_stats(staged_df, selection.features)
        ),
        *_iter_section_builders(staged_df, selection),
    )
    sections.append(
        _build_section(
            "outliers", box_stats_df.filter("q3 > q1"), "column_name", "''", "outliers"
        )
    )
    report_df = reduce(
        DataFrame.union, sections, create_local_dataframe(spark, [], _REPORT_SCHEMA)
    )
    original_name = lookup_setting(original_names).cast("string")
    label = when(
        col("section") == "correlation", lookup_setting(original_names, "label")
    ).otherwise(col("label"))
    report_df = report_df.withColumns({"column_name": original_name, "label": label})
    box_stats_df = box_stats_df.withColumn("column_name", original_name)
    return ExplorationResult(
        report_df,
        table_overview(typed_df, profile_df),
        profile_df,
        candidates_df,
        box_stats_df,
    )


def _stage_with_positional_names(
    typed_df: DataFrame, selection: _ColumnSelection
) -> tuple[DataFrame, _ColumnSelection, dict[str, str]]:
    """Stage the selected columns so they are parsed only once, aliasing them to avoid collisions with helper columns.

    Return the staged DataFrame, the aliased selection and a mapping from alias to original name.
    """
    columns_by_role = {
        role: getattr(selection, role)
        for role in ("target", "category", "date", "weekday")
    }
    selected_columns = dict.fromkeys(
        [*selection.measures, *filter(None, columns_by_role.values())]
        or typed_df.columns[:1]
    )
    aliases = {name: f"c{i}" for i, name in enumerate(selected_columns)}
    aliased_selection = replace(
        selection,
        measures=[aliases[name] for name in selection.measures],
        features=[aliases[name] for name in selection.features],
        **{role: aliases.get(name) for role, name in columns_by_role.items()},
    )
    staged_df = stage(
        typed_df.select(*(column(name).alias(alias) for name, alias in aliases.items()))
    )
    return (
        staged_df,
        aliased_selection,
        {alias: name for name, alias in aliases.items()},
    )


def _select_report_columns(
    typed_df: DataFrame, profile: list[Row], target: Row | None
) -> _ColumnSelection:
    profile = sorted(profile, key=lambda row: row.position)
    target_name = target.column_name if target else None
    measures = measure_columns(typed_df)

    def find_first_column(predicate: Callable[[Row], bool]) -> str | None:
        return next((row.column_name for row in profile if predicate(row)), None)

    def is_low_cardinality_category(row: Row) -> bool:
        return (
            row.kind == roles.CATEGORICAL and row.distinct_count <= MAX_CATEGORY_VALUES
        )

    def is_continuous(row: Row) -> bool:
        return (
            row.kind == roles.NUMERIC
            and row.distinct_count > distributions.TOP_TARGET_VALUES
        )

    return _ColumnSelection(
        target=target_name,
        task=target.task if target else None,
        target_is_continuous=any(
            row.column_name == target_name and is_continuous(row) for row in profile
        ),
        measures=measures,
        features=[name for name in measures if name != target_name][:LEADING_FEATURES],
        category=find_first_column(
            lambda row: row.column_name != target_name
            and is_low_cardinality_category(row)
        ),
        date=find_first_column(lambda row: row.kind == roles.DATE),
        weekday=find_first_column(lambda row: row.column_name.lower() in WEEKDAY_NAMES),
    )


def _build_section(
    section_name: str, df: DataFrame, column_name: str, label_expr: str, value_expr: str
) -> DataFrame:
    return df.selectExpr(
        f"'{section_name}'",
        column_name,
        f"string({label_expr})",
        f"double({value_expr})",
    )


def _build_means_section(
    section_name: str, means_df: DataFrame, measures: Sequence[str]
) -> DataFrame:
    return _build_section(
        section_name,
        melt(means_df, measures, ["_label"], "double"),
        "column_name",
        "_label",
        "value",
    )


def _iter_section_builders(
    df: DataFrame, selection: _ColumnSelection
) -> Iterator[Callable[[], DataFrame]]:
    """Yield a builder function for each applicable report section."""
    target = selection.target
    leading_measures = selection.measures[:LEADING_MEASURES]

    def build_histograms() -> DataFrame:
        bins_by_column = dict.fromkeys(selection.features, distributions.FEATURE_BINS)
        if selection.target_is_continuous:
            bins_by_column[target] = distributions.TARGET_BINS
        section = lookup_setting(
            {
                name: "target" if name == target else "histogram"
                for name in bins_by_column
            }
        )
        counts_df = distributions.histograms(df, bins_by_column)
        return counts_df.select(
            section, "column_name", expr("string(bin)"), expr("double(row_count)")
        )

    def build_top_values(
        section_name: str, source_df: DataFrame, limits: dict[str, int]
    ) -> DataFrame:
        return _build_section(
            section_name,
            distributions.top_values(source_df, limits),
            "column_name",
            "value",
            "row_count",
        )

    def build_target_relationships() -> DataFrame:
        if selection.task == roles.REGRESSION:
            top_correlations_df = top_target_correlations(
                df, target, selection.measures
            )
            return _build_section(
                "relation", top_correlations_df, "column_name", "''", "abs(r)"
            )
        leading_features = selection.features[:LEADING_MEASURES]
        means_df = means_by_target(
            df.withColumn("_label", column(target)), "_label", leading_features
        )
        return _build_means_section("relation", means_df, leading_features)

    def build_mean_and_max() -> DataFrame:
        stats_df = top_numeric_columns(df, selection.measures).unpivot(
            "column_name", ["mean", "max"], "section", "value"
        )
        return stats_df.selectExpr("section", "column_name", "''", "value")

    def build_group_means(section_name: str, group_key: Column) -> DataFrame:
        return _build_means_section(
            section_name,
            group_means(df, [group_key.alias("_label")], leading_measures),
            leading_measures,
        )

    def build_correlations() -> DataFrame:
        matrix_df = correlation_matrix(df, selection.measures[:TOP_MEASURES])
        return _build_section("correlation", matrix_df, "column_a", "column_b", "r")

    if selection.features or selection.target_is_continuous:
        yield build_histograms
    if target and not selection.target_is_continuous:
        labeled_df = df.filter(column(target).isNotNull())
        yield lambda: build_top_values(
            "target", labeled_df, {target: distributions.TOP_TARGET_VALUES}
        )
    if selection.category:
        categorized_df = df.withColumn(
            selection.category, as_category(selection.category)
        )
        yield lambda: build_top_values(
            "category",
            categorized_df,
            {selection.category: distributions.TOP_CATEGORY_VALUES},
        )
    if target and selection.features:
        yield build_target_relationships
    if selection.measures:
        yield build_mean_and_max
    if selection.measures and selection.date:
        yield lambda: build_group_means("trend", column(selection.date).cast("date"))
    if selection.measures and selection.weekday:
        yield lambda: build_group_means("weekday", column(selection.weekday))
    if len(selection.measures) > 1:
        yield build_correlations


def outcome_report(
    df: DataFrame, outcome: str, measures: Sequence[str], categories: Sequence[str]
) -> DataFrame:
    """Report how a binary outcome relates to the given columns, as ``section, subject, label, metric, value``.

    The sections cover class balance, box plot statistics per measure and class, outcome rate per category,
    correlations and odds ratios per measure. Rows whose outcome is not 0 or 1 are excluded.
    """
    labeled_df = df.filter(column(outcome).isin(0, 1))
    box_stats_df, odds_ratios_df = run_concurrently(
        df.sparkSession,
        lambda: distributions.box_stats(
            labeled_df, measures, by=outcome
        ).withColumnRenamed(outcome, "label"),
        lambda: odds_ratios(labeled_df, outcome, measures),
    )
    class_balance_df = distributions.class_balance(
        {outcome: labeled_df}
    ).withColumnRenamed("row_count", "rows")

    def build_metrics_section(
        section_name: str,
        stats_df: DataFrame,
        subject_expr: str,
        label_expr: str,
        metrics: Sequence[str],
    ) -> DataFrame:
        wide_df = stats_df.selectExpr(
            f"'{section_name}' AS section",
            f"{subject_expr} AS subject",
            f"string({label_expr}) AS label",
            *metrics,
        )
        unpivoted_df = melt(wide_df, metrics, ["section", "subject", "label"], "double")
        return unpivoted_df.withColumnRenamed("column_name", "metric")

    sections = [
        build_metrics_section(
            "class", class_balance_df, "target", "label", ["rows", "share"]
        ),
        build_metrics_section(
            "box", box_stats_df, "column_name", "label", distributions.BOX_METRICS
        ),
        build_metrics_section(
            "correlation",
            correlation_matrix(labeled_df, [*measures, outcome]),
            "column_a",
            "column_b",
            ["r"],
        ),
        build_metrics_section(
            "odds", odds_ratios_df, "feature", "''", ["odds_ratio", "p_value"]
        ),
    ]
    if categories:
        sections.append(
            build_metrics_section(
                "rate",
                category_rates(labeled_df, categories, outcome),
                "column_name",
                "category",
                ["rate"],
            )
        )
    return reduce(DataFrame.union, sections)
