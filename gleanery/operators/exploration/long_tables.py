"""Compute the sections of :mod:`gleanery.operators.exploration.documents` for long tables, aggregating by document.

``chosen`` holds each table's metadata and the columns selected for its report. Single-column sections read only
distinct values; the other sections make one pass over the rows of all tables.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, isnotnull, lit

from gleanery.execution import materialize_statistics
from gleanery.operators.cleaning.imputation import MISSING
from gleanery.operators.common.groups import top_per_key
from gleanery.operators.exploration import distributions
from gleanery.operators.exploration.measures import TOP_MEASURES
from gleanery.operators.exploration.reports import LEADING_MEASURES
from gleanery.operators.profiling.long_tables import (
    COLUMN_KEYS,
    LongTables,
    explode_column_numbers,
    join_metadata,
)

# Round metrics to this many decimals before ranking, so that equal columns tie and are ordered by position.
TIE_DECIMALS = 9
# Pearson's r over rows where both ``x`` and ``y`` are non-null; null if either is constant on those rows.
PEARSON = "try_divide(regr_sxy(y, x), sqrt(regr_sxx(y, x) * regr_syy(y, x)))"

_SERIES_KEYS = ["document_id", "section", "name"]


def _explode_section_columns(
    chosen: DataFrame, section: str, columns_expr: str, **settings: object
) -> DataFrame:
    """Explode the SQL array ``columns_expr`` to one row per column, adding the section's ``settings`` expressions."""
    setting_exprs = (f"{sql} AS {name}" for name, sql in settings.items())
    return chosen.selectExpr(
        "document_id",
        f"'{section}' AS section",
        *setting_exprs,
        f"inline(array_compact({columns_expr}))",
    )


def _entries(df: DataFrame, label: str, value: str) -> DataFrame:
    field_exprs = (
        "name AS column_name",
        f"string({label}) AS label",
        f"double({value}) AS value",
    )
    return df.selectExpr("document_id", "section", *field_exprs)


def _top_measures(df: DataFrame, metric_column: str) -> DataFrame:
    order_by = [-F.round(metric_column, TIE_DECIMALS), "position"]
    return top_per_key(
        df.filter(isnotnull(metric_column)), ["document_id"], order_by, TOP_MEASURES
    )


def _histograms(tables: LongTables, chosen: DataFrame) -> DataFrame:
    features_df = _explode_section_columns(
        chosen, "histogram", "features", bins=distributions.FEATURE_BINS
    )
    targets_df = _explode_section_columns(
        chosen.filter("is_continuous"),
        "target",
        "array(target)",
        bins=distributions.TARGET_BINS,
    )
    padding_expr = "if(numbers[0] = numbers[1], 0.5D, 0D)"
    bound_exprs = (
        f"numbers[0] - {padding_expr} AS low",
        f"numbers[1] + {padding_expr} AS high",
    )
    bounds_df = (
        features_df.union(targets_df)
        .filter("stats.value_count > 0")
        .selectExpr(*_SERIES_KEYS, "position", "bins", *bound_exprs)
    )
    values_df = join_metadata(
        tables.values.filter("number IS NOT NULL"), bounds_df, COLUMN_KEYS
    )
    bin_expr = (
        "least(bins, 1 + floor(try_divide(bins * (number - low), high - low))) AS bin"
    )
    all_bins_df = bounds_df.selectExpr(*_SERIES_KEYS, "explode(sequence(1, bins))", "0")
    binned_df = values_df.selectExpr(*_SERIES_KEYS, bin_expr, "frequency").union(
        all_bins_df
    )
    return _entries(
        binned_df.groupBy(*_SERIES_KEYS, "bin").agg(expr("sum(frequency) AS rows")),
        "bin",
        "rows",
    )


def _top_value_entries(tables: LongTables, chosen: DataFrame) -> DataFrame:
    targets_df = _explode_section_columns(
        chosen.filter("NOT is_continuous"),
        "target",
        "array(target)",
        top=distributions.TOP_TARGET_VALUES,
    )
    categories_df = _explode_section_columns(
        chosen, "category", "array(category)", top=distributions.TOP_CATEGORY_VALUES
    )
    values_df = join_metadata(
        tables.values,
        targets_df.union(categories_df).select(*_SERIES_KEYS, "position", "top"),
        COLUMN_KEYS,
    )
    label = expr(
        f"if(section = 'category', coalesce(text, '{MISSING}'), text) AS label"
    )
    counts_df = (
        values_df.groupBy(*_SERIES_KEYS, "top", label)
        .agg(expr("sum(frequency) AS rows"))
        .dropna(subset="label")
    )
    max_rank = max(distributions.TOP_TARGET_VALUES, distributions.TOP_CATEGORY_VALUES)
    return _entries(
        top_per_key(counts_df, _SERIES_KEYS, [desc("rows"), "label"], max_rank).filter(
            "rank <= top"
        ),
        "label",
        "rows",
    )


def box_stats(tables: LongTables, chosen: DataFrame, columns_expr: str) -> DataFrame:
    """Return ``document_id, name, value_count`` and ``BOX_METRICS`` per column in the SQL array ``columns_expr``."""
    columns_df = chosen.selectExpr("document_id", f"inline({columns_expr})").select(
        *COLUMN_KEYS, "name"
    )
    values_df = join_metadata(
        explode_column_numbers(tables.rows), columns_df, COLUMN_KEYS
    )
    return distributions.grouped_box_stats(values_df, ["document_id", "name"])


def _count_outliers(tables: LongTables, chosen: DataFrame) -> DataFrame:
    box_stats_df = box_stats(tables, chosen, "features").filter("q3 > q1")
    return _entries(
        box_stats_df.withColumn("section", lit("outliers")), "''", "outliers"
    )


def _top_measure_stats(chosen: DataFrame) -> DataFrame:
    top_df = _top_measures(chosen.selectExpr("document_id", "inline(measures)"), "mean")
    metrics_df = top_df.selectExpr(
        "document_id",
        "name",
        "stack(2, 'mean', mean, 'max', numbers[1]) AS (section, value)",
    )
    return _entries(metrics_df, "''", "value")


def _means_by_label(tables: LongTables, chosen: DataFrame) -> DataFrame:
    leading_measures, leading_features = (
        f"slice({name}, 1, {LEADING_MEASURES})" for name in ("measures", "features")
    )
    columns_df = (
        _explode_section_columns(
            chosen.filter("has_few_classes AND NOT is_regression"),
            "relation",
            leading_features,
            labels="target.position",
        )
        .union(
            _explode_section_columns(
                chosen,
                "trend",
                leading_measures,
                labels="get(filter(table, c -> c.times IS NOT NULL), 0).position",
            )
        )
        .union(
            _explode_section_columns(
                chosen, "weekday", leading_measures, labels="weekday.position"
            )
        )
    )
    joined_df = join_metadata(
        tables.rows, columns_df.select(*_SERIES_KEYS, "position", "labels").dropna()
    )
    label = expr(
        "if(section = 'trend', left(texts[labels - 1], length('yyyy-MM-dd')), texts[labels - 1]) AS label"
    )
    means_df = joined_df.groupBy(*_SERIES_KEYS, label).agg(
        expr("avg(numbers[position - 1]) AS mean")
    )
    return _entries(means_df.dropna(subset="label"), "label", "mean")


def _correlations(tables: LongTables, chosen: DataFrame) -> DataFrame:
    """Compute the leading measures' correlation matrix and the top target correlations, aggregating each pair once."""
    leading_measures = f"slice(measures, 1, {TOP_MEASURES})"
    non_target_measures = "filter(measures, c -> c.name != target.name)"
    exploded_df = chosen.filter("size(measures) > 1").withColumn(
        "other", expr(f"explode({leading_measures})")
    )
    pairs_df = _explode_section_columns(
        exploded_df, "correlation", leading_measures, other="other"
    )
    pairs_df = pairs_df.union(
        _explode_section_columns(
            chosen.filter("is_regression"),
            "relation",
            non_target_measures,
            other="target",
        )
    )
    position_exprs = (
        "least(position, other.position) AS first",
        "greatest(position, other.position) AS second",
    )
    pairs_df = pairs_df.selectExpr(
        *_SERIES_KEYS, "position", "other.name AS label", *position_exprs
    )

    pair_keys = ["document_id", "first", "second"]
    observations_df = join_metadata(tables.rows, pairs_df.select(pair_keys).distinct())
    observations_df = observations_df.selectExpr(
        *pair_keys, "numbers[first - 1] AS x", "numbers[second - 1] AS y"
    )
    correlations_df = materialize_statistics(
        observations_df.groupBy(pair_keys)
        .agg(expr(PEARSON).alias("r"))
        .join(pairs_df, pair_keys)
    )
    top_df = _top_measures(
        correlations_df.filter("section = 'relation'").withColumn("r", F.abs("r")), "r"
    )
    return _entries(
        correlations_df.filter("section = 'correlation'"), "label", "r"
    ).union(_entries(top_df, "''", "r"))


def explore(tables: LongTables, chosen: DataFrame) -> DataFrame:
    """Return ``document_id, section, column_name, label, value`` entries for all sections of all tables."""
    section_builders = (
        _histograms,
        _top_value_entries,
        _count_outliers,
        _means_by_label,
        _correlations,
    )
    return reduce(
        DataFrame.union,
        (build_section(tables, chosen) for build_section in section_builders),
        _top_measure_stats(chosen),
    )
