"""Domain-specific reports for churn and heart disease CSV documents.

The sections match :func:`gleanery.operators.exploration.reports.outcome_report`. For a small document, all sections
except the odds ratios are computed within its own row. Long documents are aggregated across blocks of rows.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_compact,
    array_max,
    array_min,
    array_position,
    array_prepend,
    array_repeat,
    array_size,
    arrays_zip,
    avg,
    coalesce,
    col,
    create_map,
    element_at,
    exp,
    explode,
    forall,
    inline,
    isnotnull,
    lit,
    max_by,
    posexplode,
    regexp_replace,
    size,
    sqrt,
    struct,
    transform,
    when,
)

from gleanery.execution import join_large, materialize, materialize_statistics
from gleanery.functions import arrays
from gleanery.functions.batched import map_rows
from gleanery.functions.columns import find_column, numeric_columns, quoted, squashed
from gleanery.functions.inline_tables import (
    filter_without_pushdown,
    transpose,
    value_texts,
)
from gleanery.functions.parsing import plain_number
from gleanery.functions.parts import collect_sorted
from gleanery.functions.text import squash
from gleanery.operators.cleaning.encoding import one_hot_category
from gleanery.operators.cleaning.imputation import sentinels_to_null
from gleanery.operators.cleaning.inline import coerce_inline_types
from gleanery.operators.exploration.distributions import BOX_METRICS, grouped_box_stats
from gleanery.operators.exploration.documents import with_box_stats
from gleanery.operators.exploration.long_tables import PEARSON
from gleanery.operators.exploration.reports import outcome_report
from gleanery.operators.modeling import odds
from gleanery.operators.modeling.grouped_linear import fit_linear_models
from gleanery.operators.modeling.metrics import DECIMALS
from gleanery.operators.profiling.documents import Documents, build_report, with_domain
from gleanery.operators.profiling.long_tables import LongTables, join_metadata


@dataclass(frozen=True)
class DomainConfig:
    """Column configuration for a domain report.

    A missing categorical column can use a fallback from ``stand_ins``, or be decoded from one-hot columns with its
    reference category from ``baselines``. In the ``unmeasured_zeros`` columns, 0 is a sentinel for a missing value.
    """

    outcome: str
    measures: Sequence[str]
    categories: Sequence[str]
    stand_ins: Mapping[str, str] = field(default_factory=dict)
    baselines: Mapping[str, str] = field(default_factory=dict)
    unmeasured_zeros: Sequence[str] = ()


DOMAIN_CONFIGS = {
    "churn": DomainConfig(
        "churn",
        ["age", "calls", "monthly_charge"],
        ["payment_method", "region"],
        baselines={"payment_method": "Bank Transfer", "region": "East"},
    ),
    "heart": DomainConfig(
        "heartdisease",
        ["age", "maxhr", "oldpeak", "cholesterol"],
        ["chestpaintype", "st_slope"],
        stand_ins={"chestpaintype": "exerciseangina"},
        unmeasured_zeros=["cholesterol"],
    ),
}


def _find_column(name: str) -> Column:
    """Return the first column matching ``name``, ignoring case, underscores and spaces."""
    return arrays.find(
        "table", lambda column: squash(column["name"]) == name.replace("_", "")
    )


def _build_series(name: str, values: Column) -> Column:
    """Build a ``struct<name, values>`` from the rows with a valid outcome, or null if the values are absent."""
    filtered_values = arrays.take(values, "kept_rows")
    return arrays.bind(
        filtered_values,
        f"kept -> if(kept IS NULL, null, named_struct('name', '{name}', 'values', kept))",
    )


def _decode_one_hot(name: str, baseline: str) -> Column:
    """Decode one-hot columns into category labels. Return null if there are fewer than two indicator columns."""
    prefix_pattern = rf"(?i)\A{name.replace('_', '[_ ]?')}[_ ]"

    def parse_indicator(column: Column) -> Column:
        values = coalesce(column["numbers"], transform(column["cells"], plain_number))
        return arrays.fill_nulls(values, lit(0.0))

    def decode_indicators(indicators: Column) -> Column:
        def decode_row(row: Column) -> Column:
            argmax_name = element_at(
                indicators["name"], array_position(row, array_max(row)).cast("int")
            )
            return when(
                array_max(row) > 0, regexp_replace(argmax_name, prefix_pattern, "")
            ).otherwise(baseline)

        return when(
            size(indicators) > 1,
            transform(transpose(transform(indicators, parse_indicator)), decode_row),
        )

    return arrays.bind(
        F.filter("table", lambda column: column["name"].rlike(prefix_pattern)),
        decode_indicators,
    )


def _select_domain_series(
    tables: DataFrame, subjects: Mapping[str, DomainConfig]
) -> DataFrame:
    """Select each document's ``outcome``, ``measures`` and ``categories`` series from rows whose outcome is 0 or 1."""

    def build_measure_series(config: DomainConfig, name: str) -> Column:
        values = _find_column(name)["numbers"]
        if name in config.unmeasured_zeros:
            values = transform(values, lambda value: when(value != 0, value))
        return _build_series(name, values)

    def build_category_series(config: DomainConfig, name: str) -> Column:
        source_names = filter(None, [name, config.stand_ins.get(name)])
        candidates = [
            _build_series(
                source_name, arrays.bind(_find_column(source_name), value_texts)
            )
            for source_name in source_names
        ]
        if name in config.baselines:
            candidates.append(
                _build_series(name, _decode_one_hot(name, config.baselines[name]))
            )
        return coalesce(*candidates)

    def build_domain_struct(config: DomainConfig) -> Column:
        return struct(
            build_measure_series(config, config.outcome).alias("outcome"),
            array_compact(
                array(*(build_measure_series(config, name) for name in config.measures))
            ).alias("measures"),
            array_compact(
                array(
                    *(build_category_series(config, name) for name in config.categories)
                )
            ).alias("categories"),
        )

    def dispatch_by_domain(build_expr: Callable[[DomainConfig], Column]) -> Column:
        return coalesce(
            *(
                when(col("domain") == domain, build_expr(config))
                for domain, config in subjects.items()
            )
        )

    outcomes = dispatch_by_domain(
        lambda config: _find_column(config.outcome)["numbers"]
    )
    valid_indices = arrays.non_null_indexes(
        transform(outcomes, lambda outcome: when(outcome.isin(0, 1), outcome))
    )
    valid_df = filter_without_pushdown(
        tables.withColumn("kept_rows", valid_indices), array_size("kept_rows") > 0
    )
    return valid_df.select(
        "document_id", "domain", inline(array(dispatch_by_domain(build_domain_struct)))
    )


def _entries(
    df: DataFrame, section: str, subject: Column | str, label: Column, **metrics: Column
) -> DataFrame:
    metric_map = create_map(
        *(
            expr
            for name, value in metrics.items()
            for expr in (lit(name), value.cast("double"))
        )
    )
    entries_df = df.select(
        "document_id",
        "domain",
        lit(section),
        subject,
        label.cast("string"),
        explode(metric_map),
    )
    return entries_df.toDF(
        "document_id", "domain", "section", "subject", "label", "metric", "value"
    )


def _build_class_sections(series_df: DataFrame) -> list[DataFrame]:
    classes_df = series_df.select(
        "*", inline(arrays.frequencies("outcome.values"))
    ).withColumnRenamed("value", "class")
    label = col("class").cast("int")
    row_count = col("frequency")
    values_in_class = F.expr(
        "filter(measure.values, (x, no) -> outcome.values[no] = class)"
    )
    box_stats_df = with_box_stats(
        classes_df.withColumn("measure", explode("measures")).withColumn(
            "numbers", values_in_class
        )
    )
    return [
        _entries(
            classes_df,
            "class",
            "outcome.name",
            label,
            rows=row_count,
            share=row_count / size("outcome.values"),
        ),
        _entries(
            box_stats_df,
            "box",
            "measure.name",
            label,
            **{name: col(name) for name in BOX_METRICS},
        ),
    ]


def _compute_category_rates(series_df: DataFrame) -> DataFrame:
    observations_df = series_df.withColumn(
        "category", explode("categories")
    ).selectExpr(
        "document_id",
        "domain",
        "category.name",
        "inline(arrays_zip(category.values, outcome.values)) AS (label, y)",
    )
    rates_df = (
        observations_df.dropna()
        .groupBy("document_id", "domain", "name", "label")
        .agg(avg("y").alias("rate"))
    )
    return _entries(rates_df, "rate", "name", col("label"), rate=col("rate"))


def _compute_correlations(series_df: DataFrame) -> DataFrame:
    exploded_series = explode(array_append("measures", col("outcome")))
    pairs_df = series_df.withColumn("a", exploded_series).withColumn(
        "b", exploded_series
    )
    return _entries(
        pairs_df,
        "correlation",
        "a.name",
        col("b.name"),
        r=arrays.correlation("a.values", "b.values"),
    )


def _compute_odds_ratios(series_df: DataFrame) -> DataFrame:
    """Compute odds ratios. Constant measures are excluded from the fit and get an odds ratio and p-value of 1."""

    def compute_z_scores(values: Column) -> Column:
        def standardize(moments: Column) -> Column:
            stddev = sqrt(moments["squares"] / moments["count"])
            return when(
                moments["squares"] > 0,
                transform(values, lambda x: (x - moments["mean"]) / stddev),
            )

        return arrays.bind(arrays.moments(values), standardize)

    is_complete = "forall(measures, measure -> measure.values[no] IS NOT NULL)"
    complete_df = series_df.selectExpr(
        "*",
        f"filter(transform(outcome.values, (y, no) -> no), no -> {is_complete}) AS rows",
    )
    complete_df = complete_df.withColumn(
        "labels", arrays.take("outcome.values", "rows")
    )
    eligible_df = filter_without_pushdown(
        complete_df,
        (size("labels") >= odds.MIN_ROWS) & (array_min("labels") < array_max("labels")),
    )
    z_scores = transform(
        "measures",
        lambda measure: arrays.bind(
            arrays.take(measure["values"], "rows"), compute_z_scores
        ),
    )
    eligible_df = materialize(
        eligible_df.select(
            "document_id", "domain", "measures.name", "labels", z_scores.alias("scores")
        )
    )

    design_matrix = transpose(
        array_prepend(array_compact("scores"), array_repeat(lit(1.0), size("labels")))
    )
    training_df = eligible_df.select(
        "document_id", inline(arrays_zip(design_matrix, "labels")).alias("x", "y")
    )
    return _fit_odds_ratios(
        eligible_df.withColumn("varies", transform("scores", isnotnull)), training_df
    )


def _fit_odds_ratios(metadata_df: DataFrame, training_df: DataFrame) -> DataFrame:
    """Fit logistic models on ``document_id, x, y``. ``metadata_df`` has each measure's ``name``; ``varies`` flags those in x."""
    training_df = training_df.selectExpr(
        "document_id AS group", "true AS is_logistic", "x", "y"
    )
    models_df = fit_linear_models(
        materialize(training_df.hint("rebalance"))
    ).withColumnRenamed("group", "document_id")
    joined_df = join_large(
        metadata_df.select("document_id", "domain", "name", "varies"),
        models_df,
        "document_id",
    )
    weight_index = "size(array_remove(slice(varies, 1, no + 1), false))"
    features_df = joined_df.selectExpr("*", "posexplode(name) AS (no, feature)")
    features_df = features_df.withColumn(
        "coefficient", F.expr(f"if(varies[no], weights[{weight_index}], 0)")
    )
    p_value = map_rows(
        odds.wald_probability,
        "double",
        "coefficient",
        F.expr(f"std_errors[{weight_index}]"),
    )
    features_df = features_df.withColumn("p_value", F.round(p_value, DECIMALS))
    return _entries(
        features_df,
        "odds",
        "feature",
        lit(""),
        odds_ratio=exp("coefficient"),
        p_value=col("p_value"),
    )


def _build_inline_reports(
    tables: DataFrame, subjects: Mapping[str, DomainConfig]
) -> DataFrame:
    tables = with_domain(tables).select("document_id", "domain", "table")
    series_df = materialize(
        _select_domain_series(
            coerce_inline_types(
                filter_without_pushdown(tables, col("domain").isin(*subjects))
            ),
            subjects,
        )
    )
    return reduce(
        DataFrame.union,
        [
            *_build_class_sections(series_df),
            _compute_category_rates(series_df),
            _compute_correlations(series_df),
            _compute_odds_ratios(series_df),
        ],
    )


def _build_long_class_sections(blocks_df: DataFrame) -> list[DataFrame]:
    group_keys = ["document_id", "domain", "name", "class"]
    label = col("class").cast("int")
    row_count = col("count")
    classes_df = blocks_df.selectExpr(
        "document_id", "domain", "outcome.name", "explode(outcome.values) AS class"
    )
    classes_df = (
        classes_df.groupBy(group_keys)
        .count()
        .withColumn("total", F.sum(row_count).over(Window.partitionBy("document_id")))
    )
    explode_expr = (
        "inline(arrays_zip(outcome.values, measure.values)) AS (class, value)"
    )
    measures_df = blocks_df.withColumn("measure", explode("measures"))
    box_stats_df = grouped_box_stats(
        measures_df.selectExpr(
            "document_id", "domain", "measure.name", explode_expr
        ).dropna(),
        group_keys,
    )
    return [
        _entries(
            classes_df,
            "class",
            "name",
            label,
            rows=row_count,
            share=row_count / col("total"),
        ),
        _entries(
            box_stats_df,
            "box",
            "name",
            label,
            **{name: col(name) for name in BOX_METRICS},
        ),
    ]


def _compute_long_correlations(blocks_df: DataFrame) -> DataFrame:
    pairs_df = blocks_df.withColumn("a", explode("series")).withColumn(
        "b", explode("series")
    )
    explode_expr = "inline(arrays_zip(a.values, b.values)) AS (x, y)"
    observations_df = pairs_df.selectExpr(
        "document_id", "domain", "a.name", "b.name AS other", explode_expr
    )
    correlations_df = observations_df.groupBy(
        "document_id", "domain", "name", "other"
    ).agg(F.expr(PEARSON).alias("r"))
    return _entries(correlations_df, "correlation", "name", col("other"), r=col("r"))


def _compute_long_odds_ratios(blocks_df: DataFrame) -> DataFrame:
    observations_df = blocks_df.select(
        "document_id", "domain", "series.name", explode(transpose(col("series.values")))
    )
    complete_df = observations_df.withColumnRenamed("col", "numbers").filter(
        forall("numbers", isnotnull)
    )
    moments_expr = "struct(count(*) AS rows, min(col) < max(col) AS varies, avg(col) AS mean, stddev_pop(col) AS deviation)"
    by_series = complete_df.select("*", posexplode("numbers")).groupBy(
        "document_id", "domain", "name", "pos"
    )
    by_document = by_series.agg(F.expr(moments_expr).alias("moments")).groupBy(
        "document_id", "domain", "name"
    )
    eligible_df = by_document.agg(
        collect_sorted("pos", "moments").alias("moments"),
        max_by("moments", "pos").alias("outcome"),
    )
    eligible_df = eligible_df.filter(
        f"outcome.rows >= {odds.MIN_ROWS} AND outcome.varies"
    )
    measure_arrays = {
        name: F.slice(name, 1, size(name) - 1) for name in ("name", "moments")
    }
    eligible_df = materialize_statistics(
        eligible_df.withColumns(measure_arrays).drop("outcome")
    )

    z_scores = "transform(moments, (m, no) -> if(m.varies, try_divide(numbers[no] - m.mean, m.deviation), null))"
    training_exprs = (
        f"array_prepend(array_compact({z_scores}), 1D) AS x",
        "element_at(numbers, -1) AS y",
    )
    observations_df = join_metadata(
        complete_df, eligible_df.select("document_id", "moments")
    ).selectExpr("document_id", *training_exprs)
    return _fit_odds_ratios(
        eligible_df.withColumn("varies", col("moments.varies")), observations_df
    )


def _build_long_reports(
    tables: LongTables, subjects: Mapping[str, DomainConfig]
) -> DataFrame:
    domains_df = (
        with_domain(tables.named)
        .filter(col("domain").isin(*subjects))
        .select("document_id", "domain")
    )
    blocks_df = materialize(
        _select_domain_series(tables.in_blocks(domains_df), subjects)
    )
    blocks_df = blocks_df.withColumn("series", array_append("measures", col("outcome")))
    sections = [
        *_build_long_class_sections(blocks_df),
        _compute_category_rates(blocks_df),
        _compute_long_correlations(blocks_df),
        _compute_long_odds_ratios(blocks_df),
    ]
    return reduce(DataFrame.union, sections)


def domain_reports(
    documents: Documents, subjects: Mapping[str, DomainConfig] = DOMAIN_CONFIGS
) -> DataFrame:
    """Return ``document_id, domain, section, subject, label, metric, value`` for documents in the given domains.

    A document needs a numeric outcome with at least one 0 or 1. Missing columns and non-numeric measures are skipped.
    If a model has no unique finite optimum, only that document's odds section is omitted.
    """
    return build_report(
        documents,
        partial(_build_inline_reports, subjects=subjects),
        partial(_build_long_reports, subjects=subjects),
    )


def subject_report(
    df: DataFrame, subjects: Mapping[str, DomainConfig] = DOMAIN_CONFIGS
) -> DataFrame | None:
    """Build the report for one large table, or return None if no domain has a numeric outcome and measure in it."""
    numeric_names = numeric_columns(df)
    for config in subjects.values():
        resolved_names = {
            name: find_column(numeric_names, name)
            for name in (config.outcome, *config.measures)
        }
        measures = [name for name in config.measures if resolved_names[name]]
        if not resolved_names[config.outcome] or not measures:
            continue
        categories = {}
        for name in config.categories:
            if source_name := find_column(
                df.columns, name, config.stand_ins.get(name, name)
            ):
                categories[
                    (
                        name
                        if squashed(source_name) == squashed(name)
                        else config.stand_ins[name]
                    )
                ] = col(quoted(source_name))
            elif (
                name in config.baselines
                and sum(
                    column_name.startswith(f"{name}_") for column_name in df.columns
                )
                > 1
            ):
                categories[name] = one_hot_category(
                    df, f"{name}_", config.baselines[name]
                )
        columns = {
            name: col(quoted(source_name))
            for name, source_name in resolved_names.items()
            if source_name
        } | categories
        selected_df = df.select(
            *(column.alias(name) for name, column in columns.items())
        )
        selected_df = sentinels_to_null(
            selected_df, [name for name in config.unmeasured_zeros if name in measures]
        )
        return outcome_report(selected_df, config.outcome, measures, list(categories))
    return None
