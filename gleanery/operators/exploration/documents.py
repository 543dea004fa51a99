"""Build the exploration report for every CSV document in the catalog in a single pass.

Each section builder returns one inline table's entries as an ``array<struct<section, column_name, label, value>>``.
The sections and column selection match :func:`gleanery.operators.exploration.reports.explore`.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_max,
    array_size,
    avg,
    col,
    concat,
    explode_outer,
    expr,
    flatten,
    get,
    inline,
    lit,
    size,
    struct,
    transform,
    try_element_at,
    when,
    zip_with,
)

from gleanery.functions import arrays
from gleanery.functions.inline_tables import filter_without_pushdown, value_texts
from gleanery.functions.text import text_array
from gleanery.operators.cleaning.imputation import MISSING
from gleanery.operators.cleaning.inline import outlier_count
from gleanery.operators.common.quantiles import FENCE_FACTOR, QUARTILES
from gleanery.operators.exploration import distributions, long_tables, reports
from gleanery.operators.exploration.comparisons import MAX_COMPARED_CLASSES
from gleanery.operators.exploration.long_tables import TIE_DECIMALS
from gleanery.operators.exploration.measures import NON_MEASURE_NAMES, TOP_MEASURES
from gleanery.operators.profiling import roles
from gleanery.operators.profiling.documents import (
    Documents,
    best_target_position,
    classified_tables,
    build_report,
)
from gleanery.operators.profiling.long_tables import LongTables


def explore_csv_documents(documents: Documents) -> DataFrame:
    """Return ``document_id, section, column_name, label, value`` entries for every readable CSV document."""
    return build_report(
        documents,
        _explore_inline_tables,
        lambda tables: long_tables.explore(
            tables, _select_report_columns(tables.outlines)
        ),
    )


def _explore_inline_tables(tables: DataFrame) -> DataFrame:
    target = col("target")
    category = col("category")
    leading_measures, leading_features = (
        F.slice(name, 1, reports.LEADING_MEASURES) for name in ("measures", "features")
    )
    category_values = arrays.fill_nulls(category["cells"], lit(MISSING))
    histograms = transform(
        "features",
        lambda column: _histogram("histogram", column, distributions.FEATURE_BINS),
    )
    sections = array(
        flatten(array_compact(histograms)),
        when(
            col("is_continuous"),
            _histogram("target", target, distributions.TARGET_BINS),
        ).otherwise(
            _top_value_entries(
                "target", target, value_texts(target), distributions.TOP_TARGET_VALUES
            )
        ),
        _top_value_entries(
            "category", category, category_values, distributions.TOP_CATEGORY_VALUES
        ),
        _metric_entries("outliers", col("features"), outlier_count),
        when(col("is_regression"), _target_correlations()).when(
            col("has_few_classes"),
            _labelled_cell_entries("relation", leading_features, value_texts(target)),
        ),
        _top_measure_stats(),
        _labelled_cell_entries(
            "trend",
            leading_measures,
            get(array_compact("table.times"), 0).cast("array<date>"),
        ),
        _labelled_cell_entries(
            "weekday", leading_measures, value_texts(col("weekday"))
        ),
        when(array_size("measures") > 1, _correlations()),
    )
    selected_df = _select_report_columns(classified_tables(tables))
    entries_df = selected_df.select(
        "document_id", inline(flatten(array_compact(sections)))
    )
    return entries_df.groupBy("document_id", "section", "column_name", "label").agg(
        avg("value").alias("value")
    )


def with_box_stats(series_df: DataFrame) -> DataFrame:
    """Add ``BOX_METRICS`` and ``value_count`` for each ``numbers`` array, dropping rows with no non-null numbers."""
    stats_df = filter_without_pushdown(
        series_df.withColumn("numbers", array_compact("numbers")),
        array_size("numbers") > 0,
    )
    fence_offset = f"{FENCE_FACTOR}D * (q[2] - q[0])"
    stats_df = stats_df.withColumn(
        "q", arrays.quantiles("numbers", list(QUARTILES.values()))
    )
    stats_df = stats_df.withColumn(
        "inside",
        expr(
            f"filter(numbers, x -> x >= q[0] - {fence_offset} AND x <= q[2] + {fence_offset})"
        ),
    )
    metric_exprs = (
        "q[0]",
        "q[1]",
        "q[2]",
        "array_min(inside)",
        "array_max(inside)",
        "bigint(size(numbers) - size(inside))",
    )
    stats_df = stats_df.withColumns(
        dict(zip(distributions.BOX_METRICS, map(expr, metric_exprs)))
    )
    return stats_df.withColumn("value_count", size("numbers").cast("bigint")).drop(
        "q", "inside"
    )


def csv_box_stats(documents: Documents) -> DataFrame:
    """Compute box-plot statistics for each measure in every readable CSV document."""
    return build_report(documents, _inline_box_stats, _long_box_stats)


def _long_box_stats(tables: LongTables) -> DataFrame:
    return long_tables.box_stats(
        tables, _select_report_columns(tables.outlines), "measures"
    ).withColumnRenamed("name", "column_name")


def _inline_box_stats(tables: DataFrame) -> DataFrame:
    measures_df = _select_report_columns(classified_tables(tables)).select(
        "document_id", explode_outer("measures")
    )
    return with_box_stats(
        measures_df.selectExpr("document_id", "col.name AS column_name", "col.numbers")
    ).drop("numbers")


def _select_report_columns(tables: DataFrame) -> DataFrame:
    is_not_target = "NOT c.name <=> target.name"
    target_cardinality = "target.stats.distinct_count"
    is_category = f"c.stats.kind = '{roles.CATEGORICAL}' AND c.stats.distinct_count <= {reports.MAX_CATEGORY_VALUES}"
    numeric_columns = "filter(table, c -> c.numbers IS NOT NULL)"
    measure_columns = f"filter({numeric_columns}, c -> NOT array_contains({text_array(NON_MEASURE_NAMES)}, lower(c.name)))"
    measures = expr(
        f"if(size({measure_columns}) > 0, {measure_columns}, {numeric_columns})"
    )
    target = try_element_at("table", best_target_position())
    selected_df = tables.withColumns({"target": target, "measures": measures})
    return selected_df.withColumn(
        "is_regression", roles.task(col("target.stats")) == roles.REGRESSION
    ).selectExpr(
        "*",
        f"target.numbers IS NOT NULL AND {target_cardinality} > {distributions.TOP_TARGET_VALUES} AS is_continuous",
        f"{target_cardinality} <= {MAX_COMPARED_CLASSES} AS has_few_classes",
        f"slice(filter(measures, c -> {is_not_target}), 1, {reports.LEADING_FEATURES}) AS features",
        f"get(filter(table, c -> {is_not_target} AND {is_category}), 0) AS category",
        f"get(filter(table, c -> array_contains({text_array(reports.WEEKDAY_NAMES)}, lower(c.name))), 0) AS weekday",
    )


def _build_entry(
    section: str, column: Column, label: Column | str, value: Column
) -> Column:
    entry = struct(lit(section), column["name"], lit(label), value)
    return entry.cast(
        "struct<section: string, column_name: string, label: string, value: double>"
    )


def _histogram(section: str, column: Column, num_bins: int) -> Column:
    counts = arrays.histogram(column["numbers"], num_bins)
    return transform(
        counts, lambda count, index: _build_entry(section, column, index + 1, count)
    )


def _top_value_entries(
    section: str, column: Column, values: Column, limit: int
) -> Column:
    top_values = arrays.top_k_by(
        arrays.frequencies(values), lambda item: item["frequency"], limit
    )
    return transform(
        top_values,
        lambda item: _build_entry(section, column, item["value"], item["frequency"]),
    )


def _metric_entries(
    section: str, columns: Column, metric_fn: arrays.Expression
) -> Column:
    """Build one entry per numeric column, skipping columns whose metric is null."""
    entries = transform(
        columns,
        lambda column: _build_entry(section, column, "", metric_fn(column["numbers"])),
    )
    return F.filter(entries, lambda entry: entry["value"].isNotNull())


def _top_measures(columns: Column, metric_fn: arrays.Expression) -> Column:
    return arrays.top_k_by(
        columns,
        lambda column: F.round(metric_fn(column["numbers"]), TIE_DECIMALS),
        TOP_MEASURES,
    )


def _top_measure_stats() -> Column:
    def mean(values: Column) -> Column:
        return arrays.moments(array_compact(values))["mean"]

    top_by_mean = _top_measures(col("measures"), mean)
    return arrays.bind(
        top_by_mean,
        lambda columns: concat(
            _metric_entries("mean", columns, mean),
            _metric_entries("max", columns, array_max),
        ),
    )


def _target_correlations() -> Column:
    def abs_correlation(values: Column) -> Column:
        return F.abs(arrays.correlation(values, "target.numbers"))

    non_target_measures = expr("filter(measures, c -> c.name != target.name)")
    return _metric_entries(
        "relation", _top_measures(non_target_measures, abs_correlation), abs_correlation
    )


def _correlations() -> Column:
    measures = F.slice("measures", 1, TOP_MEASURES)

    def build_pair_entry(left: Column, right: Column) -> Column:
        return _build_entry(
            "correlation",
            left,
            right["name"],
            arrays.correlation(left["numbers"], right["numbers"]),
        )

    return flatten(
        transform(
            measures,
            lambda left: transform(
                measures, lambda right: build_pair_entry(left, right)
            ),
        )
    )


def _labelled_cell_entries(section: str, columns: Column, labels: Column) -> Column:
    """Build one entry per cell with a non-null label. The final aggregation averages the entries by label."""

    def build_column_entries(column: Column, bound_labels: Column) -> Column:
        return zip_with(
            bound_labels,
            column["numbers"],
            lambda label, value: _build_entry(section, column, label, value),
        )

    entries_by_column = arrays.bind(
        labels,
        lambda bound_labels: transform(
            columns, lambda column: build_column_entries(column, bound_labels)
        ),
    )
    return F.filter(
        flatten(entries_by_column), lambda entry: entry["label"].isNotNull()
    )
