"""Exploratory data analysis (EDA) queries on the readings, subscribers and heart exams."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.execution import new_staging_path, repartition_if_small
from gleanery.jobs.tables import explore_table
from gleanery.operators.cleaning import outliers
from gleanery.operators.cleaning.coercion import Conversions, coerce_types
from gleanery.operators.cleaning.encoding import decode_one_hot
from gleanery.operators.cleaning.imputation import as_category, sentinels_to_null
from gleanery.operators.exploration import (
    comparisons,
    correlation,
    distributions,
    documents,
    measures,
    reports,
    trends,
)
from gleanery.operators.exploration.domains import DOMAIN_CONFIGS, domain_reports
from gleanery.sources.tables import read_table

LEADING_MEASURES = ["temperature", "humidity", "wind_speed"]
LEADING_FEATURES = [*LEADING_MEASURES, "precipitation"]
CHURN = DOMAIN_CONFIGS["churn"]
HEART = DOMAIN_CONFIGS["heart"]


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings")


def _read_exams_without_sentinels(spark: SparkSession, data_dir: str) -> DataFrame:
    return sentinels_to_null(
        read_table(spark, data_dir, "heart_exams"), HEART.unmeasured_zeros
    )


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per class for the three classification targets and flag class imbalance."""
    tables = {
        "churn": "subscribers",
        "heartdisease": "heart_exams",
        "sky": "station_readings",
    }
    return distributions.class_balance(
        {target: read_table(spark, data_dir, name) for target, name in tables.items()}
    )


def measure_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute histograms of dust and the main weather measures."""
    bins = {"dust_value": distributions.TARGET_BINS} | dict.fromkeys(
        LEADING_FEATURES, distributions.FEATURE_BINS
    )
    return distributions.histograms(_readings(spark, data_dir), bins)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of four exam measures for patients with and without heart disease."""
    return distributions.box_stats(
        _read_exams_without_sentinels(spark, data_dir),
        HEART.measures,
        by="heartdisease",
    )


def outlier_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count outliers in the main weather measures."""
    return outliers.outlier_counts(_readings(spark, data_dir), LEADING_FEATURES)


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent sky conditions, regions and stations."""
    categories = {name: as_category(name) for name in ("region_name", "station_code")}
    limits = {"sky": distributions.TOP_TARGET_VALUES} | dict.fromkeys(
        categories, distributions.TOP_CATEGORY_VALUES
    )
    return distributions.top_values(
        _readings(spark, data_dir).withColumns(categories), limits
    )


def rate_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the values of two categorical exam features by heart disease rate."""
    return comparisons.rate_by_category(
        read_table(spark, data_dir, "heart_exams"), HEART.categories, "heartdisease"
    )


def means_by_target(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the main weather measures by sky condition."""
    return comparisons.means_by_target(
        _readings(spark, data_dir), "sky", LEADING_MEASURES
    )


def weekday_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average the main weather measures by day of week and flag the warmest day."""
    return comparisons.weekday_means(
        _readings(spark, data_dir), "day_of_week", LEADING_MEASURES
    )


def daily_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily means of the main weather measures."""
    return trends.daily_trend(
        _readings(spark, data_dir), "observed_at", LEADING_MEASURES
    )


def trend_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the main weather measures by day-to-day volatility."""
    return trends.trend_volatility(
        _readings(spark, data_dir), "observed_at", LEADING_MEASURES
    )


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the first eight weather measures."""
    conversions = Conversions(numbers=["visibility", "cloud_cover"], dates={})
    columns = [*LEADING_FEATURES, "pressure", "snow_depth", *conversions.numbers]
    return correlation.correlation_matrix(
        conversions.apply(_readings(spark, data_dir)), columns
    )


def top_numeric_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight measures of the readings with the largest means."""
    typed = coerce_types(_readings(spark, data_dir))
    return measures.top_numeric_columns(typed, measures.measure_columns(typed))


def top_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the eight measures most strongly correlated with dust."""
    typed = coerce_types(_readings(spark, data_dir))
    return correlation.top_target_correlations(
        typed, "dust_value", measures.measure_columns(typed)
    )


def eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the EDA report data for the readings, selecting columns by role."""
    return explore_table(
        _readings(spark, data_dir), new_staging_path(spark, "exploration")
    )


def explore_csv_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the EDA report data for every readable CSV document in the catalog."""
    return documents.explore_csv_documents(
        repartition_if_small(read_table(spark, data_dir, "library_docs"))
    )


def churn_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn report: class counts, distributions, rates by group, correlations and odds ratios."""
    subscribers = decode_one_hot(
        read_table(spark, data_dir, "subscribers"), CHURN.baselines
    )
    return reports.outcome_report(
        subscribers, "churn", CHURN.measures, CHURN.categories
    )


def heart_eda_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the heart disease report: class counts, distributions, rates by group, correlations and odds ratios."""
    return reports.outcome_report(
        _read_exams_without_sentinels(spark, data_dir),
        "heartdisease",
        HEART.measures,
        HEART.categories,
    )


def domain_eda_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the churn or heart disease report for every CSV document in the catalog that matches either domain."""
    return domain_reports(
        repartition_if_small(read_table(spark, data_dir, "library_docs"))
    )


def csv_box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics for the measures in every readable CSV document."""
    return documents.csv_box_stats(
        repartition_if_small(read_table(spark, data_dir, "library_docs"))
    )
