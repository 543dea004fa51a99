"""Queries that profile the station readings and the catalog's CSV documents."""

from pyspark.sql import DataFrame, SparkSession

from gleanery.execution import repartition_if_small
from gleanery.functions.columns import ROW_ID
from gleanery.operators.profiling import audits, columns, documents, missing, statistics
from gleanery.sources.tables import read_table


def _readings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "station_readings").drop(ROW_ID)


def _classified_readings(spark: SparkSession, data_dir: str) -> columns.Classification:
    readings = repartition_if_small(
        read_table(spark, data_dir, "station_readings"), light_work=True
    )
    return columns.classify_columns(readings.drop(ROW_ID))


def _documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return repartition_if_small(read_table(spark, data_dir, "library_docs"))


def missing_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute missing-value statistics for each column of the readings, and rank the five least complete."""
    return missing.missing_stats(_readings(spark, data_dir))


def classify_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the kind and role of each column of the readings after parsing numbers and dates."""
    profile = _classified_readings(spark, data_dir).profile
    return profile.select(
        "column_name", "position", "kind", "role", "null_count", "distinct_count"
    )


def recommend_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend columns of the readings as prediction targets."""
    return columns.recommend_targets(_classified_readings(spark, data_dir).profile)


def table_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the readings in one row: size, column kinds, missing-value rate and date range."""
    classification = _classified_readings(spark, data_dir)
    return statistics.table_overview(
        classification.conversions.apply(_readings(spark, data_dir)),
        classification.profile,
    )


def describe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact summary statistics for each column of the readings."""
    return statistics.describe_table(_readings(spark, data_dir))


def approx_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct counts and quartiles for each column of the readings."""
    return statistics.approximate_profile(_readings(spark, data_dir))


def expand_csv_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each parseable CSV document into its cells."""
    return documents.expand_csv_documents(_documents(spark, data_dir))


def profile_csv_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each parseable CSV document: size, column kinds, missing values, date range and top target candidate."""
    return documents.profile_csv_documents(_documents(spark, data_dir))


def classify_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer column roles and rank the recommended targets for each parseable CSV document."""
    return documents.classify_csv_columns(_documents(spark, data_dir))


def audit_csv_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each parseable CSV document for missing values, invalid zeros, duplicates and outliers."""
    return audits.audit_csv_documents(_documents(spark, data_dir))


def audit_csv_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each parseable CSV document's data quality issues before and after cleaning."""
    return audits.audit_csv_cleaning(_documents(spark, data_dir))


def worst_csv_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten columns with the most missing values in each parseable CSV document."""
    return audits.worst_csv_columns(_documents(spark, data_dir))


def explain_target_candidates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explain why each CSV document's prediction targets are recommended."""
    return documents.explain_target_candidates(_documents(spark, data_dir))


def detect_domain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the subject domain of each parseable CSV document."""
    return documents.detect_domain(_documents(spark, data_dir))
