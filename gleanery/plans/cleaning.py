"""Queries that clean the large analysis tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from gleanery.execution import new_staging_path
from gleanery.functions.columns import ROW_ID, lookup_setting, melt
from gleanery.jobs import tables
from gleanery.operators.cleaning import date_gaps, duplicates, encoding, outliers
from gleanery.operators.cleaning.coercion import infer_conversions
from gleanery.operators.exploration.domains import DOMAIN_CONFIGS
from gleanery.sources.tables import read_table

# Maps each one-hot encoded feature to its baseline category, which is encoded as all zeros.
SUBSCRIBER_BASELINES = DOMAIN_CONFIGS["churn"].baselines

# Guaranteed output columns of the cleaned readings, filled with nulls if dropped. Excludes the two sparse columns.
CLEANED_READINGS_SCHEMA = """
    row_id bigint, observed_at timestamp_ntz, report_no string, station_code string, region_name string,
    day_of_week double, temperature double, humidity string, wind_speed double, precipitation double, pressure double,
    visibility string, cloud_cover string, ground_temp double, inspected_on timestamp_ntz, unit_system string,
    sky string, dust_value double"""


def coerce_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse numeric values from the readings' string columns."""
    readings = read_table(spark, data_dir, "station_readings")
    conversions = infer_conversions(readings)
    return melt(
        conversions.apply(readings), conversions.numbers, [ROW_ID], "double"
    ).withColumnRenamed("value", "number_value")


def coerce_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse dates from the readings' string columns and report each column's date format."""
    readings = read_table(spark, data_dir, "station_readings")
    conversions = infer_conversions(readings)
    return melt(
        conversions.apply(readings), list(conversions.dates), [ROW_ID], "timestamp_ntz"
    ).select(
        ROW_ID,
        "column_name",
        lookup_setting(conversions.dates).cast("string").alias("layout"),
        col("value").alias("time_value"),
    )


def drop_duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the readings and count the duplicates removed for each retained row."""
    return duplicates.drop_duplicate_rows(
        read_table(spark, data_dir, "station_readings"), count_as="removed"
    )


def fill_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill missing reading timestamps from the nearest neighbour in row order."""
    filled = date_gaps.fill_dates(
        read_table(spark, data_dir, "station_readings"), "observed_at"
    )
    return filled.select(ROW_ID, "filled_at", "filled_from")


def cleaning_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the actions that the missing-value job applies to each column of the readings, in order."""
    readings = read_table(spark, data_dir, "station_readings")
    return tables.report_missing_values(
        readings, new_staging_path(spark, "cleaning-report"), target="dust_value"
    )


def clean_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop readings without a dust value, drop sparse columns and impute the remaining missing values."""
    readings = read_table(spark, data_dir, "station_readings")
    cleaned = tables.clean_missing_values(
        readings, new_staging_path(spark, "cleaned-readings"), target="dust_value"
    )
    schema = StructType.fromDDL(CLEANED_READINGS_SCHEMA)
    missing = {
        field.name: lit(None).cast(field.dataType)
        for field in schema
        if field.name not in cleaned.columns
    }
    return cleaned.withColumns(missing).select(schema.names)


def basic_preprocess(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the heart exams and impute sentinel zeros and missing values."""
    return tables.preprocess_table(
        read_table(spark, data_dir, "heart_exams"),
        new_staging_path(spark, "processed-exams"),
    )


def preprocess_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues in the heart exams before and after cleaning."""
    return tables.audit_table(
        read_table(spark, data_dir, "heart_exams"),
        new_staging_path(spark, "audited-exams"),
    )


def clip_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clip four subscriber measures to outlier bounds computed from exact quartiles."""
    columns = [
        "monthly_charge",
        "customer_support_calls",
        "contract_length",
        "data_usage",
    ]
    return outliers.clip_outliers(
        read_table(spark, data_dir, "subscribers").select(ROW_ID, *columns), columns
    )


def approx_impute_and_clip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute and clip the continuous subscriber measures using approximate quartiles."""
    columns = ["internet_usage", "monthly_charge", "data_usage"]
    return outliers.impute_and_clip_cells(
        read_table(spark, data_dir, "subscribers"), columns, exact=False
    )


def factorize_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode four string columns of the readings in order of first appearance."""
    columns = ["station_code", "region_name", "remark", "sky"]
    return encoding.factorize(
        read_table(spark, data_dir, "station_readings").select(ROW_ID, *columns),
        columns,
    )


def decode_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each subscriber's payment method and region from one-hot columns."""
    decoded = encoding.decode_one_hot(
        read_table(spark, data_dir, "subscribers"), SUBSCRIBER_BASELINES
    )
    return decoded.select(ROW_ID, *SUBSCRIBER_BASELINES)
