"""Test the options, reports and input validation of jobs that process a single large table."""

import datetime

import pytest

from gleanery.errors import UnusableTableError
from gleanery.jobs import tables
from gleanery.operators.cleaning.missing_rules import MissingValueRules
from gleanery.operators.cleaning.missing_values import plan_cleaning
from gleanery.operators.exploration.comparisons import means_by_target
from gleanery.operators.profiling.columns import classify_columns
from gleanery.sources.csv_files import read_csv_table
from gleanery.sources.tables import read_table
from tests.naive import analysis
from tests.support import assert_same_rows, collect_rows, collect_column


@pytest.fixture
def gappy(spark):
    return spark.range(10).selectExpr(
        "id AS row_id",
        "if(id = 0, null, id) AS `net.value`",
        "if(id < 5, null, id > 5) AS `is open`",
        "CASE WHEN id = 3 THEN 'soon' WHEN id > 1 THEN '01/1' || string(id) || '/2024' END AS day",
        "double('nan') AS void",
    )


def read(spark, output_dir, name):
    return spark.read.parquet(str(output_dir / name))


def test_cleaning_writes_reports_alongside_table(spark, gappy, tmp_path):
    cleaned_df = tables.clean_missing_values(gappy, str(tmp_path), target="net.value")
    assert cleaned_df.dtypes == [
        ("row_id", "bigint"),
        ("net.value", "bigint"),
        ("is open", "boolean"),
        ("day", "timestamp_ntz"),
    ]
    assert [
        timestamp.day for timestamp in collect_column(cleaned_df, "day", "row_id")
    ] == [12, 12, 12, *range(14, 20)]
    expected_actions = [
        "drop_rows",
        "drop_column",
        "fill_categorical_mode",
        "datetime_ffill_bfill",
    ]
    assert (
        collect_column(read(spark, tmp_path, "actions"), "action", "step")
        == expected_actions
    )
    summary = sorted(map(tuple, read(spark, tmp_path, "summary").collect()))
    assert summary == [("columns", 4, 3), ("null_cells", 18, 0), ("rows", 10, 9)]
    assert tuple(
        read(spark, tmp_path, "column_nulls").filter("column_name = 'void'").first()
    ) == (
        "void",
        10,
        1.0,
        None,
        None,
    )


def test_cleaning_rules_are_configurable(gappy):
    plan = plan_cleaning(
        gappy,
        rules=MissingValueRules(
            drop_threshold=0.5, fill_dates=False, identifier_keywords=("net",)
        ),
    )
    assert {step.column_name: step.action for step in plan.steps} == {
        "net.value": "fill_identifier_unknown",
        "is open": "drop_column",
        "day": "datetime_parse_only",
        "void": "drop_column",
    }
    assert collect_column(plan.apply(), "day", "row_id")[:4] == [
        None,
        None,
        datetime.datetime(2024, 1, 12),
        None,
    ]
    assert plan.nulls_after == {"net.value": 0, "day": 3}


@pytest.mark.parametrize(
    "options", [{"target": "absent"}, {"required_columns": ["Day"]}, {"target": "void"}]
)
def test_cleaning_rejects_unusable_table_without_writing_output(
    gappy, tmp_path, options
):
    with pytest.raises(UnusableTableError):
        tables.clean_missing_values(gappy, str(tmp_path), **options)
    assert not list(tmp_path.iterdir())


def test_preprocessing_writes_csv_and_a_summary(spark, tmp_path):
    rows = [
        (1, 40, 0, 1, 1),
        (2, 40, 0, 1, 1),
        (3, None, 200, 2, 0),
        (4, 60, 301, 3, 0),
    ]
    exams_df = spark.createDataFrame(
        rows, ["Line No", " Age ", "Cholesterol", "Max HR", "HeartDisease"]
    )
    processed_df = tables.preprocess_table(exams_df, str(tmp_path), order_by="Line No")
    assert collect_column(processed_df, "cholesterol", "line_no") == [250.5, 200, 301]
    assert_same_rows(
        collect_rows(read_csv_table(spark, str(tmp_path / "processed"))),
        collect_rows(processed_df),
    )
    summary = {
        metric: (before, after)
        for metric, before, after in read(spark, tmp_path, "summary").collect()
    }
    assert (
        summary.items()
        >= {
            "rows": (4, 3),
            "null_cells": (1, 0),
            "zeros in cholesterol": (1, 0),
        }.items()
    )


def test_explores_table_with_categorical_target_and_no_dates(spark, tmp_path):
    df = spark.range(60).selectExpr(
        "id % 7 AS `size (m.)`",
        "id % 11 AS value",
        "if(id % 2 = 0, 'yes', 'no') AS label",
    )
    report_df = tables.explore_table(df, str(tmp_path))
    section_counts = dict(report_df.groupBy("section").count().collect())
    assert section_counts == {
        "histogram": 36,
        "target": 2,
        "outliers": 2,
        "relation": 4,
        "mean": 2,
        "max": 2,
        "correlation": 4,
    }
    assert (
        read(spark, tmp_path, "target_candidates")
        .filter("rank = 1")
        .first()
        .column_name
        == "label"
    )
    assert read(spark, tmp_path, "feature_boxes").count() == 2


def test_explores_table_without_target_or_numeric_columns(spark, tmp_path):
    report_df = tables.explore_table(
        spark.range(5).selectExpr("'same' AS text"), str(tmp_path)
    )
    assert [tuple(row) for row in report_df.collect()] == [
        ("category", "text", "same", 5)
    ]
    assert read(spark, tmp_path, "column_roles").first().role == "constant"


def test_column_role_can_be_overridden(spark):
    df = spark.range(21).selectExpr("id * 1.5D AS price", "id * 2.5D AS weight")
    profile_df = classify_columns(df, overrides={"price": "numeric"}).profile
    assert collect_column(profile_df, "role", "position") == ["numeric", "identifier"]


@pytest.mark.parametrize(("classes", "expected"), [(12, 12), (13, 0)])
def test_means_by_target_skips_high_cardinality_targets(spark, classes, expected):
    assert (
        means_by_target(
            spark.range(classes).selectExpr("id AS kind", "id AS x"), "kind", ["x"]
        ).count()
        == expected
    )


def test_exploration_handles_name_collisions_with_internal_columns(spark, tmp_path):
    expressions = [
        "id % 7",
        "id % 11 * 1.5",
        "id % 5",
        "string(id % 3) || 'x'",
        "id % 2",
    ]

    def build_report(subdir, column_names):
        df = (
            spark.range(90)
            .selectExpr("id AS row_id", *expressions)
            .toDF("row_id", *column_names)
        )
        name_mapping = dict(zip(column_names, "abcde"))
        report_df = tables.explore_table(df, str(tmp_path / subdir))
        return collect_rows(
            report_df.replace(name_mapping, subset=["column_name", "label"])
        )

    assert_same_rows(
        build_report("odd", ["row_count", "column_name", "count", "section", "bin"]),
        build_report("plain", "abcde"),
    )


def test_exploration_writes_domain_report_for_churn_table(spark, odd_dir, tmp_path):
    subscribers_df = read_table(spark, odd_dir, "subscribers").withColumnRenamed(
        "monthly_charge", "Monthly Charge"
    )
    tables.explore_table(subscribers_df, str(tmp_path))
    report_df = spark.read.parquet(str(tmp_path / "subject_report"))
    assert_same_rows(collect_rows(report_df), analysis.churn_eda_report(odd_dir))
