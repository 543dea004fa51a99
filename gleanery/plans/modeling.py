"""Queries that predict dust levels, sky conditions, churn and heart disease, and model the catalog's tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from gleanery.execution import (
    create_local_dataframe,
    new_staging_path,
    repartition_if_small,
)
from gleanery.functions.columns import ROW_ID, columns_except
from gleanery.jobs import modeling, tables
from gleanery.operators.modeling import estimators, metrics, odds, task
from gleanery.operators.modeling.estimators import Examples
from gleanery.operators.modeling.features import SPLIT, Features
from gleanery.plans.exploration import CHURN
from gleanery.plans.workspace import create_warehouse
from gleanery.sources.tables import read_table


def _binary_features(
    spark: SparkSession, data_dir: str, table: str, outcome: str
) -> Features:
    return Features.of_all_columns(
        read_table(spark, data_dir, table).filter(col(outcome).isin(0, 1)), outcome
    )


def _churn_features(spark: SparkSession, data_dir: str) -> Features:
    return _binary_features(spark, data_dir, "subscribers", "churn")


def _weather_features(spark: SparkSession, data_dir: str, target: str) -> Features:
    return Features.by_role(read_table(spark, data_dir, "station_readings"), target)


def _dust_examples(spark: SparkSession, data_dir: str) -> Examples:
    features = (
        _weather_features(spark, data_dir, "dust_value").split(stratify=False).encode()
    )
    return Examples.of(features, has_classes=False)


def infer_task(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each CSV document's prediction task and whether it is suitable for modeling."""
    return task.judge_documents(
        repartition_if_small(read_table(spark, data_dir, "library_docs"))
    )


def prepare_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the readings to a numeric feature matrix for predicting dust levels."""
    readings = read_table(spark, data_dir, "station_readings")
    return tables.prepare_features(
        readings, new_staging_path(spark, "features"), target="dust_value"
    )


def split_train_valid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split subscribers 70/30 into training and validation sets, stratified by churn."""
    return (
        _churn_features(spark, data_dir)
        .split(stratify=True)
        .rows.selectExpr(ROW_ID, "churn", f"{SPLIT} AS split")
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Standardize subscriber features to z-scores using training set statistics."""
    features = (
        _churn_features(spark, data_dir).split(stratify=True).encode().standardize()
    )
    return features.rows.selectExpr(
        ROW_ID, "churn", f"{SPLIT} AS split", *features.names
    )


def linear_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's dust level with least squares regression."""
    return estimators.linear_regression(_dust_examples(spark, data_dir))


def boosted_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's dust level with boosted trees."""
    return estimators.boosted_regression(_dust_examples(spark, data_dir))


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each subscriber's churn probability with regularized logistic regression."""
    features = (
        _churn_features(spark, data_dir).split(stratify=True).encode().standardize()
    )
    return estimators.logistic_regression(
        Examples.of(features, has_classes=True, known_classes=(0, 1))
    )


def random_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each patient's probability of heart disease with a random forest."""
    features = (
        _binary_features(spark, data_dir, "heart_exams", "heartdisease")
        .split(stratify=True)
        .encode()
    )
    return estimators.forest_classification(
        Examples.of(features, has_classes=True, known_classes=(0, 1))
    )


def boosted_classification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each reading's sky condition with boosted trees."""
    features = _weather_features(spark, data_dir, "sky").split(stratify=True).encode()
    return estimators.boosted_classification(
        Examples.of(features, has_classes=True)
    ).drop("probability")


def second_order_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return boosted-tree churn probabilities and leaf indices, or no rows unless the training set has both classes."""
    features = _churn_features(spark, data_dir).split(stratify=True)
    empty_df = create_local_dataframe(
        spark,
        [],
        "row_id bigint, split string, label int, leaves array<int>, probability double",
    )
    if features.training_rows.select("churn").distinct().count() < 2:
        return empty_df
    examples = Examples.of(features.encode().standardize(), has_classes=True)
    return estimators.boosted_classification(examples, with_leaves=True).select(
        empty_df.columns
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the validation confusion matrix for a multinomial logistic model of sky conditions."""
    features = (
        _weather_features(spark, data_dir, "sky")
        .split(stratify=True)
        .encode()
        .standardize()
    )
    examples = Examples.of(features, has_classes=True)
    return metrics.confusion_matrix(
        estimators.logistic_regression(examples), examples.classes
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the univariate ROC AUC of each subscriber column as a predictor of churn."""
    subscribers = read_table(spark, data_dir, "subscribers")
    return metrics.column_auc(
        subscribers, "churn", columns_except(subscribers, ROW_ID, "churn")
    )


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn odds ratios for age, calls and monthly charge."""
    return odds.odds_ratios(
        read_table(spark, data_dir, "subscribers"), CHURN.outcome, CHURN.measures
    )


def compare_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three churn classifiers and return their leaderboard."""
    leaderboard = modeling.model_table(
        create_warehouse(spark, data_dir),
        _churn_features(spark, data_dir),
        "subscribers",
    )
    return leaderboard.selectExpr(
        *("model", "rank", "train_rows", "valid_rows", "tp", "fp", "fn", "tn"),
        *(
            "train_score AS train_f1",
            "valid_score AS valid_f1",
            "accuracy",
            "macro_precision",
            "macro_recall",
        ),
        *("roc_auc", "band"),
    )


def compare_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train three dust level regressors and return their leaderboard."""
    features = _weather_features(spark, data_dir, "dust_value")
    return modeling.model_table(
        create_warehouse(spark, data_dir), features, "station_readings"
    ).selectExpr(
        *(
            "model",
            "rank",
            "train_rows",
            "valid_rows",
            "train_score AS train_r2",
            "valid_score AS valid_r2",
        ),
        *("valid_rmse", "valid_variance", "band"),
    )


def model_run_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare three heart disease models, and return the logged run with the best model's confusion matrix."""
    warehouse = create_warehouse(spark, data_dir)
    exams = read_table(spark, data_dir, "heart_exams")
    modeling.model_table(
        warehouse, Features.by_role(exams, "heartdisease"), "heart_exams"
    )
    return metrics.run_report(warehouse.read("model_results")).selectExpr(
        *("actual", "predicted", "row_count", "class_rows", "train_rows", "valid_rows"),
        *("feature_columns", "feature_kinds", "is_imbalanced"),
        *(
            f"scores['{model}'] AS {model}_f1"
            for model in ("logistic", "forest", "boosted")
        ),
        "best_model",
    )


def model_csv_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best of three models, with all metrics, for each CSV document suitable for modeling."""
    return modeling.model_csv_documents(
        create_warehouse(spark, data_dir, "library_docs")
    ).drop("dataset")
