"""Test split invariants, model fits against reference solutions, and model quality on validation data."""

import json
import math
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pandas as pd
import pytest

from gleanery.errors import UnusableTableError
from gleanery.execution import create_local_dataframe, materialize_and_measure
from gleanery.operators.modeling.documents import document_examples, predict_examples
from gleanery.operators.modeling.odds import odds_ratios
from gleanery.operators.modeling.task import require_task
from gleanery.plans import modeling
from gleanery.sources.tables import read_table
from tests.naive import analysis, documents
from tests.support import collect_rows

QUERIES = (
    *(
        "boosted_classification",
        "boosted_regression",
        "compare_regressors",
        "compare_classifiers",
        "random_forest",
    ),
    *(
        "confusion_matrix",
        "linear_regression",
        "logistic_regression",
        "standardize_features",
        "split_train_valid",
    ),
    *("second_order_boosting", "model_run_report"),
)


@pytest.fixture(scope="module")
def result(spark, data_dir):
    """Look up a query's result, sorted by its first column. Queries run concurrently because training mostly waits."""

    def run_query(name):
        pdf = getattr(modeling, name)(spark, data_dir).toPandas()
        return pdf.sort_values(pdf.columns[0], ignore_index=True)

    # The models must also work in a session in which a collection job has observed metrics.
    materialize_and_measure(spark.range(1))
    with ThreadPoolExecutor(4) as pool:
        futures = {name: pool.submit(run_query, name) for name in QUERIES}
        yield lambda name: futures[name].result()


def get_validation_split(pdf):
    return pdf[pdf.split == "valid"]


def r2(labels, predictions):
    return 1 - np.mean((labels - predictions) ** 2) / np.var(labels)


def macro_f1(labels, predictions):
    classes = set(labels) | set(predictions)
    correct = labels[labels == predictions]
    return np.mean(
        [
            2 * sum(correct == c) / (sum(labels == c) + sum(predictions == c))
            for c in classes
        ]
    )


def auc(is_positive, scores):
    return (
        np.sign(
            np.subtract.outer(
                np.array(scores[is_positive]), np.array(scores[~is_positive])
            )
        ).mean()
        + 1
    ) / 2


def assert_is_stratified(labels, is_validation):
    expected_count = math.ceil(3 * len(labels) / 10)
    assert is_validation.sum() == expected_count
    for label in set(labels):
        assert (
            abs(
                is_validation[labels == label].sum()
                - expected_count * np.mean(labels == label)
            )
            < 1
        )


def predict_least_squares(data_dir, pdf):
    design_matrix = np.array(
        [[1, *row["features"]] for row in analysis.prepare_features(data_dir)]
    )
    train_mask = (pdf.split == "train").to_numpy()
    return (
        design_matrix
        @ np.linalg.lstsq(design_matrix[train_mask], pdf.label[train_mask], rcond=None)[
            0
        ]
    )


def test_features_are_standardized_with_training_statistics(result, data_dir):
    scaled = result("standardize_features")
    assert scaled[["row_id", "churn", "split"]].equals(result("split_train_valid"))
    assert_is_stratified(scaled.churn, scaled.split == "valid")
    raw = (
        pd.read_parquet(f"{data_dir}/subscribers.parquet")
        .query("churn in (0, 1)")
        .sort_values("row_id")
    )
    imputed = raw.fillna(raw.median())[scaled.columns[3:]].to_numpy()
    x_train = imputed[scaled.split == "train"]
    np.testing.assert_allclose(
        scaled.iloc[:, 3:], (imputed - x_train.mean(0)) / x_train.std(0), atol=1e-9
    )


def test_logistic_regression_converges_to_optimum(result):
    scaled = result("standardize_features")
    scored = result("logistic_regression")
    features = scaled.iloc[:, 3:].to_numpy()
    train_mask = (scaled.split == "train").to_numpy()
    weights, _ = analysis.fit_logistic(
        features[train_mask], scaled.churn.to_numpy()[train_mask], penalty=1
    )
    np.testing.assert_allclose(
        scored.probability,
        1 / (1 + np.exp(-weights[0] - features @ weights[1:])),
        atol=5e-4,
    )
    assert (scored.prediction == (scored.probability > 0.5)).all()


def test_linear_regression_matches_least_squares(result, data_dir):
    scored = result("linear_regression")
    assert len(get_validation_split(scored)) == math.ceil(3 * len(scored) / 10)
    np.testing.assert_allclose(
        scored.prediction, predict_least_squares(data_dir, scored), atol=1e-6
    )


def test_boosted_regression_outperforms_least_squares(result, data_dir):
    holdout = get_validation_split(
        result("boosted_regression").assign(
            linear=lambda pdf: predict_least_squares(data_dir, pdf)
        )
    )
    assert r2(holdout.label, holdout.prediction) >= max(
        0.65, r2(holdout.label, holdout.linear)
    )


def test_random_forest_meets_auc_and_accuracy_thresholds(result):
    holdout = get_validation_split(result("random_forest"))
    assert auc(holdout.label == 1, holdout.probability) >= 0.85
    assert np.mean(holdout.label == holdout.prediction) >= 0.78


def test_boosted_classification_and_confusion_matrix_meet_accuracy_thresholds(result):
    scored = result("boosted_classification")
    matrix = result("confusion_matrix")
    holdout = get_validation_split(scored)
    assert_is_stratified(scored.label, scored.split == "valid")
    assert np.mean(holdout.label == holdout.prediction) >= 0.85
    assert macro_f1(holdout.label, holdout.prediction) >= 0.7
    assert len(matrix) == scored.label.nunique() ** 2
    assert (
        matrix.groupby("actual").row_count.sum().to_dict()
        == holdout.label.value_counts().to_dict()
    )
    assert matrix.query("actual == predicted").row_count.sum() >= 0.8 * len(holdout)


def test_leaderboards(result):
    regressors = result("compare_regressors")
    classifiers = result("compare_classifiers")
    assert regressors.model.tolist() == ["boosted", "forest", "linear"]
    assert (regressors.valid_r2 >= 0.55).all()
    np.testing.assert_allclose(
        regressors.valid_r2,
        1 - regressors.valid_rmse**2 / regressors.valid_variance,
        atol=1e-4,
    )
    assert regressors.sort_values("rank").valid_r2.is_monotonic_decreasing
    assert classifiers.model.tolist() == ["boosted", "forest", "logistic"]
    assert (classifiers.roc_auc >= 0.7).all()
    assert classifiers.eval("tp + fp + fn + tn == valid_rows").all()
    assert classifiers.band.tolist() == [
        "high" if f1 >= 0.8 else "medium" for f1 in classifiers.valid_f1
    ]


def test_boosted_probabilities_match_recomputed_leaf_weights(result):
    scored = result("second_order_boosting")
    scaled = result("standardize_features")
    assert scored[["row_id", "split"]].equals(scaled[["row_id", "split"]])
    train_mask = (scored.split == "train").to_numpy()
    labels = scored.label.to_numpy()
    log_odds = np.full(
        len(labels),
        math.log(labels[train_mask].mean() / (1 - labels[train_mask].mean())),
    )
    for leaf_ids in np.stack(scored.leaves, axis=1):
        probabilities = 1 / (1 + np.exp(-log_odds))
        gradient_sums = np.bincount(leaf_ids, train_mask * (probabilities - labels))
        hessian_sums = np.bincount(
            leaf_ids, train_mask * probabilities * (1 - probabilities)
        )
        assert leaf_ids.max() < 16 and hessian_sums[leaf_ids].min() >= 1
        log_odds -= 0.3 * (gradient_sums / (hessian_sums + 1))[leaf_ids]
    np.testing.assert_allclose(
        scored.probability, 1 / (1 + np.exp(-log_odds)), atol=1e-7
    )
    assert (
        len(scored.leaves[0]) == 80
        and auc(labels[~train_mask] == 1, scored.probability[~train_mask]) >= 0.7
    )


def test_run_report_reproduces_best_model_score(result):
    report = result("model_run_report")
    run = report.iloc[0]
    samples = report.loc[report.index.repeat(report.row_count)]
    scores = {model: run[f"{model}_f1"] for model in ("boosted", "forest", "logistic")}
    assert len(report) == 4 and len(samples) == run.valid_rows
    assert report.class_rows.sum() == 2 * (run.train_rows + run.valid_rows)
    assert run.best_model == max(scores, key=scores.get)
    assert (
        round(macro_f1(samples.actual, samples.predicted), 4)
        == scores[run.best_model]
        >= 0.78
    )
    assert list(zip(run.feature_columns, run.feature_kinds))[:2] == [
        ("age", "numeric"),
        ("sex", "categorical"),
    ]


@pytest.mark.parametrize(
    ("rows", "target", "verdict"),
    [
        (9, "id", "too_few_rows"),
        (30, "1", "one_value"),
        (30, "string(id % 16)", "too_many"),
        (19, "id = 0", "rare_class"),
    ],
)
def test_rejects_unusable_targets(spark, rows, target, verdict):
    with pytest.raises(UnusableTableError, match=verdict):
        require_task(spark.range(rows).selectExpr(f"{target} AS y"), "y")


@pytest.mark.parametrize(
    ("rows", "outcome", "second"),
    [
        (19, "id % 2", "id % 3"),
        (50, "1", "id % 3"),
        (50, "int(id > 24)", "id % 3"),
        (50, "id % 2", "2 * id"),
    ],
    ids=["too few rows", "one class", "separable", "collinear"],
)
def test_odds_ratios_are_empty_for_degenerate_data(spark, rows, outcome, second):
    df = spark.range(rows).selectExpr(f"{outcome} AS y", "id AS a", f"{second} AS b")
    assert odds_ratios(df, "y", ["a", "b"]).count() == 0


def test_constant_feature_does_not_affect_other_odds_ratios(spark):
    df = spark.range(60).selectExpr(
        "int(id % 3 = 0 OR id > 40) AS y", "id AS a", "7 AS b"
    )
    baseline, actual = (
        collect_rows(odds_ratios(df, "y", columns).orderBy("rank"))
        for columns in (["a"], ["b", "a"])
    )
    assert actual[0] == baseline[0] and [
        actual[1][name] for name in ("odds_ratio", "p_value", "std_error")
    ] == [1, 1, 0]


def test_document_models_learn_synthetic_signal_without_label_leakage(spark):
    features = np.random.default_rng(3).normal(size=(400, 4))
    signal = features[:, 0] + 2 * np.abs(features[:, 1])
    train_mask = np.arange(400) < 280
    targets = {
        n_classes: (
            pd.qcut(signal, n_classes, labels=False).astype(float)
            if n_classes
            else signal
        )
        for n_classes in (0, 2, 3)
    }
    base_row = {"features": features.T.tolist(), "is_training": train_mask.tolist()}
    rows = [
        dict(
            base_row,
            document_id=n_classes + offset,
            classes=list(map(str, range(n_classes))) or None,
            labels=y.tolist(),
        )
        for n_classes, labels in targets.items()
        for offset, y in ((0, labels), (10, np.where(train_mask, labels, 0.0)))
    ]
    rows.append(rows[0] | {"document_id": 99, "features": [[math.inf] * 400]})
    schema = """document_id long, classes array<string>, features array<array<double>>, labels array<double>,
        is_training array<boolean>"""
    scored = (
        predict_examples(create_local_dataframe(spark, rows, schema))
        .toPandas()
        .sort_values("row")
    )
    fits = {
        key: group
        for key, group in scored.replace("logistic", "linear").groupby(
            ["document_id", "model"]
        )
    }

    assert 99 not in set(scored.document_id)
    for n_classes, labels in targets.items():
        scores = {}
        for model in ("linear", "forest", "boosted"):
            predictions = fits[n_classes, model].prediction.to_numpy()
            scores[model] = (macro_f1 if n_classes else r2)(
                labels[~train_mask], predictions[~train_mask]
            )
            np.testing.assert_allclose(
                fits[n_classes + 10, model].prediction, predictions, atol=1e-9
            )
        assert min(scores["forest"], scores["boosted"]) > max(
            0.75, scores["linear"] + 0.1
        ), (n_classes, scores)
    weights, _ = analysis.fit_logistic(
        features[train_mask], targets[2][train_mask], penalty=1
    )
    probabilities = 1 / (1 + np.exp(-weights[0] - features @ weights[1:]))
    np.testing.assert_allclose(fits[2, "linear"].estimate, probabilities, atol=1e-6)


def test_documents_are_split_and_scaled_like_large_tables(spark, data_dir):
    examples = collect_rows(
        document_examples(read_table(spark, data_dir, "library_docs"))
    )
    valid_tasks = {
        row["document_id"]: row
        for row in documents.infer_task(data_dir)
        if row["verdict"] == "ok"
    }
    assert {row["document_id"] for row in examples} == set(valid_tasks)
    for row in examples:
        labels = np.array(row["labels"])
        train_mask = np.array(row["is_training"])
        assert len(set(labels)) == valid_tasks[row["document_id"]]["distinct_values"]
        assert_is_stratified(labels * bool(row["classes"]), ~train_mask)
        for values in map(np.array, row["features"]):
            is_encoded = set(values) == set(range(len(set(values))))
            assert is_encoded or (
                abs(values[train_mask].mean()) < 1e-9
                and values[train_mask].std().round(9) in (0, 1)
            )
