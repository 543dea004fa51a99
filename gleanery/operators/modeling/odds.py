"""Estimate per-feature odds ratios for a binary outcome."""

import math
from collections.abc import Sequence

from pyspark.errors import UnsupportedOperationException
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col

from gleanery.execution import create_local_dataframe, materialize
from gleanery.functions.columns import column, quoted
from gleanery.operators.modeling.metrics import DECIMALS

MIN_ROWS = 20
SIGNIFICANCE_LEVEL = 0.05
# Newton's method converges in well under ten steps; it only hits this limit under perfect separation.
MAX_ITERATIONS = 25

_ODDS_RATIO_SCHEMA = """
    feature string, coefficient double, odds_ratio double, std_error double, p_value double,
    is_significant boolean, rank int"""


def odds_ratios(df: DataFrame, outcome: str, features: Sequence[str]) -> DataFrame:
    """Fit an unpenalised logistic regression on z-scores and return one row per feature, ranked by Wald p-value.

    Only complete rows are used. The result is empty if there are too few rows, only one class, or no optimum. Constant
    features are excluded from the fit and get an odds ratio of 1, a p-value of 1 and a standard error of 0.
    """
    aliases = [f"x{i}" for i in range(len(features))]
    casts = (
        f"double({quoted(name)}) AS {alias}" for name, alias in zip(features, aliases)
    )
    rows = (
        df.filter(column(outcome).isin(0, 1))
        .selectExpr(f"double({quoted(outcome)}) AS label", *casts)
        .dropna()
    )
    results = [
        _build_odds_ratio_row(name, *estimate)
        for name, estimate in zip(features, _fit_coefficients(rows, aliases))
    ]
    ranked = enumerate(sorted(results, key=lambda result: result["p_value"]), start=1)
    return create_local_dataframe(
        df.sparkSession,
        (result | {"rank": rank} for rank, result in ranked),
        _ODDS_RATIO_SCHEMA,
    )


def _fit_coefficients(
    rows: DataFrame, features: list[str]
) -> list[tuple[float, float]]:
    """Return each feature's coefficient and standard error, or an empty list if there is no unique optimum."""
    aggs = (
        f"struct(avg({x}) AS mean, stddev_pop({x}) AS scale, min({x}) = max({x}) AS is_constant)"
        for x in features
    )
    count, has_both_classes, *feature_stats = rows.selectExpr(
        "count(*)", "min(label) < max(label)", *aggs
    ).first()
    if count < MIN_ROWS or not has_both_classes:
        return []
    estimates = dict.fromkeys(features, (0.0, 0.0))
    non_constant = {
        name: stats
        for name, stats in zip(features, feature_stats)
        if not stats.is_constant
    }
    if not non_constant:
        return list(estimates.values())
    z_scores = array(
        *(
            (col(name) - stats.mean) / stats.scale
            for name, stats in non_constant.items()
        )
    )
    examples = materialize(
        rows.select("label", array_to_vector(z_scores).alias("features"))
    )
    model = GeneralizedLinearRegression(
        family="binomial", maxIter=MAX_ITERATIONS, tol=1e-9
    ).fit(examples)
    if model.summary.numIterations >= MAX_ITERATIONS:
        return []
    try:
        fitted = zip(
            model.coefficients.toArray().tolist(),
            model.summary.coefficientStandardErrors,
        )
    except UnsupportedOperationException:
        # MLlib does not provide standard errors when features are collinear.
        return []
    return list((estimates | dict(zip(non_constant, fitted))).values())


def wald_probability(coefficient: float, std_error: float | None) -> float:
    """Return the two-sided Wald p-value for the null hypothesis that the coefficient is 0."""
    return (
        math.erfc(abs(coefficient / std_error) / math.sqrt(2)) if coefficient else 1.0
    )


def _build_odds_ratio_row(feature: str, coefficient: float, std_error: float) -> dict:
    p_value = wald_probability(coefficient, std_error)
    return {
        "feature": feature,
        "coefficient": coefficient,
        "odds_ratio": math.exp(coefficient),
        "std_error": std_error,
        "p_value": round(p_value, DECIMALS),
        "is_significant": p_value < SIGNIFICANCE_LEVEL,
    }
