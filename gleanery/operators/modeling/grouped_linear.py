"""Fit one linear or logistic regression per group, sharing each pass over the data among all groups.

Each pass aggregates every group's moment matrix and takes one Newton step. A group can span partitions, so its size
is not limited. Least squares converges in one step. Small groups run all their iterations in a single task instead,
so their rows are shuffled only once.
"""

from functools import reduce

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_repeat, expr, lit, size

from gleanery.execution import (
    limit_arrow_batch_size,
    broadcast_if_small,
    materialize,
    materialize_statistics,
)
from gleanery.functions.batched import map_rows

# Newton's method converges in well under ten steps; it only hits this limit under quasi-complete separation.
MAX_STEPS = 25
TOLERANCE = 1e-7
# A group is fitted in a single task if its rows contribute at most this many terms to its moment matrix.
TERMS_IN_ONE_TASK = 250_000

LINEAR_SCORE = "aggregate(zip_with(x, weights, (value, weight) -> value * weight), 0D, (sum, term) -> sum + term)"
_STEP_SCHEMA = (
    "struct<weights: array<double>, std_errors: array<double>, is_done: boolean>"
)


def _newton_step(
    moments: list[float], weights: list[float], is_logistic: bool, penalty: float
) -> tuple:
    """Take one Newton step and return ``(weights, std_errors, is_done)``.

    ``moments`` is the information matrix plus two columns: the gradient, and one whose first entry is the
    misclassification count. The intercept is not penalised. In an unpenalised logistic fit, zero misclassifications
    imply perfect separation, so there is no optimum.
    """
    system = np.reshape(moments, (len(weights), -1))
    if not np.isfinite(system).all() or (
        is_logistic and not penalty and not system[0, -1]
    ):
        return None, None, True
    ridge = np.diag([0] + [penalty * is_logistic] * (len(weights) - 1))
    information = system[:, :-2] + ridge
    step, _, rank, _ = np.linalg.lstsq(
        information, system[:, -2] - ridge @ weights, rcond=1e-12
    )
    if not is_logistic:
        return step.tolist(), None, True
    if rank < len(weights):
        return None, None, True
    std_errors = np.sqrt(np.abs(np.diag(np.linalg.inv(information))))
    return (
        (weights + step).tolist(),
        std_errors.tolist(),
        bool(np.abs(step).max() < TOLERANCE),
    )


def _all_steps(examples: list[list[float]], is_logistic: bool, penalty: float) -> tuple:
    """Fit one group in memory and return its last :func:`_newton_step`. Each example is ``x`` followed by ``y``."""
    examples = np.array(examples, float)
    x = examples[:, :-1]
    y = examples[:, -1]
    weights = [0.0] * (examples.shape[1] - 1)
    for _ in range(MAX_STEPS):
        with np.errstate(over="ignore", invalid="ignore"):
            scores = (x * weights).cumsum(axis=1)[:, -1]
            means = 1 / (1 + np.exp(-scores)) if is_logistic else scores
            weighted_x = x * (means * (1 - means))[:, None] if is_logistic else x
            factors = np.column_stack(
                [weighted_x, y - means, (2 * y - 1) * scores <= 0]
            )
            moments = (x[:, :, None] * factors[:, None]).sum(axis=0)
        weights, std_errors, is_done = _newton_step(
            moments, weights, is_logistic, penalty
        )
        if is_done:
            break
    return weights, std_errors, is_done


def _select_converged_models(models: DataFrame) -> DataFrame:
    return models.filter("is_done AND weights IS NOT NULL").select(
        "group", "weights", "std_errors"
    )


def _fit_in_tasks(rows: DataFrame, penalty: float) -> DataFrame:
    limit_arrow_batch_size(rows.sparkSession)
    grouped = rows.groupBy("group", "is_logistic").agg(
        expr("collect_list(array_append(x, double(y))) AS examples")
    )
    step = map_rows(
        _all_steps, _STEP_SCHEMA, "examples", "is_logistic", lit(penalty)
    ).alias("step")
    return materialize(
        _select_converged_models(
            grouped.select("group", step).select("group", "step.*")
        )
    )


def fit_linear_models(rows: DataFrame, penalty: float = 0.0) -> DataFrame:
    """Return ``group, weights, std_errors`` for each group with a finite optimum (also unique, if logistic).

    ``rows`` is scanned several times. It needs ``group``, ``is_logistic``, features ``x`` with a leading 1, and ``y``.
    Only logistic models have ``std_errors`` and an L2 term: ``penalty`` times half the sum of squared weights.
    """
    initial_weights = array_repeat(lit(0.0), F.max(size("x"))).alias("weights")
    is_small = expr(
        f"sum(bigint(size(x)) * size(x)) <= {TERMS_IN_ONE_TASK} AS is_small"
    )
    groups = rows.groupBy("group", "is_logistic").agg(initial_weights, is_small)
    pending = materialize_statistics(groups.filter("NOT is_small").drop("is_small"))
    converged = [
        _fit_in_tasks(
            rows.join(broadcast_if_small(pending), "group", "left_anti"), penalty
        )
    ]
    for _ in range(MAX_STEPS):
        if pending.isEmpty():
            break
        models = broadcast_if_small(pending)
        scored = (
            rows.drop("is_logistic")
            .join(models, "group")
            .withColumn("score", expr(LINEAR_SCORE))
        )
        scored = scored.withColumn(
            "mean", expr("if(is_logistic, 1 / (1 + exp(-score)), score)")
        )
        weighted_x_sql = (
            "transform(x, value -> value * if(is_logistic, mean * (1 - mean), 1))"
        )
        factors_sql = f"concat({weighted_x_sql}, array(y - mean, double((2 * y - 1) * score <= 0)))"
        terms = scored.selectExpr("group", "x", f"{factors_sql} AS factors")
        terms = terms.selectExpr("group", "factors", "posexplode(x) AS (i, value)")
        terms = terms.selectExpr(
            "group", "i", "value", "posexplode(factors) AS (j, factor)"
        )
        entries = terms.groupBy("group", "i", "j").agg(
            expr("sum(value * factor) AS total")
        )
        systems = entries.groupBy("group").agg(
            expr("sort_array(collect_list(struct(i, j, total))).total AS moments")
        )
        step = map_rows(
            _newton_step,
            _STEP_SCHEMA,
            "moments",
            "weights",
            "is_logistic",
            lit(penalty),
        ).alias("step")
        updated = systems.join(models, "group").select("group", "is_logistic", step)
        updated = materialize_statistics(
            updated.select("group", "is_logistic", "step.*")
        )
        converged.append(_select_converged_models(updated))
        pending = materialize_statistics(
            updated.filter("NOT is_done").select("group", "is_logistic", "weights")
        )
    return materialize_statistics(reduce(DataFrame.union, converged))
