"""Test that small groups are fitted in vectorized batches, without distributed passes, and match per-group fits."""

import pickle

import numpy as np
import pyarrow as pa
import pytest

from gleanery.operators.modeling import grouped_linear
from tests.support import assert_same_rows, collect_rows


def make_group_block(
    group_id: int, n_rows: int, n_features: int, target_scale: float | None
) -> dict:
    """Build a group's block with a regression target scaled by `target_scale`, or a binary target if it is None."""
    rng = np.random.default_rng(group_id)
    is_logistic = target_scale is None
    bins = rng.integers(16, size=(n_rows, n_features), dtype=np.uint8)
    is_training = np.arange(n_rows) % 4 < 3
    signal = bins[:, 0] + rng.normal(0, 3, n_rows)
    y = (signal > 8).astype(float) if is_logistic else signal * target_scale
    metadata = {
        "rows": n_rows,
        "width": n_features,
        "blocks": 1,
        "is_logistic": is_logistic,
    }
    return {
        "group": group_id,
        "facts": metadata
        | {"mean": y[is_training].mean(), "scale": np.ptp(y[is_training])},
        "ids": list(range(n_rows)),
        "block": pickle.dumps(
            (rng.integers(1 << 62, size=n_rows), is_training, y, bins)
        ),
        "states": None,
    }


@pytest.mark.parametrize("penalty", [0.0, 1.0])
def test_small_linear_fits_run_in_task_and_match_distributed_fits(
    spark, monkeypatch, new_events, penalty
):
    df = spark.range(0, 150, 1, 2).selectExpr(
        "least(id DIV 40, 2) AS group",
        "id >= 40 AS is_logistic",
        "array(1D, sin(id), cos(3 * id)) AS x",
        "double(id % 3 = 0) AS y",
    )
    in_task_models = collect_rows(grouped_linear.fit_linear_models(df, penalty))
    assert len(in_task_models) == 3
    assert not any(
        "_newton_step(" in event.get("physicalPlanDescription", "")
        for event in new_events()
    )
    monkeypatch.setattr(grouped_linear, "TERMS_IN_ONE_TASK", 40 * 9 if penalty else 0)
    assert_same_rows(
        collect_rows(grouped_linear.fit_linear_models(df, penalty)), in_task_models
    )
