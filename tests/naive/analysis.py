"""Naive reference implementations of the analysis pipelines over the large tables."""

import datetime
import itertools
import math
from collections import Counter
from functools import cache
from statistics import NormalDist

import numpy as np
import pandas as pd

from gleanery.operators.exploration.measures import NON_MEASURE_NAMES
from tests.naive import values as v
from tests.naive.documents import (
    load_csv_tables,
    detect_domain,
    summarize_table,
    infer_column_types,
)
from tests.support import stored_rows


@cache
def _load(data, name):
    """Load a table as its row IDs and a dict of the remaining columns, converting NaN to None."""
    rows = stored_rows(data, name)
    table = {
        column: [None if pd.isna(row[column]) else row[column] for row in rows]
        for column in rows[0]
    }
    return table.pop("row_id"), table


@cache
def _load_typed_readings(data):
    typed_columns = {}
    for name, values in _load(data, "station_readings")[1].items():
        value_type = type(next(iter(v.drop_nulls(values)), 0))
        stored_kind = "date" if value_type is datetime.datetime else "numeric"
        typed_columns[name] = (
            v.infer_column_type(values) if value_type is str else (stored_kind, values)
        )
    return typed_columns


def _rows_with_dust(data):
    return [
        i
        for i, dust in enumerate(_load(data, "station_readings")[1]["dust_value"])
        if dust is not None
    ]


def classify_columns(data):
    fields = "column_name", "position", "kind", "role", "null_count", "distinct_count"
    return [v.pick(column, *fields) for column in v.profile(_load_typed_readings(data))]


def recommend_targets(data):
    for rank, column in enumerate(
        v.rank_target_candidates(v.profile(_load_typed_readings(data))), start=1
    ):
        yield {"rank": rank} | v.pick(
            column, "column_name", "score", "task", "distinct_count"
        )


def table_profile(data):
    return [summarize_table(_load_typed_readings(data))]


def cleaning_report(data):
    table = _load(data, "station_readings")[1]
    steps = [("dust_value", table["dust_value"].count(None), "drop_rows", None)]
    for name, values in v.select_rows(table, _rows_with_dust(data)).items():
        steps.append(
            (name, values.count(None), *v.handle_missing_values(name, values)[:2])
        )
    steps = sorted(
        (step for step in steps if step[1]),
        key=lambda step: not step[2].startswith("drop"),
    )
    for i, (name, nulls, action, fill_value) in enumerate(steps, start=1):
        number, text = (
            (None, fill_value) if isinstance(fill_value, str) else (fill_value, None)
        )
        yield dict(
            step=i,
            column_name=name,
            action=action,
            null_count=nulls,
            fill_number=number,
            fill_text=text,
        )


def clean_missing_values(data):
    row_ids, table = _load(data, "station_readings")
    filtered = v.select_rows({"row_id": row_ids} | table, _rows_with_dust(data))
    del filtered["snow_depth"], filtered["remark"]
    cleaned = {
        name: v.handle_missing_values(name, values)[2]
        for name, values in filtered.items()
    }
    return [
        {name: values and values[i] for name, values in cleaned.items()}
        for i in range(v.count_rows(filtered))
    ]


def prepare_features(data):
    row_indexes = _rows_with_dust(data)
    row_ids = _load(data, "station_readings")[0]
    typed_columns = {
        name: (kind, [values[i] for i in row_indexes])
        for name, (kind, values) in _load_typed_readings(data).items()
    }
    labels = typed_columns.pop("dust_value")[1]
    columns = []
    for column, (_, values) in zip(v.profile(typed_columns), typed_columns.values()):
        if column["role"] == "numeric":
            columns.append(v.fill_nulls(values, v.median(values)))
        elif column["role"] == "categorical":
            columns.append(
                pd.factorize(pd.Series(v.fill_nulls(values, "missing")), sort=True)[
                    0
                ].tolist()
            )
    return [
        {"row_id": row_ids[i], "label": label, "features": row}
        for i, label, *row in zip(row_indexes, labels, *columns)
    ]


def _iqr_bounds(values):
    q1, q3 = np.quantile(v.drop_nulls(values), [0.25, 0.75])
    return q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)


def preprocess_audit(data):
    table = _load(data, "heart_exams")[1]
    sentinel_columns = ("restingbp", "cholesterol")
    nullified = table | {
        name: [value or None for value in table[name]] for name in sentinel_columns
    }
    imputed = table | {
        name: v.fill_nulls(nullified[name], v.median(nullified[name]))
        for name in sentinel_columns
    }
    bounds = {
        name: _iqr_bounds(imputed[name])
        for name in ("age", *sentinel_columns, "fastingbs")
    }
    bounds = {name: (low, high) for name, (low, high) in bounds.items() if low < high}
    text_columns = [
        name
        for name, values in table.items()
        if isinstance(v.drop_nulls(values)[0], str)
    ]
    cleaned = {}
    for name, values in v.select_rows(
        nullified, v.distinct_row_indexes(table.values())
    ).items():
        values = v.fill_nulls(
            values, "missing" if name in text_columns else v.median(values)
        )
        cleaned[name] = (
            np.clip(values, *bounds[name]).tolist() if name in bounds else values
        )

    def compute_metrics(columns, outlier_input, text_count):
        zeros = sum(columns[name].count(0) for name in sentinel_columns)
        outliers = sum(
            not low <= x <= high
            for name, (low, high) in bounds.items()
            for x in v.drop_nulls(outlier_input[name])
        )
        return {
            "rows": v.count_rows(columns),
            "null_cells": sum(values.count(None) for values in columns.values()),
            "duplicate_rows": v.count_rows(columns) - len(set(zip(*columns.values()))),
            **{
                "sentinel_zeros": zeros,
                "iqr_outliers": outliers,
                "adjustments": zeros + outliers,
            },
            **{
                "numeric_columns": len(columns) - text_count,
                "text_columns": text_count,
            },
        }

    before = compute_metrics(table, imputed, len(text_columns))
    after = compute_metrics(cleaned, cleaned, 0)
    return [
        {"item": item, "count_before": before[item], "count_after": after[item]}
        for item in before
    ]


def _histogram(series, bins):
    margin = 0.5 * (series.nunique() == 1)
    low = series.min() - margin
    high = series.max() + margin
    counts = Counter(
        min(bins, 1 + math.floor(bins * (x - low) / (high - low)))
        for x in series.dropna()
    )
    return {bin_no: counts[bin_no] for bin_no in range(1, bins + 1)}


def _as_rows(names, entries):
    return [
        dict(zip(names, (*map(str, key), None if pd.isna(value) else float(value))))
        for *key, value in entries
    ]


def _count_outliers(values):
    """Count values outside the IQR bounds. Return None if there are no non-null values or the IQR is zero."""
    low, high = _iqr_bounds(values) if v.drop_nulls(values) else (0, 0)
    return (
        sum(not low <= value <= high for value in v.drop_nulls(values))
        if low < high
        else None
    )


def _build_eda_rows(typed_columns):
    columns = v.profile(typed_columns)
    numeric = [name for name, (kind, _) in typed_columns.items() if kind == "numeric"]
    measures = [
        name for name in numeric if name.lower() not in ("id", "year", "day_of_week")
    ] or numeric
    df = pd.DataFrame({name: typed_columns[name][1] for name in numeric}, dtype=float)
    target = next(iter(v.rank_target_candidates(columns)), {})
    target_name = target.get("column_name")
    correlations = df.corr()
    features = [name for name in measures if name != target_name]

    def format_labels(name, width=None):
        return [
            None if value is None else str(value).removesuffix(".0")[:width]
            for value in typed_columns[name][1]
        ]

    def build_entries(section, name, pairs):
        return [(section, name, *pair) for pair in dict(pairs).items()]

    def compute_group_means(section, keys, names):
        return [
            entry
            for name in names
            for entry in build_entries(
                section, name, df[name].groupby(pd.Series(keys)).mean()
            )
        ]

    def get_top_values(stats):
        return sorted(stats.dropna().items(), key=lambda item: -round(item[1], 9))[:8]

    entries = [
        ("outliers", name, "", n)
        for name in features[:4]
        if (n := _count_outliers(typed_columns[name][1])) is not None
    ]
    for name in df[features[:4]].dropna(axis=1, how="all"):
        entries += build_entries("histogram", name, _histogram(df[name], 18))
    if target.get("kind") == "numeric" and target["distinct_count"] > 20:
        entries += build_entries("target", target_name, _histogram(df[target_name], 20))
    elif target:
        entries += build_entries(
            "target",
            target_name,
            Counter(sorted(v.drop_nulls(format_labels(target_name)))).most_common(20),
        )
    if target.get("task") == "regression":
        entries += [
            ("relation", name, "", r)
            for name, r in get_top_values(correlations[target_name][features].abs())
        ]
    elif target and target["distinct_count"] <= 12:
        entries += compute_group_means(
            "relation", format_labels(target_name), features[:3]
        )
    categorical = (
        column
        for column in columns
        if column["kind"] == "categorical" and column != target
    )
    low_cardinality = [
        column["column_name"]
        for column in categorical
        if column["distinct_count"] <= 30
    ]
    for name in low_cardinality[:1]:
        entries += build_entries(
            "category",
            name,
            Counter(
                sorted(v.fill_nulls(typed_columns[name][1], "missing"))
            ).most_common(12),
        )
    for name, mean in get_top_values(df[measures].mean()):
        entries += [("mean", name, "", mean), ("max", name, "", df[name].max())]
    for name in [name for name, (kind, _) in typed_columns.items() if kind == "date"][
        :1
    ]:
        entries += compute_group_means(
            "trend", format_labels(name, width=10), measures[:3]
        )
    if "day_of_week" in typed_columns:
        entries += compute_group_means(
            "weekday", format_labels("day_of_week"), measures[:3]
        )
    if len(measures) > 1:
        entries += [
            ("correlation", a, b, correlations[a][b])
            for a, b in itertools.product(measures[:8], repeat=2)
        ]
    return _as_rows(["section", "column_name", "label", "value"], entries)


def eda_report(data):
    return _build_eda_rows(_load_typed_readings(data))


def explore_csv_documents(data):
    for document, table in load_csv_tables(data):
        yield from (
            v.pick(document, "document_id") | row
            for row in _build_eda_rows(infer_column_types(table))
        )


def _nullify_invalid_zeros(table):
    """Return the typed columns and two versions of the numeric ones: sentinel zeros nulled, then median-imputed."""
    typed_columns = infer_column_types(table)
    numeric = {
        name: values
        for name, (kind, values) in typed_columns.items()
        if kind == "numeric"
    }
    is_heart = set(map(v.squash, table)) >= {
        "age",
        "cholesterol",
        "maxhr",
        "heartdisease",
    }
    sentinel_columns = [
        name
        for name in numeric
        if is_heart and name.lower() in ("cholesterol", "restingbp")
    ]
    nullified = {
        name: [value or None for value in numeric[name]] for name in sentinel_columns
    }
    imputed = numeric | {
        name: v.fill_nulls(values, v.median(values))
        for name, values in nullified.items()
    }
    return (
        {name: values for name, (_, values) in typed_columns.items()},
        numeric | nullified,
        imputed,
    )


def audit_csv_documents(data):
    for document, table in load_csv_tables(data):
        columns, numeric, imputed = _nullify_invalid_zeros(table)
        yield v.pick(document, "document_id") | {
            "row_count": v.count_rows(table),
            "null_cells": sum(values.count(None) for values in columns.values()),
            "sentinel_zeros": sum(
                numeric[name].count(None) - columns[name].count(None)
                for name in numeric
            ),
            "duplicate_rows": v.count_rows(table) - len(set(zip(*columns.values()))),
            "iqr_outliers": sum(
                _count_outliers(values) or 0 for values in imputed.values()
            ),
        }


def audit_csv_cleaning(data):
    for before, (_, table) in zip(audit_csv_documents(data), load_csv_tables(data)):
        columns, numeric, imputed = _nullify_invalid_zeros(table)
        cleaned = v.select_rows(
            columns | numeric, v.distinct_row_indexes(columns.values())
        )
        for name, values in cleaned.items():
            cleaned[name] = v.fill_nulls(
                values, v.median(values) if name in numeric else "missing"
            )
            if name in numeric and _count_outliers(imputed[name]) is not None:
                cleaned[name] = np.clip(
                    cleaned[name], *_iqr_bounds(pd.Series(v.drop_nulls(imputed[name])))
                ).tolist()
        after = dict.fromkeys(["sentinel_zeros", "iqr_outliers"], 0) | {
            "row_count": v.count_rows(cleaned),
            "null_cells": sum(values.count(None) for values in cleaned.values()),
            "duplicate_rows": v.count_rows(cleaned) - len(set(zip(*cleaned.values()))),
        }
        for item, count in after.items():
            yield {
                "document_id": before["document_id"],
                "item": item,
                "before": before[item],
                "after": count,
            }


def worst_csv_columns(data):
    for document, table in load_csv_tables(data):
        columns, numeric, _ = _nullify_invalid_zeros(table)
        missing_counts = +Counter(
            {name: values.count(None) for name, values in (columns | numeric).items()}
        )
        for rank, (name, count) in enumerate(missing_counts.most_common(10), start=1):
            share = count / v.count_rows(table)
            row = {
                "rank": rank,
                "column_name": name,
                "missing_count": count,
                "missing_share": share,
            }
            yield v.pick(document, "document_id") | row


def _compute_box_stats(values):
    inliers = values[values.between(*_iqr_bounds(values))]
    quartiles = dict(zip(["q1", "median", "q3"], values.quantile([0.25, 0.5, 0.75])))
    return quartiles | {
        "low_whisker": inliers.min(),
        "high_whisker": inliers.max(),
        "outliers": len(values) - len(inliers),
    }


def csv_box_stats(data):
    for document, table in load_csv_tables(data):
        numeric = {
            name: values
            for name, (kind, values) in infer_column_types(table).items()
            if kind == "numeric"
        }
        for name in [
            name for name in numeric if name.lower() not in NON_MEASURE_NAMES
        ] or numeric:
            if len(values := pd.Series(v.drop_nulls(numeric[name]))):
                yield v.pick(document, "document_id") | {
                    "column_name": name,
                    "value_count": len(values),
                } | _compute_box_stats(values)


def fit_logistic(features, labels, penalty):
    """Fit an L2-penalized logistic regression with Newton's method. Return the weights (intercept first) and Hessian."""
    design = np.column_stack([np.ones(len(labels)), features])
    weights = np.zeros(design.shape[1])
    ridge = np.diag([0] + [penalty] * features.shape[1])
    for _ in range(30):
        probabilities = 1 / (1 + np.exp(-design @ weights))
        hessian = (design.T * probabilities * (1 - probabilities)) @ design + ridge
        weights -= np.linalg.solve(
            hessian, design.T @ (probabilities - labels) + ridge @ weights
        )
    return weights, hessian


def _compute_odds_ratios(df, outcome, features):
    complete_df = df[df[outcome].isin([0, 1])].dropna(subset=features)
    if len(complete_df) < 20 or complete_df[outcome].nunique() < 2:
        return []
    non_constant = [name for name in features if complete_df[name].nunique() > 1]
    values = complete_df[non_constant].to_numpy(float)
    labels = complete_df[outcome].to_numpy(float)
    try:
        with np.errstate(all="ignore"):
            weights, hessian = fit_logistic(
                (values - values.mean(0)) / values.std(0), labels, 0
            )
        if not np.linalg.eigvalsh(hessian)[0] > 1e-8:
            return []
    except np.linalg.LinAlgError:
        return []
    estimates = dict(
        zip(
            non_constant, zip(weights[1:], np.sqrt(np.diag(np.linalg.inv(hessian)))[1:])
        )
    )
    rows = []
    for name in features:
        weight, std_error = estimates.get(name, (0.0, None))
        p_value = 2 * NormalDist().cdf(-abs(weight / (std_error or 1)))
        estimate = {
            "feature": name,
            "coefficient": weight,
            "odds_ratio": math.exp(weight),
            "std_error": std_error,
        }
        rows.append(
            estimate | {"p_value": round(p_value, 4), "is_significant": p_value < 0.05}
        )
    return [
        row | {"rank": rank}
        for rank, row in enumerate(
            sorted(rows, key=lambda row: row["p_value"]), start=1
        )
    ]


def odds_ratios(data):
    return _compute_odds_ratios(
        pd.DataFrame(_load(data, "subscribers")[1]),
        "churn",
        ["age", "calls", "monthly_charge"],
    )


def _build_outcome_report(df, outcome, measures, categories):
    df, entries = df[df[outcome].isin([0, 1])], []
    for label, class_df in df.groupby(df[outcome].astype(int)):
        class_stats = {"rows": len(class_df), "share": len(class_df) / len(df)}
        entries += [("class", outcome, label, *entry) for entry in class_stats.items()]
        for name in measures:
            if len(values := class_df[name].dropna()):
                entries += [
                    ("box", name, label, *entry)
                    for entry in _compute_box_stats(values).items()
                ]
    for name in categories:
        entries += [
            ("rate", name, label, "rate", rate)
            for label, rate in df.groupby(name)[outcome].mean().items()
        ]
    for a, b in itertools.product([*measures, outcome], repeat=2):
        complete_df = df.dropna(subset=[a, b])
        has_variance = min(complete_df[a].nunique(), complete_df[b].nunique()) > 1
        entries.append(
            (
                "correlation",
                a,
                b,
                "r",
                complete_df[a].corr(complete_df[b]) if has_variance else np.nan,
            )
        )
    for row in _compute_odds_ratios(df, outcome, measures):
        entries += [
            ("odds", row["feature"], "", metric, row[metric])
            for metric in ("odds_ratio", "p_value")
        ]
    return _as_rows(["section", "subject", "label", "metric", "value"], entries)


def churn_eda_report(data):
    df = pd.DataFrame(_load(data, "subscribers")[1])
    for name, baseline in {"payment_method": "Bank Transfer", "region": "East"}.items():
        rows = (
            {baseline: 0} | one_hot
            for one_hot in df.filter(like=f"{name}_").fillna(0).to_dict("records")
        )
        df[name] = [
            max(one_hot, key=one_hot.get).removeprefix(f"{name}_") for one_hot in rows
        ]
    return _build_outcome_report(
        df, "churn", ["age", "calls", "monthly_charge"], ["payment_method", "region"]
    )


def heart_eda_report(data):
    df = pd.DataFrame(_load(data, "heart_exams")[1]).replace(
        {"cholesterol": {0: np.nan}}
    )
    measures = ["age", "maxhr", "oldpeak", "cholesterol"]
    return _build_outcome_report(
        df, "heartdisease", measures, ["chestpaintype", "st_slope"]
    )


def _build_subject_frame(typed_columns, names):
    """Select columns by normalized name, decoding categorical columns that exist only in one-hot form."""
    selected = {
        name: column
        for name in names
        for key, column in reversed(typed_columns.items())
        if v.squash(key) == v.squash(name)
    }
    for name, baseline in {"payment_method": "Bank Transfer", "region": "East"}.items():
        one_hot = {
            key[len(name) + 1 :]: column
            for key, column in typed_columns.items()
            if key.lower().startswith(f"{name}_")
        }
        if name in names and name not in selected and len(one_hot) > 1:
            indicators = (
                values if kind == "numeric" else list(map(v.number, values))
                for kind, values in one_hot.values()
            )
            indicators = [v.fill_nulls(values, 0) for values in indicators]
            labels = [baseline, *one_hot]
            selected[name] = "categorical", [
                labels[np.argmax([0, *row])] for row in zip(*indicators)
            ]
    return selected


def domain_eda_reports(data):
    columns_by_domain = {
        "churn": (
            ["churn", "age", "calls", "monthly_charge"],
            ["payment_method", "region"],
        ),
        "heart": (
            ["heartdisease", "age", "maxhr", "oldpeak", "cholesterol"],
            ["chestpaintype", "exerciseangina", "st_slope"],
        ),
    }
    for detection, (_, table) in zip(detect_domain(data), load_csv_tables(data)):
        column_groups = columns_by_domain.get(detection["domain"], ([], []))
        numeric, categorical = (
            _build_subject_frame(infer_column_types(table), names)
            for names in column_groups
        )
        df = pd.DataFrame(
            {
                name: values
                for name, (kind, values) in numeric.items()
                if kind == "numeric"
            },
            dtype=float,
        )
        if (
            df.empty
            or df.columns[0] not in ("churn", "heartdisease")
            or not df.iloc[:, 0].isin([0, 1]).any()
        ):
            continue
        if "chestpaintype" in categorical:
            categorical.pop("exerciseangina", None)
        outcome, *measures = df.columns
        df = df.replace({"cholesterol": {0: np.nan}})
        for name, (kind, values) in categorical.items():
            df[name] = [
                f"{cell:g}" if kind == "numeric" and cell is not None else cell
                for cell in values
            ]
        for row in _build_outcome_report(df, outcome, measures, categorical):
            yield v.pick(detection, "document_id", "domain") | row
