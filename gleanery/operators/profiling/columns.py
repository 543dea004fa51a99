"""Classify a large table's columns by role and recommend prediction targets."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import coalesce, col, expr

from gleanery.execution import create_local_dataframe
from gleanery.functions.columns import (
    lookup_setting,
    numeric_columns,
    text_columns,
    time_columns,
)
from gleanery.operators.cleaning.coercion import (
    AS_STORED,
    MIN_PARSED_SHARE,
    Conversions,
    with_parse_candidates,
)
from gleanery.operators.common.column_stats import value_counts
from gleanery.operators.common.groups import top_rows
from gleanery.operators.profiling import roles

RECOMMENDED_TARGETS = 8

_STATS_SCHEMA = """
    column_name string, position int, kind string, is_last boolean,
    row_count bigint, null_count bigint, distinct_count bigint"""
_EMPTY_COUNTS = Row(row_count=0, value_count=0, distinct_count=0)


@dataclass(frozen=True)
class Classification:
    """The type conversions a table needs, and a precomputed profile with one row per column after conversion."""

    conversions: Conversions
    profile: DataFrame


def classify_columns(
    df: DataFrame,
    names: Sequence[str] | None = None,
    row_filter: Column | None = None,
    overrides: Mapping[str, str] | None = None,
) -> Classification:
    """Infer types and compute exact counts, ``kind`` and ``role`` for each named column in a single scan.

    Type inference uses all rows; counts and roles use only rows matching ``row_filter``. ``overrides`` sets roles by
    column name, e.g. for a price column whose values happen to be unique.
    """
    names = df.columns if names is None else names
    counts = {
        (row.column_name, row.reading): row
        for row in _count_by_candidate_type(df, names, row_filter).collect()
    }
    text_cols = [name for name in text_columns(df) if name in names]
    conversions = Conversions.decide(
        text_cols, {key: row.cells for key, row in counts.items()}, MIN_PARSED_SHARE
    )
    numeric_cols = numeric_columns(df) + conversions.numbers
    time_cols = time_columns(df) + list(conversions.dates)

    def profile_column(position: int, name: str) -> dict:
        num_rows = counts.get((name, AS_STORED), _EMPTY_COUNTS).row_count
        parsed_counts = counts.get((name, conversions.reading(name)), _EMPTY_COUNTS)
        is_date = (
            name in time_cols
            and parsed_counts.value_count / max(num_rows, 1) >= MIN_PARSED_SHARE
        )
        return {
            "column_name": name,
            "position": position,
            "kind": (
                roles.NUMERIC
                if name in numeric_cols
                else roles.DATE if is_date else roles.CATEGORICAL
            ),
            "is_last": position == len(names),
            "row_count": num_rows,
            "null_count": num_rows - parsed_counts.value_count,
            "distinct_count": parsed_counts.distinct_count,
        }

    profile = create_local_dataframe(
        df.sparkSession,
        (profile_column(*entry) for entry in enumerate(names, start=1)),
        _STATS_SCHEMA,
    )
    role = coalesce(lookup_setting(overrides or {}), roles.role(expr("struct(*)")))
    return Classification(conversions, profile.withColumn("role", role))


def _count_by_candidate_type(
    df: DataFrame, names: Sequence[str], row_filter: Column | None
) -> DataFrame:
    """Compute the counts each column would have if parsed as each candidate type."""
    candidates = with_parse_candidates(value_counts(df, names, row_filter))
    counts_by_value = candidates.groupBy(
        "column_name", "reading", "as_number", "as_time"
    ).agg(
        expr("sum(frequency) AS cells"),
        expr("sum(chosen) AS row_count"),
        expr("sum(if(is_null, 0, chosen)) AS value_count"),
        expr("count_if(chosen > 0 AND NOT is_null) AS spellings"),
    )
    return counts_by_value.groupBy("column_name", "reading").agg(
        *(
            expr(f"sum({name}) AS {name}")
            for name in ("cells", "row_count", "value_count")
        ),
        expr(
            f"sum(if(reading = '{AS_STORED}', spellings, least(spellings, 1))) AS distinct_count"
        ),
    )


def recommend_targets(
    profile: DataFrame, limit: int = RECOMMENDED_TARGETS
) -> DataFrame:
    """Return the top prediction targets in a column profile as ``rank, column_name, score, task, distinct_count``."""
    stats = expr("struct(*)")
    usable = profile.filter(roles.is_usable(col("role")))
    scored = usable.withColumns(
        {"score": roles.target_score(stats), "task": roles.task(stats)}
    )
    top_targets = top_rows(
        scored.filter("score > 0"), [-col("score"), "position"], limit
    )
    return top_targets.select("rank", "column_name", "score", "task", "distinct_count")
