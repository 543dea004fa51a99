"""Rules for classifying a column's role and scoring it as a prediction target.

Each rule takes a struct of ``column_name, position, kind, row_count, distinct_count, is_last``, so the same rules
apply to a single large table and to the catalog's many small tables.
"""

from pyspark.sql import Column

from gleanery.functions.arrays import bind
from gleanery.functions.text import contains_any_sql, text_array

NUMERIC = "numeric"
DATE = "date"
CATEGORICAL = "categorical"
IDENTIFIER = "identifier"
CONSTANT = "constant"
REGRESSION = "regression"
CLASSIFICATION = "classification"

# Column names that always indicate an identifier, and suffixes that do so if most values are distinct.
IDENTIFIER_NAMES = ("id", "idx", "index", "no", "number", "seq")
IDENTIFIER_ENDINGS = ("id", "no")

# Exact column names and substrings that suggest a prediction target.
TARGET_NAMES = ("y", "targety")
TARGET_KEYWORDS = (
    "target",
    "label",
    "class",
    "outcome",
    "result",
    "status",
    "flag",
    "return",
    "returned",
    "churn",
    "survived",
    "disease",
    "default",
    "fraud",
    "success",
    "price",
    "amount",
    "sales",
    "revenue",
    "score",
    "rating",
    "value",
)

# Each reason's contribution to the target score; negative values are penalties.
REASON_POINTS = {
    "keyword": 8,
    "binary": 5,
    "few_classes": 3,
    "continuous": 2,
    "last_column": 2,
    "mostly_distinct": -4,
}

_NAME = "translate(lower(c.column_name), '_ ', '')"
_DISTINCT_RATIO = "try_divide(c.distinct_count, c.row_count)"
_IS_QUANTITY = (
    f"c.kind = '{NUMERIC}' AND (c.distinct_count > 10 OR {_DISTINCT_RATIO} > 0.2)"
)
_HAS_TARGET_NAME = f"array_contains({text_array(TARGET_NAMES)}, {_NAME})"
# One expression each for the column's name, values and position. Each yields a scoring reason or null.
_REASONS = (
    f"""CASE
        WHEN {_HAS_TARGET_NAME} OR {contains_any_sql(_NAME, TARGET_KEYWORDS)} THEN 'keyword'
        WHEN {_DISTINCT_RATIO} > 0.8 THEN 'mostly_distinct'
    END""",
    f"""CASE
        WHEN c.distinct_count = 2 THEN 'binary'
        WHEN {_IS_QUANTITY} THEN 'continuous'
        WHEN c.distinct_count <= least(20, greatest(3, c.row_count DIV 3)) THEN 'few_classes'
    END""",
    "if(c.is_last, 'last_column', null)",
)


def role(stats: Column) -> Column:
    """Classify a column as an identifier (by name and cardinality), then as a constant, falling back to its kind."""
    is_identifier = f"""CASE
        WHEN array_contains({text_array(IDENTIFIER_NAMES)}, {_NAME}) THEN true
        WHEN exists({text_array(IDENTIFIER_ENDINGS)}, ending -> endswith({_NAME}, ending))
            THEN c.distinct_count >= 10 AND {_DISTINCT_RATIO} >= 0.7
        ELSE c.distinct_count = c.row_count AND c.row_count > 20
    END"""
    return bind(
        stats,
        f"c -> if({is_identifier}, '{IDENTIFIER}', if(c.distinct_count <= 1, '{CONSTANT}', c.kind))",
    )


def is_usable(column_role: Column) -> Column:
    """Return whether a column with this role can be a feature or a target."""
    return column_role.isin(NUMERIC, CATEGORICAL)


def task(stats: Column) -> Column:
    """Infer the prediction task: regression for a continuous column, otherwise classification."""
    return bind(stats, f"c -> if({_IS_QUANTITY}, '{REGRESSION}', '{CLASSIFICATION}')")


def _reason_points_sql(reasons: str) -> str:
    cases = " ".join(
        f"WHEN '{name}' THEN {points}" for name, points in REASON_POINTS.items()
    )
    return f"CASE {reasons} {cases} ELSE 0 END"


def target_reasons(stats: Column) -> Column:
    """Return the scoring reasons that apply to a usable column, in ``REASON_POINTS`` order."""
    return bind(
        stats,
        f"c -> array_intersect({text_array(REASON_POINTS)}, array({', '.join(_REASONS)}))",
    )


def target_keywords(stats: Column) -> Column:
    """Return the target keywords in a column's name, in code point order. ``y`` matches only ``TARGET_NAMES``."""
    matches_sql = f"filter({text_array(sorted(TARGET_KEYWORDS))}, keyword -> contains({_NAME}, keyword))"
    return bind(
        stats,
        f"c -> concat({matches_sql}, if({_HAS_TARGET_NAME}, array('y'), array()))",
    )


def target_score(stats: Column) -> Column:
    """Score a usable column as a prediction target. Only columns scoring above 0 are candidates."""
    return bind(stats, f"c -> {' + '.join(map(_reason_points_sql, _REASONS))}")
