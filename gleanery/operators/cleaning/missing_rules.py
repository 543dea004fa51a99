"""Rules for handling a column's missing values, shared by large tables and API responses."""

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, when

from gleanery.functions.arrays import bind
from gleanery.functions.text import contains_any_sql

# Action names used in cleaning reports and manifests.
DROP_ROWS = "drop_rows"
DROP_COLUMN = "drop_column"
FILL_DATES = "datetime_ffill_bfill"
PARSE_DATES = "datetime_parse_only"
FILL_UNKNOWN = "fill_identifier_unknown"
FILL_MEDIAN = "fill_numeric_median"
FILL_MODE = "fill_categorical_mode"

UNKNOWN = "Unknown"

# Column name substrings that indicate codes, addresses and regions, where imputing a statistic would fabricate data.
IDENTIFIER_KEYWORDS = (
    "id",
    "index",
    "no",
    "number",
    "seq",
    "code",
    "cd",
    "key",
    "serial",
    "address",
    "region",
    "주소",
    "지역",
    "시도",
    "시군구",
    "법정동",
    "행정동",
    "코드",
    "번호",
    "식별",
)


def normalized_name_sql(name_sql: str) -> str:
    """Return SQL that normalizes a column name for keyword matching."""
    return f"translate(lower({name_sql}), '_-', '')"


@dataclass(frozen=True)
class MissingValueRules:
    """Thresholds for the missing-value job. All except ``drop_threshold`` apply to a column's non-null values."""

    drop_threshold: float = 0.7
    fill_dates: bool = True
    min_date_share: float = 0.6
    min_number_share: float = 0.8
    identifier_keywords: tuple[str, ...] = IDENTIFIER_KEYWORDS
    min_identifier_values: int = 20
    min_identifier_distinct_share: float = 0.95

    def action(self, stats: Column) -> Column:
        """Return the action for a column, or null if it has no missing values.

        ``stats`` is a struct of ``name``, ``null_count``, ``value_count``, ``distinct_count``, ``number_count`` and
        ``date_count``, the number of values matching the column's most common date format.
        """
        return bind(
            stats,
            f"""c -> CASE
                WHEN c.null_count = 0 THEN null
                WHEN c.null_count / (c.null_count + c.value_count) >= {self.drop_threshold} THEN '{DROP_COLUMN}'
                WHEN try_divide(c.date_count, c.value_count) >= {self.min_date_share}
                    THEN '{FILL_DATES if self.fill_dates else PARSE_DATES}'
                WHEN {contains_any_sql(normalized_name_sql("c.name"), self.identifier_keywords)}
                    OR c.value_count >= {self.min_identifier_values}
                    AND try_divide(c.distinct_count, c.value_count) >= {self.min_identifier_distinct_share}
                    THEN '{FILL_UNKNOWN}'
                WHEN try_divide(c.number_count, c.value_count) >= {self.min_number_share} THEN '{FILL_MEDIAN}'
                ELSE '{FILL_MODE}'
            END""",
        )


DEFAULT_RULES = MissingValueRules()


def fill_text(action: Column, mode: Column) -> Column:
    """Return the string fill value for an action, or null if the action does not use one."""
    return when(action == FILL_UNKNOWN, UNKNOWN).when(
        action == FILL_MODE, coalesce(mode, lit(UNKNOWN))
    )
