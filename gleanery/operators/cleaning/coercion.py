"""Infer which string columns contain numbers or dates, and convert them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gleanery.execution import repartition_if_small
from gleanery.functions.columns import column, melt, nan_to_null, text_columns
from gleanery.functions.parsing import (
    DATE_FORMATS,
    parse_formatted_number,
    parse_date,
    recognise_date,
    null_if_starts_with_letter,
)

# Minimum fraction of all rows, including nulls, that must parse for a column to be converted.
MIN_PARSED_SHARE = 0.6

# Parse formats available in addition to the date formats.
AS_STORED, AS_NUMBER = "stored", "number"


@dataclass(frozen=True)
class Conversions:
    """The string columns to convert to numbers or dates, with the format of each date column."""

    numbers: list[str]
    dates: dict[str, str]

    @classmethod
    def decide(
        cls,
        column_names: Sequence[str],
        parse_counts: Mapping[tuple[str, str], int],
        min_ratio: float,
    ) -> "Conversions":
        """Choose conversions from cell counts per column and parse format. Numbers take precedence over dates."""

        def parse_ratio(name: str, fmt: str) -> float:
            return parse_counts.get((name, fmt), 0) / parse_counts.get(
                (name, AS_STORED), 1
            )

        numeric_columns = [
            name for name in column_names if parse_ratio(name, AS_NUMBER) >= min_ratio
        ]
        best_formats = {
            name: max(DATE_FORMATS, key=partial(parse_ratio, name))
            for name in column_names
            if name not in numeric_columns
        }
        return cls(
            numeric_columns,
            {
                name: fmt
                for name, fmt in best_formats.items()
                if parse_ratio(name, fmt) >= min_ratio
            },
        )

    def reading(self, name: str) -> str:
        """Return the column's parse format: ``AS_NUMBER``, a date format or ``AS_STORED``."""
        return AS_NUMBER if name in self.numbers else self.dates.get(name, AS_STORED)

    def apply(self, df: DataFrame) -> DataFrame:
        """Convert the columns. Unparseable values, and NaN in any column, become null."""
        converted = {
            name: parse_formatted_number(column(name)) for name in self.numbers
        }
        converted |= {
            name: parse_date(column(name), fmt) for name, fmt in self.dates.items()
        }
        return nan_to_null(df).withColumns(converted)


def with_parse_candidates(values_df: DataFrame) -> DataFrame:
    """Return one row per valid parse format (``reading``) of ``text``, with the value in ``as_number`` or ``as_time``."""
    candidates_df = values_df.withColumn(
        "candidate", null_if_starts_with_letter("text")
    )
    candidate = col("candidate")
    parsed_df = candidates_df.withColumns(
        {"parsed": parse_formatted_number(candidate), "date": recognise_date(candidate)}
    )
    stack_sql = f"stack(3, '{AS_STORED}', null, null, '{AS_NUMBER}', parsed, null, date.layout, null, date.time)"
    is_valid_sql = (
        f"reading = '{AS_STORED}' OR as_number IS NOT NULL OR as_time IS NOT NULL"
    )
    return parsed_df.selectExpr(
        *values_df.columns, f"{stack_sql} AS (reading, as_number, as_time)"
    ).filter(is_valid_sql)


def infer_conversions(
    df: DataFrame, min_ratio: float = MIN_PARSED_SHARE
) -> Conversions:
    """Infer the type of every string column in one full scan. Each distinct value is parsed only once."""
    column_names = text_columns(df)
    values_df = (
        melt(df, column_names)
        .groupBy("column_name", null_if_starts_with_letter("value").alias("text"))
        .count()
    )
    counts = (
        with_parse_candidates(values_df)
        .groupBy("column_name", "reading")
        .sum("count")
        .collect()
    )
    return Conversions.decide(
        column_names, {(name, fmt): count for name, fmt, count in counts}, min_ratio
    )


def coerce_types(df: DataFrame, min_ratio: float = MIN_PARSED_SHARE) -> DataFrame:
    """Convert string columns to their inferred numeric or date types."""
    return infer_conversions(df, min_ratio).apply(
        repartition_if_small(df, light_work=True)
    )
