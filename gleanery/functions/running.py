"""Running aggregates (prefix scans) over arbitrarily large groups, split into spans of bounded size.

Each span is its own window partition, and only one total per span is carried forward to later spans.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, struct, when, zeroifnull

ROWS_PER_SPAN = 100_000


@dataclass(frozen=True)
class Scan:
    """A prefix scan per ``group``, ordered by SQL expressions ``span`` then ``place``. Group keys must not be null."""

    group: Sequence[str]
    span: str
    place: str

    @classmethod
    def by_number(cls, group: Sequence[str], order_by: str) -> "Scan":
        """Create a scan ordered by an integer expression that is unique within each group and has no large gaps."""
        return cls(group, f"({order_by}) DIV {ROWS_PER_SPAN}", order_by)

    def sum_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the running sum of ``value`` within the group, excluding the current row."""
        return self._before(
            df,
            name,
            value,
            F.sum,
            lambda local, carry: zeroifnull(local) + zeroifnull(carry),
        )

    def last_before(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add column ``name`` with the last non-null ``value`` from the group's preceding rows."""
        keyed_value = when(
            value.isNotNull(),
            struct(expr(self.span), expr(self.place), value.alias("_value")),
        )
        return self._before(df, name, keyed_value, F.max, greatest).withColumn(
            name, col(name)["_value"]
        )

    def _before(
        self,
        df: DataFrame,
        name: str,
        value: Column,
        aggregate: Callable,
        combine: Callable,
    ) -> DataFrame:
        def aggregate_preceding(order_by: str, *keys: str) -> Column:
            window = (
                Window.partitionBy(*keys)
                .orderBy(expr(order_by))
                .rowsBetween(Window.unboundedPreceding, -1)
            )
            return aggregate("_scanned").over(window)

        span_keys = [*self.group, "_span"]
        input_df = df.withColumns({"_span": expr(self.span), "_scanned": value})
        span_totals = input_df.groupBy(span_keys).agg(
            aggregate("_scanned").alias("_scanned")
        )
        prior_totals = span_totals.select(
            *span_keys, aggregate_preceding("_span", *self.group).alias("_carried")
        )
        scanned = input_df.withColumn(
            name, aggregate_preceding(self.place, *span_keys)
        ).join(prior_totals, span_keys)
        return scanned.withColumn(name, combine(col(name), col("_carried"))).drop(
            "_span", "_scanned", "_carried"
        )
