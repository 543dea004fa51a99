"""Work that depends on the order of a whole table, without sending that table through one task.

The order is cut into ranges of similar size. Each range is handled by a window of its own, and only one summary row
per range is needed to connect them. A row's range is a pure function of its key, so retried tasks agree.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from functools import cached_property
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    from_json,
    last,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    when,
    zeroifnull,
)
from pyspark.sql.types import ArrayType
from pyspark.sql.window import WindowSpec

from gleanery.execution import (
    SMALL_RESULT_ROWS,
    create_local_dataframe,
    materialize,
    materialize_statistics,
)
from gleanery.functions.columns import (
    ROW_POSITION,
    ROW_ID,
    column,
    quoted,
    scan_position,
)
from gleanery.operators.common.groups import top_rows

# The last bound also limits what is collected and broadcast here: one key or summary per range.
RANGES_PER_CORE = 8
ROWS_PER_RANGE = 1_000_000
MAX_RANGES = 30_000

_RANGE = "_range"
_GROUP = "_group"
_BEFORE = "_before"


class Order:
    """A total order of rows by some columns, with nulls first if ascending and last if descending.

    ``row_count`` spares a pass over ``rows`` where their number is roughly known.
    """

    def __init__(
        self,
        rows: DataFrame,
        *by: Column | str,
        descending: bool = False,
        row_count: int | None = None,
    ):
        self._rows = rows
        self._descending = descending
        self._known_count = row_count
        self._key = struct(*by) if len(by) > 1 else coalesce(*by)

    @cached_property
    def row_count(self) -> int:
        """The number of ordered rows."""
        return self._rows.count() if self._known_count is None else self._known_count

    @cached_property
    def _levels(self) -> list[Column]:
        """The range bounds as the levels of a search tree. They come from a sample; only balance depends on them."""
        keys = self._rows.select(self._key.alias("key"))
        wanted = self._range_count(self.row_count)
        sample = keys.sample(min(1.0, wanted / max(self.row_count, 1)), seed=0).limit(
            2 * wanted
        )
        bounds = json.loads(
            sample.selectExpr("to_json(sort_array(collect_set(key)))").first()[0]
        )
        steps = (1 << bit for bit in reversed(range(len(bounds).bit_length())))
        level_type = ArrayType(keys.schema["key"].dataType)
        return [
            from_json(lit(json.dumps(bounds[step - 1 :: 2 * step])), level_type)
            for step in steps
        ]

    def with_range(self, rows: DataFrame) -> DataFrame:
        """Add the number of each row's range, which grows with the order."""
        levels = {f"_level{no}": level for no, level in enumerate(self._levels)}
        # A binary search, unrolled so that it compiles.
        descent = (
            f"2 * _node{no} + if(_key >= get({level}, _node{no}), 1, 0) AS _node{no + 1}"
            for no, level in enumerate(levels)
        )
        searched = rows.withColumns({"_key": self._key, **levels}).selectExpr(
            "*", "0 AS _node0", *descent
        )
        sign = "-" if self._descending else ""
        return searched.selectExpr(
            *map(quoted, rows.columns), f"{sign}_node{len(levels)} AS {_RANGE}"
        )

    def so_far(self, *partition: str) -> WindowSpec:
        """The window from the start of a row's partition to the row."""
        ordered = Window.partitionBy(*partition).orderBy(
            self._key.desc() if self._descending else self._key
        )
        return ordered.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def _range_count(self, row_count: int) -> int:
        cores = self._rows.sparkSession.sparkContext.defaultParallelism
        return min(
            MAX_RANGES, max(RANGES_PER_CORE * cores, row_count // ROWS_PER_RANGE)
        )


class ArbitraryOrder(Order):
    """Some repeatable order of rows that are unique in the given columns. It takes no pass over the data."""

    def with_range(self, rows: DataFrame) -> DataFrame:
        """Add a hash bucket of each row's key as its range."""
        return rows.withColumn(_RANGE, pmod(F.hash(self._key), self._range_count(0)))


def with_running_sum(
    rows: DataFrame, name: str, amount: Column, order: Order, per: Sequence[str] = ()
) -> DataFrame:
    """Add the sum of a whole, non-null ``amount`` over all rows up to the current one, overall or ``per`` group."""
    if per and order.row_count <= SMALL_RESULT_ROWS:
        return rows.withColumn(name, F.sum(amount).over(order.so_far(*per)))
    ranged = order.with_range(rows)
    piece = [_GROUP, _RANGE] if per else [_RANGE]
    if per:
        # In a struct, null keys are equal, so they form a group like any other.
        ranged = ranged.withColumn(_GROUP, struct(*per))
        earlier = (
            Window.partitionBy(_GROUP)
            .orderBy(_RANGE)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        offsets = ranged.groupBy(_GROUP, _RANGE).agg(F.sum(amount).alias(_BEFORE))
        offsets = offsets.withColumn(_BEFORE, zeroifnull(F.sum(_BEFORE).over(earlier)))
    else:
        totals = dict(sorted(ranged.groupBy(_RANGE).agg(F.sum(amount)).collect()))
        starts = (
            {_RANGE: no, _BEFORE: before}
            for no, before in zip(totals, accumulate(totals.values(), initial=0))
        )
        offsets = broadcast(
            create_local_dataframe(
                rows.sparkSession, starts, f"{_RANGE} int, {_BEFORE} bigint"
            )
        )
    summed = ranged.withColumn(name, F.sum(amount).over(order.so_far(*piece))).join(
        offsets, piece, "left"
    )
    return summed.withColumn(name, col(name) + col(_BEFORE)).drop(
        _RANGE, _GROUP, _BEFORE
    )


def with_row_number(
    rows: DataFrame, name: str, order: Order, per: Sequence[str] = ()
) -> DataFrame:
    """Add each row's bigint position from 1, overall or ``per`` group."""
    return with_running_sum(rows, name, lit(1), order, per)


def with_line_numbers(files: DataFrame, name: str = ROW_ID) -> DataFrame:
    """Put a first column that numbers rows from 1 by their ``PLACE``, which a plain file scan need not have."""
    placed = materialize(
        files
        if ROW_POSITION in files.columns
        else files.withColumn(ROW_POSITION, scan_position())
    )
    return (
        with_row_number(placed, name, Order(placed, ROW_POSITION))
        .select(*map(quoted, [name, *files.columns]))
        .drop(ROW_POSITION)
    )


def with_rank(
    statistics: DataFrame, by: Sequence[Column | str], per: Sequence[str] = ()
) -> DataFrame:
    """Add an int ``rank`` from 1 to the result of an aggregation, which is usually small but need not be."""
    settled = materialize_statistics(statistics)
    if settled.isLocal() and not per:
        return top_rows(settled, by, SMALL_RESULT_ROWS)
    order = Order(
        settled, *by, row_count=SMALL_RESULT_ROWS if settled.isLocal() else None
    )
    return with_row_number(settled, "rank", order, per).withColumn(
        "rank", col("rank").cast("int")
    )


def forward_backward_fill(
    table: DataFrame, fills: Mapping[str, Column], order_by: str
) -> DataFrame:
    """Set each named column to its expression, or where that is null to the nearest earlier, else later, value."""
    order = Order(table, column(order_by))
    ranged = order.with_range(table).withColumns(fills)
    carriers = {name: f"_carried_{no}" for no, name in enumerate(fills)}

    def edge(pick: Callable[[Column, Column], Column]) -> Column:
        known_at = {
            name: when(column(name).isNotNull(), column(order_by)) for name in fills
        }
        return struct(
            *(
                pick(column(name), known_at[name]).alias(carrier)
                for name, carrier in carriers.items()
            )
        )

    edges = ranged.groupBy(_RANGE).agg(
        edge(min_by).alias("first"), edge(max_by).alias("last")
    )
    carried = _boundary_fill_values(edges.toArrow().sort_by(_RANGE).to_pylist())
    carried = create_local_dataframe(
        table.sparkSession, carried, edges.select(_RANGE, "last.*").schema
    )
    filled = {
        name: coalesce(
            last(column(name), ignorenulls=True).over(order.so_far(_RANGE)), carrier
        )
        for name, carrier in carriers.items()
    }
    return (
        ranged.join(broadcast(carried), _RANGE, "left")
        .withColumns(filled)
        .drop(_RANGE, *carriers.values())
    )


def _boundary_fill_values(edges: list[dict]) -> list[dict]:
    """For each range and column the last value before the range, or if there is none the first value of all."""

    def known(values: dict) -> dict:
        return {name: value for name, value in values.items() if value is not None}

    current: dict = {}
    for edge in reversed(edges):
        current |= known(edge["first"])
    carried = []
    for edge in edges:
        carried.append({_RANGE: edge[_RANGE], **current})
        current |= known(edge["last"])
    return carried
