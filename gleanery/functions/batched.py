"""Run a small Python function over columns in Arrow batches, for the work that SQL cannot express."""

from collections.abc import Callable, Iterator, Sequence
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import DataType

CHARS_PER_BATCH = 1 << 20
BYTES_PER_SLICE = 1 << 19


def _apply_in_slices(
    function: Callable[..., Any], arrow_type: pa.DataType, columns: Sequence[pa.Array]
) -> pa.Array:
    """Python's objects take many times the room of Arrow's, so only a slice of the rows is unpacked at a time."""
    count = len(columns[0])
    if count > 1 and sum(column.nbytes for column in columns) > BYTES_PER_SLICE:
        halves = [column[: count // 2] for column in columns], [
            column[count // 2 :] for column in columns
        ]
        return pa.concat_arrays(
            [_apply_in_slices(function, arrow_type, half) for half in halves]
        )
    rows = zip(*(column.to_pylist() for column in columns))
    return pa.array(
        [None if row[0] is None else function(*row) for row in rows], arrow_type
    )


def map_rows(
    function: Callable[..., Any], result_type: str, *arguments: Column | str
) -> Column:
    """The function's result for each row; null, without a call, where the first argument is null."""
    data_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(data_type)

    def on_batch(*columns: pa.Array) -> pa.Array:
        return _apply_in_slices(function, arrow_type, columns)

    on_batch.__name__ = function.__name__
    # The function is pure. The mark only keeps the optimizer from copying the call into each filter on its result.
    return arrow_udf(on_batch, data_type).asNondeterministic()(*arguments)


def flat_map_rows(
    rows: DataFrame, function: Callable[..., Iterator[tuple[int, tuple]]], schema: str
) -> DataFrame:
    """The rows that the function yields for each given row. They leave Python in batches of bounded size.

    The function takes a row's values, and yields pairs of a new row's length in characters and that row.
    """
    arrow_schema = to_arrow_schema(DataType.fromDDL(schema))
    limit = CHARS_PER_BATCH

    def on_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending, chars = [], 0
        for batch in batches:
            for values in zip(*batch.columns):
                for length, row in function(*(value.as_py() for value in values)):
                    pending.append(row)
                    if (chars := chars + length) >= limit:
                        yield pa.record_batch(list(zip(*pending)), arrow_schema)
                        pending, chars = [], 0
        if pending:
            yield pa.record_batch(list(zip(*pending)), arrow_schema)

    return rows.mapInArrow(on_batches, schema)
