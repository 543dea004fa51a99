"""Encode categorical columns as integers, and decode one-hot columns back into categories."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    broadcast,
    ceil,
    col,
    element_at,
    expr,
    lit,
    pmod,
    when,
    xxhash64,
)

from gleanery.errors import UnusableTableError
from gleanery.execution import MAX_BROADCAST_BYTES, materialize
from gleanery.functions.columns import ROW_ID, melt, quoted
from gleanery.operators.cleaning.imputation import as_category
from gleanery.operators.common.ordering import Order, with_row_number

_BYTES_PER_ENTRY = 48


def factorize(
    df: DataFrame, column_names: Sequence[str], order_by: str = ROW_ID
) -> DataFrame:
    """Encode the given columns as zero-based codes in order of first appearance. Nulls are treated as ``missing``."""
    return _encode(df, column_names, order_by, "first_seen")


def label_encode(
    df: DataFrame,
    column_names: Sequence[str],
    row_key: str = ROW_ID,
    fit_df: DataFrame | None = None,
) -> DataFrame:
    """Encode the given columns as zero-based codes in lexicographic order. Nulls are treated as ``missing``.

    If ``fit_df`` is given, the encoding is fitted on its values, and unseen values become -1.
    """
    return _encode(df, column_names, row_key, "value", fit_df)


def _encode(
    df: DataFrame,
    column_names: Sequence[str],
    row_key: str,
    code_order: str,
    fit_df: DataFrame | None = None,
) -> DataFrame:
    if not column_names:
        return df
    category_exprs = {name: as_category(name) for name in column_names}
    cells_df = melt(
        (df if fit_df is None else fit_df).withColumns(category_exprs),
        column_names,
        [row_key],
    )
    values_df = cells_df.groupBy("column_name", "value").agg(
        F.min(quoted(row_key)).alias("first_seen"), expr("count(*) AS frequency")
    )
    values_df = materialize(values_df)
    size_exprs = (
        "count(*) AS entries",
        "sum(octet_length(value)) AS bytes",
        "sum(frequency) AS cells",
    )
    sizes = {
        row.column_name: row
        for row in values_df.groupBy("column_name")
        .agg(*map(expr, size_exprs))
        .collect()
    }
    order = Order(
        values_df, code_order, row_count=sum(size.entries for size in sizes.values())
    )
    lookup_df = materialize(
        with_row_number(values_df, "position", order, per=["column_name"])
    )

    encoded_df = df.withColumns(category_exprs)
    for name in column_names:
        size = sizes.get(name)
        codes_df = lookup_df.filter(col("column_name") == name)
        codes_df = codes_df.selectExpr(
            f"value AS {quoted(name)}",
            "position - 1 AS _code",
            "frequency AS _frequency",
        )
        if (
            size is None
            or size.bytes + size.entries * _BYTES_PER_ENTRY <= MAX_BROADCAST_BYTES
        ):
            encoded_df = encoded_df.join(broadcast(codes_df), name, "left")
        else:
            encoded_df = _join_salted(encoded_df, codes_df, name, row_key, size.cells)
        encoded_df = encoded_df.withColumn(name, expr("coalesce(_code, -1)")).drop(
            "_code", "_frequency"
        )
    return encoded_df.select(*map(quoted, df.columns))


def _join_salted(
    df: DataFrame, codes_df: DataFrame, join_key: str, row_key: str, row_count: int
) -> DataFrame:
    """Run a salted sort-merge join that spreads each key across partitions in proportion to its frequency."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    codes_df = codes_df.withColumn(
        "_salts", ceil(col("_frequency") / row_count * 4 * num_partitions)
    )
    # Relative frequencies sum to one, so fewer than 4 * num_partitions keys can have more than one salt.
    skewed_keys_df = codes_df.filter("_salts > 1").select(quoted(join_key), "_salts")
    salt = pmod(xxhash64(quoted(row_key)), expr("coalesce(_salts, 1)"))
    salted_df = (
        df.join(broadcast(skewed_keys_df), join_key, "left")
        .withColumn("_salt", salt)
        .drop("_salts")
    )
    salted_codes_df = codes_df.withColumn(
        "_salt", expr("explode(sequence(0, _salts - 1))")
    ).drop("_salts")
    return salted_df.join(
        salted_codes_df.hint("merge"), [join_key, "_salt"], "left"
    ).drop("_salt")


def one_hot_category(df: DataFrame, prefix: str, baseline: str) -> Column:
    """Decode the category from the one-hot columns whose names start with ``prefix``.

    Returns the name suffix of the first column with the maximum value, or ``baseline`` if no value is above 0.
    """
    indicator_columns = [name for name in df.columns if name.startswith(prefix)]
    if len(indicator_columns) < 2:
        raise UnusableTableError(f"Fewer than two columns start with {prefix!r}.")
    indicators = array(
        *(
            expr(f"coalesce(nanvl(try_cast({quoted(name)} AS double), null), 0)")
            for name in indicator_columns
        )
    )
    max_position = array_position(indicators, array_max(indicators)).cast("int")
    labels = lit([name.removeprefix(prefix) for name in indicator_columns])
    return when(array_max(indicators) > 0, element_at(labels, max_position)).otherwise(
        baseline
    )


def decode_one_hot(df: DataFrame, baselines: dict[str, str]) -> DataFrame:
    """Add each column in ``baselines`` that ``df`` lacks, decoded from its ``<name>_*`` indicators and baseline."""
    to_decode = {
        name: baseline for name, baseline in baselines.items() if name not in df.columns
    }
    return df.withColumns(
        {
            name: one_hot_category(df, f"{name}_", baseline)
            for name, baseline in to_decode.items()
        }
    )
