"""Data quality audits for every CSV document in the catalog, before and after cleaning."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrays_zip,
    coalesce,
    col,
    expr,
    inline_outer,
    lit,
    nullifzero,
    posexplode_outer,
    size,
    struct,
    transform,
    when,
)

from gleanery.functions import arrays
from gleanery.functions.inline_tables import (
    null_cells,
    with_column_fields,
    row_count,
    transpose,
    value_texts,
)
from gleanery.operators.cleaning.imputation import MISSING
from gleanery.operators.cleaning.inline import (
    coerce_inline_types,
    null_impossible_zeros,
    outlier_count,
    fill_nulls_with_median,
)
from gleanery.operators.cleaning.preprocess import AUDITED_WORST_COLUMNS
from gleanery.operators.common.quantiles import FENCE_FACTOR
from gleanery.operators.profiling import long_audits
from gleanery.operators.profiling.documents import Documents, build_report


def _prepare_audit_tables(tables: DataFrame) -> DataFrame:
    """Coerce types and null out sentinel zeros. Outlier detection uses ``basis``, where those zeros are imputed."""

    def impute_sentinels(column: Column) -> Column:
        return when(
            column["no_zeros"], fill_nulls_with_median(column["numbers"])
        ).otherwise(column["numbers"])

    typed = coerce_inline_types(tables.select("document_id", "table"))
    return with_column_fields(
        null_impossible_zeros(with_column_fields(typed, cells=value_texts)),
        basis=impute_sentinels,
    )


def _distinct_rows() -> Column:
    return arrays.first_occurrence_indexes(transpose(col("table.cells")))


def _quality_metrics(outlier_counts: Column) -> dict[str, Column]:
    return {
        "row_count": row_count().cast("bigint"),
        "null_cells": null_cells(),
        "sentinel_zeros": arrays.total("table.zeros"),
        "duplicate_rows": (row_count() - size(_distinct_rows())).cast("bigint"),
        "iqr_outliers": arrays.total(array_compact(outlier_counts)),
    }


def audit_csv_documents(documents: Documents) -> DataFrame:
    """Count the data quality issues that preprocessing would fix, across all columns of each readable CSV document."""
    return build_report(documents, _audit, long_audits.audit)


def _audit(tables: DataFrame) -> DataFrame:
    metrics = _quality_metrics(transform("table.basis", outlier_count))
    return _prepare_audit_tables(tables).select(
        "document_id", *(count.alias(name) for name, count in metrics.items())
    )


def _outlier_bounds(column: Column) -> Column:
    margin_sql = f"{FENCE_FACTOR}D * (q[1] - q[0])"
    bounds_sql = f"q -> if(q[1] > q[0], named_struct('low', q[0] - {margin_sql}, 'high', q[1] + {margin_sql}), null)"
    return arrays.bind(arrays.quantiles(column["basis"], [0.25, 0.75]), bounds_sql)


def audit_csv_cleaning(documents: Documents) -> DataFrame:
    """Return the :func:`audit_csv_documents` counts before and after cleaning as ``document_id, item, before, after``.

    Cleaning deduplicates rows, imputes sentinel zeros and nulls, and clips outliers to the input's IQR bounds.
    Imputation and clipping can introduce new duplicates, and an all-null numeric column stays null.
    """
    return build_report(documents, _audit_cleaning, long_audits.audit_cleaning)


def _audit_cleaning(tables: DataFrame) -> DataFrame:
    outliers_sql = "c -> if(c.fences IS NULL, 0, size(filter(c.basis, x -> x < c.fences.low OR x > c.fences.high)))"
    clip_sql = "CASE WHEN x < c.fences.low THEN c.fences.low WHEN x > c.fences.high THEN c.fences.high ELSE x END"
    metrics = _quality_metrics(expr(f"transform(table, {outliers_sql})"))

    def clean_cells(column: Column) -> Column:
        texts = arrays.fill_nulls(
            arrays.take(column["cells"], "kept_rows"), lit(MISSING)
        )
        return coalesce(column["basis"].cast("array<string>"), texts)

    tables = with_column_fields(_prepare_audit_tables(tables), fences=_outlier_bounds)
    tables = tables.withColumns(
        {"before": array(*metrics.values()), "kept_rows": _distinct_rows()}
    )
    tables = with_column_fields(
        tables, basis=lambda column: arrays.take(column["numbers"], "kept_rows")
    )
    tables = with_column_fields(
        tables, basis=lambda column: fill_nulls_with_median(column["basis"])
    )
    tables = with_column_fields(
        tables,
        basis=lambda column: arrays.bind(
            column, f"c -> transform(c.basis, x -> {clip_sql})"
        ),
    )
    zeros_sql = (
        "c -> coalesce(array_size(filter(c.basis, x -> c.no_zeros AND x = 0)), 0)"
    )
    tables = with_column_fields(
        tables, cells=clean_cells, zeros=lambda column: arrays.bind(column, zeros_sql)
    )
    items = arrays_zip(lit(list(metrics)), "before", array(*metrics.values()))
    return tables.select(
        "document_id", inline_outer(items).alias("item", "before", "after")
    )


def worst_csv_columns(
    documents: Documents, limit: int = AUDITED_WORST_COLUMNS
) -> DataFrame:
    """Return each CSV document's top columns by missing count, including sentinel zeros. Ties keep column order."""
    return build_report(
        documents,
        partial(_top_missing_columns, limit=limit),
        partial(long_audits.worst_columns, limit=limit),
    )


def _top_missing_columns(tables: DataFrame, limit: int) -> DataFrame:
    def count_missing(column: Column) -> Column:
        count = (arrays.null_count(column["cells"]) + column["zeros"]).cast("bigint")
        return struct(column["name"].alias("column_name"), count.alias("missing_count"))

    top_columns = arrays.top_k_by(
        transform("table", count_missing),
        lambda c: nullifzero(c["missing_count"]),
        limit,
    )
    ranked = _prepare_audit_tables(tables).select(
        "document_id", row_count().alias("rows"), posexplode_outer(top_columns)
    )
    missing_share_sql = "col.missing_count / rows AS missing_share"
    return ranked.dropna(subset="pos").selectExpr(
        "document_id", "pos + 1 AS rank", "col.*", missing_share_sql
    )
