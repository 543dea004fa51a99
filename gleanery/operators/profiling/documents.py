"""Profile the catalog's CSV documents, regardless of their size."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_size,
    arrays_overlap,
    arrays_zip,
    coalesce,
    col,
    expr,
    get,
    isnotnull,
    lit,
    lower,
    octet_length,
    posexplode,
    posexplode_outer,
    struct,
    transform,
    try_element_at,
    when,
)

from gleanery.errors import UnusableTableError
from gleanery.execution import join_large, materialize
from gleanery.functions import arrays
from gleanery.functions.columns import quoted
from gleanery.functions.inline_tables import (
    explode_cells,
    with_column_fields,
    row_count,
    transpose,
)
from gleanery.functions.names import inferred_name, has_csv_title
from gleanery.functions.parts import split_into_parts, repartition_and_stage_parts
from gleanery.functions.text import contains_any_sql, empty_to_null, squash, text_array
from gleanery.operators.cleaning.inline import coerce_inline_types
from gleanery.operators.profiling import roles
from gleanery.operators.profiling.columns import RECOMMENDED_TARGETS
from gleanery.operators.profiling.long_tables import LongTables
from gleanery.operators.profiling.statistics import PREVIEWED_COLUMNS
from gleanery.sources.csv_files import with_inferred_types
from gleanery.sources.csv_ranges import CsvTables, parse_parts
from gleanery.sources.csv_text import csv_table

# Documents above this size are parsed in parallel across multiple tasks.
MAX_INLINE_BYTES = 8 << 20

# Typical column names per domain (lowercase, without underscores or spaces), and the minimum number of matches.
CHURN_COLUMNS = (
    "age",
    "gender",
    "calls",
    "internetusage",
    "monthlycharge",
    "customersupportcalls",
    "contractlength",
    "datausage",
    "smsusage",
    "paymentmethod",
    "region",
    "churn",
)
HEART_COLUMNS = (
    "age",
    "sex",
    "chestpaintype",
    "restingbp",
    "cholesterol",
    "fastingbs",
    "restingecg",
    "maxhr",
    "exerciseangina",
    "oldpeak",
    "stslope",
    "heartdisease",
)
MIN_TYPICAL_COLUMNS = 6
WEATHER_COLUMNS = ["temperature", "precipitation", "visibility"]

# Substrings of a document's name that identify its domain.
DOMAIN_KEYWORDS = {
    "churn": ("churn", "고객", "이탈"),
    "heart": ("heart", "cardio", "심장"),
    "weather": ("weather", "기상"),
    "subway": ("subway", "지하철"),
    "real_estate": ("apartment", "apt", "아파트", "price"),
}


def _is_multipart(documents: DataFrame) -> Column:
    return isnotnull("part_count") if "part_count" in documents.columns else lit(False)


def csv_documents(documents: DataFrame) -> DataFrame:
    """Return the readable, non-empty CSV documents, replacing ``content`` with a parsed inline ``table``.

    Multipart documents are excluded; use :class:`CsvDocuments` to handle both kinds.
    """
    tables = documents.filter(
        has_csv_title("title") & ~_is_multipart(documents)
    ).withColumn("table", csv_table("content"))
    return tables.filter(row_count() > 0).drop("content")


def _split_by_size(
    documents: DataFrame, parts: DataFrame | None
) -> tuple[DataFrame, CsvTables | None]:
    """Return :func:`csv_documents` for small documents, and the parsed tables of large or multipart ones, if any."""
    is_multipart = _is_multipart(documents)
    documents = documents.filter(has_csv_title("title"))
    is_long = is_multipart | (octet_length("content") > MAX_INLINE_BYTES)
    if documents.filter(is_long).isEmpty():
        return csv_documents(documents), None
    text_parts = split_into_parts(
        documents.filter(is_long & ~is_multipart), "document_id"
    )
    if parts is not None:
        text_parts = text_parts.union(
            join_large(
                parts,
                documents.filter(is_multipart).select("document_id"),
                "document_id",
            )
        )
    elif not documents.filter(is_multipart).isEmpty():
        raise UnusableTableError(
            "Some documents are stored in parts, but these were not given."
        )
    text_parts = repartition_and_stage_parts(
        text_parts.withColumnRenamed("document_id", "table_id"), "table_id"
    )
    return csv_documents(documents.filter(~is_long)), parse_parts(text_parts)


class CsvDocuments:
    """Readable, non-empty CSV documents, split by size into ``inline`` tables and ``long`` tables, if any.

    Every report accepts this in place of a documents DataFrame. Use it to supply the ``parts`` of multipart
    documents, or to parse long tables once and reuse them across reports.
    """

    def __init__(self, documents: DataFrame, parts: DataFrame | None = None) -> None:
        self.inline, parsed = _split_by_size(documents, parts)
        self.long = None if parsed is None else LongTables(parsed, documents)


Documents = DataFrame | CsvDocuments


def build_report(
    documents: Documents,
    inline_report_fn: Callable[[DataFrame], DataFrame],
    long_report_fn: Callable[[LongTables], DataFrame],
) -> DataFrame:
    """Union the inline and long-table reports. Both functions must return the same rows for the same table."""
    tables = (
        documents if isinstance(documents, CsvDocuments) else CsvDocuments(documents)
    )
    report = inline_report_fn(tables.inline)
    return (
        report
        if tables.long is None
        else report.unionByName(long_report_fn(tables.long))
    )


def expand_csv_documents(
    documents: DataFrame, parts: DataFrame | None = None
) -> DataFrame:
    """Explode readable CSV documents into one row per cell, including multipart documents stored in ``parts``."""
    inline_tables, long_tables = _split_by_size(documents, parts)
    inline_cells = explode_cells(
        inline_tables,
        "document_id",
        arrays.indexes(get("table", 0)["cells"]),
        cell="cells",
    )
    if long_tables is None:
        return inline_cells
    rows = join_large(
        long_tables.rows,
        long_tables.headers.withColumnRenamed("cells", "names"),
        "table_id",
    )
    long_cells = rows.select(
        "table_id", "row_no", posexplode(arrays_zip("names", "cells"))
    )
    return inline_cells.union(
        long_cells.selectExpr("table_id", "row_no", "pos + 1", "col.*")
    )


def document_as_table(
    documents: DataFrame, document_id: int, key: str, parts: DataFrame | None = None
) -> DataFrame:
    """Load one CSV document as a typed DataFrame for large-table jobs, adding ``key`` as a row number if absent."""
    inline_tables, table = _split_by_size(
        documents.filter(col("document_id") == document_id), parts
    )
    if table is None:
        inline_table = materialize(inline_tables.select("table"))
        rows = inline_table.select(
            posexplode(transpose(col("table.cells"))).alias("pos", "cells")
        )
        table = CsvTables(
            inline_table.selectExpr("table.name AS cells"),
            rows.selectExpr("pos + 1 AS row_no", "cells"),
        )
    if table.rows.isEmpty():
        raise UnusableTableError(
            f"Document {document_id} is not a readable CSV table with rows."
        )
    column_names = table.headers.first().cells
    key_exprs = [] if key in column_names else [f"string(row_no) AS {quoted(key)}"]
    column_exprs = (
        f"cells[{index}] AS {quoted(name)}" for index, name in enumerate(column_names)
    )
    return with_inferred_types(table.rows.selectExpr(*key_exprs, *column_exprs))


def classify_inline_columns(tables: DataFrame) -> DataFrame:
    """Add ``stats`` (the input to the role rules) and ``role`` fields to every column of typed inline tables."""

    def with_stats(column: Column, index: Column) -> Column:
        numbers = column["numbers"]
        times = column["times"]
        cells = column["cells"]
        kind = when(numbers.isNotNull(), roles.NUMERIC).when(
            times.isNotNull(), roles.DATE
        )
        stats = struct(
            column["name"].alias("column_name"),
            (index + 1).alias("position"),
            kind.otherwise(roles.CATEGORICAL).alias("kind"),
            (index + 1 == array_size("table")).alias("is_last"),
            array_size(cells).alias("row_count"),
            coalesce(*map(arrays.value_count, (numbers, times, cells))).alias(
                "value_count"
            ),
            coalesce(*map(arrays.distinct_count, (numbers, times, cells))).alias(
                "distinct_count"
            ),
        )
        return column.withField("stats", stats)

    tables_with_stats = tables.withColumn("table", transform("table", with_stats))
    return with_column_fields(
        tables_with_stats, role=lambda column: roles.role(column["stats"])
    )


def classified_tables(tables: DataFrame) -> DataFrame:
    """Return ``document_id`` and a typed, classified ``table`` for the output of :func:`csv_documents`."""
    return classify_inline_columns(
        coerce_inline_types(tables.select("document_id", "table"))
    )


def _build_column_report(
    documents: Documents, report_fn: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Build a report that needs only the column summaries available in :attr:`LongTables.outlines`."""
    return build_report(
        documents,
        lambda tables: report_fn(classified_tables(tables)),
        lambda tables: report_fn(tables.outlines),
    )


def _target_positions(limit: int) -> Column:
    """Return the positions of a classified table's top target candidates, highest score first."""

    def score_candidate(column: Column) -> Column:
        score = when(
            roles.is_usable(column["role"]), roles.target_score(column["stats"])
        )
        return arrays.bind(score, "score -> if(score > 0, score, null)")

    return arrays.top_k_by(
        arrays_zip("table.role", "table.stats"), score_candidate, limit
    )["stats"]["position"]


def best_target_position() -> Column:
    """Return the 1-based position of a classified table's best target candidate, or null if there is none."""
    return get(_target_positions(1), 0)


def classify_csv_columns(documents: Documents) -> DataFrame:
    """Return one row per column of each readable CSV document, with its role and, for recommended targets, its rank."""
    return _build_column_report(documents, _column_roles)


def _column_roles(classified: DataFrame) -> DataFrame:
    ranked = classified.withColumn("targets", _target_positions(RECOMMENDED_TARGETS))
    return ranked.selectExpr(
        "document_id", "targets", "inline(arrays_zip(table.role, table.stats))"
    ).selectExpr(
        *("document_id", "stats.position", "stats.column_name", "stats.kind", "role"),
        "bigint(stats.row_count - stats.value_count) AS null_count",
        "bigint(stats.distinct_count) AS distinct_count",
        "nullif(int(array_position(targets, stats.position)), 0) AS target_rank",
    )


def explain_target_candidates(documents: Documents) -> DataFrame:
    """Return each readable CSV document's recommended targets, with the keywords and reasons behind their scores."""
    return _build_column_report(documents, _target_candidates)


def _target_candidates(classified: DataFrame) -> DataFrame:
    candidate_stats = arrays.take(
        "table.stats",
        transform(_target_positions(RECOMMENDED_TARGETS), lambda pos: pos - 1),
    )
    ranked = classified.select(
        "document_id", posexplode_outer(candidate_stats).alias("pos", "stats")
    )
    stats = col("stats")
    return ranked.dropna(subset="pos").select(
        "document_id",
        (col("pos") + 1).alias("rank"),
        "stats.column_name",
        roles.target_score(stats).alias("score"),
        roles.task(stats).alias("task"),
        stats["distinct_count"].cast("bigint").alias("distinct_count"),
        (stats["row_count"] - stats["value_count"]).cast("bigint").alias("null_count"),
        roles.target_keywords(stats).alias("keywords"),
        roles.target_reasons(stats).alias("reasons"),
        (col("pos") == 0).alias("is_recommended"),
    )


def profile_csv_documents(documents: Documents) -> DataFrame:
    """Return one row per readable CSV document: size, column kinds, null counts, date range and best target."""
    return _build_column_report(documents, _build_profiles)


def _build_profiles(classified: DataFrame) -> DataFrame:
    stats = col("table.stats")
    first_date_column = get(array_compact("table.times"), 0)
    year_column = arrays.find(
        "table",
        lambda column: (lower(column["name"]) == "year")
        & column["numbers"].isNotNull(),
    )

    def get_period_bound(bound_fn) -> Column:
        year = bound_fn(year_column["numbers"]).try_cast("bigint")
        return coalesce(
            bound_fn(first_date_column).cast("date").cast("string"), year.cast("string")
        )

    def count_matching_columns(field: str, value: str) -> Column:
        return arrays.count(field, lambda x: x == value).alias(f"{value}_columns")

    cell_count = arrays.total(stats["row_count"])
    null_count = cell_count - arrays.total(stats["value_count"])
    return classified.select(
        "document_id",
        get(stats["row_count"], 0).cast("bigint").alias("row_count"),
        array_size("table").alias("column_count"),
        *(
            count_matching_columns("table.stats.kind", kind)
            for kind in (roles.NUMERIC, roles.DATE, roles.CATEGORICAL)
        ),
        count_matching_columns("table.role", roles.IDENTIFIER),
        null_count.alias("null_cells"),
        (null_count / cell_count).alias("null_share"),
        array_join(F.slice("table.name", 1, PREVIEWED_COLUMNS), ", ").alias(
            "first_columns"
        ),
        get_period_bound(array_min).alias("period_start"),
        get_period_bound(array_max).alias("period_end"),
        try_element_at("table.name", best_target_position()).alias("target_column"),
    )


def with_domain(tables: DataFrame) -> DataFrame:
    """Add ``domain`` and the churn and heart column match counts to CSV documents with an inline ``table``."""
    column_names = col("table.name")
    display_name = lower(
        coalesce(empty_to_null("display_name"), inferred_name("title", column_names))
    )

    def count_matches(domain_columns: list[str]) -> Column:
        return array_size(
            array_intersect(
                transform(column_names, squash), expr(text_array(domain_columns))
            )
        )

    domain_signals = tables.withColumns(
        {
            "_shown_name": display_name,
            "churn_hits": count_matches(CHURN_COLUMNS),
            "heart_hits": count_matches(HEART_COLUMNS),
            "_has_weather_column": arrays_overlap(
                transform(column_names, lower), lit(WEATHER_COLUMNS)
            ),
        }
    )

    def has_keyword(text_sql: str, domain: str) -> Column:
        return expr(contains_any_sql(text_sql, DOMAIN_KEYWORDS[domain]))

    domain = (
        when(
            (col("churn_hits") >= MIN_TYPICAL_COLUMNS)
            | has_keyword("_shown_name", "churn"),
            "churn",
        )
        .when(
            (col("heart_hits") >= MIN_TYPICAL_COLUMNS)
            | has_keyword("_shown_name", "heart"),
            "heart",
        )
        .when(
            col("_has_weather_column") | has_keyword("lower(title)", "weather"),
            "weather",
        )
        .when(has_keyword("lower(title)", "subway"), "subway")
        .when(has_keyword("lower(title)", "real_estate"), "real_estate")
        .otherwise("generic")
    )
    return domain_signals.withColumn("domain", domain).drop(
        "_shown_name", "_has_weather_column"
    )


def detect_domain(documents: Documents) -> DataFrame:
    """Return the domain of each readable CSV document, with its churn and heart column match counts."""

    def build_domain_report(tables: DataFrame) -> DataFrame:
        return with_domain(tables).select(
            "document_id", "domain", "churn_hits", "heart_hits"
        )

    return build_report(
        documents,
        build_domain_report,
        lambda long_tables: build_domain_report(long_tables.named),
    )
