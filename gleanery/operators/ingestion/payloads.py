"""Ingest JSON and XML API responses, parsing each into its own table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    array_max,
    array_min,
    array_size,
    broadcast,
    col,
    concat_ws,
    expr,
    format_string,
    lit,
    regexp_like,
    struct,
    to_json,
    transform,
    when,
)

from gleanery.execution import join_large, stage
from gleanery.functions import arrays
from gleanery.functions.inline_tables import (
    explode_cells,
    null_cells,
    filter_without_pushdown,
    table_to_csv,
)
from gleanery.functions.parsing import run_stamp
from gleanery.functions.secrets import api_key_pattern, mask_bytes, mask_text
from gleanery.functions.text import concat_text, empty_to_null
from gleanery.functions.urls import API_KEY_PARAMETER, feed_slug, strip_api_key
from gleanery.operators.cleaning import long_tables
from gleanery.operators.cleaning.inline import clean_inline_tables
from gleanery.operators.cleaning.missing_rules import (
    DEFAULT_RULES,
    DROP_COLUMN,
    MissingValueRules,
)
from gleanery.operators.ingestion import runs
from gleanery.sources.responses import (
    parse_response_cells,
    parse_response_records,
    parse_response_table,
)

COUNT_COLUMNS = (
    "rows_before",
    "rows_after",
    "columns_before",
    "columns_after",
    "nulls_before",
    "nulls_after",
)
REPORT_COLUMNS = (
    "payload_id",
    "status",
    "title",
    "run_stamp",
    "safe_url",
    *COUNT_COLUMNS,
)


def record_cells(payloads_df: DataFrame) -> DataFrame:
    """Explode each record into one row per field: ``payload_id, record_no, column_name, cell``."""
    records_df = parse_response_records(payloads_df, "payload_id")
    return records_df.selectExpr(
        "payload_id", "record_no", "explode(fields) AS (column_name, cell)"
    )


def validate_payloads(
    payloads_df: DataFrame, rules: MissingValueRules = DEFAULT_RULES
) -> DataFrame:
    """Add ``title`` and ``status`` to every payload, plus ``raw_names``, counts and records for valid payloads.

    Records are stored in an inline ``table``. Payloads too large to inline are flagged ``is_long`` and read as rows later.
    The status is ``empty`` if cleaning would drop every row or every column.
    """
    response_body = when(runs.was_answered(), col("body"))
    parsed_df = payloads_df.withColumn(
        "parsed", parse_response_table(response_body, "response_format")
    )
    required_columns_sql = "array_remove(array_compact(array_append(coalesce(required_columns, array()), target_column)), '')"
    empty_after_cleaning_sql = f"""if(target_column != '',
        exists(parsed.fields, c -> c.name = target_column AND c.null_count = parsed.row_count),
        forall(parsed.fields, c -> c.null_count / parsed.row_count >= {rules.drop_threshold}))"""
    status = (
        when(~runs.was_answered(), "http_error")
        .when(expr("coalesce(array_size(parsed.fields), 0) = 0"), "no_records")
        .when(
            expr(
                f"array_size(array_except({required_columns_sql}, parsed.fields.name)) > 0"
            ),
            "missing_column",
        )
        .when(expr(empty_after_cleaning_sql), "empty")
        .otherwise(runs.SAVED)
    )
    with_status_df = parsed_df.withColumns(
        {
            "status": status,
            "title": concat_text(feed_slug("dataset_name"), runs.PROCESSED_SUFFIX),
        }
    )
    validated_df = with_status_df.withColumn(
        "parsed", when(col("status") == runs.SAVED, col("parsed"))
    )
    return validated_df.withColumns(
        {
            "table": col("parsed.table"),
            "is_long": expr("parsed IS NOT NULL AND parsed.table IS NULL"),
            "raw_names": col("parsed.fields.name"),
            "rows_before": col("parsed.row_count").cast("bigint"),
            "columns_before": array_size("parsed.fields"),
            "nulls_before": arrays.total("parsed.fields.null_count"),
        }
    ).drop("parsed")


def _select_long_payloads(validated_df: DataFrame) -> DataFrame:
    """Select payloads too large for an inline table and add ``table_id``, ``names`` and ``target``."""
    metadata_columns = {
        "table_id": col("payload_id"),
        "names": col("raw_names"),
        "target": empty_to_null("target_column"),
    }
    return filter_without_pushdown(validated_df, col("is_long")).withColumns(
        metadata_columns
    )


def cleaned_cells(
    payloads_df: DataFrame, rules: MissingValueRules = DEFAULT_RULES
) -> DataFrame:
    """Return one row per cell remaining after cleaning, with its text, numeric or timestamp value."""
    validated_df = validate_payloads(payloads_df, rules)
    cleaned_df = clean_inline_tables(validated_df, "target_column", rules)
    value_columns = {
        "text_value": "texts",
        "number_value": "numbers",
        "time_value": "times",
    }
    cells_df = explode_cells(
        cleaned_df, "payload_id", col("kept_rows"), **value_columns
    )
    inline_cells_df = cells_df.selectExpr(
        "payload_id", "row_no AS record_no", "column_name", *value_columns
    )
    if (
        tables_df := long_tables.prepare_table_metadata(
            _select_long_payloads(validated_df), rules
        )
    ).isEmpty():
        return inline_cells_df
    long_payloads_df = join_large(
        payloads_df,
        tables_df.selectExpr("table_id AS payload_id"),
        "payload_id",
        "left_semi",
    )
    raw_cells_df = long_tables.stage_cells(
        parse_response_cells(long_payloads_df, "payload_id")
    )
    _, cells_df = long_tables.clean_long_tables(tables_df, raw_cells_df, rules)
    return inline_cells_df.union(
        cells_df.select("table_id", "row_no", "name", "text", "number", "time")
    )


def _column_statistics(column: Column) -> Column:
    """Compute statistics for a cleaned column, matching those that ``describe_table`` returns for a large table."""
    numbers = column["numbers"]
    texts = column["texts"]
    times = column["times"]
    moments = arrays.moments(numbers)
    return struct(
        column["name"].alias("column"),
        arrays.value_count(column["cells"]).alias("value_count"),
        arrays.distinct_count(texts).alias("distinct_count"),
        arrays.mode(texts).alias("top"),
        moments["mean"].alias("mean"),
        arrays.bind(moments, "m -> sqrt(try_divide(m.squares, m.count - 1))").alias(
            "std"
        ),
        array_min(numbers).alias("min"),
        arrays.quantiles(numbers, [0.25, 0.5, 0.75]).alias("quartiles"),
        array_max(numbers).alias("max"),
        array_min(times).cast("string").alias("earliest"),
        array_max(times).cast("string").alias("latest"),
    )


def with_summaries(cleaned_df: DataFrame) -> DataFrame:
    """Format each cleaned table's ``statistics`` as a short ``summary`` to be indexed instead of its rows."""
    with_lists_df = cleaned_df.withColumns(
        {
            "dropped_list": expr(
                "if(array_size(dropped_columns) = 0, '없음', array_join(dropped_columns, ', '))"
            ),
            "kept_list": array_join("names", ", "),
        }
    )
    action_lines_sql = "transform(actions, step -> concat_ws(' ', '-', step.column || ':', step.action, '(' || step.value || ')'))"
    stats_lines = transform(
        "statistics", lambda column: concat_text("- ", to_json(column))
    )
    lines = [
        format_string("API 피드 요약: %s", "dataset_name"),
        format_string("주소: %s", "api_url"),
        format_string("받은 때: %s UTC", col("fetched_at").cast("string")),
        format_string(
            "정리 전후: 행 %d → %d, 열 %d → %d, 빈 칸 %d → %d", *COUNT_COLUMNS
        ),
        format_string(
            "버린 열: %s\n남긴 열: %s\n적용한 조치:", "dropped_list", "kept_list"
        ),
        expr(action_lines_sql),
        lit("열별 통계:"),
        stats_lines,
    ]
    summary = when(col("status") == runs.SAVED, concat_ws("\n", *lines))
    return with_lists_df.withColumn("summary", summary).drop("statistics")


def extract_api_keys(
    payloads_df: DataFrame, key_parameter: str = API_KEY_PARAMETER
) -> DataFrame:
    """Strip the API key from ``api_url``, and add the request's ``safe_url`` and a ``key_pattern`` for masking."""
    url = col("api_url")
    return payloads_df.withColumns(
        {
            "key_pattern": api_key_pattern("request_url", url, parameter=key_parameter),
            "safe_url": strip_api_key("request_url", key_parameter),
            "api_url": when(
                url.contains(key_parameter), strip_api_key(url, key_parameter)
            ).otherwise(url),
        }
    )


def _mask_api_key(text: Column) -> Column:
    return mask_text(text, col("key_pattern"))


def _mask_payloads(cleaned_df: DataFrame) -> DataFrame:
    """Mask the API key in the response body and reports. This runs after validation and cleaning, so it affects neither."""

    def mask_action(action: Column) -> Column:
        return action.withField("column", _mask_api_key(action["column"])).withField(
            "value", _mask_api_key(action["value"])
        )

    summary_columns = (
        name
        for name in ("summary", "dropped_list", "kept_list")
        if name in cleaned_df.columns
    )
    return cleaned_df.withColumns(
        {
            "body": mask_bytes(col("body"), col("key_pattern")),
            "actions": transform("actions", mask_action),
            "dropped_columns": transform("dropped_columns", _mask_api_key),
        }
        | {name: _mask_api_key(col(name)) for name in summary_columns}
    )


def _clean_inline_tables(
    validated_df: DataFrame, rules: MissingValueRules, summarize: bool
) -> DataFrame:
    """Clean each inline table and add counts, ``names``, ``actions`` and masked CSV for the raw and cleaned data."""

    def mask_column(column: Column) -> Column:
        cells = column["cells"]
        contains_api_key = regexp_like(array_join(cells, ","), "key_pattern")
        cells = when(contains_api_key, transform(cells, _mask_api_key)).otherwise(cells)
        return struct(_mask_api_key(column["name"]).alias("name"), cells.alias("cells"))

    cleaned_df = clean_inline_tables(
        validated_df.withColumn("raw_table", col("table")), "target_column", rules
    )
    if summarize:
        cleaned_df = cleaned_df.withColumn(
            "statistics", transform("table", _column_statistics)
        )
    masked_tables = {
        name: transform(name, mask_column) for name in ("table", "raw_table")
    }
    return cleaned_df.withColumns(
        {"names": col("table.name"), **masked_tables}
    ).withColumns(
        {
            "rows_after": array_size("kept_rows").cast("bigint"),
            "nulls_after": null_cells("table"),
            "content": table_to_csv(col("table")),
            "raw_content": table_to_csv(col("raw_table")),
        }
    )


def _build_long_runs(
    payloads_df: DataFrame, rules: MissingValueRules, summarize: bool
) -> runs.Runs:
    """Clean payloads too large for an inline table and build runs with multipart CSV output.

    Column names and cells are masked before they are first staged, and the API key is never staged.
    """
    validated_df = _select_long_payloads(validate_payloads(payloads_df, rules))
    raw_tables_df = long_tables.prepare_table_metadata(
        validated_df, rules, _mask_api_key
    )
    key_patterns_df = payloads_df.selectExpr("payload_id AS table_id", "key_pattern")
    key_patterns_df = (
        broadcast(key_patterns_df) if raw_tables_df.isLocal() else key_patterns_df
    )
    raw_cells_df = long_tables.stage_cells(
        parse_response_cells(payloads_df, "payload_id").join(
            key_patterns_df, "table_id"
        ),
        _mask_api_key,
    )

    tables_df, cells_df = long_tables.clean_long_tables(
        raw_tables_df, raw_cells_df, rules
    )
    # Mask again, because a reformatted number or date could match the API key.
    cells_df = stage(
        cells_df.join(key_patterns_df, "table_id")
        .withColumn("cell", _mask_api_key(col("cell")))
        .drop("key_pattern")
    )
    raw_parts_df, processed_parts_df = (
        stage(long_tables.cells_to_csv(*args))
        for args in ((raw_tables_df, raw_cells_df), (tables_df, cells_df))
    )
    null_counts_df = cells_df.groupBy("table_id").agg(
        expr("count_if(cell IS NULL) AS nulls_after")
    )
    results_df = validated_df.drop("names", "target").withColumn(
        "raw_content", lit(None).cast("string")
    )
    stats_dfs = [long_tables.column_statistics(cells_df)] if summarize else []
    for report_df in (
        tables_df,
        null_counts_df,
        runs.opening(processed_parts_df),
        *stats_dfs,
    ):
        results_df = results_df.join(report_df.hint("merge"), "table_id")
    runs_df = _to_runs(results_df.drop("table_id"), rules, summarize)
    return runs.long_runs(
        runs_df, file_path=raw_parts_df, processed_path=processed_parts_df
    )


def payload_runs(
    payloads_df: DataFrame,
    rules: MissingValueRules = DEFAULT_RULES,
    summarize: bool = False,
) -> runs.Runs:
    """Convert the output of :func:`extract_api_keys` to staged runs, each with ``REPORT_COLUMNS`` and its own files."""

    def process_long_payloads(long_payloads_df: DataFrame) -> runs.Runs:
        return _build_long_runs(
            join_large(
                payloads_df,
                long_payloads_df.select("payload_id"),
                "payload_id",
                "left_semi",
            ),
            rules,
            summarize,
        )

    results_df = _clean_inline_tables(
        validate_payloads(payloads_df, rules), rules, summarize
    )
    return runs.staged_runs(
        _to_runs(results_df, rules, summarize), process_long_payloads
    )


def _to_runs(
    results_df: DataFrame, rules: MissingValueRules, summarize: bool
) -> DataFrame:
    dropped_columns = expr(
        f"filter(actions, step -> step.action = '{DROP_COLUMN}').column"
    )
    cleaned_df = results_df.withColumns(
        {"columns_after": array_size("names"), "dropped_columns": dropped_columns}
    )
    cleaned_df = _mask_payloads(with_summaries(cleaned_df) if summarize else cleaned_df)
    slug = feed_slug("dataset_name")
    run_timestamp = run_stamp(col("fetched_at"))
    # Include the payload ID to avoid collisions between responses fetched in the same second.
    version = concat_ws("_", slug, run_timestamp, col("payload_id").cast("string"))
    with_paths_df = cleaned_df.withColumns(
        {
            "delivery_id": col("payload_id"),
            "source_type": lit(runs.API),
            "source_url": col("api_url"),
            "display_name": concat_text(col("dataset_name"), " 공공데이터"),
            "run_stamp": run_timestamp,
            "slot": concat_text(f"{runs.API}/", version),
            "response_path": runs.zone_path(
                runs.RAW_ZONE, runs.API, slug, version, "_response.", _format_suffix()
            ),
            "file_path": runs.zone_path(
                runs.RAW_ZONE, runs.API, slug, version, "_raw.csv"
            ),
            "processed_path": runs.zone_path(
                runs.PROCESSED_ZONE, runs.API, slug, version, runs.PROCESSED_SUFFIX
            ),
            "metadata_path": runs.zone_path(
                runs.PROCESSED_ZONE, runs.API, slug, version, "_metadata.json"
            ),
        }
    )
    raw_files = array(
        runs.file_entry(col("response_path"), col("body")),
        runs.file_entry(col("file_path"), col("raw_content")),
    )
    runs_df = with_paths_df.withColumns(
        {"raw_files": raw_files, "manifest_json": _build_manifest(rules)}
    )
    intermediate_columns = (
        "table",
        "raw_table",
        "names",
        "raw_names",
        "raw_content",
        "kept_rows",
    )
    return runs_df.drop("body", "request_url", "key_pattern", *intermediate_columns)


def _format_suffix() -> Column:
    return expr("if(response_format = 'json', 'json', 'xml')")


def _build_manifest(rules: MissingValueRules) -> Column:
    missing_report_sql = """struct(
        rows_before, rows_after, columns_before, columns_after,
        nulls_before AS missing_total_before, nulls_after AS missing_total_after,
        rows_before - rows_after AS dropped_rows, dropped_columns, actions)"""
    return runs.manifest(
        source="source_type",
        dataset_name="dataset_name",
        category_name="category_name",
        source_url="source_url",
        request_url="safe_url",
        response_format="response_format",
        collected_at="fetched_at",
        raw_response_file="response_path",
        raw_file="file_path",
        processed_file="processed_path",
        target_column="target_column",
        required_columns="required_columns",
        missing_drop_threshold=lit(rules.drop_threshold),
        missing_report=expr(missing_report_sql),
    )
