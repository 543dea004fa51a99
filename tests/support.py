"""Helpers to build small tables and compare results."""

import datetime
import io
import json
import math
import operator
import zipfile
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from gleanery.execution import create_local_dataframe
from gleanery.sources.tables import SCHEMAS


def make_timestamp(day: int, hour: int = 0, second: int = 0) -> datetime.datetime:
    """Return a timestamp in January 2025."""
    return datetime.datetime(2025, 1, day, hour) + datetime.timedelta(seconds=second)


def make_zip(members: dict[str, bytes | str]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for path, content in members.items():
            archive.writestr(path, content)
    return buffer.getvalue()


def table(spark, name: str, rows: list[dict]) -> DataFrame:
    """Create a DataFrame with the named source table's schema. Missing fields are null."""
    return create_local_dataframe(spark, rows, SCHEMAS[name])


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def collect_column(df: DataFrame, name: str, order_by: str) -> list:
    return [
        row[name] for row in sorted(collect_rows(df), key=lambda row: row[order_by])
    ]


@cache
def stored_rows(data_dir: str, name: str) -> list[dict]:
    """Read a table's rows, deduplicated and sorted by the first column."""
    rows_by_key = {
        next(iter(row.values())): row
        for row in pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()
    }
    return [rows_by_key[key] for key in sorted(rows_by_key)]


def query_duckdb(sql: str, data_dir: str) -> list[dict]:
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        cursor = connection.execute(sql)
        return [
            dict(zip((column[0] for column in cursor.description), row))
            for row in cursor.fetchall()
        ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(
            _is_close(*pair, tolerance) for pair in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float | int):
        return math.isclose(left, right, rel_tol=tolerance, abs_tol=tolerance)
    return left == right


def assert_same_rows(
    actual: list[dict], expected: list[dict], tolerance: float = 1e-9
) -> None:
    """Assert that the rows match in any order, comparing only the columns in ``expected``."""
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(expected[0]) if expected else []
    sort_columns = [
        name
        for name in columns
        if not any(isinstance(row[name], float | list) for row in actual)
    ]

    def sort_key(row: dict) -> list[str]:
        return [str(row[name]) for name in sort_columns]

    for actual_row, expected_row in zip(
        sorted(actual, key=sort_key), sorted(expected, key=sort_key)
    ):
        pairs = {name: (actual_row[name], expected_row[name]) for name in columns}
        mismatches = {
            name: pair
            for name, pair in pairs.items()
            if not _is_close(*pair, tolerance)
        }
        assert not mismatches, f"{mismatches} in row {sort_key(expected_row)[:3]}"


def make_event_reader(spark):
    """Return a reader that yields the Spark events logged since it was created or last called."""
    (log_path,) = Path(spark.conf.get("spark.eventLog.dir")).glob("*.inprogress")

    def get_log_size() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty(60_000)
        return log_path.stat().st_size

    def read_events(start_offset: int, end_offset: int):
        with log_path.open("rb") as log_file:
            log_file.seek(start_offset)
            while log_file.tell() < end_offset:
                yield json.loads(log_file.readline())

    offsets = [get_log_size()]

    def read_new_events():
        offsets.append(get_log_size())
        return read_events(*offsets[-2:])

    return read_new_events


def sum_task_metric(events, name: str) -> int:
    """Sum a task metric across the stages completed in the given events."""
    metrics = (
        metric
        for event in events
        for metric in event.get("Stage Info", {}).get("Accumulables", [])
    )
    return sum(
        metric["Value"] for metric in metrics if metric.get("Name", "").endswith(name)
    )


def concat_file_parts(parts_df: DataFrame, *key_columns: str) -> dict:
    """Concatenate each file's parts in order and return the contents keyed by the values of ``key_columns``."""
    contents = {}
    for row in sorted(collect_rows(parts_df), key=lambda row: row["part_no"] or 0):
        file_key = operator.itemgetter(*key_columns)(row)
        contents[file_key] = contents.get(file_key, b"") + row["content"]
    return contents
