import os

import pytest

from gleanery.session import build_session
from gleanery.sources.warehouse import Warehouse
from tests.odd_tables import write_edge_case_tables
from tests.support import make_event_reader, sum_task_metric

EXCLUDED_EVENTS = [
    *(
        f"SparkListener{name}"
        for name in ("TaskStart", "TaskEnd", "JobStart", "StageSubmitted")
    ),
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
]


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.eventLog.enabled": "true",
        "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
        "spark.eventLog.compress": "false",
        "spark.eventLog.rolling.enabled": "false",
        "spark.eventLog.excludedPatterns": ",".join(EXCLUDED_EVENTS),
        "spark.sql.ui.explainMode": "simple",
    }
    session = build_session("local[*]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_dir(spark, tmp_path_factory) -> str:
    return write_edge_case_tables(tmp_path_factory.mktemp("odd-tables"))


@pytest.fixture
def new_events(spark):
    return make_event_reader(spark)


@pytest.fixture
def shuffled_bytes(new_events):
    """Return a function that reports the shuffle bytes written by the test."""
    return lambda: sum_task_metric(new_events(), "shuffle.write.bytesWritten")


@pytest.fixture
def tiny_parts(monkeypatch):
    """Lower the size limits so that even short texts are split into many parts and scanned in many spans."""
    monkeypatch.setattr("gleanery.functions.parts.PART_CHARS", 25)
    monkeypatch.setattr("gleanery.functions.running.ROWS_PER_SPAN", 3)


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))


@pytest.fixture
def nothing_is_small(monkeypatch):
    """Lower the size thresholds so that small inputs exercise the large-data code paths."""
    monkeypatch.setattr("gleanery.execution.SMALL_RESULT_ROWS", 1)
    monkeypatch.setattr("gleanery.execution.CHEAP_SHUFFLE_BYTES", 0)
    monkeypatch.setattr("gleanery.execution.MAX_BROADCAST_BYTES", 200)
    monkeypatch.setattr("gleanery.operators.common.ordering.SMALL_RESULT_ROWS", 1)
    monkeypatch.setattr(
        "gleanery.operators.common.request_scan.MAX_BROADCAST_REQUESTS", 3
    )
    monkeypatch.setattr("gleanery.operators.common.request_scan.ROWS_PER_TILE", 20)
    monkeypatch.setattr("gleanery.operators.cleaning.encoding.MAX_BROADCAST_BYTES", 0)
