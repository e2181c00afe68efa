"""Shared fixtures, including the local Spark session and sample input directories."""

import json
import os
import uuid
from collections.abc import Callable, Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from starmart.operators.skew import MIN_HOT_ROWS
from starmart.session import build_session, configured
from starmart.sources.databases import JdbcDatabase
from starmart.sources.staging import Staging
from tests.inputs import generate_edge_case_inputs, make_minimal_inputs, write_inputs

# The event log is only needed for task metrics. These events would bloat it with query plans.
PLAN_EVENTS = (
    "org.apache.spark.sql.execution.ui.SparkListenerSQLExecutionStart",
    "org.apache.spark.sql.execution.ui.SparkListenerSQLAdaptiveExecutionUpdate",
)


def get_sample_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], name))


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> Iterator[SparkSession]:
    """Provide a local session in a time zone far from UTC to expose time zone dependencies."""
    tmp_dir = tmp_path_factory.mktemp("spark")
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.sql.session.timeZone": "Pacific/Auckland",
            "spark.checkpoint.dir": str(tmp_dir / "shared"),
            "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
            "spark.eventLog.enabled": "true",
            "spark.eventLog.dir": str(tmp_path_factory.mktemp("events")),
            "spark.eventLog.compress": "false",
            "spark.eventLog.rolling.enabled": "false",
            "spark.eventLog.excludedPatterns": ",".join(PLAN_EVENTS),
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": f"-Dderby.system.home={tmp_dir}",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> str:
    return get_sample_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_sample_dir() -> str:
    return get_sample_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_inputs()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def stage(
    spark: SparkSession, tmp_path_factory: pytest.TempPathFactory
) -> Callable[..., Staging]:
    """Return a factory that stages the minimal inputs in a new directory, with table overrides."""

    def stage_inputs(**overrides: list[dict]) -> Staging:
        data_dir = tmp_path_factory.mktemp("inputs")
        return Staging(
            spark, write_inputs(data_dir, **make_minimal_inputs() | overrides)
        )

    return stage_inputs


@pytest.fixture
def small_groups_are_hot(spark: SparkSession) -> Iterator[None]:
    """Lower the hot-key threshold so that small inputs exercise skew handling."""
    with configured(spark, {MIN_HOT_ROWS: 1}):
        yield


@pytest.fixture
def task_metrics(spark: SparkSession) -> Iterator[Callable[[], list[dict]]]:
    """Provide a function returning per-task metrics since the test began or the previous call."""
    [log_path] = Path(spark.conf.get("spark.eventLog.dir")).glob("local-*")
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()

    def flush_event_log() -> None:
        spark.range(1).count()
        listener_bus.waitUntilEmpty()

    def read_metrics() -> list[dict]:
        flush_event_log()
        task_end_events = [
            json.loads(line) for line in log if b'"SparkListenerTaskEnd"' in line[:40]
        ]
        return [
            event["Task Metrics"]
            for event in task_end_events
            if "Task Metrics" in event
        ]

    flush_event_log()
    with log_path.open("rb") as log:
        log.seek(log_path.stat().st_size)
        yield read_metrics


@pytest.fixture
def shuffled_rows_per_task(
    task_metrics: Callable[[], list[dict]],
) -> Callable[[], list[int]]:
    """Provide a function returning each task's shuffle read row count since the test began."""
    return lambda: [
        task["Shuffle Read Metrics"]["Total Records Read"] for task in task_metrics()
    ]


@pytest.fixture
def rows_read(task_metrics: Callable[[], list[dict]]) -> Callable[[], int]:
    """Provide a function counting the rows scanned since the test began or the previous call."""
    # Subtract the one row scanned by the job that flushes the event log.
    return (
        lambda: sum(task["Input Metrics"]["Records Read"] for task in task_metrics())
        - 1
    )


@pytest.fixture
def database(spark: SparkSession) -> JdbcDatabase:
    """Return an empty in-memory Derby database embedded in Spark's JVM (no server or port)."""
    return JdbcDatabase(
        spark, f"jdbc:derby:memory:{uuid.uuid4().hex};create=true", connections=3
    )
