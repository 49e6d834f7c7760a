"""Helpers for building small inputs and comparing results."""

import importlib
import importlib.util
import math
import uuid
from collections.abc import Callable
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from pathcredit import schemas
from pathcredit.cli import find_jobs
from pathcredit.sources.audit import AuditLog, AuditRecord

JOBS = find_jobs()
BASE_TIME = datetime(2025, 3, 3, tzinfo=UTC)


def at(hours: float | None) -> datetime | None:
    """Return the timestamp ``hours`` after ``BASE_TIME`` (a Monday at midnight UTC)."""
    return None if hours is None else BASE_TIME + timedelta(hours=hours)


def touch(uid, hours, channel, conversion=0, campaign="c") -> tuple:
    """Build one touch log row."""
    return (uid, at(hours), "impression", channel, conversion, campaign)


def make_journey_touches(
    uid: str, channels: str | list, converts: bool = False
) -> list[tuple]:
    """Build hourly touches on ``channels``, marking the last as a conversion if ``converts``."""
    last = len(channels) - 1
    return [
        touch(uid, i, name, int(converts and i == last))
        for i, name in enumerate(channels)
    ]


def make_arrow_table(rows: list[tuple], schema: str) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )


def make_df(
    spark: SparkSession, rows: list[tuple], schema: str = schemas.TOUCHES
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(rows, schema), schema)


def write_datasets(folder: Path, **tables: list[tuple]) -> str:
    """Write the input tables as Parquet and return the folder path. Omitted tables are empty."""
    for name, schema in schemas.DATASET_SCHEMAS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def get_reference_sql(job_name: str) -> str | None:
    """Return a job's DuckDB reference query from its companion ``_sql`` module, if any."""
    sql_module = f"{JOBS[job_name].__module__}_sql"
    if importlib.util.find_spec(sql_module) is None:
        return None
    return getattr(importlib.import_module(sql_module), job_name.upper(), None)


def run_duckdb_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables."""
    with duckdb.connect() as conn:
        for name in schemas.DATASET_SCHEMAS:
            conn.read_parquet(f"{data_dir}/{name}.parquet").create_view(name)
        return conn.sql(query).to_arrow_table()


def collect_tuples(result: DataFrame | pa.Table | list) -> list[tuple]:
    """Collect a result as tuples with timezone-aware timestamps."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        return list(zip(*(column.to_pylist() for column in result.columns)))
    return [tuple(row) for row in result]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that the rows are equal as multisets, comparing floats within ``tolerance``."""
    actual, expected = (
        sorted(collect_tuples(rows), key=_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"got {actual_row!r:.600}, wanted {expected_row!r:.600}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, wanted {len(expected)}"


def assert_matches_sql(result: DataFrame, data_dir: str, query: str) -> None:
    expected = run_duckdb_sql(data_dir, query)
    assert result.columns == expected.column_names
    assert_same_rows(result, expected)


def interrupt_at_every_write(monkeypatch, job: Callable):
    """Retry ``job`` until it succeeds, injecting a failure before and after each audit log append."""
    original_append = AuditLog.append
    interrupted_writes = set()

    def append_with_failure(audit: AuditLog, record: AuditRecord) -> None:
        if (audit.folder.path, record.version) in interrupted_writes:
            original_append(audit, record)
        interrupted_writes.add((audit.folder.path, record.version))
        raise InterruptedError("stopped by the test")

    with monkeypatch.context() as patch:
        patch.setattr(AuditLog, "append", append_with_failure)
        for _ in range(60):
            try:
                result = job()
            except Exception as error:
                if "stopped by the test" not in str(error):
                    raise
            else:
                assert interrupted_writes
                return result
    raise AssertionError("the job keeps repeating its writes")


def count_rows_read(spark: SparkSession, action: Callable) -> int:
    """Count the rows an action reads from files across all tasks, including checkpoints."""
    return sum_stage_metrics(spark, action, "inputRecords")[0]


def sum_stage_metrics(
    spark: SparkSession, action: Callable, *metric_names: str
) -> list[int]:
    """Run an action and sum each named Spark metric across all of its stages."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    sc.setJobGroup(job_group, "counted by a test")
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }
    attempts = list(map(status_store.lastStageAttempt, stages))
    return [
        sum(getattr(attempt, name)() for attempt in attempts) for name in metric_names
    ]


def _sort_key(row: tuple) -> list:
    def key(value):
        if value is None:
            return (0,)
        if isinstance(value, list):
            return (1, [key(item) for item in value])
        if isinstance(value, float):
            return (2,) if math.isnan(value) else (1, float(f"{value:.9g}"))
        return (1, value)

    return [key(value) for value in row]


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, list | tuple) and isinstance(expected, list | tuple):
        pairs = zip(actual, expected)
        return len(actual) == len(expected) and all(
            _is_close(*pair, tolerance) for pair in pairs
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=tolerance
        )
    return actual == expected
