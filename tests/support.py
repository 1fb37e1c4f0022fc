"""Shared test helpers: Spark session setup, test data directories, row builders and assertions."""

import math
import os
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime, timedelta, timezone
from pathlib import Path
from typing import Any
from uuid import uuid4

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from wattshed.schema import SPEC_SCHEMA
from wattshed.sources.tables import create_local_df

EXPORT_SCHEMA = StructType([*StructType().add("row_id", "long"), *SPEC_SCHEMA]).add(
    "notes", "string"
)

# A synthetic vehicle that passes every data quality rule.
VALID_VEHICLE = {
    "brand": "Alpha",
    "model": "One",
    "top_speed_kmh": 180,
    "battery_capacity_kwh": 60.0,
    "battery_type": "Lithium-ion",
    "range_km": 400,
    "towing_capacity_kg": 750,
    "cargo_volume_l": "450",
    "drivetrain": "FWD",
    "length_mm": 4500,
    "width_mm": 1800,
    "height_mm": 1500,
}


def start_session(checkpoint_dir: Path) -> SparkSession:
    """Start a local Spark session that writes scratch tables to ``checkpoint_dir``."""
    spark = (
        SparkSession.builder.master("local[*]")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "4g")
        # Tests run thousands of tiny jobs, for which the optimising JIT compiler only adds overhead.
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
        .config("spark.checkpoint.dir", str(checkpoint_dir))
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


@contextmanager
def settings(spark: SparkSession, values: dict[str, Any]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter that is populated on exit with the rows the block's jobs ``read`` from files and ``shuffled``."""
    sc = spark.sparkContext
    job_group = uuid4().hex
    metrics = Counter()
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    store = sc._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    for stage in map(store.lastStageAttempt, stage_ids):
        metrics.update(read=stage.inputRecords(), shuffled=stage.shuffleWriteRecords())


def get_supplied_data_dir(scale_factor: str) -> str:
    """Return the directory of the supplied test tables for a scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"], scale_factor))


def read_rows(data_dir: str, table: str) -> list[dict[str, Any]]:
    """Read a Parquet table from ``data_dir`` as a list of dicts."""
    return pq.read_table(Path(data_dir, f"{table}.parquet")).to_pylist()


def at(hours: float) -> datetime:
    """Return the timestamp ``hours`` after 2025-03-01 00:00 UTC."""
    return datetime(2025, 3, 1, tzinfo=timezone.utc) + timedelta(hours=hours)


def make_vehicle_df(
    spark: SparkSession, schema: StructType, overrides: Iterable[dict[str, Any]]
) -> DataFrame:
    """Build a DataFrame from per-row overrides of ``VALID_VEHICLE``; ``row_id`` counts from 1 unless given."""
    rows = [
        {"row_id": row_id, **VALID_VEHICLE, **row}
        for row_id, row in enumerate(overrides, 1)
    ]
    return create_local_df(
        spark,
        [[row.get(name) for name in schema.names] for row in rows],
        schema.toDDL(),
    )


def export(spark: SparkSession, *overrides: dict[str, Any]) -> DataFrame:
    """Build a raw export DataFrame from per-row overrides of ``VALID_VEHICLE``."""
    return make_vehicle_df(spark, EXPORT_SCHEMA, overrides)


def _cast_timestamps_to_utc(table: DataFrame | pa.Table) -> pa.Table:
    table = table.toArrow() if isinstance(table, DataFrame) else table
    types = [
        pa.timestamp("us", "UTC") if pa.types.is_timestamp(dtype) else dtype
        for dtype in table.schema.types
    ]
    return table.cast(pa.schema(zip(table.column_names, types)))


def tuples(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect all rows as tuples, with timestamps in UTC."""
    return list(
        zip(*[column.to_pylist() for column in _cast_timestamps_to_utc(table).columns])
    )


def _sort_key(row: Sequence[Any]) -> tuple:
    non_float_values = [str(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6g}" for value in row if isinstance(value, float)
    ]


def _values_match(a: Any, b: Any) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def assert_rows_equal(
    actual: DataFrame | list[tuple], expected: Iterable[tuple]
) -> None:
    """Assert that the rows match in any order, including duplicates, with a float tolerance of 1e-9."""
    actual_rows = sorted(
        tuples(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(sql: str, data_dir: str) -> pa.Table:
    """Run SQL in DuckDB against the Parquet tables in ``data_dir``."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                connection.execute(
                    f"CREATE TABLE {path.stem} AS SELECT * FROM read_parquet('{path}')"
                )
        return pa.table(connection.sql(sql))


def assert_matches_sql(result_df: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that ``result_df`` has the same columns, types and rows as the reference SQL result."""
    actual = _cast_timestamps_to_utc(result_df)
    expected = _cast_timestamps_to_utc(run_sql(sql, data_dir))
    assert actual.column_names == expected.column_names
    assert (
        actual.schema.types == expected.schema.types
    ), f"found {actual.schema.types}, expected {expected.schema.types}"
    assert_rows_equal(tuples(actual), tuples(expected))
