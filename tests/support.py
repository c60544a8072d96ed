"""Shared test utilities."""

import math
import os
from collections.abc import Iterator
from contextlib import contextmanager
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame, SparkSession

from tierwise.session import build_session

DUCKDB_TYPES = {
    "VARCHAR": "string",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
}


def start_test_session(scratch_dir: Path) -> SparkSession:
    """Start a local SparkSession that writes all of its output under ``scratch_dir``."""
    settings = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "6g",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        "spark.sql.warehouse.dir": str(scratch_dir / "warehouse"),
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir / 'derby.log'}",
    }
    spark = build_session("local[*]", settings)
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def get_data_folder(name: str) -> str:
    """Return the path of the named sample dataset under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each Parquet table in the folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        files = path / "*.parquet" if path.is_dir() else path
        connection.sql(f"CREATE VIEW {path.stem} AS FROM read_parquet('{files}')")
    return connection


def _sort_key(row: tuple) -> tuple:
    """Build a sort key that compares non-float values first, so floating-point error cannot reorder rows."""
    exact_key = [
        repr(value)
        for value in row
        if value is not None and not isinstance(value, float)
    ]
    approx_key = [
        f"{value + 0.0:.6e}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact_key, approx_key


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, float) and isinstance(right, (float, int, Decimal)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_rows_equal(df: DataFrame, expected: list[tuple]) -> None:
    """Assert that the DataFrame contains exactly the expected rows, in any order, within floating-point tolerance."""
    actual_rows = sorted(map(tuple, df.collect()), key=_sort_key)
    expected_rows = sorted(map(tuple, expected), key=_sort_key)
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}: {actual_rows[:5]}"
    for actual_row, expected_row in zip(actual_rows, expected_rows, strict=True):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that the DataFrame's schema and rows match the result of a DuckDB query over the folder's tables."""
    expected = connect_duckdb(folder).sql(sql)
    expected_types = [
        DUCKDB_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
    ]
    assert df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_rows_equal(df, expected.fetchall())


def pairwise_auc(pairs: list[tuple[float, int]]) -> float:
    """Compute a reference AUC from (score, label) pairs by comparing every positive with every negative."""
    positives = [score for score, y in pairs if y == 1]
    negatives = [score for score, y in pairs if y == 0]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def collect_column_by_customer(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``customer_id``."""
    return [row[column] for row in df.orderBy("customer_id").collect()]


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


def stop(*_args, **_kwargs):
    raise SimulatedCrash


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Override session settings for the duration of a ``with`` block."""
    original_settings = {name: spark.conf.get(name) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(name, value)
