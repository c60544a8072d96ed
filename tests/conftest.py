"""Shared pytest fixtures."""

import pytest

from tests.support import get_data_folder, connect_duckdb, start_test_session
from tierwise.plans.workspace import Workspace
from tierwise.runtime import create_literal_df
from tierwise.sources.tables import Tables

NON_NULL_COLUMNS = {
    "customer_master": {"book", "customer_id", "yyyymm"},
    "population": {"customer_id", "yyyymm"},
    "feat_profile": {"customer_id", "yyyymm"},
    "feat_assets": {"customer_id", "yyyymm"},
    "feat_trading": {"customer_id", "yyyymm"},
    "model_scores": {"customer_id", "product", "scored_at", "segment", "yyyymm"},
    "app_activity": {"session_id", "snap_day"},
    "feature_glossary": {"glossary"},
    "retrain_log": {"log_id", "model_name", "retrain_time", "segment", "test_period"},
    "model_log": {
        "algorithm_name",
        "log_id",
        "model_name",
        "retrain_time",
        "segment",
        "target_name",
    },
    "run_info": {
        "frequency",
        "pred_time",
        "product",
        "run_id",
        "segment",
        "snap_date",
        "target_name",
    },
    "market_indicators": {"ym"},
}
TABLES_WITHOUT_DUPLICATES = {
    "retrain_log",
    "model_log",
    "run_info",
    "market_indicators",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_test_session(tmp_path_factory.mktemp("spark"))
    yield session
    session.stop()


@pytest.fixture
def table(spark):
    """Return a factory that builds a DataFrame from a DDL schema and rows."""
    return lambda schema, rows: create_literal_df(spark, rows, schema)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def sample_folder():
    return get_data_folder("sf0.01")


@pytest.fixture(scope="session")
def sample_tables(spark, sample_folder):
    return Tables.in_folder(spark, sample_folder)


@pytest.fixture(scope="session")
def messy_folder(tmp_path_factory):
    """Write the smallest sample tables with about 5% of nullable values set to null and 10% of rows duplicated."""
    folder = tmp_path_factory.mktemp("messy")
    conn = connect_duckdb(get_data_folder("sf0.001"))
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        select_list = ", ".join(
            (
                column
                if column in non_null_columns
                else f"if(hash(t::VARCHAR || '{column}') % 20 = 0, NULL, {column}) AS {column}"
            )
            for column in conn.sql(f"FROM {name}").columns
        )
        duplicates_sql = (
            ""
            if name in TABLES_WITHOUT_DUPLICATES
            else "UNION ALL FROM holed h WHERE hash(h::VARCHAR) % 10 = 0"
        )
        query = f"WITH holed AS (SELECT {select_list} FROM {name} t) FROM holed {duplicates_sql}"
        conn.sql(f"COPY ({query}) TO '{folder}/{name}.parquet'")
    return str(folder)


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Write every table with its schema and no rows."""
    folder = tmp_path_factory.mktemp("empty")
    conn = connect_duckdb(get_data_folder("sf0.001"))
    for name in NON_NULL_COLUMNS:
        conn.sql(f"COPY (FROM {name} LIMIT 0) TO '{folder}/{name}.parquet'")
    return str(folder)


@pytest.fixture(scope="class")
def small_groups_sliced():
    """Make every row eligible for boundary sampling, so even a few dozen rows are split into several slices."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tierwise.operators.ranking.HIGHEST_PROBE_TICKET", 2**63 - 1)
        yield


@pytest.fixture
def ten_scores(table):
    """Return ten scores for one product, with a tie, scores on tier boundaries, and four positive labels."""
    scores = [0.95, 0.90, 0.80, 0.62, 0.62, 0.40, 0.35, 0.31, 0.10, 0.0]
    labels = [1, 0, 1, 0, 1, 0, 0, 1, 0, 0]
    rows = [
        ("a", customer_id, *row)
        for customer_id, row in enumerate(zip(scores, labels, strict=True), 1)
    ]
    return table("product string, customer_id bigint, score double, y int", rows[::-1])
