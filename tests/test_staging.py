"""Tests for draining staging tables and dropping them along with their data files."""

import uuid

import pytest
from pyspark.errors import AnalysisException

from tests.support import SimulatedCrash, assert_rows_equal, stop
from tierwise.plans.staging import StagingArea
from tierwise.queries.settings import RUN
from tierwise.sources.files import CommitLog, Folder

ASSETS_SCHEMA = "customer_id bigint, yyyymm int, cash_amt double"


@pytest.fixture
def staging(spark, tmp_path):
    staging_area = StagingArea(spark, f"staging_{uuid.uuid4().hex}")
    spark.sql(
        f"CREATE DATABASE {staging_area.database} LOCATION :path",
        {"path": str(tmp_path / "staging")},
    )
    return staging_area


def test_drain_drops_table_and_files_so_next_batch_starts_empty(
    spark, staging, workspace, table
):
    staging.deliver("assets", table(ASSETS_SCHEMA, [(1, 1, 0.5)] * 2))
    table_dir = Folder(spark, staging.table("assets").location())
    assert table_dir.names() and staging.drain(workspace, ["assets"], RUN) == {
        "assets": (2, 2, True)
    }
    assert not table_dir.names()
    with pytest.raises(AnalysisException):
        staging.table("assets").read()
    staging.table("assets").drop_if_present()

    staging.deliver("assets", table(ASSETS_SCHEMA, [(1, 1, 9.0), (1, 2, 1.5)]))
    assert staging.drain(workspace, ["assets"], RUN) == {"assets": (2, 1, True)}
    assert_rows_equal(
        workspace.snapshots("assets").read(), [(1, 1, 0.5), (1, 1, 0.5), (1, 2, 1.5)]
    )
    assert workspace.load_log.row_count() == workspace.key_digests.row_count() == 2


def test_drain_keeps_table_until_all_rows_are_stored(
    staging, workspace, table, monkeypatch
):
    staging.deliver("assets", table(ASSETS_SCHEMA, [(1, 1, 0.5)]))
    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(CommitLog, "commit", stop)
        staging.drain(workspace, ["assets"], RUN)
    staging.deliver("assets", table(ASSETS_SCHEMA, [(2, None, 0.5)]))
    staging.deliver("empty", table(ASSETS_SCHEMA, []))
    results = staging.drain(workspace, ["assets", "empty", "absent"], RUN)
    assert results == {
        "assets": (2, 1, False),
        "empty": (0, 0, False),
        "absent": (0, 0, False),
    }
    assert (
        staging.table("assets").read().count() == 2 and staging.table("empty").exists()
    )


def test_drain_loads_but_never_drops_unowned_table(staging, workspace, table):
    unowned_table = staging.table("assets")
    table(ASSETS_SCHEMA, [(1, 1, 0.5)]).write.saveAsTable(unowned_table.name)
    assert staging.drain(workspace, ["assets"], RUN) == {"assets": (1, 1, False)}
    with pytest.raises(PermissionError):
        unowned_table.drop_if_present()
    assert unowned_table.read().count() == 1
