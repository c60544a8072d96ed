"""Tests for shared scratch space, size-limited broadcasts and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from tests.support import (
    SimulatedCrash,
    assert_rows_equal,
    get_physical_plan,
    session_settings,
    stop,
)
from tierwise.runtime import (
    broadcast_if_small,
    run_concurrently,
    join_null_safe,
    map_concurrently,
    make_scratch_path,
    session_defaults,
    get_shared_dir,
)
from tierwise.sources.files import ScratchSpace


def session_without_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = (
        session.sparkContext.getCheckpointDir.return_value
    ) = None
    session.sparkContext.master = master
    return session


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert make_scratch_path(spark, "frame").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_shared_folder(master))


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    session = session_without_shared_folder("local[2]")
    shared_dir = get_shared_dir(session)
    assert Path(shared_dir).parent == tmp_path
    session.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


@pytest.mark.parametrize(
    ("max_rows", "join"), [(3, "BroadcastHashJoin"), (2, "SortMergeJoin")]
)
def test_broadcasts_table_only_within_row_limit(spark, table, max_rows, join):
    lookup_df = table("product string, size int", [("a", 1), ("b", 2), (None, 3)])
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined_df = join_null_safe(
            lookup_df.drop("size"), broadcast_if_small(lookup_df, max_rows), ["product"]
        )
        assert join in get_physical_plan(joined_df)
        assert_rows_equal(joined_df, lookup_df.collect())


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert map_concurrently(
        spark, lambda size: spark.range(size).count(), [30, 10, 20]
    ) == [30, 10, 20]
    with pytest.raises(SimulatedCrash):
        run_concurrently(spark, spark.range(1).count, stop)


def test_scratch_tables_are_deleted_on_replace_and_context_exit(spark):
    shared_dir = Path(get_shared_dir(spark))
    with ScratchSpace(spark, "doubled") as scratch:
        df = scratch.store(spark.range(3))
        df = scratch.replace(df.union(df))
        assert df.count() == 6 and len(list(shared_dir.glob("doubled-*"))) == 1
    assert shared_dir.exists() and not list(shared_dir.glob("doubled-*"))


def test_session_defaults_keep_explicit_settings_and_reset_on_exit(spark):
    config_keys = "spark.sql.shuffle.partitions", "spark.sql.files.maxRecordsPerFile"
    with session_defaults(spark, dict.fromkeys(config_keys, "77")):
        assert [spark.conf.get(key) for key in config_keys] == ["8", "77"]
    assert [spark.conf.get(key) for key in config_keys] == ["8", "0"]


def test_session_default_stays_set_until_last_overlapping_context_exits(spark):
    first_context, second_context = (
        session_defaults(spark, {"spark.tierwise.example": "on"}) for _ in range(2)
    )
    first_context.__enter__()
    with second_context:
        first_context.__exit__(None, None, None)
        assert spark.conf.get("spark.tierwise.example", None) == "on"
    assert spark.conf.get("spark.tierwise.example", None) is None
