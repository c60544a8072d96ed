"""Tests for logging and restart behaviour in retraining and the monthly cycle, using models with few trees."""

import datetime as dt
import json
import threading
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, stop
from tierwise import cli
from tierwise.models.settings import Boosting
from tierwise.operators.quality import MissingSnapshotError
from tierwise.operators.registry import decode_tier_specs, get_latest_records
from tierwise.plans.fortnight import retrain_and_publish_fortnight
from tierwise.plans.workspace import Run
from tierwise.products import ESTABLISHED
from tierwise.queries.panels import fortnight_panel_build
from tierwise.queries.settings import CATALOGUE, RUN

FAST_BOOSTING = Boosting(trees=12)
WEALTH = CATALOGUE["wealth"].only(ESTABLISHED)
CHURN = CATALOGUE["churn"]
LATER_RUN = Run(RUN.at + dt.timedelta(hours=1))


def get_statuses(outcomes):
    return {outcome.product: outcome.status for outcome in outcomes}


def get_current_run_rows(log):
    return {
        row.product: row
        for row in get_latest_records(
            log.read().filter(F.col("log_id") >= RUN.first_id)
        ).collect()
    }


def test_fortnightly_rerun_reuses_model_and_list(spark, sample_folder, workspace):
    panel_df = fortnight_panel_build(spark, sample_folder)
    for snapshot_days, run in (
        ((20260222, 20260308, 20260322), RUN),
        *[((20260308, 20260322, 20260405), LATER_RUN)] * 2,
    ):
        retrain_and_publish_fortnight(
            workspace, panel_df, *snapshot_days, run, Boosting(trees=2)
        )
    run_info_df = workspace.run_info.read().select("snap_date", "edition")
    assert_rows_equal(run_info_df, [("2026/03/22", "1.1"), ("2026/04/05", "1.2")])
    assert (
        workspace.lists.read().count()
        == panel_df.filter("snap_day >= 20260322").count()
    )
    assert workspace.fortnight_backtest_log.read().count() == 2


def test_cli_runs_every_job(spark, sample_folder, workspace, capsys):
    common_args = [
        "--tables",
        sample_folder,
        "--workspace",
        workspace.root,
        "--products",
        "churn",
        "--trees",
        "5",
    ]
    month_args = ["--month", "202603"]
    day_args = ["--cycle-day", "2026-03-27", "--run-at", "2026-03-28 09:00"]
    for job_args in (
        ["check"],
        ["load"],
        ["sample"],
        ["backtest"],
        ["retrain", *day_args],
        ["publish", *day_args, "--from-store"],
    ):
        assert cli.main([*job_args, *common_args, *month_args]) == 0
    assert cli.main(["cycle", *day_args, *common_args, *month_args]) == 0
    capsys.readouterr()
    assert cli.main(["status", *day_args, *common_args, *month_args]) == 0
    assert "done" in capsys.readouterr().out
    assert cli.main(["check", *common_args, "--month", "202604"]) == 1
    with pytest.raises(MissingSnapshotError, match="202604"):
        cli.main(["publish", *day_args, *common_args, "--month", "202604"])
    assert workspace.run_info.read().count() == 1
