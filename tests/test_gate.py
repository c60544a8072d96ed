"""Tests for the quality gate that validates stored months by key digest before retraining."""

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tierwise import cli
from tierwise.keys import PANEL_KEY
from tierwise.operators.assembly import join_features
from tierwise.operators.periods import filter_periods
from tierwise.queries.settings import CATALOGUE

KEY_SCHEMA = "customer_id bigint, yyyymm int"


def test_retrain_from_store_rejects_invalid_month_until_reloaded(
    sample_tables, sample_folder, workspace, caplog
):
    months = CATALOGUE["churn"].months
    customers_df = (
        filter_periods(sample_tables["customer_master"], months)
        .select(*PANEL_KEY)
        .distinct()
    )
    valid_df = join_features(customers_df, sample_tables.named("feat_trading"), "left")
    missing_id = (
        customers_df.filter("yyyymm = 202409").agg(F.min("customer_id")).first()[0]
    )
    workspace.snapshots("customer_master").append(customers_df)
    workspace.snapshots("feat_trading").append(
        valid_df.filter(f"customer_id <> {missing_id} OR yyyymm <> 202409")
    )

    def run_retrain(hour):
        args = [
            "retrain",
            "--from-store",
            "--tables",
            sample_folder,
            "--workspace",
            workspace.root,
            "--month",
            "202603",
        ]
        args += [
            "--products",
            "churn",
            "--feature-tables",
            "feat_trading",
            "--trees",
            "3",
            "--cycle-day",
            "2026-03-27",
        ]
        exit_code = cli.main(
            [*args, "--run-at", dt.datetime(2026, 3, 28, hour).isoformat()]
        )
        log_df = (
            workspace.frame_log.read()
            .filter(F.hour("logged_at") == hour)
            .orderBy("yyyymm")
        )
        return exit_code, [row.outcome for row in log_df.collect()]

    assert run_retrain(9) == (
        1,
        ["assembled", "assembled", "refused", "assembled", "assembled"],
    )
    assert f"202409: feat_trading: 1 missing ({missing_id})" in caplog.text
    assert_rows_equal(
        workspace.key_fault_log.read().drop("logged_at"),
        [(202409, "feat_trading", missing_id, "missing")],
    )
    assert workspace.snapshots("frame_churn_everyone_202503").periods() == set(
        months
    ) - {202409}
    assert not (
        workspace.models.editions("churn", "everyone") or workspace.retrain_log.exists()
    )

    workspace.snapshots("feat_trading").replace_periods(
        filter_periods(valid_df, months[2:4]), months[2:4]
    )
    assert run_retrain(10) == (
        0,
        ["reused", "reused", "assembled", "assembled", "reused"],
    )
    assert workspace.retrain_log.read().first().backtest_auc > 0.7
