"""Tests for preprocessing, joining and validating snapshot tables."""

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_column_by_customer
from tierwise.keys import PANEL_KEY
from tierwise.operators.activity import fortnight_panel
from tierwise.operators.assembly import join_features
from tierwise.operators.features import (
    coerce_features,
    downcast,
    drop_by_keyword,
    forward_fill,
    narrowest_types,
)
from tierwise.operators.population import mask_immature_labels, build_model_rows
from tierwise.operators.quality import (
    MissingSnapshotError,
    column_drift,
    missing_snapshots,
    require_snapshots,
    snapshot_consistency,
)
from tierwise.queries.settings import CATALOGUE

NAN = float("nan")
KEY_SCHEMA = "customer_id bigint, yyyymm int"


def test_drop_by_keyword_ignores_case_and_keeps_keys_and_label(table):
    df = table(f"{KEY_SCHEMA}, y int, Fund_amt double, paid_y double, age int", [])
    assert drop_by_keyword(df, ["FUND", "id", "y"]).columns == [
        "customer_id",
        "yyyymm",
        "y",
        "age",
    ]


def test_coercion_zero_fills_numeric_but_not_categorical_columns(table):
    df = table(
        f"{KEY_SCHEMA}, channel string, fee_txt string, `ratio.1` double, loan decimal(9, 2)",
        [(1, 1, None, "N/A", NAN, None), (2, 1, "007", " 1.5", 0.25, Decimal("2.50"))],
    )
    assert_rows_equal(
        coerce_features(df),
        [(1, 1, None, 0.0, 0.0, 0.0), (2, 1, "007", 1.5, 0.25, 2.5)],
    )
    assert_rows_equal(
        coerce_features(df, fill_zero=False).filter("customer_id = 1"),
        [(1, 1, None, None, None, None)],
    )


def test_downcast_requires_values_strictly_within_type_bounds(table):
    df = table(
        f"{KEY_SCHEMA}, a bigint, b bigint, c bigint, d bigint, e int, f double, g double, h double",
        [
            (1, 1, 126, 127, -32_768, 2**31 - 1, None, 1e30, 1e39, NAN),
            (2, 1, -127, 0, 0, 0, None, NAN, 0.0, None),
        ],
    )
    downcast_types = [dtype for _, dtype in downcast(df, narrowest_types(df)).dtypes]
    assert downcast_types == [
        "bigint",
        "int",
        "tinyint",
        "smallint",
        "int",
        "bigint",
        "bigint",
        "float",
        "double",
        "double",
    ]
    assert narrowest_types(df.select(*PANEL_KEY)).isEmpty()


def test_forward_fill_uses_only_earlier_rows_and_is_idempotent(table):
    rows = [
        (1, 1, None),
        (1, 2, 5.0),
        (1, 2, 5.0),
        (1, 9, NAN),
        (1, 10, 0.0),
        (1, 11, None),
        (2, 3, NAN),
    ]
    filled_df = forward_fill(table(f"{KEY_SCHEMA}, amount double", rows))
    expected = [
        (1, 1, None),
        (1, 2, 5.0),
        (1, 9, 5.0),
        (1, 10, 0.0),
        (1, 11, 0.0),
        (2, 3, None),
    ]
    assert_rows_equal(filled_df, expected)
    assert_rows_equal(forward_fill(filled_df), expected)


def test_join_features_matches_on_key_and_suffixes_duplicate_columns(table):
    customers_df = table(KEY_SCHEMA, [(1, 1), (2, 1), (3, 1)])
    feature_tables = {
        "assets": table(
            f"{KEY_SCHEMA}, kinds int", [(3, 1, 30), (1, 1, 10), (1, 1, 10), (2, 1, 20)]
        ),
        "trading": table(
            f"{KEY_SCHEMA}, kinds int", [(1, 1, 11), (3, 1, 31), (2, 2, 99)]
        ),
        "loans": table(
            f"{KEY_SCHEMA}, kinds int", [(1, 1, 12), (2, 1, 22), (3, 1, None)]
        ),
    }
    inner_join_df = join_features(customers_df, feature_tables)
    assert inner_join_df.columns[2:] == ["kinds_y", "kinds_x", "kinds_loans"]
    assert_rows_equal(inner_join_df, [(1, 1, 10, 11, 12), (3, 1, 30, 31, None)])
    assert_rows_equal(
        join_features(customers_df, feature_tables, "left").filter("customer_id = 2"),
        [(2, 1, 20, None, 22)],
    )


def test_non_binary_label_raises(table):
    population_df = table(
        f"{KEY_SCHEMA}, churn_flag int, churn_y int", [(1, 202501, 1, 999)]
    )
    with pytest.raises(Exception, match="churn_y must be 0, 1 or null"):
        build_model_rows(population_df, [CATALOGUE["churn"]]).collect()


def test_labels_mature_on_first_day_after_horizon(table):
    df = table(f"{KEY_SCHEMA}, y int", [(1, 202511, 1), (2, 202512, 1)])
    assert collect_column_by_customer(
        mask_immature_labels(df, dt.date(2026, 2, 28), 3), "y"
    ) == [1, None]
    assert collect_column_by_customer(
        mask_immature_labels(df, dt.date(2026, 3, 1), 3), "y"
    ) == [1, 1]


def test_snapshot_check_accepts_either_full_table_or_its_parts(table):
    tables = {
        name: table(KEY_SCHEMA, [(1, month)])
        for name, month in {"whole": 1, "part1": 2, "part2": 9}.items()
    }
    missing_df = missing_snapshots(
        tables, [1, 2, 3], pieces={"whole": ["part1", "part2"]}
    )
    assert_rows_equal(
        missing_df,
        [
            ("part2", 2, False),
            ("whole", 3, True),
            ("part1", 3, True),
            ("part2", 3, True),
        ],
    )
    assert missing_snapshots(
        tables, [1, 2], required=["whole"], pieces={"whole": ["part1"]}
    ).isEmpty()
    with pytest.raises(MissingSnapshotError, match="part1 in 1"):
        require_snapshots(tables, [1])


def test_snapshot_consistency_detects_single_key_mismatch(table):
    master_df = table(
        KEY_SCHEMA,
        [(customer_id, month) for customer_id in range(3_000) for month in (1, 2)],
    )
    mismatched_df = master_df.withColumn(
        "customer_id", F.expr("if(customer_id = 7 AND yyyymm = 2, -7, customer_id)")
    )
    report_df = snapshot_consistency(master_df, {"assets": mismatched_df})
    assert_rows_equal(
        report_df,
        [
            ("assets", 1, 3_000, 3_000, 0, 0, 0, True),
            ("assets", 2, 3_000, 3_000, 0, 1, 1, False),
        ],
    )


def test_column_drift_skips_exempt_tables(table):
    tables = dict.fromkeys(
        ("same", "grown", "exempt", "new"), table(f"{KEY_SCHEMA}, age int", [])
    )
    assert column_drift(
        tables, {"same": 3, "grown": 2, "exempt": 9}, exempt=["exempt"]
    ) == {"grown": 1}


def test_fortnight_label_requires_snapshot_two_weeks_later(table):
    sessions_df = table(
        "session_id bigint, app_uid bigint, snap_day int, order_cnt int",
        [
            (1, 1, 20251228, None),
            (2, 1, 20260111, 2),
            (2, 1, 20260111, 2),
            (3, 2, 20251228, 1),
            (4, 2, 20260208, 1),
            (5, None, 20260222, 1),
        ],
    )
    population_df = table(
        f"{KEY_SCHEMA}, segment string",
        [(1, 202511, "a"), (2, 202511, None), (2, 202602, "too late")],
    )
    scores_df = table(
        f"{KEY_SCHEMA}, product string, score double",
        [(1, 202511, "fund", 0.4), (2, 202511, "fund", 999.0)],
    )
    assert_rows_equal(
        fortnight_panel(sessions_df, population_df, scores_df, ["order_cnt"], ["fund"]),
        [
            (1, 20251228, "a", 1, 0, 0.4, 1),
            (1, 20260111, "a", 1, 2, 0.4, None),
            (2, 20251228, None, 1, 1, 0.0, 0),
            (2, 20260208, None, 1, 1, 0.0, 0),
        ],
    )
