"""Tests for feature statistics, using worked examples and pure-Python reference implementations."""

import math
from collections import Counter
from fractions import Fraction
from itertools import pairwise

import numpy as np
import pytest

from tests.support import connect_duckdb
from tierwise.plans.reports import log_feature_statistics
from tierwise.plans.workspace import Run
from tierwise.queries import statistics as queries
from tierwise.queries.quality_sql import NULL_AUDIT
from tierwise.queries.shared_sql import NUMERIC_FEATURES, number


def reference_tertile_bins(rows):
    """Compute reference tertile bins using exact rational arithmetic."""
    values = sorted(Fraction(value) for value, _ in rows if value)
    if not values:
        return []
    positions = (Fraction((len(values) - 1) * tertile, 3) for tertile in (1, 2, 3))
    quantiles = {
        values[int(pos)] + (values[math.ceil(pos)] - values[int(pos)]) * (pos % 1)
        for pos in positions
    }
    edges = [-math.inf, *sorted(edge for edge in quantiles if edge > values[0])]
    bin_labels = (
        [y for value, y in rows if value is not None and low < value <= high]
        for low, high in pairwise(edges)
    )
    return [
        (bin_id, float(edges[bin_id]), labels.count(0), labels.count(1))
        for bin_id, labels in enumerate(bin_labels, 1)
    ]


def test_tertile_query_is_consistent_with_null_audit(spark, messy_folder):
    audit_counts = {
        row[:3]: row[3] - row[4] - row[5]
        for row in connect_duckdb(messy_folder).sql(NULL_AUDIT).fetchall()
    }
    estimates = queries.approx_feature_tertiles(spark, messy_folder).collect()
    assert {row[:3] for row in estimates} == {
        key for key in audit_counts if key[2] in NUMERIC_FEATURES[key[0]]
    }
    for row in estimates:
        assert row.n_values <= audit_counts[row[:3]]
        assert row.n_values == 0 or row.lower_edge <= row.upper_edge <= row.max_value


def test_missing_feature_logs_error_without_affecting_other_features(table, workspace):
    df = table(
        "cnt_x double, channel string, y int",
        [(float(n), "ab"[n % 2], int(n % 3 == 0)) for n in range(60)],
    )
    glossary_rows = [("CNT", "b", "customer"), ("cnt", "a", "market")]
    glossary_df = table(
        "feature string, meaning string, glossary string", glossary_rows
    )
    metadata = {
        "product": "fund",
        "segment": "prospect",
        "edition": "1.1",
        "yyyymm": 202512,
    }
    for _ in range(2):
        log_feature_statistics(
            workspace, df, ["gone", "cnt_x", "channel"], glossary_df, metadata, Run()
        )

    missing, numeric, categorical = (
        workspace.feature_statistics.read().orderBy("place").collect()
    )
    assert "gone" in missing.error and (missing.dtype, missing.iv, missing.p_value) == (
        None,
        None,
        None,
    )
    assert (numeric.feature, numeric.meaning, numeric.dtype, numeric.error) == (
        "cnt",
        "a",
        "number",
        None,
    )
    assert 0 < numeric.p_value < 1 and 0 < numeric.iv < 1
    assert (categorical.dtype, categorical.iv, categorical.p_value) == (
        "category",
        0.0,
        1.0,
    )


def test_feature_report_matches_reference_implementation(spark, sample_folder):
    features_sql = """
        SELECT DISTINCT * EXCLUDE (product_cnt), coalesce(wealth_y, 0) AS y
        FROM population JOIN feat_profile USING (customer_id, yyyymm) JOIN feat_assets USING (customer_id, yyyymm)
        JOIN feat_trading USING (customer_id, yyyymm)
        WHERE yyyymm = 202512 AND segment = 'established' AND coalesce(wealth_flag, 0) = 0
    """
    conn = connect_duckdb(sample_folder)
    report_rows = (
        queries.feature_statistics_report(spark, sample_folder)
        .orderBy("place")
        .collect()
    )
    assert [row.place for row in report_rows] == list(range(1, 21))
    assert all(row.failed == (row.dtype is None) for row in report_rows)

    numeric_rows = [
        row
        for row in report_rows
        if row.dtype == "number" and row.feature != "product_cnt"
    ]
    assert numeric_rows
    for row in numeric_rows:
        observations = conn.sql(
            f"SELECT coalesce({number(row.feature)}, 0), y FROM ({features_sql})"
        ).fetchall()
        class_counts = Counter(y for _, y in observations)
        bin_shares = [
            (negatives / class_counts[0], positives / class_counts[1])
            for *_, negatives, positives in reference_tertile_bins(observations)
        ]
        has_single_class_bin = any(
            (good == 0) != (bad == 0) for good, bad in bin_shares
        )
        expected_iv = (
            99
            if has_single_class_bin
            else sum(
                (good - bad) * math.log(good / bad) for good, bad in bin_shares if good
            )
        )
        assert row.iv == (pytest.approx(expected_iv) if bin_shares else None)
