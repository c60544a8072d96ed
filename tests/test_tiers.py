"""Tests for rank, probability, recall and conversion tiers on a dataset small enough to verify by hand."""

import json

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, collect_column_by_customer
from tierwise.operators.ranking import precision_curve
from tierwise.operators.tiers import assign_tiers, recall_tier_report, tier_report
from tierwise.tier_specs import (
    FINE_RANK_TIERS,
    STANDARD_PROBABILITY_TIERS,
    RankTiers,
    RecallTiers,
)

GROUP_COLS = ["product"]


@pytest.mark.parametrize(
    ("tiers", "expected"),
    [
        (RankTiers((0, 2, 5, 8)), [1, 1, 2, 2, 2, 3, 3, 3, None, None]),
        (RankTiers((0, 4, 10)), [1, 1, 1, 1, 2, 2, 2, 2, 2, 2]),
        (STANDARD_PROBABILITY_TIERS, [1, 1, 1, 1, 1, 2, 3, 3, 5, 5]),
        (RecallTiers((1.0, 0.75, 0.25, 0)), [1, 2, 2, 2, 2, 3, 3, 3, 3, 3]),
    ],
)
def test_assign_tiers(ten_scores, tiers, expected):
    assert (
        collect_column_by_customer(assign_tiers(ten_scores, GROUP_COLS, tiers), "tier")
        == expected
    )


def test_tier_report_includes_empty_tiers(ten_scores):
    report_df = tier_report(
        assign_tiers(ten_scores, GROUP_COLS, STANDARD_PROBABILITY_TIERS), GROUP_COLS, 5
    ).drop("product")
    assert_rows_equal(
        report_df,
        [
            (1, 5, 3, 0.6, 0.62),
            (2, 1, 0, 0.0, 0.4),
            (3, 2, 1, 0.5, 0.31),
            (4, 0, 0, None, None),
            (5, 2, 0, 0.0, 0.0),
        ],
    )


def test_recall_targets_round_half_to_even_and_duplicate_cutoff_leaves_later_tier_empty(
    ten_scores,
):
    # With four positives, these edges give targets of 0.5, 1.5 and 2.5, which round to 0, 2 and 2.
    report_df = recall_tier_report(
        ten_scores, GROUP_COLS, RecallTiers((1.0, 0.875, 0.625, 0.375, 0))
    ).drop("product")
    assert_rows_equal(
        report_df,
        [
            (1, 0.95, 1, 1, 1.0),
            (2, 0.8, 2, 1, 0.5),
            (3, 0.8, 0, 0, None),
            (4, 0.0, 7, 2, 2 / 7),
        ],
    )


def test_tier_labels_include_mode_and_edges(spark):
    specs = (
        FINE_RANK_TIERS,
        STANDARD_PROBABILITY_TIERS,
        RecallTiers((1.0, 0.9, 0.75, 0)),
    )
    labels = spark.range(1).select(*(spec.label(F.lit(2)) for spec in specs)).first()
    assert tuple(labels) == (
        "tier2_rank_100-200",
        "tier2_proba_0.62-0.4",
        "tier2_quant_0.9-0.75",
    )
