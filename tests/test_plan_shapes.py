"""Tests for physical query plans with automatic broadcast joins disabled."""

import re

import pytest

from tests.support import get_physical_plan, session_settings
from tierwise.operators.key_filter import KeyFilter
from tierwise.operators.repeats import drop_repeats
from tierwise.plans.frames import join_frame
from tierwise.queries import (
    backtests,
    panels,
    populations,
    quality,
    registry,
    statistics,
)

LAZY_QUERIES = (
    backtests.precision_curve,
    backtests.rank_tier_report,
    backtests.recall_edges_next_month,
    backtests.conversion_tiers_next_month,
    backtests.roc_auc,
    populations.holdout_backtest_split,
    populations.screening_resample,
    panels.fortnight_panel_build,
    quality.missing_snapshots,
    registry.model_lineage,
    statistics.information_value,
)


@pytest.fixture(autouse=True)
def without_automatic_broadcasts(spark):
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield


@pytest.mark.parametrize("query", LAZY_QUERIES, ids=lambda query: query.__name__)
def test_plan_avoids_single_partitions_cross_joins_and_python_udfs(
    spark, sample_folder, query
):
    plan = get_physical_plan(query(spark, sample_folder))
    assert not re.findall("SinglePartition|CartesianProduct|NestedLoop|Python", plan)


def test_panel_join_shuffles_each_table_once(spark, sample_folder):
    assert (
        get_physical_plan(panels.master_feature_join(spark, sample_folder)).count(
            "Exchange"
        )
        == 4
    )


def test_bucketed_tables_join_without_shuffle(spark, sample_folder):
    assert "Exchange" not in get_physical_plan(
        panels.bucketed_feature_join(spark, sample_folder)
    )


def test_deduplication_applies_partial_limit_before_shuffle(sample_tables):
    plan = get_physical_plan(drop_repeats(sample_tables["feat_assets"]))
    assert re.search(r"Exchange.*\n.*WindowGroupLimit.*Partial", plan)


def test_predicate_pushdown_and_column_pruning_apply_to_every_panel_scan(
    spark, sample_folder
):
    plan = get_physical_plan(
        panels.master_feature_join(spark, sample_folder)
        .filter("yyyymm = 202512")
        .select("age")
    )
    assert plan.count("EqualTo(yyyymm,202512)") == 4
    assert "occupation" not in plan and "aum_amt" not in plan


def test_population_is_scanned_once_for_all_models(spark, sample_folder):
    assert (
        get_physical_plan(populations.population_select(spark, sample_folder)).count(
            "FileScan"
        )
        == 1
    )


def test_join_frame_filters_every_table_by_month_and_key_before_shuffle(sample_tables):
    requested_keys_df = (
        sample_tables["population"]
        .filter("yyyymm = 202501")
        .select("customer_id", "yyyymm")
        .limit(9)
    )
    stages = get_physical_plan(
        join_frame(sample_tables, requested_keys_df, indicators=False)
    ).split("Exchange hashpartitioning")
    scans = [stage for stage in stages if "FileScan" in stage]
    assert len(scans) == 4 and all(
        re.search(r"_bits.*EqualTo\(yyyymm,202501\)", scan, re.S) for scan in scans
    )


def test_broadcasts_keys_only_for_sampled_months(sample_tables, monkeypatch):
    key_filter_inputs = []
    patch_target = "tierwise.plans.frames.KeyFilter"
    monkeypatch.setattr(
        patch_target,
        lambda df, key_columns: key_filter_inputs.append(df)
        or KeyFilter(df, key_columns),
    )
    keys_df = sample_tables["population"].select("customer_id", "yyyymm").distinct()
    requested_keys_df = keys_df.filter(
        "yyyymm = 202412 OR yyyymm = 202501 AND pmod(hash(customer_id), 10) = 0"
    )
    joined_keys_df = join_frame(
        sample_tables, requested_keys_df, indicators=False
    ).select(*keys_df.columns)
    assert [set(df.collect()) for df in key_filter_inputs] == [
        set(requested_keys_df.filter("yyyymm = 202501").collect())
    ]
    for source_df in sample_tables.named(
        "customer_master", *sample_tables.feature_tables
    ).values():
        requested_keys_df = requested_keys_df.join(
            source_df, keys_df.columns, "left_semi"
        )
    assert sorted(joined_keys_df.collect()) == sorted(requested_keys_df.collect())


def test_undersized_key_filter_has_no_false_negatives_and_still_prunes_rows(
    spark, monkeypatch
):
    monkeypatch.setattr("tierwise.operators.key_filter.FILTER_WORDS", 100)
    df = spark.range(50_000)
    filtered_df = KeyFilter(df.filter("id % 50 = 0"), ["id"]).thin(
        df, exempt=df.id < 100
    )
    assert (
        filtered_df.filter("id % 50 = 0 OR id < 100").count() == 1_098
        and filtered_df.count() < 5_500
    )
