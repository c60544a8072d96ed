"""Tests for store loading, sample registration and frame assembly, including interrupted runs."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, stop
from tierwise.functions.periods import month_range
from tierwise.operators.assembly import filter_by_keys
from tierwise.operators.quality import MissingSnapshotError
from tierwise.plans.frames import (
    assemble_frame,
    get_or_build_frame,
    build_labelled_frame,
    build_training_frame,
)
from tierwise.plans.workspace import Workspace
from tierwise.products import ESTABLISHED
from tierwise.queries.settings import CATALOGUE, RUN
from tierwise.sources.tables import Tables

FUND = CATALOGUE["fund"].only(ESTABLISHED)
MONTHS = month_range(202411, 202502)


def test_downsampled_frame_contains_registered_keys_and_backtest_month(
    spark, sample_tables, workspace
):
    full_df = build_training_frame(sample_tables, Workspace.scratch(spark), [FUND], RUN)
    sampled_df = build_training_frame(
        sample_tables, workspace, [replace(FUND, sample_cap=40)], RUN
    )
    backtest_df = full_df.filter(F.col("yyyymm") == FUND.backtest_month)
    assert_rows_equal(
        sampled_df,
        filter_by_keys(full_df, workspace.sample_registry.read())
        .unionByName(backtest_df)
        .collect(),
    )
    assert 350 < sampled_df.count() - backtest_df.count() <= 400


def test_building_frame_raises_on_missing_month(sample_tables, workspace):
    with pytest.raises(MissingSnapshotError, match="population in 202411"):
        build_training_frame(
            sample_tables, workspace, [replace(FUND, train_months=MONTHS)], RUN
        )
    with pytest.raises(MissingSnapshotError, match="feat_assets in 202604"):
        get_or_build_frame(sample_tables, workspace, FUND, [202603, 202604], RUN)


def test_cached_months_are_reused_without_reading_source_tables(
    spark, sample_tables, workspace
):
    built_df = get_or_build_frame(sample_tables, workspace, FUND, [202412, 202501], RUN)
    assert_rows_equal(
        get_or_build_frame(Tables(spark, stop), workspace, FUND, [202412, 202501], RUN),
        built_df.collect(),
    )
    assert workspace.consistency_log.read().filter("missing_customers > 0").count() > 0


def test_split_table_produces_same_frame_as_full_table(sample_tables):
    assets_df = sample_tables["feat_assets"]
    first_part_columns = ["aum_amt", "cash_amt"]
    split_tables = (
        sample_tables.with_table("feat_assets", assets_df.filter("yyyymm = 202412"))
        .with_table(
            "first",
            assets_df.select("customer_id", "yyyymm", *first_part_columns).orderBy(
                "cash_amt"
            ),
        )
        .with_table(
            "second", assets_df.filter("yyyymm <> 202502").drop(*first_part_columns)
        )
        .with_pieces({"feat_assets": ["first", "second"]})
    )
    assert_rows_equal(
        build_labelled_frame(split_tables, FUND, MONTHS),
        build_labelled_frame(sample_tables, FUND, MONTHS[:-1]).collect(),
    )


def test_joins_46_feature_tables_in_one_plan(spark):
    keys_df = spark.range(300).selectExpr("id AS customer_id", "202501 AS yyyymm")
    table_names = [f"table{i}" for i in range(46)]
    feature_tables = {
        name: keys_df.filter(F.col("customer_id") != i).withColumn(
            name, F.col("customer_id") + i
        )
        for i, name in enumerate(table_names)
    }
    tables = Tables(
        spark, {**feature_tables, "customer_master": keys_df}.get, table_names
    )
    assembled_df = assemble_frame(
        tables, keys_df.withColumn("y", F.lit(0)), indicators=False
    )
    expected = [
        (key, 202501, 0, *(float(key + i) for i in range(46))) for key in range(46, 300)
    ]
    assert_rows_equal(assembled_df, expected)
