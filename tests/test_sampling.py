"""Tests that samples are exactly sized, unbiased and independent of row order and partitioning."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal, connect_duckdb, session_settings
from tierwise.keys import MODEL_KEY, MODEL_MONTH_KEY
from tierwise.operators.sampling import (
    StratifiedSample,
    cap_quota,
    downsample_to_training_size,
    downsample_negatives,
    mark_holdout,
    recommend_training_size,
    resample_to_cap,
)
from tierwise.queries import populations
from tierwise.queries.populations_sql import MODEL_ROWS

ROWS_SCHEMA = "product string, segment string, yyyymm int, customer_id bigint, y int"


@pytest.fixture
def labelled(table):
    """Return a factory that builds one model's labelled rows from (positives, negatives) counts per month."""

    def build(counts_by_month, segment="prospect"):
        rows = [
            ("fund", segment, month, customer_id, int(customer_id < positives))
            for month, (positives, negatives) in counts_by_month.items()
            for customer_id in range(positives + negatives)
        ]
        return table(ROWS_SCHEMA, rows)

    return build


def get_class_counts(df):
    counts_df = df.groupBy("yyyymm").agg(
        F.count_if(F.col("y") == 1), F.count_if(F.col("y") == 0)
    )
    return {
        month: (positives, negatives)
        for month, positives, negatives in counts_df.collect()
    }


def assert_sampled_without_replacement(sample_df, source_df):
    assert sample_df.select(*source_df.columns).exceptAll(source_df).isEmpty()


def test_cap_quota_keeps_all_positives_until_they_reach_cap(labelled):
    df = labelled(
        {1: (3, 20), 2: (12, 20), 3: (4, 6), 4: (30, 2), 5: (0, 500), 6: (10, 1)}
    )
    sample_df = StratifiedSample(df, MODEL_MONTH_KEY, cap_quota(10), "test").drawn()
    assert get_class_counts(sample_df) == {
        1: (3, 7),
        2: (5, 5),
        3: (4, 6),
        4: (5, 2),
        5: (0, 10),
        6: (5, 1),
    }
    assert_sampled_without_replacement(sample_df, df)


def test_sample_is_independent_of_row_order_and_partition_count(spark, labelled):
    df = labelled({1: (50, 3_000)})
    baseline = sorted(
        StratifiedSample(df, MODEL_MONTH_KEY, cap_quota(700), "test").drawn().collect()
    )
    with session_settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert (
            sorted(
                StratifiedSample(
                    df.repartition(5), MODEL_MONTH_KEY, cap_quota(700), "test"
                )
                .drawn()
                .collect()
            )
            == baseline
        )
    assert (
        sorted(
            StratifiedSample(df, MODEL_MONTH_KEY, cap_quota(700), "other")
            .drawn()
            .collect()
        )
        != baseline
    )


def test_sample_is_uniform_and_independent_across_months(labelled):
    sampled_rows = downsample_negatives(
        labelled({1: (0, 20_000), 2: (0, 20_000)}), ["yyyymm"], 4_000
    ).collect()
    decile_counts = Counter(row.customer_id // 2_000 for row in sampled_rows)
    assert all(700 < count < 900 for count in decile_counts.values())
    assert 700 < 8_000 - len({row.customer_id for row in sampled_rows}) < 900


def test_sampling_handles_null_group_key(labelled):
    assert get_class_counts(
        downsample_negatives(labelled({1: (8, 40)}, segment=None), MODEL_MONTH_KEY, 5)
    ) == {1: (8, 0)}


def test_resample_to_cap_samples_negatives_with_replacement(labelled):
    df = labelled({1: (20, 300), 2: (250, 3), 3: (50, 150), 4: (201, 0)})
    sample_df = resample_to_cap(df, ["yyyymm"], 200)
    assert get_class_counts(sample_df) == {
        1: (20, 180),
        2: (100, 100),
        3: (50, 150),
        4: (100, 0),
    }
    distinct_counts = get_class_counts(sample_df.distinct())
    assert (distinct_counts[2], distinct_counts[3]) == ((100, 3), (50, 150))
    assert 115 < distinct_counts[1][1] < 155
    assert_sampled_without_replacement(sample_df.distinct(), df)


def test_holdout_is_stratified_by_class(labelled):
    split_df = mark_holdout(labelled({1: (47, 1_234)}))
    assert get_class_counts(split_df) == {1: (47, 1_234)}
    assert get_class_counts(split_df.filter("is_holdout")) == {1: (5, 123)}


def test_holdout_fraction_increases_above_two_million_rows(spark):
    df = spark.range(2_000_010).selectExpr(
        "id AS customer_id", "1 AS yyyymm", "int(id < 10) AS y"
    )
    assert get_class_counts(mark_holdout(df).filter("is_holdout")) == {1: (3, 600_000)}


def test_holdout_assigns_duplicate_rows_to_same_split(labelled):
    df = labelled({1: (33, 407)})
    split_df = mark_holdout(df.union(df).union(df), share=0.25)
    assert split_df.distinct().count() == 440


def test_recommend_training_size(table):
    counts = [
        ("prospect", 80_000, 100),
        ("established", 10, 0),
        ("established", 5, 2_001),
        ("prospect", 5, 10_001),
    ]
    sizes_df = recommend_training_size(
        table("segment string, n_rows bigint, n_positive bigint", counts)
    )
    expected = [
        (0.001477, 75_227, True),
        (0.001049, 0, True),
        (0.005516, 403_069, False),
        (0.03583, 310_137, False),
    ]
    assert_rows_equal(
        sizes_df.select("share", "build_size", "needs_sampling"), expected
    )


def test_training_size_is_split_evenly_across_months(labelled):
    # Two prospect positives give a recommended size of 1,504 rows, or 501 per month.
    df = labelled({1: (2, 2_000), 2: (0, 900), 3: (0, 40)})
    assert get_class_counts(downsample_to_training_size(df)) == {
        1: (2, 499),
        2: (0, 501),
        3: (0, 40),
    }
    assert downsample_to_training_size(df, size=2_942).count() == 2_942


def test_training_size_too_small_for_positives_raises(labelled):
    with pytest.raises(ValueError, match="11 positives"):
        downsample_to_training_size(labelled({1: (11, 50), 2: (1, 50)}), size=20)


def query_eligible_rows(data_dir, condition):
    """Eligible rows by DuckDB, as (product, segment, yyyymm, customer_id, y)."""
    sql = f"SELECT product, segment, yyyymm, customer_id, y FROM ({MODEL_ROWS}) WHERE eligible AND {condition}"
    return connect_duckdb(data_dir).sql(sql).fetchall()


def test_sample_registry_keeps_all_rows_of_small_months(spark, messy_folder):
    month_filter = """
        CASE product WHEN 'churn' THEN yyyymm IN (202403, 202406, 202409, 202412)
                     WHEN 'premium' THEN yyyymm IN (202412, 202503, 202506, 202509)
                     ELSE yyyymm BETWEEN 202412 AND 202509 END
    """
    assert_rows_equal(
        populations.sample_registry_build(spark, messy_folder),
        query_eligible_rows(messy_folder, month_filter),
    )


def test_downsample_query_keeps_a_quarter_of_each_training_month(
    spark, table, sample_folder
):
    model_filter = (
        "product = 'futures' AND segment = 'established' AND yyyymm <= 202512"
    )
    master_filter = (
        "(customer_id, yyyymm) IN (SELECT (customer_id, yyyymm) FROM customer_master)"
    )
    eligible_df = table(
        ROWS_SCHEMA,
        query_eligible_rows(sample_folder, f"{model_filter} AND {master_filter}"),
    ).drop(*MODEL_KEY)
    expected = {
        month: (
            positives,
            (
                negatives
                if month == 202512
                else math.ceil((positives + negatives) / 4) - positives
            ),
        )
        for month, (positives, negatives) in get_class_counts(eligible_df).items()
    }
    sample_df = populations.negative_downsample(spark, sample_folder)
    assert get_class_counts(sample_df) == expected
    assert_sampled_without_replacement(sample_df, eligible_df)


def test_resample_query_caps_only_training_months(spark, table, sample_folder):
    month_filter = (
        "product = 'churn' AND yyyymm IN (202403, 202406, 202409, 202412, 202503)"
    )
    full_counts = get_class_counts(
        table(ROWS_SCHEMA, query_eligible_rows(sample_folder, month_filter))
    )
    samples_df = populations.screening_resample(spark, sample_folder)
    assert get_class_counts(samples_df.filter("cap = 200000")) == full_counts
    capped_counts = {
        month: (positives, 200 - positives)
        for month, (positives, _) in full_counts.items()
    }
    assert get_class_counts(samples_df.filter("cap = 200")) == capped_counts | {
        202503: full_counts[202503]
    }


def test_training_size_query_downsamples_to_recommended_size(spark, sample_folder):
    month_filter = "segment <> 'everyone' AND yyyymm BETWEEN 202412 AND 202512"
    eligible_rows = query_eligible_rows(sample_folder, month_filter)
    sampled_rows = [
        tuple(row)
        for row in populations.build_size_downsample(spark, sample_folder).collect()
    ]
    assert (
        {row for row in eligible_rows if row[4] == 1}
        <= set(sampled_rows)
        <= set(eligible_rows)
    )

    recommendations = {
        row[:2]: row
        for row in populations.build_size_recommend(spark, sample_folder).collect()
    }
    assert any(
        recommendation.needs_sampling for recommendation in recommendations.values()
    )
    sampled_counts = Counter(row[:3] for row in sampled_rows)
    for group, size in Counter(row[:3] for row in eligible_rows).items():
        recommendation = recommendations[group[:2]]
        is_downsampled = recommendation.needs_sampling and group[2] < 202512
        assert sampled_counts[group] == (
            min(size, recommendation.build_size // 10) if is_downsampled else size
        )


def test_split_query_holds_out_ten_percent_of_pre_backtest_rows(spark, messy_folder):
    split_rows = populations.holdout_backtest_split(spark, messy_folder).collect()
    assert len(split_rows) == len(
        query_eligible_rows(messy_folder, "product = 'premium' AND yyyymm <= 202512")
    )
    assert all(
        row.is_backtest == (row.yyyymm == 202512)
        and not (row.is_backtest and row.is_holdout)
        for row in split_rows
    )
    for y in (0, 1):
        holdout_flags = [
            row.is_holdout for row in split_rows if row.y == y and not row.is_backtest
        ]
        assert abs(sum(holdout_flags) - len(holdout_flags) / 10) < 1
