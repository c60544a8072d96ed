"""Tests for reports on small inputs with hand-computed expected values."""

import datetime as dt

from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tierwise.operators import registry
from tierwise.operators.assembly import merge_customer_books
from tierwise.operators.quality import assembly_funnel
from tierwise.operators.sampling import oversample_positives
from tierwise.operators.tiers import recall_tiers_next_month, subset_tier_counts
from tierwise.queries.settings import PRODUCTS
from tierwise.tier_specs import ProbabilityTiers, RankTiers, RecallTiers

KEY_SCHEMA = "customer_id bigint, yyyymm int"
LOG_SCHEMA = "log_id bigint, model_name string, segment string, retrain_time string, edition string, test_period string"
RECORDS_SCHEMA = "product string, segment string, snap_date string"
CYCLE_DATE = dt.date(2026, 3, 27)


def test_product_is_done_only_when_all_segments_are_trained_and_published(table):
    def make_log_row(product, segment, retrain_time):
        return 0, f"{product}_model", segment, retrain_time, "1.1", "202512"

    common_rows = [
        make_log_row("churn", "everyone", "20260327 00:00"),
        make_log_row("fund", "prospect", "20260328 10:00"),
        make_log_row("fund", "established", "20260328 11:00"),
        make_log_row("wealth", "prospect", "20260328 10:00"),
        make_log_row("wealth", "established", "20260326 23:59"),
    ]
    retrain_log_df = table(
        LOG_SCHEMA,
        [*common_rows, make_log_row("premium", "everyone", "20260328 10:00")],
    )
    model_log_df = table(
        LOG_SCHEMA,
        [*common_rows, make_log_row("premium", "everyone", "20260328 10:02")],
    )
    published_rows = [
        ("churn", "everyone", "2026/03/31"),
        ("fund", "established", "2026/02/28"),
    ]
    run_info_df = table(
        RECORDS_SCHEMA, published_rows + [("fund", "prospect", "2026/03/31")] * 2
    )
    assert_rows_equal(
        registry.cycle_status(
            retrain_log_df, model_log_df, run_info_df, PRODUCTS, CYCLE_DATE, 202603
        ),
        [("churn", 1, 1, 1, "done"), ("fund", 2, 2, 1, "publish")]
        + [("wealth", 2, 1, 0, "retrain"), ("premium", 1, 0, 0, "retrain")],
    )


def test_list_is_pending_when_scores_or_run_record_are_missing(table):
    score_rows = [(1, 202603, "fund", "prospect")] * 2 + [
        (2, 202603, "fund", "prospect"),
        (1, 202602, "fund", "prospect"),
    ]
    recorded_models = [
        ("fund", "prospect"),
        ("fund", "prospect"),
        ("fund", "established"),
        ("bond", "prospect"),
    ]
    scores_df = table(f"{KEY_SCHEMA}, product string, segment string", score_rows)
    lists_df = registry.pending_lists(
        scores_df,
        table(RECORDS_SCHEMA, [(*model, "2026/03/31") for model in recorded_models]),
    )
    expected = [
        ("prospect", "2026/03/31", 2, 2, False),
        ("prospect", "2026/02/28", 1, 0, True),
    ]
    assert_rows_equal(
        lists_df.drop("product"), [*expected, ("established", "2026/03/31", 0, 1, True)]
    )


def test_cycle_version_is_highest_since_cycle_start(table):
    runs = [
        ("20260326 23:59", "2.1", "a"),
        ("20260327 00:00", "1.10", "a"),
        ("20260328 09:00", "1.9", "a"),
    ]
    runs += [
        ("20260329 09:00", "draft", "a"),
        ("20260101 09:00", "1.2", "b"),
        ("20260329 09:00", None, "b"),
    ]
    log_df = table(
        LOG_SCHEMA,
        [(log_id, "fund_model", "prospect", *run) for log_id, run in enumerate(runs)],
    )
    versions_df = registry.get_max_versions(log_df, CYCLE_DATE).drop(
        "model_name", "segment"
    )
    assert_rows_equal(versions_df, [("a", "2.1", "1.10", 4), ("b", "1.2", None, 2)])


def make_two_month_scores(table):
    """Build two months of scores; the first has cumulative precision 1, 1/2, 2/3, 1/2, 2/5 and 1/3."""
    scores_by_month = {
        1: [(0.9, 1), (0.8, 0), (0.7, 1), (0.6, 0), (0.5, 0), (0.4, 0)],
        2: [(0.95, 0), (0.7, 1), (0.65, 1), (0.3, 1), (0.1, 1)],
    }
    rows = [
        (customer_id, month, "a", *row)
        for month, pairs in scores_by_month.items()
        for customer_id, row in enumerate(pairs)
    ]
    return table(f"{KEY_SCHEMA}, product string, score double, y int", rows)


def test_recall_tier_sizes_apply_to_next_month_and_positives_past_last_rank_count_as_missed(
    table,
):
    report_df = recall_tiers_next_month(
        make_two_month_scores(table),
        ["product"],
        RecallTiers((1.0, 0.5, 0.1, 0), last_rank=4),
    )
    expected = [(1, 2, 1, 1, 0, 0.0), (2, 2, 3, 2, 2, 0.5), (3, 2, 4, 1, 1, 0.75)]
    assert_rows_equal(report_df.drop("product", "yyyymm"), expected)


def test_subsets_are_tiered_independently(ten_scores):
    tier_specs = {
        "rank": RankTiers((0, 2, 5)),
        "probability": ProbabilityTiers((1.0, 0.62, 0.2, 0)),
    }
    counts_df = subset_tier_counts(
        ten_scores, {"all": F.lit(True), "buyers": F.col("y") == 1}, tier_specs
    )
    expected = {
        ("all", "rank"): [(2, 0.9), (3, 0.62)],
        ("all", "probability"): [(5, 0.62), (3, 0.31), (2, 0.0)],
        ("buyers", "rank"): [(2, 0.8), (2, 0.31)],
        ("buyers", "probability"): [(3, 0.62), (1, 0.31), (0, None)],
    }
    assert_rows_equal(
        counts_df,
        [
            (*key, tier, *row)
            for key, rows in expected.items()
            for tier, row in enumerate(rows, 1)
        ],
    )


def test_merge_customer_books_keeps_highest_priority_and_prefers_main_book_on_ties(
    table,
):
    book_rows = [
        (1, "main", 2),
        (1, "acquired", 3),
        (2, "acquired", 4),
        (2, "main", 4),
        (2, "main", 4),
        (3, "main", None),
    ]
    book_rows += [(4, "main", None), (4, "acquired", 0)]
    master_df = table(
        f"{KEY_SCHEMA}, book string, idle int",
        [(customer_id, 1, *rest) for customer_id, *rest in book_rows],
    )
    assert_rows_equal(
        merge_customer_books(master_df, "idle", "main"),
        [(1, 1, "acquired", 3), (2, 1, "main", 4), (4, 1, "acquired", 0)],
    )


def test_funnel_excludes_customers_dropped_by_earlier_join(table):
    keys_by_table = {
        "first": [(1, 1), (1, 1), (2, 1), (3, 1), (1, 2)],
        "second": [(1, 1), (2, 1), (9, 1), (1, 2), (1, 3)],
    }
    keys_by_table["third"] = [(1, 1), (2, 1), (3, 1), (1, 2)]
    funnel_df = assembly_funnel(
        {name: table(KEY_SCHEMA, rows) for name, rows in keys_by_table.items()},
        [1, 2, 3],
        min_rows=2,
    )
    expected = [
        (1, 3, 2, 2, True, False, True),
        (2, 1, 1, 1, True, True, False),
        (3, 0, 0, 0, False, True, False),
    ]
    assert_rows_equal(funnel_df, expected)


def test_oversampling_triples_positives_in_selected_month_only(table):
    oversampled_df = oversample_positives(
        table(f"{KEY_SCHEMA}, y int", [(1, 1, 1), (1, 2, 1), (2, 2, 0)]), [2]
    )
    assert_rows_equal(
        oversampled_df,
        [(1, 1, 1, 1), (2, 2, 0, 1), (1, 2, 1, 1), (1, 2, 1, 2), (1, 2, 1, 3)],
    )
