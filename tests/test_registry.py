"""Tests for the model registry operators on logs with ties, gaps and malformed values."""

from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tierwise.operators import registry
from tierwise.queries.settings import PRODUCTS

RUNS_SCHEMA = "log_id bigint, model_name string, segment string, retrain_time string, edition string"
RETRAIN_LOG_SCHEMA = (
    f"{RUNS_SCHEMA}, test_period string, passed string, tier_sizes string"
)
MODEL_LOG_SCHEMA = (
    f"{RUNS_SCHEMA}, target_name string, algorithm_name string, tier_edges string"
)
RUN_INFO_SCHEMA = "run_id bigint, product string, target_name string, segment string, edition string, snap_date string"


def make_retrain_log_row(
    log_id,
    retrain_time,
    product="fund",
    segment="prospect",
    edition="1.1",
    passed="1",
    sizes=None,
):
    return (
        log_id,
        f"{product}_model",
        segment,
        retrain_time,
        edition,
        "202512",
        passed,
        sizes,
    )


def make_model_log_row(log_id, retrain_time, product="fund", edition="1.1", edges=None):
    return (
        log_id,
        f"{product}_model",
        "prospect",
        retrain_time,
        edition,
        "buy",
        "trees",
        edges,
    )


def test_lineage_matches_models_to_runs_within_one_minute(table):
    run_time = "20251231 23:59"
    runs_df = table(
        RETRAIN_LOG_SCHEMA,
        [
            make_retrain_log_row(1, run_time),
            make_retrain_log_row(2, "never"),
            make_retrain_log_row(3, run_time, edition=None),
        ],
    )
    model_times = {
        10: "20251231 23:57",
        11: "20251231 23:58",
        12: "20260101 00:00",
        13: "20260101 00:01",
        14: "never",
    }
    models_df = table(
        MODEL_LOG_SCHEMA,
        [make_model_log_row(*entry) for entry in model_times.items()]
        + [make_model_log_row(15, "20251231 23:59", edition=None)],
    )
    lineage_df = registry.model_lineage(runs_df, models_df, table(RUN_INFO_SCHEMA, []))
    assert_rows_equal(
        lineage_df.select("retrain_id", "model_id"),
        [(1, 11), (1, 12), (2, None), (3, None)],
    )
    assert {row.snap_date for row in lineage_df.collect()} == {"unpublished"}


def test_quality_gate_uses_only_latest_run_per_expected_segment(table):
    runs = [
        make_retrain_log_row(1, "20260101 10:00"),
        make_retrain_log_row(2, "20260101 10:00", passed=None),
        make_retrain_log_row(3, "20260101 10:00", segment="established"),
        make_retrain_log_row(9, "20250101 10:00", "churn", "everyone", passed="0"),
        make_retrain_log_row(4, "20260101 10:00", "churn", "everyone"),
        make_retrain_log_row(5, "20260201 10:00", "churn", "prospect", passed="0"),
        make_retrain_log_row(6, "20260101 10:00", "unheard_of"),
    ]
    gate_df = registry.quality_gate(table(RETRAIN_LOG_SCHEMA, runs), PRODUCTS)
    assert_rows_equal(
        gate_df,
        [
            ("fund", 1, 1, 0, False),
            ("churn", 1, 0, 0, True),
            ("unheard_of", 1, 0, 1, False),
        ],
    )


def test_only_numerically_highest_version_is_marked_current(table):
    product_versions = [
        ("fund", "1.9"),
        ("fund", "1.10"),
        ("fund", "1.10"),
        ("fund", None),
        ("bond", "draft"),
    ]
    run_info_df = table(
        RUN_INFO_SCHEMA,
        [
            (i, product, "buy", "all", version, "")
            for i, (product, version) in enumerate(product_versions)
        ],
    )
    marked_df = registry.mark_current(run_info_df.withColumn("valid_flag", F.lit("Y")))
    assert [row.valid_flag for row in marked_df.orderBy("run_id").collect()] == [
        "N",
        "Y",
        "Y",
        "N",
        "N",
    ]


def test_malformed_tier_specs_yield_nulls_or_no_rows(table):
    retrain_time = "20260101 10:00"
    specs = {
        "recall": "['1.0', '0.9', 'x', '0.5', '0']",
        "rank": "[0, 10, ten]",
        "short": "[5]",
        "broken": "nan",
    }
    models_df = table(
        MODEL_LOG_SCHEMA,
        [
            make_model_log_row(i, retrain_time, product, edges=edges)
            for i, (product, edges) in enumerate(specs.items())
        ],
    )
    decoded_df = registry.decode_tier_specs(
        models_df,
        table(
            RETRAIN_LOG_SCHEMA,
            [make_retrain_log_row(1, retrain_time, "recall", sizes="[3, 4]")],
        ),
    )
    assert_rows_equal(
        decoded_df.select("tier_mode", "place", "edge", "scoring_rank"),
        [
            ("recall", 0, 1.0, 0),
            ("recall", 1, 0.9, 3),
            ("recall", 2, None, 7),
            ("recall", 3, 0.5, None),
            ("recall", 4, 0.0, 5_000_000),
            ("rank", 0, 0.0, 0),
            ("rank", 1, 10.0, 10),
            ("rank", 2, None, None),
        ],
    )


def test_dropped_models_are_counted_relative_to_previous_calendar_month(table):
    publications = [
        ("a", "2026/01/31"),
        ("b", "2026/01/31"),
        ("b", "2026/02/28"),
        ("b", "2026/02/28"),
        ("a", "2026/04/30"),
    ]
    run_info_df = table(
        RUN_INFO_SCHEMA,
        [
            (0, product, "buy", "all", None, snap_date)
            for product, snap_date in [*publications, ("a", "later")]
        ],
    )
    expected = [
        ("2026/01/31", 2, 2, 0),
        ("2026/02/28", 1, 1, 1),
        ("2026/04/30", 1, 1, 0),
        ("later", 1, 1, 0),
    ]
    assert_rows_equal(registry.published_by_snapshot(run_info_df), expected)
