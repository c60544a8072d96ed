"""Tests for column expressions and settings."""

import datetime as dt
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tierwise.functions import editions, periods, scores, text
from tierwise.functions.periods import month_range
from tierwise.products import catalogue
from tierwise.tier_specs import (
    ConversionTiers,
    ProbabilityTiers,
    RankTiers,
    RecallTiers,
)


@pytest.fixture
def evaluate(table):
    """Return a helper that applies a column expression to each input and returns an ``{input: result}`` dict."""

    def apply_expression(expression, dtype, inputs):
        df = table(f"value {dtype}", [(value,) for value in inputs])
        return dict(df.select("value", expression(F.col("value"))).collect())

    return apply_expression


def test_month_arithmetic_crosses_year_boundaries():
    assert [periods.shift_months(202412, offset) for offset in (-12, -1, 0, 1, 13)] == [
        202312,
        202411,
        202412,
        202501,
        202601,
    ]
    assert periods.month_range(202409, 202504, step=3) == (202409, 202412, 202503)


def test_month_end_handles_leap_years(evaluate):
    expected = {
        202402: dt.date(2024, 2, 29),
        202502: dt.date(2025, 2, 28),
        202512: dt.date(2025, 12, 31),
        None: None,
    }
    assert evaluate(periods.month_end, "int", expected) == expected


def test_log_minute_crosses_midnight_and_returns_null_for_invalid_timestamps(evaluate):
    invalid_timestamps = [
        "20260230 10:00",
        "20260301 24:00",
        "20260301 9:00",
        "20260301 10:00 ",
        "soon",
        "",
        None,
    ]
    minutes = evaluate(
        periods.log_minute,
        "string",
        ["20251231 23:59", "20260101 00:00", *invalid_timestamps],
    )
    assert minutes["20260101 00:00"] - minutes["20251231 23:59"] == 1
    assert {minutes[timestamp] for timestamp in invalid_timestamps} == {None}


def test_snapshot_date_parsing_requires_exact_format(evaluate):
    expected = {
        "2026/03/31": dt.date(2026, 3, 31),
        "2026/3/31": None,
        "2026/02/30": None,
        "2026-03-31": None,
    }
    assert evaluate(periods.parse_snap_text, "string", expected) == expected


def test_decimal_parsing_accepts_only_plain_notation(evaluate):
    expected = {"12": 12.0, " -0.50 ": -0.5, "007": 7.0}
    expected |= dict.fromkeys(
        [
            "",
            "nan",
            "N/A",
            "49,000",
            "1e3",
            "+1",
            ".5",
            "5.",
            "1\n",
            "\t1",
            "１２",
            None,
        ]
    )
    assert evaluate(text.plain_decimal, "string", expected) == expected


def test_list_strings_are_parsed_element_wise(evaluate):
    expected = {
        "[0.31, 4.2e-05]": [0.31, 4.2e-05],
        "['1.0','0']": [1.0, 0.0],
        "[1, nan, 2d]": [1.0, None, None],
    }
    expected |= {"[]": [], "nan": None, "[1, 2": None, None: None}
    assert evaluate(text.list_numbers, "string", expected) == expected


def test_list_serialization_round_trips(table):
    df = table(
        "numbers array<double>, labels array<string>",
        [([1e-9, None, 0.1 + 0.2], ["C10", "C00"])],
    )
    parsed_numbers = text.list_numbers(text.format_number_list(F.col("numbers")))
    assert (
        df.select(
            parsed_numbers,
            text.parse_label_list(text.format_label_list(F.col("labels"))),
        ).collect()
        == df.collect()
    )


def test_suffixes_are_matched_literally_and_stripped_once(evaluate):
    expected_features = {
        "age_x": "age",
        "age_y_x": "age_y",
        "age.1": "age",
        "age_1": "age_1",
        "max": "max",
        "_xray": "_xray",
    }
    assert evaluate(text.base_feature, "string", expected_features) == expected_features
    expected_products = {"robo_model_mix_model": "robo_model_mix", "fund": "fund"}
    assert evaluate(text.product_of, "string", expected_products) == expected_products


def test_versions_compare_numerically(evaluate):
    expected = {"1.9": 1009, "1.10": 1010, "01.010": 1010} | dict.fromkeys(
        ["draft", "1", "1.2.3", "1.1000", "1.2\n"]
    )
    assert evaluate(editions.edition_key, "string", expected) == expected
    assert max(["1.9", "1.10"], key=editions.edition_order) == "1.10"
    with pytest.raises(ValueError):
        editions.edition_order("draft")


@pytest.mark.parametrize(
    ("last", "last_detail", "new_detail", "expected"),
    [
        (None, None, "anything", "1.1"),
        ("1.9", "zero fill", "zero fill", "1.10"),
        ("1.9", "zero fill", "Zero fill", "2.1"),
        ("1.9", None, "zero fill", "2.1"),
        ("1.9", None, "monthly RETRAIN", "1.10"),
        ("3.4", "zero fill", "Retrain", "4.1"),
    ],
)
def test_next_version(spark, last, last_detail, new_detail, expected):
    args = (F.lit(value).cast("string") for value in (last, last_detail, new_detail))
    assert spark.range(1).select(editions.next_version(*args)).first()[0] == expected


def test_rate_labels(evaluate):
    expected = {
        0: "C00",
        5: "C0005",
        50: "C005",
        150: "C015",
        500: "C05",
        1000: "C10",
        2500: "C25",
    }
    assert evaluate(scores.rate_label, "int", expected) == expected


def test_converts_tier_sizes_to_end_ranks(evaluate):
    expected = {
        "[1, 4, 5]": [1, 5, 5_000_000],
        "[7]": [5_000_000],
        "[1, x, 5]": None,
        "nan": None,
    }
    assert (
        evaluate(
            lambda sizes: scores.tier_end_ranks(text.list_numbers(sizes)),
            "string",
            expected,
        )
        == expected
    )


@pytest.mark.parametrize(
    ("kind", "edges"),
    [
        (RankTiers, (1, 5)),
        (RankTiers, (0, 5, 5)),
        (ProbabilityTiers, (0, 0.5, 1)),
        (RecallTiers, (1.0,)),
        (ConversionTiers, (0.00005,)),
        (ConversionTiers, ()),
    ],
)
def test_invalid_tier_edges_raise(kind, edges):
    with pytest.raises(ValueError):
        kind(edges)


def test_catalogue_periods_are_relative_to_scoring_month():
    products = catalogue(202606)
    assert (products["fund"].train_months, products["fund"].backtest_month) == (
        month_range(202503, 202512),
        202603,
    )
    assert products["premium"].train_months == (202503, 202506, 202509, 202512)
    assert (products["churn"].backtest_month, products["churn"].exclusion_reason) == (
        202506,
        "not churn_flag",
    )
    with pytest.raises(ValueError, match="backtest month"):
        replace(products["fund"], backtest_month=202512)
