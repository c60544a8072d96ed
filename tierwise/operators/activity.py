"""App session aggregates per customer and 14-day period."""

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.periods import day_date
from tierwise.functions.scores import is_valid_score
from tierwise.keys import PANEL_KEY
from tierwise.operators.periods import filter_periods, list_periods
from tierwise.operators.repeats import drop_repeats
from tierwise.runtime import broadcast_if_small, run_concurrently, create_literal_df

ACTIVITY_MEASURES = (
    "quote_views",
    "news_views",
    "alert_taps",
    "dwell_sec",
    "order_cnt",
)
EARLIER_SCORE_PRODUCTS = ("wealth", "futures", "churn")
FORTNIGHT_DAYS = 14


def activity_totals(sessions: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute the ``sessions`` count, measure sums and ``ordered`` flag per ``app_uid`` and ``snap_day``.

    Deduplicating by session ID spreads a shared account across all tasks, and each task partially
    aggregates its rows before the shuffle by user, which avoids skew.
    """
    sums = (F.sum(F.coalesce(name, F.lit(0))).alias(name) for name in measures)
    return (
        sessions.filter(F.col("app_uid").isNotNull())
        .dropDuplicates(["session_id"])
        .groupBy("app_uid", "snap_day")
        .agg(
            F.count("*").alias("sessions"),
            *sums,
            F.max((F.col("order_cnt") > 0).cast("int")).alias("ordered"),
        )
    )


def fortnight_panel(
    sessions: DataFrame,
    population: DataFrame,
    scores: DataFrame,
    measures: Sequence[str] = ACTIVITY_MEASURES,
    products: Sequence[str] = EARLIER_SCORE_PRODUCTS,
) -> DataFrame:
    """Build one row per active customer and 14-day period, with activity totals, prior scores and a label.

    Segment and scores come from the base month: the latest population month before the period's month.
    ``y`` indicates whether the customer orders in the next period, and is null if that period has no sessions at all.
    """
    spark = sessions.sparkSession
    days, months = run_concurrently(
        spark,
        lambda: list_periods(sessions, "snap_day"),
        lambda: list_periods(population),
    )
    base_months = {
        day: max((month for month in months if month < day // 100), default=None)
        for day in days
    }
    required_months = set(base_months.values()) - {None}
    calendar = create_literal_df(
        spark,
        (
            (day, month, _next_fortnight(day) in base_months)
            for day, month in base_months.items()
        ),
        "snap_day int, yyyymm int, label_known boolean",
    )

    next_period_window = (
        Window.partitionBy("app_uid")
        .orderBy(F.unix_date(day_date(F.col("snap_day"))))
        .rangeBetween(FORTNIGHT_DAYS, FORTNIGHT_DAYS)
    )
    totals = (
        activity_totals(sessions, measures)
        .withColumn(
            "orders_next",
            F.coalesce(F.max("ordered").over(next_period_window), F.lit(0)),
        )
        .withColumnRenamed("app_uid", "customer_id")
    )
    segments = drop_repeats(
        filter_periods(population, required_months).select(*PANEL_KEY, "segment")
    )
    prior_scores = (
        filter_periods(scores, required_months)
        .filter(F.col("product").isin(list(products)) & is_valid_score(F.col("score")))
        .groupBy(*PANEL_KEY)
        .agg(
            *(
                F.max(F.when(F.col("product") == name, F.col("score"))).alias(
                    f"{name}_score"
                )
                for name in products
            )
        )
    )
    return (
        totals.join(broadcast_if_small(calendar), "snap_day")
        .join(segments, list(PANEL_KEY))
        .join(prior_scores, list(PANEL_KEY), "left")
        .select(
            "customer_id",
            "snap_day",
            "segment",
            "sessions",
            *measures,
            *(
                F.coalesce(f"{name}_score", F.lit(0.0)).alias(f"{name}_score")
                for name in products
            ),
            F.when(F.col("label_known"), F.col("orders_next")).alias("y"),
        )
    )


def _next_fortnight(day: int) -> int:
    date = dt.date(day // 10_000, day // 100 % 100, day % 100)
    return int(f"{date + dt.timedelta(days=FORTNIGHT_DAYS):%Y%m%d}")
