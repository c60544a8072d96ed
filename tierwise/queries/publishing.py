"""Queries that publish lists from stored scores and read them back from the list table."""

import datetime as dt
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import parse_snap_text
from tierwise.keys import LIST_KEY, MODEL_KEY
from tierwise.operators.periods import list_periods
from tierwise.operators.scores import deduplicate_scores
from tierwise.plans import publish
from tierwise.plans.workspace import Run, Workspace
from tierwise.products import Product
from tierwise.queries.settings import (
    CATALOGUE,
    MARKETING_PRODUCTS,
    PRODUCTS,
    RUN,
    SCORING_MONTH,
)
from tierwise.sources.tables import Tables, read_table

RANKED_LIST_COLUMNS = ("customer_id", "edition", "snap_date", "score", "tier", "reason")


def _run_publish_job(
    spark: SparkSession,
    folder: str,
    job: Callable[..., None],
    products: Sequence[Product],
) -> DataFrame:
    workspace = Workspace.scratch(spark)
    job(Tables.in_folder(spark, folder), workspace, products, SCORING_MONTH, RUN)
    return workspace.lists.read()


def publish_conversion_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marketing lists that pass the quality gate, using logged conversion tiers and flagging holders."""
    lists_df = _run_publish_job(
        spark, folder, publish.publish_stored_scores, MARKETING_PRODUCTS
    )
    return lists_df.select(
        *MODEL_KEY,
        "customer_id",
        "edition",
        "snap_date",
        "score",
        "conv_label",
        "tier",
        "reason"
    )


def publish_value_list(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the high-value list in rank-based tiers, flagging customers who are already high-value."""
    return _run_publish_job(
        spark, folder, publish.publish_stored_scores, [CATALOGUE["premium"]]
    ).select(*RANKED_LIST_COLUMNS)


def publish_churn_list(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the churn list using the tier sizes from its logged backtest, flagging inactive customers."""
    return _run_publish_job(
        spark, folder, publish.publish_stored_scores, [CATALOGUE["churn"]]
    ).select(*RANKED_LIST_COLUMNS)


def publish_lists_with_holders(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the marketing lists in probability tiers, with existing product holders included and tagged."""
    lists_df = _run_publish_job(
        spark, folder, publish.publish_with_holders, MARKETING_PRODUCTS
    )
    return lists_df.select(
        *MODEL_KEY, "customer_id", "snap_date", "score", "tier", "exception_tag"
    )


def publish_unmodelled_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the structured product's prospects with a fixed tag, since that segment has no model."""
    lists_df = _run_publish_job(
        spark, folder, publish.publish_unmodelled, [CATALOGUE["structured"]]
    )
    return lists_df.select("customer_id", *LIST_KEY, "tag_name", "score", "edition")


def publish_restart_run_info(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each stored list after three daily runs.

    The first run simulates an interruption before the latest month's run records are written.
    """
    workspace = Workspace.scratch(spark)
    scores_df = read_table(spark, folder, "model_scores")
    lists_df = publish.as_monthly_lists(deduplicate_scores(scores_df), PRODUCTS, RUN)

    publish.write_lists(workspace, lists_df)
    publish.record_lists(
        workspace,
        RUN,
        within=~publish.dated(max(list_periods(scores_df), default=SCORING_MONTH)),
    )
    for day_offset in (1, 2):
        publish.publish_lists(
            workspace, lists_df, Run(RUN.at + dt.timedelta(day_offset))
        )

    run_number = (
        F.datediff(
            parse_snap_text(F.col("pred_time").substr(1, 10)), F.lit(RUN.at.date())
        )
        + 1
    )
    run_stats_df = (
        workspace.run_info.read()
        .groupBy(*MODEL_KEY, parse_snap_text(F.col("snap_date")).alias("snap_date"))
        .agg(
            F.count("*").alias("run_records"),
            F.max(run_number).alias("finished_in_run"),
        )
    )
    grouped_lists = workspace.lists.read().groupBy(*LIST_KEY)
    row_counts_df = grouped_lists.agg(
        F.count("*").alias("list_rows"), F.count("score").alias("scored_rows")
    )
    return row_counts_df.join(run_stats_df, list(LIST_KEY), "left")
