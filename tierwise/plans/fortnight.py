"""Fortnightly propensity model that predicts which customers are about to place an order in the app."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.functions.periods import day_date
from tierwise.models.boosting import SingleClassError, fit_classifier
from tierwise.models.classifier import unscored
from tierwise.models.settings import Boosting
from tierwise.operators.backtest import backtest_summary
from tierwise.operators.periods import filter_periods
from tierwise.operators.ranking import rank_scores
from tierwise.operators.sampling import mark_holdout
from tierwise.plans.publish import publish_lists
from tierwise.plans.retrain import upcoming_editions
from tierwise.plans.workspace import Run, Workspace
from tierwise.products import EVERYONE
from tierwise.runtime import run_concurrently, materialize
from tierwise.tier_specs import STANDARD_PROBABILITY_TIERS

PRODUCT = "trading_intent"
TARGET = "next_order"
FREQUENCY = "fortnightly"
FORTNIGHT_KEY = ("customer_id", "snap_day")


def retrain_and_publish_fortnight(
    workspace: Workspace,
    panel: DataFrame,
    last_training_day: int,
    backtest_day: int,
    list_day: int,
    run: Run,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Train on a fortnightly panel, backtest on ``backtest_day`` and publish the list for ``list_day``.

    Returns the rows for those two days with ``score`` and ``tier``. If the training data lacks a class, both
    are null and nothing is published. A rerun reuses the saved model and skips a fully published list.
    """
    panel = materialize(panel)
    scoring_df = filter_periods(panel, [backtest_day, list_day], "snap_day")
    list_filter = (F.col("product") == PRODUCT) & (
        F.col("snap_date") == day_date(F.lit(list_day))
    )
    published_row = workspace.lists.read().filter(list_filter).select("edition").first()
    version = (
        published_row.edition
        if published_row
        else upcoming_editions(workspace, [(PRODUCT, EVERYONE)], run)[PRODUCT, EVERYONE]
    )

    model_version = workspace.models.edition(PRODUCT, EVERYONE, version)
    if model_version.classifier.notes().get("last_training_day") != last_training_day:
        labelled_df = panel.filter(
            (F.col("snap_day") <= last_training_day) & F.col("y").isNotNull()
        )
        training_df = mark_holdout(labelled_df, keys=FORTNIGHT_KEY)
        try:
            classifier = fit_classifier(training_df, boosting, keys=FORTNIGHT_KEY)
        except SingleClassError:
            return unscored(scoring_df.select(*FORTNIGHT_KEY, "y"))
        model_version.classifier.save(classifier, last_training_day=last_training_day)

    scores = model_version.classifier.load().score(scoring_df)
    tiered = materialize(
        scores.select(
            *FORTNIGHT_KEY,
            "y",
            "score",
            STANDARD_PROBABILITY_TIERS.tier().alias("tier"),
        )
    )

    def run_backtest() -> None:
        model_version.backtest.replace(
            rank_scores(
                tiered.filter(F.col("snap_day") == backtest_day).dropna(), ["snap_day"]
            )
        )
        summary = backtest_summary(
            model_version.backtest.read(),
            ["snap_day"],
            STANDARD_PROBABILITY_TIERS.count,
        )
        log_entry = run.stamp(summary.withColumn("edition", F.lit(version)))
        workspace.fortnight_backtest_log.append_new_groups(
            log_entry, ["snap_day", "edition"]
        )

    list_metadata = {
        "product": PRODUCT,
        "segment": EVERYONE,
        "target_name": TARGET,
        "tag_name": PRODUCT + TARGET,
        "frequency": FREQUENCY,
        "edition": version,
        "edition_detail": run.detail,
    }
    list_rows = tiered.filter(F.col("snap_day") == list_day).select(
        *(F.lit(value).alias(name) for name, value in list_metadata.items()),
        day_date(F.col("snap_day")).alias("snap_date"),
        "customer_id",
        "score",
        "tier",
    )
    run_concurrently(
        workspace.spark,
        run_backtest,
        lambda: publish_lists(workspace, list_rows, run, list_filter),
    )
    return tiered
