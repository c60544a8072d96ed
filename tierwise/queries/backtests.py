"""Backtest reports that evaluate each model's stored scores against actual outcomes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.products import (
    value_by_product,
    probability_tier,
    probability_tier_count,
)
from tierwise.keys import MODEL_KEY, MODEL_MONTH_KEY
from tierwise.operators import conversion, metrics, ranking, tiers
from tierwise.operators.lists import flagged_scores
from tierwise.operators.scores import labelled_scores, valid_scores
from tierwise.plans.reports import log_backtests, log_conversions
from tierwise.plans.workspace import Workspace
from tierwise.queries.settings import (
    CATALOGUE,
    MARKETING_PRODUCTS,
    PRODUCTS,
    RUN,
    SCORING_MONTH,
)
from tierwise.runtime import materialize
from tierwise.sources.tables import Tables, read_table
from tierwise.tier_specs import FINE_RANK_TIERS

PREVIEW_ROWS = 10_000
MONITORED_RANKS = (500, 1_000, 2_000, 3_000, 10_000, 100_000)


def _read_labelled_scores(spark: SparkSession, folder: str) -> DataFrame:
    return labelled_scores(read_table(spark, folder, "model_scores"))


def _read_marketing_scores(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, Column]:
    """Return the labelled scores of marketing products and a column expression for each row's conversion targets."""
    targets = {product.name: product.tiers.targets() for product in MARKETING_PRODUCTS}
    return _read_labelled_scores(spark, folder).filter(
        F.col("product").isin(list(targets))
    ), value_by_product(targets)


def precision_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Rank scored customers within each model and month, with the cumulative hits and hit rate at each rank."""
    return ranking.precision_curve(
        _read_labelled_scores(spark, folder), MODEL_MONTH_KEY
    ).drop("y")


def rank_tier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report size, hits, hit rate and minimum score per rank tier (100, 200, ... 1,000,000), model and month."""
    tiered_df = tiers.assign_tiers(
        _read_labelled_scores(spark, folder), MODEL_MONTH_KEY, FINE_RANK_TIERS
    )
    tier_label = FINE_RANK_TIERS.label(F.col("tier")).alias("tier_label")
    report_df = tiers.tier_report(tiered_df, MODEL_MONTH_KEY, FINE_RANK_TIERS.count)
    return report_df.select(
        *MODEL_MONTH_KEY, "tier", tier_label, "n_rows", "hits", "hit_rate", "min_score"
    )


def probability_tier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report size, hits, hit rate and minimum score per fixed probability tier, model and month."""
    tiered_df = _read_labelled_scores(spark, folder).withColumn(
        "tier", probability_tier(PRODUCTS)
    )
    return tiers.tier_report(
        tiered_df, MODEL_MONTH_KEY, probability_tier_count(PRODUCTS)
    )


def recall_tier_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report tiers with cutoffs at 10%, 25%, 40% and 60% recall, per model and month."""
    return tiers.recall_tier_report(
        _read_labelled_scores(spark, folder), MODEL_MONTH_KEY, CATALOGUE["churn"].tiers
    )


def recall_edges_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute recall when each month's tier sizes are applied as rank boundaries to the next labelled month."""
    return tiers.recall_tiers_next_month(
        _read_labelled_scores(spark, folder), MODEL_KEY, CATALOGUE["churn"].tiers
    )


def conversion_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Find the largest top-N list that meets each target conversion rate, per marketing model and month."""
    scores_df, targets = _read_marketing_scores(spark, folder)
    return conversion.conversion_cutoffs(
        ranking.precision_curve(scores_df, MODEL_MONTH_KEY), MODEL_MONTH_KEY, targets
    )


def conversion_tiers_next_month(spark: SparkSession, folder: str) -> DataFrame:
    """Compute hit rates when each month's conversion cutoffs are applied to the next labelled month."""
    scores_df, targets = _read_marketing_scores(spark, folder)
    return conversion.conversion_tiers_next_month(scores_df, MODEL_KEY, targets)


def tier_counts_by_subset(spark: SparkSession, folder: str) -> DataFrame:
    """Count customers per tier of the high-value list for the all, flagged and unflagged subsets."""
    tables = Tables.in_folder(spark, folder)
    premium = CATALOGUE["premium"]
    scores_df = flagged_scores(
        tables["model_scores"], tables["population"], [premium], SCORING_MONTH
    )
    return tiers.subset_tier_counts(
        materialize(scores_df.filter(F.col("score").isNotNull())),
        {
            "all": F.lit(True),
            "flagged": F.col("flag") == 1,
            "unflagged": F.col("flag") == 0,
        },
        {"rank": premium.tiers, "probability": premium.probability_tiers},
    )


def top_customers_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the top 10,000 stored scores in descending order."""
    scores_df = valid_scores(read_table(spark, folder, "model_scores"))
    top_scores_df = ranking.top_scores(
        scores_df, ("customer_id", "yyyymm", "product"), PREVIEW_ROWS
    )
    return top_scores_df.select("place", "customer_id", *MODEL_MONTH_KEY, "score")


def roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the exact ROC AUC per model and labelled month."""
    return metrics.roc_auc(_read_labelled_scores(spark, folder), MODEL_MONTH_KEY)


def approx_roc_auc(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate the ROC AUC per model and month for low-cost monitoring."""
    return metrics.approx_roc_auc(_read_labelled_scores(spark, folder), MODEL_MONTH_KEY)


def approx_rank_cutoffs(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the score at each rank boundary per model and month, so tiers can be assigned without ranking."""
    scores_df = valid_scores(read_table(spark, folder, "model_scores"))
    return metrics.rank_cutoffs(scores_df, MODEL_MONTH_KEY, MONITORED_RANKS)


def backtest_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Run the idempotent backtest job twice and return its log, with one row per model and labelled month."""
    workspace = Workspace.scratch(spark)
    scores_df = _read_labelled_scores(spark, folder)
    for _ in range(2):
        log_backtests(workspace, scores_df, PRODUCTS, RUN)
    return workspace.backtest_log.read().select(
        *MODEL_MONTH_KEY, "n_rows", "backtest_auc", "tier_sizes", "tier_hits"
    )


def conversion_log_append(spark: SparkSession, folder: str) -> DataFrame:
    """Log and return the conversion lookup, with the list size and score band for each of 43 target hit rates."""
    workspace = Workspace.scratch(spark)
    log_conversions(
        workspace,
        materialize(
            ranking.precision_curve(
                _read_labelled_scores(spark, folder), MODEL_MONTH_KEY
            )
        ),
        RUN,
    )
    bands_df = workspace.conversion_log.read()
    return bands_df.select(
        *MODEL_MONTH_KEY,
        "conv_label",
        "n_rows",
        "hit_rate",
        "upper_bound",
        "lower_bound",
    )
