"""Jobs that evaluate models and append the results to the workspace log tables."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.products import probability_tier, probability_tier_count
from tierwise.functions.text import base_feature, quoted
from tierwise.keys import MODEL_MONTH_KEY
from tierwise.models.classifier import Classifier
from tierwise.operators.backtest import backtest_summary
from tierwise.operators.conversion import conversion_bands, conversion_cutoffs
from tierwise.operators.features import feature_fields, is_categorical
from tierwise.operators.glossary import with_meanings
from tierwise.operators.metrics import roc_auc_from_ranks
from tierwise.operators.periods import filter_periods, list_periods
from tierwise.operators.ranking import rank_scores
from tierwise.operators.registry import importance_report, model_lineage
from tierwise.operators.statistics import feature_statistics
from tierwise.plans.workspace import Run, Workspace
from tierwise.products import ModelName, Product
from tierwise.runtime import join_null_safe, create_literal_df
from tierwise.tier_specs import LOOKUP_CONVERSION_TIERS

BACKTEST_KEY = (*MODEL_MONTH_KEY, "edition")
NUM_REPORTED_FEATURES = 20


def _ensure_version_column(scores_df: DataFrame) -> DataFrame:
    return (
        scores_df
        if "edition" in scores_df.columns
        else scores_df.withColumn("edition", F.lit(None).cast("string"))
    )


def log_backtests(
    workspace: Workspace, scores_df: DataFrame, products: Sequence[Product], run: Run
) -> None:
    """Save ranked and tiered scores per model, month and version, then append their summaries to the backtest log.

    Both steps are idempotent: groups that are already written are skipped. The ``edition`` column is optional.
    """
    columns = [*BACKTEST_KEY, "customer_id", "score", "y"]
    unsaved_df = workspace.backtest_rows.unstored_groups(
        _ensure_version_column(scores_df).select(*columns), BACKTEST_KEY
    )
    if not workspace.backtest_rows.exists() or not unsaved_df.isEmpty():
        ranked_df = rank_scores(unsaved_df, BACKTEST_KEY)
        workspace.backtest_rows.append(
            ranked_df.withColumn("tier", probability_tier(products))
        )

    unlogged_df = workspace.backtest_log.unstored_groups(
        workspace.backtest_rows.read(), BACKTEST_KEY
    )
    if months := list_periods(unlogged_df):
        summary_df = backtest_summary(
            filter_periods(unlogged_df, months),
            BACKTEST_KEY,
            probability_tier_count(products),
        )
        workspace.backtest_log.append(
            run.stamp(summary_df.withColumnRenamed("auc", "backtest_auc"))
        )


def log_rounds(
    workspace: Workspace,
    classifier: Classifier,
    model: ModelName,
    version: str,
    run: Run,
) -> None:
    """Append the holdout AUC of every boosting round. ``kept`` marks the last round included in the final model."""
    auc_by_round = enumerate(classifier.holdout_aucs, 1)
    rows = (
        (*model, version, round_no, auc, round_no == classifier.tree_count)
        for round_no, auc in auc_by_round
    )
    schema = "product string, segment string, edition string, round_no int, holdout_auc double, kept boolean"
    workspace.round_log.append(
        run.stamp(create_literal_df(workspace.spark, rows, schema).coalesce(1))
    )


def log_conversions(workspace: Workspace, curve_df: DataFrame, run: Run) -> None:
    """Append the score band of each achievable conversion rate, computed from a materialized ``precision_curve``."""
    curve_df = _ensure_version_column(curve_df)
    bands_df = conversion_bands(
        conversion_cutoffs(curve_df, BACKTEST_KEY, LOOKUP_CONVERSION_TIERS.targets()),
        BACKTEST_KEY,
    )
    auc_df = roc_auc_from_ranks(curve_df, BACKTEST_KEY).select(
        *BACKTEST_KEY, F.col("auc").alias("backtest_auc")
    )
    lookup_df = join_null_safe(bands_df.drop("tier", "cutoff"), auc_df, BACKTEST_KEY)
    workspace.conversion_log.append_new_groups(run.stamp(lookup_df), BACKTEST_KEY)


def log_feature_statistics(
    workspace: Workspace,
    df: DataFrame,
    features: Sequence[str | None],
    glossary_df: DataFrame,
    key_values: Mapping[str, object],
    run: Run,
) -> None:
    """Append each feature's information value, p-value and description, using one month of data.

    ``features`` is ordered by descending importance. ``key_values`` holds the column values that identify
    these statistics; if they are already logged, this is a no-op. A feature missing from ``df`` is logged
    with an error message and does not affect the others.
    """
    if (
        not workspace.feature_statistics.read()
        .filter(_matches_values(key_values))
        .isEmpty()
    ):
        return
    available_fields = {
        field.name: field for field in feature_fields(df) if field.name in features
    }

    def build_feature_row(rank: int, name: str | None) -> tuple:
        if name not in available_fields:
            return rank, name, None, f"No feature table has {name!r}."
        return (
            rank,
            name,
            "category" if is_categorical(available_fields[name]) else "number",
            None,
        )

    requested_df = create_literal_df(
        workspace.spark,
        (build_feature_row(rank, name) for rank, name in enumerate(features, 1)),
        "place int, feature string, dtype string, error string",
    )
    statistics_df = (
        requested_df.join(
            feature_statistics(df.select("y", *map(quoted, available_fields))),
            "feature",
            "left",
        )
        .withColumn(
            "p_value", F.coalesce("p_value", F.when(F.col("dtype") == "category", 1.0))
        )
        .withColumn("feature", base_feature(F.col("feature")))
        .withColumns({name: F.lit(value) for name, value in key_values.items()})
    )
    workspace.feature_statistics.append(
        run.stamp(with_meanings(statistics_df, glossary_df))
    )


def _matches_values(values: Mapping[str, object]) -> Column:
    return reduce(
        and_, (F.col(name).eqNullSafe(value) for name, value in values.items())
    )


def export_importances(workspace: Workspace, glossary_df: DataFrame) -> None:
    """Rebuild the wide table of every saved model's top features."""
    model_log_df = workspace.model_log.read()
    lineage_df = model_lineage(
        workspace.retrain_log.read(), model_log_df, workspace.run_info.read()
    )
    workspace.importance_report.replace(
        importance_report(lineage_df, model_log_df, glossary_df)
    )
