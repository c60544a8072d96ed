"""Train individual model versions manually and compare stored versions on a later month."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.keys import MODEL_MONTH_KEY
from tierwise.models.boosting import SingleClassError, fit_classifier
from tierwise.models.classifier import unscored
from tierwise.models.settings import Boosting
from tierwise.models.store import StoredModelVersion
from tierwise.operators.periods import list_periods
from tierwise.plans.reports import log_backtests
from tierwise.plans.workspace import Run, Workspace
from tierwise.products import Product
from tierwise.runtime import map_concurrently, union_all


def ensure_trained(
    model_version: StoredModelVersion,
    training_df: DataFrame,
    boosting: Boosting = Boosting(),
) -> bool:
    """Fit and save a model version unless it already exists. Return False if the training data lacks a class."""
    if not model_version.classifier.exists():
        try:
            model_version.classifier.save(fit_classifier(training_df, boosting))
        except SingleClassError:
            return False
    return True


def backtest_model_versions(
    workspace: Workspace,
    model_versions: Sequence[StoredModelVersion],
    product: Product,
    labelled_df: DataFrame,
    run: Run,
) -> DataFrame:
    """Score labelled data with each model version, cache the scored rows with their features, and log the backtests.

    Returns the scores by ``edition``. Scores are null for a version without a saved model.
    """
    months = list_periods(labelled_df)

    def score_version(model_version: StoredModelVersion) -> DataFrame:
        if months and model_version.classifier.exists():
            scored = model_version.scored.cached(
                months, lambda _: model_version.classifier.load().score(labelled_df)
            )
        else:
            scored = unscored(labelled_df)
        return scored.select(
            F.lit(model_version.edition).alias("edition"),
            *MODEL_MONTH_KEY,
            "customer_id",
            "y",
            "score"
        )

    scores = union_all(map_concurrently(workspace.spark, score_version, model_versions))
    log_backtests(workspace, scores.dropna(subset=["score", "y"]), [product], run)
    return scores
