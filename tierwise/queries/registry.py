"""Model registry reports on models, versions and published lists, derived from the log tables."""

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.text import product_of
from tierwise.keys import MODEL_KEY
from tierwise.operators import registry
from tierwise.plans.reports import NUM_REPORTED_FEATURES
from tierwise.plans.workspace import HISTORY_LOGS, Workspace
from tierwise.queries.settings import CYCLE_DATE, PRODUCTS, RUN, SCORING_MONTH
from tierwise.sources.tables import Tables, read_table

# Only model versions trained on or after this date are used for scoring.
SCORING_CUTOFF_DAY = dt.date(2026, 3, 19)
PLANNED_CHANGES = ["all months, zero fill", "new data retrain"]


def _load_model_lineage(tables: Tables) -> DataFrame:
    return registry.model_lineage(**tables.named(*HISTORY_LOGS))


def cycle_status(spark: SparkSession, folder: str) -> DataFrame:
    """Report whether each product needs retraining, needs publishing or is done in the current cycle."""
    logs = Tables.in_folder(spark, folder).named(*HISTORY_LOGS)
    return registry.cycle_status(
        **logs, products=PRODUCTS, cycle_day=CYCLE_DATE, month=SCORING_MONTH
    )


def model_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Join each training run to its saved model and the lists published with that model."""
    lineage_df = _load_model_lineage(Tables.in_folder(spark, folder))
    return lineage_df.select(
        "retrain_id",
        "model_id",
        "run_id",
        *MODEL_KEY,
        "edition",
        "target_name",
        "snap_date"
    )


def scoring_edition(spark: SparkSession, folder: str) -> DataFrame:
    """Return the highest version per model and test month, and the version to score with in the current cycle."""
    return registry.get_max_versions(
        read_table(spark, folder, "retrain_log"), SCORING_CUTOFF_DAY
    )


def tier_specs_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Parse each model's typed tier edges from the serialised lists in its latest log records."""
    return registry.decode_tier_specs(
        **Tables.in_folder(spark, folder).named("model_log", "retrain_log")
    )


def published_models_by_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Count the models and products published per snapshot date, and the models dropped since the previous month."""
    return registry.published_by_snapshot(read_table(spark, folder, "run_info"))


def pending_lists(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile stored scores with run records to flag the lists that a restarted job still needs to write."""
    tables = Tables.in_folder(spark, folder)
    return registry.pending_lists(tables["model_scores"], tables["run_info"])
