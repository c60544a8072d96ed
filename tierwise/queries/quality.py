"""Data quality checks for snapshot completeness and consistency."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import month_range
from tierwise.operators import periods, quality
from tierwise.operators.glossary import with_meanings
from tierwise.queries.settings import FIRST_MONTH, LOADING_MONTH, SCORING_MONTH
from tierwise.runtime import union_per_table
from tierwise.sources.schemas import BASELINE_COLUMN_COUNTS
from tierwise.sources.tables import Tables

logger = logging.getLogger(__name__)


def snapshot_calendar(spark: SparkSession, folder: str) -> DataFrame:
    """List every monthly and biweekly snapshot with its dates and customer count."""
    tables = Tables.in_folder(spark, folder)
    monthly_df = periods.snapshot_calendar(
        tables["customer_master"], "month", "yyyymm", "customer_id"
    )
    return monthly_df.unionByName(
        periods.snapshot_calendar(tables["app_activity"], "day", "snap_day", "app_uid")
    )


def missing_snapshots(spark: SparkSession, folder: str) -> DataFrame:
    """List the required tables that have no rows, per calendar month."""
    return quality.missing_snapshots(
        Tables.in_folder(spark, folder).snapshots,
        month_range(FIRST_MONTH, LOADING_MONTH),
    )


def snapshot_consistency(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each snapshot table's row counts and keys with the customer master, warning on column count drift."""
    snapshots = Tables.in_folder(spark, folder).snapshots
    master_df = snapshots.pop("customer_master")
    for table_name, column_delta in quality.column_drift(
        snapshots, BASELINE_COLUMN_COUNTS
    ).items():
        logger.warning(
            "%s differs from its baseline by %+d columns.", table_name, column_delta
        )
    return quality.snapshot_consistency(master_df, snapshots)


def assembly_status(spark: SparkSession, folder: str) -> DataFrame:
    """Count the population's customers remaining after each feature assembly join, per calendar month."""
    tables = Tables.in_folder(spark, folder)
    stages = {
        "in_population": tables["population"],
        "with_master": tables["customer_master"],
    }
    stages |= {
        f"with_{name.removeprefix('feat_')}": df for name, df in tables.features.items()
    }
    return quality.assembly_funnel(stages, month_range(FIRST_MONTH, SCORING_MONTH))


def null_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing values per feature and month, and flag whether the feature has a glossary description."""
    tables = Tables.in_folder(spark, folder)
    null_counts_df = union_per_table(tables.features, quality.null_audit)
    enriched_df = with_meanings(null_counts_df, tables.glossary)
    return enriched_df.withColumn("described", F.col("meaning").isNotNull()).drop(
        "meaning"
    )
