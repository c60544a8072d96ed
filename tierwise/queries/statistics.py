"""Feature statistics comparing buyers and non-buyers of the wealth product."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.products import is_modelled
from tierwise.keys import PANEL_KEY
from tierwise.operators import statistics
from tierwise.operators.assembly import join_features
from tierwise.operators.features import coerce_features
from tierwise.operators.glossary import top_features
from tierwise.operators.periods import filter_periods
from tierwise.operators.population import eligible_rows
from tierwise.operators.registry import get_latest_records
from tierwise.operators.repeats import drop_repeats
from tierwise.plans.reports import NUM_REPORTED_FEATURES, log_feature_statistics
from tierwise.plans.workspace import Workspace
from tierwise.products import ESTABLISHED, EVERYONE
from tierwise.queries.settings import CATALOGUE, RUN
from tierwise.runtime import (
    run_concurrently,
    map_concurrently,
    materialize,
    union_per_table,
    union_all,
)
from tierwise.sources.tables import FEATURE_TABLES, Tables

TABLE_MONTH_KEYS = ("yyyymm", "table_name")


def _load_labelled_tables(
    spark: SparkSession, folder: str, table_names: Sequence[str] = FEATURE_TABLES
) -> dict[str, DataFrame]:
    """Join each feature table to the purchase labels of customers who do not yet hold the wealth product."""
    tables = Tables.in_folder(spark, folder, table_names)
    labels = eligible_rows(
        tables["population"], [CATALOGUE["wealth"].only(EVERYONE)]
    ).select(*PANEL_KEY, "y")
    labels = materialize(labels)
    return {
        name: join_features(labels, {name: table})
        for name, table in tables.features.items()
    }


def _compute_monthly_stats(
    tables: dict[str, DataFrame],
    stats_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
) -> DataFrame:
    return union_per_table(tables, lambda table: stats_fn(table, ["yyyymm"]))


def _compute_value_counts(tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return monthly numeric and categorical value counts, materializing each table so its label join runs once."""

    def count_values(name: str) -> list[DataFrame]:
        labelled_df = materialize(tables[name])
        count_dfs = statistics.numeric_counts(
            labelled_df, ["yyyymm"]
        ), statistics.category_counts(labelled_df, ["yyyymm"])
        return [counts.withColumn("table_name", F.lit(name)) for counts in count_dfs]

    numeric_dfs, category_dfs = zip(
        *map_concurrently(
            next(iter(tables.values())).sparkSession, count_values, tables
        ),
        strict=True
    )
    return union_all(numeric_dfs), union_all(category_dfs)


def information_value(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the information value per feature and month."""
    numeric_counts, category_counts = _compute_value_counts(
        _load_labelled_tables(spark, folder)
    )
    bin_dfs = run_concurrently(
        spark,
        lambda: statistics.quantile_bins(numeric_counts, TABLE_MONTH_KEYS),
        lambda: statistics.category_bins(category_counts, TABLE_MONTH_KEYS),
    )
    return union_all(
        statistics.information_value(bins, TABLE_MONTH_KEYS) for bins in bin_dfs
    )


def weight_of_evidence_bins(spark: SparkSession, folder: str) -> DataFrame:
    """Compute tertile bins per numeric feature and month, with class counts and weight of evidence."""
    numeric_counts, _ = _compute_value_counts(_load_labelled_tables(spark, folder))
    bins = statistics.quantile_bins(numeric_counts, TABLE_MONTH_KEYS).filter(
        F.col("bin_no").isNotNull()
    )
    return bins.withColumn("woe", statistics.weight_of_evidence()).drop(
        "all_positive", "all_negative"
    )


def welch_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run Welch's t-test between buyers and non-buyers per numeric feature and month."""
    results = _compute_monthly_stats(
        _load_labelled_tables(spark, folder), statistics.welch_test
    )
    return results.select(*TABLE_MONTH_KEYS, "feature", "t_stat", "dof", "p_value")


def chi_square_test(spark: SparkSession, folder: str) -> DataFrame:
    """Run a chi-square test of independence against the purchase label per categorical feature and month."""
    tables = _load_labelled_tables(spark, folder, ("feat_profile", "feat_trading"))
    bins = statistics.category_bins(
        _compute_monthly_stats(tables, statistics.category_counts), TABLE_MONTH_KEYS
    )
    return statistics.chi_square_test(bins, TABLE_MONTH_KEYS)


def approx_feature_tertiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate tertile edges per numeric feature and month."""
    features = Tables.in_folder(spark, folder).features
    return union_per_table(
        features,
        lambda table: statistics.approx_tertiles(drop_repeats(table), ["yyyymm"]),
    )


def feature_statistics_report(spark: SparkSession, folder: str) -> DataFrame:
    """The established wealth model's top 20 features, explained on its backtest month."""
    tables = Tables.in_folder(spark, folder)
    workspace = Workspace.scratch(spark)
    wealth = CATALOGUE["wealth"].only(ESTABLISHED)
    latest_model = get_latest_records(
        tables["model_log"].filter(F.size("importances") > 0)
    ).filter(is_modelled([wealth]))
    ranked_features = sorted(
        top_features(latest_model, NUM_REPORTED_FEATURES)
        .select("place", "feature", "edition")
        .collect()
    )

    labels = eligible_rows(
        filter_periods(tables["population"], [wealth.backtest_month]), [wealth]
    )
    backtest_df = materialize(coerce_features(join_features(labels, tables.features)))
    metadata = {
        "product": wealth.name,
        "segment": ESTABLISHED,
        "target_name": wealth.target,
        "edition": ranked_features[0].edition if ranked_features else None,
        "yyyymm": wealth.backtest_month,
    }
    log_feature_statistics(
        workspace,
        backtest_df,
        [row.feature for row in ranked_features],
        tables.glossary,
        metadata,
        RUN,
    )
    failed = F.col("error").isNotNull().alias("failed")
    return workspace.feature_statistics.read().select(
        "place", "feature", "meaning", "dtype", "iv", "p_value", failed
    )
