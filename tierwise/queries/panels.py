"""Queries that preprocess feature tables and join them into customer panels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.keys import MODEL_KEY, PANEL_KEY
from tierwise.operators import features
from tierwise.operators.activity import fortnight_panel
from tierwise.operators.assembly import join_features, merge_customer_books
from tierwise.plans.frames import (
    get_or_build_frame,
    select_model_frame,
    build_training_frame,
)
from tierwise.plans.workspace import Workspace
from tierwise.products import ESTABLISHED
from tierwise.queries.settings import CATALOGUE, RUN
from tierwise.runtime import (
    map_concurrently,
    materialize,
    make_scratch_path,
    get_shuffle_partitions,
    union_all,
)
from tierwise.sources.catalog import CatalogTable
from tierwise.sources.tables import Tables, read_table


def feature_types_coerce(spark: SparkSession, folder: str) -> DataFrame:
    """Prepare the trading features: drop leaky columns, deduplicate, cast numerics to double and fill nulls with 0."""
    trading_df = read_table(spark, folder, "feat_trading")
    return features.coerce_features(
        features.drop_by_keyword(trading_df, ("FUND", "Futures", "ID")).distinct()
    )


def numeric_downcast(spark: SparkSession, folder: str) -> DataFrame:
    """Downcast integer and double features to their narrowest types, write each table and return the types."""
    tables = Tables.in_folder(spark, folder)
    workspace = Workspace.scratch(spark)

    def downcast_table(name: str) -> DataFrame:
        types_df = materialize(features.narrowest_types(tables[name]))
        workspace.table(name).replace(features.downcast(tables[name], types_df))
        return types_df.select(F.lit(name).alias("table_name"), "*")

    return union_all(map_concurrently(spark, downcast_table, tables.feature_tables))


def model_input_align(spark: SparkSession, folder: str) -> DataFrame:
    """Align the asset features to a stored model's input schema, filling the two missing columns with 0."""
    expected_columns = (
        "roi_12m",
        "plan_amt_6m",
        "aum_amt",
        "holding_cnt",
        "gold_cnt_1m",
        "cash_amt",
    )
    return features.align_features(
        read_table(spark, folder, "feat_assets").dropDuplicates(list(PANEL_KEY)),
        expected_columns,
    )


def master_feature_join(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide customer panel for all months by inner joining the customer master with every feature table."""
    tables = Tables.in_folder(spark, folder)
    return join_features(
        tables["customer_master"].select(*PANEL_KEY).distinct(), tables.features
    )


def bucketed_feature_join(spark: SparkSession, folder: str) -> DataFrame:
    """Build the wide customer panel from bucketed copies of the tables, so subsequent joins avoid a shuffle."""
    tables = Tables.in_folder(spark, folder)
    source_dfs = {
        "customer_master": tables["customer_master"].select(*PANEL_KEY),
        **tables.features,
    }

    def create_bucketed_copy(name: str) -> DataFrame:
        with CatalogTable.temporary(spark) as table:
            table.create_bucketed(
                source_dfs[name],
                make_scratch_path(spark, name),
                get_shuffle_partitions(spark),
            )
            return table.read()

    bucketed_dfs = dict(
        zip(
            source_dfs,
            map_concurrently(spark, create_bucketed_copy, source_dfs),
            strict=True,
        )
    )
    return join_features(bucketed_dfs.pop("customer_master"), bucketed_dfs)


def customer_books_merge(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the two customer bases into one row per customer and month."""
    return merge_customer_books(
        read_table(spark, folder, "customer_master"),
        "months_from_last_txn",
        preferred_book="main",
    )


def feature_forward_fill(spark: SparkSession, folder: str) -> DataFrame:
    """Forward-fill missing asset features with each customer's last known value."""
    return features.forward_fill(read_table(spark, folder, "feat_assets"))


def training_frame_build(spark: SparkSession, folder: str) -> DataFrame:
    """The established fund model's frame: sampled training months and the whole backtest month."""
    fund = CATALOGUE["fund"].only(ESTABLISHED)
    training_df = build_training_frame(
        Tables.in_folder(spark, folder), Workspace.scratch(spark), [fund], RUN
    )
    return select_model_frame(training_df, fund, ESTABLISHED).drop(*MODEL_KEY)


def store_frame_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the churn dataset, validated and cached by month, retaining customers missing from a feature table."""
    tables = Tables.in_folder(spark, folder)
    churn = CATALOGUE["churn"]
    return get_or_build_frame(
        tables, Workspace.scratch(spark), churn, churn.months, RUN
    ).drop(*MODEL_KEY)


def fortnight_panel_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build a fortnightly panel of app users with activity, prior scores and a label for ordering in the next fortnight."""
    tables = Tables.in_folder(spark, folder)
    return fortnight_panel(
        tables["app_activity"], tables["population"], tables["model_scores"]
    )
