"""Queries that build each model's populations, training samples and data splits."""

import datetime as dt
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.periods import month_range, shift_months
from tierwise.functions.products import is_training_month
from tierwise.keys import MODEL_KEY, MODEL_MONTH_KEY, PANEL_KEY
from tierwise.operators import population, sampling
from tierwise.operators.assembly import filter_by_keys
from tierwise.operators.periods import filter_periods, list_periods, split_out_of_time
from tierwise.plans.feature_store import cached_population
from tierwise.plans.populations import EmptyPopulationError, load_population
from tierwise.plans.samples import backtest_rows, register_samples
from tierwise.plans.workspace import Run, Workspace
from tierwise.products import ESTABLISHED, Product
from tierwise.queries.settings import (
    BACKTEST_MONTH,
    CATALOGUE,
    FIRST_MONTH,
    MARKETING_PRODUCTS,
    PRODUCTS,
    RUN,
    SCORING_MONTH,
)
from tierwise.runtime import create_literal_df, map_concurrently, materialize, union_all
from tierwise.sources.tables import Tables, read_table

TRIAL_ROW_LIMIT = 200


def _load_labelled_history(
    spark: SparkSession, folder: str, product: Product
) -> DataFrame:
    """One model's eligible rows of every month up to the backtest month."""
    history_df = read_table(spark, folder, "population").filter(
        F.col("yyyymm") <= BACKTEST_MONTH
    )
    return population.eligible_rows(history_df, [product]).select(*PANEL_KEY, "y")


def population_select(spark: SparkSession, folder: str) -> DataFrame:
    """Return the labelled rows of all nine models with a training eligibility flag."""
    return population.build_model_rows(
        read_table(spark, folder, "population"), PRODUCTS
    )


def scoring_population_mask(spark: SparkSession, folder: str) -> DataFrame:
    """Return the high-value model's scoring population as of 1 March 2026, with immature labels masked."""
    premium = CATALOGUE["premium"]
    scoring_df = population.build_model_rows(
        read_table(spark, folder, "population"), [premium], scoring=True
    )
    masked_df = population.mask_immature_labels(
        scoring_df, dt.date(2026, 3, 1), premium.label_months
    )
    return masked_df.select(*PANEL_KEY, (~F.col("eligible")).alias("excluded"), "y")


def label_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the eligible row count, positive count and positive rate per model and month."""
    eligible_df = population.eligible_rows(
        read_table(spark, folder, "population"), PRODUCTS
    )
    return population.label_summary(eligible_df, MODEL_MONTH_KEY)


def population_cache_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Cache a population's first year, then refresh it for all months; ``written_by`` is the run that wrote the row."""
    workspace = Workspace.scratch(spark)
    source_df = read_table(spark, folder, "population")
    futures = CATALOGUE["futures"].only(ESTABLISHED)
    cached_population(
        workspace, source_df, futures, month_range(FIRST_MONTH, 202503), RUN
    )
    next_run = Run(RUN.at + dt.timedelta(days=1))
    cached_df = cached_population(
        workspace, source_df, futures, month_range(FIRST_MONTH, SCORING_MONTH), next_run
    )
    written_by = F.datediff("logged_at", F.lit(RUN.at.date())) + 1
    return cached_df.select(*PANEL_KEY, "flag", "y", written_by.alias("written_by"))


def sample_registry_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build the sample registry of training customers per model and month."""
    return register_samples(
        Workspace.scratch(spark), read_table(spark, folder, "population"), PRODUCTS, RUN
    )


def negative_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Downsample each training month of the established futures population to 25%, keeping all positives."""
    labelled_df = _load_labelled_history(
        spark, folder, CATALOGUE["futures"].only(ESTABLISHED)
    )
    candidates_df = materialize(
        filter_by_keys(labelled_df, read_table(spark, folder, "customer_master"))
    )
    train_df, backtest_df = split_out_of_time(candidates_df)
    return sampling.downsample_negatives(
        train_df, ["yyyymm"], F.ceil(F.col("n_rows") / 4)
    ).unionByName(backtest_df)


def screening_resample(spark: SparkSession, folder: str) -> DataFrame:
    """Resample the churn rows for feature screening, at both the job's row cap and the smaller trial run cap."""
    churn = CATALOGUE["churn"]
    df = _load_labelled_history(spark, folder, churn)
    train_df = materialize(filter_periods(df, churn.train_months))
    backtest_df = filter_periods(df, [churn.backtest_month])

    def build_sample(cap: int) -> DataFrame:
        sampled_df = sampling.resample_to_cap(train_df, ["yyyymm"], cap)
        return sampled_df.unionByName(backtest_df).select(F.lit(cap).alias("cap"), "*")

    return union_all(
        map_concurrently(spark, build_sample, (churn.screening_cap, TRIAL_ROW_LIMIT))
    )


def _select_marketing_training_rows(source_df: DataFrame) -> DataFrame:
    return population.eligible_rows(source_df, MARKETING_PRODUCTS).filter(
        is_training_month(MARKETING_PRODUCTS)
    )


def build_size_recommend(spark: SparkSession, folder: str) -> DataFrame:
    """Return each marketing model's recommended training size and whether its row count exceeds it."""
    counts_df = population.label_summary(
        _select_marketing_training_rows(read_table(spark, folder, "population")),
        MODEL_KEY,
    )
    models_df = create_literal_df(
        spark,
        (
            (product.name, segment)
            for product in MARKETING_PRODUCTS
            for segment in product.segments
        ),
        "product string, segment string",
    )
    return sampling.recommend_training_size(
        models_df.join(counts_df.drop("positive_rate"), list(MODEL_KEY), "left").fillna(
            0
        )
    )


def build_size_downsample(spark: SparkSession, folder: str) -> DataFrame:
    """Each marketing model's training rows cut to its recommended size, and its whole backtest month."""
    source_df = read_table(spark, folder, "population")
    train_df = sampling.downsample_to_training_size(
        _select_marketing_training_rows(source_df)
    )
    return train_df.unionByName(backtest_rows(source_df, MARKETING_PRODUCTS)).select(
        *MODEL_MONTH_KEY, "customer_id", "y"
    )


def holdout_backtest_split(spark: SparkSession, folder: str) -> DataFrame:
    """Split the high-value model's rows into a training set, a stratified holdout and a latest-month backtest."""
    train_df, backtest_df = split_out_of_time(
        _load_labelled_history(spark, folder, CATALOGUE["premium"])
    )
    splits_df = union_all(
        [
            backtest_df.withColumn("is_backtest", F.lit(True)),
            sampling.mark_holdout(train_df),
        ]
    )
    return splits_df.fillna(False)


def recent_positive_oversample(spark: SparkSession, folder: str) -> DataFrame:
    """Return the established wealth population with the last training month's positives oversampled 3x."""
    labelled_df = _load_labelled_history(
        spark, folder, CATALOGUE["wealth"].only(ESTABLISHED)
    )
    return sampling.oversample_positives(
        labelled_df, list_periods(labelled_df)[-2:-1]
    ).select(*PANEL_KEY, "copy_no", "y")


def population_callback_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load three populations through callbacks.

    The request that spans the missing months of 2024 fails; it is logged and contributes no rows.
    """
    tables = Tables.in_folder(spark, folder)
    workspace = Workspace.scratch(spark)
    requests = {
        "sql": (_build_eligible_customers_sql, month_range(202412, BACKTEST_MONTH)),
        "table": (
            partial(_build_trader_population, tables["feat_trading"]),
            month_range(202412, BACKTEST_MONTH, step=3),
        ),
        "gaps": (
            _build_eligible_customers_sql,
            month_range(FIRST_MONTH, SCORING_MONTH),
        ),
    }

    def run_request(request_name: str) -> DataFrame:
        callback, months = requests[request_name]
        try:
            df = load_population(
                tables,
                workspace,
                callback,
                ("structured", ESTABLISHED),
                "structured_flag",
                months,
                RUN,
            )
        except EmptyPopulationError as error:
            failure_df = create_literal_df(
                spark, [(request_name, str(error))], "request string, error string"
            )
            workspace.table("failed_requests").append(RUN.stamp(failure_df))
            df = create_literal_df(
                spark, [], "customer_id bigint, yyyymm int, flag int, y int"
            )
        return df.select(F.lit(request_name).alias("request"), "*")

    return union_all(map_concurrently(spark, run_request, requests))


def _build_eligible_customers_sql(
    product: str, segment: str, month: int, flag: str
) -> str:
    """Build the SQL that selects the segment's customers who are not blocked from the product."""
    return f"""
        SELECT customer_id, yyyymm, coalesce({flag}, 0) AS flag, coalesce({product}_y, 0) AS y
        FROM population WHERE yyyymm = {month} AND segment = '{segment}' AND blocked IS NULL
    """


def _build_trader_population(
    trading: DataFrame, product: str, segment: str, month: int, flag: str
) -> DataFrame:
    """Build a population DataFrame of whether each customer traded last quarter (``flag``) and next quarter (``y``)."""

    def get_trading_activity(quarter_end: int, output_col: str) -> DataFrame:
        has_traded = (
            (F.col("trade_cnt_3m") > 0).eqNullSafe(True).cast("int").alias(output_col)
        )
        return (
            filter_periods(trading, [quarter_end])
            .select("customer_id", has_traded)
            .distinct()
        )

    labelled_df = get_trading_activity(month, "flag").join(
        get_trading_activity(shift_months(month, 3), "y"), "customer_id", "left"
    )
    return labelled_df.fillna({"y": 0}).withColumn("yyyymm", F.lit(month))
