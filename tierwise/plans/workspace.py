"""The workspace directory where jobs store samples, models, logs and published lists."""

import calendar
import datetime as dt
from collections.abc import Iterable, Sequence
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tierwise.functions.text import product_of
from tierwise.keys import MODEL_KEY, MODEL_MONTH_KEY
from tierwise.models.store import ModelStore
from tierwise.products import ModelName
from tierwise.runtime import create_literal_df, map_concurrently, make_scratch_path
from tierwise.sources.files import Folder
from tierwise.sources.store import SnapshotStore, StoredTable
from tierwise.sources.tables import Tables

HISTORY_LOGS = ("retrain_log", "model_log", "run_info")

_MODEL_KEY_DDL = "product string not null, segment string not null"
_LOGGED_AT_DDL = "logged_at timestamp_ntz not null"
_TRAINING_RUN_DDL = """
    log_id bigint not null, model_name string not null, segment string not null, retrain_time string not null,
    edition string
"""

RETRAIN_LOG_SCHEMA = f"""
    {_TRAINING_RUN_DDL}, train_periods string, test_period string not null, train_auc double, holdout_auc double,
    backtest_auc double, n_train bigint, n_positive bigint, passed string, tier_sizes string, tier_hit_rates string,
    conv_labels string, conv_cutoffs string, conv_sizes string, conv_hit_rates string, holdout_sizes string,
    holdout_hit_rates string, fine_sizes string, fine_hit_rates string, fine_cutoffs string
"""
MODEL_LOG_SCHEMA = f"""
    {_TRAINING_RUN_DDL}, target_name string not null, algorithm_name string not null, tier_edges string,
    importances array<struct<feature: string, importance: double>>, n_tiers int
"""
RUN_INFO_SCHEMA = """
    run_id bigint not null, product string not null, target_name string not null, segment string not null,
    frequency string not null, edition string, snap_date string not null, valid_flag string, tag_name string,
    exception_note string, edition_detail string, pred_time string not null
"""
LISTS_SCHEMA = f"""
    {_MODEL_KEY_DDL}, target_name string not null, frequency string not null, snap_date date not null, edition string,
    edition_detail string, tag_name string not null, exception_note string, customer_id {{customer_id}} not null,
    score double, conv_label string, tier int, reason string, exception_tag int
"""
PREDICTION_LOG_SCHEMA = f"""
    product string not null, segment string, snap_date date, outcome string not null, population_size bigint,
    untiered bigint, note string, {_LOGGED_AT_DDL}
"""
TIER_COUNT_LOG_SCHEMA = f"{_MODEL_KEY_DDL}, snap_date date not null, subset_name string not null, tier int, n_rows bigint, {_LOGGED_AT_DDL}"
BACKTEST_LOG_SCHEMA = f"""
    {_MODEL_KEY_DDL}, yyyymm int not null, edition string, n_rows bigint, n_positive bigint, backtest_auc double,
    tier_sizes string, tier_hits string, tier_hit_rates string, fine_sizes string, fine_hit_rates string,
    fine_cutoffs string, {_LOGGED_AT_DDL}
"""
CONVERSION_LOG_SCHEMA = f"""
    {_MODEL_KEY_DDL}, yyyymm int not null, edition string, backtest_auc double, conv_label string not null, n_rows bigint,
    hit_rate double, upper_bound double, lower_bound double, {_LOGGED_AT_DDL}
"""
FEATURE_STATISTICS_SCHEMA = f"""
    {_MODEL_KEY_DDL}, target_name string, edition string, yyyymm int not null, place int not null, feature string,
    meaning string, dtype string, iv double, p_value double, error string, {_LOGGED_AT_DDL}
"""
SAMPLE_LOG_SCHEMA = f"""
    {_MODEL_KEY_DDL}, yyyymm int not null, n_rows bigint, n_positive bigint, cap bigint, positives_reach_cap boolean, {_LOGGED_AT_DDL}
"""
ASSEMBLY_LOG_SCHEMA = f"""
    {_MODEL_KEY_DDL}, yyyymm int not null, feature_rows bigint, labelled_rows bigint, kept_all boolean,
    large_enough boolean, {_LOGGED_AT_DDL}
"""
LOAD_LOG_SCHEMA = f"table_name string not null, yyyymm int not null, status string not null, {_LOGGED_AT_DDL}"
MONTH_LOG_SCHEMA = f"yyyymm int not null, status string not null, problems array<string> not null, {_LOGGED_AT_DDL}"
POPULATION_LOG_SCHEMA = f"{_MODEL_KEY_DDL}, yyyymm int not null, n_rows bigint not null, n_positive bigint not null, {_LOGGED_AT_DDL}"
ROUND_LOG_SCHEMA = f"{_MODEL_KEY_DDL}, edition string, round_no int not null, holdout_auc double, kept boolean not null, {_LOGGED_AT_DDL}"
KEY_DIGESTS_SCHEMA = """
    table_name string not null, yyyymm int not null, version string not null, bucket int not null,
    n_keys bigint not null, high_sum bigint not null, low_sum bigint not null
"""
KEY_FAULT_LOG_SCHEMA = f"""
    yyyymm int not null, table_name string not null, customer_id {{customer_id}}, fault string not null, {_LOGGED_AT_DDL}
"""
FRAME_LOG_SCHEMA = f"""
    product string not null, yyyymm int not null, outcome string not null, bad_customers bigint, frame_rows bigint,
    positives bigint, {_LOGGED_AT_DDL}
"""


@dataclass(frozen=True)
class Run:
    """A job's run timestamp and the change description for the model versions it creates."""

    at: dt.datetime = field(default_factory=dt.datetime.now)
    detail: str = "new data retrain"

    def stamp(self, df: DataFrame) -> DataFrame:
        """Add the run timestamp as a ``logged_at`` column."""
        return df.withColumn(
            "logged_at", F.lit(self.at.isoformat()).cast("timestamp_ntz")
        )

    @property
    def first_id(self) -> int:
        """The lower bound of this run's log IDs, greater than the IDs of all earlier runs."""
        return calendar.timegm(self.at.timetuple()) * 10**9

    def row_id(self, *keys: str) -> Column:
        """Generate a log row ID by hashing the key columns, which avoids a shared counter."""
        return self.first_id + F.pmod(F.xxhash64(*keys), F.lit(10**9))


class Workspace:
    """The tables under one root directory. ``customer_id`` is the data type of that column in published lists."""

    def __init__(self, spark: SparkSession, root: str, customer_id: str = "bigint"):
        self.spark = spark
        self.root = root.rstrip("/")
        self.customer_id = customer_id
        self.models = ModelStore(Folder(spark, f"{self.root}/models"))
        self.sample_registry = self.table(
            "sample_registry", partition_by=MODEL_MONTH_KEY
        )
        self.sample_log = self.table("sample_log", SAMPLE_LOG_SCHEMA)
        self.assembly_log = self.table("assembly_log", ASSEMBLY_LOG_SCHEMA)
        self.consistency_log = self.table("consistency_log")
        self.load_log = self.table("load_log", LOAD_LOG_SCHEMA)
        self.month_log = self.table("month_log", MONTH_LOG_SCHEMA)
        self.key_digests = self.table("key_digests", KEY_DIGESTS_SCHEMA)
        self.key_fault_log = self.table(
            "key_fault_log", KEY_FAULT_LOG_SCHEMA.format(customer_id=customer_id)
        )
        self.frame_log = self.table("frame_log", FRAME_LOG_SCHEMA)
        self.population_log = self.table("population_log", POPULATION_LOG_SCHEMA)
        self.round_log = self.table("round_log", ROUND_LOG_SCHEMA)
        self.retrain_log = self.table("retrain_log", RETRAIN_LOG_SCHEMA)
        self.model_log = self.table("model_log", MODEL_LOG_SCHEMA)
        self.backtest_log = self.table("backtest_log", BACKTEST_LOG_SCHEMA)
        self.backtest_rows = self.table("backtest_rows", partition_by=["yyyymm"])
        self.fortnight_backtest_log = self.table("fortnight_backtest_log")
        self.conversion_log = self.table("conversion_log", CONVERSION_LOG_SCHEMA)
        self.feature_statistics = self.table(
            "feature_statistics", FEATURE_STATISTICS_SCHEMA
        )
        self.importance_report = self.table("importance_report")
        self.lists = self.table(
            "lists", LISTS_SCHEMA.format(customer_id=customer_id), ["snap_date"]
        )
        self.run_info = self.table("run_info", RUN_INFO_SCHEMA)
        self.prediction_log = self.table("prediction_log", PREDICTION_LOG_SCHEMA)
        self.tier_count_log = self.table("tier_count_log", TIER_COUNT_LOG_SCHEMA)

    @classmethod
    def scratch(cls, spark: SparkSession) -> Self:
        """Create an empty workspace in the cluster's shared scratch directory."""
        return cls(spark, make_scratch_path(spark, "workspace"))

    def table(
        self, name: str, schema: str | None = None, partition_by: Sequence[str] = ()
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.root}/{name}", schema, partition_by)

    def snapshots(self, name: str) -> SnapshotStore:
        """Return the monthly snapshot store for a table."""
        return SnapshotStore(self.spark, f"{self.root}/snapshots/{name}")

    def saved_and_logged(
        self, model_versions: Iterable[tuple[ModelName, str | None]]
    ) -> set[ModelName]:
        """Return the models whose given version is in the model store and was logged by the run that saved it.

        Older log rows with the same version, e.g. from imported history, describe a different model and are ignored.
        """
        first_log_ids = {
            (*model, version): metadata["first_log_id"]
            for model, version in model_versions
            if version in self.models.editions(*model)
            and "first_log_id"
            in (metadata := self.models.edition(*model, version).classifier.notes())
        }
        if not first_log_ids:
            return set()
        saved_df = create_literal_df(
            self.spark,
            ((*key, first_id) for key, first_id in first_log_ids.items()),
            "product string, segment string, edition string, first_id bigint",
        )
        model_log_df = self.model_log.read().withColumn(
            "product", product_of(F.col("model_name"))
        )
        logged_df = saved_df.join(model_log_df, [*MODEL_KEY, "edition"]).filter(
            F.col("log_id") >= F.col("first_id")
        )
        return {tuple(row) for row in logged_df.select(*MODEL_KEY).distinct().collect()}

    def adopt_history(
        self, tables: Tables, log_names: Sequence[str] = HISTORY_LOGS
    ) -> Self:
        """Initialize log tables that do not exist yet by copying them from ``tables``."""
        missing_logs = [name for name in log_names if not getattr(self, name).exists()]
        map_concurrently(
            self.spark,
            lambda name: getattr(self, name).append(tables[name]),
            missing_logs,
        )
        return self
