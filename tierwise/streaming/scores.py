"""Streaming jobs that aggregate incoming scores and score incoming customers."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tierwise.functions.products import probability_tier
from tierwise.functions.scores import is_valid_score
from tierwise.keys import MODEL_MONTH_KEY, PANEL_KEY
from tierwise.models.classifier import unscored
from tierwise.models.store import SavedClassifier
from tierwise.operators.population import eligible_rows
from tierwise.operators.repeats import first_per_key
from tierwise.plans.frames import join_frame
from tierwise.products import Product
from tierwise.runtime import WIDE_FRAME_SETTINGS, session_defaults
from tierwise.sources.store import MergedTable, StreamBatchId, SnapshotStore
from tierwise.sources.tables import Tables
from tierwise.streaming.arrivals import (
    start_totals_sink,
    start_deduplicated_sink,
    start_sink,
)

TIER_HIT_RATES_SCHEMA = """
    product string, segment string, yyyymm int, tier int, n_rows bigint, n_labelled bigint, hits bigint,
    hit_rate double
"""
CURRENT_SCORES_SCHEMA = """
    customer_id bigint not null, product string not null, segment string, yyyymm int not null, score double,
    scored_at timestamp_ntz
"""
STREAMED_SCORES_SCHEMA = (
    "customer_id bigint not null, yyyymm int not null, score double, tier int"
)


def get_hit_rate_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table maintained by ``start_tier_hit_rates_stream``."""

    def aggregate_hit_rates(counts_df: DataFrame) -> DataFrame:
        sums = (F.sum(name).alias(name) for name in ("n_rows", "n_labelled", "hits"))
        totals_df = counts_df.groupBy(*MODEL_MONTH_KEY, "tier").agg(*sums)
        return totals_df.withColumn("hit_rate", F.try_divide("hits", "n_labelled"))

    return MergedTable(spark, path, TIER_HIT_RATES_SCHEMA, aggregate_hit_rates)


def start_tier_hit_rates_stream(
    scores_df: DataFrame,
    products: Sequence[Product],
    table: MergedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that maintains the row count and hit rate per model, month and probability tier."""

    def to_increments(batch_df: DataFrame) -> DataFrame:
        is_labelled, is_hit = (
            F.when(cond, 1).otherwise(0)
            for cond in (F.col("y").isin(0, 1), F.col("y") == 1)
        )
        return batch_df.withColumns(
            {"n_rows": F.lit(1), "n_labelled": is_labelled, "hits": is_hit}
        )

    valid_df = scores_df.filter(is_valid_score(F.col("score")))
    tiered_df = valid_df.select(
        *MODEL_MONTH_KEY, "customer_id", "y", probability_tier(products).alias("tier")
    )
    return start_totals_sink(
        tiered_df, [*PANEL_KEY, "product"], to_increments, table, checkpoint, interval
    )


def get_current_score_table(spark: SparkSession, path: str) -> MergedTable:
    """Return the table maintained by ``start_current_scores_stream``."""
    keep_latest = partial(
        first_per_key, keys=["customer_id", "product"], order=[F.desc("yyyymm")]
    )
    return MergedTable(spark, path, CURRENT_SCORES_SCHEMA, keep_latest)


def start_current_scores_stream(
    scores_df: DataFrame,
    table: MergedTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Start a stream that upserts the latest month's valid score for each customer and product.

    A late row from an older month never overwrites a newer score.
    """
    valid_df = scores_df.filter(is_valid_score(F.col("score"))).drop("y")
    return start_sink(
        valid_df, lambda batch_df, _: table.merge(batch_df), checkpoint, interval
    )


def start_scoring_stream(
    population_df: DataFrame,
    tables: Tables,
    product: Product,
    model: SavedClassifier | None,
    store: SnapshotStore,
    checkpoint: str,
    interval: str | None = None,
    include_indicators: bool = True,
) -> StreamingQuery:
    """Score each eligible population row once with a saved model, writing to a ``STREAMED_SCORES_SCHEMA`` store.

    The other tables are static. Model frames are built as in the batch jobs, so the scores are identical.
    If ``model`` is None, e.g. because the training data lacked a class, rows are stored with null scores.
    """
    classifier = model.load() if model else None
    score_fn, features = (
        (classifier.score, classifier.features) if classifier else (unscored, ())
    )

    def write_new_rows(batch_df: DataFrame, origin: StreamBatchId) -> None:
        if store.holds(origin):
            return
        with store.unstored_rows(batch_df, PANEL_KEY, origin.stream) as new_df:
            eligible_df = eligible_rows(new_df, [product])
            scores_df = score_fn(
                join_frame(
                    tables,
                    eligible_df,
                    lambda name: name in features,
                    include_indicators,
                    product.fill_zero,
                )
            )
            tier = product.probability_tiers.tier().alias("tier")
            store.append_by_key(
                scores_df.select(*PANEL_KEY, "score", tier), PANEL_KEY, origin
            )

    with session_defaults(population_df.sparkSession, WIDE_FRAME_SETTINGS):
        return start_deduplicated_sink(
            population_df, PANEL_KEY, write_new_rows, checkpoint, interval
        )
