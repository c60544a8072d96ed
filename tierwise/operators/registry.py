"""Queries over the three model registry logs, each covering all models at once.

``retrain_log`` has a row per training run, ``model_log`` one per saved model, and ``run_info`` one
per published list. Their timestamps are strings and are sorted lexicographically.
"""

import datetime as dt
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.editions import edition_key, next_version
from tierwise.functions.periods import (
    log_minute,
    month_end,
    parse_snap_text,
    previous_month_end,
    format_snap_date,
)
from tierwise.functions.products import value_by_product
from tierwise.functions.scores import MAX_SCORING_RANK, sum_first_n
from tierwise.functions.text import (
    entry_number,
    split_list_string,
    list_numbers,
    product_of,
    unquote,
)
from tierwise.keys import LIST_KEY, MODEL_KEY, MODEL_MONTH_KEY
from tierwise.operators.repeats import first_per_key
from tierwise.products import ESTABLISHED, PROSPECT, Product

LOG_KEY = ("model_name", "segment")
PUBLISHED_MODEL_KEY = ("product", "target_name", "segment")
PASSED = "1"
UNPUBLISHED = "unpublished"

# A saved model matches a training run if it is logged at most this many minutes before or after it.
MATCH_TOLERANCE_MINUTES = 1


def get_latest_records(log_df: DataFrame, by: Sequence[str] = LOG_KEY) -> DataFrame:
    """Return each model's latest record in the training log or model log, with a ``product`` column added."""
    with_product = log_df.withColumn("product", product_of(F.col("model_name")))
    return first_per_key(with_product, by, [F.desc("retrain_time"), F.desc("log_id")])


def logged_since(start_date: dt.date) -> Column:
    """Return a predicate matching records logged on or after ``start_date``."""
    return F.col("retrain_time") >= f"{start_date:%Y%m%d} 00:00"


def _with_log_minute(retrain_log: DataFrame) -> DataFrame:
    return retrain_log.withColumn("minute", log_minute(F.col("retrain_time")))


def _explode_candidate_minutes(model_log: DataFrame) -> DataFrame:
    """Explode each saved model into one row per minute it can match, turning a range join into an equi-join."""
    minute = log_minute(F.col("retrain_time"))
    return model_log.withColumn(
        "minute",
        F.explode(
            F.sequence(
                minute - MATCH_TOLERANCE_MINUTES, minute + MATCH_TOLERANCE_MINUTES
            )
        ),
    )


def finished_runs(
    retrain_log: DataFrame, model_log: DataFrame, cycle_day: dt.date
) -> DataFrame:
    """Return ``product``, ``segment`` and ``edition`` for the runs since ``cycle_day`` that saved a model."""
    runs = _with_log_minute(retrain_log.filter(logged_since(cycle_day)))
    finished = runs.join(
        _explode_candidate_minutes(model_log), [*LOG_KEY, "minute"], "left_semi"
    )
    return finished.select(
        product_of(F.col("model_name")).alias("product"), "segment", "edition"
    ).distinct()


def model_lineage(
    retrain_log: DataFrame, model_log: DataFrame, run_info: DataFrame
) -> DataFrame:
    """Left-join each training run to its saved model and the lists published with that model."""
    runs = _with_log_minute(retrain_log).select(
        F.col("log_id").alias("retrain_id"),
        *LOG_KEY,
        "edition",
        "minute",
        "test_period",
    )
    models = _explode_candidate_minutes(model_log).select(
        F.col("log_id").alias("model_id"),
        *LOG_KEY,
        "edition",
        "minute",
        "target_name",
        "algorithm_name",
    )
    published_lists = run_info.select(
        "run_id", *PUBLISHED_MODEL_KEY, "edition", "snap_date"
    )
    return (
        runs.join(models, [*LOG_KEY, "edition", "minute"], "left")
        .withColumn("product", product_of(F.col("model_name")))
        .join(published_lists, [*PUBLISHED_MODEL_KEY, "edition"], "left")
        .fillna({"snap_date": UNPUBLISHED})
        .drop("model_name", "minute")
    )


def _expected_models(model_names: DataFrame, products: Iterable[Product]) -> DataFrame:
    """Return each logged product's expected segments. Unconfigured products default to prospect and established."""
    segments = value_by_product(
        {product.name: list(product.segments) for product in products},
        [PROSPECT, ESTABLISHED],
    )
    logged_products = model_names.select(
        product_of(F.col("model_name")).alias("product")
    ).distinct()
    return logged_products.withColumn("segment", F.explode(segments))


def quality_gate(retrain_log: DataFrame, products: Iterable[Product]) -> DataFrame:
    """Summarize each segment's latest run by logged product. ``may_score`` is true only if all segments passed."""
    is_passed = F.col("passed").eqNullSafe(PASSED)
    is_missing = F.col("log_id").isNull()
    return (
        _expected_models(retrain_log, products)
        .join(get_latest_records(retrain_log, MODEL_KEY), list(MODEL_KEY), "left")
        .groupBy("product")
        .agg(
            F.count_if(is_passed).cast("int").alias("passed_segments"),
            F.count_if(~is_passed & ~is_missing).cast("int").alias("failed_segments"),
            F.count_if(is_missing).cast("int").alias("missing_segments"),
            F.bool_and(is_passed).alias("may_score"),
        )
    )


def cycle_status(
    retrain_log: DataFrame,
    model_log: DataFrame,
    run_info: DataFrame,
    products: Iterable[Product],
    cycle_day: dt.date,
    month: int,
) -> DataFrame:
    """Count each logged product's segments trained and published in this cycle, and derive its ``next_step``."""
    published = run_info.filter(
        F.col("snap_date") == format_snap_date(month_end(F.lit(month)))
    )
    progress = _expected_models(
        retrain_log.select("model_name").union(model_log.select("model_name")), products
    )
    for step, completed in {
        "trained": finished_runs(retrain_log, model_log, cycle_day),
        "published": published,
    }.items():
        progress = progress.join(
            completed.select(*MODEL_KEY, F.lit(1).alias(step)).distinct(),
            list(MODEL_KEY),
            "left",
        )
    counts = progress.groupBy("product").agg(
        F.count("*").cast("int").alias("expected_segments"),
        F.count("trained").cast("int").alias("trained_segments"),
        F.count("published").cast("int").alias("published_segments"),
    )
    return counts.withColumn(
        "next_step",
        F.when(F.col("trained_segments") < F.col("expected_segments"), "retrain")
        .when(F.col("published_segments") < F.col("expected_segments"), "publish")
        .otherwise("done"),
    )


def assign_next_versions(
    changes: DataFrame, run_info: DataFrame, by: Sequence[str] = PUBLISHED_MODEL_KEY
) -> DataFrame:
    """Add ``last_edition`` and ``next_edition`` to models whose change is described in ``new_detail``."""
    versioned_runs = run_info.filter(edition_key(F.col("edition")).isNotNull())
    latest_runs = first_per_key(
        versioned_runs, by, [F.desc("pred_time"), F.desc("run_id")]
    )
    new_version = next_version(
        F.col("edition"), F.col("edition_detail"), F.col("new_detail")
    )
    return changes.join(
        latest_runs.select(*by, "edition", "edition_detail"), list(by), "left"
    ).select(
        *changes.columns,
        F.col("edition").alias("last_edition"),
        new_version.alias("next_edition"),
    )


def get_max_versions(retrain_log: DataFrame, cycle_day: dt.date) -> DataFrame:
    """Return the highest version trained per model and test month, both overall and since ``cycle_day``."""
    version_key = edition_key(F.col("edition"))
    candidate = F.when(
        version_key.isNotNull(), F.struct(version_key, "log_id", "edition")
    )
    return retrain_log.groupBy(*LOG_KEY, "test_period").agg(
        F.max(candidate)["edition"].alias("max_edition"),
        F.max(F.when(logged_since(cycle_day), candidate))["edition"].alias(
            "cycle_edition"
        ),
        F.count("*").alias("n_runs"),
    )


def mark_current(run_info: DataFrame) -> DataFrame:
    """Set ``valid_flag`` to Y on the records of each model's highest version and to N on all others."""
    version_key = edition_key(F.col("edition"))
    max_versions = run_info.groupBy(*PUBLISHED_MODEL_KEY).agg(
        F.max(version_key).alias("highest")
    )
    return (
        run_info.join(max_versions, list(PUBLISHED_MODEL_KEY), "left")
        .withColumn(
            "valid_flag", F.when(version_key == F.col("highest"), "Y").otherwise("N")
        )
        .select(*run_info.columns)
    )


def decode_tier_specs(
    model_log: DataFrame, retrain_log: DataFrame, last_rank: int = MAX_SCORING_RANK
) -> DataFrame:
    """Parse each model's latest ``tier_edges`` into one typed row per entry.

    Labels are unavailable at scoring time, so recall edges get a ``scoring_rank`` derived from the backtest's
    tier sizes. The final edge gets ``last_rank``.
    """
    second_entry = F.get("entries", 1)
    mode = (
        F.when(second_entry.contains("C"), "conversion")
        .when(second_entry != unquote(second_entry), "recall")
        .when(second_entry.rlike(r"\A-?[0-9]+\z"), "rank")
        .otherwise("probability")
    )
    tier_sizes = get_latest_records(retrain_log).select(
        *LOG_KEY, list_numbers(F.col("tier_sizes")).alias("sizes")
    )
    entries = (
        get_latest_records(model_log)
        .select(*LOG_KEY, split_list_string(F.col("tier_edges")).alias("entries"))
        .filter(F.size("entries") > 1)
        .join(tier_sizes, list(LOG_KEY), "left")
        .select(
            "*",
            mode.alias("tier_mode"),
            F.posexplode("entries").alias("place", "entry"),
        )
    )
    mode = F.col("tier_mode")
    position = F.col("place")
    edge = entry_number(F.col("entry"))
    recall_rank = (
        F.when(position == 0, 0)
        .when(position == F.size("entries") - 1, last_rank)
        .otherwise(sum_first_n(F.col("sizes"), position))
    )
    return entries.select(
        *LOG_KEY,
        "place",
        "tier_mode",
        F.when(mode != "conversion", edge).alias("edge"),
        F.when(mode == "conversion", unquote(F.col("entry"))).alias("conv_label"),
        F.when(mode == "rank", edge.try_cast("long"))
        .when(mode == "recall", recall_rank)
        .alias("scoring_rank"),
    )


def published_by_snapshot(run_info: DataFrame) -> DataFrame:
    """Count the models and products published per snapshot date, and the models dropped since the previous month."""
    models = run_info.select("snap_date", *PUBLISHED_MODEL_KEY).distinct()
    previous_models = models.withColumnRenamed("snap_date", "previous")
    counts = (
        models.withColumn(
            "previous",
            format_snap_date(previous_month_end(parse_snap_text(F.col("snap_date")))),
        )
        .join(
            previous_models.withColumn("stayed", F.lit(1)),
            ["previous", *PUBLISHED_MODEL_KEY],
            "left",
        )
        .groupBy("snap_date", "previous")
        .agg(
            F.count("*").alias("n_models"),
            F.count_distinct("product").alias("n_products"),
            F.count("stayed").alias("n_stayed"),
        )
    )
    n_dropped = F.coalesce(F.col("count") - F.col("n_stayed"), F.lit(0))
    return counts.join(
        previous_models.groupBy("previous").count(), "previous", "left"
    ).select("snap_date", "n_models", "n_products", n_dropped.alias("n_dropped"))


def pending_lists(scores: DataFrame, run_info: DataFrame) -> DataFrame:
    """Return the lists for each scored product and month, flagged ``pending`` if they lack rows or a run record."""
    score_counts = (
        scores.groupBy(*MODEL_MONTH_KEY)
        .agg(F.count_distinct("customer_id").alias("list_rows"))
        .select(
            *MODEL_KEY,
            format_snap_date(month_end(F.col("yyyymm"))).alias("snap_date"),
            "list_rows",
        )
    )
    run_counts = (
        run_info.groupBy(*LIST_KEY)
        .agg(F.count("*").alias("run_records"))
        .join(score_counts, ["product", "snap_date"], "left_semi")
    )
    list_counts = score_counts.join(run_counts, list(LIST_KEY), "full").fillna(0)
    return list_counts.withColumn("pending", F.least("list_rows", "run_records") == 0)
