"""Assign tiers and report per-tier statistics."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.functions.scores import tier_by_score, tier_by_rank, replace_last
from tierwise.operators.ranking import rank_scores, aggregate_by_score
from tierwise.runtime import (
    broadcast_if_small,
    join_null_safe,
    create_literal_df,
    materialize,
)
from tierwise.tier_specs import ProbabilityTiers, RankTiers, RecallTiers


def assign_tiers(
    scores: DataFrame,
    by: Sequence[str],
    tiers: ProbabilityTiers | RankTiers | RecallTiers,
) -> DataFrame:
    """Add a ``tier`` column. Rank tiers reuse an existing ``score_rank``; recall tiers require ``y``."""
    if isinstance(tiers, RecallTiers):
        cutoffs = materialize(
            _collect_recall_tiers(scores, by, tiers).select(
                *by, F.col("ladder.cutoff").alias("_cutoffs")
            )
        )
        with_cutoffs = join_null_safe(scores, broadcast_if_small(cutoffs), by)
        return with_cutoffs.withColumn(
            "tier", tier_by_score(F.col("score"), F.col("_cutoffs"))
        ).drop("_cutoffs")
    if isinstance(tiers, RankTiers) and "score_rank" not in scores.columns:
        scores = rank_scores(scores, by)
    return scores.withColumn("tier", tiers.tier())


def collect_tier_reports(
    tiered: DataFrame, by: Sequence[str], n_tiers: int | Column
) -> DataFrame:
    """Return one row per group with ``ladder``, an array of its ``tier_report`` rows in tier order."""
    tier_stats = tiered.groupBy(*by, "tier").agg(
        F.struct(
            F.count("*").alias("n_rows"),
            F.sum("y").alias("hits"),
            F.min("score").alias("lowest"),
        ).alias("found")
    )
    entries = F.collect_list(
        F.when(F.col("tier").isNotNull(), F.struct("tier", "found"))
    )

    def summarize_tier(tier: Column) -> Column:
        stats = F.try_element_at("tiers", tier)
        return F.struct(
            tier.alias("tier"),
            F.coalesce(stats["n_rows"], F.lit(0)).alias("n_rows"),
            F.coalesce(stats["hits"], F.lit(0)).alias("hits"),
            (stats["hits"] / stats["n_rows"]).alias("hit_rate"),
            F.round(stats["lowest"], 7).alias("min_score"),
        )

    stats_by_group = tier_stats.groupBy(*by).agg(
        F.map_from_entries(entries).alias("tiers")
    )
    return stats_by_group.select(
        *by,
        F.transform(F.sequence(F.lit(1), F.lit(n_tiers)), summarize_tier).alias(
            "ladder"
        )
    )


def tier_report(
    tiered: DataFrame, by: Sequence[str], n_tiers: int | Column
) -> DataFrame:
    """Return ``n_rows``, ``hits``, ``hit_rate`` and ``min_score`` (7 decimals) per tier, including empty tiers."""
    return collect_tier_reports(tiered, by, n_tiers).select(*by, F.inline("ladder"))


def _collect_recall_tiers(
    scores: DataFrame, by: Sequence[str], tiers: RecallTiers
) -> DataFrame:
    """Return one row per group with ``ladder``, an array of each tier's cutoff and cumulative row and positive counts."""

    def make_boundary(cutoff: Column, last_rank: Column, hits: Column) -> Column:
        return F.struct(
            cutoff.alias("cutoff"), last_rank.alias("last_rank"), hits.alias("hits")
        )

    def find_boundary(meets_target: Column) -> Column:
        score, last_rank, hits = (
            F.when(meets_target, F.col(name)) for name in ("score", "last_rank", "hits")
        )
        return make_boundary(F.max(score), F.min(last_rank), F.min(hits))

    hit_targets = (
        F.bround(F.col("hits_total") * F.lit(recall))
        for recall in tiers.captured_shares
    )
    boundaries = [find_boundary(F.col("hits") >= target) for target in hit_targets]
    final_boundary = make_boundary(F.lit(0.0), F.max("last_rank"), F.max("hits"))
    totals_by_score = aggregate_by_score(scores, by)
    return totals_by_score.groupBy(*by).agg(
        F.array(*boundaries, final_boundary).alias("ladder"),
        F.max("hits").alias("n_positive"),
    )


def recall_tier_report(
    scores: DataFrame, by: Sequence[str], tiers: RecallTiers
) -> DataFrame:
    """Return ``cutoff``, ``n_rows``, ``hits`` and ``hit_rate`` per recall tier, for groups with at least one positive.

    Tied scores fall in the same tier, so a tier that shares its cutoff with a higher-ranked tier is empty.
    """
    boundaries = _collect_recall_tiers(scores, by, tiers).filter(
        F.col("n_positive") > 0
    )

    def summarize_tier(boundary: Column, index: Column) -> Column:
        previous = F.get("ladder", index - 1)
        n_rows, hits = (
            boundary[name] - F.coalesce(previous[name], F.lit(0))
            for name in ("last_rank", "hits")
        )
        return F.struct(
            (index + 1).alias("tier"),
            boundary["cutoff"].alias("cutoff"),
            n_rows.alias("n_rows"),
            hits.alias("hits"),
            F.try_divide(hits, n_rows).alias("hit_rate"),
        )

    return boundaries.select(*by, F.inline(F.transform("ladder", summarize_tier)))


def with_next_month(monthly_df: DataFrame, model_keys: Sequence[str]) -> DataFrame:
    """Add each model's next month as ``applied_yyyymm`` and drop its last month. Expects one row per model and month."""
    next_month = F.lead("yyyymm").over(
        Window.partitionBy(*model_keys).orderBy("yyyymm")
    )
    return monthly_df.withColumn("applied_yyyymm", next_month).filter(
        F.col("applied_yyyymm").isNotNull()
    )


def recall_tiers_next_month(
    scores: DataFrame, model_keys: Sequence[str], tiers: RecallTiers
) -> DataFrame:
    """Apply each month's recall tier sizes as rank edges to the next month, as scoring does, and measure recall."""
    by = [*model_keys, "yyyymm"]
    join_keys = [*model_keys, "applied_yyyymm"]
    edges = materialize(
        with_next_month(_collect_recall_tiers(scores, by, tiers), model_keys)
        .filter(F.col("n_positive") > 0)
        .select(
            *by,
            "applied_yyyymm",
            replace_last(F.col("ladder.last_rank"), tiers.last_rank).alias("ends")
        )
    )
    ranked = rank_scores(scores, by).withColumnRenamed("yyyymm", "applied_yyyymm")
    # Put ranks past the last edge in an overflow tier so their positives count in the recall denominator.
    tier = F.coalesce(
        tier_by_rank(F.col("score_rank"), F.col("ends")), F.lit(tiers.count + 1)
    )
    tiered = join_null_safe(ranked, broadcast_if_small(edges), join_keys).withColumn(
        "tier", tier
    )
    month_window = Window.partitionBy(*by)
    return (
        tier_report(tiered, [*by, "applied_yyyymm", "ends"], tiers.count + 1)
        .withColumn(
            "recall",
            F.try_divide(
                F.sum("hits").over(month_window.orderBy("tier")),
                F.sum("hits").over(month_window),
            ),
        )
        .filter(F.col("tier") <= tiers.count)
        .withColumn("last_rank", F.get("ends", F.col("tier") - 1))
        .select(*by, "tier", "applied_yyyymm", "last_rank", "n_rows", "hits", "recall")
    )


def subset_tier_counts(
    scores: DataFrame,
    subsets: Mapping[str, Column],
    modes: Mapping[str, ProbabilityTiers | RankTiers],
) -> DataFrame:
    """Return ``n_rows`` and ``min_score`` per subset, mode and tier of one list. Subsets are tiered independently."""
    subset_names = F.array_compact(
        F.array(*(F.when(condition, name) for name, condition in subsets.items()))
    )
    subset_scores = scores.select(
        "customer_id", "score", F.explode(subset_names).alias("subset_name")
    )
    tiers = [
        F.struct(F.lit(mode).alias("tier_mode"), spec.tier().alias("tier"))
        for mode, spec in modes.items()
    ]
    group_keys = ["subset_name", "tier_mode", "tier"]
    counts = (
        rank_scores(subset_scores, ["subset_name"])
        .select("subset_name", "score", F.inline(F.array(*tiers)))
        .groupBy(*group_keys)
        .agg(F.count("*").alias("n_rows"), F.min("score").alias("min_score"))
    )
    all_tiers = create_literal_df(
        scores.sparkSession,
        (
            (name, mode, tier + 1)
            for name in subsets
            for mode, spec in modes.items()
            for tier in range(spec.count)
        ),
        "subset_name string, tier_mode string, tier int",
    )
    return all_tiers.join(counts, group_keys, "left").fillna({"n_rows": 0})
