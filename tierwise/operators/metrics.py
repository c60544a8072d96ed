"""Ranking metrics for customer scores, computed exactly or from mergeable sketches."""

import json
from collections.abc import Iterable, Sequence
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.operators.ranking import Slicer, running_totals, aggregate_by_score
from tierwise.runtime import (
    broadcast_if_small,
    add_package_to_worker_path,
    join_null_safe,
    materialize,
)

# Each class is summarized by 500 quantiles, each with a relative rank error of at most 1/2,000. This
# bounds the error of its CDF at 0.0015 and the error of the AUC at 0.003.
AUC_QUANTILES = 500
AUC_SKETCH_ACCURACY = 2_000

HISTOGRAM_CELLS = 4_096

_SCORE_COUNT_DTYPE = np.dtype([("score", "<f8"), ("rows", "<u4"), ("hits", "<u4")])


def roc_auc(
    scores: DataFrame, by: Sequence[str], slicer: Slicer | None = None
) -> DataFrame:
    """Compute class counts and the exact ``auc`` per group: the probability that a positive outscores a negative.

    Ties count as half. The AUC is null for single-class groups. Passing a ``slicer`` that range-partitions by
    descending score skips the sampling pass that finds balanced boundaries.
    """
    return _auc_from_score_counts(aggregate_by_score(scores, by, slicer), by)


def count_by_score(
    scores: np.ndarray, labels: np.ndarray, slices_per_unit: float
) -> dict[str, Any]:
    """Count rows and positives per distinct score, serialized as one ``levels`` value per score range (``slice``)."""
    distinct_scores, row_counts = np.unique(scores, return_counts=True)
    score_counts = np.empty(len(distinct_scores), _SCORE_COUNT_DTYPE)
    score_counts["score"], score_counts["rows"] = distinct_scores, row_counts
    score_counts["hits"] = np.bincount(
        distinct_scores.searchsorted(np.sort(scores[labels])),
        minlength=len(distinct_scores),
    )
    slices, starts = np.unique(
        np.floor(distinct_scores * slices_per_unit).astype(np.int64), return_index=True
    )
    return {
        "slice": slices,
        "levels": [chunk.tobytes() for chunk in np.split(score_counts, starts[1:])],
    }


def roc_auc_from_counts(counts: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` from partial ``count_by_score`` results, which must use the same slice width within a group.

    Spark shuffles one value per partial result and slice instead of one row per score. Each slice is then
    sorted independently.
    """
    keys = [*by, "slice"]

    def aggregate_slice(partials: pa.Table) -> pa.Table:
        return pa.table(
            {name: partials[name][:1] for name in keys}
            | _slice_totals(partials["levels"].to_pylist())
        )

    add_package_to_worker_path(counts.sparkSession)
    schema = f"{counts.select(*keys).schema.toDDL()}, tied_rows long, tied_hits long, within double"
    slices = counts.groupBy(*keys).applyInArrow(aggregate_slice, schema)
    rows_above = F.sum("tied_rows").over(
        Window.partitionBy(*by).orderBy(F.desc("slice"))
    ) - F.col("tied_rows")
    return _auc_from_partials(
        slices.withColumn("above", F.col("tied_hits") * rows_above + F.col("within")),
        by,
    )


def _slice_totals(buffers: Sequence[bytes]) -> dict[str, list]:
    """Count a slice's rows, its positives and the pairs where a row outscores a positive. Ties count as half."""
    score_counts = np.frombuffer(b"".join(buffers), _SCORE_COUNT_DTYPE)
    score_counts = score_counts.take(np.argsort(score_counts["score"], kind="stable"))
    starts = np.flatnonzero(
        np.append(True, score_counts["score"][1:] != score_counts["score"][:-1])
    )
    rows, positives = (
        np.add.reduceat(score_counts[name].astype(np.int64), starts)
        for name in ("rows", "hits")
    )
    rows_above = rows.sum() - np.cumsum(rows) + rows / 2
    return {
        "tied_rows": [int(rows.sum())],
        "tied_hits": [int(positives.sum())],
        "within": [float((positives * rows_above).sum())],
    }


def roc_auc_from_ranks(ranked: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``roc_auc`` from an existing ``score_rank`` over the same groups, avoiding a second sort."""
    score_counts = ranked.groupBy(*by, "score").agg(
        F.count("*").alias("tied_rows"),
        F.sum("y").alias("tied_hits"),
        F.max("score_rank").alias("last_rank"),
    )
    return _auc_from_score_counts(score_counts, by)


def _auc_from_score_counts(score_counts: DataFrame, by: Sequence[str]) -> DataFrame:
    pairs_above = F.col("tied_hits") * (F.col("last_rank") - F.col("tied_rows") / 2)
    return _auc_from_partials(score_counts.withColumn("above", pairs_above), by)


def _auc_from_partials(partials: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the AUC from counts of rows ranked above each positive. Each such negative is a discordant pair."""
    totals = partials.groupBy(*by).agg(
        F.sum("tied_hits").alias("n_positive"),
        F.sum(F.col("tied_rows") - F.col("tied_hits")).alias("n_negative"),
        F.sum("above").alias("above"),
    )
    positives = F.col("n_positive").cast("double")
    pairs = positives * F.col("n_negative")
    discordant = F.col("above") - positives * positives / 2
    return totals.select(
        *by,
        "n_positive",
        "n_negative",
        F.try_divide(pairs - discordant, pairs).alias("auc"),
    )


def approx_roc_auc(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Approximate ``roc_auc`` to within 0.003, using a single aggregation and no sort."""
    midpoints = _array_literal(
        (step + 0.5) / AUC_QUANTILES for step in range(AUC_QUANTILES)
    )
    is_positive = F.col("y") == 1
    sketches = scores.groupBy(*by).agg(
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(~is_positive).alias("n_negative"),
        F.percentile_approx(
            F.when(is_positive, F.col("score")), midpoints, AUC_SKETCH_ACCURACY
        ).alias("positives"),
        F.percentile_approx(
            F.when(~is_positive, F.col("score")), midpoints, AUC_SKETCH_ACCURACY
        ).alias("negatives"),
    )
    concordant = (
        _count_concordant_quantile_pairs(ties_win=True)
        + _count_concordant_quantile_pairs(ties_win=False)
    ) / 2
    return sketches.select(
        *by, "n_positive", "n_negative", (concordant / AUC_QUANTILES**2).alias("auc")
    )


def _count_concordant_quantile_pairs(ties_win: bool) -> Column:
    """Count the quantile pairs where the positive ranks higher, using the rank sum (Mann-Whitney U)."""
    merged = F.sort_array(
        F.concat(
            F.transform(
                "positives",
                lambda score: F.struct(
                    score.alias("score"), F.lit(ties_win).alias("side")
                ),
            ),
            F.transform(
                "negatives",
                lambda score: F.struct(
                    score.alias("score"), F.lit(not ties_win).alias("side")
                ),
            ),
        )
    )
    positive_ranks = F.transform(
        merged, lambda entry, rank: F.when(entry["side"] == ties_win, rank).otherwise(0)
    )
    return F.aggregate(positive_ranks, F.lit(0), lambda acc, rank: acc + rank) - sum(
        range(AUC_QUANTILES)
    )


def rank_cutoffs(
    scores: DataFrame, by: Sequence[str], rank_edges: Sequence[int]
) -> DataFrame:
    """Return the score at each rank edge up to the group's size, without ranking the whole group.

    A score histogram locates the bin that contains each edge. Only the scores in those bins are sorted.
    """
    binned = scores.withColumn("cell", F.floor(F.col("score") * HISTOGRAM_CELLS))
    group_window = Window.partitionBy(*by)
    edge = F.col("rank_edge")
    rows_above = F.sum("count").over(group_window.orderBy(F.desc("cell"))) - F.col(
        "count"
    )
    edge_bins = materialize(
        binned.groupBy(*by, "cell")
        .count()
        .withColumns({"n_rows": F.sum("count").over(group_window), "above": rows_above})
        .withColumn("rank_edge", F.explode(F.lit(list(rank_edges))))
        .filter((edge - F.col("above")).between(1, F.col("count")))
        .drop("count")
    )
    candidates = join_null_safe(binned, broadcast_if_small(edge_bins), [*by, "cell"])
    score_counts = materialize(
        candidates.groupBy(*by, "rank_edge", "n_rows", "above", "score").count()
    )
    ranked = running_totals(
        score_counts, [*by, "rank_edge"], [-F.col("score")], {"reached": F.col("count")}
    )
    at_or_below_cutoff = ranked.filter(F.col("above") + F.col("reached") >= edge)
    return at_or_below_cutoff.groupBy(*by, "rank_edge", "n_rows").agg(
        F.max("score").alias("cutoff")
    )


def _array_literal(values: Iterable[float]) -> Column:
    """Build a large constant array from a single JSON literal instead of one literal per element."""
    return F.from_json(F.lit(json.dumps(list(values))), "array<double>")
