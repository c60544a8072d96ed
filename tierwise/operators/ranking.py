"""Exact ranks and running totals for groups of any size.

A window over a whole group runs in a single task. To avoid this, each group is range-partitioned into
slices by the sort key. Each slice gets an extra offset row with the totals of the preceding slices, and
the window then runs per slice. Slice boundaries affect only load balancing, never the result.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.runtime import get_shuffle_partitions

SLICES_PER_TASK = 4
SAMPLES_PER_SLICE = 8

# Sampling picks the key with the lowest hash in each bucket, so only the lowest 1/32 of hashes need be considered.
HIGHEST_PROBE_TICKET = -(2**63) + 2**64 // 32

# Adds a ``_slice`` column: a range partition ID that is non-decreasing in sort order within a group.
Slicer = Callable[[DataFrame], DataFrame]


def slice_count(spark: SparkSession) -> int:
    """Return the target number of slices, which scales with cluster size rather than data size."""
    return SLICES_PER_TASK * get_shuffle_partitions(spark)


def balanced_slicer(
    df: DataFrame, by: Sequence[str], order: Sequence[Column]
) -> Slicer:
    """Build a slicer that evenly range-partitions data distributed like ``df``.

    The boundaries are quantiles of a fixed-size, hash-based sample of keys. They use the full sort key,
    so a long run of tied scores can be split across slices.
    """
    key_cols = [F.xxhash64(F.lit(0), *by), *order]
    key = F.struct(*(col.alias(f"part{index}") for index, col in enumerate(key_cols)))
    key_hash = F.xxhash64(key)
    bucket = F.pmod(key_hash, F.lit(slice_count(df.sparkSession) * SAMPLES_PER_SLICE))
    min_hash_key = F.min(F.struct(key_hash.alias("ticket"), key.alias("key")))
    samples = (
        df.filter(key_hash < HIGHEST_PROBE_TICKET)
        .groupBy(bucket)
        .agg(min_hash_key.alias("probe"))
    )
    sorted_samples = samples.select(
        F.sort_array(F.collect_list("probe.key")).alias("keys")
    )
    boundary_keys = F.filter(
        "keys", lambda _, index: (index > 0) & (index % SAMPLES_PER_SLICE == 0)
    )
    # Serialize as JSON so that thousands of boundaries add only a few literals to the query plan.
    boundaries = sorted_samples.select(
        F.transform(boundary_keys, lambda boundary: F.to_json(boundary))
    ).first()[0]

    def add_slice(input_df: DataFrame) -> DataFrame:
        """Assign ``_slice`` by binary search, using one projection per level to stay within codegen."""
        input_df = input_df.withColumns({"_key": key, "_slice": F.lit(0)})
        node = F.col("_slice")
        for level in reversed(range(len(boundaries).bit_length())):
            stride = 2**level
            pivots = F.from_json(
                F.lit(f"[{','.join(boundaries[stride - 1 :: 2 * stride])}]"),
                sorted_samples.schema[0].dataType,
            )
            input_df = input_df.withColumn(
                "_slice",
                node * 2 + F.when(F.get(pivots, node) <= F.col("_key"), 1).otherwise(0),
            )
        return input_df.drop("_key")

    return add_slice


def running_totals(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column],
    measures: Mapping[str, Column],
    slicer: Slicer | None = None,
) -> DataFrame:
    """Add each measure's running sum as ``<name>`` and its group total as ``<name>_total``.

    ``order`` lists ascending sort keys that uniquely identify a row within its group. Without a ``slicer``,
    an extra pass first samples the sort keys to find balanced boundaries.
    """
    add_slice = slicer or balanced_slicer(df, by, order)
    sliced = add_slice(df).withColumns({**measures, "_is_row": F.lit(True)})

    group_window = Window.partitionBy(*by).orderBy("_slice")
    preceding_slices = group_window.rowsBetween(Window.unboundedPreceding, -1)
    all_slices = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = (
        sliced.groupBy(*by, "_slice")
        .agg(*(F.sum(name).alias(name) for name in measures))
        .select(
            *by,
            "_slice",
            F.lit(False).alias("_is_row"),
            *(F.sum(name).over(preceding_slices).alias(name) for name in measures),
            *(F.sum(name).over(all_slices).alias(f"{name}_total") for name in measures),
        )
    )

    running_window = (
        Window.partitionBy("_slice", *by)
        .orderBy("_is_row", *order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    sum_cols = [*measures, *(f"{name}_total" for name in measures)]
    return (
        sliced.unionByName(offsets, allowMissingColumns=True)
        .withColumns({name: F.sum(name).over(running_window) for name in sum_cols})
        .filter("_is_row")
        .drop("_slice", "_is_row")
    )


def _score_desc_order(tiebreakers: Sequence[str]) -> list[Column]:
    return [-F.col("score"), *map(F.col, tiebreakers)]


def rank_scores(
    scores: DataFrame, by: Sequence[str], tiebreakers: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Add a 1-based ``score_rank`` per group, by descending score then ``tiebreakers``. Null scores get a null rank."""
    has_score = F.col("score").isNotNull()
    ranked = running_totals(
        scores,
        by,
        _score_desc_order(tiebreakers),
        {"score_rank": has_score.cast("int")},
    )
    return ranked.withColumn("score_rank", F.when(has_score, F.col("score_rank"))).drop(
        "score_rank_total"
    )


def precision_curve(
    scores: DataFrame, by: Sequence[str], tiebreakers: Sequence[str] = ("customer_id",)
) -> DataFrame:
    """Add ``score_rank``, cumulative positives (``hits``) and precision at that rank (``hit_rate``)."""
    curve = running_totals(
        scores,
        by,
        _score_desc_order(tiebreakers),
        {"score_rank": F.lit(1), "hits": F.col("y")},
    )
    return curve.drop("score_rank_total", "hits_total").withColumn(
        "hit_rate", F.col("hits") / F.col("score_rank")
    )


def aggregate_by_score(
    scores: DataFrame, by: Sequence[str], slicer: Slicer | None = None
) -> DataFrame:
    """Aggregate to one row per group and distinct score, for metrics that treat tied scores as a unit.

    ``tied_rows`` and ``tied_hits`` count the rows and positives with that score; ``last_rank`` and
    ``hits`` count those with that score or higher.
    """
    score_counts = scores.groupBy(*by, "score").agg(
        F.count("*").alias("tied_rows"), F.sum("y").alias("tied_hits")
    )
    order = _score_desc_order(())
    measures = {"last_rank": F.col("tied_rows"), "hits": F.col("tied_hits")}
    return running_totals(
        score_counts, by, order, measures, slicer or balanced_slicer(scores, by, order)
    )


def top_scores(scores: DataFrame, tiebreakers: Sequence[str], n: int) -> DataFrame:
    """Return the top ``n`` rows by score with their rank as ``place``, breaking ties by ``tiebreakers``.

    A first pass computes the maximum score per hash bucket. The ``n``-th highest maximum is a lower
    bound on the result's scores, and Spark pushes that filter down to the scan, before any shuffle.
    """
    bucket = F.pmod(F.xxhash64(*tiebreakers), F.lit(2 * n))
    bucket_maxima = (
        scores.groupBy(bucket)
        .agg(F.max("score").alias("best"))
        .orderBy(F.desc("best"))
        .limit(n)
    )
    lower_bound, n_buckets = bucket_maxima.agg(F.min("best"), F.count("best")).first()
    candidates = (
        scores.filter(F.col("score") >= lower_bound) if n_buckets == n else scores
    )
    order = [F.desc("score"), *tiebreakers]
    rank = F.row_number().over(Window.orderBy(*order))
    return candidates.orderBy(*order).limit(n).select(rank.alias("place"), "*")
