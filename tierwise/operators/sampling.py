"""Exact-size sampling that is deterministic across runs and independent of partitioning.

Rows are ordered by a seeded hash of their key, and those with the lowest hashes are sampled. Row counts
per hash bucket identify the boundary bucket, which contains the cutoff. Only that bucket is shuffled
and sorted; all other rows are kept or dropped without a shuffle.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.keys import MODEL_KEY, MODEL_MONTH_KEY, PANEL_KEY
from tierwise.operators.ranking import running_totals, slice_count
from tierwise.products import ESTABLISHED, LARGE_TRAINING_SET, PROSPECT
from tierwise.runtime import broadcast_if_small, join_null_safe, materialize

# With 1,024 buckets, a class of ten billion rows leaves ten million to sort. Many more buckets would make
# partial aggregation of the counts before the shuffle ineffective.
MAX_RANGE_BITS = 10

HOLDOUT_SHARE = 0.1
LARGE_HOLDOUT_SHARE = 0.3

# Optimal positive rate for training a marketing model, by segment, for up to 2,000, up to
# 10,000 and more than 10,000 positives.
POSITIVE_COUNT_STEPS = (2_000, 10_000)
TARGET_POSITIVE_RATES = {
    PROSPECT: (0.001477, 0.005346, 0.03583),
    ESTABLISHED: (0.001049, 0.005516, 0.019517),
}


class StratifiedSample:
    """A sample without replacement, stratified by group and class.

    ``quota`` is the number of rows to sample from each stratum. It is evaluated on ``strata``, which has
    one row per group and class with the ``by`` columns, ``y``, the class's ``n_class`` and the group's
    ``n_rows`` and ``n_positive``. Samples with different seeds are independent. The constructor
    scans the input once to compute these counts.
    """

    def __init__(
        self,
        rows: DataFrame,
        by: Sequence[str],
        quota: Column,
        seed: str,
        keys: Sequence[str] = PANEL_KEY,
    ):
        self._rows = rows
        self._stratum = [*by, "y"]
        self._order, self._range = _sampling_order_and_bucket(rows, seed, keys)

        stratum_window = Window.partitionBy(*self._stratum).orderBy("range")
        boundary_bucket = F.array_max(
            F.filter("ranges", lambda bucket: bucket["before"] <= F.col("quota"))
        )
        self.strata = materialize(
            rows.groupBy(*self._stratum, self._range.alias("range"))
            .count()
            .withColumn("before", F.sum("count").over(stratum_window) - F.col("count"))
            .groupBy(*self._stratum)
            .agg(
                F.sum("count").alias("n_class"),
                F.collect_list(F.struct("before", "range")).alias("ranges"),
            )
            .groupBy(*by)
            .agg(
                F.sum("n_class").alias("n_rows"),
                F.sum(F.col("n_class") * F.col("y")).alias("n_positive"),
                F.collect_list(F.struct("y", "n_class", "ranges")).alias("classes"),
            )
            .select(*by, "n_rows", "n_positive", F.inline("classes"))
            .withColumn("quota", F.greatest(quota.cast("long"), F.lit(0)))
            .withColumn("_last", boundary_bucket)
            .drop("ranges")
        )

    def marked(self, flag_col: str) -> DataFrame:
        """Return all rows with ``flag_col`` true for sampled ones. Duplicate keys get the same flag."""
        boundaries = self.strata.select(
            *self._stratum,
            F.col("_last.range").alias("_end"),
            (F.col("quota") - F.col("_last.before")).alias("_room"),
        )
        rows = join_null_safe(self._rows, broadcast_if_small(boundaries), self._stratum)
        rank = F.rank().over(Window.partitionBy(*self._stratum).orderBy(*self._order))
        non_boundary_rows = rows.filter(self._range != F.col("_end")).withColumn(
            flag_col, self._range < F.col("_end")
        )
        boundary_rows = rows.filter(self._range == F.col("_end")).withColumn(
            flag_col, rank <= F.col("_room")
        )
        return non_boundary_rows.unionByName(boundary_rows).drop("_end", "_room")

    def drawn(self) -> DataFrame:
        """Return the sampled rows."""
        if self.strata.filter(F.col("quota") < F.col("n_class")).isEmpty():
            return self._rows
        return self.marked("_drawn").filter("_drawn").drop("_drawn")


def _sampling_order_and_bucket(
    rows: DataFrame, seed: str, keys: Sequence[str]
) -> tuple[list[Column], Column]:
    """Return the sort columns for sampling and the bucket given by the key hash's leading bits."""
    key_hash = F.xxhash64(F.lit(seed), *keys)
    bucket_bits = min(slice_count(rows.sparkSession).bit_length(), MAX_RANGE_BITS)
    return [key_hash, *map(F.col, keys)], F.shiftright(key_hash, 64 - bucket_bits)


def cap_quota(cap: int | Column) -> Column:
    """Return a quota that keeps all positives and adds negatives up to ``cap``.

    If the group exceeds the cap and its positives alone reach it, each class gets half of the cap.
    """
    cap = F.lit(cap)
    return (
        F.when(F.col("n_rows") <= cap, F.col("n_class"))
        .when(F.col("n_positive") >= cap, F.floor(cap / 2))
        .otherwise(fill_quota(cap))
    )


def fill_quota(size: Column) -> Column:
    """Return a quota that keeps all positives and fills the remainder of ``size`` with negatives."""
    return F.when(F.col("y") == 1, F.col("n_class")).otherwise(
        size - F.col("n_positive")
    )


def downsample_negatives(
    rows: DataFrame, by: Sequence[str], cap: int | Column, seed: str = "negatives"
) -> DataFrame:
    """Keep all positives and sample negatives up to ``cap``, which may be an expression of the group's ``n_rows``."""
    return StratifiedSample(rows, by, fill_quota(F.lit(cap)), seed).drawn()


def resample_to_cap(
    rows: DataFrame,
    by: Sequence[str],
    cap: int | Column,
    seed: str = "screening",
    keys: Sequence[str] = PANEL_KEY,
) -> DataFrame:
    """Downsample groups larger than ``cap`` according to ``cap_quota``, sampling negatives with replacement."""
    needs_resampling = (F.col("n_rows") > cap) & (F.col("y") == 0)
    base_sample = StratifiedSample(
        rows, by, F.when(needs_resampling, 0).otherwise(cap_quota(cap)), seed, keys
    )
    negative_strata = base_sample.strata.filter(needs_resampling & (cap_quota(cap) > 0))
    if negative_strata.isEmpty():
        return base_sample.drawn()

    # Generate at most ``cap`` draws per group, each selecting one of its negatives by position.
    draws = negative_strata.select(
        *by,
        "n_class",
        F.explode(F.sequence(F.lit(1), cap_quota(cap), F.lit(1))).alias("pick"),
    )
    position = F.pmod(F.xxhash64(F.lit(seed), *by, "pick"), F.col("n_class")) + 1
    negatives = join_null_safe(
        rows.filter(F.col("y") == 0),
        broadcast_if_small(negative_strata.select(*by)),
        by,
        "left_semi",
    )
    order, hash_bucket = _sampling_order_and_bucket(rows, seed, keys)
    indexed_negatives = running_totals(
        negatives,
        by,
        order,
        {"_position": F.lit(1)},
        lambda df: df.withColumn("_slice", hash_bucket),
    )
    sampled_negatives = join_null_safe(
        indexed_negatives,
        draws.select(*by, position.alias("_position")),
        [*by, "_position"],
    )
    return base_sample.drawn().unionByName(
        sampled_negatives.drop("_position", "_position_total")
    )


def mark_holdout(
    rows: DataFrame,
    by: Sequence[str] = (),
    share: float | None = None,
    seed: str = "holdout",
    keys: Sequence[str] = PANEL_KEY,
    large_set_threshold: int = LARGE_TRAINING_SET,
) -> DataFrame:
    """Flag a fraction of each class as ``is_holdout``: by default 10%, or 30% above ``large_set_threshold`` rows."""
    default_share = F.when(
        F.col("n_rows") > large_set_threshold, LARGE_HOLDOUT_SHARE
    ).otherwise(HOLDOUT_SHARE)
    quota = F.round(F.col("n_class") * (default_share if share is None else share))
    return StratifiedSample(rows, by, quota, seed, keys).marked("is_holdout")


def target_positive_rate(n_positive: Column) -> Column:
    """Return the target positive rate for the row's ``segment``. All non-prospect segments use the established rates."""

    def select_rate(rates: Sequence[float]) -> Column:
        is_small, is_medium = (
            n_positive <= threshold for threshold in POSITIVE_COUNT_STEPS
        )
        return F.when(is_small, rates[0]).when(is_medium, rates[1]).otherwise(rates[2])

    prospect_rate, default_rate = (
        select_rate(TARGET_POSITIVE_RATES[segment])
        for segment in (PROSPECT, ESTABLISHED)
    )
    return F.when(F.col("segment") == PROSPECT, prospect_rate).otherwise(default_rate)


def build_size(n_positive: Column) -> Column:
    """Return the row count that yields the target positive rate, scaled up to allow for the holdout."""
    return F.floor(n_positive / target_positive_rate(n_positive) / (1 - HOLDOUT_SHARE))


def recommend_training_size(counts: DataFrame) -> DataFrame:
    """Add ``share``, ``build_size`` and ``needs_sampling`` based on each model's ``n_rows`` and ``n_positive``."""
    n_positive = F.col("n_positive")
    with_sizes = counts.withColumns(
        {
            "share": target_positive_rate(n_positive),
            "build_size": build_size(n_positive),
        }
    )
    return with_sizes.withColumn(
        "needs_sampling", F.col("n_rows") > F.col("build_size")
    )


def downsample_to_training_size(
    rows: DataFrame, size: int | None = None, seed: str = "build size"
) -> DataFrame:
    """Downsample each model's training rows to ``size`` (default: ``build_size``), split evenly across months.

    All positives are kept. Raises ``ValueError`` if a month's positives alone exceed its quota.
    """
    model_window = Window.partitionBy(*MODEL_KEY)
    target_size = (
        build_size(F.sum(F.col("n_class") * F.col("y")).over(model_window))
        if size is None
        else F.lit(size)
    )
    monthly_quota = F.floor(
        target_size / F.size(F.collect_set("yyyymm").over(model_window))
    )
    quota = (
        F.when(F.sum("n_class").over(model_window) <= target_size, F.col("n_class"))
        .when(F.col("y") == 1, monthly_quota)
        .otherwise(monthly_quota - F.col("n_positive"))
    )
    sample = StratifiedSample(rows, MODEL_MONTH_KEY, quota, seed)
    over_quota = sample.strata.filter(
        (F.col("y") == 1) & (F.col("quota") < F.col("n_class"))
    ).first()
    if over_quota:
        raise ValueError(
            f"{over_quota.product}/{over_quota.segment} has {over_quota.n_positive} positives in {over_quota.yyyymm}, "
            f"more than the month's quota of {over_quota.quota}."
        )
    return sample.drawn()


def oversample_positives(
    rows: DataFrame, months: Sequence[int], copies: int = 3
) -> DataFrame:
    """Replicate each positive in ``months`` to ``copies`` rows, numbered by ``copy_no``. Other rows get ``copy_no`` 1."""
    n_copies = F.when(
        F.col("yyyymm").isin(list(months)) & (F.col("y") == 1), copies
    ).otherwise(1)
    return rows.withColumn("copy_no", F.explode(F.sequence(F.lit(1), n_copies)))
