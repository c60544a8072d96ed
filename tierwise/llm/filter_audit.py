"""Audit how corpus filters interact: removals and redundancy for each filter at every step of every ordering.

The audit only needs each document's bitmask of failed filters, so Spark first counts documents by group (``part``)
and mask. The documents that pass a sequence of filters depend on the set of filters, not their order. Subsets are
enumerated in Gray code order, toggling one filter at a time. Each mask tracks how many active filters it fails, and
its counts are added to or subtracted from the survivor totals when that number changes to or from 0. The metrics for
any step of any ordering are then differences between two precomputed totals.
"""

import itertools
import json
import math
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.runtime import add_package_to_worker_path, join_null_safe, materialize

# Each group stores totals for 2 ** num_filters subsets, and every reported step is embedded in the query plan.
MAX_FILTERS = 16
MAX_STEPS = 50_000


@dataclass(frozen=True)
class TextFilterThresholds:
    """Thresholds for filters ``A`` (too short), ``B`` (repetitive), ``C`` (uppercase) and ``D`` (symbols)."""

    min_words: int = 100
    min_distinct_percent: int = 80
    max_capital_percent: int = 10
    symbols: str = "[#$%&*|]"


def audit_document_filters(
    docs: DataFrame,
    labels: DataFrame,
    thresholds: TextFilterThresholds = TextFilterThresholds(),
) -> DataFrame:
    """Run ``audit_filters`` per ``lang`` on the ``TextFilterThresholds`` filters and ``E`` (exact duplicates).

    A document fails ``E`` if one with a smaller id, in any language, has the same text. ``good_lost`` and
    ``toxic_lost`` count removed documents that have any ``labels`` row with ``quality`` 1 or ``toxic`` 1, respectively.

    Words are split on ASCII whitespace and are case-sensitive. Texts are never truncated, and a null text or language
    is treated as an empty string. Every row is counted, and rows that share an id are not duplicates of each other.
    Null ids sort last and have no label. Empty input returns no rows. Other columns are not read.
    """
    text, words = F.col("text"), F.col("words")
    texts = docs.select(
        "doc_id",
        *(F.coalesce(name, F.lit("")).alias(name) for name in ("lang", "text")),
    )
    flagged = texts.withColumn(
        "words", F.regexp_extract_all(text, F.lit(r"[^\x20\x09-\x0D]+"), 0)
    ).select(
        "doc_id",
        "lang",
        F.unhex(F.sha2(text, 256)).alias("digest"),
        (F.size(words) < thresholds.min_words).alias("A"),
        (
            _scale_count(100, F.size(F.array_distinct(words)))
            < _scale_count(thresholds.min_distinct_percent, F.size(words))
        ).alias("B"),
        (
            _scale_count(100, F.regexp_count(text, F.lit("[A-Z]")))
            > _scale_count(thresholds.max_capital_percent, F.length(text))
        ).alias("C"),
        text.rlike(thresholds.symbols).alias("D"),
    )
    flagged = materialize(flagged.groupBy(*flagged.columns).count())

    # Include doc_id in the join key to avoid skew from heavily duplicated texts.
    originals = flagged.groupBy("digest").agg(
        F.min("doc_id").alias("doc_id"), F.lit(True).alias("is_original")
    )
    with_duplicate_flag = join_null_safe(
        flagged, originals, ["digest", "doc_id"], "left"
    ).withColumn("E", F.isnull("is_original"))
    counts_by_id = with_duplicate_flag.groupBy("doc_id", "lang", *"ABCDE").agg(
        F.sum("count").alias("count")
    )
    labels_by_id = labels.groupBy("doc_id").agg(
        *(F.bool_or(F.col(name) == 1).alias(name) for name in ("quality", "toxic"))
    )
    return audit_filters(
        counts_by_id.join(labels_by_id, "doc_id", "left"),
        failures={name: F.col(name) for name in "ABCDE"},
        part=F.col("lang"),
        watched={"good_lost": F.col("quality"), "toxic_lost": F.col("toxic")},
        weight=F.col("count"),
    )


def audit_filters(
    df: DataFrame,
    failures: Mapping[str, Column],
    part: Column,
    watched: Mapping[str, Column] | None = None,
    weight: Column | int = 1,
    orders: Iterable[Sequence[str]] | None = None,
) -> DataFrame:
    """Return filter metrics per ``part``, ``filter_order`` and ``step`` for ``orders`` (default: all permutations).

    ``failures`` maps each filter name to its failure condition; a null condition passes. ``kept`` counts the rows
    remaining after the step, ``removed`` those it drops, ``redundant`` those that fail its filter but were dropped
    earlier, and ``unique_fails`` those that fail only its filter. Each ``watched`` entry adds a column counting the
    removed rows that meet its condition. ``shapley`` sums the filter's removals over all permutations, regardless of
    ``orders``. Rows are weighted by ``weight``. Empty input returns no rows.
    """
    filter_names, watched = list(failures), watched or {}
    if not 0 < len(filter_names) <= MAX_FILTERS:
        raise ValueError(f"An audit takes 1 to {MAX_FILTERS} filters.")
    steps = list(
        itertools.islice(
            _steps(filter_names, orders or itertools.permutations(filter_names)),
            MAX_STEPS + 1,
        )
    )
    if len(steps) > MAX_STEPS:
        raise ValueError(
            f"These orders have more than {MAX_STEPS} steps. Name the ones to report."
        )

    def compute_group_stats(group: pa.Table) -> pa.Table:
        subset_counts = count_survivors_by_subset(
            group["mask"].to_numpy(),
            np.array(group["tallies"].to_pylist()),
            len(filter_names),
        )
        shapley = _sum_removals_over_orders(
            subset_counts[:, 0].tolist(), len(filter_names)
        )
        return pa.table(
            {
                "part": group["part"][:1],
                "survivors": [subset_counts.T.tolist()],
                "shapley": [shapley],
            }
        )

    add_package_to_worker_path(df.sparkSession)
    mask = sum(
        F.when(condition, 1 << index).otherwise(0)
        for index, condition in enumerate(failures.values())
    )
    count_exprs = (
        F.sum(F.when(condition, weight).otherwise(0))
        for condition in (F.lit(True), *watched.values())
    )
    group_keys = part.cast("string"), mask
    mask_counts = (
        df.groupBy(*group_keys)
        .agg(F.array(*count_exprs))
        .toDF("part", "mask", "tallies")
    )
    group_stats = mask_counts.groupBy("part").applyInArrow(
        compute_group_stats,
        "part string, survivors array<array<long>>, shapley array<long>",
    )

    def count_removed(active_mask: Column, metric_index: int = 0) -> Column:
        """Count the rows that pass the filters in ``active_mask`` but fail the current step's filter."""
        return (
            F.col("survivors")[metric_index][active_mask]
            - F.col("survivors")[metric_index][active_mask + F.col("bit")]
        )

    steps_schema = "array<struct<filter_order: string, step: int, earlier: int, place: int, bit: int>>"
    prior_mask = F.col("earlier")
    others_mask = 2 ** len(filter_names) - 1 - F.col("bit")
    return group_stats.select(
        "*", F.inline(F.from_json(F.lit(json.dumps(steps)), steps_schema))
    ).select(
        "part",
        "filter_order",
        "step",
        F.col("survivors")[0][prior_mask + F.col("bit")].alias("kept"),
        count_removed(prior_mask).alias("removed"),
        (count_removed(F.lit(0)) - count_removed(prior_mask)).alias("redundant"),
        count_removed(others_mask).alias("unique_fails"),
        *(
            count_removed(prior_mask, metric_index).alias(name)
            for metric_index, name in enumerate(watched, 1)
        ),
        F.col("shapley")[F.col("place")].alias("shapley"),
    )


def count_survivors_by_subset(
    masks: np.ndarray, counts: np.ndarray, num_filters: int
) -> np.ndarray:
    """For each subset of filters, sum ``counts`` over the masks that pass every filter in the subset."""
    subset_counts = np.empty((2**num_filters, counts.shape[1]), np.int64)
    active_failures = np.zeros(len(masks), int)
    active_mask, survivors = 0, counts.sum(axis=0)
    subset_counts[active_mask] = survivors
    for i in range(1, 2**num_filters):
        toggled_bit = i & -i
        active_mask ^= toggled_bit
        is_failing = masks & toggled_bit != 0
        if active_mask & toggled_bit:
            survivors -= counts[is_failing & (active_failures == 0)].sum(axis=0)
            active_failures += is_failing
        else:
            active_failures -= is_failing
            survivors += counts[is_failing & (active_failures == 0)].sum(axis=0)
        subset_counts[active_mask] = survivors
    return subset_counts


def _sum_removals_over_orders(
    survivor_counts: Sequence[int], num_filters: int
) -> list[int]:
    """Sum each filter's removals over all permutations of the filters.

    A given set of k filters is the exact set preceding a filter in k! * (num_filters - 1 - k)! permutations.
    """
    permutation_counts = [
        math.factorial(size) * math.factorial(num_filters - 1 - size)
        for size in range(num_filters)
    ]

    def sum_removals(bit: int) -> int:
        prior_masks = (mask for mask in range(len(survivor_counts)) if not mask & bit)
        return sum(
            permutation_counts[mask.bit_count()]
            * (survivor_counts[mask] - survivor_counts[mask | bit])
            for mask in prior_masks
        )

    return [sum_removals(1 << index) for index in range(num_filters)]


def _steps(
    filter_names: Sequence[str], orders: Iterable[Sequence[str]]
) -> Iterable[dict[str, str | int]]:
    """Yield one record per step of each order. Labels omit the separator if all names are single characters."""
    separator = "" if max(map(len, filter_names)) == 1 else ","
    for order in orders:
        if len(set(order)) < len(order):
            raise ValueError(f"{order} applies a filter twice.")
        label, prior_mask = separator.join(order), 0
        for step, index in enumerate(map(filter_names.index, order), 1):
            yield {
                "filter_order": label,
                "step": step,
                "earlier": prior_mask,
                "place": index,
                "bit": 1 << index,
            }
            prior_mask |= 1 << index


def _scale_count(factor: int, count: Column) -> Column:
    return count.cast("long") * factor
