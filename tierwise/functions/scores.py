"""Column expressions for validating scores, assigning tiers and formatting tier labels."""

from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

BASIS_POINTS = 10_000

# Default end rank of the last tier when backtest tier sizes are reused as rank boundaries.
MAX_SCORING_RANK = 5_000_000


def is_valid_score(score: Column) -> Column:
    """Return true if the score is in [0, 1]. Spark orders NaN above every number, so NaN is rejected too."""
    return score.between(0.0, 1.0)


def tier_by_score(score: Column, cutoffs: Column) -> Column:
    """Return the 1-based position of the first cutoff at or below the score, or null if there is none."""
    return _first_true_position(F.transform(cutoffs, lambda cutoff: score >= cutoff))


def tier_by_rank(rank: Column, end_ranks: Column) -> Column:
    """Return the 1-based position of the first end rank at or above ``rank``, or null if there is none."""
    return _first_true_position(
        F.transform(end_ranks, lambda end_rank: rank <= end_rank)
    )


def _first_true_position(flags: Column) -> Column:
    return F.nullif(F.array_position(flags, True), F.lit(0)).cast("int")


def replace_last(values: Column, replacement: Any) -> Column:
    """Return the array with its last element replaced."""
    return F.transform(
        values,
        lambda value, index: F.when(index == F.size(values) - 1, replacement).otherwise(
            value
        ),
    )


def sum_first_n(sizes: Column, count: Column) -> Column:
    """Sum the first ``count`` sizes, returning null if there are too few or any of them is null."""
    total = F.aggregate(
        F.slice(sizes, 1, count), F.lit(0.0), lambda acc, size: acc + size
    )
    return F.when(F.size(sizes) >= count, total.try_cast("long"))


def tier_end_ranks(sizes: Column, last_rank: int = MAX_SCORING_RANK) -> Column:
    """Compute each tier's end rank from the tier sizes, returning null if any size is null."""
    end_ranks = F.transform(sizes, lambda _, index: sum_first_n(sizes, index + 1))
    return F.when(F.forall(sizes, F.isnotnull), replace_last(end_ranks, last_rank))


def rate_label(basis_points: Column) -> Column:
    """Format a hit rate as ``C`` followed by at least two decimal digits: C00, C0005, C005, C05, C20."""
    return F.regexp_replace(F.format_string("C%04d", basis_points), r"0{1,2}\z", "")
