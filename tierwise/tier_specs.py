"""Specs for binning scores into tiers by rank, probability, recall or conversion rate. Tier 1 is always the best."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from decimal import Decimal
from itertools import pairwise
from typing import ClassVar

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.functions.scores import BASIS_POINTS, MAX_SCORING_RANK, rate_label
from tierwise.functions.text import format_label_list


def _first_match_index(conditions: Iterable[str]) -> Column:
    branches = " ".join(
        f"WHEN {condition} THEN {tier}" for tier, condition in enumerate(conditions, 1)
    )
    return F.expr(f"CASE {branches} END")


def _is_strictly_increasing(values: Sequence[float]) -> bool:
    return len(values) > 1 and all(low < high for low, high in pairwise(values))


@dataclass(frozen=True)
class _EdgeTiers:
    """Base class for tiers defined by bin edges, which by default decrease from 1 towards 0."""

    edges: tuple[float, ...]
    mode: ClassVar[str]

    def __post_init__(self) -> None:
        if (
            not _is_strictly_increasing(self.edges[::-1])
            or self.edges[0] != 1
            or self.edges[-1] < 0
        ):
            raise ValueError(f"Edges must fall from 1 towards 0: {self.edges}")

    @property
    def count(self) -> int:
        return len(self.edges) - 1

    def label(self, tier: Column) -> Column:
        """A tier with its edges, such as ``tier2_rank_100-200``."""
        edges = F.split(F.lit(" ".join(map(str, self.edges))), " ")
        return F.concat(
            F.lit("tier"),
            tier,
            F.lit(f"_{self.mode}_"),
            edges[tier - 1],
            F.lit("-"),
            edges[tier],
        )

    def as_text(self) -> Column:
        """Serialize the spec for the model log."""
        return F.lit(str(list(self.edges)))


class RankTiers(_EdgeTiers):
    """Tier ``i`` covers the ranks in ``(edges[i - 1], edges[i]]``. Ranks beyond the last edge have no tier."""

    mode = "rank"

    def __post_init__(self) -> None:
        if not _is_strictly_increasing(self.edges) or self.edges[0] != 0:
            raise ValueError(f"Rank edges must rise from 0: {self.edges}")

    def tier(self) -> Column:
        """Return the tier for the row's ``score_rank``."""
        return _first_match_index(f"score_rank <= {edge}" for edge in self.edges[1:])


class ProbabilityTiers(_EdgeTiers):
    """Tier ``i`` has the inclusive lower bound ``edges[i]``, so a score on an edge goes to the better tier."""

    mode = "proba"

    def tier(self) -> Column:
        """Return the tier for the row's ``score``."""
        return _first_match_index(f"score >= {edge}D" for edge in self.edges[1:])


@dataclass(frozen=True)
class RecallTiers(_EdgeTiers):
    """Tier ``i`` ends where cumulative recall reaches ``1 - edges[i]``.

    Unlabelled data uses the tier sizes from the backtest, and its last tier ends at ``last_rank``.
    """

    last_rank: int = MAX_SCORING_RANK
    mode = "quant"

    @property
    def captured_shares(self) -> list[Decimal]:
        """The exact cumulative recall at the end of each tier except the last."""
        return [1 - Decimal(str(edge)) for edge in self.edges[1:-1]]

    def as_text(self) -> Column:
        """Serialize the spec with quoted edges, which distinguishes them from probabilities in the model log."""
        return F.lit(str([str(edge) for edge in self.edges]))


@dataclass(frozen=True)
class ConversionTiers:
    """One tier per target hit rate, highest first, plus a final catch-all tier with rate 0."""

    rates: tuple[float, ...]

    def __post_init__(self) -> None:
        if not self.rates or not all(
            0 < rate < 1 and round(rate, 4) == rate for rate in self.rates
        ):
            raise ValueError(
                f"Rates must lie between 0 and 1 and have at most four decimals: {self.rates}"
            )

    @property
    def count(self) -> int:
        return len(set(self.rates)) + 1

    def targets(self) -> Column:
        """Return the target rates in tier order, as integer basis points so comparisons are exact."""
        basis_points = sorted(
            {0, *(round(rate * BASIS_POINTS) for rate in self.rates)}, reverse=True
        )
        return F.expr(f"array({', '.join(map(str, basis_points))})")

    def as_text(self) -> Column:
        """Serialize the spec for the model log."""
        return format_label_list(F.transform(self.targets(), rate_label))


TierSpec = RankTiers | ProbabilityTiers | RecallTiers | ConversionTiers

STANDARD_PROBABILITY_TIERS = ProbabilityTiers((1.0, 0.62, 0.40, 0.31, 0.22, 0))

# Default rank edges for the detailed backtest.
FINE_RANK_TIERS = RankTiers(
    (
        *range(0, 1_000, 100),
        *range(1_000, 20_000, 1_000),
        *range(20_000, 100_000, 10_000),
        *range(100_000, 200_001, 20_000),
        1_000_000,
    )
)

# The 43 target hit rates in the conversion lookup table.
LOOKUP_CONVERSION_TIERS = ConversionTiers(
    (
        *(step / 10_000 for step in range(1, 10)),
        *(step / 1_000 for step in range(1, 10)),
        *(step / 100 for step in range(1, 26)),
    )
)
