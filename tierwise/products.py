"""Product configuration, presets for the three product families, and the default catalogue."""

from collections.abc import Collection, Iterable
from dataclasses import dataclass, replace
from typing import Any, Self

from tierwise.functions.periods import month_range, shift_months
from tierwise.tier_specs import (
    FINE_RANK_TIERS,
    STANDARD_PROBABILITY_TIERS,
    ConversionTiers,
    ProbabilityTiers,
    RankTiers,
    RecallTiers,
    TierSpec,
)

PROSPECT = "prospect"
ESTABLISHED = "established"
EVERYONE = "everyone"

LARGE_TRAINING_SET = 2_000_000

# A (product name, segment) pair that identifies a model.
ModelName = tuple[str, str]


@dataclass(frozen=True)
class Product:
    """Configuration of a product, with one model per segment. Its population columns are ``<name>_flag`` and ``<name>_y``.

    Attributes:
        target: The outcome that the label represents.
        segments: The modelled segments; ``everyone`` includes all rows regardless of segment.
        train_months, backtest_month: The training months and the later month used for backtesting.
        tiers: The tier spec for published lists. Rank and recall tiers define the last rank that is assigned a tier.
        sample_cap, screening_cap: The maximum rows per month for training and for feature screening.
        kept_features: The number of features that screening selects for the final model.
        large_training_set: Above this many rows, the final model's holdout is 30% instead of 10%.
        probability_tiers, fine_tiers: The fixed tiers for reports and the rank tiers for the detailed backtest.
        label_months: The number of months until a label is final.
        eligible_flag: The flag value that makes a customer eligible for training and scoring.
        missing_label: The value used to fill null labels.
        scoring_flag: The flag column used for scoring, if different from the one used for training.
        blocked_by: A column in which any value excludes the customer from the product.
        drop_keywords: Features whose names contain any of these are dropped to prevent label leakage.
        unmodelled_segments: Segments that are listed under a fixed tag instead of being scored.
        fill_zero: Whether to fill null numeric features with 0. If false, the trees learn how to route missing values.
    """

    name: str
    target: str
    segments: tuple[str, ...]
    train_months: tuple[int, ...]
    backtest_month: int
    tiers: TierSpec
    sample_cap: int
    screening_cap: int
    kept_features: int = 101
    large_training_set: int = LARGE_TRAINING_SET
    probability_tiers: ProbabilityTiers = STANDARD_PROBABILITY_TIERS
    fine_tiers: RankTiers = FINE_RANK_TIERS
    label_months: int = 3
    eligible_flag: int = 0
    missing_label: int = 0
    scoring_flag: str | None = None
    blocked_by: str | None = None
    drop_keywords: tuple[str, ...] = ()
    unmodelled_segments: tuple[str, ...] = ()
    fill_zero: bool = True

    def __post_init__(self) -> None:
        if not self.segments or (EVERYONE in self.segments and len(self.segments) > 1):
            raise ValueError(
                f"{self.name}: give either named segments or {EVERYONE!r} alone."
            )
        if not self.train_months or max(self.train_months) >= self.backtest_month:
            raise ValueError(
                f"{self.name}: the backtest month must follow the training months."
            )

    @property
    def months(self) -> tuple[int, ...]:
        """The training months, then the backtest month."""
        return (*self.train_months, self.backtest_month)

    @property
    def is_marketing(self) -> bool:
        """Whether this is a marketing product, which is downsampled to a build size and published in conversion tiers."""
        return isinstance(self.tiers, ConversionTiers)

    @property
    def backtest_tiers(self) -> TierSpec:
        """The coarse tiers used in the training log."""
        return self.probability_tiers if self.is_marketing else self.tiers

    @property
    def exclusion_reason(self) -> str:
        """The reason shown in published lists for customers excluded from scoring."""
        flag_col = self.flag_column(scoring=True)
        return flag_col if self.eligible_flag == 0 else f"not {flag_col}"

    def flag_column(self, scoring: bool = False) -> str:
        """Return the name of the population column that determines eligibility."""
        return (
            self.scoring_flag if scoring and self.scoring_flag else f"{self.name}_flag"
        )

    def only(self, *segments: str) -> Self:
        """Return a copy of this product restricted to the given segments."""
        return replace(self, segments=segments)


def exclude_models(
    products: Iterable[Product], models: Collection[ModelName]
) -> list[Product]:
    """Return the products without the segments in ``models``, omitting products with no segments left."""
    remaining_segments = {
        product: [
            name for name in product.segments if (product.name, name) not in models
        ]
        for product in products
    }
    return [
        product.only(*segments)
        for product, segments in remaining_segments.items()
        if segments
    ]


def marketing_product(
    name: str, scoring_month: int, conversion_rates: tuple[float, ...], **overrides: Any
) -> Product:
    """Create a first-purchase product with ten training months and a backtest three months after the last."""
    backtest_month = shift_months(scoring_month, -3)
    preset = Product(
        name=name,
        target="first_purchase",
        segments=(PROSPECT, ESTABLISHED),
        train_months=month_range(
            shift_months(backtest_month, -12), shift_months(backtest_month, -3)
        ),
        backtest_month=backtest_month,
        tiers=ConversionTiers(conversion_rates),
        sample_cap=150_000,
        screening_cap=40_000,
        drop_keywords=(name,),
    )
    return replace(preset, **overrides)


def value_product(name: str, scoring_month: int, **overrides: Any) -> Product:
    """Create a product that predicts future high-value customers, with four training quarters and rank tiers."""
    backtest_month = shift_months(scoring_month, -3)
    preset = Product(
        name=name,
        target="value_growth",
        segments=(EVERYONE,),
        train_months=_previous_quarters(backtest_month),
        backtest_month=backtest_month,
        tiers=RankTiers((0, 500, 1_000, 2_000, 3_000, 10_000, 10_000_000)),
        sample_cap=400_000,
        screening_cap=100_000,
        scoring_flag=f"{name}_now_flag",
        drop_keywords=("amt", "aum", "prod", "day"),
    )
    return replace(preset, **overrides)


def churn_product(name: str, scoring_month: int, **overrides: Any) -> Product:
    """Create a product that predicts which active customers churn within a year. A null label counts as churned."""
    backtest_month = shift_months(scoring_month, -12)
    preset = Product(
        name=name,
        target="retention",
        segments=(EVERYONE,),
        train_months=_previous_quarters(backtest_month),
        backtest_month=backtest_month,
        tiers=RecallTiers((1.0, 0.9, 0.75, 0.6, 0.4, 0)),
        sample_cap=400_000,
        screening_cap=200_000,
        label_months=12,
        eligible_flag=1,
        missing_label=1,
    )
    return replace(preset, **overrides)


def _previous_quarters(month: int) -> tuple[int, ...]:
    return month_range(shift_months(month, -12), shift_months(month, -3), step=3)


def catalogue(scoring_month: int) -> dict[str, Product]:
    """Return the six default products (nine models in total) for ``scoring_month``, keyed by name."""
    products = (
        marketing_product("wealth", scoring_month, (0.2, 0.1, 0.05)),
        marketing_product("futures", scoring_month, (0.1, 0.05, 0.03)),
        marketing_product("fund", scoring_month, (0.05, 0.03, 0.01)),
        marketing_product(
            "structured",
            scoring_month,
            (0.05, 0.03, 0.01),
            segments=(ESTABLISHED,),
            unmodelled_segments=(PROSPECT,),
            blocked_by="blocked",
            probability_tiers=ProbabilityTiers((1.0, 0.065, 0.01, 0.004, 0.002, 0)),
        ),
        value_product("premium", scoring_month),
        churn_product("churn", scoring_month),
    )
    return {product.name: product for product in products}
