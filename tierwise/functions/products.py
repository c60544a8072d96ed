"""Column expressions that branch on ``product``, so a single query plan handles all products."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tierwise.products import Product
from tierwise.tier_specs import STANDARD_PROBABILITY_TIERS


def value_by_product(values: Mapping[str, Any], default: Any = None) -> Column:
    """Return the value or expression mapped to the row's product, falling back to ``default``."""
    case_expr = F.lit(default)
    for product, value in values.items():
        case_expr = F.when(F.col("product") == product, F.lit(value)).otherwise(
            case_expr
        )
    return case_expr


def is_modelled(products: Sequence[Product]) -> Column:
    """Return true for rows whose product and segment match a model in ``products``."""
    segment_filters = {
        product.name: F.col("segment").isin(*product.segments) for product in products
    }
    return F.col("product").isin(list(segment_filters)) & value_by_product(
        segment_filters, False
    )


def is_training_month(products: Sequence[Product]) -> Column:
    """Return true for rows that fall in one of their product's training months."""
    month_filter = F.col("yyyymm").isin(
        sorted({month for product in products for month in product.train_months})
    )
    return month_filter & value_by_product(
        {
            product.name: F.col("yyyymm").isin(*product.train_months)
            for product in products
        }
    )


def probability_tier(products: Sequence[Product]) -> Column:
    """Map the row's score to its product's probability tier, defaulting to the standard tiers."""
    overrides = {
        product.name: product.probability_tiers.tier()
        for product in products
        if product.probability_tiers != STANDARD_PROBABILITY_TIERS
    }
    return value_by_product(overrides, STANDARD_PROBABILITY_TIERS.tier())


def probability_tier_count(products: Sequence[Product]) -> Column:
    """Return the number of tiers ``probability_tier`` uses for the row's product."""
    tier_counts = {
        product.name: product.probability_tiers.count for product in products
    }
    return value_by_product(tier_counts, STANDARD_PROBABILITY_TIERS.count)
