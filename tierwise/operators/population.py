"""Unpivot the wide population table into labelled rows for each model."""

import datetime as dt
from collections.abc import Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.functions.periods import month_start
from tierwise.keys import MODEL_KEY, PANEL_KEY
from tierwise.products import EVERYONE, Product

# Optional population column that restricts each row to the product it names.
OWN_PRODUCT = "own_product"


def build_model_rows(
    population: DataFrame,
    products: Iterable[Product],
    scoring: bool = False,
    eligible_only: bool = False,
) -> DataFrame:
    """Build one row per model, customer and month, with ``flag``, ``y`` and ``eligible``, in a single scan.

    Flags and labels must be 0, 1 or null. ``scoring`` reads the scoring flags instead of the training flags.
    """
    # Bit-pack each product's model index, flag and label into one integer, and deduplicate before unpacking.
    member_conditions, packed_codes, models = [], [], []
    for product in products:
        flag = F.coalesce(product.flag_column(scoring), F.lit(0))
        bits = _validate_binary(product.flag_column(scoring), 0) * 2 + _validate_binary(
            f"{product.name}_y", product.missing_label
        )
        is_member = (
            _is_member(product) & (flag == product.eligible_flag)
            if eligible_only
            else _is_member(product)
        )
        if OWN_PRODUCT in population.columns:
            is_member &= F.col(OWN_PRODUCT) == product.name
        member_conditions.append(is_member)
        packed_codes.append(
            F.max(
                F.when(
                    is_member, (len(models) + _segment_index(product)) * 4 + bits
                ).cast("int")
            )
        )
        models += [
            (product.name, segment, product.eligible_flag)
            for segment in product.segments
        ]

    code = F.col("code")
    name, segment, eligible_flag = (
        F.get(F.lit(list(values)), F.shiftright(code, 2)) for values in zip(*models)
    )
    return (
        population.filter(reduce(or_, member_conditions))
        .groupBy(*PANEL_KEY)
        .agg(F.array(*packed_codes).alias("codes"))
        .select(*PANEL_KEY, F.explode("codes").alias("code"))
        .filter(code.isNotNull())
        .withColumns(
            {
                "product": name,
                "segment": segment,
                "flag": F.shiftright(code, 1) % 2,
                "y": code % 2,
            }
        )
        .select(
            *MODEL_KEY,
            *PANEL_KEY,
            "flag",
            "y",
            (F.col("flag") == eligible_flag).alias("eligible"),
        )
    )


def eligible_rows(population: DataFrame, products: Iterable[Product]) -> DataFrame:
    """Return each model's eligible training rows, with ``product``, ``segment``, the panel key and ``y``."""
    return build_model_rows(population, products, eligible_only=True).drop(
        "flag", "eligible"
    )


def _validate_binary(col_name: str, default: int) -> Column:
    value = F.coalesce(col_name, F.lit(default))
    return F.when(value.isin(0, 1), value).otherwise(
        F.raise_error(f"{col_name} must be 0, 1 or null.")
    )


def _is_member(product: Product) -> Column:
    in_segment = (
        F.lit(True)
        if EVERYONE in product.segments
        else F.col("segment").isin(*product.segments)
    )
    return (
        in_segment & F.col(product.blocked_by).isNull()
        if product.blocked_by
        else in_segment
    )


def _segment_index(product: Product) -> Column:
    if len(product.segments) == 1:
        return F.lit(0)
    return (
        F.array_position(F.lit(list(product.segments)), F.col("segment")).cast("int")
        - 1
    )


def mask_immature_labels(df: DataFrame, as_of: dt.date, label_months: int) -> DataFrame:
    """Set ``y`` to null for months whose outcome is not yet known on the ``as_of`` date."""
    is_mature = F.add_months(month_start(F.col("yyyymm")), label_months) <= F.lit(as_of)
    return df.withColumn("y", F.when(is_mature, F.col("y")))


def label_summary(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute ``n_rows``, ``n_positive`` and ``positive_rate`` per group."""
    return df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.sum("y").alias("n_positive"),
        F.avg("y").alias("positive_rate"),
    )
