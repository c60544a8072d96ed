"""Feature preprocessing.

Every non-reserved column is a feature. String features are categorical, except those whose names
end in ``_txt``, which hold numbers stored as text. All other features are numeric.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    IntegralType,
    StringType,
    StructField,
)

from tierwise.functions.text import plain_decimal, quoted
from tierwise.keys import MODEL_KEY, PANEL_KEY
from tierwise.operators.repeats import drop_repeats

RESERVED_COLUMNS = frozenset(
    {
        *PANEL_KEY,
        *MODEL_KEY,
        "snap_day",
        "y",
        "flag",
        "eligible",
        "is_holdout",
        "models",
    }
)
NUMERIC_TEXT_SUFFIX = "_txt"

NARROW_INTEGER_RANGES = {
    "TINYINT": np.iinfo(np.int8),
    "SMALLINT": np.iinfo(np.int16),
    "INT": np.iinfo(np.int32),
}
FLOAT32_MAX = float(np.finfo(np.float32).max)


def feature_fields(df: DataFrame) -> list[StructField]:
    """Return the feature fields in schema order."""
    return [field for field in df.schema if field.name not in RESERVED_COLUMNS]


def feature_names(df: DataFrame) -> list[str]:
    """Return the feature column names in schema order."""
    return [field.name for field in feature_fields(df)]


def numeric_fields(df: DataFrame) -> list[StructField]:
    """Return the numeric feature fields, including those stored as text."""
    return [field for field in feature_fields(df) if not is_categorical(field)]


def categorical_fields(df: DataFrame) -> list[StructField]:
    """Return the categorical feature fields."""
    return [field for field in feature_fields(df) if is_categorical(field)]


def is_categorical(field: StructField) -> bool:
    return isinstance(field.dataType, StringType) and not field.name.endswith(
        NUMERIC_TEXT_SUFFIX
    )


def is_numeric_text(field: StructField) -> bool:
    return isinstance(field.dataType, StringType) and field.name.endswith(
        NUMERIC_TEXT_SUFFIX
    )


def is_floating(field: StructField) -> bool:
    return isinstance(field.dataType, (DoubleType, FloatType))


def raw_value(field: StructField) -> Column:
    """Return the field's column without any conversion."""
    return F.col(quoted(field.name))


def numeric_value(field: StructField) -> Column:
    """Convert a numeric feature to double. Null, NaN and unparseable values become null."""
    return (
        plain_decimal(raw_value(field))
        if is_numeric_text(field)
        else _nan_to_null(field).cast("double")
    )


def _nan_to_null(field: StructField) -> Column:
    return (
        F.nanvl(raw_value(field), F.lit(None))
        if is_floating(field)
        else raw_value(field)
    )


def has_keyword(name: str, keywords: Iterable[str]) -> bool:
    """Return whether ``name`` contains any of the keywords, ignoring case."""
    return any(keyword.lower() in name.lower() for keyword in keywords)


def select_features(df: DataFrame, predicate: Callable[[str], bool]) -> DataFrame:
    """Keep the features whose names satisfy ``predicate``. Keys and the label are always kept."""
    return df.drop(*(name for name in feature_names(df) if not predicate(name)))


def drop_by_keyword(df: DataFrame, keywords: Sequence[str]) -> DataFrame:
    """Drop the features whose names contain a keyword."""
    return select_features(df, lambda name: not has_keyword(name, keywords))


def parse_numeric_text(df: DataFrame) -> DataFrame:
    """Parse the ``_txt`` features as doubles, leaving other columns unchanged."""
    return df.withColumns(
        {
            field.name: numeric_value(field)
            for field in df.schema
            if is_numeric_text(field)
        }
    )


def coerce_features(df: DataFrame, fill_zero: bool = True) -> DataFrame:
    """Cast all numeric features to double. Missing values become 0 if ``fill_zero`` is set, otherwise null."""
    fill_value = F.lit(0.0 if fill_zero else None)
    return df.withColumns(
        {
            field.name: F.coalesce(numeric_value(field), fill_value)
            for field in numeric_fields(df)
        }
    )


def align_features(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Select the reserved columns followed by the expected features, in order. Missing features are set to 0."""
    fields_by_name = {field.name: field for field in feature_fields(df)}

    def align_column(name: str) -> Column:
        if name not in fields_by_name:
            return F.lit(0.0)
        return (
            raw_value(fields_by_name[name])
            if is_categorical(fields_by_name[name])
            else numeric_value(fields_by_name[name])
        )

    reserved = [name for name in df.columns if name in RESERVED_COLUMNS]
    return df.select(*reserved, *(align_column(name).alias(name) for name in expected))


def forward_fill(df: DataFrame, period_col: str = "yyyymm") -> DataFrame:
    """Replace null and NaN feature values with the customer's last known value.

    Rows are deduplicated first, so a customer's window holds at most one row per period.
    """
    window = (
        Window.partitionBy("customer_id")
        .orderBy(period_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled = {
        field.name: F.last(_nan_to_null(field), True).over(window)
        for field in feature_fields(df)
    }
    return drop_repeats(df, ["customer_id", period_col]).withColumns(filled)


def summarize_fields(
    df: DataFrame,
    by: Sequence[str],
    fields: Sequence[StructField],
    agg_fn: Callable[[StructField], Mapping[str, Column]],
) -> DataFrame:
    """Compute the aggregates returned by ``agg_fn`` in a single scan, with one row per group and ``feature``."""
    if not fields:
        placeholder = StructField("_none", DoubleType())
        return summarize_fields(
            df.withColumn("_none", F.lit(0.0)), by, [placeholder], agg_fn
        ).limit(0)
    summaries = [
        F.struct(
            F.lit(field.name).alias("feature"),
            *(value.alias(name) for name, value in agg_fn(field).items())
        )
        for field in fields
    ]
    return (
        df.groupBy(*by)
        .agg(F.array(*summaries).alias("summaries"))
        .select(*by, F.inline("summaries"))
    )


def narrowest_types(df: DataFrame, include_floats: bool = True) -> DataFrame:
    """Return ``min_value``, ``max_value`` and ``narrow_type`` for each integer or floating-point feature.

    ``narrow_type`` is the smallest type whose range strictly contains both bounds. Downcasting a double
    to FLOAT can lose precision; ``include_floats=False`` excludes floating-point features.
    """
    fields = [
        field
        for field in feature_fields(df)
        if isinstance(field.dataType, IntegralType)
        or (include_floats and is_floating(field))
    ]

    def aggregate_bounds(field: StructField) -> dict[str, Column]:
        value = numeric_value(field)
        return {
            "min_value": F.min(value),
            "max_value": F.max(value),
            "floating": F.lit(is_floating(field)),
        }

    def fits_range(low: float, high: float) -> Column:
        return (F.col("min_value") > low) & (F.col("max_value") < high)

    type_expr = F.when(
        F.col("floating"),
        F.when(fits_range(-FLOAT32_MAX, FLOAT32_MAX), "FLOAT").otherwise("DOUBLE"),
    )
    for name, limits in NARROW_INTEGER_RANGES.items():
        type_expr = type_expr.when(fits_range(limits.min, limits.max), name)
    ranges = summarize_fields(df, (), fields, aggregate_bounds)
    return ranges.select(
        "feature",
        "min_value",
        "max_value",
        type_expr.otherwise("BIGINT").alias("narrow_type"),
    )


def downcast(df: DataFrame, types_df: DataFrame) -> DataFrame:
    """Cast features to the types in ``types_df``, the output of ``narrowest_types`` (one row per column)."""
    return df.withColumns(
        {
            row.feature: F.col(quoted(row.feature)).cast(row.narrow_type)
            for row in types_df.collect()
        }
    )
