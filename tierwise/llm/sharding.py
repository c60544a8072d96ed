"""Shard a corpus along a Hilbert curve over its metadata columns.

Sorting by one column only enables file skipping on that column. A Hilbert curve clusters rows that are close in
all dimensions, so every contiguous range has tight bounds in each, and a filter on any of them can skip files.
Positions come from ``running_totals``, so no task sorts more than one slice, even when many rows share a cell.
"""

from collections.abc import Iterator, Sequence
from typing import Literal

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.tasks import add_package_to_worker_path
from tierwise.operators.ranking import running_totals
from tierwise.runtime import map_concurrently, materialize

LEVEL_BITS = 8


def hilbert_index(coordinates: np.ndarray, bits: int) -> np.ndarray:
    """Return each point's Hilbert index, given one row of ``coordinates`` per dimension (Skilling, 2004)."""
    axes = coordinates.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low_mask = 2**bit - 1
        for axis in axes:
            is_set = axis >> bit & 1 == 1
            swap_mask = np.where(is_set, 0, (axes[0] ^ axis) & low_mask)
            axes[0] ^= np.where(is_set, low_mask, swap_mask)
            axis ^= swap_mask
    index = np.zeros(axes.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in axes:
            index = index << 1 | (index ^ axis >> bit) & 1
    return index


def assign_shards(
    df: DataFrame,
    dimensions: Sequence[str],
    shards: int = 16,
    ties: Sequence[str] = ("doc_id",),
    law: Literal["rows", "bytes"] = "rows",
    size_col: str = "size",
    bits: int = LEVEL_BITS,
) -> DataFrame:
    """Add or replace ``curve_index``, ``shard`` and ``slot``, the consecutive zero-based row number within the shard.

    Each dimension (a numeric, string or date column) is quantised into at most 2 ** ``bits`` buckets at its exact
    quantiles, with nulls first. Rows are ordered by Hilbert index, then by the tie-breaker columns ``ties``;
    duplicate rows get adjacent slots. With ``law="rows"``, shard row counts differ by at most one. With
    ``law="bytes"``, each shard's sum of ``size_col`` (null or non-positive values count as 1) is within one row's
    size of the mean. Empty input gives empty output, and some shards are empty if there are fewer rows than shards.
    Text content is ignored: identical texts share a shard only if their dimensions and the shard boundaries allow.

    The input is scanned several times, so pass a table or materialize it first. Rows that are still tied after
    ``ties`` are numbered by a single task; append a row number to ``ties`` if there can be many of them.
    """
    if (
        shards < 1
        or not 0 < len(dimensions) * bits < 64
        or law not in ("rows", "bytes")
    ):
        raise ValueError(
            "Sharding needs a shard or more, 1 to 63 bits in all, and the law 'rows' or 'bytes'."
        )
    spark = df.sparkSession
    add_package_to_worker_path(spark)

    @F.arrow_udf("long")
    def curve_index(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for points in batches:
            yield pa.array(
                hilbert_index(
                    points.flatten().to_numpy().reshape(-1, len(dimensions)).T, bits
                )
            )

    bucket_cols = map_concurrently(
        spark, lambda name: _quantile_bucket(df, name, bits), dimensions
    )
    weight = (
        F.lit(1)
        if law == "rows"
        else F.greatest(F.col(size_col).cast("long"), F.lit(1))
    )
    indexed_df = df.select(
        F.struct("*").alias("row"),
        curve_index(F.array(*bucket_cols)).alias("curve_index"),
        weight.alias("weight"),
    )
    sort_cols = [F.col("curve_index"), *(F.col("row")[name] for name in ties)]
    sharded_df = running_totals(indexed_df, [], sort_cols, {"filled": F.col("weight")})
    shard = F.expr(f"cast(filled - weight AS decimal(20)) * {shards} div filled_total")
    sharded_df = sharded_df.withColumn("shard", shard.cast("int"))
    if law == "rows":
        slot = F.expr(
            f"filled - 1 - (cast(filled_total AS decimal(20)) * shard + {shards - 1}) div {shards}"
        )
    else:
        sharded_df = running_totals(
            materialize(sharded_df), ["shard"], [F.col("filled")], {"place": F.lit(1)}
        )
        slot = F.col("place") - 1
    added_cols = ("curve_index", "shard", "slot")
    passthrough_cols = [
        F.col("row")[name].alias(name)
        for name in df.columns
        if name.lower() not in added_cols
    ]
    return sharded_df.select(
        *passthrough_cols, "curve_index", "shard", slot.alias("slot")
    )


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write the output of ``assign_shards`` as a new Parquet table, partitioned by shard with one file per slot range.

    Each file covers a contiguous range of the curve, so its Parquet statistics allow pruning on every dimension.
    """
    output_df = sharded_df.withColumn(
        "run", F.floor(F.col("slot") / rows_per_file)
    ).repartition("shard", "run")
    output_df.sortWithinPartitions("shard", "run", "slot").write.partitionBy(
        "shard", "run"
    ).parquet(path)


def compute_shard_bounds(sharded_df: DataFrame, dimensions: Sequence[str]) -> DataFrame:
    """Return a manifest with ``n_rows`` and each dimension's ``min_<name>`` and ``max_<name>`` per ``shard``."""
    bounds = (
        agg_fn(name).alias(f"{agg_fn.__name__}_{name}")
        for name in dimensions
        for agg_fn in (F.min, F.max)
    )
    return sharded_df.groupBy("shard").agg(F.count("*").alias("n_rows"), *bounds)


def _quantile_bucket(df: DataFrame, col_name: str, bits: int) -> Column:
    """Return the fraction of rows below each row's value, quantised into 2 ** ``bits`` buckets.

    Only one value per bucket is collected to the driver.
    """
    counts_df = materialize(df.groupBy(F.col(col_name).alias("value")).count())
    ranked_df = running_totals(
        counts_df, [], [F.col("value")], {"upto": F.col("count")}
    ).filter(F.col("value").isNotNull())
    bucket = F.expr(f"(upto - count) * {2**bits} div upto_total").alias("level")
    buckets = sorted(
        ranked_df.groupBy(bucket).agg(F.min("value").alias("lowest")).collect()
    )
    lower_bounds = F.array(*(F.lit(row.lowest) for row in buckets)).cast(
        f"array<{counts_df.dtypes[0][1]}>"
    )

    def bisect(index: Column, stride: Column) -> Column:
        return F.when(
            F.get(lower_bounds, index + stride - 1) <= F.col(col_name), index + stride
        ).otherwise(index)

    bucket_index = F.aggregate(
        F.lit([2**bit for bit in range(bits, -1, -1)]), F.lit(0), bisect
    )
    return F.lit([0, *(row.level for row in buckets)])[bucket_index]
