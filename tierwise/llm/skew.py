"""Join helpers for skewed data, where one key may account for a large share of the rows."""

from collections.abc import Sequence
from typing import NamedTuple, Self

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tierwise.runtime import materialize, get_shuffle_partitions

ROWS_PER_SALT = 128
SALTS_PER_TASK = 4

# Broadcast threshold. With a few numeric columns per row, this is tens of megabytes once broadcast.
MAX_LOOKUP_ROWS = 250_000


class CountedFrame(NamedTuple):
    """A materialized DataFrame and its row count, computed in the same job.

    The count also serves as an upper bound for DataFrames derived from it.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame) -> Self:
        observation = Observation()
        materialized_df = materialize(
            df.observe(observation, F.count("*").alias("rows"))
        )
        return cls(materialized_df, observation.get["rows"])


def join_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    max_rows: int,
    on: Sequence[str],
    salt_cols: Sequence[str] = (),
    how: str = "inner",
) -> DataFrame:
    """Join a narrow ``lookup_df`` known to have at most ``max_rows`` rows, without running a job to count it.

    A small lookup table is broadcast. A large one uses ``join_salted``, or a regular join if ``salt_cols`` is
    omitted, which is appropriate when ``df`` cannot have hot keys.
    """
    if max_rows <= MAX_LOOKUP_ROWS:
        return df.join(F.broadcast(lookup_df), list(on), how)
    lookup_df = lookup_df.distinct() if how == "left_semi" else lookup_df
    return (
        join_salted(df, lookup_df, on, salt_cols, how)
        if salt_cols
        else df.join(lookup_df, list(on), how)
    )


def join_salted(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_cols: Sequence[str],
    how: str = "inner",
    count_in: DataFrame | None = None,
) -> DataFrame:
    """Inner or left join to a ``lookup_df`` with few rows per key, salting hot keys to spread them across tasks.

    Key frequencies are computed on the first column of ``on``, from ``df`` or from ``count_in``, a cheaper
    DataFrame with the same skew. Only the most frequent keys are salted and broadcast, a fixed number per shuffle
    partition. Every other key accounts for less than a fraction of an average task's rows. Salting never changes
    the result.
    """
    key = on[0]
    max_salts = SALTS_PER_TASK * get_shuffle_partitions(df.sparkSession)
    counts_df = (
        (df if count_in is None else count_in)
        .groupBy(key)
        .agg(F.count("*").alias("_rows"))
    )
    hot_keys_df = (
        counts_df.filter(F.col("_rows") > ROWS_PER_SALT)
        .orderBy(F.desc("_rows"), key)
        .limit(max_salts)
    )
    salt_counts_df = F.broadcast(
        hot_keys_df.select(
            key,
            F.least(F.ceil(F.col("_rows") / ROWS_PER_SALT), F.lit(max_salts)).alias(
                "_salts"
            ),
        )
    )
    num_salts = F.coalesce("_salts", F.lit(1))
    salted_df = df.join(salt_counts_df, key, "left").withColumn(
        "_salt", F.pmod(F.xxhash64(*salt_cols), num_salts)
    )
    replicated_df = lookup_df.join(salt_counts_df, key, "left").withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return (
        salted_df.drop("_salts")
        .join(replicated_df.drop("_salts"), [*on, "_salt"], how)
        .drop("_salt")
    )
