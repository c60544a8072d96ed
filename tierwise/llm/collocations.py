"""Collocation mining: find phrases whose parts co-occur far more often than expected by chance.

A phrase's score is the minimum over its two-way splits. Given the phrase count ``a``, the counts ``l`` and ``r`` of
the left and right parts, and the total word count ``n``, a split scores ``floor(1000 * a * n / (l * r))``. Both parts
of a frequent phrase are also frequent, so the table of frequent phrases is the only input needed.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.phrases import PhraseCountConfig, frequent_phrases
from tierwise.llm.skew import join_salted
from tierwise.runtime import get_shuffle_partitions

SCORE_SCALE = 1_000
LISTS_PER_MERGE = 32


def mine_collocations(
    docs_df: DataFrame,
    group: Column,
    config: PhraseCountConfig = PhraseCountConfig(),
    subsuming_percent: int = 100,
) -> DataFrame:
    """Return ``a``, ``l``, ``r``, ``n`` and ``score`` per ``group`` and frequent ``phrase`` of two or more words.

    Values come from the lowest-scoring split, with ties going to the first. The arithmetic is exact. A phrase is
    dropped if a longer frequent phrase containing it accounts for at least ``subsuming_percent`` of its occurrences.
    See ``frequent_phrases`` for tokenization and edge-case handling.
    """
    phrases_df = frequent_phrases(docs_df, group, config)
    words = F.split("phrase", " ")
    n_words = F.col("n_words")
    candidates_df = phrases_df.filter(n_words > 1).withColumnRenamed("count", "a")
    split_points = F.sequence(F.lit(1), n_words - 1)
    key_cols = ["group", "phrase"]

    def split_phrase(position: Column) -> Column:
        return F.array(
            F.array_join(F.slice(words, 1, position), " "),
            F.array_join(F.slice(words, position + 1, n_words), " "),
        )

    # Prepend the empty phrase so ``counts`` holds n, followed by l and r for each split in order.
    parts_df = candidates_df.select(
        "*",
        F.posexplode(
            F.array_prepend(F.flatten(F.transform(split_points, split_phrase)), "")
        ),
    )
    part_counts_df = join_salted(
        parts_df,
        phrases_df.select("group", F.col("phrase").alias("col"), "count"),
        ["col", "group"],
        key_cols,
    )
    ordered_counts = F.sort_array(F.collect_list(F.struct("pos", "count")))["count"]
    split_counts_df = part_counts_df.groupBy(*key_cols, "n_words", "a").agg(
        ordered_counts.alias("counts")
    )
    counts = F.col("counts")

    def score_split(position: Column) -> Column:
        a = F.col("a")
        n = counts[0]
        left = counts[2 * position - 1]
        right = counts[2 * position]
        score = F.call_function(
            "div",
            _to_decimal(a) * _to_decimal(n) * SCORE_SCALE,
            _to_decimal(left) * _to_decimal(right),
        )
        return F.struct(
            score.alias("score"),
            position.alias("cut"),
            left.alias("l"),
            right.alias("r"),
        )

    # Extending a phrase never increases its count, so only superphrases one word longer need checking.
    subphrase = F.explode(
        F.array(split_phrase(F.lit(1))[1], split_phrase(n_words - 1)[0])
    )
    superphrase_counts_df = candidates_df.filter(n_words > 2).select(
        "group", subphrase.alias("phrase"), "a"
    )
    superphrase_counts_df = superphrase_counts_df.groupBy(*key_cols).agg(
        F.max("a").alias("inside")
    )
    is_subsumed = (100 * F.col("inside") >= subsuming_percent * F.col("a")).eqNullSafe(
        True
    )
    return (
        split_counts_df.join(superphrase_counts_df, key_cols, "left")
        .filter(~is_subsumed)
        .withColumn("weakest", F.array_min(F.transform(split_points, score_split)))
        .select(
            *key_cols,
            "a",
            "weakest.l",
            "weakest.r",
            counts[0].alias("n"),
            "weakest.score",
        )
    )


def top_collocations(collocations_df: DataFrame, count: int) -> DataFrame:
    """Return each group's top ``count`` rows with a ``rank``: by descending score and count, then phrase byte order.

    Each group is ranked within hash buckets, and the top rows are then merged a few buckets at a time.
    """
    num_buckets = get_shuffle_partitions(collocations_df.sparkSession)
    sort_order = (F.desc("score"), F.desc("a"), "phrase")
    while True:
        rank = F.row_number().over(
            Window.partitionBy(
                "group", F.pmod(F.xxhash64("phrase"), num_buckets)
            ).orderBy(*sort_order)
        )
        collocations_df = collocations_df.withColumn("rank", rank).filter(
            F.col("rank") <= count
        )
        if num_buckets == 1:
            return collocations_df
        num_buckets = math.ceil(num_buckets / LISTS_PER_MERGE)


def _to_decimal(count: Column) -> Column:
    return count.cast("decimal(19, 0)")
