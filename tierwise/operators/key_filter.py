"""A Bloom filter built from native Spark expressions, for pre-filtering a large table at scan time."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Maximum number of 64-bit words in the filter, regardless of key count: about 130 MB once broadcast.
# The false positive rate is under 1% with 14 million keys and about 10% with 50 million.
FILTER_WORDS = 2**22
BITS_PER_KEY = 3


class KeyFilter:
    """A Bloom filter over the keys of ``keys_df``, held in a bounded-size broadcast that is reusable across tables."""

    def __init__(self, keys_df: DataFrame, keys: Sequence[str]):
        key_hash = F.xxhash64(
            *(F.col(name).cast(keys_df.schema[name].dataType) for name in keys)
        )
        bit_positions = (
            F.shiftright(key_hash, 58 - 6 * index).bitwiseAND(63).cast("int")
            for index in range(BITS_PER_KEY)
        )
        bits = (
            F.call_function("shiftleft", F.expr("1L"), position)
            for position in bit_positions
        )
        self._word = F.pmod(key_hash, FILTER_WORDS)
        self._mask = reduce(lambda mask, bit: mask.bitwiseOR(bit), bits)
        self._words = F.broadcast(
            keys_df.groupBy(self._word.alias("_word")).agg(
                F.bit_or(self._mask).alias("_bits")
            )
        )

    def thin(self, df: DataFrame, exempt: Column | bool = False) -> DataFrame:
        """Keep rows that match the filter or are ``exempt``. Follow with an exact join to remove false positives."""
        joined = df.join(self._words, self._word == F.col("_word"), "left")
        return joined.filter(
            (F.col("_bits").bitwiseAND(self._mask) == self._mask) | exempt
        ).drop("_word", "_bits")
