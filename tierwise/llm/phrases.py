"""Exact counts of all frequent phrases, using dynamic itemset counting (Brin et al., SIGMOD 1997).

The corpus is split into a few shards, which are scanned round-robin. Single words are counted from the first step.
A longer phrase is activated as soon as both its subphrases (dropping the first word, and dropping the last) have
reached the threshold. It is then counted for exactly one cycle, so phrases of all lengths share the same scans.

Candidates are never enumerated, since pairing all frequent words would be quadratic. Instead, tasks receive a
fixed-size hash table in which each frequent phrase's cell stores the step at which it became frequent, and they
derive each phrase's activation step from it. A hash collision can activate a phrase earlier than necessary, but
never later, so a high load factor adds counters without affecting the counts.

The counters are stored in a Spark table, which each step merges with its shard's counts and rewrites.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.tasks import (
    to_binary_array,
    to_list_array,
    flatten_bytes,
    map_batches,
    pieces,
    find_in_sorted,
    unique_with_indices,
)
from tierwise.llm.words import GOLDEN_GAMMA, SPACE, Words, mix64
from tierwise.runtime import materialize, session_defaults
from tierwise.sources.files import ScratchSpace

SCAN_BYTES = 4 * 2**20
SEARCH_GROWTH_FACTOR = 8

# Both sets of bytes separate words; phrase delimiters also end a phrase.
WORD_SEPARATORS = b" \t"
PHRASE_DELIMITERS = b".,;:!?\n\v\f\r"

_DELIMITER_BYTE = ord("\n")
_NORMALIZATION_TABLE = bytes(
    (
        SPACE
        if byte in WORD_SEPARATORS
        else _DELIMITER_BYTE if byte in PHRASE_DELIMITERS else byte
    )
    for byte in bytes(range(256)).lower()
)
_COUNTERS_SCHEMA = "key long, n_words byte, activated short, count long"
_PHRASE_TEXT_SCHEMA = "key long, group string, phrase binary"
_FREQUENT, _WANTED = 1, 2

# A step's shuffle files are no longer needed once its counters are written.
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@dataclass(frozen=True)
class PhraseCountConfig:
    """Settings for counting phrases of up to ``max_words`` words that occur at least ``min_count`` times.

    ``shards`` and ``cells`` only affect performance, never the result.

    Attributes:
        shards: Number of steps per cycle. More shards activate phrases sooner, but merge the counters more often.
        cells: Size in bytes of the hash table sent to tasks. Ten or more cells per frequent phrase prune well.
    """

    min_count: int = 100
    max_words: int = 5
    shards: int = 3
    cells: int = 2**25

    def __post_init__(self) -> None:
        if (
            min(self.min_count, self.max_words, self.shards, self.cells) < 1
            or self.max_words * self.shards > 127
        ):
            raise ValueError(
                "All settings must be positive, and a cycle for each length must fit 127 steps."
            )


def frequent_phrases(
    docs: DataFrame, group: Column, counting: PhraseCountConfig = PhraseCountConfig()
) -> DataFrame:
    """Return one row per ``group`` and frequent ``phrase``, with its ``n_words`` and occurrence ``count``.

    ASCII letters are lowercased, words are split on ``WORD_SEPARATORS``, and phrases never span
    ``PHRASE_DELIMITERS``. A phrase's words are joined by spaces, and overlapping occurrences are all counted. The
    empty phrase holds the group's total word count. Texts are never truncated, null text has no words, and duplicate
    rows are counted each time. A null group becomes the empty string, and empty input gives empty output. Only
    ``text`` and the group are read.
    """
    sharded_docs = docs.select(
        F.coalesce(group.cast("string"), F.lit("")).alias("group"),
        "text",
        F.spark_partition_id().alias("part"),
        (F.monotonically_increasing_id() % counting.shards).cast("int").alias("shard"),
    )
    spark = docs.sparkSession
    with (
        ScratchSpace(spark, "phrase-shards") as corpus_store,
        ScratchSpace(spark, "phrase-counters") as counter_store,
    ):
        texts = corpus_store.store(
            sharded_docs, partitionBy="shard", compression="zstd"
        ).withColumn("seed", F.xxhash64("group"))
        with session_defaults(spark, _SHUFFLE_CLEANUP_CONF):
            return _with_phrase_text(
                _count_frequent_phrases(texts, counting, counter_store), texts, counting
            )


def _count_frequent_phrases(
    texts: DataFrame, counting: PhraseCountConfig, counter_store: ScratchSpace
) -> DataFrame:
    """Return frequent phrase counters as ``_COUNTERS_SCHEMA``. Scanning stops one cycle after the last activation."""
    frequent_since = np.zeros(counting.cells, np.uint8)
    counters = None
    step = 0
    end_step = counting.shards
    is_frequent = F.col("count") >= counting.min_count
    while step < end_step:
        count_fn = partial(
            _count_active_phrases, counting, zstandard.compress(frequent_since), step
        )
        shard_counts = map_batches(
            texts.filter(F.col("shard") == step % counting.shards),
            count_fn,
            _COUNTERS_SCHEMA,
        )
        grouped = (
            shard_counts if counters is None else shard_counts.union(counters)
        ).groupBy("key", "n_words", "activated")
        step += 1
        is_active = F.col("activated") + counting.shards > step
        counters = counter_store.replace(
            grouped.agg(F.sum("count").alias("count")).filter(is_frequent | is_active)
        )

        cells = _collect_phrase_cells(
            counters.filter(
                is_frequent & F.col("n_words").between(1, counting.max_words - 1)
            ),
            counting,
        )
        if len(new_cells := cells[frequent_since[cells] == 0]):
            frequent_since[new_cells], end_step = step, step + counting.shards
    return counters


def _with_phrase_text(
    counters: DataFrame, texts: DataFrame, counting: PhraseCountConfig
) -> DataFrame:
    """Resolve each counter's hash key to its group and phrase text.

    A frequent phrase occurs in nearly every task. To limit duplicate output, the corpus is searched in exponentially
    growing ranges of partitions, each time only for the phrases that are still unresolved.
    """
    null_columns = dict.fromkeys(("group", "phrase"), F.lit(None).cast("string"))
    phrases = materialize(counters.withColumns(null_columns))
    cell_states = np.zeros(counting.cells, np.uint8)
    partition_ids = range(1)
    while len(
        cells := _collect_phrase_cells(
            unresolved := phrases.filter("phrase IS NULL"), counting
        )
    ):
        np.minimum(cell_states, _FREQUENT, out=cell_states)[cells] = _WANTED
        texts_to_scan = texts.filter(
            F.col("part").between(partition_ids[0], partition_ids[-1])
        )
        phrase_texts = map_batches(
            texts_to_scan,
            partial(_extract_phrase_text, counting, zstandard.compress(cell_states)),
            _PHRASE_TEXT_SCHEMA,
        ).distinct()
        joined = unresolved.drop(*null_columns).join(
            phrase_texts.withColumn("phrase", F.col("phrase").cast("string")),
            "key",
            "left",
        )
        phrases = materialize(phrases.filter("phrase IS NOT NULL").unionByName(joined))
        partition_ids = range(
            partition_ids.stop, partition_ids.stop * SEARCH_GROWTH_FACTOR
        )
    return phrases.select("group", "phrase", "n_words", "count")


def _collect_phrase_cells(
    counters: DataFrame, counting: PhraseCountConfig
) -> np.ndarray:
    """Return the phrases' cell indices, collected as a bitmap so its size is bounded for any number of phrases."""
    cells = counters.select(
        (F.shiftrightunsigned("key", 1) % counting.cells).alias("cell")
    )
    bits = F.expr("bit_or(shiftleft(1L, int(cell & 63))) AS bits")
    bitmap = cells.groupBy(F.shiftright("cell", 6).alias("word")).agg(bits).toArrow()
    set_bits = np.flatnonzero(
        np.unpackbits(
            bitmap["bits"].to_numpy().astype("<i8").view(np.uint8), bitorder="little"
        )
    )
    return bitmap["word"].to_numpy()[set_bits >> 6] << 6 | set_bits & 63


class _PhraseOccurrences(NamedTuple):
    """Occurrences of activated phrases of one length, with first-word indices (``firsts``) and cell values (``marks``)."""

    n_words: int
    firsts: np.ndarray
    keys: np.ndarray
    activated: np.ndarray
    marks: np.ndarray


class _PhraseScan:
    """Splits a record batch into words and finds the activated phrases in it."""

    def __init__(self, rows: pa.RecordBatch):
        empty, newline = (pa.scalar(value, pa.large_binary()) for value in (b"", b"\n"))
        terminated_texts = pc.binary_join_element_wise(
            rows["text"].cast(empty.type).fill_null(empty), empty, newline
        )
        raw_bytes, text_offsets = flatten_bytes(terminated_texts)
        data = raw_bytes.tobytes().translate(_NORMALIZATION_TABLE) + b" " * 8
        byte_values = np.frombuffer(data, np.uint8)
        is_delimiter = byte_values == _DELIMITER_BYTE
        boundaries = np.flatnonzero(
            np.diff(~is_delimiter & (byte_values != SPACE), prepend=False)
        )
        starts = np.ascontiguousarray(boundaries[::2])
        self.words = Words(
            data,
            starts,
            boundaries[1::2] - starts,
            np.searchsorted(starts, text_offsets),
        )
        self.group_keys = mix64(rows["seed"].to_numpy().view(np.uint64))
        self._edges = boundaries
        self._follows_break = np.zeros(len(starts) + 1, bool)
        self._follows_break[np.searchsorted(starts, np.flatnonzero(is_delimiter))] = (
            True
        )

    def levels(
        self, cell_table: np.ndarray, max_words: int
    ) -> Iterator[_PhraseOccurrences]:
        """Yield occurrences by phrase length. A phrase is activated at the first step where all its subphrases are frequent."""
        start_indices = np.arange(len(self.words.starts))
        keys = np.repeat(self.group_keys, self.words.counts)
        activation_steps = np.zeros(len(start_indices), np.uint8)
        for n_words in range(1, max_words + 1):
            keys = mix64(
                keys * GOLDEN_GAMMA + self.words.hashes[start_indices + n_words - 1]
            )
            cell_values = cell_table.take(
                ((keys >> np.uint64(1)) % np.uint64(len(cell_table))).view(np.int64)
            )
            yield _PhraseOccurrences(
                n_words, start_indices, keys, activation_steps, cell_values
            )
            is_adjacent = (np.diff(start_indices) == 1) & ~self._follows_break[
                start_indices[1:]
            ]
            extendable = np.flatnonzero(
                (cell_values[:-1] > 0) & (cell_values[1:] > 0) & is_adjacent
            )
            ready_steps = np.maximum(cell_values, activation_steps)
            start_indices = start_indices[extendable]
            keys = keys[extendable]
            activation_steps = np.maximum(ready_steps[:-1], ready_steps[1:])[extendable]

    def spelled(self, start_indices: np.ndarray, n_words: int) -> pa.Array:
        words_and_gaps = to_binary_array(
            self.words.data, np.append(self._edges, len(self.words.data))
        )
        phrase_words = words_and_gaps.take(
            2 * (start_indices[:, None] + np.arange(n_words)).ravel()
        )
        return pc.binary_join(
            to_list_array(phrase_words, np.full(len(start_indices), n_words)), b" "
        )


def _iter_scans(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, _PhraseScan]]:
    return (
        (batch[chunk], _PhraseScan(batch[chunk]))
        for batch in batches
        for chunk in pieces(batch["text"], SCAN_BYTES)
    )


def _count_active_phrases(
    counting: PhraseCountConfig,
    compressed_cells: bytes,
    step: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Count the phrases that have not completed their cycle. Counts are pre-aggregated per chunk of text."""

    def build_counter_batch(
        keys: np.ndarray, counts: np.ndarray, n_words: int, activation_step: int
    ) -> pa.RecordBatch:
        constant_columns = {
            "n_words": np.full(len(keys), n_words, np.int8),
            "activated": np.full(len(keys), activation_step, np.int16),
        }
        return pa.record_batch(
            {"key": keys.view(np.int64), **constant_columns, "count": counts}
        )

    frequent_since = np.frombuffer(zstandard.decompress(compressed_cells), np.uint8)
    for _, scan in _iter_scans(batches):
        if step < counting.shards:
            yield build_counter_batch(scan.group_keys, scan.words.counts, 0, 0)
        for level in scan.levels(frequent_since, counting.max_words):
            for activation_step in range(max(step - counting.shards + 1, 0), step + 1):
                if len(keys := level.keys[level.activated == activation_step]):
                    yield build_counter_batch(
                        *np.unique(keys, return_counts=True),
                        level.n_words,
                        activation_step,
                    )


def _extract_phrase_text(
    counting: PhraseCountConfig,
    compressed_cells: bytes,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield each group's empty phrase, and the text of phrases in ``_WANTED`` cells, deduplicated per task."""
    cell_states = np.frombuffer(zstandard.decompress(compressed_cells), np.uint8)
    seen_keys = np.zeros(0, np.uint64)
    for rows, scan in _iter_scans(batches):
        keys, indices, _ = unique_with_indices(scan.group_keys)
        empty_phrases = pa.repeat(pa.scalar(b""), len(keys))
        yield pa.record_batch(
            {
                "key": keys.view(np.int64),
                "group": rows["group"].take(indices),
                "phrase": empty_phrases,
            }
        )
        for level in scan.levels(cell_states, counting.max_words):
            keys, indices, _ = unique_with_indices(
                level.keys[is_wanted := level.marks == _WANTED]
            )
            is_new = find_in_sorted(seen_keys, keys) < 0
            keys = keys[is_new]
            start_indices = level.firsts[is_wanted][indices[is_new]]
            seen_keys = np.sort(np.concatenate([seen_keys, keys]))
            groups = rows["group"].take(scan.words.text_of[start_indices])
            phrases = scan.spelled(start_indices, level.n_words)
            yield pa.record_batch(
                {"key": keys.view(np.int64), "group": groups, "phrase": phrases}
            )
