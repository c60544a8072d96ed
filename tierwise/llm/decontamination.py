"""Detect benchmark contamination in training documents with winnowing (Schleimer, Wilkerson and Aiken, SIGMOD 2003).

Both the corpus and the benchmark are fingerprinted with the minimum k-gram hash of each sliding window of words.
Identical windows select the same k-gram, so joining on fingerprints finds every shared window. Each fingerprint
stores its surrounding words and is expanded in both directions into every window that could have produced it.
A match requires one of these windows to be identical on both sides. Benchmark windows are deduplicated before
the join, and item ids are attached afterwards.

The corpus is scanned once and its text is never shuffled. A fixed-size Bloom filter prunes corpus fingerprints
that do not occur in the benchmark.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.documents import DOCUMENT_KEY, document_key_columns, join_documents
from tierwise.llm.skew import CountedFrame, join_lookup, join_salted
from tierwise.llm.spans import merge_spans
from tierwise.llm.tasks import to_list_array, map_batches, map_text_chunks, pieces
from tierwise.llm.words import PUNCTUATION_SPLIT_TABLE, Words, split_words
from tierwise.runtime import MAX_BROADCAST_ROWS, materialize

FILTER_WORDS = 2**21

_FINGERPRINTS = (
    "n_words long, "
    "fingerprints array<struct<hash: long, window: long, at: long, before: array<long>, after: array<long>>>"
)


@dataclass(frozen=True)
class WinnowingConfig:
    """Window and k-gram sizes for winnowing.

    A window is ``window_words`` consecutive words of a benchmark item, or the whole item if it is shorter.
    ``gram_words`` is the length of the hashed k-grams. It trades fingerprint count against false-positive
    candidates and does not affect the results.
    """

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self) -> None:
        if min(self.window_words, self.gram_words) < 1:
            raise ValueError("Windows and k-grams need a word or more.")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Return ``DOCUMENT_KEY``, ``n_words``, ``n_hit``, ``spans`` and ``item_ids`` for each row of ``docs``.

    ``spans`` holds the merged word ranges that match a benchmark window (``end`` is exclusive), and ``n_hit``
    is the number of words they cover. ``item_ids`` lists the matching benchmark items in sorted order.

    Tokenization lowercases A-Z and splits on non-alphanumeric ASCII characters. Null text has no words, and
    texts are never truncated. Duplicate documents produce identical rows, and duplicate items count once. Items
    with a null id still match but are omitted from ``item_ids``. Empty ``docs`` returns no rows, and an empty
    benchmark produces no matches. Only ``doc_id``, ``item_id`` and ``text`` are read.
    """
    benchmark_windows = _build_benchmark_windows(benchmark, winnowing)
    fingerprinted_docs = materialize(_scan(docs, benchmark_windows.rows, winnowing))
    window_keys = F.array_sort(F.collect_set("window_key")).alias("windows")
    matches = _hits(fingerprinted_docs, benchmark_windows, winnowing)
    doc_matches = matches.groupBy("row").agg(
        merge_spans(F.collect_set("span")).alias("spans"), window_keys
    )
    doc_matches = materialize(
        doc_matches.withColumn("signature", F.xxhash64("windows"))
    )

    # Documents that match the same windows match the same items, so collect item ids once per signature.
    signature_windows = doc_matches.select(
        "signature", F.explode("windows").alias("window_key")
    ).distinct()
    matched_items = join_salted(
        signature_windows,
        benchmark_windows.rows.select("window_key", "item_id").distinct(),
        ["window_key"],
        ["signature"],
    )
    items_by_signature = matched_items.groupBy("signature").agg(
        F.array_sort(F.collect_set("item_id")).alias("item_ids")
    )

    spans = F.coalesce("spans", F.array())
    return fingerprinted_docs.join(
        join_salted(doc_matches, items_by_signature, ["signature"], ["row"]),
        "row",
        "left",
    ).select(
        *DOCUMENT_KEY,
        "n_words",
        F.aggregate(
            spans, F.lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ).alias("n_hit"),
        spans.alias("spans"),
        F.coalesce("item_ids", F.array()).alias("item_ids"),
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingConfig = WinnowingConfig(),
) -> DataFrame:
    """Drop documents that contain any benchmark window, preserving the input columns."""
    benchmark_windows = _build_benchmark_windows(benchmark, winnowing)
    candidates = materialize(
        _scan(docs, benchmark_windows.rows, winnowing).filter(
            F.size("fingerprints") > 0
        )
    )
    contaminated_keys, key_count = CountedFrame.of(
        _hits(candidates, benchmark_windows, winnowing).select(*DOCUMENT_KEY).distinct()
    )
    return join_documents(
        docs,
        (
            F.broadcast(contaminated_keys)
            if key_count <= MAX_BROADCAST_ROWS
            else contaminated_keys
        ),
        "left_anti",
    )


def winnow(
    words: Words, window_size: int, gram_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and hashes of the minimum-hash k-grams across windows, taking the rightmost on ties."""
    gram_words = min(gram_words, window_size)
    gram_hashes = words.gram_hashes(gram_words)
    num_windows = max(len(words.starts) - window_size + 1, 0)
    min_hashes = gram_hashes[:num_windows].copy()
    min_offsets = np.zeros(num_windows, np.int32)
    for offset in range(1, window_size - gram_words + 1):
        np.minimum(
            min_hashes, gram_hashes[offset : offset + num_windows], out=min_hashes
        )
        np.maximum(
            min_offsets,
            (min_hashes == gram_hashes[offset : offset + num_windows])
            * np.int32(offset),
            out=min_offsets,
        )
    positions = (np.arange(num_windows) + min_offsets)[
        words.remaining[:num_windows] >= window_size
    ]
    positions = positions[np.diff(positions, prepend=-1) > 0]
    return positions, gram_hashes[positions].view(np.int64)


def _build_benchmark_windows(
    benchmark: DataFrame, winnowing: WinnowingConfig
) -> CountedFrame:
    """Fingerprint each benchmark item and expand the fingerprints into windows."""
    schema = f"item_id {benchmark.schema['item_id'].dataType.simpleString()}, {_FINGERPRINTS}"
    items = map_text_chunks(
        benchmark.select("item_id", "text"),
        partial(_fingerprint_items, winnowing),
        schema,
    )
    return CountedFrame.of(
        _expand_fingerprints(items, winnowing).select(
            "item_id", "hash", "window", "window_key"
        )
    )


def _scan(
    docs: DataFrame, benchmark_windows: DataFrame, winnowing: WinnowingConfig
) -> DataFrame:
    """Return each document's ``row`` id, key, word count and the fingerprints that pass the Bloom filter."""
    window_sizes = sorted(
        row.window for row in benchmark_windows.select("window").distinct().collect()
    )
    compressed_filter = zstandard.compress(_build_bloom_filter(benchmark_windows))

    def fingerprint_documents(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        bloom_filter = np.frombuffer(zstandard.decompress(compressed_filter), np.int64)
        for chunk in (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in pieces(batch["text"])
        ):
            words = split_words(chunk["text"], PUNCTUATION_SPLIT_TABLE)
            fingerprint_groups = []
            for window_size in window_sizes:
                positions, hashes = winnow(words, window_size, winnowing.gram_words)
                word_index, bit_index = np.divmod(hashes % (64 * len(bloom_filter)), 64)
                is_candidate = (bloom_filter[word_index] >> bit_index) & 1 == 1
                fingerprint_groups.append(
                    (window_size, positions[is_candidate], hashes[is_candidate])
                )
            yield _with_fingerprint_context(
                chunk, words, fingerprint_groups, winnowing, edge=0
            )

    keyed_docs = docs.select(
        F.monotonically_increasing_id().alias("row"), *document_key_columns(), "text"
    )
    return map_batches(
        keyed_docs,
        fingerprint_documents,
        f"row long, doc_id long, text_key long, {_FINGERPRINTS}",
    )


def _fingerprint_items(
    winnowing: WinnowingConfig, items: pa.RecordBatch
) -> pa.RecordBatch:
    words = split_words(items["text"], PUNCTUATION_SPLIT_TABLE)
    window_sizes = np.minimum(words.counts, winnowing.window_words)[words.text_of]
    fingerprint_groups = []
    for window_size in np.unique(window_sizes).tolist():
        positions, hashes = winnow(words, window_size, winnowing.gram_words)
        fingerprint_groups.append(
            (
                window_size,
                positions[window_sizes[positions] == window_size],
                hashes[window_sizes[positions] == window_size],
            )
        )
    return _with_fingerprint_context(
        items, words, fingerprint_groups, winnowing, edge=1
    )


def _with_fingerprint_context(
    rows: pa.RecordBatch,
    words: Words,
    fingerprint_groups: Sequence[tuple[int, np.ndarray, np.ndarray]],
    winnowing: WinnowingConfig,
    edge: int,
) -> pa.RecordBatch:
    """Replace ``text`` with the ``_FINGERPRINTS`` columns, built from (window size, positions, hashes) tuples.

    ``after`` holds the word hashes from the start of the k-gram onward, and ``before`` holds the preceding ones,
    nearest first. Out-of-bounds positions are padded with ``edge``. The corpus and the benchmark use different
    padding values, so windows that cross a text boundary never match.
    """
    group_arrays = [
        np.stack([np.full(len(positions), window_size), positions, hashes])
        for window_size, positions, hashes in fingerprint_groups
    ]
    combined = np.concatenate([np.zeros((3, 0), np.int64), *group_arrays], axis=1)
    window_sizes, positions, hashes = combined[
        :, np.argsort(combined[1], kind="stable")
    ]
    text_indices = words.text_of[positions]
    text_starts = words.offsets[text_indices]
    text_ends = words.offsets[text_indices + 1]

    def gather_context(offsets: np.ndarray) -> pa.ListArray:
        indices = positions[:, None] + offsets
        in_bounds = (indices >= text_starts[:, None]) & (indices < text_ends[:, None])
        values = np.where(
            in_bounds, words.hashes.view(np.int64)[indices * in_bounds], edge
        )
        return to_list_array(values.ravel(), np.full(len(positions), len(offsets)))

    before = gather_context(
        -1 - np.arange(max(winnowing.window_words - winnowing.gram_words, 0))
    )
    fields = [
        hashes,
        window_sizes,
        positions - text_starts,
        before,
        gather_context(np.arange(winnowing.window_words)),
    ]
    fingerprints = pa.StructArray.from_arrays(
        fields, ["hash", "window", "at", "before", "after"]
    )
    per_text = to_list_array(
        fingerprints, np.bincount(text_indices, minlength=len(rows))
    )
    return (
        rows.drop_columns("text")
        .append_column("n_words", words.counts)
        .append_column("fingerprints", per_text)
    )


def _build_bloom_filter(benchmark_windows: DataFrame) -> np.ndarray:
    """Build a Bloom filter with one bit per benchmark fingerprint, collecting at most ``FILTER_WORDS`` rows."""
    word_index = F.shiftright(F.pmod("hash", F.lit(64 * FILTER_WORDS)), 6).alias("word")
    nonzero_words = (
        benchmark_windows.groupBy(word_index)
        .agg(F.expr("bit_or(shiftleft(1L, int(hash & 63))) AS bits"))
        .toArrow()
    )
    bloom_filter = np.zeros(FILTER_WORDS, np.int64)
    bloom_filter[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return bloom_filter


def _expand_fingerprints(df: DataFrame, winnowing: WinnowingConfig) -> DataFrame:
    """Explode each fingerprint into one row per enclosing window, with its ``span`` and ``window_key`` hash."""
    window_size = F.col("window")
    lookback = F.col("reach")
    lookbacks = F.sequence(
        F.lit(0), F.greatest(window_size - winnowing.gram_words, F.lit(0)).cast("int")
    )
    word_hashes = F.concat(
        F.reverse(F.slice("before", 1, lookback)),
        F.slice("after", 1, (window_size - lookback).cast("int")),
    )
    span = F.struct(
        (F.col("at") - lookback).alias("start"),
        (F.col("at") - lookback + window_size).alias("end"),
    )
    fingerprints = df.select("*", F.inline("fingerprints")).drop("fingerprints")
    exploded = fingerprints.withColumn("reach", F.explode(lookbacks))
    return exploded.withColumns({"window_key": F.xxhash64(word_hashes), "span": span})


def _hits(
    fingerprinted_docs: DataFrame,
    benchmark_windows: CountedFrame,
    winnowing: WinnowingConfig,
) -> DataFrame:
    """Return the expanded document fingerprints that match a benchmark window."""
    join_keys = ["hash", "window_key"]
    return join_lookup(
        _expand_fingerprints(fingerprinted_docs, winnowing),
        benchmark_windows.rows.select(*join_keys).distinct(),
        benchmark_windows.size,
        join_keys,
        ["row", "at"],
    )
