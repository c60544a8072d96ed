"""Exact Jaccard similarity self-join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

Shingles are globally ordered by document frequency, then by hash. Pivots split that order into fragments, which
splits each document's set into one segment per fragment. A pair's overlap is computed separately in each
fragment, and the partial overlaps are summed per pair.

Candidate pairs are pruned only by filters that produce no false negatives:

* The first fragment holds the shingles unique to one document. They cannot overlap, so only their count is
  stored (``private``), and a document with too many of them is excluded from the join.
* Prefix and positional filters: matching sets share a shingle in their prefixes, and enough must follow it in each.
* Bitmap filter: each set has a parity bitmap, and every differing bit implies a shingle that only one set has.

ASCII letters are lowercased and words are split on ASCII whitespace. A text shorter than the shingle size yields
one shingle. A null or blank text yields none and matches nothing. Every input row is a separate document, even
if its id is null or duplicated. Texts are never truncated, and empty input produces empty output. Only the
``doc_id`` and ``text`` columns are read.
"""

import math
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from typing import Any, Self

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tierwise.llm.blocks import BLOCK_BYTES, TextBlocks
from tierwise.llm.components import connected_components
from tierwise.llm.documents import DOCUMENT_KEY, document_key_columns, join_documents
from tierwise.llm.skew import CountedFrame, join_lookup, join_salted
from tierwise.llm.tasks import to_list_array, lengths_to_offsets, sorted_distinct
from tierwise.llm.words import WHITESPACE_SPLIT_TABLE, split_words
from tierwise.runtime import MAX_BROADCAST_ROWS, materialize, get_shuffle_partitions
from tierwise.sources.files import ScratchSpace

PARITY_WORDS = 16
TILE_SETS = 1024
COUNTERS_PER_TEXT_BYTE = 2

_SHINGLE_SETS_SCHEMA = (
    "row long, doc_id long, text_key long, size long, private long, "
    "digest binary, parity array<long>, segments array<array<long>>"
)


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingle size, match threshold and the pivots that partition the global shingle order.

    Each pivot is the inclusive upper bound on document frequency for a fragment. Pivots never affect results.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    pivots: tuple[int, ...] = (2, 4, 16, 256)

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or not 0 < self.threshold <= 1
            or list(self.pivots) != sorted(self.pivots)
        ):
            raise ValueError(
                "Shingles need a word or more, a threshold above 0 and up to 1, and ascending pivots."
            )

    def is_reached(
        self, overlap: Column | np.ndarray, union: Column | np.ndarray
    ) -> Column | np.ndarray:
        """Check ``overlap / union >= threshold`` in integer arithmetic, so pairs exactly at the threshold match."""
        ratio = Fraction(self.threshold).limit_denominator(10**6)
        return overlap * ratio.denominator >= union * ratio.numerator


class JaccardJoin:
    """A similarity self-join over a corpus's shingle sets, which are partitioned into fragments and stored.

    Identical sets, such as those of exact duplicates, are collapsed into one node before the join. Exiting the
    ``with`` block frees the stored sets, so results must be materialized or written inside it.
    """

    def __init__(
        self,
        docs: DataFrame,
        similarity: SimilarityConfig = SimilarityConfig(),
        block_bytes: int = BLOCK_BYTES,
    ):
        self._similarity = similarity
        self._scratch = ScratchSpace(docs.sparkSession, "shingle-sets")
        self._sets = self._scratch.store(
            _build_ordered_sets(docs, similarity, block_bytes)
        )
        self._linkable = self._sets.filter(F.col("digest").isNotNull())
        node_aggs = (
            F.min("row").alias("node"),
            F.min(_dedup_sort_key()).alias("first"),
            F.count("*").alias("copies"),
        )
        self._nodes = CountedFrame.of(self._linkable.groupBy("digest").agg(*node_aggs))
        self._prefixes = CountedFrame.of(self._prefix_entries())

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: Any) -> None:
        self._scratch.free()

    def members(self) -> DataFrame:
        """Return each row's ``doc_id``, ``n_shingles`` and ``set_id`` (the smallest id with the same non-empty set)."""
        return self._per_row(self._nodes.rows).select(
            "doc_id", "n_shingles", F.col("component_id").alias("set_id")
        )

    def links(self) -> DataFrame:
        """Return each matching pair of distinct sets once: ``left_id`` and ``right_id`` (set ids from ``members``),
        ``overlap`` and ``jaccard``. Output is quadratic in the size of a near-duplicate group; ``groups`` avoids this.
        """
        links = self._verify(
            self._open_pairs(self._prefixes.rows.withColumn("component", F.col("node")))
        )
        for side, other_side in (("left", "right"), ("right", "left")):
            id_lookup = self._nodes.rows.select("node", "first.doc_id").toDF(
                side, f"{side}_id"
            )
            links = join_lookup(
                materialize(links), id_lookup, self._nodes.size, [side], [other_side]
            )
        ids = F.array_sort(F.array("left_id", "right_id"))
        return links.select(
            ids[0].alias("left_id"), ids[1].alias("right_id"), "overlap", "jaccard"
        )

    def groups(self) -> DataFrame:
        """Return each row's ``DOCUMENT_KEY``, ``n_shingles``, ``component_id``, ``component_size`` and ``is_first``.

        ``component_id`` is the smallest id in the connected component, or null if all its ids are null. ``is_first``
        flags the document with that id. Each set is first compared with two likely matches, which connects a
        near-duplicate group in linear time. All remaining candidate pairs across components are then verified.
        """

        def with_component(df: DataFrame) -> DataFrame:
            joined = join_lookup(df, components, self._nodes.size, ["node"], how="left")
            return joined.withColumn("component", F.coalesce("component", "node"))

        components = connected_components(self._verify(self._likely_pairs()))
        if (candidates := self._open_pairs(with_component(self._prefixes.rows))).size:
            new_edges = self._verify(candidates).select("left", "right")
            components = connected_components(
                components.toDF("left", "right").unionByName(new_edges)
            )

        nodes = with_component(self._nodes.rows)
        component_stats = nodes.groupBy("component").agg(
            F.min("first").alias("first"), F.sum("copies").alias("copies")
        )
        nodes = nodes.select("digest", "component")
        return self._per_row(
            join_lookup(
                nodes, component_stats, self._nodes.size, ["component"], ["digest"]
            )
        )

    def _per_row(self, groups: DataFrame) -> DataFrame:
        """Join every row on ``digest`` to its group's representative (``first``) and size (``copies``)."""
        rows = self._sets.select("row", *DOCUMENT_KEY, "size", "digest")
        groups = groups.select("digest", "first", "copies")
        joined = join_lookup(
            rows.filter(F.col("digest").isNotNull()),
            groups,
            self._nodes.size,
            ["digest"],
            ["row"],
        )
        singletons = rows.filter(F.col("digest").isNull()).withColumns(
            {"first": _dedup_sort_key(), "copies": F.lit(1)}
        )
        return joined.unionByName(singletons).select(
            *DOCUMENT_KEY,
            F.col("size").alias("n_shingles"),
            F.col("first.doc_id").alias("component_id"),
            F.col("copies").alias("component_size"),
            _dedup_sort_key().eqNullSafe(F.col("first")).alias("is_first"),
        )

    def _sets_of(self, nodes: DataFrame, max_rows: int) -> DataFrame:
        """Return the stored sets for a single-column DataFrame of node ids."""
        return join_lookup(
            self._linkable, nodes.toDF("row"), max_rows, ["row"], how="left_semi"
        )

    def _prefix_entries(self) -> DataFrame:
        """Return each node's prefix shingles; ``rest`` counts the shingles from that position to the end of the set."""
        sets = self._sets_of(self._nodes.rows.select("node"), self._nodes.size)
        prefix_length = (
            F.ceil(F.col("size") * (1 - self._similarity.threshold))
            + 1
            - F.col("private")
        )
        prefix = F.slice(
            F.flatten("segments"), 1, F.greatest(prefix_length, F.lit(0)).cast("int")
        )
        entries = sets.select(
            "row", "size", "private", F.posexplode(prefix).alias("at", "shingle")
        )
        entries = entries.selectExpr(
            "shingle", "row AS node", "size", "size - private - at AS rest"
        )
        return entries.filter(self._similarity.is_reached(F.col("rest"), F.col("size")))

    def _enough_follows(self, left: Column, right: Column) -> Column:
        """Positional filter: check whether two prefix entries would match if all remaining shingles overlapped."""
        max_overlap = F.least(left["rest"], right["rest"])
        return self._similarity.is_reached(
            max_overlap, left["size"] + right["size"] - max_overlap
        )

    def _likely_pairs(self) -> CountedFrame:
        """Pair each node with the hubs of its rarest and its most frequent prefix shingle.

        A shingle's hub is the set in which it has the earliest relative position, i.e. with the least unique text.
        """
        entries, max_rows = self._prefixes
        entry = F.struct(
            (F.col("rest") / F.col("size")).alias("share"), "node", "size", "rest"
        )
        hubs = entries.groupBy("shingle").agg(
            F.max(entry).alias("hub"), F.count("*").alias("crowd")
        )
        joined = join_lookup(
            entries, hubs.filter("crowd > 1"), max_rows // 2, ["shingle"], ["node"]
        )
        joined = joined.filter(
            (F.col("node") != F.col("hub.node"))
            & self._enough_follows(entry, F.col("hub"))
        )
        best_hubs = F.array(F.max_by("hub.node", "rest"), F.max_by("hub.node", "crowd"))
        candidates = joined.groupBy("node").agg(best_hubs.alias("partners"))
        return _distinct_pairs(candidates.select("node", F.explode("partners")))

    def _open_pairs(self, entries: DataFrame) -> CountedFrame:
        """Return all candidate pairs from different components that share a prefix shingle and pass every filter.

        An entry is pruned if it could not match even the best-case set for its shingle. Sets in the shingle's largest
        component are never compared with each other. The other sets are joined with all of the shingle's sets on a
        grid of salted tiles, which spreads a skewed shingle across many tasks.
        """
        bound_aggs = F.max("rest").alias("rest"), F.min("lead").alias("lead")
        with_lead = entries.withColumn("lead", F.col("size") - F.col("rest"))
        component_stats = with_lead.groupBy("shingle", "component").agg(
            F.count("*").alias("sets"), *bound_aggs
        )
        shingle_stats = component_stats.groupBy("shingle").agg(
            F.sum("sets").alias("crowd"),
            F.max(F.struct("sets", "component")).alias("largest"),
            F.struct(*bound_aggs).alias("best"),
        )
        joined = join_lookup(
            entries,
            shingle_stats.filter("crowd > largest.sets"),
            self._prefixes.size // 2,
            ["shingle"],
            ["node"],
        )
        can_match = self._similarity.is_reached(
            F.least("rest", "best.rest"), F.col("size") + F.col("best.lead")
        )
        bitmaps = self._linkable.select(F.col("row").alias("node"), "private", "parity")
        candidates = materialize(joined.filter(can_match).join(bitmaps, "node"))

        is_outside = F.col("component") != F.col("largest.component")
        entry = F.struct(
            "node",
            "component",
            "size",
            "rest",
            "private",
            "parity",
            is_outside.alias("is_outside"),
        )
        grid_rows = F.ceil((F.col("crowd") - F.col("largest.sets")) / TILE_SETS)
        grid_cols = F.ceil(F.col("crowd") / TILE_SETS)
        outside_entries = candidates.filter(is_outside).select(
            "shingle",
            _hash_salt(grid_rows).alias("line"),
            _explode_salts(grid_cols).alias("column"),
            entry.alias("one"),
        )
        all_entries = candidates.select(
            "shingle",
            _explode_salts(grid_rows).alias("line"),
            _hash_salt(grid_cols).alias("column"),
            entry.alias("other"),
        )

        left, right = F.col("one"), F.col("other")
        hamming_distance = sum(
            F.bit_count(left["parity"][i].bitwiseXOR(right["parity"][i]))
            for i in range(PARITY_WORDS)
        )
        min_difference = left["private"] + right["private"] + hamming_distance
        total_size = left["size"] + right["size"]
        is_candidate = (
            (left["component"] != right["component"])
            & (~right["is_outside"] | (left["node"] < right["node"]))
            & self._enough_follows(left, right)
            & self._similarity.is_reached(
                total_size - min_difference, total_size + min_difference
            )
        )
        # Tiles are small but compute-heavy, so set the partition count explicitly instead of leaving it to AQE.
        tile_keys = ["shingle", "line", "column"]
        num_partitions = get_shuffle_partitions(entries.sparkSession)
        joined = outside_entries.repartition(num_partitions, *tile_keys).join(
            all_entries.repartition(num_partitions, *tile_keys).hint("merge"), tile_keys
        )
        return _distinct_pairs(
            joined.filter(is_candidate).select(left["node"], right["node"])
        )

    def _verify(self, pairs: CountedFrame) -> DataFrame:
        """Sum each pair's per-fragment overlaps and keep the pairs that meet the threshold."""
        endpoints = pairs.rows.withColumn("row", F.explode(F.array("left", "right")))
        sets = self._sets_of(endpoints.select("row"), 2 * pairs.size).select(
            "row", "size", "segments"
        )
        joined = join_salted(endpoints, sets, ["row"], ["left", "right"]).repartition(
            "left", "right"
        )
        segments = joined.select(
            "left",
            "right",
            "size",
            F.posexplode("segments").alias("fragment", "segment"),
        )

        fragment_window = Window.partitionBy("left", "right", "fragment").orderBy(
            "size"
        )
        lag_columns = {
            f"their_{name}": F.lag(name).over(fragment_window)
            for name in ("segment", "size")
        }
        segment_pairs = (
            segments.filter(F.size("segment") > 0)
            .withColumns(lag_columns)
            .filter(F.col("their_size").isNotNull())
        )
        partial_overlap = F.size(F.array_intersect("segment", "their_segment"))
        total_size = (F.col("size") + F.col("their_size")).alias("sizes")
        overlaps = segment_pairs.groupBy("left", "right", total_size).agg(
            F.sum(partial_overlap).alias("overlap")
        )
        overlap = F.col("overlap")
        union = F.col("sizes") - F.col("overlap")
        matches = overlaps.filter(self._similarity.is_reached(overlap, union))
        return matches.select(
            "left", "right", "overlap", (overlap / union).alias("jaccard")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate group, preserving all columns.

    Documents with no words match nothing, so they are all retained.
    """
    with JaccardJoin(docs, similarity) as join:
        duplicates = (
            join.groups()
            .filter("component_size > 1")
            .groupBy(*DOCUMENT_KEY, "is_first")
            .count()
        )
        duplicates = CountedFrame.of(duplicates.filter("NOT is_first OR count > 1"))

    def select_join_keys(df: DataFrame) -> DataFrame:
        keys = df.select(*DOCUMENT_KEY)
        return F.broadcast(keys) if duplicates.size <= MAX_BROADCAST_ROWS else keys

    deduplicated = join_documents(docs, select_join_keys(duplicates.rows), "left_anti")
    if (repeated_representatives := duplicates.rows.filter("is_first")).isEmpty():
        return deduplicated
    return deduplicated.union(
        join_documents(
            docs, select_join_keys(repeated_representatives), "left_semi"
        ).dropDuplicates(["doc_id", "text"])
    )


def _dedup_sort_key() -> Column:
    """Return the sort key whose minimum identifies a group's representative. Null ids sort last."""
    return F.struct(F.col("doc_id").isNull().alias("unnamed"), *DOCUMENT_KEY)


def _hash_salt(num_salts: Column) -> Column:
    return F.pmod(F.xxhash64("node"), num_salts)


def _explode_salts(num_salts: Column) -> Column:
    return F.explode(F.sequence(F.lit(0), num_salts - 1))


def _distinct_pairs(pairs: DataFrame) -> CountedFrame:
    ordered_columns = F.least("one", "other").alias("left"), F.greatest(
        "one", "other"
    ).alias("right")
    return CountedFrame.of(
        pairs.toDF("one", "other").select(*ordered_columns).distinct()
    )


def _build_ordered_sets(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Build each document's shingle set, ordered by document frequency.

    Frequencies are keyed by a hash prefix only. The few shingles that collide are overcounted equally in all
    documents, which shifts their position in the global order but does not affect results.
    """
    row_id = F.monotonically_increasing_id().alias("row")
    blocks = TextBlocks.pack(
        docs.select(row_id, *document_key_columns(), "text"), block_bytes
    )
    counter_bytes = math.ceil(
        math.log(COUNTERS_PER_TEXT_BYTE * blocks.text_bytes + 2, 256)
    )
    counter_mask = np.uint64(2**64 - 256 ** (8 - counter_bytes))

    def count_shingles(rows: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        shingles, _, shingle_indices = _build_shingle_sets(
            rows["text"], similarity.shingle_words
        )
        return shingles & counter_mask, np.bincount(shingle_indices)

    return blocks.with_corpus_counts(
        count_shingles, partial(_partition_sets, similarity), _SHINGLE_SETS_SCHEMA
    )


def _build_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct shingle hashes and the sorted distinct (text, shingle) index pairs as two arrays."""
    words = split_words(texts, WHITESPACE_SPLIT_TABLE)
    is_shingle_start = (
        words.remaining >= np.minimum(words.counts, shingle_words)[words.text_of]
    )
    shingles, shingle_indices = np.unique(
        words.gram_hashes(shingle_words)[is_shingle_start], return_inverse=True
    )
    pairs = sorted_distinct(words.text_of[is_shingle_start] << 32 | shingle_indices)
    return shingles, pairs >> 32, pairs & (2**32 - 1)


def _partition_sets(
    similarity: SimilarityConfig, rows: pa.RecordBatch, totals: np.ndarray
) -> pa.Table:
    """Build a block's ``_SHINGLE_SETS_SCHEMA`` rows. Sets that cannot match get a null ``digest`` and no shingles."""
    shingles, text_indices, shingle_indices = _build_shingle_sets(
        rows["text"], similarity.shingle_words
    )
    hashes, doc_freq = shingles[shingle_indices], totals[shingle_indices]
    set_sizes = np.bincount(text_indices, minlength=len(rows))
    private_counts = np.bincount(text_indices[doc_freq == 1], minlength=len(rows))
    can_match = (set_sizes > 0) & similarity.is_reached(
        set_sizes - private_counts, set_sizes
    )
    offsets = lengths_to_offsets(set_sizes)
    digests = [
        xxhash.xxh3_128_digest(hashes[start:end]) if is_eligible else None
        for is_eligible, start, end in zip(
            can_match, offsets[:-1], offsets[1:], strict=True
        )
    ]

    shared_indices = np.flatnonzero(can_match[text_indices] & (doc_freq > 1))
    shared_indices = shared_indices[
        np.lexsort((doc_freq[shared_indices], text_indices[shared_indices]))
    ]
    hashes, text_indices, num_fragments = (
        hashes[shared_indices],
        text_indices[shared_indices],
        len(similarity.pivots) + 1,
    )
    segment_indices = text_indices * num_fragments + np.searchsorted(
        similarity.pivots, doc_freq[shared_indices]
    )
    segments = to_list_array(
        hashes.view(np.int64),
        np.bincount(segment_indices, minlength=len(rows) * num_fragments),
    )

    word_indices, bit_indices = np.divmod(
        (hashes % np.uint64(64 * PARITY_WORDS)).astype(np.int64), 64
    )
    parity = np.zeros(len(rows) * PARITY_WORDS, np.int64)
    np.bitwise_xor.at(
        parity, text_indices * PARITY_WORDS + word_indices, np.int64(1) << bit_indices
    )
    return pa.table(
        {
            **{name: rows[name] for name in ("row", *DOCUMENT_KEY)},
            "size": set_sizes,
            "private": private_counts,
            "digest": pa.array(digests, pa.binary()),
            "parity": to_list_array(parity, np.full(len(rows), PARITY_WORDS)),
            "segments": to_list_array(segments, np.full(len(rows), num_fragments)),
        }
    )
