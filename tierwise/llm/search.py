"""Exact top-k inner product search using tiled matrix multiplication.

Queries are hash-partitioned into tiles and vectors into shards. Each task multiplies one tile by one shard and
selects each query's top k without a full sort. The per-shard lists are then merged by tree aggregation, which
bounds the number of lists a task holds per query. Nothing is broadcast, so both sides may be large.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.llm.tasks import to_list_array, add_package_to_worker_path
from tierwise.runtime import get_shuffle_partitions

TILE_COMPONENTS = 2**21
MAX_SCORES_PER_BATCH = 2**21
MERGE_FAN_IN = 64
INT64_MAX = 2**63 - 1

_EXCLUDED_SCORE = -(2**63)
_TOP_K_SCHEMA = "query_id long, query_key long, branch long, best array<struct<loss: long, vec_id: long>>"


def quantize(embedding: Column, scale: int = 1024) -> Column:
    """Return ``floor(scale * x)`` per component, clamped to int64, or null if any is null, NaN or infinite."""
    is_finite = F.forall(
        embedding,
        lambda value: value.isNotNull() & (F.abs(value.cast("double")) < math.inf),
    )
    return F.when(
        is_finite,
        F.transform(embedding, lambda value: F.floor(value.cast("double") * scale)),
    )


def top_k_inner_products(
    queries: DataFrame,
    vectors: DataFrame,
    k: int = 10,
    tile_components: int = TILE_COMPONENTS,
    fan_in: int = MERGE_FAN_IN,
) -> DataFrame:
    """Return each query's top ``k`` vectors (all, if fewer) as ``query_id``, ``rank``, ``vec_id``, ``score``.

    Both inputs need ``vec_id`` and ``vector``, an integer array; other columns are ignored. Rows with a null in
    either are dropped. Ties are broken by the smaller id, and a query never matches its own id. Queries are
    deduplicated, while a duplicate vector is returned once per occurrence. Shorter vectors are zero-padded. Scores
    are exact, except that those overflowing 64 bits are clamped to plus or minus ``INT64_MAX``. A very long vector is
    not truncated and does not increase the memory used by the others. If either input is empty, so is the result.
    """
    if k < 1 or fan_in < 2:
        raise ValueError("k must be 1 or more, and fan_in 2 or more.")
    spark = vectors.sparkSession
    add_package_to_worker_path(spark)
    queries = _filter_valid_vectors(queries)
    vectors = _filter_valid_vectors(vectors)
    num_tiles = _compute_num_partitions(queries, tile_components)
    num_shards = max(
        _compute_num_partitions(vectors, tile_components),
        math.ceil(get_shuffle_partitions(spark) / num_tiles),
    )

    row_hash = F.xxhash64("vec_id", "vector")
    tiled_queries = queries.distinct().withColumns(
        {"query_key": row_hash, "tile": F.pmod(row_hash, num_tiles)}
    )
    sharded_vectors = (
        vectors.groupBy("vec_id", "vector")
        .count()
        .withColumn("shard", F.pmod(row_hash, num_shards))
    )
    top_k_lists = (
        tiled_queries.withColumn("shard", _explode_partition_ids(num_shards))
        .groupBy("tile", "shard")
        .cogroup(
            sharded_vectors.withColumn(
                "tile", _explode_partition_ids(num_tiles)
            ).groupBy("tile", "shard")
        )
        .applyInArrow(partial(_search_tile, k), _TOP_K_SCHEMA)
    )
    merged_top_k = F.slice(F.sort_array(F.flatten(F.collect_list("best"))), 1, k).alias(
        "best"
    )
    while num_shards > 1:
        num_shards = math.ceil(num_shards / fan_in)
        top_k_lists = top_k_lists.groupBy(
            "query_id", "query_key", (F.col("branch") % num_shards).alias("branch")
        ).agg(merged_top_k)
    return top_k_lists.select(
        "query_id", F.posexplode("best").alias("place", "hit")
    ).select(
        "query_id",
        (F.col("place") + 1).alias("rank"),
        "hit.vec_id",
        (-F.col("hit.loss")).alias("score"),
    )


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    df = df.select(F.col("vec_id").cast("long"), F.col("vector").cast("array<long>"))
    return df.filter(
        F.col("vec_id").isNotNull()
        & F.forall("vector", lambda value: value.isNotNull())
    )


def _compute_num_partitions(df: DataFrame, tile_components: int) -> int:
    """Return the number of partitions needed for about ``tile_components`` vector components each."""
    total_components = df.agg(F.sum(F.size("vector") + 1)).first()[0] or 1
    return math.ceil(total_components / tile_components)


def _explode_partition_ids(num_partitions: int) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.lit(num_partitions - 1)))


def _search_tile(k: int, tile: pa.Table, shard: pa.Table) -> pa.Table:
    """Return each query's top ``k`` in this shard as (``loss``, ``vec_id``). Loss is the negated score, so the best sorts first."""
    shard = shard.take(
        np.repeat(np.arange(len(shard)), np.minimum(shard["count"].to_numpy(), k))
    ).sort_by("vec_id")
    tile = (
        tile.take(pc.sort_indices(pc.list_value_length(tile["vector"])))
        if len(shard)
        else tile[:0]
    )
    query_ids = tile["vec_id"].to_numpy()
    vector_ids = shard["vec_id"].to_numpy()
    dtype = _select_exact_dtype(tile["vector"], shard["vector"])
    candidates = list(_iter_padded_matrices(shard["vector"], dtype, len(shard)))

    results = [np.zeros((3, 0), np.int64)]
    for query_indices, queries in _iter_padded_matrices(
        tile["vector"], dtype, MAX_SCORES_PER_BATCH // (len(shard) + 1) + 1
    ):
        scores = np.empty((len(query_indices), len(shard)), np.int64)
        for vector_indices, vectors in candidates:
            width = min(queries.shape[1], vectors.shape[1])
            products = queries[:, :width] @ vectors[:, :width].T
            scores[:, vector_indices] = (
                products.clip(-INT64_MAX, INT64_MAX) if dtype is object else products
            )
        scores[query_ids[query_indices, None] == vector_ids] = _EXCLUDED_SCORE
        rows, columns = _top_k_indices(scores, k)
        results.append(
            np.stack([query_indices[rows], -scores[rows, columns], vector_ids[columns]])
        )
    rows, losses, neighbor_ids = np.concatenate(results, axis=1)
    entries = pa.StructArray.from_arrays([losses, neighbor_ids], ["loss", "vec_id"])
    top_k = to_list_array(entries, np.bincount(rows, minlength=len(tile)))
    return pa.table(
        {
            "query_id": tile["vec_id"],
            "query_key": tile["query_key"],
            "branch": tile["shard"],
            "best": top_k,
        }
    )


def _select_exact_dtype(*operands: pa.ChunkedArray) -> type:
    """Return the fastest dtype in which all inner products between the operands' vectors are exact."""
    bound = min(
        pc.max(pc.list_value_length(operand)).as_py() or 0 for operand in operands
    )
    for operand in operands:
        bound *= max(
            abs(extreme or 0)
            for extreme in pc.min_max(pc.list_flatten(operand)).as_py().values()
        )
    return np.float64 if bound < 2**53 else np.int64 if bound <= INT64_MAX else object


def _iter_padded_matrices(
    vectors: pa.ChunkedArray, dtype: type, max_rows: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield (indices, zero-padded matrix) batches bucketed by length, shortest first. Padding at most doubles a vector."""
    vectors = vectors.combine_chunks()
    lengths = pc.list_value_length(vectors).to_numpy()
    _, length_buckets = np.frexp(lengths)
    for bucket in np.unique(length_buckets):
        bucket_indices = np.flatnonzero(length_buckets == bucket)
        for indices in np.split(
            bucket_indices, range(max_rows, len(bucket_indices), max_rows)
        ):
            value_mask = np.arange(lengths[indices].max()) < lengths[indices, None]
            matrix = np.zeros(value_mask.shape, np.int64)
            matrix[value_mask] = vectors.take(indices).flatten().to_numpy()
            yield indices, matrix.astype(dtype)


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's top ``k`` scores, breaking ties by lowest column index."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, [-k]]
    is_above = scores > threshold
    is_tied = (scores == threshold) & (threshold != _EXCLUDED_SCORE)
    remaining_slots = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(
        is_above
        | (is_tied & (is_tied.cumsum(axis=1, dtype=np.int32) <= remaining_slots))
    )
