"""Tests for Hilbert curve indexing and the shard assignment based on it."""

import itertools
import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import assert_rows_equal
from tierwise.llm.sharding import (
    assign_shards,
    hilbert_index,
    compute_shard_bounds,
    write_shards,
)


@pytest.mark.parametrize("dimensions, bits", [(1, 4), (2, 1), (2, 5), (3, 3), (4, 2)])
def test_hilbert_index_is_bijective_and_preserves_locality(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    index = hilbert_index(cells.T, bits)
    ordered_cells = cells[np.argsort(index)]
    assert (
        sorted(index) == list(range(len(cells)))
        and (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()
    )
    assert (
        np.ptp(ordered_cells.reshape(-1, 2**dimensions, dimensions), axis=1) == 1
    ).all()


def collect_and_check_shards(sharded_df):
    """Return each shard's rows in slot order, asserting that slots are contiguous and follow the curve index."""
    rows = sorted(sharded_df.collect(), key=lambda row: (row.shard, row.slot))
    shards = defaultdict(list)
    for row in rows:
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(row)
    assert [row.curve_index for row in rows] == sorted(row.curve_index for row in rows)
    return shards


def test_skewed_grid_has_tight_shard_bounds_in_both_dimensions(spark, tmp_path):
    grid_df = spark.range(1_024).selectExpr(
        "id AS doc_id", "exp(id % 32) AS x", "lpad(id div 32, 2, '0') AS y"
    )
    sharded_df = assign_shards(grid_df, ["x", "y"])
    bounds = compute_shard_bounds(sharded_df, ["x", "y"]).collect()
    assert sum(row.min_x <= math.exp(3) <= row.max_x for row in bounds) == 4
    assert sum(row.min_y <= "20" <= row.max_y for row in bounds) == 4
    write_shards(sharded_df, str(tmp_path / "shards"), rows_per_file=32)
    assert len(list(tmp_path.glob("shards/shard=*/run=*/*.parquet"))) == 32
    assert_rows_equal(
        spark.read.parquet(str(tmp_path / "shards")).select(sharded_df.columns),
        sharded_df.collect(),
    )


@pytest.fixture
def crowded(table):
    """Return a skewed DataFrame: a third of the rows are identical, the rest have random nulls, and two column names risk collisions."""
    rng, sizes = random.Random(6), [None, *range(90)]
    rows = [
        (rng.choice([n, n, None]), rng.choice(["a", "é", None]), rng.choice(sizes))
        for n in range(403)
    ]
    return table(
        "doc_id bigint, row string, size bigint", rows + [(7, "a", 5)] * 200
    ).withColumn("shard", F.lit("old"))


def test_shard_row_counts_are_balanced_regardless_of_partitioning(crowded):
    sharded_df = assign_shards(crowded, ["row", "size"])
    assert (
        sorted(map(len, collect_and_check_shards(sharded_df).values()))
        == [37] * 5 + [38] * 11
    )
    assert_rows_equal(
        assign_shards(crowded.repartition(5), ["row", "size"]), sharded_df.collect()
    )
    assert_rows_equal(
        sharded_df.select("doc_id", "row", "size"), crowded.drop("shard").collect()
    )


def reference_hilbert_index_2d(x, y, side_length):
    """Compute the Hilbert index recursively: visit four quadrants in a U shape, reflecting the first and last."""
    if side_length == 1:
        return 0
    half = side_length // 2
    quadrant = [(0, 0), (0, 1), (1, 1), (1, 0)].index((x // half, y // half))
    x, y = x % half, y % half
    local_coords = {0: (y, x), 3: (half - 1 - y, half - 1 - x)}.get(quadrant, (x, y))
    return quadrant * half**2 + reference_hilbert_index_2d(*local_coords, half)


@pytest.mark.parametrize("law", ["rows", "bytes"])
def test_shard_assignment_matches_global_sort(table, law):
    rng = random.Random(8)
    sources = ["hot"] * 9 + [*"abcdefghijklmnopé", None]
    sizes = [None, *range(900)]
    rows = [(doc_id, rng.choice(sources), rng.choice(sizes)) for doc_id in range(700)]

    def get_rank_bucket(row, column):
        if row[column] is None:
            return 0
        return (
            sum(other[column] is None or other[column] < row[column] for other in rows)
            * 256
            // len(rows)
        )

    weights = [1 if law == "rows" else size or 1 for _, _, size in rows]
    expected = []
    cumulative_weight = 0
    slot_counters = defaultdict(itertools.count)
    for curve_index, doc_id in sorted(
        (
            reference_hilbert_index_2d(
                get_rank_bucket(row, 1), get_rank_bucket(row, 2), 256
            ),
            row[0],
        )
        for row in rows
    ):
        shard = cumulative_weight * 16 // sum(weights)
        expected.append((*rows[doc_id], curve_index, shard, next(slot_counters[shard])))
        cumulative_weight += weights[doc_id]
    docs_df = table("doc_id bigint, source string, size bigint", rows)
    assert_rows_equal(assign_shards(docs_df, ["source", "size"], law=law), expected)


def test_shard_byte_sizes_are_within_one_row_of_mean(crowded):
    shards = collect_and_check_shards(
        assign_shards(crowded, ["row", "size"], shards=5, law="bytes")
    )
    sizes = [sum(row.size or 1 for row in rows) for rows in shards.values()]
    assert len(sizes) == 5 and all(abs(size - sum(sizes) / 5) < 90 for size in sizes)


@pytest.mark.parametrize("count", [0, 3])
def test_fewer_rows_than_shards(table, count):
    sharded_df = assign_shards(
        table("doc_id bigint, lang string", [(n, None) for n in range(count)]), ["lang"]
    )
    assert list(map(len, collect_and_check_shards(sharded_df).values())) == [1] * count
