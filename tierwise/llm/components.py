"""Distributed connected components for graphs of any size."""

from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.llm.skew import join_salted
from tierwise.llm.tasks import map_batches
from tierwise.runtime import materialize

# At Spark's default of 10,000 rows per Arrow batch, a task contracts 500,000 edges at a time.
BATCHES_AT_ONCE = 50


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Map edges (``left``, ``right``) to (``node``, ``component``), where ``component`` is the smallest reachable node.

    That root node has no row of its own. Edges are rewritten, preserving connectivity, until each component is a
    star centered on its root. Path lengths halve in each iteration, so few iterations are needed.
    """
    # Sort so that a task retried after executor loss produces the same batches.
    pairs_df = (
        pairs_df.select("left", "right")
        .hint("rebalance")
        .sortWithinPartitions("left", "right")
    )
    edges_df = materialize(
        map_batches(
            pairs_df, _contract_to_stars_per_batch, "node long, parent long"
        ).distinct()
    )
    while not _is_star_forest(edges_df):
        edges_df = materialize(_shortcut_edges(edges_df))
    return edges_df.withColumnRenamed("parent", "component")


def _contract_to_stars_per_batch(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Contract each group of batches to at most one edge per node, pointing to its smallest locally reachable node."""
    for table in map(pa.Table.from_batches, batched(batches, BATCHES_AT_ONCE)):
        nodes, endpoints = np.unique(
            [table["left"].to_numpy(), table["right"].to_numpy()], return_inverse=True
        )
        left, right = endpoints.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[left] != root[right]).any():
            np.minimum.at(
                root,
                np.maximum(root[left], root[right]),
                np.minimum(root[left], root[right]),
            )
            while (root != root[root]).any():
                root = root[root]
        is_child = nodes[root] != nodes
        yield pa.record_batch(
            {"node": nodes[is_child], "parent": nodes[root][is_child]}
        )


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return true if no node has multiple parents, or both a parent and a child."""
    endpoints_df = edges_df.select(
        F.posexplode(F.array("parent", "node")).alias("is_child", "node")
    )
    degrees_df = endpoints_df.groupBy("node").agg(
        F.max("is_child").alias("is_child"), F.count("*").alias("edges")
    )
    return degrees_df.filter("is_child = 1 AND edges > 1").count() == 0


def _shortcut_edges(edges_df: DataFrame) -> DataFrame:
    """For each edge, connect the minimum neighbours of its endpoints and reparent its node to the smaller one."""
    min_parent_df = edges_df.groupBy("node").agg(F.min("parent").alias("own"))
    with_node_min_df = join_salted(edges_df, min_parent_df, ["node"], ["parent"])
    with_both_mins_df = join_salted(
        with_node_min_df,
        min_parent_df.toDF("parent", "above"),
        ["parent"],
        ["node"],
        "left",
        count_in=edges_df,
    )
    min_neighbours = F.col("own"), F.coalesce("above", "parent")
    reparented_node = F.explode(F.array("node", F.greatest(*min_neighbours)))
    return (
        with_both_mins_df.select(reparented_node, F.least(*min_neighbours))
        .toDF("node", "parent")
        .filter("node != parent")
        .distinct()
    )
