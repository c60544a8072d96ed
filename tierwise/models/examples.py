"""Training data for any number of models, binned and packed into blocks that can be scanned hundreds of times.

Numeric values are binned by range and categorical values by hashing their string value. This avoids building,
joining or broadcasting a dictionary, and supports features of any cardinality.
"""

import math
import pickle
import sys
from collections import defaultdict
from collections.abc import Collection, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tierwise.models.settings import Boosting
from tierwise.operators.features import is_categorical, numeric_value, raw_value
from tierwise.runtime import (
    WIDE_FRAME_SETTINGS,
    broadcast_if_small,
    add_package_to_worker_path,
    create_literal_df,
    materialize,
    session_defaults,
)

# Blocks grow beyond the minimum size only once there is one per core.
MIN_BLOCK_ROWS = 16_384
BLOCK_ROWS = 65_536
BLOCKS_PER_TASK = 128

MISSING_BIN = 0

# No value is below the lowest edge, so a split there separates missing from non-missing values.
LOWEST_EDGE = -sys.float_info.max


class TrainingNode(NamedTuple):
    """A tree node during training. It is a leaf predicting ``value`` until ``feature`` and ``left_bins`` are set."""

    gradient: float
    hessian: float
    value: float
    feature: int | None = None
    gain: float | None = None
    left_bins: np.ndarray | None = None


Tree = dict[int, TrainingNode]


@dataclass(frozen=True)
class Block:
    """A dictionary-encoded batch of rows for one model.

    For each feature, ``bins`` lists the distinct bins and ``codes`` holds each row's index into that list.
    ``draws`` maps the salt of each upcoming tree to a bitmask of the rows sampled for that tree.
    """

    labels: np.ndarray
    margins: np.ndarray
    bins: Mapping[int, np.ndarray]
    codes: Mapping[int, np.ndarray]
    draws: Mapping[int, bytes]

    def take(self, rows: np.ndarray) -> Self:
        """Return a block with the rows at the given indices, dropping the sample masks."""
        codes = {
            feature: feature_codes.take(rows)
            for feature, feature_codes in self.codes.items()
        }
        return replace(
            self,
            labels=self.labels.take(rows),
            margins=self.margins.take(rows),
            codes=codes,
            draws={},
        )

    def route(self, tree: Tree) -> np.ndarray:
        """Return the node number of the leaf that each row reaches."""
        dtype = np.min_scalar_type(max(tree)).type
        return (
            self._leaves_below(tree, 1, dtype)
            if len(tree) > 1
            else np.ones(len(self.labels), dtype)
        )

    def _leaves_below(
        self, tree: Tree, node_no: int, dtype: type[np.unsignedinteger]
    ) -> np.ndarray:
        """Return each row's leaf starting from ``node_no``. Unsigned wraparound in the difference cancels in the sum."""
        if (node := tree[node_no]).feature is None:
            return dtype(node_no)
        left, right = (
            self._leaves_below(tree, 2 * node_no + side, dtype) for side in (0, 1)
        )
        goes_right = self._goes_right(node).view(np.uint8)
        return left + (
            goes_right * (right - left) if left.ndim or right.ndim else goes_right
        )

    def _goes_right(self, node: TrainingNode) -> np.ndarray:
        """Return a mask of the rows that go right.

        The left bins of a threshold split are contiguous, which allows a range check that is much faster than a lookup.
        """
        bins = self.bins[node.feature]
        codes = self.codes[node.feature]
        min_bin = node.left_bins.item(0)
        max_bin = node.left_bins.item(-1)
        if max_bin - min_bin < len(node.left_bins):
            start = int(bins.searchsorted(min_bin))
            end = int(bins.searchsorted(max_bin, "right"))
            return (codes - start if start else codes) >= end - start
        return (
            node.left_bins.take(node.left_bins.searchsorted(bins), mode="clip") != bins
        ).take(codes)

    def leaf_values(self, tree: Tree) -> np.ndarray:
        values = np.zeros(max(tree) + 1)
        values[list(tree)] = [node.value for node in tree.values()]
        return values.take(self.route(tree))

    def margins_after(self, trees: Iterable[Tree]) -> np.ndarray:
        """Return each row's log odds after adding the given trees to the stored margins."""
        margins = self.margins.copy()
        for tree in trees:
            margins += self.leaf_values(tree)
        return margins


class TrainingDataset:
    """Labelled rows for a set of models, materialized once to shared storage.

    Models and features are identified by index. ``features`` lists each model's inputs, and ``model`` gives each
    row's index into it; rows with a null ``model`` are dropped. ``names`` lists the numeric features, followed by
    the categorical features starting at index ``first_category``.
    """

    def __init__(
        self,
        rows: DataFrame,
        model: Column,
        features: Sequence[Sequence[str]],
        keys: Sequence[str],
    ):
        fields = [rows.schema[name] for name in sorted(set().union(*features))]
        numeric = [field for field in fields if not is_categorical(field)]
        categorical = [field for field in fields if is_categorical(field)]
        self.names = [field.name for field in numeric + categorical]
        self.first_category = len(numeric)
        index_by_name = {name: index for index, name in enumerate(self.names)}
        self.features = [sorted(map(index_by_name.get, names)) for names in features]

        # Adding 0.0 normalizes -0.0 so that both zeros fall in the same bin.
        numeric_values = F.array(
            *(numeric_value(field) + 0.0 for field in numeric)
        ).cast("array<double>")
        examples_df = rows.select(
            model.alias("model"),
            (
                F.col("is_holdout") if "is_holdout" in rows.columns else F.lit(False)
            ).alias("is_holdout"),
            (F.col("y") == 1).alias("label"),
            F.xxhash64(*keys).alias("ticket"),
            F.monotonically_increasing_id().alias("row"),
            numeric_values.alias("numbers"),
            F.array(*map(raw_value, categorical))
            .cast("array<string>")
            .alias("categories"),
        )
        with session_defaults(rows.sparkSession, WIDE_FRAME_SETTINGS):
            self._rows = materialize(
                examples_df.filter("model IS NOT NULL AND label IS NOT NULL")
            )
        counts = (
            self._rows.groupBy("model", "is_holdout")
            .agg(F.count("*"), F.count_if("label"))
            .collect()
        )
        self._sizes = defaultdict(
            int, {(model, is_holdout): size for model, is_holdout, size, _ in counts}
        )
        self._mixed = {
            (model, is_holdout)
            for model, is_holdout, size, positives in counts
            if 0 < positives < size
        }

    def has_both_classes(self, model: int, is_holdout: bool) -> bool:
        return (model, is_holdout) in self._mixed

    def edges(self, boosting: Boosting) -> dict[tuple[int, int], list[float]]:
        """Compute the lower bin edges for each model and numeric feature, starting at bin 1.

        Low-cardinality features get one bin per value. Otherwise each value's weight is capped at one bin's share
        of the rows, so that a feature which is mostly 0 still has bins left for its other values.
        """
        sizes = [
            max(self._sizes[model, False], 1) for model in range(len(self.features))
        ]
        sample_df = self._rows.filter(
            ~F.col("is_holdout")
            & (F.pmod("ticket", _lookup_by_model(sizes)) < boosting.edge_rows)
        )
        values_df = sample_df.select(
            "model", F.posexplode("numbers").alias("feature", "value")
        ).dropna()

        feature_window = Window.partitionBy("model", "feature")
        max_bins = boosting.bins
        rows_per_bin = F.ceil(F.sum("count").over(feature_window) / max_bins)
        weight = F.when(F.count("*").over(feature_window) <= max_bins, 1).otherwise(
            F.least("count", rows_per_bin)
        )
        preceding_weight = F.sum("weight").over(
            feature_window.orderBy("value")
        ) - F.col("weight")
        edges_df = (
            values_df.groupBy("model", "feature", "value")
            .count()
            .withColumn("weight", weight)
            .withColumn(
                "bin",
                F.floor(
                    preceding_weight * max_bins / F.sum("weight").over(feature_window)
                ),
            )
            .groupBy("model", "feature", "bin")
            .agg(F.min("value").alias("edge"))
        )
        edge_lists = (
            edges_df.groupBy("model", "feature")
            .agg(F.sort_array(F.collect_list("edge")))
            .collect()
        )
        return {
            (model, feature): [LOWEST_EDGE, *edges[1:]]
            for model, feature, edges in edge_lists
        }

    def blocks(self, edges: Mapping[tuple[int, int], Sequence[float]]) -> DataFrame:
        """Return one row per pickled ``block``, with its ``model``, ``is_holdout``, ``n_rows`` and hashed ``bins``.

        The row key hashes are stored in a separate ``tickets`` column so that a pass can skip reading them.
        The partition count scales with the row count. Each partition holds consecutive blocks, which mostly belong
        to one model.
        """
        spark = self._rows.sparkSession
        models = range(len(self.features))
        cores = spark.sparkContext.defaultParallelism
        block_counts = {}
        for is_holdout in (False, True):
            sizes = [self._sizes[model, is_holdout] for model in models]
            target_blocks = cores * math.ceil(max(sum(sizes), 1) / (cores * BLOCK_ROWS))
            rows_per_block = max(
                math.ceil(sum(sizes) / target_blocks), min(MIN_BLOCK_ROWS, BLOCK_ROWS)
            )
            block_counts[is_holdout] = [
                math.ceil(size / rows_per_block) for size in sizes
            ]
        num_partitions = task_count(spark, sum(block_counts[False]))

        def block_position(is_holdout: bool) -> Column:
            offset = _lookup_by_model(
                list(accumulate(block_counts[is_holdout], initial=0))
            )
            return (
                offset
                + F.pmod(F.xxhash64("row"), _lookup_by_model(block_counts[is_holdout]))
                + 0.5
            ) / max(sum(block_counts[is_holdout]), 1)

        assigned_df = self._rows.withColumns(
            {
                "place": F.when(F.col("is_holdout"), block_position(True)).otherwise(
                    block_position(False)
                ),
                "categories": F.transform("categories", _category_bin),
            }
        )
        features = self.features
        first_category = self.first_category

        def pack(rows: pa.Table) -> pa.Table:
            return _pack_block(features, first_category, edges, rows)

        add_package_to_worker_path(spark)
        schema = """
            model int, is_holdout boolean, place double, n_rows long, bins array<long>, block binary, tickets binary
        """
        blocks_df = assigned_df.groupBy("model", "is_holdout", "place").applyInArrow(
            pack, schema
        )
        return materialize(
            blocks_df.repartitionById(
                num_partitions, (F.col("place") * num_partitions).cast("int")
            ).drop("place")
        )

    def categories_in(self, bins: Collection[int]) -> dict[int, str]:
        """Map the given categorical bins back to their string values."""
        if not bins:
            return {}
        bins_df = create_literal_df(
            self._rows.sparkSession, ((bin_id,) for bin_id in bins), "bin long"
        )
        categories_df = self._rows.select(
            F.explode("categories").alias("text")
        ).withColumn("bin", _category_bin(F.col("text")))
        return dict(
            categories_df.join(broadcast_if_small(bins_df), "bin", "left_semi")
            .distinct()
            .collect()
        )


def task_count(spark: SparkSession, num_blocks: int) -> int:
    """Return the task count: up to one per core, with extra waves only if tasks would exceed ``BLOCKS_PER_TASK``."""
    cores = spark.sparkContext.defaultParallelism
    return min(num_blocks, cores * math.ceil(num_blocks / (cores * BLOCKS_PER_TASK)))


def _lookup_by_model(values: Sequence[int]) -> Column:
    return F.get(F.lit(list(values)), F.col("model"))


def _category_bin(text: Column) -> Column:
    return F.when(text.isNull(), MISSING_BIN).otherwise(F.xxhash64(text))


def _pack_block(
    features: Sequence[Sequence[int]],
    first_category: int,
    edges: Mapping[tuple[int, int], Sequence[float]],
    rows: pa.Table,
) -> pa.Table:
    def to_matrix(name: str) -> np.ndarray:
        values = rows[name].combine_chunks().flatten().to_numpy(zero_copy_only=False)
        return np.asfortranarray(values.reshape(len(rows), -1))

    model = rows["model"][0].as_py()
    numeric = to_matrix("numbers")
    categorical = to_matrix("categories")
    bins, codes = {}, {}
    for feature in features[model]:
        if feature < first_category:
            raw_bins = np.searchsorted(
                edges.get((model, feature), [LOWEST_EDGE]), numeric[:, feature], "right"
            )
            binned = np.where(
                np.isnan(numeric[:, feature]), MISSING_BIN, np.maximum(raw_bins, 1)
            )
            is_present = np.bincount(binned) > 0
            bins[feature], indices = np.flatnonzero(is_present), (
                np.cumsum(is_present) - 1
            ).take(binned)
        else:
            bins[feature], indices = np.unique(
                categorical[:, feature - first_category], return_inverse=True
            )
        codes[feature] = indices.astype(np.min_scalar_type(len(bins[feature])))
    block = Block(rows["label"].to_numpy(), np.zeros(len(rows)), bins, codes, {})
    key_columns = {name: rows[name][:1] for name in ("model", "is_holdout", "place")}
    bin_hashes = np.concatenate(
        [
            np.zeros(0, np.int64),
            *(bin_ids ^ (feature << 32) for feature, bin_ids in bins.items()),
        ]
    )
    payload = {
        "block": [pickle.dumps(block)],
        "tickets": [rows["ticket"].to_numpy().tobytes()],
    }
    return pa.table(
        {**key_columns, "n_rows": [len(rows)], "bins": [bin_hashes], **payload}
    )
