"""Spark jobs for model training. Each pass scans the packed blocks once for all models.

Tasks are stateless between passes. All their inputs come from the stored blocks and the request, so losing an
executor only loses its running tasks.
"""

import base64
import gc
import pickle
from collections import Counter
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import replace
from functools import cache, partial
from itertools import accumulate
from typing import Any, Self

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tierwise.models.examples import Block, Tree, task_count
from tierwise.models.histograms import (
    HistogramRequest,
    compute_block_histograms,
    sample_row_mask,
)
from tierwise.models.settings import Boosting
from tierwise.models.splits import (
    CELL_STATS,
    CELL_KEY,
    CELL_SCHEMA,
    SPLIT_CANDIDATE_SCHEMA,
    aggregate_cells,
    find_best_splits,
    key_match_mask,
    derive_sibling_cells,
)
from tierwise.operators.metrics import count_by_score, roc_auc_from_counts
from tierwise.runtime import materialize

# Up to this many histogram cells (64 MB) are collected to the driver, which avoids a shuffle. Above the limit,
# aggregation and split finding run on the executors.
MAX_COLLECTED_CELLS = 1_000_000
MAX_BUFFERED_CELLS = 200_000

# Margins span only a few units, so each unit interval is divided into one slice per this many rows.
ROWS_PER_SLICE = 1_000_000

_REQUESTS_PROPERTY = "tierwise.requests"
_ALLOCATOR_WARMUP_BYTES = 24 * 2**20

# Send each block to Python as soon as it is read, instead of copying many blocks into one Arrow batch.
_ARROW_BATCH_CONF = {"spark.sql.execution.arrow.maxBytesPerBatch": "1m"}


class PassRunner:
    """Run passes over the output of ``TrainingDataset.blocks``, caching the training blocks inside a ``with`` block.

    Row samples are precomputed for ``salts``, which covers every tree grown before margins are next stored.
    """

    def __init__(
        self,
        blocks: DataFrame,
        first_category: int,
        boosting: Boosting,
        salts: Sequence[int],
    ):
        self._blocks = blocks
        self._first_category = first_category
        self._boosting = boosting
        self._first_salts = salts
        train_df = blocks.where("NOT is_holdout")
        bin_counts_df = (
            train_df.select("model", F.explode("bins"))
            .distinct()
            .groupBy("model")
            .count()
        )
        self._bins = Counter(dict(bin_counts_df.collect()))
        self._last_level = None
        partition_counts = (
            train_df.groupBy("model", F.spark_partition_id()).count().collect()
        )
        self._tasks = Counter(model for model, *_ in partition_counts)
        self._block_counts = Counter()
        for model, _, count in partition_counts:
            self._block_counts[model] += count

    def __enter__(self) -> Self:
        train_df = self._blocks.where("NOT is_holdout").select(
            "model", "block", "tickets"
        )
        self._train_on(
            self._advance(
                train_df, dict.fromkeys(self._block_counts, ()), self._first_salts
            )
        )
        return self

    def __exit__(self, *_: Any) -> None:
        self._training.unpersist()

    def offers(self, requests: Mapping[int, HistogramRequest]) -> list[dict[str, Any]]:
        """Return the best split per requested node and searched feature, as ``SPLIT_CANDIDATE_SCHEMA`` records.

        The driver-side and distributed plans give identical results. Tree levels must be requested in order.
        """
        boosting = self._boosting
        first_category = self._first_category

        def find_splits(cells: pa.Table) -> pa.Table:
            return find_best_splits(boosting, first_category, cells)

        max_cells = sum(
            self._bins[model] * self._tasks[model] * len(request.nodes)
            for model, request in requests.items()
        )
        if max_cells <= MAX_COLLECTED_CELLS:
            cells = self._last_level = self._level_cells(requests)
            searched_keys = _model_pairs_table(
                "feature",
                {model: request.searched for model, request in requests.items()},
            )
            return find_splits(
                cells.filter(key_match_mask(cells, searched_keys))
            ).to_pylist()
        self._last_level = None
        pruned_requests = {
            model: request._replace(features=request.searched)
            for model, request in requests.items()
        }
        histogram_fn = partial(
            _compute_histograms, boosting, first_category, pruned_requests
        )
        cells = self._training.drop("tickets").mapInArrow(
            histogram_fn, from_arrow_schema(CELL_SCHEMA)
        )
        totals_df = cells.groupBy(*CELL_KEY).agg(
            *(F.sum(name).alias(name) for name in CELL_STATS)
        )
        return (
            totals_df.groupBy("model", "feature")
            .applyInArrow(find_splits, from_arrow_schema(SPLIT_CANDIDATE_SCHEMA))
            .toArrow()
            .to_pylist()
        )

    def store_margins(
        self, new_trees: Mapping[int, Sequence[Tree]], salts: Sequence[int]
    ) -> None:
        """Add trees to the stored margins so later passes need not re-evaluate them, and sample rows for ``salts``.

        Blocks of models absent from ``new_trees`` are dropped, and the rest are then rebalanced to avoid idle tasks.
        """
        previous_df = self._training
        updated_df = self._advance(previous_df, new_trees, salts)
        if self._block_counts.keys() - new_trees.keys():
            updated_df = self._dealt_out(updated_df, sorted(new_trees))
        self._train_on(materialize(updated_df))
        previous_df.unpersist()

    def aucs(
        self, trees: Mapping[int, Sequence[Tree]], after_round: int, is_holdout: bool
    ) -> dict[int, list[float]]:
        """Compute each model's exact AUC on the holdout or training set for every round after ``after_round``."""
        eval_df = self._blocks.where(F.col("is_holdout") == is_holdout)
        slices_per_unit = {
            model: n_rows / ROWS_PER_SLICE
            for model, n_rows in eval_df.groupBy("model").sum("n_rows").collect()
        }
        count_fn = partial(_count_margins, trees, after_round, slices_per_unit)
        counts_df = eval_df.select("model", "block").mapInArrow(
            count_fn, "model long, round_no long, slice long, levels binary"
        )
        with self._job_properties({}):
            auc_rows = sorted(
                roc_auc_from_counts(counts_df, ["model", "round_no"]).collect()
            )
        return {
            model: [row.auc for row in auc_rows if row.model == model]
            for model in trees
        }

    def _advance(
        self,
        blocks: DataFrame,
        new_trees: Mapping[int, Sequence[Tree]],
        salts: Sequence[int],
    ) -> DataFrame:
        return blocks.mapInArrow(
            partial(_update_blocks, new_trees, salts, self._boosting.subsample),
            blocks.schema,
        )

    def _train_on(self, blocks: DataFrame) -> None:
        self._training = blocks.persist()
        histogram_fn = partial(
            _compute_requested_histograms, self._boosting, self._first_category
        )
        self._standing_plan = self._training.drop("tickets").mapInArrow(
            histogram_fn, "cells binary"
        )

    def _dealt_out(self, blocks: DataFrame, models: Sequence[int]) -> DataFrame:
        """Repartition each model's blocks round-robin across its proportional share of the partitions."""
        self._block_counts = counts = Counter(
            {model: self._block_counts[model] for model in models}
        )
        num_partitions = task_count(blocks.sparkSession, counts.total())
        partition_id = F.when(F.lit(False), 0)
        for model, offset in zip(
            models, accumulate(counts.values(), initial=0), strict=False
        ):
            first_partition = offset * num_partitions // counts.total()
            self._tasks[model] = max(
                (offset + counts[model]) * num_partitions // counts.total()
                - first_partition,
                1,
            )
            round_robin_idx = (
                F.spark_partition_id() + F.monotonically_increasing_id() % 2**33
            )
            partition_id = partition_id.when(
                F.col("model") == model,
                first_partition + round_robin_idx % self._tasks[model],
            )
        return (
            blocks.withColumn("task", partition_id.cast("int"))
            .repartitionById(num_partitions, "task")
            .drop("task")
        )

    def _level_cells(self, requests: Mapping[int, HistogramRequest]) -> pa.Table:
        """Compute the histograms for one tree level, using histogram subtraction where possible.

        Only the sibling with the smaller hessian is aggregated. Sums are exact, so the other is derived from the parent.
        """
        if self._last_level is None or any(
            1 in request.nodes for request in requests.values()
        ):
            return self._collect_cells(requests)
        direct_requests, derived_nodes = {}, {}
        for model, request in requests.items():
            left_nodes = (node for node in request.nodes if node % 2 == 0)
            smaller_nodes = [
                left + (request.tree[left + 1].hessian < request.tree[left].hessian)
                for left in left_nodes
            ]
            direct_requests[model], derived_nodes[model] = request._replace(
                nodes=smaller_nodes
            ), [node ^ 1 for node in smaller_nodes]
        feature_keys = _model_pairs_table(
            "feature", {model: request.features for model, request in requests.items()}
        )
        parent_cells = self._last_level.filter(
            key_match_mask(self._last_level, feature_keys)
        )
        cells = self._collect_cells(direct_requests)
        return pa.concat_tables(
            [
                cells,
                derive_sibling_cells(
                    parent_cells, cells, _model_pairs_table("node", derived_nodes)
                ),
            ]
        )

    def _collect_cells(self, requests: Mapping[int, HistogramRequest]) -> pa.Table:
        """Collect and aggregate the requested histograms on the driver.

        Query planning takes up much of a short pass, so one plan is reused and requests are sent as a job property.
        """
        with self._job_properties(
            {_REQUESTS_PROPERTY: base64.b64encode(pickle.dumps(requests)).decode()}
        ):
            parts = self._standing_plan.toArrow()["cells"]
        return aggregate_cells(
            pa.concat_tables(
                [
                    CELL_SCHEMA.empty_table(),
                    *(_deserialize_cells(part.as_buffer()) for part in parts),
                ]
            )
        )

    @contextmanager
    def _job_properties(self, properties: Mapping[str, str]) -> Iterator[None]:
        """Temporarily set ``properties`` and ``_ARROW_BATCH_CONF`` for this thread only, so fits can run concurrently."""
        sc, properties = (
            self._blocks.sparkSession.sparkContext,
            _ARROW_BATCH_CONF | properties,
        )
        previous = {name: sc.getLocalProperty(name) for name in properties}
        for name, value in properties.items():
            sc.setLocalProperty(name, value)
        try:
            yield
        finally:
            for name, value in previous.items():
                sc.setLocalProperty(name, value)


def _model_pairs_table(
    column_name: str, values_by_model: Mapping[int, Sequence[int]]
) -> pa.Table:
    pairs = np.array(
        [
            (model, value)
            for model, values in values_by_model.items()
            for value in values
        ],
        np.int64,
    ).reshape(-1, 2)
    return pa.table(list(pairs.T), ["model", column_name])


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], inputs_by_model: Mapping[int, Any]
) -> Iterator[tuple[int, Block, Any]]:
    _warm_up_allocator()
    for batch in batches:
        for model, block in zip(
            batch["model"].to_pylist(), batch["block"], strict=True
        ):
            if model in inputs_by_model:
                yield model, pickle.loads(block.as_buffer()), inputs_by_model[model]


@cache
def _warm_up_allocator() -> None:
    """Allocate and free one large array so that the C allocator reuses the memory of smaller ones.

    Otherwise it returns their pages to the OS, and every block incurs the cost of mapping them again.
    """
    np.empty(_ALLOCATOR_WARMUP_BYTES, np.uint8)


def _compute_requested_histograms(
    boosting: Boosting, first_category: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    requests = pickle.loads(
        base64.b64decode(TaskContext.get().getLocalProperty(_REQUESTS_PROPERTY))
    )
    for cells in _compute_histograms(boosting, first_category, requests, batches):
        yield pa.record_batch({"cells": [_encoded(cells)]})
    _exclude_imports_from_gc()


def _encoded(cells: pa.RecordBatch) -> bytes:
    """Serialize cells to Parquet. Sorted keys compress to almost nothing, and sums to their significant bits."""
    sink = pa.BufferOutputStream()
    sorted_cells = pa.table(cells).sort_by([(name, "ascending") for name in CELL_KEY])
    write_options = {
        "use_dictionary": False,
        "use_byte_stream_split": True,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(sorted_cells, sink, compression="zstd", **write_options)
    return sink.getvalue().to_pybytes()


def _deserialize_cells(buffer: pa.Buffer) -> pa.Table:
    return pq.ParquetFile(pa.BufferReader(buffer)).read(use_threads=False)


@cache
def _exclude_imports_from_gc() -> None:
    """Exclude imported modules from the worker's post-task garbage collection, which takes longer than a short pass.

    Arrow imports pandas lazily when it builds its first batch, so this must run after the worker's first pass.
    """
    gc.freeze()


def _compute_histograms(
    boosting: Boosting,
    first_category: int,
    requests: Mapping[int, HistogramRequest],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Incrementally aggregate a partition's histograms. Only high-cardinality categoricals force an early flush."""
    buffered = []
    for block_args in _deserialize_blocks(batches, requests):
        buffered.append(compute_block_histograms(boosting, first_category, *block_args))
        if sum(map(len, buffered)) > MAX_BUFFERED_CELLS:
            buffered = [aggregate_cells(pa.concat_tables(buffered))]
            if len(buffered[0]) > MAX_BUFFERED_CELLS // 2:
                yield from buffered.pop().to_batches()
    if buffered:
        yield from (
            aggregate_cells(pa.concat_tables(buffered))
            if len(buffered) > 1
            else buffered[0]
        ).to_batches()


def _update_blocks(
    new_trees: Mapping[int, Sequence[Tree]],
    salts: Sequence[int],
    share: float,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for row in (batch.slice(i, 1) for batch in batches for i in range(len(batch))):
        for _, block, trees in _deserialize_blocks([row], new_trees):
            key_hashes = row["tickets"][0].as_py()
            sample_masks = {
                salt: sample_row_mask(np.frombuffer(key_hashes, np.uint64), salt, share)
                for salt in salts
            }
            updated_block = replace(
                block, margins=block.margins_after(trees), draws=sample_masks
            )
            yield pa.record_batch(
                {
                    "model": row["model"],
                    "block": [pickle.dumps(updated_block)],
                    "tickets": [key_hashes],
                }
            )


def _count_margins(
    trees: Mapping[int, Sequence[Tree]],
    after_round: int,
    slices_per_unit: Mapping[int, float],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield row and positive counts per distinct margin, for each block and each round after ``after_round``."""
    for model, block, model_trees in _deserialize_blocks(batches, trees):
        for round_no, margins in enumerate(
            accumulate(map(block.leaf_values, model_trees)), 1
        ):
            if round_no > after_round:
                counts = count_by_score(margins, block.labels, slices_per_unit[model])
                key_columns = {
                    "model": np.full_like(counts["slice"], model),
                    "round_no": np.full_like(counts["slice"], round_no),
                }
                yield pa.record_batch(key_columns | counts)
