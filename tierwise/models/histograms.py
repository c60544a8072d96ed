"""Gradient and hessian histograms for one block, keyed by node, feature and bin."""

import math
from collections.abc import Iterator, Mapping, Sequence
from functools import reduce
from operator import or_
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from tierwise.models.examples import Block, Tree
from tierwise.models.settings import Boosting
from tierwise.models.splits import CELL_SCHEMA, FIXED_POINT_SCALE

# Features with few bins are aggregated in one scan into a joint histogram, which must fit in the CPU cache.
MAX_JOINT_CELLS = 8_192

# The two multipliers of the SplitMix64 generator.
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class HistogramRequest(NamedTuple):
    """One model's request in a pass: histograms of ``features`` for ``nodes`` on one level of its current tree.

    ``recent`` holds the completed trees not yet included in the stored margins, and ``salt`` selects the row sample.
    Only the ``searched`` features are split candidates for these nodes; the rest are computed for deeper levels.
    """

    recent: Sequence[Tree]
    tree: Tree
    nodes: Sequence[int]
    features: Sequence[int]
    searched: Sequence[int]
    salt: int


def compute_block_histograms(
    boosting: Boosting,
    first_category: int,
    model: int,
    block: Block,
    request: HistogramRequest,
) -> pa.Table:
    """Return one block's non-empty histogram cells in ``CELL_SCHEMA``.

    Squared gradients and row counts are only needed for categorical features.
    """
    num_nodes, row_nodes = len(request.nodes), block.route(request.tree)
    is_sampled = np.unpackbits(
        np.frombuffer(block.draws[request.salt], np.uint8), count=len(row_nodes)
    ).view(bool)
    sample_idx = np.flatnonzero(
        is_sampled & reduce(or_, (row_nodes == node for node in request.nodes))
    )
    sample = block.take(sample_idx)
    node_idx = np.zeros(len(sample_idx), np.min_scalar_type(num_nodes))
    if num_nodes > 1:
        row_nodes = row_nodes.take(sample_idx)
        for node in sorted(request.nodes)[1:]:
            node_idx += row_nodes >= node

    probabilities = 0.5 + 0.5 * np.tanh(0.5 * sample.margins_after(request.recent))
    weights = np.array([1.0, boosting.positive_weight]).take(
        sample.labels.view(np.uint8)
    )
    gradients = weights * (probabilities - sample.labels)
    hessians = weights * probabilities * (1 - probabilities)
    # Pack two statistics into each complex number to accumulate both in one operation.
    stats = np.empty((2, len(sample_idx)), np.complex128)
    stats[0].real, stats[0].imag = np.rint(gradients * FIXED_POINT_SCALE), np.maximum(
        np.rint(hessians * FIXED_POINT_SCALE), 1
    )
    if any(feature >= first_category for feature in request.features):
        stats[1].real, stats[1].imag = np.rint(gradients**2 * FIXED_POINT_SCALE), 1

    bin_counts = {feature: len(block.bins[feature]) for feature in request.features}
    histograms = {
        feature: np.zeros((2, size, num_nodes), np.complex128)
        for feature, size in bin_counts.items()
    }
    for is_categorical in (False, True):
        group_bin_counts = {
            feature: size
            for feature, size in bin_counts.items()
            if (feature >= first_category) == is_categorical
        }
        for bundle in _bundle_features(
            group_bin_counts, min(MAX_JOINT_CELLS, len(sample_idx)) // num_nodes
        ):
            cell_idx, num_cells = node_idx, num_nodes
            for feature in bundle:
                dtype = np.min_scalar_type(num_cells * bin_counts[feature])
                cell_idx = sample.codes[feature] * dtype.type(num_cells) + cell_idx
                num_cells = num_cells * bin_counts[feature]
            cell_idx = cell_idx.astype(np.intp)
            for stat_idx in range(1 + is_categorical):
                joint = np.zeros(num_cells, np.complex128)
                np.add.at(joint, cell_idx, stats[stat_idx])
                for feature in reversed(bundle):
                    joint = joint.reshape(bin_counts[feature], -1, num_nodes)
                    histograms[feature][stat_idx], joint = np.einsum(
                        "ijk->ik", joint
                    ), joint.sum(axis=0)

    grad_hess, category_stats = np.concatenate(
        [np.zeros((2, 0, num_nodes)), *histograms.values()], axis=1
    ).reshape(2, -1)
    nonempty = np.flatnonzero(grad_hess.imag)
    bins = np.concatenate([np.zeros(0, np.int64), *map(block.bins.get, bin_counts)])[
        nonempty // num_nodes
    ]
    features = np.repeat(
        np.array(list(bin_counts), np.int64), list(bin_counts.values())
    )[nonempty // num_nodes]
    keys = (
        np.full(len(nonempty), model),
        np.sort(request.nodes)[nonempty % num_nodes],
        features,
        bins,
    )
    totals = (
        stat[nonempty].astype(np.int64)
        for stat in (
            grad_hess.real,
            grad_hess.imag,
            category_stats.real,
            category_stats.imag,
        )
    )
    return pa.table([*keys, *totals], schema=CELL_SCHEMA)


def _bundle_features(
    bin_counts: Mapping[int, int], max_cells: int
) -> Iterator[list[int]]:
    """Greedily bundle the feature with the most bins with as many of the smallest as fit in ``max_cells``."""
    remaining = sorted(bin_counts, key=bin_counts.get)
    while remaining:
        bundle = [remaining.pop()]
        num_cells = bin_counts[bundle[0]]
        while (
            remaining
            and (num_cells := num_cells * bin_counts[remaining[0]]) <= max_cells
        ):
            bundle.append(remaining.pop(0))
        yield bundle


def sample_row_mask(key_hashes: np.ndarray, salt: int, fraction: float) -> bytes:
    """Return a packed bitmask selecting about ``fraction`` of the rows. Different salts give independent samples."""
    mixed = key_hashes ^ np.uint64(salt)
    for multiplier in _MIX_MULTIPLIERS:
        mixed ^= mixed >> np.uint64(31)
        mixed *= multiplier
    return np.packbits(mixed >> np.uint64(11) < math.ceil(fraction * 2**53)).tobytes()
