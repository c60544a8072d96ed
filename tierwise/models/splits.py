"""Find the best split for each node and feature from gradient and hessian histograms of the log loss.

Gain follows second-order boosting (Chen and Guestrin, KDD 2016). Missing numeric values are evaluated on both sides
of every threshold. Categories are sorted by their Newton step within the node, so that the optimal subset is a
prefix of that order (Fisher, 1958).
"""

import numpy as np
import pyarrow as pa

from tierwise.models.examples import MISSING_BIN
from tierwise.models.settings import Boosting

# Derivatives are summed as integer multiples of 1 / FIXED_POINT_SCALE, so results do not depend on summation order.
FIXED_POINT_SCALE = 2**24
RARE_BIN = 1

CELL_KEY = ("model", "node", "feature", "bin")
CELL_STATS = ("gradient", "hessian", "squares", "rows")
CELL_SCHEMA = pa.schema([(name, pa.int64()) for name in (*CELL_KEY, *CELL_STATS)])
SPLIT_CANDIDATE_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in CELL_KEY[:-1]),
        *(
            (name, pa.float64())
            for name in ("gain", "gradient", "hessian", "left_gradient", "left_hessian")
        ),
        ("left_bins", pa.list_(pa.int64())),
    ]
)


def aggregate_cells(cells: pa.Table) -> pa.Table:
    """Sum the histogram statistics, returning one ``CELL_SCHEMA`` row per ``CELL_KEY``."""
    sums = cells.group_by(list(CELL_KEY), use_threads=False).aggregate(
        [(name, "sum") for name in CELL_STATS]
    )
    return sums.rename_columns({f"{name}_sum": name for name in CELL_STATS}).select(
        CELL_SCHEMA.names
    )


def derive_sibling_cells(
    parent_cells: pa.Table, child_cells: pa.Table, node_keys: pa.Table
) -> pa.Table:
    """Derive the cells of each (``model``, ``node``) in ``node_keys`` by subtracting its sibling's from its parent's."""

    def rekey_cells(cells: pa.Table, node: np.ndarray, sign: int) -> pa.Table:
        stats = {name: sign * cells[name].to_numpy() for name in CELL_STATS}
        rekeyed = pa.table(
            {name: cells[name] for name in CELL_KEY} | {"node": node} | stats,
            CELL_SCHEMA,
        )
        return rekeyed.filter(key_match_mask(rekeyed, node_keys))

    left_child = 2 * parent_cells["node"].to_numpy()
    parent_totals = (rekey_cells(parent_cells, left_child + side, 1) for side in (0, 1))
    derived = aggregate_cells(
        pa.concat_tables(
            [
                *parent_totals,
                rekey_cells(child_cells, child_cells["node"].to_numpy() ^ 1, -1),
            ]
        )
    )
    return derived.filter(derived["hessian"].to_numpy() > 0)


def key_match_mask(cells: pa.Table, key_pairs: pa.Table) -> np.ndarray:
    """Return a semi-join mask of the cells that match a row of ``key_pairs``, a table with two of the key columns."""
    high_col, low_col = key_pairs.column_names
    return np.isin(
        *(
            table[high_col].to_numpy() << 32 | table[low_col].to_numpy()
            for table in (cells, key_pairs)
        )
    )


def find_best_splits(
    boosting: Boosting, first_category: int, cells: pa.Table
) -> pa.Table:
    """Return one ``SPLIT_CANDIDATE_SCHEMA`` row per node and feature, given all of their histogram cells.

    ``left_bins`` is set only on each node's best candidate, and only if its gain is positive. Ties go to the lowest
    feature index.
    """
    if not len(cells):
        return SPLIT_CANDIDATE_SCHEMA.empty_table()
    model, node, feature, bins, *stats = _sort_cells_for_split(
        aggregate_cells(cells), boosting, first_category
    )
    is_node_start = (np.diff(model, prepend=-1) != 0) | (np.diff(node, prepend=-1) != 0)
    is_group_start = is_node_start | (np.diff(feature, prepend=-1) != 0)
    starts = np.flatnonzero(is_group_start)
    cell_group = np.cumsum(is_group_start) - 1
    ends = np.append(starts[1:], len(bins))
    is_categorical = feature[starts] >= first_category
    has_missing = ~is_categorical & (bins[starts] == MISSING_BIN)

    def compute_left_sums(values: np.ndarray) -> np.ndarray:
        """Return the left child's sum for a split after each cell, with and without the missing numeric values."""
        prefix_sums = np.cumsum(values)
        prefix_sums -= (prefix_sums - values)[starts][cell_group]
        return (
            np.stack(
                [prefix_sums, prefix_sums - (values[starts] * has_missing)[cell_group]],
                axis=1,
            ).ravel()
            / FIXED_POINT_SCALE
        )

    def structure_score(gradients: np.ndarray, hessians: np.ndarray) -> np.ndarray:
        return gradients**2 / (hessians + boosting.leaf_penalty)

    gradient, hessian, squares = (
        np.add.reduceat(values, starts) / FIXED_POINT_SCALE for values in stats[:3]
    )
    left_gradient = compute_left_sums(stats[0])
    left_hessian = compute_left_sums(stats[1])
    split_group = cell_group.repeat(2)
    right_gradient = gradient[split_group] - left_gradient
    right_hessian = hessian[split_group] - left_hessian
    scores = structure_score(left_gradient, left_hessian) + structure_score(
        right_gradient, right_hessian
    )
    scores[np.minimum(left_hessian, right_hessian) < boosting.min_leaf_hessian] = (
        -np.inf
    )
    scores[2 * ends - 1] = -np.inf
    max_indices = np.flatnonzero(
        scores == np.maximum.reduceat(scores, 2 * starts)[split_group]
    )
    best_splits = max_indices[np.searchsorted(max_indices, 2 * starts)]

    # Sorting categories by their labels yields about this much gain even when the feature is pure noise.
    noise_gain = is_categorical * np.maximum(ends - starts - 2, 0) * squares / hessian
    gain = scores[best_splits] - structure_score(gradient, hessian) - noise_gain
    left_gradient = left_gradient[best_splits]
    left_hessian = left_hessian[best_splits]
    left_bins = [None] * len(starts)
    for candidates in np.split(np.arange(len(starts)), cell_group[is_node_start][1:]):
        if gain[best := candidates[np.argmax(gain[candidates])]] <= 0:
            continue
        split_idx, missing_right = divmod(best_splits[best], 2)
        is_left_heavier = 2 * left_hessian[best] > hessian[best]
        if is_categorical[best]:
            left = bins[starts[best] : split_idx + 1]
            right = bins[split_idx + 1 : ends[best]]
            # Unseen categories go right, so the right child must hold the rare bin or, if none, the larger hessian.
            if RARE_BIN in left or (RARE_BIN not in right and is_left_heavier):
                left = right
                left_gradient[best], left_hessian[best] = (
                    right_gradient[best_splits[best]],
                    right_hessian[best_splits[best]],
                )
            left_bins[best] = np.sort(left)
        else:
            missing_left = not missing_right if has_missing[best] else is_left_heavier
            left_bins[best] = np.arange(
                MISSING_BIN if missing_left else 1, bins[split_idx] + 1
            )
    keys = model[starts], node[starts], feature[starts]
    sums = gradient, hessian, left_gradient, left_hessian
    return pa.table(
        [
            *keys,
            gain,
            *sums,
            pa.array(left_bins, SPLIT_CANDIDATE_SCHEMA.field("left_bins").type),
        ],
        schema=SPLIT_CANDIDATE_SCHEMA,
    )


def _sort_cells_for_split(
    cells: pa.Table, boosting: Boosting, first_category: int
) -> list[np.ndarray]:
    """Pool rare categories and return the cell columns, sorting numeric cells by bin and categories by Newton step."""
    feature, bins, row_counts = (
        cells[name].to_numpy() for name in ("feature", "bin", "rows")
    )
    is_rare = (feature >= first_category) & (row_counts < boosting.min_category_rows)
    pooled = cells.set_column(
        CELL_SCHEMA.get_field_index("bin"),
        "bin",
        pa.array(np.full_like(bins, RARE_BIN)),
    )
    cells = pa.concat_tables(
        [cells.filter(~is_rare), aggregate_cells(pooled.filter(is_rare))]
    )
    model, node, feature, bins, gradient, hessian, *_ = columns = [
        column.to_numpy() for column in cells.columns
    ]
    newton_step = (
        (feature >= first_category)
        * gradient
        / (hessian + boosting.leaf_penalty * FIXED_POINT_SCALE)
    )
    order = np.lexsort((bins, newton_step, feature, node, model))
    return [column[order] for column in columns]
