"""Second-order gradient boosting for many models at once.

The models are trained in lockstep. One pass over the data computes the histograms for the next level of every
model's tree, so forty models take as many Spark jobs as one. Rows and features are sampled by hash and sums are
exact, so each model is the same as if it were trained alone, regardless of partitioning.
"""

import hashlib
import logging
from collections import defaultdict
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tierwise.keys import PANEL_KEY
from tierwise.models.classifier import Classifier, Node
from tierwise.models.examples import (
    LOWEST_EDGE,
    MISSING_BIN,
    TrainingNode,
    TrainingDataset,
    Tree,
)
from tierwise.models.histograms import HistogramRequest
from tierwise.models.passes import PassRunner
from tierwise.models.settings import Boosting
from tierwise.operators.features import feature_names

logger = logging.getLogger(__name__)

# Checkpoint the margins at this interval: re-evaluating this many trees costs about as much as a pass's histograms.
ROUNDS_PER_CHECKPOINT = 20

# A model is identified by its values in the grouping columns.
GroupKey = tuple[Any, ...]


class SingleClassError(ValueError):
    """Raised when the training data has no positive or no negative examples."""

    def __init__(self, message: str = "The training rows lack positives or negatives."):
        super().__init__(message)


def fit_classifier(
    df: DataFrame,
    boosting: Boosting = Boosting(),
    features: Sequence[str] | None = None,
    keys: Sequence[str] = PANEL_KEY,
    measure_training: bool = False,
) -> Classifier:
    """Fit a single model on ``features``, or on all features by default. See ``fit_classifiers``."""
    features_by_group = {(): feature_names(df) if features is None else features}
    for classifier in fit_classifiers(
        df, (), features_by_group, boosting, keys, measure_training
    ).values():
        return classifier
    raise SingleClassError


def fit_classifiers(
    df: DataFrame,
    group_cols: Sequence[str],
    features: Mapping[GroupKey, Sequence[str]],
    boosting: Boosting = Boosting(),
    keys: Sequence[str] = PANEL_KEY,
    measure_training: bool = False,
) -> dict[GroupKey, Classifier]:
    """Fit one model per group key in ``features``, skipping groups whose training rows lack a class.

    Null, NaN and unparseable numbers are treated as missing, and each split learns a default direction for them.
    Rows marked ``is_holdout`` are only used for early stopping, and rows without ``y`` are ignored. Rows with the
    same ``keys`` are sampled together. ``measure_training`` also records the training AUC of each round.
    """
    groups = list(features)
    dataset = TrainingDataset(
        df, _group_index(groups, group_cols), list(features.values()), keys
    )
    states = {
        model: _TrainingState(
            boosting,
            dataset.names,
            dataset.features[model],
            dataset.has_both_classes(model, True),
        )
        for model in range(len(groups))
        if dataset.has_both_classes(model, False)
    }
    if not states:
        return {}

    bin_edges = dataset.edges(boosting)
    with PassRunner(
        dataset.blocks(bin_edges),
        dataset.first_category,
        boosting,
        _row_sampling_salts(boosting, 0),
    ) as runner:
        _run_boosting_rounds(runner, states, boosting)
        trees_by_model = {model: state.trees for model, state in states.items()}
        train_aucs = (
            runner.aucs(trees_by_model, 0, is_holdout=False) if measure_training else {}
        )

    train_nodes = [
        node
        for state in states.values()
        for tree in state.kept()
        for node in tree.values()
    ]
    category_splits = (
        node.left_bins
        for node in train_nodes
        if node.gain and node.feature >= dataset.first_category
    )
    categories = dataset.categories_in(
        {bin_id for bins in category_splits for bin_id in bins.tolist()} - {MISSING_BIN}
    )

    def build_node(
        model: int, tree_no: int, node_no: int, train_node: TrainingNode
    ) -> Node:
        node = Node(tree_no, node_no, train_node.gradient, train_node.hessian)
        if train_node.feature is None:
            return node._replace(leaf_value=train_node.value)
        left_bins = train_node.left_bins.tolist()
        node = node._replace(
            feature=dataset.names[train_node.feature],
            gain=train_node.gain,
            missing_left=MISSING_BIN in left_bins,
        )
        if train_node.feature < dataset.first_category:
            return node._replace(
                threshold=bin_edges.get((model, train_node.feature), [LOWEST_EDGE])[
                    max(left_bins)
                ]
            )
        return node._replace(
            left_categories=sorted(
                categories[bin_id] for bin_id in left_bins if bin_id != MISSING_BIN
            )
        )

    def build_classifier(model: int, state: _TrainingState) -> Classifier:
        numbered_trees = enumerate(state.kept(), 1)
        nodes = [
            build_node(model, tree_no, *entry)
            for tree_no, tree in numbered_trees
            for entry in sorted(tree.items())
        ]
        gains = {
            dataset.names[feature]: state.best_gains[feature]
            for feature in state.features
        }
        input_features = list(features[groups[model]])
        return Classifier(
            input_features,
            nodes,
            boosting,
            gains,
            state.aucs,
            train_aucs.get(model, []),
        )

    for model, state in states.items():
        logger.info(
            "Model %s keeps %d of %d grown trees.",
            groups[model],
            len(state.kept()),
            len(state.trees),
        )
    return {
        groups[model]: build_classifier(model, state) for model, state in states.items()
    }


def find_early_stopping_rounds(
    holdout_aucs: Sequence[float], patience: int
) -> tuple[int, int]:
    """Return the earliest best round and the stopping round, reached after ``patience`` rounds without improvement."""
    best_index = 0
    for index, auc in enumerate(holdout_aucs):
        if auc > holdout_aucs[best_index]:
            best_index = index
        if index - best_index >= patience:
            return best_index + 1, index + 1
    return best_index + 1, len(holdout_aucs)


def _group_index(groups: Sequence[GroupKey], group_cols: Sequence[str]) -> Column:
    """Return a column with the index of each row's group in ``groups``, or null if none matches."""
    index_expr = F.when(F.lit(False), 0)
    for index, group in enumerate(groups):
        is_member = F.lit(True)
        for name, value in zip(group_cols, group, strict=True):
            is_member &= F.col(name).eqNullSafe(value)
        index_expr = index_expr.when(is_member, index)
    return index_expr


@dataclass
class _TrainingState:
    """Mutable training state for one model."""

    boosting: Boosting
    names: Sequence[str]
    features: Sequence[int]
    has_holdout: bool
    trees: list[Tree] = field(default_factory=list)
    aucs: list[float] = field(default_factory=list)
    best_gains: dict[int, float] = field(default_factory=lambda: defaultdict(float))

    @property
    def may_stop(self) -> bool:
        return self.has_holdout and self.boosting.patience is not None

    def kept(self) -> list[Tree]:
        """Return the trees up to the best round evaluated so far, or all trees if early stopping is disabled."""
        return (
            self.trees[
                : find_early_stopping_rounds(self.aucs, self.boosting.patience)[0]
            ]
            if self.may_stop
            else self.trees
        )

    def is_out_of_patience(self) -> bool:
        return (
            self.may_stop
            and len(self.trees) - len(self.kept()) >= self.boosting.patience
        )

    def request(self, level: int, checkpoint_round: int) -> HistogramRequest | None:
        """Build the histogram request for this level of the current tree, or return None if it has no nodes there."""
        *finished_trees, tree = self.trees
        if not (nodes := sorted(node for node in tree if node >= 2**level)):
            return None
        features_by_level = [
            self._drawn_features(depth) for depth in range(level, self.boosting.depth)
        ]
        histogram_features = sorted(set().union(*features_by_level))
        return HistogramRequest(
            finished_trees[checkpoint_round:],
            tree,
            nodes,
            histogram_features,
            features_by_level[0],
            self._lot("rows"),
        )

    def _drawn_features(self, level: int) -> list[int]:
        shuffled = sorted(
            self.features, key=lambda feature: self._lot(level, self.names[feature])
        )
        return shuffled[: max(round(self.boosting.subsample * len(shuffled)), 1)]

    def take(self, node: int, splits: Sequence[Mapping[str, Any]]) -> None:
        """Apply the best candidate split to a node of the current tree, or leave it a leaf if no gain is positive."""
        for split in splits:
            self.best_gains[split["feature"]] = max(
                self.best_gains[split["feature"]], split["gain"]
            )
        tree = self.trees[-1]
        best = max(splits, key=lambda split: (split["gain"], -split["feature"]))
        tree[node] = parent = self._leaf(best["gradient"], best["hessian"])
        if best["gain"] > 0:
            tree[node] = parent._replace(
                feature=best["feature"],
                gain=best["gain"],
                left_bins=np.array(best["left_bins"]),
            )
            tree[2 * node] = left = self._leaf(
                best["left_gradient"], best["left_hessian"]
            )
            tree[2 * node + 1] = self._leaf(
                parent.gradient - left.gradient, parent.hessian - left.hessian
            )

    def _leaf(self, gradient: float, hessian: float) -> TrainingNode:
        return TrainingNode(
            gradient, hessian, self.boosting.leaf_value(gradient, hessian)
        )

    def _lot(self, *key_parts: object) -> int:
        return _lot(self.boosting.seed, len(self.trees), *key_parts)


def _lot(seed: int, round_no: int, *key_parts: object) -> int:
    """Hash the seed, the round and ``key_parts`` into a deterministic pseudo-random 64-bit integer."""
    return int.from_bytes(
        hashlib.blake2b(
            repr((seed, round_no, *key_parts)).encode(), digest_size=8
        ).digest()
    )


def _row_sampling_salts(boosting: Boosting, checkpoint_round: int) -> list[int]:
    """Return the row-sampling salt of each round after ``checkpoint_round``, up to the next margin checkpoint."""
    rounds = range(
        checkpoint_round + 1,
        min(checkpoint_round + ROUNDS_PER_CHECKPOINT, boosting.trees) + 1,
    )
    return [_lot(boosting.seed, round_no, "rows") for round_no in rounds]


def _run_boosting_rounds(
    runner: PassRunner, states: Mapping[int, _TrainingState], boosting: Boosting
) -> None:
    """Add one tree per round to each model, until it stops early or reaches the maximum number of rounds.

    Holdout evaluation batches several rounds into one pass, and runs as soon as any model might need to stop.
    No tree is therefore grown after a model's stopping round.
    """
    active, checkpoint_round, last_eval_round = dict(states), 0, 0
    for round_no in range(1, boosting.trees + 1):
        if round_no - checkpoint_round > ROUNDS_PER_CHECKPOINT:
            new_trees, checkpoint_round = {
                model: state.trees[checkpoint_round:] for model, state in active.items()
            }, round_no - 1
            runner.store_margins(
                new_trees, _row_sampling_salts(boosting, checkpoint_round)
            )
        for state in active.values():
            state.trees.append({1: TrainingNode(0.0, 0.0, 0.0)})
        for level in range(boosting.depth):
            requests = {
                model: request
                for model, state in active.items()
                if (request := state.request(level, checkpoint_round))
            }
            splits_by_node = defaultdict(list)
            for split in runner.offers(requests) if requests else ():
                splits_by_node[split["model"], split["node"]].append(split)
            for (model, node), splits in splits_by_node.items():
                active[model].take(node, splits)

        eval_trees = {
            model: state.trees for model, state in active.items() if state.may_stop
        }
        if eval_trees and (
            round_no == boosting.trees
            or any(state.is_out_of_patience() for state in active.values())
        ):
            for model, aucs in runner.aucs(
                eval_trees, last_eval_round, is_holdout=True
            ).items():
                active[model].aucs += aucs
            last_eval_round = round_no
            active = {
                model: state
                for model, state in active.items()
                if not state.is_out_of_patience()
            }
        if not active:
            return
