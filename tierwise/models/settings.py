"""Hyperparameters for gradient-boosted trees."""

from dataclasses import dataclass


@dataclass(frozen=True)
class Boosting:
    """Boosting hyperparameters.

    A model depends only on these and the training data, not on row order, partitioning or cluster size.

    Attributes:
        learning_rate, leaf_penalty: A leaf's value is ``-learning_rate * gradient / (hessian + leaf_penalty)``.
        min_leaf_hessian: The minimum hessian sum required in each child of a split.
        subsample: The fraction of rows sampled per tree, and of features sampled per tree level.
        patience: Stop early after this many trees without an improvement in holdout AUC, and drop the trees after
            the best round. All trees are kept if this is None or the holdout set does not contain both classes.
        min_category_rows: Categories with fewer rows in a node are pooled and go right, like unseen categories.
        bins, edge_rows: Numeric features are discretized into at most ``bins`` bins. The edges are quantiles of
            about ``edge_rows`` rows per model, sampled by key. This limit does not apply to growing the trees.
    """

    trees: int = 100
    depth: int = 3
    positive_weight: float = 4.0
    learning_rate: float = 0.3
    leaf_penalty: float = 0.1
    min_leaf_hessian: float = 1.0
    subsample: float = 0.8
    patience: int | None = 50
    min_category_rows: int = 20
    bins: int = 64
    edge_rows: int = 100_000
    seed: int = 100

    def __post_init__(self) -> None:
        counts = (
            self.trees,
            self.depth,
            self.bins,
            self.edge_rows,
            1 if self.patience is None else self.patience,
        )
        if (
            min(counts) < 1
            or not 0 < self.subsample <= 1
            or min(self.leaf_penalty, self.min_leaf_hessian) <= 0
        ):
            raise ValueError(
                f"Counts and penalties must be positive, and the subsample a share above 0: {self}"
            )

    def leaf_value(self, gradient: float, hessian: float) -> float:
        """Return the regularized Newton step for the log loss gradient and hessian sums, scaled by the learning rate."""
        return -self.learning_rate * gradient / (hessian + self.leaf_penalty)
