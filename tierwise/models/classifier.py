"""A fitted model stored as a table of tree nodes and compiled to a column expression for scoring."""

from collections import defaultdict
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tierwise.models.settings import Boosting
from tierwise.operators.features import numeric_value, raw_value

NODE_SCHEMA = """
    tree_no int, node_no int, gradient double, hessian double, leaf_value double, feature string, gain double,
    missing_left boolean, threshold double, left_categories array<string>
"""


class Node(NamedTuple):
    """A tree node in ``NODE_SCHEMA``. Trees and nodes are 1-indexed, and node n has children 2n (left) and 2n + 1.

    A leaf has a ``leaf_value``. At a split, a row goes left if its ``feature`` is below ``threshold`` or in
    ``left_categories``, and missing values follow ``missing_left``. ``gradient`` and ``hessian`` are summed
    over the sampled training rows that reached the node.
    """

    tree_no: int
    node_no: int
    gradient: float
    hessian: float
    leaf_value: float | None = None
    feature: str | None = None
    gain: float | None = None
    missing_left: bool | None = None
    threshold: float | None = None
    left_categories: list[str] | None = None


@dataclass(frozen=True)
class Classifier:
    """A fitted gradient-boosted tree classifier with its features, hyperparameters and training metrics.

    Attributes:
        best_gains: Each feature's highest candidate split gain at any node, whether or not the split was chosen.
        holdout_aucs, train_aucs: The AUC after each boosting round, for the rounds that were evaluated.
    """

    features: Sequence[str]
    nodes: Sequence[Node]
    boosting: Boosting
    best_gains: Mapping[str, float]
    holdout_aucs: Sequence[float]
    train_aucs: Sequence[float]

    @property
    def tree_count(self) -> int:
        return max(node.tree_no for node in self.nodes)

    def importances(self) -> list[tuple[str, float]]:
        """Return each feature's fraction of the total gain, in descending order with ties broken by name."""
        gains = dict.fromkeys(self.features, 0.0)
        for node in self._splits():
            gains[node.feature] += node.gain
        total = sum(gains.values()) or 1.0
        return sorted(
            ((name, gain / total) for name, gain in gains.items()),
            key=lambda item: (-item[1], item[0]),
        )

    def score(self, frame: DataFrame) -> DataFrame:
        """Add ``score``, the predicted probability that ``y`` is 1. Scoring runs in the JVM and needs no join.

        Unseen categories go right at every split. A numeric feature absent from the DataFrame defaults to 0.
        """
        leaves_df = self._with_leaves(frame, lambda leaf: f"{leaf.leaf_value!r}D")
        # Reference the array twice so Spark does not inline the trees into this expression, which it cannot compile.
        margin_sql = f"aggregate(slice(_leaves, 2, {self.tree_count}), _leaves[0], (total, value) -> total + value)"
        return leaves_df.withColumn(
            "score", F.expr(f"1 / (1 + exp(-{margin_sql}))")
        ).drop("_leaves")

    def rows_per_node(self, frame: DataFrame) -> DataFrame:
        """Count the rows (``n_rows``) passing through each ``tree_no`` and ``node_no``, omitting unreached nodes."""
        leaves_df = self._with_leaves(frame, lambda leaf: str(leaf.node_no))
        counts_df = (
            leaves_df.select(F.posexplode_outer("_leaves").alias("tree", "leaf"))
            .groupBy("tree", "leaf")
            .count()
        )
        path = F.array(
            *(F.shiftright("leaf", levels) for levels in range(self.boosting.depth + 1))
        )
        visits_df = counts_df.select(
            (F.col("tree") + 1).alias("tree_no"),
            F.explode(path).alias("node_no"),
            "count",
        )
        return (
            visits_df.filter("node_no > 0")
            .groupBy("tree_no", "node_no")
            .agg(F.sum("count").alias("n_rows"))
        )

    def _splits(self) -> list[Node]:
        return [node for node in self.nodes if node.feature is not None]

    def _with_leaves(
        self, frame: DataFrame, leaf_to_sql: Callable[[Node], str]
    ) -> DataFrame:
        """Add ``_leaves``, an array with the ``leaf_to_sql`` value of the leaf the row reaches in each tree."""
        fields = {field.name: field for field in frame.schema}
        input_cols = []
        aliases = {}
        for feature, is_numeric in sorted(
            {(node.feature, node.threshold is not None) for node in self._splits()}
        ):
            if is_numeric:
                value = (
                    numeric_value(fields[feature]) if feature in fields else F.lit(0.0)
                )
            else:
                value = (
                    raw_value(fields[feature]) if feature in fields else F.lit(None)
                ).cast("string")
            aliases[feature] = f"_input{len(input_cols)}"
            input_cols.append(value.alias(aliases[feature]))

        trees = defaultdict(dict)
        for node in self.nodes:
            trees[node.tree_no][node.node_no] = node

        def tree_to_sql(tree: Mapping[int, Node], node_no: int) -> str:
            if (node := tree[node_no]).feature is None:
                return leaf_to_sql(node)
            return _split_to_sql(
                node,
                aliases[node.feature],
                tree_to_sql(tree, 2 * node_no),
                tree_to_sql(tree, 2 * node_no + 1),
            )

        first_tree, *other_trees = (
            tree_to_sql(trees[tree_no], 1) for tree_no in sorted(trees)
        )
        # A single lambda excludes the trees from whole-stage codegen, whose generated method would be too large for
        # the JVM to compile. Spark generates separate small methods for them instead.
        leaves_sql = ", ".join(
            [f"transform(array({first_tree}), leaf -> leaf)[0]", *other_trees]
        )
        # Produce the inputs with a generator. With plain column aliases, Spark's constraint propagation would rewrite
        # a downstream filter on the result for every subset of them.
        inputs_df = (
            frame.select("*", F.inline(F.array(F.struct(*input_cols))))
            if input_cols
            else frame
        )
        return inputs_df.withColumn("_leaves", F.expr(f"array({leaves_sql})")).drop(
            *aliases.values()
        )


def _split_to_sql(split: Node, column: str, left_sql: str, right_sql: str) -> str:
    """Render a split as SQL. Comparisons with null are never true, so missing values take the ``else`` branch."""
    if split.threshold is not None:
        goes_left = f"{column} < {split.threshold!r}D"
    elif split.left_categories:
        # Hex literals need no escaping and are not subject to variable substitution.
        literals = ", ".join(
            f"string(X'{category.encode().hex()}')"
            for category in split.left_categories
        )
        goes_left = f"{column} IN ({literals})"
    else:
        return f"if({column} IS NULL, {left_sql}, {right_sql})"
    return (
        f"if(NOT {goes_left}, {right_sql}, {left_sql})"
        if split.missing_left
        else f"if({goes_left}, {left_sql}, {right_sql})"
    )


def unscored(frame: DataFrame) -> DataFrame:
    """Add null ``score`` and ``tier`` columns, for rows whose model could not be fitted."""
    return frame.withColumns(
        {"score": F.lit(None).cast("double"), "tier": F.lit(None).cast("int")}
    )
