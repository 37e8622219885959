"""Gini decision trees, trained with Spark ML, stored as a node table and evaluated as a single `CASE` expression."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from fitmill.frames import collect_at_most, create_small_df
from fitmill.functions.sampling import SEED
from fitmill.functions.vectors import constant_array
from fitmill.operators.encoding import as_nominal
from fitmill.operators.ordering import with_running_totals
from fitmill.runtime import (
    cached,
    materialize,
    temporary_folder,
    repartition_for_training,
)

NODE_SCHEMA = "node_id int, feature int, threshold double, n_rows bigint, gini double, prediction int, class_counts array<bigint>"
# Deeper trees produce expressions that Spark cannot compile.
MAX_DEPTH = 10
# Impurity differences within this tolerance are treated as floating-point error.
GINI_TIE_TOLERANCE = 1e-12


class Node(NamedTuple):
    """A tree node. Node n routes rows whose `feature` value is at most `threshold` to node 2n, and others to 2n + 1.

    The root is node 1. Feature indices are one-based, and `feature` is None for leaves.
    """

    node_id: int
    feature: int | None = None
    threshold: float | None = None
    n_rows: int | None = None
    gini: float | None = None
    prediction: int | None = None
    class_counts: Sequence[int] | None = None

    @classmethod
    def of(cls, node_id: int, class_counts: Sequence[int]) -> "Node":
        """Create a leaf from training class counts. It predicts the majority class, choosing the lowest on ties."""
        n_rows = sum(class_counts)
        gini = 1 - sum((count / n_rows) ** 2 for count in class_counts)
        return cls(
            node_id,
            None,
            None,
            n_rows,
            gini,
            class_counts.index(max(class_counts)),
            class_counts,
        )

    @property
    def shares(self) -> list[float] | None:
        """The class proportions of the node's training rows, or None if the counts are unknown."""
        return self.class_counts and [
            count / self.n_rows for count in self.class_counts
        ]


class Tree:
    """A decision tree classifier over `features`: an array, or a sparse map with one-based keys and implicit zeros.

    An empty tree predicts null.
    """

    def __init__(self, nodes: Iterable[Node]):
        self.nodes = {node.node_id: node for node in sorted(nodes)}

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Tree":
        """Load a tree whose `table` was saved as Parquet."""
        nodes = collect_at_most(
            spark.read.schema(NODE_SCHEMA).parquet(path),
            2 ** (MAX_DEPTH + 1) - 1,
            "tree nodes",
        )
        return cls(Node(*node) for node in nodes)

    @property
    def depth(self) -> int:
        """The number of splits on the longest path."""
        return max(self.nodes, default=1).bit_length() - 1

    def cut_to(self, max_depth: int) -> "Tree":
        """Return a copy pruned to `max_depth`. Training is greedy, so it predicts like a tree fitted to that depth."""
        last_level_start = 2**max_depth
        return Tree(
            (
                node
                if node.node_id < last_level_start
                else node._replace(feature=None, threshold=None)
            )
            for node in self.nodes.values()
            if node.node_id < 2 * last_level_start
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return the tree as a DataFrame with one row per node."""
        return create_small_df(spark, self.nodes.values(), NODE_SCHEMA)

    def leaf(self) -> Column:
        """Return an expression for each row's leaf ID."""
        return self._descend(1, lambda node: node.node_id)

    def predict(self) -> Column:
        """Return an expression for each row's predicted class."""
        return self._descend(1, lambda node: node.prediction)

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `leaf`, `prediction` and `probabilities` (the class proportions of the leaf's training rows)."""
        probs = [
            self.nodes.get(node_id, Node(node_id)).shares
            for node_id in range(max(self.nodes, default=0) + 1)
        ]
        predictions_df = df.withColumns(
            {"leaf": self.leaf(), "prediction": self.predict()}
        )
        return predictions_df.withColumn(
            "probabilities", constant_array(probs, "array<double>")[F.col("leaf")]
        )

    def _descend(
        self, node_id: int, get_leaf_value: Callable[[Node], int | None]
    ) -> Column:
        node = self.nodes.get(node_id)
        if node is None or node.feature is None:
            return F.lit(node and get_leaf_value(node)).cast("int")
        left = self._descend(2 * node_id, get_leaf_value)
        right = self._descend(2 * node_id + 1, get_leaf_value)
        value = F.coalesce(F.element_at("features", node.feature), F.lit(0.0))
        return F.when(value <= node.threshold, left).otherwise(right)


@dataclass(frozen=True)
class TreeSettings:
    """Tree hyperparameters: the maximum depth and the maximum number of bins per feature."""

    max_depth: int
    max_bins: int = 32

    def __post_init__(self):
        if self.max_depth > MAX_DEPTH:
            raise ValueError(f"Trees may be at most {MAX_DEPTH} deep")


def fit_tree(
    df: DataFrame, key: str, label_col: str, n_classes: int, params: TreeSettings
) -> Tree:
    """Fit a tree on `features` to predict `label_col`, a class index from 0 to `n_classes - 1`.

    `key` uniquely identifies a row and makes the tree independent of input order and partitioning.
    """
    n_rows = df.count()
    if not n_rows:
        return Tree([])
    train_df = repartition_for_training(
        df.select(key, label_col, "features"), [key], n_rows
    ).select(
        as_nominal(F.col(label_col), "label", max(n_classes, 2)),
        array_to_vector("features").alias("features"),
    )
    estimator = DecisionTreeClassifier(
        maxDepth=params.max_depth,
        maxBins=params.max_bins,
        minInfoGain=GINI_TIE_TOLERANCE,
        seed=SEED,
    )
    with cached(train_df):
        return Tree(_extract_nodes(df.sparkSession, estimator.fit(train_df)))


def _extract_nodes(
    spark: SparkSession, model: DecisionTreeClassificationModel
) -> Iterator[Node]:
    """Save the model and read back its nodes, since no other public API exposes their class counts."""
    with temporary_folder(spark) as path:
        model.save(path)
        return _traverse_nodes(
            {row.id: row for row in spark.read.parquet(f"{path}/data").collect()}, 0, 1
        )


def _traverse_nodes(
    saved_nodes: Mapping[int, Row], saved_id: int, node_id: int
) -> Iterator[Node]:
    row = saved_nodes[saved_id]
    node = Node.of(node_id, [int(count) for count in row.impurityStats])
    if row.leftChild < 0:
        yield node
        return
    yield node._replace(
        feature=row.split.featureIndex + 1,
        threshold=row.split.leftCategoriesOrThreshold[0],
    )
    yield from _traverse_nodes(saved_nodes, row.leftChild, 2 * node_id)
    yield from _traverse_nodes(saved_nodes, row.rightChild, 2 * node_id + 1)


def find_best_stumps(long_df: DataFrame, classes: Sequence[int]) -> DataFrame:
    """For each `feature`, find the midpoint between adjacent values that minimizes the Gini impurity of `label`.

    `long_df` has one row per sample and feature. Unlike a binned tree, this evaluates every threshold, computing left
    class counts as running totals over the feature's distinct values. Ties are broken by lowest threshold.
    """
    count_cols = [f"class_{i}" for i in range(len(classes))]
    histogram_df = materialize(
        long_df.groupBy("feature", "value").agg(
            *(
                F.count_if(F.col("label") == label).alias(name)
                for label, name in zip(classes, count_cols, strict=True)
            )
        )
    )
    # Each broadcast below has one row per feature.
    totals_df = histogram_df.groupBy("feature").agg(
        *(F.sum(name).alias(f"all_{name}") for name in count_cols)
    )
    cumulative_df = with_running_totals(
        histogram_df, ["feature"], ["value"], {c: F.col(c) for c in count_cols}
    )
    left = [F.col(name) for name in count_cols]
    right = [F.col(f"all_{name}") - F.col(name) for name in count_cols]
    gini = (weighted_gini_impurity(left) + weighted_gini_impurity(right)) / sum(
        left + right
    )
    splits_df = materialize(
        cumulative_df.join(F.broadcast(totals_df), "feature")
        .select(
            "feature",
            "value",
            sum(left).alias("n_left"),
            sum(right).alias("n_right"),
            gini.alias("gini"),
        )
        .filter(F.col("n_right") > 0)
    )
    min_gini_df = splits_df.groupBy("feature").agg(F.min("gini").alias("lowest"))
    best_splits_df = (
        splits_df.join(F.broadcast(min_gini_df), "feature")
        .filter(F.col("gini") <= F.col("lowest") + GINI_TIE_TOLERANCE)
        .groupBy("feature")
        .agg(F.min(F.struct("value", "n_left", "n_right", "gini")).alias("best"))
    )
    return (
        histogram_df.join(F.broadcast(best_splits_df), "feature")
        .filter(F.col("value") > F.col("best.value"))
        .groupBy("feature", "best")
        .agg((F.col("best.value") / 2 + F.min("value") / 2).alias("threshold"))
        .select("feature", "threshold", "best.n_left", "best.n_right", "best.gini")
    )


def weighted_gini_impurity(class_counts: Sequence[Column]) -> Column:
    """Return the Gini impurity of one side of a split, multiplied by its row count."""
    return sum(class_counts) - F.try_divide(
        sum(count**2 for count in class_counts), sum(class_counts)
    )
