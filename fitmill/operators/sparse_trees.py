"""Train a Gini decision tree on sparse features, at a cost that scales with the number of non-zero entries.

Spark's tree learner bins every feature of every row, which is too expensive for wide tables. Here each tree level
takes one aggregation over the non-zero entries, and zero counts are derived by subtracting from the node's totals.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Row, Window, functions as F

from fitmill.frames import create_small_df
from fitmill.operators.lookups import KeyedTable
from fitmill.operators.ordering import with_running_totals
from fitmill.operators.trees import (
    GINI_TIE_TOLERANCE,
    Node,
    Tree,
    TreeSettings,
    weighted_gini_impurity,
)
from fitmill.runtime import materialize

GINI_DIGITS = 12


def fit_sparse_tree(
    df: DataFrame, label_col: str, n_classes: int, params: TreeSettings
) -> Tree:
    """Fit a tree on `features`, a map of one-based indices to non-zero values, with zero-based classes in `label_col`.

    Ties are broken by lowest feature index, then by lowest threshold.
    """
    class_counts = list(
        df.agg(*(F.count_if(F.col(label_col) == c) for c in range(n_classes))).first()
    )
    if not any(class_counts):
        return Tree([])
    thresholds, nodes = _compute_thresholds(df, params.max_bins), {
        1: Node.of(1, class_counts)
    }
    for depth in range(params.max_depth):
        impure = {
            node.node_id: node.class_counts
            for node in nodes.values()
            if node.node_id >> depth and node.gini
        }
        for split in _find_best_splits(
            df.withColumn("node", Tree(nodes.values()).leaf()),
            label_col,
            impure,
            thresholds,
        ):
            parent = nodes[split.node]
            if split.gini < parent.gini - GINI_TIE_TOLERANCE:
                right = [
                    total - left
                    for total, left in zip(parent.class_counts, split.left, strict=True)
                ]
                nodes[split.node] = parent._replace(
                    feature=split.feature, threshold=split.threshold
                )
                nodes |= {
                    child: Node.of(child, side)
                    for child, side in enumerate([split.left, right], 2 * split.node)
                }
    return Tree(nodes.values())


def _compute_thresholds(df: DataFrame, max_bins: int) -> KeyedTable:
    """Compute each feature's ascending `thresholds`: the midpoints between adjacent bins, followed by infinity.

    Zero has its own bin. Other values get one bin each for low-cardinality features and equal-frequency bins otherwise.
    """
    entries = df.select(F.explode("features").alias("feature", "value"))
    value_counts = materialize(
        entries.groupBy("feature", "value").agg(F.count("*").alias("n_rows"))
    )
    totals = value_counts.groupBy("feature").agg(
        F.count("*").alias("n_values"), F.sum("n_rows").alias("n_entries")
    )
    ranked = with_running_totals(
        value_counts,
        ["feature"],
        ["value"],
        {"place": F.lit(1), "end": F.col("n_rows")},
    )
    freq_bin = F.floor(
        (F.col("end") - F.col("n_rows")) * max(max_bins - 2, 1) / F.col("n_entries")
    )
    bins = (
        KeyedTable.measure("feature", totals)
        .join(ranked)
        .groupBy(
            "feature",
            F.signum("value"),
            F.when(F.col("n_values") < max_bins, F.col("place")).otherwise(freq_bin),
        )
        .agg(F.array(F.min("value"), F.max("value")).alias("ends"))
        .groupBy("feature")
        .agg(
            F.sort_array(
                F.array_append(F.collect_list("ends"), F.lit([0.0, 0.0]))
            ).alias("bins")
        )
    )
    midpoints = F.transform(
        "bins", lambda bounds, i: bounds[1] / 2 + F.get("bins", i + 1)[0] / 2
    )
    thresholds = F.transform(
        midpoints, lambda midpoint: F.coalesce(midpoint, F.lit(float("inf")))
    )
    return KeyedTable.measure(
        "feature", materialize(bins.select("feature", thresholds.alias("thresholds")))
    )


def _find_best_splits(
    df: DataFrame,
    label_col: str,
    nodes: Mapping[int, Sequence[int]],
    thresholds: KeyedTable,
) -> list[Row]:
    """Return the `feature` and `threshold` that minimize `gini` for each `node`, with the `left` class counts."""
    if not nodes:
        return []
    classes = range(len(next(iter(nodes.values()))))
    active_df = df.filter(F.col("node").isin(*nodes))
    entries = active_df.select(
        "node", label_col, F.explode("features").alias("feature", "value")
    )
    bin_exprs = {
        name: F.expr(f"filter(thresholds, threshold -> threshold >= {name})[0]")
        for name in ("value", "0")
    }
    hist = (
        thresholds.join(entries)
        .groupBy(
            "node",
            "feature",
            bin_exprs["value"].alias("own_bin"),
            bin_exprs["0"].alias("zero_bin"),
        )
        .agg(
            F.array(*(F.count_if(F.col(label_col) == c) for c in classes)).alias(
                "counts"
            )
        )
    )
    # Count all of a node's rows in the zero bin, then subtract each non-zero entry from it and add it to its own bin.
    deltas = hist.selectExpr(
        "node",
        "feature",
        "counts",
        "stack(2, own_bin, 1, zero_bin, -1) AS (threshold, sign)",
    )
    totals = create_small_df(
        df.sparkSession, nodes.items(), "node int, totals array<bigint>"
    )
    window = Window.partitionBy("node", "feature").orderBy("threshold")
    has_zeros = (F.col("threshold") >= 0).cast("int")
    left = [
        F.sum(F.col("sign") * F.col("counts")[c]).over(window)
        + has_zeros * F.col("totals")[c]
        for c in classes
    ]
    splits = deltas.join(F.broadcast(totals), "node").withColumn("left", F.array(*left))

    left = [F.col("left")[c] for c in classes]
    right = [F.col("totals")[c] - left[c] for c in classes]
    gini = F.round(
        (weighted_gini_impurity(left) + weighted_gini_impurity(right))
        / sum(left + right),
        GINI_DIGITS,
    )
    candidates = (
        splits.withColumn("gini", gini)
        .filter(F.col("gini").isNotNull())
        .groupBy("node")
    )
    best_splits = candidates.agg(
        F.min(F.struct("gini", "feature", "threshold", "left")).alias("best")
    )
    return best_splits.select("node", "best.*").collect()
