import threading

import numpy as np
import pytest
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F

from fitmill.frames import create_small_df
from fitmill.operators.sparse_trees import fit_sparse_tree
from fitmill.operators.trees import Node, TreeSettings, find_best_stumps, fit_tree
from tests.helpers import assert_same_rows


@pytest.fixture(scope="module")
def planted(spark):
    """Return synthetic rows labelled by thresholds on two features; the third feature is noise."""
    df = spark.range(3000).selectExpr(
        "id", "id % 20D AS a", "id % 7D AS b", "double(hash(id)) AS noise"
    )
    label = F.when(F.col("a") <= 8, 1).when(F.col("b") <= 2, 2).otherwise(3)
    return df.withColumns({"features": F.array("a", "b", "noise"), "label": label})


def test_tree_recovers_ground_truth_splits(planted):
    tree = fit_tree(planted, "id", "label", 4, TreeSettings(max_depth=3))
    assert [node[:3] for node in tree.nodes.values() if node.feature] == [
        (1, 1, 8.5),
        (3, 2, 2.5),
    ]
    assert tree.depth == 2
    predictions = (
        tree.transform(planted).select("leaf", "prediction", "label").distinct()
    )
    assert sorted(predictions.collect()) == [(2, 1, 1), (6, 2, 2), (7, 3, 3)]


def test_tree_is_independent_of_input_partitioning(spark):
    df = spark.range(30_000).selectExpr(
        "id", "array(double(hash(id))) AS features", "pmod(hash(id, 1), 3) AS label"
    )
    input_dfs = df, df.repartition(5, "label")
    first, second = (
        fit_tree(input_df, "id", "label", 3, TreeSettings(max_depth=3)).nodes
        for input_df in input_dfs
    )
    assert len(first) > 1 and first == second


def test_truncated_tree_matches_shallow_tree_predictions(planted):
    df = planted.withColumn(
        "label",
        F.when(F.col("id") % 3 == 0, F.pmod(F.hash("id"), 4)).otherwise(F.col("label")),
    )
    shallow, deep = (
        fit_tree(df, "id", "label", 4, TreeSettings(depth)) for depth in (4, 6)
    )
    assert deep.depth == 6 and deep.cut_to(4).depth == 4
    assert df.filter(shallow.predict() != deep.cut_to(4).predict()).isEmpty()


def test_fit_tree_handles_single_row_and_empty_input(planted):
    single_row_tree = fit_tree(
        planted.filter("id = 0"), "id", "label", 4, TreeSettings(max_depth=3)
    )
    assert list(single_row_tree.nodes.values()) == [
        Node(1, n_rows=1, gini=0.0, prediction=1, class_counts=[0, 1, 0, 0])
    ]
    empty_tree = fit_tree(
        planted.filter("id < 0"), "id", "label", 4, TreeSettings(max_depth=3)
    )
    assert empty_tree.transform(planted).first().prediction is None


def test_dense_and_sparse_trees_match_spark_ml_probabilities(spark):
    rng = np.random.default_rng(0)
    features = rng.integers(-3, 4, (2000, 6)) * (rng.random((2000, 6)) < 0.5)
    labels = np.digitize(
        features @ [1, -0.8, 0.6, 0.4, 0, 0] + rng.normal(size=2000), [-1, 1]
    )
    schema = "id bigint, label bigint, features array<double>"
    dense_df = create_small_df(spark, zip(range(2000), labels, features * 1.0), schema)
    vector_df = dense_df.withColumn("features", array_to_vector("features"))
    stump = DecisionTreeClassifier(maxDepth=1).fit(vector_df)
    expected = stump.transform(vector_df).select("id", vector_to_array("probability"))
    entries = F.expr(
        "map_filter(map_from_arrays(sequence(1, 6), features), (index, value) -> value != 0)"
    )
    sparse_df = dense_df.withColumn("features", entries)
    settings = TreeSettings(3)

    trees = [
        (fit_tree(dense_df, "id", "label", 3, settings), dense_df),
        (fit_sparse_tree(sparse_df, "label", 3, settings), sparse_df),
    ]
    for tree, df in trees:
        assert_same_rows(
            tree.cut_to(1).transform(df).select("id", "probabilities").collect(),
            expected.collect(),
        )
    assert_same_rows(
        *(tree.transform(df).select("id", "prediction").collect() for tree, df in trees)
    )


def test_sparse_tree_bins_high_cardinality_feature(spark):
    df = spark.range(1, 1001).selectExpr(
        "map(9, double(id)) AS features", "int(id > 333) AS label"
    )
    assert fit_sparse_tree(df, "label", 2, TreeSettings(1, max_bins=12)).nodes[1][
        1:3
    ] == (9, 300.5)
    assert not fit_sparse_tree(df.limit(0), "label", 2, TreeSettings(1)).nodes


def test_stumps_break_ties_by_lowest_threshold_and_skip_constant_features(
    spark, as_on_a_cluster
):
    rows = [(1, value, label) for value, label in enumerate([0, 1, 1, 0])] + [
        (2, 5, label) for label in (0, 1)
    ]
    stumps = find_best_stumps(
        create_small_df(spark, rows, "feature int, value double, label int"), [0, 1]
    )
    assert_same_rows(stumps.collect(), [(1, 0.5, 1, 3, 1 / 3)])
