import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from fitmill.frames import create_small_df
from fitmill.operators.clustering import Centers, fit_kmeans, refine_clusters
from fitmill.operators.silhouettes import group_silhouettes, overall_silhouette
from tests.helpers import frame

XY = ["x", "y"]
SCHEMA = "x double, y double, planted int"


@pytest.fixture(scope="module")
def blobs(spark):
    noise = np.random.default_rng(0).integers(4, size=(400, 2))
    return create_small_df(
        spark, [(100 * (i % 4) + x, y, i % 4) for i, (x, y) in enumerate(noise)], SCHEMA
    )


def test_kmeans_recovers_ground_truth_centers_weighted_by_duplicates(blobs):
    centers = fit_kmeans(blobs, XY, 4, seed=3)
    np.testing.assert_allclose(
        sorted(centers.points.values()), frame(blobs).groupby("planted").mean()
    )
    assert centers.assign(blobs).select("planted", "cluster").distinct().count() == 4


def test_centers_are_independent_of_input_partitioning(blobs):
    first, second = (
        fit_kmeans(df, XY, 7, seed=3).points
        for df in (blobs, blobs.repartition(3, "y"))
    )
    np.testing.assert_allclose(list(first.values()), list(second.values()))


def test_fewer_points_than_clusters(spark):
    df = create_small_df(spark, [(1, 1, 0), (1, 1, 0), (2, 5, 0)], SCHEMA)
    assert fit_kmeans(df, XY, 8, seed=3).points == {0: [1, 1], 1: [2, 5]}
    assert fit_kmeans(df.limit(0), XY, 8, seed=3).points == {}


def test_assign_breaks_ties_by_lowest_cluster_id(spark):
    assigned = (
        Centers(XY, {7: [1, 0], 4: [-1, 0]})
        .assign(create_small_df(spark, [(0, 2, 0)], SCHEMA))
        .first()
    )
    assert (assigned.cluster, assigned.cost) == (4, 5.0)


def test_refinement_drops_empty_clusters(spark):
    df = create_small_df(spark, [(0, 0, 0), (1, 0, 1), (9, 0, 1), (10, 0, 2)], SCHEMA)
    assert refine_clusters(df, XY, F.col("planted"), n_moves=1).points == {
        0: [0, 0],
        1: [5, 0],
        2: [10, 0],
    }
    assert refine_clusters(df, XY, F.col("planted")).points == {
        0: [0.5, 0],
        2: [9.5, 0],
    }


def test_silhouette_matches_spark_ml_evaluator(blobs, as_on_a_cluster):
    df = blobs.withColumn("group", (F.col("x") + F.col("planted")) % 3)
    evaluator = ClusteringEvaluator(predictionCol="group", featuresCol="v")
    expected = evaluator.evaluate(
        VectorAssembler(inputCols=XY, outputCol="v").transform(df)
    )
    assert group_silhouettes(df, XY, "group").agg(overall_silhouette()).first()[
        0
    ] == pytest.approx(expected)


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(0, 0, 1), (0, 0, 1), (5, 0, 2)], [(1, 2, 1.0), (2, 1, 0.0)]),
        ([(0.1, 0.7, 1)] * 3 + [(0.1, 0.7, 2)] * 7, [(1, 3, 0.0), (2, 7, 0.0)]),
        ([(0, 0, 1), (1, 0, 1)], [(1, 2, None)]),
    ],
    ids=["lone point", "identical points", "one group"],
)
def test_degenerate_silhouettes(spark, rows, expected):
    actual = group_silhouettes(create_small_df(spark, rows, SCHEMA), XY, "planted")
    assert (
        sorted(actual.select("planted", "n_rows", "silhouette").collect()) == expected
    )


def test_extreme_outliers_do_not_reduce_cluster_count(blobs):
    outliers = create_small_df(
        blobs.sparkSession, [(10.0**power, 0, 0) for power in (7, 11, 15)], SCHEMA
    )
    assert len(fit_kmeans(blobs.union(outliers), XY, 7, seed=3).points) == 7
