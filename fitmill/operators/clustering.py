"""Euclidean k-means over numeric columns, with random or caller-supplied initialisation."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Row, SparkSession, functions as F

from fitmill.frames import collect_at_most, create_small_df
from fitmill.functions.batches import squared_distances, stack_columns, to_list_array
from fitmill.functions.vectors import constant_array, squared_distance
from fitmill.operators.metrics import weighted_mean
from fitmill.operators.silhouettes import point_silhouettes
from fitmill.runtime import (
    cached,
    run_concurrently,
    materialize,
    repartition_for_training,
)

MAX_ITERATIONS = 20
MAX_CLUSTERS = 1_000


@dataclass(frozen=True)
class Centers:
    """Cluster centres in the feature space of `columns`, keyed by cluster ID."""

    columns: Sequence[str]
    points: Mapping[int, Sequence[float]]

    def as_arrays(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted cluster IDs and their centres."""
        cluster_ids = sorted(self.points)
        return np.array(cluster_ids, np.int32), np.array(
            [self.points[cluster_id] for cluster_id in cluster_ids]
        )

    def assign(self, df: DataFrame) -> DataFrame:
        """Add the nearest `cluster` and the squared distance to it as `cost`. Ties go to the lowest cluster ID."""
        cluster_ids, centers = self.as_arrays()
        distances = F.array(
            *(squared_distance(self.columns, center) for center in centers)
        )
        nearest = F.array_position("_distances", F.array_min("_distances")).cast("int")
        cluster_id = F.get(constant_array(cluster_ids.tolist(), "int"), nearest - 1)
        return (
            df.withColumn("_distances", distances.cast("array<double>"))
            .withColumns({"cluster": cluster_id, "cost": F.array_min("_distances")})
            .drop("_distances")
        )

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per `cluster` with its `center`."""
        return create_small_df(
            spark, self.points.items(), "cluster int, center array<double>"
        )


def _distinct_points(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deduplicate points, with the row count as `weight`. Duplicates always share a cluster, so one is enough."""
    return materialize(df.groupBy(*columns).agg(F.count("*").alias("weight")))


def fit_kmeans(df: DataFrame, columns: Sequence[str], k: int, seed: int) -> Centers:
    """Fit k-means with an initialisation that depends only on the data and the seed.

    Returns fewer than `k` centres only if there are fewer than `k` distinct points.
    """
    return _fit_with_spark(
        _distinct_points(df, columns), columns, [k], seed, MAX_ITERATIONS
    )[0]


class ScoredCenters(NamedTuple):
    """Centres with their within-cluster sum of squares and mean silhouette (None with fewer than two clusters)."""

    centers: Centers
    cost: float = 0.0
    silhouette: float | None = None


def sweep_kmeans(
    df: DataFrame, columns: Sequence[str], k_values: Sequence[int], seed: int
) -> list[ScoredCenters]:
    """Fit and score k-means for each k. Spark initialises the centres, then all runs share each pass over the data."""
    with cached(_distinct_points(df, columns)) as points:
        initial_centers = _fit_with_spark(
            points, columns, k_values, seed, n_iterations=1
        )
        return _score_clusterings(
            points,
            _run_lloyd_iterations(
                points, initial_centers, MAX_ITERATIONS - 1, keep_empty=True
            ),
        )


def refine_clusters(
    df: DataFrame,
    columns: Sequence[str],
    initial_cluster: Column,
    n_moves: int = MAX_ITERATIONS,
) -> Centers:
    """Run k-means from the `initial_cluster` assignments, which Spark's estimator does not support.

    Assigning rows to the returned centres counts as the last of `n_moves` iterations. Empty clusters are dropped.
    """
    mean = F.array(*(weighted_mean(F.col(name), "weight") for name in columns))
    with cached(
        _distinct_points(
            df.withColumn("cluster", initial_cluster), [*columns, "cluster"]
        )
    ) as points:
        means = collect_at_most(
            points.groupBy("cluster").agg(mean), MAX_CLUSTERS, "clusters"
        )
        return _run_lloyd_iterations(
            points, [Centers(columns, dict(means))], n_moves - 1, keep_empty=False
        )[0]


def _fit_with_spark(
    points: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    seed: int,
    n_iterations: int,
) -> list[Centers]:
    n_points = points.count()
    vectors = repartition_for_training(points, columns, n_points).select(
        array_to_vector(F.array(*columns).cast("array<double>")).alias("features"),
        "weight",
    )

    def fit(k: int) -> Centers:
        if n_points <= k:
            centers = sorted(
                row.features.toArray().tolist() for row in vectors.collect()
            )
            return Centers(columns, dict(enumerate(centers)))
        estimator = KMeans(k=k, seed=seed, maxIter=n_iterations, weightCol="weight")
        centers = estimator.fit(vectors).clusterCenters()
        if len(centers) < k:
            # An extreme outlier can consume a whole initialisation step, so the default two may find too few centres.
            centers = estimator.setInitSteps(k).fit(vectors).clusterCenters()
        return Centers(
            columns,
            {cluster_id: center.tolist() for cluster_id, center in enumerate(centers)},
        )

    with cached(vectors):
        return run_concurrently(points.sparkSession, fit, k_values)


def _run_lloyd_iterations(
    points: DataFrame,
    initial_centers: Sequence[Centers],
    n_iterations: int,
    keep_empty: bool,
) -> list[Centers]:
    """Apply Lloyd's algorithm to several runs at once, each until it converges or reaches `n_iterations`."""
    runs = list(initial_centers)
    active_runs = [run for run, centers in enumerate(runs) if centers.points]
    for _ in range(n_iterations):
        if not active_runs:
            break
        previous_centers = {run: runs[run] for run in active_runs}
        for run, clusters in _summarise_clusters(points, previous_centers).items():
            means = {cluster.cluster: cluster.mean for cluster in clusters}
            runs[run] = replace(
                runs[run], points=runs[run].points | means if keep_empty else means
            )
        active_runs = [run for run in active_runs if runs[run] != previous_centers[run]]
    return runs


def _summarise_clusters(
    points: DataFrame, runs: Mapping[int, Centers]
) -> dict[int, list[Row]]:
    """Assign points to their nearest centre and return the `weight`, `mean` and `cost` per run and non-empty `cluster`.

    Uses NumPy because a Spark expression with the centres as literals would be recompiled on every iteration.
    """
    columns = next(iter(runs.values())).columns
    center_arrays = {run: centers.as_arrays() for run, centers in runs.items()}

    def compute_partial_sums(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = {
            run: np.zeros((2 + len(columns), len(cluster_ids)))
            for run, (cluster_ids, _) in center_arrays.items()
        }
        for batch in batches:
            values = stack_columns(batch, columns)
            weights = batch["weight"].to_numpy()
            weighted_terms = np.vstack([weights, values.T * weights])
            for run, (cluster_ids, centers) in center_arrays.items():
                distances = squared_distances(values, centers)
                nearest, costs = (
                    distances.argmin(axis=1),
                    distances.min(axis=1) * weights,
                )
                sums[run] += [
                    np.bincount(nearest, term, len(cluster_ids))
                    for term in (costs, *weighted_terms)
                ]
        for run, (cluster_ids, _) in center_arrays.items():
            keys, (costs, weights) = {
                "run": np.full_like(cluster_ids, run),
                "cluster": cluster_ids,
            }, sums[run][:2]
            yield pa.record_batch(
                {
                    **keys,
                    "cost": costs,
                    "weight": weights,
                    "sums": to_list_array(sums[run][2:].T),
                }
            )

    partial_sums = points.mapInArrow(
        compute_partial_sums,
        "run int, cluster int, cost double, weight double, sums array<double>",
    )
    mean_sql = ", ".join(f"sum(sums[{i}]) / sum(weight)" for i in range(len(columns)))
    aggregates = [
        F.expr(f"array({mean_sql}) AS mean"),
        *(F.sum(name).alias(name) for name in ("weight", "cost")),
    ]
    clusters = sorted(
        partial_sums.filter("weight > 0")
        .groupBy("run", "cluster")
        .agg(*aggregates)
        .collect()
    )
    return {
        run: [cluster for cluster in clusters if cluster.run == run] for run in runs
    }


def _score_clusterings(
    points: DataFrame, runs: Sequence[Centers]
) -> list[ScoredCenters]:
    """Score all runs in two passes over the distinct points."""
    if not runs or not runs[0].points:
        return [ScoredCenters(centers) for centers in runs]
    columns = runs[0].columns
    summaries = _summarise_clusters(points, dict(enumerate(runs)))
    cluster_stats = {}
    for run, clusters in summaries.items():
        centers = np.array([runs[run].points[cluster.cluster] for cluster in clusters])
        _, _, means, weights, costs = map(np.array, zip(*clusters))
        if len(clusters) > 1:
            cluster_stats[run] = (
                centers,
                means,
                weights,
                (costs / weights - np.square(means - centers).sum(axis=1)).clip(0),
            )

    def compute_partial_silhouettes(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = stack_columns(batch, columns)
            for run, (centers, means, weights, variances) in cluster_stats.items():
                nearest = squared_distances(values, centers).argmin(axis=1)
                scores = point_silhouettes(
                    squared_distances(values, means) + variances,
                    nearest,
                    weights[nearest],
                )
                yield pa.record_batch(
                    {
                        "run": [run],
                        "share": [scores @ batch["weight"].to_numpy() / weights.sum()],
                    }
                )

    partial_silhouettes = points.mapInArrow(
        compute_partial_silhouettes, "run bigint, share double"
    )
    silhouettes = dict(partial_silhouettes.groupBy("run").sum("share").collect())
    costs = (
        sum(cluster.cost for cluster in clusters) for clusters in summaries.values()
    )
    return [
        ScoredCenters(runs[run], cost, silhouettes.get(run))
        for run, cost in enumerate(costs)
    ]
