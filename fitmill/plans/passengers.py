"""Cluster ship passengers and profile the resulting segments."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.frames import create_small_df
from fitmill.operators.cleaning import RequiredFields
from fitmill.operators.clustering import fit_kmeans, refine_clusters, sweep_kmeans
from fitmill.operators.encoding import Vocabulary
from fitmill.operators.metrics import weighted_mean
from fitmill.operators.profiling import group_means
from fitmill.operators.silhouettes import group_silhouettes, overall_silhouette
from fitmill.runtime import cached, materialize
from fitmill.sources.catalog import PASSENGERS
from fitmill.sources.outputs import Outputs
from fitmill.workflows.tabular import Segment

__all__ = [
    "passenger_class_profile",
    "passenger_silhouette",
    "passenger_segmentation",
    "passenger_segment_centers",
    "passenger_segments_warm_start",
    "passenger_segment_count_sweep",
]

NUMERIC_COLUMNS = ("survived", "pclass", "age", "fare")
COMPLETE = RequiredFields(NUMERIC_COLUMNS, ("sex", "embarked"))
# Clustering features. They are not scaled, so fare and age dominate the distances.
FEATURES = (*NUMERIC_COLUMNS, "gender", "boarded")

N_CLUSTERS = 8
SEED = 3
# Bucket boundaries that define the initial clusters for the warm start.
FARE_BANDS = (15, 50, 150)
AGE_BAND = 30


def _load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    return COMPLETE.complete_rows(
        PASSENGERS.read(spark, data_dir), keep=["passenger_id"]
    )


def _index_categories(passengers: DataFrame) -> DataFrame:
    """Replace `sex` and `embarked` with the frequency-ordered indices `gender` and `boarded`."""
    indexed_df = Vocabulary.learn(passengers, COMPLETE.texts).index(
        passengers, COMPLETE.texts
    )
    renamed_df = indexed_df.withColumnsRenamed(
        {"sex_index": "gender", "embarked_index": "boarded"}
    )
    return renamed_df.select("passenger_id", *FEATURES)


def passenger_class_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each travel class's feature means with the overall means."""
    features = [name for name in FEATURES if name != "pclass"]
    class_means = materialize(
        group_means(
            _index_categories(_load_passengers(spark, data_dir)), ["pclass"], features
        )
    )
    overall_means = class_means.agg(
        *(weighted_mean(F.col(f"mean_{name}")) for name in features)
    )
    comparisons = [
        F.struct(
            F.lit(name).alias("feature"),
            "n_rows",
            F.col(f"mean_{name}").alias("class_mean"),
            F.lit(mean).cast("double").alias("overall_mean"),
        )
        for name, mean in zip(features, overall_means.first(), strict=True)
    ]
    return class_means.select("pclass", F.inline(F.array(*comparisons)))


def passenger_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-class and overall silhouette scores, treating travel classes as clusters."""
    with cached(_load_passengers(spark, data_dir)) as passengers:
        class_scores = materialize(
            group_silhouettes(_index_categories(passengers), FEATURES, "pclass")
        )
    return class_scores.withColumn(
        "overall_silhouette", class_scores.agg(overall_silhouette()).scalar()
    )


def passenger_segmentation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_CLUSTERS,
    listed_cluster: int = 1,
) -> DataFrame:
    """Assign each passenger with a complete record to one of `k` k-means clusters.

    Also writes the `centers`, the `silhouette`, the `overall_means`, each cluster's size and means as `profiles`,
    and the `members` of `listed_cluster`.
    """
    outputs = Outputs(spark, output_dir)
    raw = PASSENGERS.read(spark, data_dir).withColumnsRenamed(
        {"sex": "gender", "embarked": "boarded"}
    )
    workflow = Segment(
        key="passenger_id",
        measures=NUMERIC_COLUMNS,
        categories=("gender", "boarded"),
        k=k,
        seed=SEED,
    )
    assignments = workflow.run(raw, outputs).drop("split")
    outputs.write("members", assignments.filter(F.col("cluster") == listed_cluster))
    return assignments


def passenger_segment_centers(
    spark: SparkSession, data_dir: str, *, k: int = N_CLUSTERS
) -> DataFrame:
    """Return each k-means cluster's centroid, size and within-cluster sum of squared distances."""
    with cached(_load_passengers(spark, data_dir)) as passengers:
        features_df = _index_categories(passengers)
        centers = fit_kmeans(features_df, FEATURES, k, SEED)
        totals = (
            centers.assign(features_df)
            .groupBy("cluster")
            .agg(F.count("*"), F.sum("cost"))
            .collect()
        )
    stats_by_cluster = {cluster: (n_rows, cost) for cluster, n_rows, cost in totals}
    rows = [
        (cluster, center, *stats_by_cluster.get(cluster, (0, 0.0)))
        for cluster, center in centers.points.items()
    ]
    return create_small_df(
        spark, rows, "cluster int, center array<double>, n_rows bigint, cost double"
    )


def passenger_segments_warm_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Warm-start k-means from fare and age buckets, and profile the resulting clusters."""
    fare_bucket = sum((F.col("fare") > boundary).cast("int") for boundary in FARE_BANDS)
    initial_cluster = 2 * fare_bucket + (F.col("age") > AGE_BAND).cast("int")
    with cached(_load_passengers(spark, data_dir)) as passengers:
        features_df = _index_categories(passengers)
        centers = refine_clusters(features_df, FEATURES, initial_cluster)
    return group_means(centers.assign(features_df), ["cluster"], FEATURES)


def passenger_segment_count_sweep(
    spark: SparkSession, data_dir: str, *, max_k: int = 10
) -> DataFrame:
    """Return the k-means centroids, cost and silhouette score for each k from 2 to `max_k`, to help choose k."""
    k_values = range(2, max_k + 1)
    with cached(_load_passengers(spark, data_dir)) as passengers:
        runs = sweep_kmeans(_index_categories(passengers), FEATURES, k_values, SEED)
    rows = [
        (k, list(run.centers.points.values()), *run[1:])
        for k, run in zip(k_values, runs, strict=True)
    ]
    return create_small_df(
        spark,
        rows,
        "k int, centers array<array<double>>, cost double, silhouette double",
    )
