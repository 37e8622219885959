"""Monitor and refresh models as labelled data arrives. Each job publishes updated results after every micro-batch."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.frames import create_small_df
from fitmill.functions.fields import utc_month
from fitmill.operators import metrics
from fitmill.operators.elastic_net import ElasticNet
from fitmill.operators.lookups import KeyedTable
from fitmill.operators.moments import (
    MERGE_BUCKETS,
    MOMENTS_SCHEMA,
    Moments,
    collect_moments,
    merge_moments,
    partial_moments,
)
from fitmill.plans import ratings, rides, wine
from fitmill.runtime import cached
from fitmill.sources.catalog import RATINGS, RIDE_DAYS, WINE_LINES
from fitmill.streaming.sinks import BatchLog, run_available_now

__all__ = [
    "stream_wine_accuracy",
    "stream_rating_error_by_month",
    "stream_ride_model_refresh",
]

RIDGE = ElasticNet(strength=1.0, l1_ratio=0.0)

CONFUSION_SCHEMA = "label int, prediction int, n_rows bigint"
ACCURACY_SCHEMA = "n_scored bigint, n_rejected bigint, n_correct bigint, accuracy double, weighted_f1 double"
MONTH_SCHEMA = "month_start date, n_rows bigint, mean_rating double, mean_prediction double, rmse double"
MODEL_SCHEMA = "feature string, coefficient double, n_rows bigint"


def stream_wine_accuracy(
    spark: SparkSession, data_dir: str, output_dir: str, *, tree_path: str | None = None
) -> DataFrame:
    """Track a saved tree's cumulative accuracy and weighted F1 on new wine data; invalid lines go to `quarantine`."""
    tree = wine.load_tree(spark, tree_path)
    quarantine_log = BatchLog(
        spark, f"{output_dir}/quarantine", "line_no bigint, line string, status string"
    )
    confusion_log = BatchLog(spark, f"{output_dir}/confusion_counts", CONFUSION_SCHEMA)
    accuracy_log = BatchLog(spark, f"{output_dir}/accuracy", ACCURACY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            tree.transform(wine.parse_lines(batch_df)).drop("features")
        ) as scored_df:
            quarantine_log.append(batch_id, wine.filter_rejected(scored_df))
            counts_df = metrics.confusion_counts(scored_df).union(
                confusion_log.read_before(batch_id)
            )
            confusion_log.append(batch_id, metrics.merge_confusion_counts(counts_df))
        accuracy_log.append(batch_id, _compute_accuracy(confusion_log.read([batch_id])))

    run_available_now(
        WINE_LINES.read_stream(spark, data_dir).writeStream.foreachBatch(process_batch),
        output_dir,
    )
    return _compute_accuracy(confusion_log.read_latest())


def _compute_accuracy(counts: DataFrame) -> DataFrame:
    """Compute the accuracy summary row from confusion counts, where a null label marks rejected lines."""
    n_rejected = (
        counts.filter(F.col("label").isNull())
        .agg(metrics.sum_or_zero("n_rows"))
        .scalar()
    )
    return metrics.classification_summary(
        counts.filter(F.col("label").isNotNull())
    ).select(
        F.col("n_rows").alias("n_scored"),
        n_rejected.alias("n_rejected"),
        "n_correct",
        "accuracy",
        "weighted_f1",
    )


def stream_rating_error_by_month(
    spark: SparkSession, data_dir: str, output_dir: str, *, predictions_path: str
) -> DataFrame:
    """Track the error of saved per-movie predictions on incoming ratings by UTC month, to decide when to retrain.

    `predictions_path` points to a table written by `movie_mean_predictions`; ratings of other movies are excluded.
    Late ratings are assigned to a month by event time.
    """
    predictions_df = spark.read.parquet(predictions_path)
    prediction_lookup = KeyedTable(
        "movie_id", predictions_df, predictions_df.count(), width=1
    )
    monthly_log = BatchLog(spark, f"{output_dir}/months", MONTH_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Represent each rating as a partial monthly aggregate with a count of one.
        partials_df = prediction_lookup.attach(
            ratings.filter_valid_ratings(batch_df), "prediction"
        ).select(
            utc_month(F.col("rated_at")),
            F.lit(1),
            "rating",
            "prediction",
            F.col("rating") - F.col("prediction"),
        )
        monthly_log.append(
            batch_id,
            _merge_monthly_metrics(
                monthly_log.read_before(batch_id)
                .union(partials_df)
                .dropna(subset="month_start")
            ),
        )

    run_available_now(
        RATINGS.read_stream(spark, data_dir).writeStream.foreachBatch(process_batch),
        output_dir,
    )
    return monthly_log.read_latest()


def _merge_monthly_metrics(partials_df: DataFrame) -> DataFrame:
    """Merge partial aggregates into one row of metrics per month."""
    return partials_df.groupBy("month_start").agg(
        F.sum("n_rows").alias("n_rows"),
        metrics.weighted_mean(F.col("mean_rating")).alias("mean_rating"),
        metrics.weighted_mean(F.col("mean_prediction")).alias("mean_prediction"),
        F.sqrt(metrics.weighted_mean(F.col("rmse") ** 2)).alias("rmse"),
    )


def stream_ride_model_refresh(
    spark: SparkSession, data_dir: str, output_dir: str
) -> DataFrame:
    """Incrementally refit a ridge regression of ride counts, using saved moments instead of rereading earlier data."""
    moments_log = BatchLog(spark, f"{output_dir}/moments", MOMENTS_SCHEMA)
    model_log = BatchLog(spark, f"{output_dir}/model", MODEL_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        partials_df = partial_moments(
            rides.COMPLETE.complete_rows(batch_df), rides.LABEL_AND_FEATURES, F.lit(0)
        )
        moments_log.append(
            batch_id,
            merge_moments(
                partials_df.union(moments_log.read_before(batch_id)), MERGE_BUCKETS
            ),
        )
        model_log.append(batch_id, _fit_ridge_model(moments_log.read([batch_id])))

    run_available_now(
        RIDE_DAYS.read_stream(spark, data_dir).writeStream.foreachBatch(process_batch),
        output_dir,
    )
    return _fit_ridge_model(moments_log.read_latest())


def _fit_ridge_model(moments_df: DataFrame) -> DataFrame:
    moments = collect_moments(moments_df).get(
        0, Moments.empty(len(rides.LABEL_AND_FEATURES))
    )
    model = RIDGE.solve(moments)
    terms = [
        ("intercept", model.intercept),
        *zip(rides.FEATURES, model.coefficients, strict=True),
    ]
    return create_small_df(
        moments_df.sparkSession,
        [(*term, moments.n_rows) for term in terms],
        MODEL_SCHEMA,
    )
