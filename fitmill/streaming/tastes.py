"""Retrain and publish the movie recommender, and incrementally update user factors between retraining runs."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from fitmill.frames import create_small_df, union_with_label
from fitmill.operators import metrics
from fitmill.operators.factorization import FactorModel
from fitmill.operators.lookups import KeyedTable
from fitmill.operators.ordering import top_per_group
from fitmill.plans import movies, ratings
from fitmill.runtime import run_concurrently, materialize
from fitmill.sources.catalog import RATINGS
from fitmill.sources.outputs import Outputs
from fitmill.sources.versions import MergedTable, VersionStore
from fitmill.streaming.feedback import latest_ratings_table, stream_ratings_upsert
from fitmill.streaming.sinks import run_available_now

__all__ = ["movie_retrain_and_publish", "stream_user_tastes"]

USER_FACTORS_SCHEMA = (
    "user_id bigint, n_rows bigint, factors array<double>, batch_id bigint"
)


def movie_retrain_and_publish(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    current_until: str = "2024-01-01",
    candidate_until: str = "2024-10-01",
) -> DataFrame:
    """Train a recommender for each of two UTC cutoff dates, evaluate both on later ratings, and publish the better one.

    Updates `latest_ratings` first. Each run adds a version to `trials` containing the `current` and `candidate`
    models, their `predictions` and their `errors`. Scoring jobs use `published` as their `model_path`; it is only
    updated in the final step of a run.
    """
    outputs = Outputs(spark, output_dir)
    ratings_df = stream_ratings_upsert(spark, data_dir, outputs.folder)
    cutoff_dates = {"current": current_until, "candidate": candidate_until}
    cutoffs = [
        int(datetime.fromisoformat(date).replace(tzinfo=UTC).timestamp())
        for date in cutoff_dates.values()
    ]
    train_dfs = (ratings_df.filter(F.col("rated_at") < cutoff) for cutoff in cutoffs)
    fitted_models = run_concurrently(
        spark, lambda train_df: movies.STARS.fit(train_df, movies.SETTINGS), train_dfs
    )
    models = dict(zip(cutoff_dates, fitted_models, strict=True))

    scored_df = ratings_df.filter(F.col("rated_at") >= max(cutoffs)).drop("rated_at")
    for name, model in models.items():
        scored_df = model.score(scored_df).withColumnRenamed(
            "prediction", f"prediction_{name}"
        )
    scored_df = materialize(scored_df)
    errors = _rmse_on_common_rows(scored_df, list(models))
    best_model_name = min(errors, key=lambda model_metrics: model_metrics[1] or 0)[0]

    def write_trial(version_dir: str) -> None:
        run_concurrently(
            spark, lambda name: models[name].save(f"{version_dir}/{name}"), models
        )
        Outputs(spark, version_dir).write_all(
            predictions=scored_df.withColumn("published", F.lit(best_model_name)),
            errors=create_small_df(
                spark,
                errors,
                "model string, rmse double, n_shared bigint, n_unscored bigint",
            ),
        )

    trial_dir = VersionStore(spark, outputs.path("trials")).add(write_trial)
    VersionStore(spark, outputs.path("published")).add(models[best_model_name].save)
    return spark.read.parquet(f"{trial_dir}/predictions")


def _rmse_on_common_rows(
    scored_df: DataFrame, model_names: Sequence[str]
) -> list[tuple]:
    """Compute each model's RMSE on the rows scored by all models.

    Returns one (name, RMSE, common row count, unscored row count) tuple per model.
    """
    prediction_cols = [F.col(f"prediction_{name}") for name in model_names]
    is_common = sum(prediction_cols).isNotNull()
    metric_cols = [
        F.struct(
            metrics.rmse("rating", F.when(is_common, col)),
            F.count_if(is_common),
            F.count_if(col.isNull()),
        )
        for col in prediction_cols
    ]
    return [
        (name, *row)
        for name, row in zip(
            model_names, scored_df.agg(*metric_cols).first(), strict=True
        )
    ]


def _get_latest_records(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_per_group(rows, keys, [F.desc("batch_id")], 1).drop("rank")


def stream_user_tastes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    model_path: str,
    n_buckets: int | None = None,
) -> DataFrame:
    """Maintain `user_tastes` by refitting each user's factors to their latest ratings, with movie factors fixed.

    `model_path` points to factors saved by `movie_factors` or `movie_retrain_and_publish`. New users are included, and
    ratings of movies without factors are ignored. Returns both user and movie factors.
    """
    item_factors = FactorModel.load(spark, model_path).items
    ratings_stream = ratings.filter_valid_ratings(RATINGS.read_stream(spark, data_dir))
    latest_ratings = latest_ratings_table(
        spark, output_dir, ratings_stream.schema, n_buckets
    )
    schema = StructType.fromDDL(USER_FACTORS_SCHEMA)
    user_factors = MergedTable(
        spark,
        f"{output_dir}/user_tastes",
        schema,
        ["user_id"],
        _get_latest_records,
        n_buckets,
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        latest_ratings.merge_batch(batch_df, batch_id)
        batch_users = KeyedTable.measure(
            "user_id", batch_df.select("user_id").distinct()
        )
        factors_df = movies.STARS.fit_users(
            batch_users.join(latest_ratings.read()),
            item_factors,
            movies.SETTINGS.regularisation,
        )
        user_factors.merge_batch(
            materialize(
                factors_df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
            ),
            batch_id,
        )

    run_available_now(
        ratings_stream.writeStream.foreachBatch(process_batch), output_dir
    )
    all_factors_df = union_with_label(
        "side",
        {"user": user_factors.read().drop("batch_id"), "movie": item_factors.table},
    )
    return all_factors_df.toDF("side", "id", "n_ratings", "factors")
