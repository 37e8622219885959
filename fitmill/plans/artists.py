"""Train implicit-feedback ALS models on play counts and recommend artists.

Most jobs train on standardised counts, so only above-average counts are treated as positive preferences.
`artist_weight_scaling_comparison` compares this approach with training on raw counts.
"""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.frames import union_with_label
from fitmill.functions.sampling import is_test_split, is_train_split, train_test_split
from fitmill.operators.factorization import FactorModel, FeedbackColumns
from fitmill.operators.least_squares import AlsSettings
from fitmill.operators.matching import best_first
from fitmill.operators.metrics import sum_or_zero
from fitmill.operators.profiling import Spread, describe_distributions
from fitmill.operators.recommending import Recommender
from fitmill.plans.plays import PAIR_KEYS, pair_totals, ranked_history, load_valid_plays
from fitmill.runtime import cached, run_concurrently, store
from fitmill.sources.catalog import ARTISTS
from fitmill.sources.outputs import Outputs
from fitmill.sources.versions import read_merged

__all__ = [
    "artist_recommender",
    "artist_pair_scores",
    "artist_factors",
    "artist_standardised_factors",
    "artist_recs_vs_history",
    "artist_weight_scaling_comparison",
]

STANDARDISED_FEEDBACK = FeedbackColumns("user_id", "artist_id", "weight_scaled")
TOTAL_WEIGHT_FEEDBACK = FeedbackColumns("user_id", "artist_id", "total_weight")
SETTINGS = AlsSettings(regularisation=0.1, rank=10, iterations=10, implicit=True)
TRAIN_SHARE = 0.8

# Default user whose recommendations and history are written out for spot checks.
FEATURED_USER = 939


def _with_scaled_weight(plays: DataFrame, column: str = "weight") -> DataFrame:
    """Add `weight_scaled`, the z-score of `column`, or 0 if all counts are equal."""
    return plays.withColumn(
        "weight_scaled",
        F.coalesce(Spread.measure(plays, column).zscore(column), F.lit(0.0)),
    )


def _with_split(plays: DataFrame) -> DataFrame:
    return plays.withColumn(
        "split", train_test_split([*PAIR_KEYS, "weight"], TRAIN_SHARE)
    )


def artist_recommender(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = 10,
    featured_user: int = FEATURED_USER,
) -> DataFrame:
    """Train on 80% of the standardised counts and return each user's top `k` catalogue artists with their names.

    Also writes `test_predictions`, plus `featured_recommendations` and `featured_history` for `featured_user`.
    """
    artists = ARTISTS.read(spark, data_dir)
    with cached(load_valid_plays(spark, data_dir)) as valid_plays:
        plays = _with_split(_with_scaled_weight(valid_plays))
        model = STANDARDISED_FEEDBACK.fit(plays.filter(is_train_split()), SETTINGS)
        recommender = Recommender(model, artists)
        return Outputs(spark, output_dir).write_all(
            recommendations=recommender.for_all_users(k),
            test_predictions=model.score(
                plays.filter(is_test_split()).drop("split")
            ).dropna(subset="prediction"),
            featured_recommendations=recommender.for_users([featured_user], k).orderBy(
                "rank"
            ),
            featured_history=ranked_history(
                valid_plays.filter(F.col("user_id") == featured_user), artists
            ).orderBy("rank"),
        )["recommendations"]


def artist_pair_scores(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train on 80% of the rows and score every observed user-artist pair. Cold-start users and artists get no score.

    Also writes `test_distributions`, which summarises the standardised counts and predictions in the test set.
    """
    outputs = Outputs(spark, output_dir)
    plays = _with_split(_with_scaled_weight(load_valid_plays(spark, data_dir))).drop(
        "weight"
    )
    predictions = outputs.write(
        "predictions",
        STANDARDISED_FEEDBACK.fit(plays.filter(is_train_split()), SETTINGS).score(
            plays
        ),
    )
    test_predictions = predictions.filter(is_test_split()).dropna(subset="prediction")
    distributions = describe_distributions(
        {
            name: test_predictions.select(name)
            for name in ("weight_scaled", "prediction")
        }
    )
    outputs.write("test_distributions", distributions)
    return predictions


def artist_factors(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    rank: int = SETTINGS.rank,
    iterations: int = SETTINGS.iterations,
    regularisation: float = SETTINGS.regularisation,
    table_path: str | None = None,
) -> DataFrame:
    """Fit ALS on the sum of positive raw counts per user-artist pair and save the latent factors as `model`.

    If `table_path` is set, use the positive totals from the `play_totals` table `stream_play_totals` maintains there.
    """
    if table_path:
        totals = read_merged(spark, table_path).filter(F.col("total_weight") > 0)
    else:
        totals = pair_totals(
            load_valid_plays(spark, data_dir).filter(F.col("weight") > 0)
        )
    model_path = Outputs(spark, output_dir).path("model")
    TOTAL_WEIGHT_FEEDBACK.fit(
        totals, AlsSettings(regularisation, rank, iterations, implicit=True)
    ).save(model_path)
    return (
        FactorModel.load(spark, model_path)
        .vectors()
        .withColumnRenamed("n_rows", "n_pairs")
    )


def artist_standardised_factors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit ALS on all standardised counts and save the latent factors as the `model` used to serve requests."""
    model_path = Outputs(spark, output_dir).path("model")
    STANDARDISED_FEEDBACK.fit(
        _with_scaled_weight(load_valid_plays(spark, data_dir)), SETTINGS
    ).save(model_path)
    return FactorModel.load(spark, model_path).vectors()


def artist_recs_vs_history(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Count how many of each user's top `k` recommendations are in their history, and sum those play counts."""
    with cached(load_valid_plays(spark, data_dir)) as plays:
        recommendations = Recommender(
            STANDARDISED_FEEDBACK.fit(_with_scaled_weight(plays), SETTINGS)
        ).for_all_users(k)
    # A union followed by groupBy matches user-artist pairs without a join and allows partial aggregation.
    pairs = (
        plays.unionByName(recommendations.drop("score"), allowMissingColumns=True)
        .groupBy(*PAIR_KEYS)
        .agg(F.sum("weight").alias("weight"), F.min("rank").alias("rank"))
    )
    known_weight = F.when(F.col("rank").isNotNull(), F.col("weight"))
    return pairs.groupBy("user_id").agg(
        F.count("weight").alias("n_played"),
        best_first(F.col("artist_id")).alias("recommended"),
        F.count(known_weight).cast("int").alias("n_known"),
        sum_or_zero(known_weight).alias("known_weight"),
    )


def artist_weight_scaling_comparison(
    spark: SparkSession, data_dir: str, *, k: int = 10
) -> DataFrame:
    """Compare models trained on raw and standardised counts by precision and recall at `k`.

    Holds out 20% of the user-artist pairs. Both models and the scaling statistics are fitted on the training set,
    and training pairs are excluded from the recommendations. Returns one row per `scaling`: `recall` is the fraction
    of test pairs that were recommended, and `precision` is the fraction of recommendations that are in the test set.
    """
    totals = pair_totals(load_valid_plays(spark, data_dir).filter(F.col("weight") > 0))
    pairs = store(totals.withColumn("split", train_test_split(PAIR_KEYS, TRAIN_SHARE)))
    train_df = _with_scaled_weight(pairs.filter(is_train_split()), "total_weight")
    test_df = pairs.filter(is_test_split()).select(*PAIR_KEYS, "split")

    def evaluate(feedback_columns: FeedbackColumns) -> DataFrame:
        recommendations = Recommender(
            feedback_columns.fit(train_df, SETTINGS)
        ).for_all_users(k, exclude=train_df)
        n_hits = F.count_if(is_test_split() & F.col("rank").isNotNull())
        return test_df.join(recommendations, PAIR_KEYS, "full").agg(
            F.count("split").alias("n_held_out"),
            F.count("rank").alias("n_recommended"),
            n_hits.alias("n_recovered"),
            F.try_divide(n_hits, F.count("split")).alias("recall"),
            F.try_divide(n_hits, F.count("rank")).alias("precision"),
        )

    scalings = {"raw": TOTAL_WEIGHT_FEEDBACK, "standardised": STANDARDISED_FEEDBACK}
    return union_with_label(
        "scaling",
        dict(
            zip(
                scalings,
                run_concurrently(spark, evaluate, scalings.values()),
                strict=True,
            )
        ),
    )
