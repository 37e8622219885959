"""Load, validate, split and summarise star ratings and the movie catalogue."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fitmill.frames import union_with_label
from fitmill.functions.fields import finite_number
from fitmill.functions.sampling import train_test_split
from fitmill.operators.baselines import leave_one_out_errors
from fitmill.operators.cleaning import RequiredFields
from fitmill.operators.ordering import with_row_number
from fitmill.sources.catalog import MOVIES, RATINGS
from fitmill.sources.layouts import Delimited
from fitmill.sources.outputs import Outputs

__all__ = [
    "movies_csv_load",
    "ratings_load_validated",
    "ratings_sorted_export",
    "ratings_train_test_split",
    "movie_rating_profile",
    "movie_mean_predictions",
    "rating_baseline_error",
]

HALF_STARS = [half_stars / 2 for half_stars in range(1, 11)]
TRAIN_SHARE = 0.8


def _has_both_ids() -> Column:
    return F.col("user_id").isNotNull() & F.col("movie_id").isNotNull()


def filter_valid_ratings(raw: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows with both IDs and a numeric `rating`. The scale is not checked."""
    return RequiredFields(["rating"]).complete_rows(
        raw.filter(_has_both_ids()), keep=raw.columns
    )


def load_valid_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load ratings from `data_dir` and drop invalid rows."""
    return filter_valid_ratings(RATINGS.read(spark, data_dir))


def movies_csv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the movie catalogue with every title intact. Empty strings become null."""
    string_columns = (
        F.nullif(name, F.lit("")).alias(name) for name in ("title", "genres")
    )
    return MOVIES.read(spark, data_dir).select("movie_id", *string_columns)


def ratings_load_validated(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate ratings against the half-star scale, and count rows and distinct users per status.

    Writes the `ratings` table partitioned by status: `status=ok` holds the typed rows, and the other partitions
    quarantine invalid rows with their `raw_rating`. The input is parsed only once.
    """
    parsed_rating = finite_number(F.col("rating"))
    is_ok = F.col("status") == "ok"
    flagged_df = RATINGS.read(spark, data_dir).withColumn(
        "status",
        F.when(~_has_both_ids(), "missing_id")
        .when(parsed_rating.isin(HALF_STARS), "ok")
        .when(parsed_rating.isNull(), "bad_rating")
        .otherwise("off_scale"),
    )
    raw_rating = F.col("rating")
    typed_df = flagged_df.withColumns(
        {
            "rating": F.when(is_ok, raw_rating.try_cast("double")),
            "raw_rating": F.when(~is_ok, raw_rating),
        }
    )
    written_df = Outputs(spark, output_dir).write(
        "ratings", typed_df, partition_by=["status"]
    )
    return written_df.groupBy("status").agg(
        F.count("*").alias("n_rows"), F.count_distinct("user_id").alias("n_users")
    )


def ratings_sorted_export(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Number valid ratings by user, movie, timestamp and rating, and export them to CSV files named in sort order."""
    numbered_df = with_row_number(
        load_valid_ratings(spark, data_dir),
        ["user_id", "movie_id", "rated_at", "rating"],
    )
    export_df = numbered_df.select("row_no", *RATINGS.columns)
    Delimited().write(
        export_df, Outputs(spark, output_dir).path("ratings.csv"), sorted_by="row_no"
    )
    return export_df


def ratings_train_test_split(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Assign each valid rating to `train` or `test` based on its values, so duplicates never leak across splits."""
    return load_valid_ratings(spark, data_dir).withColumn(
        "split", train_test_split(list(RATINGS.columns), train_share)
    )


def movie_rating_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct user count, mean and standard deviation for each rated catalogue movie."""
    rating_stats = (
        load_valid_ratings(spark, data_dir)
        .groupBy("movie_id")
        .agg(
            F.count("*").alias("n_ratings"),
            F.count_distinct("user_id").alias("n_users"),
            F.avg("rating").alias("mean_rating"),
            F.stddev_samp("rating").alias("stddev_rating"),
        )
    )
    return MOVIES.read(spark, data_dir).join(rating_stats, "movie_id")


def movie_mean_predictions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each movie's mean rating to `predictions`, the baseline for monitoring incoming ratings."""
    by_movie = load_valid_ratings(spark, data_dir).groupBy("movie_id")
    means = by_movie.agg(
        F.count("*").alias("n_rows"), F.avg("rating").alias("prediction")
    )
    return Outputs(spark, output_dir).write("predictions", means)


def rating_baseline_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute leave-one-out errors for the movie-mean and user-mean baselines. A recommender should beat both."""
    ratings = load_valid_ratings(spark, data_dir)
    errors = {
        f"{entity}_mean": leave_one_out_errors(ratings, f"{entity}_id", "rating")
        for entity in ("movie", "user")
    }
    return union_with_label("baseline", errors)
