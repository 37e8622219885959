"""Cross-dataset data quality and profiling reports to review before training models."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.frames import union_with_label
from fitmill.functions.fields import finite_number, int32
from fitmill.operators.profiling import approximate_distinct, describe_distributions
from fitmill.plans import autos, census, passengers, rides
from fitmill.plans.plays import load_valid_plays
from fitmill.plans.ratings import load_valid_ratings
from fitmill.sources.catalog import AUTOS, PASSENGERS, PLAYS, RATINGS, RIDE_DAYS

__all__ = ["cleaning_row_counts", "feedback_describe", "feedback_size_approx"]


def cleaning_row_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the complete rows and the rows dropped by cleaning in each modelling table."""
    counts = {
        "autos": autos.COMPLETE.row_counts(AUTOS.read(spark, data_dir)),
        "census": census.COMPLETE.row_counts(census.raw_records(spark, data_dir)),
        "passengers": passengers.COMPLETE.row_counts(PASSENGERS.read(spark, data_dir)),
        "ride_days": rides.COMPLETE.row_counts(RIDE_DAYS.read(spark, data_dir)),
    }
    return union_with_label("dataset", counts)


def feedback_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics, including exact quartiles, for all parseable ratings and play counts."""
    return describe_distributions(
        {
            "rating": RATINGS.read(spark, data_dir).select(
                finite_number(F.col("rating"))
            ),
            "weight": PLAYS.read(spark, data_dir).select(int32(F.col("weight"))),
        }
    )


def feedback_size_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users, items and pairs per feedback table without shuffling rows, to size a recommender."""

    def estimate_cardinalities(feedback: DataFrame, item_column: str) -> DataFrame:
        return feedback.agg(
            F.count("*").alias("n_rows"),
            approximate_distinct("user_id").alias("n_users"),
            approximate_distinct(item_column).alias("n_items"),
            approximate_distinct("user_id", item_column).alias("n_pairs"),
        )

    ratings = load_valid_ratings(spark, data_dir)
    plays = load_valid_plays(spark, data_dir)
    return union_with_label(
        "dataset",
        {
            "ratings": estimate_cardinalities(ratings, "movie_id"),
            "plays": estimate_cardinalities(plays, "artist_id"),
        },
    )
