"""Incrementally update the recommenders' training tables from new feedback. Other jobs read them with `read_merged`."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from fitmill.operators.ordering import top_per_group
from fitmill.plans import plays, ratings
from fitmill.sources.catalog import PLAYS, RATINGS
from fitmill.sources.versions import MergedTable
from fitmill.streaming.sinks import run_available_now

__all__ = ["stream_ratings_upsert", "stream_play_totals"]


def _get_latest_ratings(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return top_per_group(
        rows, keys, [F.desc_nulls_last("rated_at"), F.desc("rating")], 1
    ).drop("rank")


def _sum_plays(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(
        *(F.sum(name).alias(name) for name in ("n_rows", "total_weight"))
    )


def latest_ratings_table(
    spark: SparkSession, output_dir: str, schema: StructType, n_buckets: int | None
) -> MergedTable:
    """Return the `latest_ratings` table in a stream's output directory."""
    path = f"{output_dir}/latest_ratings"
    return MergedTable(
        spark, path, schema, ["user_id", "movie_id"], _get_latest_ratings, n_buckets
    )


def stream_ratings_upsert(
    spark: SparkSession, data_dir: str, output_dir: str, *, n_buckets: int | None = None
) -> DataFrame:
    """Upsert the latest rating per user and movie into `latest_ratings`. Late data never overwrites a newer rating.

    Ratings with a null timestamp are treated as the oldest. Timestamp ties are broken by the highest rating.
    """
    ratings_stream = ratings.filter_valid_ratings(RATINGS.read_stream(spark, data_dir))
    table = latest_ratings_table(spark, output_dir, ratings_stream.schema, n_buckets)
    run_available_now(
        ratings_stream.writeStream.foreachBatch(table.merge_batch), output_dir
    )
    return table.read()


def stream_play_totals(
    spark: SparkSession, data_dir: str, output_dir: str, *, n_buckets: int | None = None
) -> DataFrame:
    """Maintain `play_totals`, the row count and total play count per user and artist."""
    plays_stream = plays.filter_valid_plays(PLAYS.read_stream(spark, data_dir)).select(
        *plays.PAIR_KEYS,
        F.lit(1).cast("bigint").alias("n_rows"),
        F.col("weight").cast("bigint").alias("total_weight"),
    )
    table = MergedTable(
        spark,
        f"{output_dir}/play_totals",
        plays_stream.schema,
        plays.PAIR_KEYS,
        _sum_plays,
        n_buckets,
    )
    run_available_now(
        plays_stream.writeStream.foreachBatch(table.merge_batch), output_dir
    )
    return table.read()
