"""Load, standardise and rank play counts, enriched with names from the artist catalogue."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.functions.fields import int32
from fitmill.operators.groups import transform_groups
from fitmill.operators.lookups import KeyedTable
from fitmill.operators.ordering import top_per_group, top_rows, with_rank
from fitmill.operators.profiling import Spread
from fitmill.runtime import materialize
from fitmill.sources.catalog import ARTISTS, PLAYS, REC_REQUESTS
from fitmill.sources.outputs import Outputs

__all__ = [
    "plays_tsv_load",
    "plays_row_ids",
    "play_weight_zscores",
    "top_plays",
    "listener_top_artists",
    "listening_history",
]

PAIR_KEYS = ["user_id", "artist_id"]


def filter_valid_plays(raw: DataFrame) -> DataFrame:
    """Filter a batch or streaming DataFrame to rows with both IDs and a valid 32-bit integer `weight`."""
    weight = F.col("weight")
    is_valid = (
        F.col("user_id").isNotNull()
        & F.col("artist_id").isNotNull()
        & int32(weight).isNotNull()
    )
    return raw.filter(is_valid).withColumn("weight", weight.try_cast("int"))


def load_valid_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load play counts from `data_dir` and drop invalid rows."""
    return filter_valid_plays(PLAYS.read(spark, data_dir))


def pair_totals(plays: DataFrame) -> DataFrame:
    """Compute `n_rows` and `total_weight` for each user-artist pair."""
    return plays.groupBy(*PAIR_KEYS).agg(
        F.count("*").alias("n_rows"), F.sum("weight").alias("total_weight")
    )


def _artist_name_lookup(artists: DataFrame) -> KeyedTable:
    return KeyedTable.measure("artist_id", artists.select("artist_id", "name"))


def ranked_history(plays: DataFrame, artists: DataFrame) -> DataFrame:
    """Rank each user's plays of catalogue artists by descending play count, and add artist names."""
    name_lookup = _artist_name_lookup(artists)
    matched_plays = KeyedTable(
        "artist_id", artists.select("artist_id"), name_lookup.size, 0
    ).join(plays)
    # Join the names after ranking to keep them out of the sort's shuffle.
    ranked_plays = with_rank(
        matched_plays, ["user_id"], [F.desc("weight"), "artist_id"]
    )
    return name_lookup.join(ranked_plays).select(
        "user_id", F.col("rank").cast("int"), "artist_id", "name", "weight"
    )


def plays_tsv_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load valid play counts for catalogue artists, with artist name and URL. Empty strings become null."""
    string_columns = (F.nullif(name, F.lit("")).alias(name) for name in ("name", "url"))
    enriched_plays = KeyedTable.measure(
        "artist_id", ARTISTS.read(spark, data_dir)
    ).join(load_valid_plays(spark, data_dir))
    return enriched_plays.select(*PAIR_KEYS, "weight", *string_columns)


def plays_row_ids(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw play counts with a unique `row_id` to use as a join key for derived columns.

    The IDs depend on partitioning, so they are only stable in the written table.
    """
    plays_with_ids = PLAYS.read(spark, data_dir).select(
        F.monotonically_increasing_id().alias("row_id"), "*"
    )
    return Outputs(spark, output_dir).write("plays", plays_with_ids)


def play_weight_zscores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute play count z-scores from the global mean and standard deviation. Unparseable counts yield null."""
    plays = PLAYS.read(spark, data_dir).withColumn("weight", int32(F.col("weight")))
    weight_stats = Spread.measure(plays, "weight")
    return plays.withColumns(
        {
            "mean_weight": F.lit(weight_stats.mean).cast("double"),
            "stddev_weight": F.lit(weight_stats.stddev).cast("double"),
            "weight_scaled": weight_stats.zscore("weight"),
        }
    )


def top_plays(spark: SparkSession, data_dir: str, *, k: int = 100) -> DataFrame:
    """Return the `k` largest play counts with artist names. These outliers dominate the standard deviation."""
    enriched_plays = _artist_name_lookup(ARTISTS.read(spark, data_dir)).join(
        load_valid_plays(spark, data_dir)
    )
    return top_rows(enriched_plays, [F.desc("weight"), *PAIR_KEYS], k).select(
        "rank", *PAIR_KEYS, "name", "weight"
    )


def listener_top_artists(
    spark: SparkSession, data_dir: str, *, k: int = 5
) -> DataFrame:
    """Return each user's top `k` artists by total play count, with artist names."""
    name_lookup = _artist_name_lookup(ARTISTS.read(spark, data_dir))
    plays = load_valid_plays(spark, data_dir)

    def get_top_artists(df: DataFrame) -> DataFrame:
        return top_per_group(
            name_lookup.join(pair_totals(df)),
            ["user_id"],
            [F.desc("total_weight"), "artist_id"],
            k,
        )

    # A catalogue too large to broadcast needs a shuffle join on artist, which would undo the partitioning by user.
    top_artists = (
        transform_groups(plays, "user_id", get_top_artists)
        if name_lookup.is_small
        else get_top_artists(plays)
    )
    return top_artists.select("user_id", "rank", "artist_id", "name", "total_weight")


def listening_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the play history of users who requested artist recommendations, for comparison with their results."""
    requesting_users = (
        REC_REQUESTS.read(spark, data_dir)
        .filter(F.col("service") == "artist")
        .select("user_id")
    )
    plays = KeyedTable.measure(
        "user_id", materialize(requesting_users.distinct())
    ).join(load_valid_plays(spark, data_dir))
    return ranked_history(plays, ARTISTS.read(spark, data_dir))
