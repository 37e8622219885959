"""Score incoming records with saved models and write each result exactly once."""

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.functions.fields import marker_to_null
from fitmill.operators.cleaning import strip_leading_spaces
from fitmill.operators.factorization import FactorModel
from fitmill.operators.forests import ForestModel
from fitmill.operators.recommending import Recommender
from fitmill.plans import census
from fitmill.plans.requests import filter_valid_requests
from fitmill.sources.catalog import ARTISTS, CENSUS, REC_REQUESTS
from fitmill.streaming.sinks import BatchLog, run_available_now, materialize_batch

__all__ = ["stream_census_scoring", "stream_artist_requests"]

RESPONSE_SCHEMA = "request_id bigint, rank int, user_id bigint, artist_id bigint, name string, url string, score double"


def stream_census_scoring(
    spark: SparkSession, data_dir: str, output_dir: str, *, model_path: str
) -> DataFrame:
    """Classify incoming census records, labelled or not, and append them to the `predictions` table.

    `model_path` points to a forest saved by `census_forest_for_scoring` or another census job. The written table also
    includes the class probabilities.
    """
    census_stream = strip_leading_spaces(CENSUS.read_stream(spark, data_dir))
    scored_df = ForestModel.load(spark, model_path).transform(
        census.SCORABLE.complete_rows(census_stream, ["line_no", "label"])
    )
    label = marker_to_null(F.col("label")).alias("label")
    predictions_df = scored_df.select("line_no", label, "prediction", "probabilities")
    # Spark's file sink records each committed batch's files in its metadata log, so readers see only those files.
    path = f"{output_dir}/predictions"
    run_available_now(
        predictions_df.writeStream.format("parquet").option("path", path), output_dir
    )
    return spark.read.schema(predictions_df.schema).parquet(path).drop("probabilities")


def stream_artist_requests(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    model_path: str,
    catalogue_dir: str | None = None,
) -> DataFrame:
    """Serve each artist recommendation request exactly once, even if it is duplicated or arrives late.

    `model_path` points to factors saved by `artist_standardised_factors` or `artist_factors`. The artist catalogue is
    read from `catalogue_dir`, which defaults to `data_dir`.
    """
    recommender = Recommender(
        FactorModel.load(spark, model_path),
        ARTISTS.read(spark, catalogue_dir or data_dir),
    )
    response_log = BatchLog(spark, f"{output_dir}/answers", RESPONSE_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        response_log.append(
            batch_id, recommender.for_requests(materialize_batch(batch_df))
        )

    # No watermark: the state store retains every request ID, so duplicates are dropped however late they arrive.
    run_available_now(
        filter_valid_requests(
            REC_REQUESTS.read_stream(spark, data_dir), "artist"
        ).writeStream.foreachBatch(process_batch),
        output_dir,
    )
    response_log.compact()
    return response_log.read()
