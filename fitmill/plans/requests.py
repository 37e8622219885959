"""Recommendation request handling shared by both services."""

from pyspark.sql import DataFrame, functions as F


def filter_valid_requests(requests: DataFrame, service: str) -> DataFrame:
    """Filter a table or stream to valid requests for `service`, deduplicated by request ID."""
    is_valid = (
        (F.col("service") == service)
        & (F.col("num_recs") > 0)
        & F.col("user_id").isNotNull()
    )
    return (
        requests.filter(is_valid)
        .select("request_id", "user_id", "num_recs")
        .dropDuplicates(["request_id"])
    )
