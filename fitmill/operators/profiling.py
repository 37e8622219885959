"""Column profiling: moments, min/max, quartiles, distinct counts and z-scores."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import create_small_df, union_with_label
from fitmill.operators.metrics import weighted_mean
from fitmill.operators.ordering import with_running_totals
from fitmill.runtime import materialize

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
# 2**15 hashes per sketch: smaller sets are counted exactly, larger ones with a standard error of 0.6%.
SKETCH_BITS = 15


def _aggregate_to_rows(df: DataFrame, summaries: Sequence[Column]) -> DataFrame:
    """Evaluate struct aggregates that share a schema in a single pass, returning one row per struct."""
    return df.agg(F.array(*summaries).alias("summaries")).select(F.inline("summaries"))


def describe_columns(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> DataFrame:
    """Return each column's non-null count, min and max, plus the mean and sample stddev of numeric columns."""
    null_double = F.lit(None).cast("double")
    null_string = F.lit(None).cast("string")
    numeric_aggs = {
        "mean": F.avg,
        "stddev": F.stddev_samp,
        "min_number": F.min,
        "max_number": F.max,
    }
    string_aggs = {"min_text": F.min, "max_text": F.max}
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.count(name).alias("n_rows"),
            *(
                (agg(name) if name in numeric_cols else null_double).alias(stat)
                for stat, agg in numeric_aggs.items()
            ),
            *(
                (agg(name) if name in string_cols else null_string).alias(stat)
                for stat, agg in string_aggs.items()
            ),
        )
        for name in [*numeric_cols, *string_cols]
    ]
    return _aggregate_to_rows(df, summaries)


def describe_distributions(measures: Mapping[str, DataFrame]) -> DataFrame:
    """Return the count, mean, sample stddev, min, max and exact quartiles of each named single-column DataFrame.

    Quartiles are interpolated linearly, as in pandas. They are computed from cumulative counts of the distinct values,
    because Spark's exact `percentile` collects all distinct values in a single task. Nulls are ignored.
    """
    values_df = union_with_label("measure", measures).toDF("measure", "value")
    value = F.col("value")
    frequency = F.col("n_copies")
    n_values = F.col("n_values")
    histogram_df = materialize(
        values_df.where(value.isNotNull())
        .groupBy("measure", value.cast("double").alias("value"))
        .agg(F.count("*").alias("n_copies"))
    )
    totals_df = histogram_df.groupBy("measure").agg(
        F.sum(frequency).alias("n_values"),
        weighted_mean(value, "n_copies").alias("mean"),
    )
    cumulative_df = with_running_totals(
        histogram_df, ["measure"], ["value"], {"n_up_to": frequency}
    )

    def value_at(position: Column) -> Column:
        return F.min(F.when(F.col("n_up_to") > position, value))

    def interpolate_quantile(probability: float) -> Column:
        position = (n_values - 1) * probability
        lower = value_at(F.floor(position))
        upper = value_at(F.ceil(position))
        return lower + (upper - lower) * (position - F.floor(position))

    sum_squared_deviations = F.sum(frequency * (value - F.col("mean")) ** 2)
    stats_df = (
        cumulative_df.join(F.broadcast(totals_df), "measure")
        .groupBy("measure", "n_values", "mean")
        .agg(
            F.sqrt(F.try_divide(sum_squared_deviations, n_values - 1)).alias("stddev"),
            F.min(value).alias("min_value"),
            *(
                interpolate_quantile(probability).alias(name)
                for name, probability in QUARTILES.items()
            ),
            F.max(value).alias("max_value"),
        )
    )
    names_df = create_small_df(
        values_df.sparkSession, [(name,) for name in measures], "measure string"
    )
    return names_df.join(F.broadcast(stats_df), "measure", "left").fillna(
        {"n_values": 0}
    )


def approximate_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    probabilities: Sequence[float],
    relative_error: float = 0.0005,
) -> DataFrame:
    """Estimate each column's quantiles without sorting. Rank error is at most `relative_error` times the row count."""
    probability_array = F.lit(list(probabilities))
    summaries = [
        F.struct(
            F.lit(name).alias("column_name"),
            probability_array.alias("probability"),
            F.count(name).alias("n_rows"),
            F.percentile_approx(name, probability_array, int(1 / relative_error)).alias(
                "estimate"
            ),
        )
        for name in columns
    ]
    return (
        _aggregate_to_rows(df, summaries)
        .select(
            "column_name",
            "n_rows",
            "estimate",
            F.posexplode("probability").alias("place", "probability"),
        )
        .select(
            "column_name",
            "probability",
            "n_rows",
            F.get("estimate", "place").alias("estimate"),
        )
    )


def approximate_distinct(*columns: str) -> Column:
    """Return an aggregate expression that estimates the number of distinct combinations of `columns`.

    A theta sketch keeps the smallest hashes, so the estimate is unaffected by row order and duplicates.
    """
    return F.theta_sketch_estimate(
        F.theta_sketch_agg(F.xxhash64(*columns), SKETCH_BITS)
    )


def group_means(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return `n_rows` and each `mean_<column>` per group. If `keys` is empty, aggregate the whole DataFrame."""
    means = (F.avg(name).alias(f"mean_{name}") for name in columns)
    return df.groupBy(*keys).agg(F.count("*").alias("n_rows"), *means)


@dataclass(frozen=True)
class Spread:
    """The mean and sample standard deviation of a column. Each is None if there are too few values to compute it."""

    mean: float | None
    stddev: float | None

    @classmethod
    def measure(cls, df: DataFrame, column: str) -> "Spread":
        """Compute both statistics in a single pass. They are applied as literals, so no join is needed."""
        return cls(*df.agg(F.avg(column), F.stddev_samp(column)).first())

    def zscore(self, column: str) -> Column:
        """Return the z-score of `column`, or null if the standard deviation is zero or undefined."""
        return (
            (F.col(column) - self.mean) / self.stddev
            if self.stddev
            else F.lit(None).cast("double")
        )
