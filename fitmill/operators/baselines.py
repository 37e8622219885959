"""Baseline predictors for model comparison. Both are scored from group aggregates, without joining back to the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, functions as F

from fitmill.operators.metrics import merge_confusion_counts, sum_or_zero
from fitmill.operators.ordering import top_per_group


def lookup_confusion_counts(
    df: DataFrame, key_cols: Sequence[str], label_col: str
) -> DataFrame:
    """Return confusion counts for predicting the most frequent label per `key_cols` group. Ties go to the lowest."""
    label_counts = df.groupBy(
        F.struct(*key_cols).alias("cell"), F.col(label_col).alias("label")
    ).agg(F.count("*").alias("n_rows"))
    majority_labels = top_per_group(
        label_counts, ["cell"], [F.desc("n_rows"), "label"], 1
    )
    predictions = majority_labels.select("cell", F.col("label").alias("prediction"))
    return merge_confusion_counts(label_counts.join(predictions, "cell"))


def leave_one_out_errors(df: DataFrame, key_col: str, value_col: str) -> DataFrame:
    """Return `n_scored`, `n_dropped`, `rmse` and `r2` for predicting each value with its leave-one-out group mean.

    In a group of n rows, the error is n/(n-1) times the deviation from the group mean. Single-row groups are dropped.
    """
    group_stats = df.groupBy(key_col).agg(
        F.count("*").alias("n"),
        F.avg(value_col).alias("mean"),
        F.var_pop(value_col).alias("variance"),
        F.min(value_col).alias("lowest"),
        F.max(value_col).alias("highest"),
    )
    n = F.col("n")
    mean = F.col("mean")
    variance = F.col("variance")
    is_scored = n > 1
    n_scored = sum_or_zero(F.when(is_scored, n))

    def average_over_rows(group_average):
        return F.try_divide(F.sum(F.when(is_scored, n * group_average)), n_scored)

    mse = average_over_rows(variance * F.try_divide(n, n - 1) ** 2)
    has_variance = F.min(F.when(is_scored, F.col("lowest"))) < F.max(
        F.when(is_scored, F.col("highest"))
    )
    overall_variance = (
        average_over_rows(variance + mean**2) - average_over_rows(mean) ** 2
    )
    return group_stats.agg(
        n_scored.alias("n_scored"),
        F.count_if(~is_scored).alias("n_dropped"),
        F.sqrt(mse).alias("rmse"),
        F.when(has_variance, 1 - F.try_divide(mse, overall_variance)).alias("r2"),
    )
