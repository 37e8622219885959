"""Precision and recall at every probability threshold, for selecting a decision threshold."""

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.operators.metrics import sum_or_zero
from fitmill.operators.ordering import with_running_totals


def threshold_curve(
    scored_df: DataFrame, probability_col: str, is_positive: Column
) -> DataFrame:
    """Return metrics for each distinct probability, used as the `threshold` at or above which a prediction is positive.

    `n_positive` and `n_negative` count the rows with exactly that probability. `precision`, `recall`,
    `false_positive_rate` and `f1` are evaluated at that threshold. A rate is null if its denominator is zero.
    """
    counts_df = scored_df.groupBy(F.col(probability_col).alias("threshold")).agg(
        F.count_if(is_positive).alias("n_positive"),
        F.count_if(~is_positive).alias("n_negative"),
    )
    count_exprs = {"hits": F.col("n_positive"), "alarms": F.col("n_negative")}
    cumulative_df = with_running_totals(
        counts_df, [], [F.desc("threshold")], count_exprs
    )
    n_positive, n_negative = cumulative_df.agg(
        sum_or_zero("n_positive"), sum_or_zero("n_negative")
    ).first()
    true_positives = F.col("hits")
    false_positives = F.col("alarms")
    return cumulative_df.select(
        *counts_df.columns,
        (true_positives / (true_positives + false_positives)).alias("precision"),
        F.try_divide(true_positives, F.lit(n_positive)).alias("recall"),
        F.try_divide(false_positives, F.lit(n_negative)).alias("false_positive_rate"),
        (2 * true_positives / (true_positives + false_positives + n_positive)).alias(
            "f1"
        ),
    )


def curve_summary(curve_df: DataFrame) -> DataFrame:
    """Return one row with `area_under_roc` (ties count as half), the best F1 and the highest threshold achieving it."""
    n_positive = F.col("n_positive")
    weighted_recall = F.sum(F.col("n_negative") * F.col("recall"))
    tie_weight = F.try_divide(
        F.sum(F.col("n_negative").cast("double") * n_positive), F.sum(n_positive)
    )
    best = F.max(F.struct("f1", "threshold"))
    return curve_df.agg(
        F.try_divide(weighted_recall - tie_weight / 2, F.sum("n_negative")).alias(
            "area_under_roc"
        ),
        best["threshold"].alias("best_threshold"),
        best["f1"].alias("best_f1"),
    )
