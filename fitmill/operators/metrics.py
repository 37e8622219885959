"""Evaluation metrics for any DataFrame of predictions.

All classification metrics are derived from `confusion_counts`, so they share a single pass over the data.
"""

from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import collect_at_most, create_small_df

MAX_CLASSES = 1000


def _ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def sum_or_zero(column: Column | str) -> Column:
    """Return a sum aggregate that is 0 instead of null for empty input."""
    return F.coalesce(F.sum(column), F.lit(0))


def weighted_mean(value: Column, weight: str = "n_rows") -> Column:
    """Return a weighted mean aggregate, for combining the means of groups of different sizes."""
    return F.try_divide(F.sum(value * F.col(weight)), F.sum(weight))


def confusion_counts(
    scored_df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Count the rows for each observed (`label`, `prediction`) pair as `n_rows`."""
    group_columns = F.col(label).alias("label"), F.col(prediction).alias("prediction")
    return scored_df.groupBy(*group_columns).agg(F.count("*").alias("n_rows"))


def merge_confusion_counts(counts: DataFrame) -> DataFrame:
    """Sum partial confusion counts into one row per (`label`, `prediction`) pair."""
    return counts.groupBy("label", "prediction").agg(F.sum("n_rows").alias("n_rows"))


def confusion_matrix(counts: DataFrame) -> DataFrame:
    """Zero-fill confusion counts to a square matrix over all classes that occur as a label or a prediction."""
    count_rows = collect_at_most(counts, MAX_CLASSES**2, "combinations of classes")
    cells = {(label, prediction): n_rows for label, prediction, n_rows in count_rows}
    classes = sorted({name for cell in cells for name in cell})
    if len(classes) > MAX_CLASSES:
        raise ValueError(f"Found more than {MAX_CLASSES} classes")
    dense_cells = [(*cell, cells.get(cell, 0)) for cell in product(classes, repeat=2)]
    return create_small_df(counts.sparkSession, dense_cells, counts.schema.toDDL())


def class_report(counts: DataFrame) -> DataFrame:
    """Compute per-class true, predicted and correct counts, precision, recall and F1. Undefined ratios are 0."""
    n_rows = F.col("n_rows")
    is_true = F.col("label") == F.col("class")
    is_predicted = F.col("prediction") == F.col("class")
    class_counts = (
        counts.withColumn(
            "class", F.explode(F.array_distinct(F.array("label", "prediction")))
        )
        .groupBy("class")
        .agg(
            sum_or_zero(F.when(is_true, n_rows)).alias("n_true"),
            sum_or_zero(F.when(is_predicted, n_rows)).alias("n_predicted"),
            sum_or_zero(F.when(is_true & is_predicted, n_rows)).alias("n_correct"),
        )
    )
    n_true = F.col("n_true")
    n_predicted = F.col("n_predicted")
    n_correct = F.col("n_correct")
    return class_counts.withColumnRenamed("class", "label").withColumns(
        {
            "class_precision": _ratio_or_zero(n_correct, n_predicted),
            "class_recall": _ratio_or_zero(n_correct, n_true),
            "f1": _ratio_or_zero(2 * n_correct, n_true + n_predicted),
        }
    )


def classification_summary(counts: DataFrame) -> DataFrame:
    """Return one row with `n_rows`, `n_correct`, `accuracy` and `weighted_f1` (F1 weighted by class support)."""
    n_rows = sum_or_zero("n_true")
    return class_report(counts).agg(
        n_rows.alias("n_rows"),
        sum_or_zero("n_correct").alias("n_correct"),
        F.try_divide(F.sum("n_correct"), n_rows).alias("accuracy"),
        weighted_mean(F.col("f1"), "n_true").alias("weighted_f1"),
    )


def accuracy(label: str = "label", prediction: Column | str = "prediction") -> Column:
    """Return an aggregate for the fraction of rows whose prediction matches the label."""
    return F.avg(F.equal_null(label, prediction).cast("double"))


def filter_misclassified(
    scored_df: DataFrame, label: str = "label", prediction: str = "prediction"
) -> DataFrame:
    """Return the rows whose prediction differs from the label."""
    return scored_df.filter(~F.equal_null(label, prediction))


def rmse(label: str, prediction: Column) -> Column:
    """Return an aggregate for the root mean squared error, ignoring null predictions."""
    return F.sqrt(F.avg((F.col(label) - prediction) ** 2))


def regression_errors(
    scored_df: DataFrame,
    label: str,
    prediction: str = "prediction",
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute `n_scored`, `n_unscored`, `rmse` and `r2` per group. Both metrics exclude null predictions."""
    predicted = F.col(prediction)
    error = rmse(label, predicted)
    variance = F.var_pop(F.when(predicted.isNotNull(), F.col(label)))
    return scored_df.groupBy(*by).agg(
        F.count(predicted).alias("n_scored"),
        F.count_if(predicted.isNull()).alias("n_unscored"),
        error.alias("rmse"),
        (1 - F.try_divide(error**2, variance)).alias("r2"),
    )


def actual_vs_predicted(
    scored_df: DataFrame, label: str, by: Sequence[Column | str]
) -> DataFrame:
    """Compute `n_rows`, `mean_actual`, `mean_predicted` and `rmse` per group.

    The result is meant for plotting: its size depends on the number of groups, not the number of input rows.
    """
    return scored_df.groupBy(*by).agg(
        F.count("*").alias("n_rows"),
        F.avg(label).alias("mean_actual"),
        F.avg("prediction").alias("mean_predicted"),
        rmse(label, F.col("prediction")).alias("rmse"),
    )


def errors_by_group(
    scored_df: DataFrame, columns: Sequence[str], label: str = "label"
) -> DataFrame:
    """Compute `n_rows`, `n_test` (rows with a `prediction`), `n_wrong` and `error_rate` per column and value."""
    is_misclassified = F.col("wrong")
    return (
        scored_df.withColumn("wrong", F.col("prediction") != F.col(label))
        .unpivot("wrong", list(columns), "column_name", "value")
        .groupBy("column_name", "value")
        .agg(
            F.count("*").alias("n_rows"),
            F.count(is_misclassified).alias("n_test"),
            F.count_if(is_misclassified).alias("n_wrong"),
        )
        .withColumn("error_rate", F.try_divide("n_wrong", "n_test"))
    )
