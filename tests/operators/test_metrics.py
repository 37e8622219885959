import numpy as np
import pytest
from pyspark.ml.evaluation import MulticlassClassificationEvaluator, RegressionEvaluator

from fitmill.frames import create_small_df
from fitmill.operators import metrics
from fitmill.operators.baselines import leave_one_out_errors, lookup_confusion_counts
from tests.helpers import assert_same_rows

SCORED_SCHEMA = "label double, prediction double"


def test_includes_class_that_appears_only_in_predictions(spark):
    counts = metrics.confusion_counts(
        create_small_df(spark, [(1, 1), (2, 1), (2, 1), (2, 2), (2, 3)], SCORED_SCHEMA)
    )
    cells = metrics.confusion_matrix(counts).orderBy("label", "prediction").collect()
    assert [cell.n_rows for cell in cells] == [1, 0, 0, 2, 1, 1, 0, 0, 0]
    assert_same_rows(
        metrics.class_report(counts).collect(),
        [
            (1, 1, 3, 1, 1 / 3, 1.0, 0.5),
            (2, 4, 1, 1, 1.0, 0.25, 0.4),
            (3, 0, 1, 0, 0.0, 0.0, 0.0),
        ],
    )


def test_metrics_match_spark_evaluators(spark):
    scored_df = create_small_df(
        spark, np.random.default_rng(0).poisson(1.5, (300, 2)).tolist(), SCORED_SCHEMA
    )
    summary = metrics.classification_summary(
        metrics.confusion_counts(scored_df)
    ).first()
    errors = metrics.regression_errors(scored_df, "label").first()
    for name, value in {
        "accuracy": summary.accuracy,
        "f1": summary.weighted_f1,
    }.items():
        assert value == pytest.approx(
            MulticlassClassificationEvaluator(metricName=name).evaluate(scored_df)
        )
    for name in ("rmse", "r2"):
        assert errors[name] == pytest.approx(
            RegressionEvaluator(metricName=name).evaluate(scored_df)
        )


def test_regression_errors_exclude_null_predictions(spark):
    scored_df = create_small_df(spark, [(2, 1), (2, 3), (100, None)], SCORED_SCHEMA)
    assert metrics.regression_errors(scored_df, "label").first() == (2, 1, 1.0, None)


def test_lookup_baseline_breaks_ties_by_lowest_label(spark):
    df = create_small_df(
        spark, [("x", "b"), ("x", "a"), ("y", "b")], "key string, label string"
    )
    assert sorted(lookup_confusion_counts(df, ["key"], "label").collect()) == [
        ("a", "a", 1),
        ("b", "a", 1),
        ("b", "b", 1),
    ]


@pytest.mark.parametrize(
    "rows, expected",
    [
        ([(1, 1), (1, 3), (2, 50)], (2, 1, 2.0, -3.0)),
        ([(1, 0.1)] * 3 + [(2, 0.1)] * 7 + [(3, 5)], (10, 1, 0.0, None)),
        ([(1, 1), (2, 2)], (0, 2, None, None)),
    ],
)
def test_leave_one_out_errors(spark, rows, expected):
    assert (
        leave_one_out_errors(
            create_small_df(spark, rows, "key int, value double"), "key", "value"
        ).first()
        == expected
    )
