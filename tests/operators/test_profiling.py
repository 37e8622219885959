import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from fitmill.frames import create_small_df
from fitmill.operators.profiling import (
    Spread,
    approximate_distinct,
    approximate_quantiles,
    describe_distributions,
)
from tests.helpers import assert_same_rows


def make_numeric_df(spark, values):
    return create_small_df(spark, ([value] for value in values), "x double")


def test_quartiles_interpolate_and_undefined_statistics_are_null(spark):
    samples = {"four": [4, 1, 3, 2], "one": [7, None], "none": [None]}
    summary_df = describe_distributions(
        {name: make_numeric_df(spark, values) for name, values in samples.items()}
    )
    expected = [
        ("four", 4, 2.5, (5 / 3) ** 0.5, 1.0, 1.75, 2.5, 3.25, 4.0),
        ("one", 1, 7.0, None, 7.0, 7.0, 7.0, 7.0, 7.0),
        ("none", 0, *[None] * 7),
    ]
    assert_same_rows(summary_df.collect(), expected)


def test_distribution_matches_pandas_with_dominant_value(spark, as_on_a_cluster):
    values = pd.Series([*np.random.default_rng(0).lognormal(size=2002), *[1.5] * 1000])
    (summary,) = describe_distributions({"x": make_numeric_df(spark, values)}).collect()
    assert summary[1:] == pytest.approx(values.describe().tolist())


def test_approximate_quantiles_are_within_rank_error_bound(spark):
    result = approximate_quantiles(
        spark.range(0, 200_000, 1, 16), ["id"], [0.25, 0.5]
    ).collect()
    assert [row.estimate for row in result] == pytest.approx([50_000, 100_000], abs=200)


def test_distinct_estimate_ignores_order_and_duplicates(spark):
    df = spark.range(0, 300_000, 1, 1)
    variants = df, df.union(df).repartition(5), df.orderBy(F.desc("id")).coalesce(1)
    (estimate,) = {
        variant.agg(approximate_distinct("id")).first()[0] for variant in variants
    }
    assert estimate == pytest.approx(300_000, rel=0.03)


@pytest.mark.parametrize(
    "values, expected",
    [
        ([1, 2, 3, None], [-1, 0, 1, None]),
        ([4, 4], [None, None]),
        ([4], [None]),
        ([], []),
    ],
)
def test_zscores(spark, values, expected):
    df = make_numeric_df(spark, values)
    assert [
        z for (z,) in df.select(Spread.measure(df, "x").zscore("x")).collect()
    ] == expected
