import numpy as np
import pandas as pd
import pytest
from pyspark.ml.feature import PCA, VectorAssembler
from pyspark.sql import functions as F

from fitmill.frames import create_small_df
from fitmill.operators import moments
from fitmill.operators.components import Components
from fitmill.operators.elastic_net import ElasticNet
from fitmill.operators.moments import (
    Moments,
    collect_moments,
    correlation_matrix,
    moments_by_key,
    table_moments,
)
from fitmill.operators.sparse_moments import sparse_moments_by_fold
from tests.helpers import frame

pytestmark = pytest.mark.usefixtures("as_on_a_cluster")

VALUES = np.random.default_rng(0).normal(size=(600, 3)) @ [
    [3, 1, 0],
    [0, 1, 1],
    [0, 0, 0.3],
]
NAMES = ["a", "b", "c"]


@pytest.fixture
def rows(spark):
    return create_small_df(spark, VALUES, "a double, b double, c double")


def test_moments_are_numerically_stable_for_large_offset_and_constant_column(rows):
    actual = table_moments(
        rows.withColumns({"a": F.col("a") + 1e9, "d": F.lit(0.1)}), [*NAMES, "d"]
    )
    assert (
        actual.n_rows == 600 and actual.mean[3] == 0.1 and not actual.scatter[3].any()
    )
    np.testing.assert_allclose(
        actual.covariance[:3, :3], np.cov(VALUES.T, ddof=0), atol=1e-6
    )


def test_sparse_moments_match_dense_moments(spark):
    indices = np.random.default_rng(1).integers(3, size=(600, 2)) + [0, 4]
    df = spark.createDataFrame(
        pd.DataFrame(VALUES, columns=NAMES).assign(i=indices[:, 0], j=indices[:, 1])
    )
    folds = sparse_moments_by_fold(
        df, NAMES, [F.col("i") + 3, F.col("j") + 3], 11, (F.col("a") > 1).cast("int"), 3
    )
    merged = folds[0] + folds[1] + folds[2]
    dense = np.hstack([VALUES, np.eye(8)[indices].sum(axis=1)])
    assert (merged.n_rows, folds[2].n_rows) == (600, 0)
    np.testing.assert_allclose(
        [merged.mean, merged.deviation], [dense.mean(axis=0), dense.std(axis=0)]
    )
    np.testing.assert_allclose(
        list(map(merged.covariance_times, np.eye(11))),
        np.cov(dense.T, ddof=0),
        atol=1e-12,
    )


def test_merges_partial_moments_for_hot_key(spark, configure, monkeypatch):
    configure("spark.sql.adaptive.advisoryPartitionSizeInBytes", "2k")
    monkeypatch.setattr(moments, "NUMBERS_PER_BATCH", 40)
    keys = np.where(np.arange(600) % 2, -1, np.arange(600) % 90)
    df = spark.createDataFrame(pd.DataFrame(VALUES, columns=NAMES).assign(key=keys))
    moments_df = moments_by_key(df, NAMES, "key")
    assert moments_df.count() == len(set(keys))
    for key, actual in collect_moments(moments_df).items():
        assert actual.n_rows == (keys == key).sum()
        np.testing.assert_allclose(
            actual.covariance, np.cov(VALUES[keys == key].T, ddof=0), atol=1e-12
        )


def test_correlation_with_constant_column_is_null(rows):
    cells = frame(correlation_matrix(rows.withColumn("d", F.lit(0.1)), [*NAMES, "d"]))
    expected = pd.DataFrame(VALUES).assign(d=1).corr()
    np.testing.assert_allclose(
        cells.pivot(index="column_a", columns="column_b"), expected
    )


def test_components_match_spark_pca_up_to_sign(rows):
    model = Components.fit(rows, NAMES, 2)
    spark_model = PCA(k=2, inputCol="x").fit(
        VectorAssembler(inputCols=NAMES, outputCol="x").transform(rows)
    )
    np.testing.assert_allclose(model.shares, spark_model.explainedVariance)
    np.testing.assert_allclose(
        np.abs(model.axes @ spark_model.pc.toArray()), np.eye(2), atol=1e-9
    )
    assert (model.axes.max(axis=1) == np.abs(model.axes).max(axis=1)).all()


def test_zero_variance_component_does_not_affect_coefficients():
    label, x1, x2 = VALUES.T
    stats = Moments.of(np.column_stack([label, x1, x2, x1 + x2]))
    full, reduced = (
        Components.from_moments(stats, NAMES, k).regress(stats, ElasticNet(strength=0))
        for k in (3, 2)
    )
    np.testing.assert_allclose(full.coefficients, reduced.coefficients)
