import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings, strategies as st
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import functions as F

from fitmill.operators.elastic_net import ElasticNet, solve_param_grid
from fitmill.operators.moments import Moments
from fitmill.operators.regression import Regression, RegressionModel
from fitmill.operators.tuning import GridScores
from tests.helpers import build_design_matrix, frame, rmse, reference_elastic_net

TASK = Regression("y", ["x", "z"], ["make", "body"])


@pytest.fixture(scope="module")
def cars(spark):
    rng = np.random.default_rng(0)
    x, z, noise = rng.normal(size=(3, 400))
    make = rng.zipf(2, 400).clip(max=25)
    body = rng.integers(3, size=400)
    columns = {
        "id": range(400),
        "x": x,
        "z": z + x,
        "make": make.astype(str),
        "body": body.astype(str),
    }
    y = 50 * x + 20 * (make % 3) - 30 * body + 10 * noise
    pdf = pd.DataFrame({**columns, "y": y, "fold": np.arange(400) % 3})
    return spark.createDataFrame(pdf).checkpoint()


@settings(max_examples=400, deadline=None, derandomize=True, database=None)
@given(
    seed=st.integers(0, 10_000),
    n_rows=st.sampled_from([2, 3, 5, 12, 200]),
    strength=st.sampled_from([0.0, 0.1, 1.0, 100.0, 1e6]),
    l1_ratio=st.sampled_from([0.0, 0.8, 1.0]),
)
def test_solution_satisfies_kkt_conditions_with_collinear_features(
    seed, n_rows, strength, l1_ratio
):
    rng = np.random.default_rng(seed)
    base = rng.normal(size=(n_rows, 4)) * [1e-3, 1, 1, 1e4]
    one_hot = np.eye(6)[rng.integers(6, size=n_rows)]
    features = np.column_stack(
        [base, base[:, 1], base[:, 2] + 1e-3 * rng.normal(size=n_rows), one_hot]
    )
    label = 1000 * (
        base[:, 1] - base[:, 2] + one_hot @ rng.normal(size=6) + rng.normal(size=n_rows)
    )

    model = ElasticNet(strength=strength, l1_ratio=l1_ratio).solve(
        Moments.of(np.column_stack([label, features]))
    )
    varying = np.ptp(features, axis=0) > 0
    residuals = label - model.intercept - features @ model.coefficients
    scale = features[:, varying].std(axis=0)
    weights = model.coefficients[varying] * scale
    neg_grad = (
        residuals @ features[:, varying] / scale / n_rows
        - strength * (1 - l1_ratio) * weights / label.std()
    )
    assert not model.coefficients[~varying].any() and abs(residuals.mean()) < 1e-6
    np.testing.assert_allclose(
        neg_grad[weights != 0],
        strength * l1_ratio * np.sign(weights[weights != 0]),
        atol=1e-5,
    )
    assert (np.abs(neg_grad) <= strength * l1_ratio + 1e-5).all()


@pytest.mark.parametrize("l1_ratio", [0.0, 0.8, 1.0])
def test_solution_matches_spark_linear_regression(cars, l1_ratio):
    estimator = LinearRegression(
        labelCol="y", regParam=2.0, elasticNetParam=l1_ratio, tol=1e-14
    )
    spark_model = estimator.fit(
        VectorAssembler(inputCols=["x", "z"], outputCol="features").transform(cars)
    )
    moments = Moments.of(frame(cars.select("y", "x", "z")).to_numpy())
    model = ElasticNet(strength=2.0, l1_ratio=l1_ratio).solve(moments)
    np.testing.assert_allclose(model.intercept, spark_model.intercept, atol=1e-5)
    np.testing.assert_allclose(model.coefficients, spark_model.coefficients, atol=1e-5)
    assert model.errors(moments) == pytest.approx(
        (spark_model.summary.rootMeanSquaredError, spark_model.summary.r2)
    )


def test_param_grid_reuses_model_only_when_max_iter_is_not_reached():
    rng = np.random.default_rng(0)
    moments = Moments.of(rng.normal(size=(50, 20)) @ rng.normal(size=(20, 20)))
    grid = [
        ElasticNet(max_iter, strength=0.01, l1_ratio=1.0) for max_iter in (1, 50, 100)
    ]
    models = solve_param_grid(moments, grid)
    assert models[0] is not models[1] is models[2]
    for estimator, model in zip(grid, models, strict=True):
        assert (
            model.coefficients.tolist()
            == estimator.solve(moments).coefficients.tolist()
        )


def test_constant_label_yields_zero_coefficients():
    moments = Moments.of(np.array([[0.1, 1], [0.1, 2], [0.1, 4]]))
    model = ElasticNet().solve(moments)
    assert (model.intercept, model.coefficients.tolist(), model.errors(moments)) == (
        0.1,
        [0.0],
        (0.0, None),
    )


def test_saved_model_gives_unseen_categories_zero_weight(spark, cars, output_dir):
    TASK.fit(cars, ElasticNet()).save(output_dir)
    model = RegressionModel.load(spark, output_dir)
    coefs = dict(model.coefficient_table().collect())
    row = model.transform(cars.withColumn("make", F.lit("new"))).first()
    expected = (
        coefs["intercept"]
        + coefs["x"] * row.x
        + coefs["z"] * row.z
        + coefs[f"body={row.body}"]
    )
    assert row.has_unseen and row.prediction == pytest.approx(expected)


def test_cross_validation_matches_refitting_each_fold(cars):
    pdf, errors = frame(cars), []
    for fold in range(3):
        training = pdf[pdf.fold != fold]
        held_out = pdf[pdf.fold == fold]
        training_features = build_design_matrix(
            training, training, TASK.measures, TASK.categories
        )
        held_out_features = build_design_matrix(
            held_out, training, TASK.measures, TASK.categories
        )
        intercept, coefficients = reference_elastic_net(
            training_features, training.y, 2.0, 0.5
        )
        errors.append(rmse(held_out.y, intercept + held_out_features @ coefficients))
    shifted = cars.withColumn("x", F.col("x") + 1e9)
    assert TASK.cross_validate(
        shifted, [ElasticNet(100, 2.0, 0.5)]
    ).means == pytest.approx([np.mean(errors)], rel=1e-5)


@pytest.mark.parametrize("l1_ratio", [0.0, 0.8, 1.0])
def test_solution_satisfies_kkt_conditions_with_high_cardinality_feature(
    spark, l1_ratio
):
    rng = np.random.default_rng(0)
    make = rng.integers(2500, size=9000)
    body = rng.integers(4, size=9000)
    x = rng.normal(size=9000)
    y = 3000 * x + 40 * (make % 50) + 500 * body + 300 * rng.normal(size=9000)
    pdf = pd.DataFrame(
        {"x": x, "z": x**2, "make": make.astype(str), "body": body.astype(str), "y": y}
    )
    df = spark.createDataFrame(pdf)
    model = TASK.fit(df, ElasticNet(l1_ratio=l1_ratio))
    scored = frame(model.transform(df))
    coefs = dict(model.coefficient_table().collect())

    frequencies = scored.make.value_counts(normalize=True).sort_index()
    scales = np.sqrt(frequencies * (1 - frequencies))
    weights = scales * [coefs[f"make={value}"] for value in frequencies.index]
    residuals = (scored.y - scored.prediction).groupby(scored.make).sum()
    neg_grad = residuals / 9000 / scales - (1 - l1_ratio) * weights / y.std()
    assert len(frequencies) > 2000 and (neg_grad.abs() <= l1_ratio + 1e-5).all()
    np.testing.assert_allclose(
        neg_grad[weights != 0], l1_ratio * np.sign(weights[weights != 0]), atol=1e-5
    )


def test_grid_scores_break_ties_by_grid_order_and_ignore_empty_folds():
    grid = [ElasticNet(max_iter=n) for n in (1, 2, 3)]
    scores = [[4.0, 1.0, 3.0], [4.0, 3.0, 1.0], [None] * 3]
    assert GridScores(grid, scores, "rmse").means == [4, 2, 2]
    assert GridScores(grid, scores, "rmse").best == grid[1]
    assert GridScores(grid, scores, "accuracy", higher_is_better=True).best == grid[0]
