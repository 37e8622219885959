import numpy as np
import pytest

from fitmill.operators.regression import RegressionModel
from fitmill.plans import autos, autos_sql, common_sql
from tests.helpers import (
    assert_share,
    build_design_matrix,
    frame,
    elastic_net_objective,
    rmse,
    reference_elastic_net,
    read_output,
)


@pytest.fixture(scope="module")
def cars(duck):
    return frame(duck.sql(f"FROM ({autos_sql.CLEAN_TABLE}) ORDER BY line_no"))


def build_features(pdf, training):
    return build_design_matrix(
        pdf, training, autos.NUMERIC_COLUMNS, autos.CATEGORICAL_COLUMNS
    )


def reference_predictions(pdf, training, strength=1.0, l1_ratio=0.8):
    intercept, coefficients = reference_elastic_net(
        build_features(training, training), training.price, strength, l1_ratio
    )
    return intercept + build_features(pdf, training).to_numpy() @ coefficients


def test_regression_fits_on_training_split_only(spark, tables, duck, output_dir, cars):
    result = frame(
        autos.auto_price_regression(spark, tables, output_dir).orderBy("line_no")
    )
    is_train = result.split == "train"
    assert result[["line_no", "price"]].equals(cars[["line_no", "price"]])
    assert_share(is_train, 0.8)
    np.testing.assert_allclose(
        result.prediction, reference_predictions(cars, cars[is_train]), atol=0.01
    )

    for split, metrics in (
        read_output(output_dir, "errors").set_index("split").iterrows()
    ):
        split_pdf = result[result.split == split]
        assert metrics.rmse == pytest.approx(
            rmse(split_pdf.price, split_pdf.prediction)
        )
        assert metrics.r2 == pytest.approx(
            1 - metrics.rmse**2 / split_pdf.price.var(ddof=0)
        )
    n_raw = duck.execute("SELECT count(*) FROM autos").fetchall()[0][0]
    assert read_output(output_dir, "row_counts").values.tolist() == [
        [n_raw, len(cars), is_train.sum(), (~is_train).sum()]
    ]
    feature_names = build_features(cars, cars[is_train]).columns
    assert set(read_output(output_dir, "coefficients").feature) == {
        "intercept",
        *feature_names,
    }
    assert read_output(output_dir, "model_size").n_features[0] == len(
        feature_names
    ) + len(autos.CATEGORICAL_COLUMNS)


def test_coefficients_minimise_the_objective(spark, tables, cars):
    coefs = (
        frame(autos.auto_price_coefficients(spark, tables))
        .set_index("feature")
        .coefficient
    )
    features = build_features(cars, cars)
    assert sorted(coefs.index) == sorted(["intercept", *features.columns])
    min_loss = elastic_net_objective(
        features, cars.price, *reference_elastic_net(features, cars.price)
    )
    assert elastic_net_objective(
        features, cars.price, coefs["intercept"], coefs[features.columns]
    ) <= min_loss * (1 + 1e-9)


def test_training_summary(spark, tables, cars):
    train_rmse = rmse(cars.price, reference_predictions(cars, cars))
    n_features = len(autos.NUMERIC_COLUMNS) + sum(
        len(set(cars[name])) + 1 for name in autos.CATEGORICAL_COLUMNS
    )
    expected = (
        len(cars),
        n_features,
        train_rmse,
        1 - train_rmse**2 / cars.price.var(ddof=0),
    )
    assert tuple(
        autos.auto_price_training_summary(spark, tables).first()
    ) == pytest.approx(expected)


def test_cross_validation_matches_separate_fits_per_fold(spark, tables, cars):
    result = frame(autos.auto_price_cross_validation(spark, tables))
    assert (
        len(result) == 9
        and result.is_best.tolist()
        == (result.index == result.mean_rmse.idxmin()).tolist()
    )
    for params in result.itertuples():
        errors = [
            rmse(
                fold.price,
                reference_predictions(
                    fold, cars.drop(fold.index), params.strength, params.l1_ratio
                ),
            )
            for _, fold in cars.groupby(cars.line_no % 3)
        ]
        assert params.mean_rmse == pytest.approx(np.mean(errors), rel=1e-4)


def test_tuning_refits_with_best_params(spark, tables, output_dir, cars):
    result = frame(
        autos.auto_price_tuning(spark, tables, output_dir).orderBy("line_no")
    )
    is_train = result.split == "train"
    param_cols = ["max_iter", "strength", "l1_ratio"]
    assert result.fold.notna().equals(is_train) and set(result.fold[is_train]) == {
        0,
        1,
        2,
    }

    scores = read_output(output_dir, "grid_scores").sort_values(
        ["mean_rmse", *param_cols]
    )
    best_params = scores.iloc[0]
    assert len(scores) == 27 and scores.is_best.tolist() == [True] + [False] * 26
    assert (result[param_cols] == best_params[param_cols]).all(axis=None)
    assert (
        read_output(output_dir, "best_setting")[param_cols] == best_params[param_cols]
    ).all(axis=None)
    expected = reference_predictions(
        cars[is_train], cars[is_train], best_params.strength, best_params.l1_ratio
    )
    np.testing.assert_allclose(result.prediction[is_train], expected, atol=0.1)

    rescored_df = RegressionModel.load(spark, f"{output_dir}/model").transform(
        autos.autos_clean_table(spark, tables)
    )
    assert frame(rescored_df.orderBy("line_no")).prediction.equals(result.prediction)


def test_saved_model_scores_cars_with_missing_price(
    spark, tables, duck, output_dir, cars
):
    complete_rows_sql = common_sql.complete_rows(
        "autos", autos.NUMERIC_COLUMNS, autos.CATEGORICAL_COLUMNS
    )
    unpriced = frame(
        duck.sql(
            f"{complete_rows_sql} AND {common_sql.number('price')} IS NULL ORDER BY line_no"
        )
    )
    result = frame(
        autos.auto_price_saved_model_scoring(spark, tables, output_dir).orderBy(
            "line_no"
        )
    )
    has_unseen = np.any(
        [~unpriced[name].isin(cars[name]) for name in autos.CATEGORICAL_COLUMNS], axis=0
    )
    assert (
        result.line_no.equals(unpriced.line_no)
        and has_unseen.any()
        and (result.has_unseen == has_unseen).all()
    )
    np.testing.assert_allclose(
        result.prediction, reference_predictions(unpriced, cars), atol=0.01
    )

    rescored_df = autos.auto_price_saved_model_scoring(
        spark, tables, model_path=f"{output_dir}/model"
    )
    assert frame(rescored_df.orderBy("line_no")).equals(result)


def test_actual_vs_predicted_by_band(spark, tables):
    test_pdf = frame(
        autos.auto_price_regression(spark, tables).filter("split = 'test'")
    )
    expected = [
        (
            start,
            len(band),
            band.price.mean(),
            band.prediction.mean(),
            rmse(band.price, band.prediction),
        )
        for start, band in test_pdf.groupby(test_pdf.prediction // 2500 * 2500)
    ]
    result = frame(
        autos.auto_price_actual_vs_predicted(spark, tables).orderBy("band_start")
    )
    np.testing.assert_allclose(result, expected)
