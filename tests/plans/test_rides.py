import numpy as np
import pytest

from fitmill.plans import rides, rides_sql
from tests.helpers import (
    assert_share,
    frame,
    elastic_net_objective,
    rmse,
    reference_pca,
    reference_elastic_net,
    read_output,
)

FEATURES = list(rides.FEATURES)


@pytest.fixture(scope="module")
def days(duck):
    # Cast to string because pandas would convert nullable 64-bit IDs to floats.
    columns = "* REPLACE (station_id::VARCHAR AS station_id)"
    return frame(
        duck.sql(
            f"SELECT {columns} FROM ({rides_sql.COMPLETE_DAYS}) ORDER BY record_no"
        )
    )


def reference_predictions(days, train_mask, n_components=0):
    features = days[FEATURES].to_numpy()
    if n_components:
        features = features @ reference_pca(features[train_mask], n_components)[0].T
    intercept, coefficients = reference_elastic_net(
        features[train_mask], days.cnt[train_mask]
    )
    return intercept + features @ coefficients


def test_approx_quartiles_are_within_rank_error(spark, tables, days):
    result = frame(rides.ride_quartiles_approx(spark, tables))
    assert len(result) == 36 and (result.n_rows == len(days)).all()
    for row in result.itertuples():
        values = days[row.column_name]
        assert (values == row.estimate).any()
        assert (values < row.estimate).sum() <= (row.probability + 0.001) * len(
            days
        ) + 1
        assert (values <= row.estimate).sum() >= (row.probability - 0.001) * len(
            days
        ) - 1


def test_pca_components_and_scores_match_reference(spark, tables, days):
    components, variance_ratios = reference_pca(days[FEATURES], 8)
    result = frame(rides.ride_principal_components(spark, tables))
    np.testing.assert_allclose(
        result.pivot(index="component", columns="feature").loading[FEATURES],
        components,
        atol=1e-9,
    )
    np.testing.assert_allclose(
        result.variance_share, variance_ratios[result.component - 1]
    )

    scores_df = frame(rides.ride_component_scores(spark, tables).orderBy("record_no"))
    assert scores_df[["record_no", "cnt"]].equals(days[["record_no", "cnt"]])
    np.testing.assert_allclose(
        np.stack(scores_df.scores), days[FEATURES] @ components.T, atol=1e-8
    )


def test_raw_and_pca_models_use_same_train_test_split(spark, tables, output_dir, days):
    result = frame(
        rides.ride_count_raw_vs_components(spark, tables, output_dir).orderBy(
            "record_no"
        )
    )
    train_mask = (result.split == "train").to_numpy()
    assert_share(train_mask, 0.8)
    np.testing.assert_allclose(
        result.prediction_raw, reference_predictions(days, train_mask), atol=1e-4
    )
    np.testing.assert_allclose(
        result.prediction_components,
        reference_predictions(days, train_mask, 8),
        atol=1e-4,
    )

    variance_ratios = (
        read_output(output_dir, "variance_shares")
        .sort_values("component")
        .variance_share
    )
    np.testing.assert_allclose(
        variance_ratios, reference_pca(days[FEATURES][train_mask], 8)[1]
    )
    errors = read_output(output_dir, "errors")
    assert len(errors) == 4
    for error in errors.itertuples():
        split_df = result[result.split == error.split]
        assert error.rmse == pytest.approx(
            rmse(split_df.cnt, split_df[f"prediction_{error.inputs}"])
        )


def test_component_count_sweep_matches_reference(spark, tables, days):
    train_mask = (days.record_no % 5 != 0).to_numpy()
    retained_variance = [1, *reference_pca(days[FEATURES][train_mask], 11)[1].cumsum()]
    result = (
        rides.ride_component_count_sweep(spark, tables)
        .orderBy("n_components")
        .collect()
    )
    assert len(result) == 12
    for k, row in enumerate(result):
        predictions = reference_predictions(days, train_mask, k)
        expected = [k, retained_variance[k]]
        for split_mask in (train_mask, ~train_mask):
            split_rmse = rmse(days.cnt[split_mask], predictions[split_mask])
            expected += [
                split_rmse,
                1 - split_rmse**2 / days.cnt[split_mask].var(ddof=0),
            ]
        assert list(row) == pytest.approx(expected)


def test_regularization_path_matches_reference(spark, tables, days):
    result = frame(rides.ride_penalty_path(spark, tables))
    assert len(result) == 15
    for row in result.itertuples():
        intercept, coefficients = reference_elastic_net(
            days[FEATURES], days.cnt, row.strength, row.l1_ratio
        )
        np.testing.assert_allclose(
            [row.intercept, *row.coefficients], [intercept, *coefficients], atol=1e-3
        )
        assert row.rmse == pytest.approx(
            rmse(days.cnt, row.intercept + days[FEATURES] @ row.coefficients)
        )
        assert row.r2 == pytest.approx(1 - row.rmse**2 / days.cnt.var(ddof=0))


def test_fits_optimal_model_per_station(spark, tables, days):
    result = frame(rides.ride_model_per_station(spark, tables))
    assert sorted(result.station_id.astype(str)) == sorted(
        days.station_id.dropna().unique()
    )
    for row in result.itertuples():
        station_days = days[days.station_id == str(row.station_id)]
        features = station_days[FEATURES]
        optimal_loss = elastic_net_objective(
            features,
            station_days.cnt,
            *reference_elastic_net(features, station_days.cnt),
        )
        assert row.n_rows == len(station_days)
        assert elastic_net_objective(
            features, station_days.cnt, row.intercept, row.coefficients
        ) <= optimal_loss * (1 + 1e-6)
        assert not row.coefficients[features.nunique() == 1].any()
        assert row.rmse == pytest.approx(
            rmse(station_days.cnt, row.intercept + features @ row.coefficients)
        )


def test_actual_vs_predicted_by_month(spark, tables, days):
    result = frame(rides.ride_actual_vs_predicted(spark, tables).orderBy("yr", "mnth"))
    scored_df = days.assign(
        predicted=reference_predictions(days, np.ones(len(days), bool))
    )
    expected = [
        (
            *year_month,
            len(month_df),
            month_df.cnt.mean(),
            month_df.predicted.mean(),
            rmse(month_df.cnt, month_df.predicted),
        )
        for year_month, month_df in scored_df.groupby(["yr", "mnth"])
    ]
    np.testing.assert_allclose(result, expected)
