"""Predict a station's daily bicycle rentals from calendar and weather features, with and without PCA."""

from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fitmill.frames import create_small_df
from fitmill.operators import metrics
from fitmill.operators.cleaning import RequiredFields
from fitmill.operators.components import Components
from fitmill.operators.elastic_net import ElasticNet, fit_per_key
from fitmill.operators.moments import (
    Moments,
    correlation_matrix,
    moments_by_fold,
    table_moments,
)
from fitmill.operators.profiling import QUARTILES, approximate_quantiles
from fitmill.sources.catalog import RIDE_DAYS
from fitmill.sources.outputs import Outputs
from fitmill.workflows.tabular import CompareComponents

__all__ = [
    "ride_quartiles_approx",
    "ride_correlation_matrix",
    "ride_principal_components",
    "ride_component_scores",
    "ride_count_raw_vs_components",
    "ride_component_count_sweep",
    "ride_penalty_path",
    "ride_model_per_station",
    "ride_actual_vs_predicted",
]

FEATURES = (
    "season",
    "yr",
    "mnth",
    "holiday",
    "weekday",
    "workingday",
    "weathersit",
    "temp",
    "atemp",
    "hum",
    "windspeed",
)
LABEL = "cnt"
LABEL_AND_FEATURES = (LABEL, *FEATURES)
COMPLETE = RequiredFields(LABEL_AND_FEATURES)

PENALTY = ElasticNet(max_iter=100, strength=1.0, l1_ratio=0.8)
N_COMPONENTS = 8
TRAIN_SHARE = 0.8
PATH_STRENGTHS = (0.1, 0.3, 1.0, 10.0, 100.0)
PATH_L1_RATIOS = (0.0, 0.8, 1.0)


def _load_ride_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return COMPLETE.complete_rows(
        RIDE_DAYS.read(spark, data_dir), keep=["record_no", "station_id"]
    )


def _training_and_test_moments(rides_df: DataFrame, is_test: Column) -> list[Moments]:
    return moments_by_fold(rides_df, LABEL_AND_FEATURES, is_test.cast("int"), 2)


def ride_quartiles_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of the ride count and each feature in one pass, without sorting."""
    return approximate_quantiles(
        _load_ride_days(spark, data_dir), LABEL_AND_FEATURES, list(QUARTILES.values())
    )


def ride_correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise correlations of the ride count and features, in long format for a heatmap."""
    return correlation_matrix(_load_ride_days(spark, data_dir), LABEL_AND_FEATURES)


def ride_principal_components(
    spark: SparkSession, data_dir: str, *, k: int = N_COMPONENTS
) -> DataFrame:
    """Return the loadings and explained variance ratios of the top `k` principal components."""
    return Components.fit(_load_ride_days(spark, data_dir), FEATURES, k).loadings(spark)


def ride_component_scores(
    spark: SparkSession, data_dir: str, *, k: int = N_COMPONENTS
) -> DataFrame:
    """Project each day's features onto the top `k` principal components, keeping the key and ride count."""
    rides_df = _load_ride_days(spark, data_dir)
    return rides_df.select(
        "record_no",
        LABEL,
        F.array(*Components.fit(rides_df, FEATURES, k).scores()).alias("scores"),
    )


def ride_count_raw_vs_components(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    k: int = N_COMPONENTS
) -> DataFrame:
    """Predict ride counts with a raw-feature model and a PCA model, both trained on the same 80% split.

    Also writes the explained variance ratios as `variance_shares` and both models' `errors` per split.
    """
    workflow = CompareComponents(
        key="record_no",
        label=LABEL,
        measures=FEATURES,
        k=k,
        penalty=PENALTY,
        train_share=TRAIN_SHARE,
    )
    return workflow.run(RIDE_DAYS.read(spark, data_dir), Outputs(spark, output_dir))


def ride_component_count_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare regressions on 1 to 11 components with the raw-feature baseline (0), to choose a component count.

    Records whose number is divisible by 5 are held out as the test set.
    """
    train_moments, test_moments = _training_and_test_moments(
        _load_ride_days(spark, data_dir), F.col("record_no") % 5 == 0
    )
    models = [(0, 1.0, PENALTY.solve(train_moments))]
    for k in range(1, len(FEATURES) + 1):
        components = Components.from_moments(train_moments, FEATURES, k)
        models.append(
            (
                k,
                min(components.shares.sum(), 1.0),
                components.regress(train_moments, PENALTY),
            )
        )
    return create_small_df(
        spark,
        [
            (
                k,
                variance_ratio,
                *model.errors(train_moments),
                *model.errors(test_moments),
            )
            for k, variance_ratio, model in models
        ],
        "n_components int, variance_kept double, train_rmse double, train_r2 double, test_rmse double, test_r2 double",
    )


def ride_penalty_path(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute coefficients and training metrics along the ridge, elastic net and lasso regularization paths."""
    moments = table_moments(_load_ride_days(spark, data_dir), LABEL_AND_FEATURES)
    path_rows = []
    for strength, l1_ratio in product(PATH_STRENGTHS, PATH_L1_RATIOS):
        model = ElasticNet(strength=strength, l1_ratio=l1_ratio).solve(moments)
        path_rows.append(
            (
                strength,
                l1_ratio,
                model.intercept,
                model.coefficients,
                *model.errors(moments),
            )
        )
    schema = "strength double, l1_ratio double, intercept double, coefficients array<double>, rmse double, r2 double"
    return create_small_df(spark, path_rows, schema)


def ride_model_per_station(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit one model per station and return the models with their training errors."""
    return fit_per_key(
        _load_ride_days(spark, data_dir), "station_id", LABEL, FEATURES, PENALTY
    )


def ride_actual_vs_predicted(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average actual and predicted ride counts by month, so the chart size does not grow with the row count."""
    rides_df = _load_ride_days(spark, data_dir)
    prediction = PENALTY.solve(table_moments(rides_df, LABEL_AND_FEATURES)).predict(
        FEATURES
    )
    return metrics.actual_vs_predicted(
        rides_df.withColumn("prediction", prediction), LABEL, ["yr", "mnth"]
    )
