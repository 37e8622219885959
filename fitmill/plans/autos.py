"""Predict car prices from five numeric and five categorical features."""

from dataclasses import replace
from itertools import product

from pyspark.sql import DataFrame, SparkSession, functions as F

from fitmill.frames import create_small_df
from fitmill.functions.fields import finite_number
from fitmill.functions.sampling import is_test_split, is_train_split, train_test_split
from fitmill.operators import metrics
from fitmill.operators.cleaning import RequiredFields, profile_field_quality, row_counts
from fitmill.operators.elastic_net import ElasticNet
from fitmill.operators.encoding import Encoding, EncodingWidth
from fitmill.operators.regression import Regression, RegressionModel
from fitmill.operators.tuning import N_FOLDS
from fitmill.runtime import cached
from fitmill.sources.catalog import AUTOS
from fitmill.sources.outputs import Outputs
from fitmill.workflows.tabular import Regress

__all__ = [
    "autos_preview",
    "autos_missing_by_column",
    "autos_clean_table",
    "autos_feature_vectors",
    "auto_price_regression",
    "auto_price_tuning",
    "auto_price_coefficients",
    "auto_price_training_summary",
    "auto_price_actual_vs_predicted",
    "auto_price_cross_validation",
    "auto_price_saved_model_scoring",
]

NUMERIC_COLUMNS = ("wheel_base", "curb_weight", "engine_size", "horsepower", "peak_rpm")
CATEGORICAL_COLUMNS = (
    "make",
    "num_of_doors",
    "body_style",
    "drive_wheels",
    "num_of_cylinders",
)
OTHER_STRING_COLUMNS = (
    "fuel_type",
    "aspiration",
    "engine_location",
    "engine_type",
    "fuel_system",
)
FEATURES = tuple(
    name for name in AUTOS.columns if name in NUMERIC_COLUMNS + CATEGORICAL_COLUMNS
)
COMPLETE = RequiredFields(("price", *NUMERIC_COLUMNS), CATEGORICAL_COLUMNS)

PRICE_REGRESSION = Regression("price", NUMERIC_COLUMNS, CATEGORICAL_COLUMNS)
PENALTY = ElasticNet(max_iter=100, strength=1.0, l1_ratio=0.8)
TRAIN_SHARE = 0.8
WORKFLOW = Regress(
    key="line_no",
    label="price",
    measures=NUMERIC_COLUMNS,
    categories=CATEGORICAL_COLUMNS,
    train_share=TRAIN_SHARE,
)

# Hyperparameter values for the grid search. Ties go to the earlier value.
MAX_ITERS = (10, 50, 100)
STRENGTHS = (0.1, 0.3, 1.0)
L1_RATIOS = (0.0, 0.8, 1.0)


def _clean_autos(raw: DataFrame) -> DataFrame:
    return COMPLETE.complete_rows(raw, keep=["line_no"]).select(
        "line_no", "price", *FEATURES
    )


def _with_split(df: DataFrame) -> DataFrame:
    return df.withColumn("split", train_test_split(["line_no"], TRAIN_SHARE))


def autos_preview(
    spark: SparkSession, data_dir: str, *, n_records: int = 5
) -> DataFrame:
    """Return the first `n_records` records with all fields as raw strings."""
    return AUTOS.read(spark, data_dir).orderBy("line_no").limit(n_records)


def autos_missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count nulls, missing-value markers, malformed values and valid values per column to guide feature selection."""
    string_columns = [*CATEGORICAL_COLUMNS, *OTHER_STRING_COLUMNS]
    numeric_columns = [
        name for name in AUTOS.columns if name not in ("line_no", *string_columns)
    ]
    return profile_field_quality(
        AUTOS.read(spark, data_dir), numeric_columns, string_columns
    )


def autos_clean_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the label and features of complete rows to the typed table `clean`, and also write `row_counts`."""
    with cached(
        COMPLETE.checked_rows(AUTOS.read(spark, data_dir), keep=["line_no"])
    ) as flagged_df:
        clean_df = flagged_df.filter("is_complete").select(
            "line_no", "price", *FEATURES
        )
        counts = row_counts(flagged_df, F.col("is_complete"))
        return Outputs(spark, output_dir).write_all(clean=clean_df, row_counts=counts)[
            "clean"
        ]


def autos_feature_vectors(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit an `encoding` on complete rows, save it, and apply it to every row with valid numeric features.

    Each categorical feature has an extra vector slot for unseen or missing values.
    """
    outputs = Outputs(spark, output_dir)
    raw = AUTOS.read(spark, data_dir)
    encoding = Encoding.learn(
        _clean_autos(raw),
        FEATURES,
        dict.fromkeys(CATEGORICAL_COLUMNS, EncodingWidth.SPARE_FOR_UNSEEN),
    )
    encoding.save(outputs.path("encoding"))
    vectors = encoding.with_sparse_entries(
        RequiredFields(NUMERIC_COLUMNS).complete_rows(
            raw, keep=["line_no", *CATEGORICAL_COLUMNS]
        )
    )
    return vectors.select("line_no", "width", "slots", "slot_values")


def auto_price_regression(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strength: float = PENALTY.strength,
    l1_ratio: float = PENALTY.l1_ratio,
) -> DataFrame:
    """Fit the price model on 80% of the complete rows and return predictions for both splits.

    Also writes the `model`, its `coefficients` and `model_size`, the `errors` per split and the `row_counts`.
    """
    workflow = replace(
        WORKFLOW, penalty=replace(PENALTY, strength=strength, l1_ratio=l1_ratio)
    )
    return workflow.run(AUTOS.read(spark, data_dir), Outputs(spark, output_dir))


def auto_price_tuning(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cross-validate 27 hyperparameter sets on 80% of the complete rows, refit the best on them and score both splits.

    Also writes the `grid_scores`, the `best_setting`, its `model` and that model's `errors` per split.
    """
    param_grid = [
        ElasticNet(*params) for params in product(MAX_ITERS, STRENGTHS, L1_RATIOS)
    ]
    return replace(WORKFLOW, grid=param_grid).run(
        AUTOS.read(spark, data_dir), Outputs(spark, output_dir)
    )


def auto_price_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit on all complete rows and return the coefficient of each numeric feature and category value."""
    with cached(_clean_autos(AUTOS.read(spark, data_dir))) as cars:
        return PRICE_REGRESSION.fit(cars, PENALTY).coefficient_table()


def auto_price_training_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the row count, feature count, RMSE and R-squared of the price model fitted on all complete rows."""
    with cached(_clean_autos(AUTOS.read(spark, data_dir))) as cars:
        model = PRICE_REGRESSION.fit(cars, PENALTY)
        train_metrics = metrics.regression_errors(
            model.transform(cars), "price"
        ).first()
    summary = (
        train_metrics.n_scored,
        model.encoding.width,
        train_metrics.rmse,
        train_metrics.r2,
    )
    return create_small_df(
        spark, [summary], "n_rows bigint, n_features int, rmse double, r2 double"
    )


def auto_price_actual_vs_predicted(
    spark: SparkSession, data_dir: str, *, band_width: float = 2500.0
) -> DataFrame:
    """Compare mean actual and predicted test-set prices per prediction bucket to check model calibration."""
    cars = _with_split(_clean_autos(AUTOS.read(spark, data_dir)))
    with cached(cars.filter(is_train_split())) as train_df:
        model = PRICE_REGRESSION.fit(train_df, PENALTY)
    price_bucket = (F.floor(F.col("prediction") / band_width) * band_width).alias(
        "band_start"
    )
    return metrics.actual_vs_predicted(
        model.transform(cars.filter(is_test_split())), "price", [price_bucket]
    )


def auto_price_cross_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare nine elastic net settings by cross-validated RMSE, using three folds assigned by line number."""
    param_grid = [
        ElasticNet(strength=strength, l1_ratio=l1_ratio)
        for strength, l1_ratio in product(STRENGTHS, L1_RATIOS)
    ]
    with cached(
        _clean_autos(AUTOS.read(spark, data_dir)).withColumn(
            "fold", F.pmod("line_no", N_FOLDS)
        )
    ) as cars:
        return (
            PRICE_REGRESSION.cross_validate(cars, param_grid)
            .table(spark)
            .drop("max_iter")
        )


def auto_price_saved_model_scoring(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    model_path: str | None = None,
) -> DataFrame:
    """Use a saved model to predict prices for cars that have complete features but no valid price.

    If `model_path` is not set, first fit a model on all complete rows and save it as `model`.
    """
    raw = AUTOS.read(spark, data_dir)
    if model_path is None:
        model_path = Outputs(spark, output_dir).path("model")
        with cached(_clean_autos(raw)) as cars:
            PRICE_REGRESSION.fit(cars, PENALTY).save(model_path)
    unlabelled_df = raw.filter(finite_number(F.col("price")).isNull())
    cars = RequiredFields(NUMERIC_COLUMNS, CATEGORICAL_COLUMNS).complete_rows(
        unlabelled_df, keep=["line_no"]
    )
    return (
        RegressionModel.load(spark, model_path)
        .transform(cars)
        .select("line_no", "has_unseen", "prediction")
    )
