"""Classification, regression and clustering workflows for any table: clean, fit, predict, and save models and reports."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass
from itertools import product

from pyspark.sql import DataFrame, functions as F

from fitmill.frames import create_small_df
from fitmill.functions.sampling import (
    SEED,
    TEST,
    TRAIN,
    is_test_split,
    is_train_split,
    random_fold,
    train_test_split,
)
from fitmill.operators import metrics
from fitmill.operators.cleaning import RequiredFields
from fitmill.operators.clustering import fit_kmeans
from fitmill.operators.components import Components
from fitmill.operators.elastic_net import ElasticNet
from fitmill.operators.encoding import Vocabulary, index_column_name
from fitmill.operators.forests import Classification, ForestSettings
from fitmill.operators.moments import moments_by_fold
from fitmill.operators.profiling import group_means
from fitmill.operators.regression import Regression
from fitmill.operators.silhouettes import group_silhouettes, overall_silhouette
from fitmill.operators.tuning import N_FOLDS
from fitmill.runtime import cached, repartition_if_needed
from fitmill.sources.outputs import Outputs

RESULT_COLUMNS = (
    "is_complete",
    "split",
    "fold",
    "prediction",
    "probabilities",
    "has_unseen",
    "cluster",
    "cost",
)


@dataclass(frozen=True, kw_only=True)
class Workflow:
    """Base class defining the shared column roles. Every workflow writes `row_counts` from before and after cleaning.

    Attributes:
        key: Row ID column, which also determines the train/test assignment.
        measures: Numeric feature columns, which may be strings. Rows are dropped unless all are finite numbers.
        categories: Categorical feature columns. Rows are dropped if any is null or `?`.
    """

    key: str
    measures: Sequence[str] = ()
    categories: Sequence[str] = ()
    train_share: float = 0.8

    def __post_init__(self):
        if not self.features or not 0 < self.train_share <= 1:
            raise ValueError(
                "A workflow needs a feature, and a training share above 0 and not above 1"
            )
        if len({*self.columns, *RESULT_COLUMNS}) < len(self.columns) + len(
            RESULT_COLUMNS
        ):
            raise ValueError(
                f"A column can have only one role, and none may be called {', '.join(RESULT_COLUMNS)}"
            )

    @property
    def features(self) -> list[str]:
        """Feature column names, numeric followed by categorical."""
        return [*self.measures, *self.categories]

    @property
    def required(self) -> RequiredFields:
        """Fields that must be valid for a row to be kept."""
        return RequiredFields(self.measures, self.categories)

    @property
    def columns(self) -> list[str]:
        """All input columns the workflow reads."""
        return [self.key, *self.required.numbers, *self.required.texts]

    @contextmanager
    def _complete_rows(
        self, raw_df: DataFrame
    ) -> Iterator[tuple[DataFrame, DataFrame]]:
        """Yield the typed, complete rows with a `split` column, and the row counts.

        The parsed rows are cached within the context, so `raw_df` is parsed only once.
        """
        if missing_columns := set(self.columns) - set(raw_df.columns):
            raise ValueError(f"The table lacks {', '.join(sorted(missing_columns))}")
        string_df = raw_df.select(
            self.key, *(F.col(name).cast("string") for name in self.columns[1:])
        )
        validated_df = repartition_if_needed(
            self.required.checked_rows(string_df, keep=[self.key]), self.key
        )
        split = F.when(
            F.col("is_complete"), train_test_split([self.key], self.train_share)
        )
        with cached(validated_df.withColumn("split", split).drop("is_complete")) as df:
            row_counts = df.agg(
                F.count("*").alias("n_raw"),
                F.count("split").alias("n_complete"),
                F.count_if(is_train_split()).alias("n_train"),
                F.count_if(is_test_split()).alias("n_test"),
            )
            yield df.filter(F.col("split").isNotNull()), row_counts


@dataclass(frozen=True, kw_only=True)
class Classify(Workflow):
    """Train and evaluate a random forest classifier.

    Attributes:
        numeric_label: Whether to require a numeric label, so that `1` and `1.0` are the same class.
    """

    label: str
    numeric_label: bool = False
    forest: ForestSettings = ForestSettings()

    @property
    def required(self) -> RequiredFields:
        if self.numeric_label:
            return RequiredFields([self.label, *self.measures], self.categories)
        return RequiredFields(self.measures, [*self.categories, self.label])

    def run(self, raw_df: DataFrame, outputs: Outputs) -> DataFrame:
        """Return `predictions` with class `probabilities` for all complete rows.

        Also writes the `model`, the test set metrics (`test_summary`) and the misclassified test rows with their
        fields (`test_mistakes`).
        """
        with self._complete_rows(raw_df) as (df, row_counts):
            if self.numeric_label:
                df = df.withColumn(self.label, (F.col(self.label) + 0.0).cast("string"))
            estimator = Classification(
                self.key, self.label, self.measures, self.categories
            )
            model = estimator.fit(df.filter(is_train_split()), self.forest)
            predictions = outputs.write_all(
                predictions=model.transform(df), row_counts=row_counts
            )["predictions"]
        model.save(outputs.path("model"))
        test_predictions = predictions.filter(is_test_split())
        outputs.write_all(
            test_summary=metrics.classification_summary(
                metrics.confusion_counts(test_predictions, self.label)
            ),
            test_mistakes=metrics.filter_misclassified(test_predictions, self.label),
        )
        return predictions


@dataclass(frozen=True, kw_only=True)
class Regress(Workflow):
    """Train and evaluate an elastic net regression model.

    Attributes:
        grid: Optional hyperparameter grid to cross-validate on the training set. The best entry overrides `penalty`.
    """

    label: str
    penalty: ElasticNet = ElasticNet()
    grid: Sequence[ElasticNet] = ()

    @property
    def required(self) -> RequiredFields:
        return RequiredFields([self.label, *self.measures], self.categories)

    def run(self, raw_df: DataFrame, outputs: Outputs) -> DataFrame:
        """Return `predictions` for all complete rows, including the `fold` and best hyperparameters when tuning.

        Also writes the `model`, its `coefficients` and `model_size`, the `errors` per split and, when tuning,
        `grid_scores` and `best_setting`.
        """
        spark = raw_df.sparkSession
        estimator = Regression(self.label, self.measures, self.categories)
        penalty, tuning_reports, best_param_columns = self.penalty, {}, {}
        with self._complete_rows(raw_df) as (df, row_counts):
            if self.grid:
                df = df.withColumn(
                    "fold", F.when(is_train_split(), random_fold([self.key], N_FOLDS))
                )
                cv_scores = estimator.cross_validate(
                    df.filter(is_train_split()), self.grid
                )
                penalty, scores_df = cv_scores.best, cv_scores.table(spark)
                tuning_reports = {
                    "grid_scores": scores_df,
                    "best_setting": scores_df.filter("is_best").drop("is_best"),
                }
                best_param_columns = {
                    name: F.lit(value) for name, value in asdict(penalty).items()
                }
            model = estimator.fit(df.filter(is_train_split()), penalty)
            scored_df = (
                model.transform(df)
                .drop("has_unseen", *self.features)
                .withColumns(best_param_columns)
            )
            predictions = outputs.write_all(
                predictions=scored_df, row_counts=row_counts
            )["predictions"]
        model.save(outputs.path("model"))
        outputs.write_all(
            errors=metrics.regression_errors(predictions, self.label, by=["split"]),
            coefficients=model.coefficient_table(),
            model_size=create_small_df(
                spark, [(model.encoding.width,)], "n_features int"
            ),
            **tuning_reports,
        )
        return predictions


@dataclass(frozen=True, kw_only=True)
class CompareComponents(Workflow):
    """Compare regression on the raw numeric features with regression on their top `k` principal components."""

    label: str
    k: int
    penalty: ElasticNet = ElasticNet()

    def __post_init__(self):
        super().__post_init__()
        if self.categories or not 1 <= self.k <= len(self.measures):
            raise ValueError(
                "Components are made of measures only, and there are at most as many"
            )

    @property
    def required(self) -> RequiredFields:
        return RequiredFields([self.label, *self.measures])

    def run(self, raw_df: DataFrame, outputs: Outputs) -> DataFrame:
        """Return both models' `predictions` for all complete rows.

        Also writes the explained variance ratios (`variance_shares`) and the `errors` per split.
        """
        spark = raw_df.sparkSession
        with self._complete_rows(raw_df) as (df, row_counts):
            train_moments, test_moments = moments_by_fold(
                df, self.required.numbers, is_test_split().cast("int"), 2
            )
            pca = Components.from_moments(train_moments, self.measures, self.k)
            fits = {
                "raw": self.penalty.solve(train_moments),
                "components": pca.regress(train_moments, self.penalty),
            }
            prediction_columns = [
                fit.predict(self.measures).alias(f"prediction_{name}")
                for name, fit in fits.items()
            ]
            errors = [
                (name, split, moments.n_rows, *fit.errors(moments))
                for (name, fit), (split, moments) in product(
                    fits.items(), [(TRAIN, train_moments), (TEST, test_moments)]
                )
            ]
            return outputs.write_all(
                predictions=df.select(
                    self.key, self.label, "split", *prediction_columns
                ),
                row_counts=row_counts,
                variance_shares=pca.variance_shares(spark),
                errors=create_small_df(
                    spark,
                    errors,
                    "inputs string, split string, n_rows bigint, rmse double, r2 double",
                ),
            )["predictions"]


@dataclass(frozen=True, kw_only=True)
class Segment(Workflow):
    """Run k-means on unscaled numeric features and frequency-indexed categorical features."""

    k: int
    seed: int = SEED
    train_share: float = 1.0

    def __post_init__(self):
        super().__post_init__()
        if self.k < 2:
            raise ValueError("There must be at least two segments")

    def run(self, raw_df: DataFrame, outputs: Outputs) -> DataFrame:
        """Return `segments`: all complete rows with their assigned `cluster`.

        Also writes the model (`centers` and `vocabulary`), the `silhouette` score, the `overall_means`, and each
        cluster's size and feature means (`profiles`).
        """
        with self._complete_rows(raw_df) as (df, row_counts):
            vocabulary = Vocabulary.learn(df.filter(is_train_split()), self.categories)
            index_columns = (
                F.col(index_column_name(name)).alias(name) for name in self.categories
            )
            features_df = vocabulary.index(df, self.categories).select(
                self.key, *self.measures, *index_columns, "split"
            )
            centers = fit_kmeans(
                features_df.filter(is_train_split()), self.features, self.k, self.seed
            )
            clustered_df = centers.assign(features_df).drop("cost")
            segments = outputs.write_all(segments=clustered_df, row_counts=row_counts)[
                "segments"
            ]
        silhouettes = group_silhouettes(segments, self.features, "cluster")
        outputs.write_all(
            centers=centers.table(raw_df.sparkSession),
            vocabulary=vocabulary.table,
            silhouette=silhouettes.agg(overall_silhouette().alias("silhouette")),
            overall_means=group_means(segments, [], self.features),
            profiles=group_means(segments, ["cluster"], self.features),
        )
        return segments
