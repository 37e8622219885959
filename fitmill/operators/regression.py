"""Elastic-net regression on numeric and categorical features, with encoding and prediction in a single model."""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fitmill import filesystem
from fitmill.frames import create_small_df
from fitmill.functions.vectors import constant_array, weighted_sum
from fitmill.operators.elastic_net import ElasticNet, LinearFit, solve_param_grid
from fitmill.operators.encoding import Encoding, EncodingWidth, index_column_name
from fitmill.operators.lookups import KeyedTable
from fitmill.operators.sparse_moments import SparseMoments, sparse_moments_by_fold
from fitmill.operators.tuning import N_FOLDS, GridScores


@dataclass(frozen=True)
class RegressionModel:
    """A feature encoding with one coefficient per slot. Category values unseen in training contribute zero."""

    encoding: Encoding
    fit: LinearFit

    def transform(self, df: DataFrame) -> DataFrame:
        """Add `has_unseen` and `prediction`. Small coefficient blocks are inlined in the plan; large ones are joined."""
        encoding = self.encoding
        coefficients = self.fit.coefficients
        offsets = self.encoding.offsets
        weights = coefficients[[offsets[name] for name in encoding.measures]]
        indexed = encoding.index(df)
        prediction = weighted_sum(encoding.measures, weights, self.fit.intercept)
        for name in encoding.categories:
            block = coefficients[offsets[name] :][: encoding.block_width(name)]
            if name in encoding.vocabulary.inline:
                prediction += constant_array(block.tolist(), "double")[
                    F.col(index_column_name(name))
                ]
            else:
                indexed = self._numbered(index_column_name(name), block).attach(
                    indexed, "coefficient", f"_of_{name}"
                )
                prediction += F.col(f"_of_{name}")
        return indexed.select(
            *df.columns,
            encoding.has_unseen().alias("has_unseen"),
            prediction.alias("prediction"),
        )

    def coefficient_table(self) -> DataFrame:
        """Return the `coefficient` per `feature`: the intercept, numeric features and known category values."""
        terms_df = self._numbered("slot", self.fit.coefficients).join(
            self.encoding.slot_names()
        )
        terms_df = terms_df.select("feature", "coefficient")
        intercept = [("intercept", self.fit.intercept)]
        return create_small_df(
            self.encoding.spark, intercept, "feature string, coefficient double"
        ).union(terms_df)

    def save(self, path: str) -> None:
        """Save the encoding and weights to a new directory."""
        self.encoding.save(f"{path}/encoding")
        weights = {
            "intercept": self.fit.intercept,
            "coefficients": self.fit.coefficients.tolist(),
        }
        filesystem.write_json(self.encoding.spark, f"{path}/weights.json", weights)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "RegressionModel":
        """Load a saved model."""
        weights = filesystem.read_json(spark, f"{path}/weights.json")
        fit = LinearFit(weights["intercept"], np.array(weights["coefficients"]))
        return cls(Encoding.load(spark, f"{path}/encoding"), fit)

    def _numbered(self, key: str, coefficients: np.ndarray) -> KeyedTable:
        table = pa.table(
            {
                key: np.arange(len(coefficients), dtype=np.int32),
                "coefficient": coefficients,
            }
        )
        return KeyedTable(
            key, self.encoding.spark.createDataFrame(table), len(coefficients), 1
        )


@dataclass(frozen=True)
class Regression:
    """An estimator that regresses `label` on numeric `measures` and one-hot encoded `categories`.

    All models are solved from sparse moments computed in a single pass, regardless of the number of features.
    """

    label: str
    measures: Sequence[str]
    categories: Sequence[str]

    def fit(self, df: DataFrame, params: ElasticNet) -> RegressionModel:
        """Fit the encoding and the coefficients, with one pass over `df` for each."""
        encoding = self._learn_encoding(df)
        return RegressionModel(
            encoding, params.solve(self._moments(df, encoding, F.lit(0), 1)[0])
        )

    def cross_validate(
        self, df: DataFrame, param_grid: Sequence[ElasticNet], n_folds: int = N_FOLDS
    ) -> GridScores:
        """Compute each parameter set's RMSE on every `fold`, with features and weights fitted on the other folds.

        A category value found only in the validation fold has a constant indicator in training, so it counts as unseen.
        """
        fold_moments = self._moments(
            df, self._learn_encoding(df), F.col("fold"), n_folds
        )
        scores = []
        for validation in fold_moments:
            training = reduce(
                operator.add,
                (moments for moments in fold_moments if moments is not validation),
            )
            fits = solve_param_grid(training, param_grid)
            scores.append(
                [
                    fit.errors(validation).rmse if training.n_rows else None
                    for fit in fits
                ]
            )
        return GridScores(param_grid, scores, "rmse")

    def _learn_encoding(self, df: DataFrame) -> Encoding:
        encoding_widths = dict.fromkeys(self.categories, EncodingWidth.SPARE_FOR_UNSEEN)
        return Encoding.learn(df, [*self.measures, *self.categories], encoding_widths)

    def _moments(
        self, df: DataFrame, encoding: Encoding, fold: Column, n_folds: int
    ) -> list[SparseMoments]:
        """Compute the moments for each fold, with the label first, followed by the encoded feature slots."""
        numeric_cols = [self.label, *self.measures]
        slots = [1 + encoding.slot(name) for name in self.categories]
        return sparse_moments_by_fold(
            encoding.index(df), numeric_cols, slots, 1 + encoding.width, fold, n_folds
        )
