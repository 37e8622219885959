"""Hyperparameter tuning with cross-validation."""

from collections.abc import Sequence
from dataclasses import astuple, dataclass, fields
from statistics import fmean
from typing import Generic, TypeVar

from pyspark.sql import Column, DataFrame, SparkSession

from fitmill.frames import create_small_df

N_FOLDS = 3
_COLUMN_TYPES = {int: "int", float: "double", bool: "boolean"}

Settings = TypeVar("Settings")


@dataclass(frozen=True)
class GridScores(Generic[Settings]):
    """Validation scores for a parameter grid whose entries are instances of the same dataclass.

    Attributes:
        fold_scores: For each fold, the score of each parameter set, or None if the fold could not be scored.
    """

    grid: Sequence[Settings]
    fold_scores: Sequence[Sequence[float | None]]
    metric: str
    higher_is_better: bool = False

    @property
    def means(self) -> list[float | None]:
        """The unweighted mean score across folds for each parameter set."""
        scores_by_params = (
            [score for score in scores if score is not None]
            for scores in zip(*self.fold_scores)
        )
        return [fmean(scores) if scores else None for scores in scores_by_params]

    @property
    def best(self) -> Settings:
        """The parameter set with the best mean score. Ties are broken by grid order."""
        candidates = [
            (mean, params)
            for mean, params in zip(self.means, self.grid)
            if mean is not None
        ]
        if not candidates:
            return self.grid[0]
        return (max if self.higher_is_better else min)(
            candidates, key=lambda candidate: candidate[0]
        )[1]

    def table(self, spark: SparkSession) -> DataFrame:
        """Return one row per parameter set, with its fields, `mean_<metric>` and `is_best`."""
        param_schema = ", ".join(
            f"{field.name} {_COLUMN_TYPES[field.type]}"
            for field in fields(self.grid[0])
        )
        best_params = self.best
        rows = [
            (*astuple(params), mean, params is best_params)
            for params, mean in zip(self.grid, self.means)
        ]
        return create_small_df(
            spark, rows, f"{param_schema}, mean_{self.metric} double, is_best boolean"
        )


def scores_by_fold(
    predictions_df: DataFrame, metrics: Sequence[Column], n_folds: int
) -> list[Sequence[float | None]]:
    """Aggregate out-of-fold predictions by `fold` in a single pass, evaluating one metric per parameter set."""
    fold_scores = {
        row[0]: row[1:]
        for row in predictions_df.groupBy("fold").agg(*metrics).collect()
    }
    return [fold_scores.get(fold, [None] * len(metrics)) for fold in range(n_folds)]
