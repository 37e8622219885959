"""Elastic-net regression (Zou and Hastie, 2005) from moments whose first column is the label.

The objective matches Spark's `LinearRegression`, where s and t are the feature and label standard deviations:

    MSE / 2 + strength * (l1_ratio * sum|b * s| + (1 - l1_ratio) * sum((b * s)^2) / (2 * t))

Spark's estimator scans the data for every model it fits. Here, any number of models share a single pass.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame

from fitmill.functions.batches import to_list_array
from fitmill.functions.vectors import weighted_sum
from fitmill.operators.moments import Moments, from_batches, moments_by_key
from fitmill.operators.sparse_moments import SparseMoments

TOLERANCE = 1e-11
# Added to the diagonal of the Hessian, which collinear indicator features would otherwise make singular.
DAMPING = 1e-10
MAX_CONJUGATE_STEPS = 1000

# A function that multiplies a fixed matrix by the given vector.
MatrixVectorProduct = Callable[[np.ndarray], np.ndarray]


class RegressionMetrics(NamedTuple):
    """Goodness-of-fit metrics. Both are None for empty input, and `r2` is also None if the label is constant."""

    rmse: float | None
    r2: float | None


@dataclass(frozen=True, eq=False)
class LinearFit:
    """A fitted linear model: intercept, coefficients on the original feature scale, and solver iteration count."""

    intercept: float
    coefficients: np.ndarray
    n_iterations: int = 0

    def predict(self, features: Sequence[str]) -> Column:
        """Return the prediction expression for the given feature columns, one per coefficient."""
        return weighted_sum(features, self.coefficients, self.intercept)

    def errors(self, moments: Moments | SparseMoments) -> RegressionMetrics:
        """Compute RMSE and R-squared from the `moments` of either training or held-out data."""
        if not moments.n_rows:
            return RegressionMetrics(None, None)
        residual = np.append(1.0, -self.coefficients)
        variance = moments.deviation[0] ** 2
        mse = (
            max(residual @ moments.covariance_times(residual), 0.0)
            + (residual @ moments.mean - self.intercept) ** 2
        )
        return RegressionMetrics(
            float(np.sqrt(mse)), float(1 - mse / variance) if variance else None
        )


@dataclass(frozen=True)
class ElasticNet:
    """Elastic-net hyperparameters. An `l1_ratio` of 0 is ridge and 1 is lasso."""

    max_iter: int = 100
    strength: float = 1.0
    l1_ratio: float = 0.8

    def __post_init__(self):
        if (
            self.max_iter < 1
            or not 0 <= self.strength < np.inf
            or not 0 <= self.l1_ratio <= 1
        ):
            raise ValueError(
                "max_iter must be positive, strength not negative, and l1_ratio from 0 to 1"
            )

    def solve(self, moments: Moments | SparseMoments) -> LinearFit:
        """Minimise the objective. Coefficients are 0 for constant features, and all 0 if the label is constant."""
        std = moments.deviation
        coefficients = np.zeros(len(std) - 1)
        n_iterations = 0
        if std[0] and std[1:].any():
            scale = np.divide(1, std, out=np.zeros(len(std)), where=std > 0)
            l1, l2 = (
                self.strength * scale[0] * np.array([self.l1_ratio, 1 - self.l1_ratio])
            )

            def corr_matvec(label_weight: float, weights: np.ndarray) -> np.ndarray:
                return (
                    scale
                    * moments.covariance_times(
                        scale * np.concatenate([[label_weight], weights])
                    )
                )[1:]

            standardised, n_iterations = _minimise(
                lambda weights: corr_matvec(0, weights) + l2 * weights,
                corr_matvec(1, coefficients),
                l1,
                self.max_iter,
            )
            coefficients = standardised * std[0] * scale[1:]
        return LinearFit(
            float(moments.mean[0] - coefficients @ moments.mean[1:]),
            coefficients,
            n_iterations,
        )


def solve_param_grid(
    moments: Moments | SparseMoments, grid: Sequence[ElasticNet]
) -> list[LinearFit]:
    """Fit one model per grid point. Points that differ only in a `max_iter` that is never reached share a fit."""
    largest_max_iter = max(settings.max_iter for settings in grid)
    solve = cache(lambda settings: settings.solve(moments))
    max_iter_fits = (
        solve(replace(settings, max_iter=largest_max_iter)) for settings in grid
    )
    return [
        fit if fit.n_iterations <= settings.max_iter else solve(settings)
        for settings, fit in zip(grid, max_iter_fits, strict=True)
    ]


def _minimise(
    gram: MatrixVectorProduct, target: np.ndarray, l1: float, max_iter: int
) -> tuple[np.ndarray, int]:
    """Minimise `w'Gw / 2 - target'w + l1 * sum|w|`, returning the weights and the iteration count.

    Each iteration fixes the signs of the active set: weights that are non-zero or whose absolute gradient exceeds `l1`.
    The objective is then quadratic and is minimised by conjugate gradients. Only matrix-vector products with G are
    needed, so it can be very large and sparse.
    """
    weights = np.zeros(len(target))
    for iteration in range(max_iter):
        neg_gradient = target - gram(weights)
        signs = np.where(
            weights != 0,
            np.sign(weights),
            np.sign(neg_gradient) * (np.abs(neg_gradient) > l1),
        )
        if not np.abs((neg_gradient - l1 * signs) * signs).max() > TOLERANCE:
            return weights, iteration
        while _descend(gram, target, l1, weights, signs):
            pass
    return weights, max_iter


def _descend(
    gram: MatrixVectorProduct,
    target: np.ndarray,
    l1: float,
    weights: np.ndarray,
    signs: np.ndarray,
) -> bool:
    """Run conjugate gradients on the active `weights` in place. Return True if any hit 0 and left the active set."""
    active = (signs != 0) | (l1 == 0)
    linear_term = target - l1 * signs
    residual = (linear_term - gram(weights)) * active
    direction, sq_norm = residual.copy(), residual @ residual
    for _ in range(MAX_CONJUGATE_STEPS):
        if not sq_norm > (TOLERANCE / 10) ** 2:
            break
        hessian_product = gram(direction) * active + DAMPING * direction
        step_size = sq_norm / (direction @ hessian_product)
        crosses_zero = signs * (weights + step_size * direction) < 0
        if l1 and crosses_zero.any():
            # Projected line search over the 1st, 4th, 16th, ... zero crossing, clamping earlier crossings to 0.
            breakpoints = np.divide(
                -weights,
                direction,
                out=np.full(len(weights), np.inf),
                where=crosses_zero,
            )
            steps = np.sort(breakpoints[crosses_zero])
            steps = [
                *steps[4 ** np.arange((len(steps).bit_length() + 1) // 2) - 1],
                step_size,
            ]
            trials = (
                np.where(step >= breakpoints, 0.0, weights + step * direction)
                for step in steps
            )
            weights[:] = min(
                trials,
                key=lambda trial: (gram(trial - weights) / 2 - residual)
                @ (trial - weights),
            )
            signs[crosses_zero & (weights == 0)] = 0
            return True
        weights += step_size * direction
        residual -= step_size * hessian_product
        sq_norm, prev_sq_norm = residual @ residual, sq_norm
        direction = residual + sq_norm / prev_sq_norm * direction
    return False


def fit_per_key(
    df: DataFrame, key: str, label: str, features: Sequence[str], settings: ElasticNet
) -> DataFrame:
    """Fit one model per non-null key on the executors, returning `n_rows`, `intercept`, `coefficients` and `rmse`."""

    def solve_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            group_moments = [moments for _, moments in from_batches([batch])]
            fits = [settings.solve(moments) for moments in group_moments]
            yield pa.record_batch(
                {
                    key: batch["group"],
                    "n_rows": batch["n_rows"],
                    "intercept": [fit.intercept for fit in fits],
                    "coefficients": to_list_array(
                        np.stack([fit.coefficients for fit in fits])
                    ),
                    "rmse": [
                        fit.errors(moments).rmse
                        for fit, moments in zip(fits, group_moments, strict=True)
                    ],
                }
            )

    schema = f"`{key}` bigint, n_rows bigint, intercept double, coefficients array<double>, rmse double"
    return moments_by_key(df, [label, *features], key).mapInArrow(solve_batches, schema)
