"""Principal component analysis (PCA) of unscaled features, computed from their moments."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession

from fitmill.frames import create_small_df
from fitmill.functions.vectors import weighted_sum
from fitmill.operators.elastic_net import ElasticNet, LinearFit
from fitmill.operators.moments import Moments, table_moments

# An explained variance ratio this small is floating-point noise along a zero-variance direction.
NOISE_TOLERANCE = 1e-14


@dataclass(frozen=True, eq=False)
class Components:
    """Unit-length principal axes in descending order of variance, with their explained variance ratios (`shares`).

    Each axis is signed so that its largest-magnitude entry is positive, which makes results comparable.
    """

    features: Sequence[str]
    axes: np.ndarray
    shares: np.ndarray

    @classmethod
    def from_moments(
        cls, moments: Moments, features: Sequence[str], k: int
    ) -> "Components":
        """Compute the top `k` components of `features`, which must be the last columns of `moments`."""
        variances, eigenvectors = np.linalg.eigh(
            moments.covariance[-len(features) :, -len(features) :]
        )
        variances = variances[::-1].clip(min=0)
        axes = eigenvectors.T[::-1][:k]
        signs = np.sign(
            np.take_along_axis(axes, np.abs(axes).argmax(axis=1, keepdims=True), axis=1)
        )
        return cls(
            features, axes * signs + 0.0, variances[:k] / (variances.sum() or 1.0)
        )

    @classmethod
    def fit(cls, df: DataFrame, features: Sequence[str], k: int) -> "Components":
        """Fit the top `k` components of `features` in a single pass over `df`."""
        return cls.from_moments(table_moments(df, features), features, k)

    def scores(self) -> list[Column]:
        """Return columns that project a row onto each component. As in Spark's `PCA`, the row is not centred."""
        return [weighted_sum(self.features, axis) for axis in self.axes]

    def variance_shares(self, spark: SparkSession) -> DataFrame:
        """Return each `component` (1-based) with its `variance_share`, for use in a scree plot."""
        return create_small_df(
            spark,
            enumerate(self.shares, start=1),
            "component int, variance_share double",
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        """Return the `loading` of each `feature` on each `component`, with that component's `variance_share`."""
        rows = [
            (i + 1, self.features[j], loading, self.shares[i])
            for (i, j), loading in np.ndenumerate(self.axes)
        ]
        return create_small_df(
            spark,
            rows,
            "component int, feature string, loading double, variance_share double",
        )

    def regress(self, moments: Moments, estimator: ElasticNet) -> LinearFit:
        """Regress a label on the component scores and map the coefficients back to the original features.

        `moments` must contain the label first, followed by the features.
        """
        axes = self.axes[self.shares > NOISE_TOLERANCE]
        projection = np.zeros((1 + len(axes), 1 + len(self.features)))
        projection[0, 0], projection[1:, 1:] = 1.0, axes
        fit = estimator.solve(moments.project(projection))
        return LinearFit(fit.intercept, fit.coefficients @ axes)
