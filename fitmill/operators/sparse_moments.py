"""Moments of a few numeric columns and any number of one-hot indicators, stored as sparse sums of products.

Each row sets one indicator per categorical column, so it contributes to few products. Storage therefore scales with
the number of co-occurring value pairs rather than quadratically with cardinality.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import combinations_with_replacement

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fitmill.functions.batches import stack_columns

MAX_PRODUCTS = 20_000_000
ORIGIN_SAMPLE_SIZE = 101
# A variance below this fraction of the mean square is treated as rounding error.
NOISE_TOLERANCE = 1e-12


@dataclass(frozen=True, eq=False)
class SparseMoments:
    """A COO-format Gram matrix of columns shifted by `origin`, with a constant column of ones appended.

    Implements the subset of `Moments` that linear models need. Duplicate (`left`, `right`) entries are allowed.
    """

    origin: np.ndarray
    left: np.ndarray
    right: np.ndarray
    sums: np.ndarray

    def __add__(self, other: "SparseMoments") -> "SparseMoments":
        """Merge the moments of two sets of rows. Both must have the same origin."""
        array_pairs = zip(
            (self.left, self.right, self.sums),
            (other.left, other.right, other.sums),
            strict=True,
        )
        return SparseMoments(self.origin, *map(np.concatenate, array_pairs))

    @cached_property
    def n_rows(self) -> int:
        """The number of rows."""
        return int(self._totals(self.right == len(self.origin))[-1])

    @property
    def mean(self) -> np.ndarray:
        """Each column's mean."""
        return self.origin + self._offset

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation."""
        mean_squares = self._totals(self.left == self.right)[:-1] / max(self.n_rows, 1)
        variance = mean_squares - self._offset**2
        return np.sqrt(np.where(variance > NOISE_TOLERANCE * mean_squares, variance, 0))

    def covariance_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the population covariance matrix by `vector` without materializing the matrix."""
        products = np.bincount(
            self.left, self.sums * np.append(vector, 0)[self.right], len(vector) + 1
        )
        return products[:-1] / max(self.n_rows, 1) - self._offset * (
            self._offset @ vector
        )

    @cached_property
    def _offset(self) -> np.ndarray:
        return self._totals(self.right == len(self.origin))[:-1] / max(self.n_rows, 1)

    def _totals(self, mask: np.ndarray) -> np.ndarray:
        return np.bincount(self.left[mask], self.sums[mask], len(self.origin) + 1)


def sparse_moments_by_fold(
    df: DataFrame,
    numeric_cols: Sequence[str],
    one_hot_slots: Sequence[Column],
    width: int,
    fold: Column,
    n_folds: int,
) -> list[SparseMoments]:
    """Compute the moments of folds 0 to `n_folds - 1` in a single pass.

    Of the `width` columns, `numeric_cols` come first. Each expression in `one_hot_slots` gives the index of a later
    column that is 1 for the row.
    """
    numeric_names = [f"number_{i}" for i in range(len(numeric_cols))]
    slot_names = [f"slot_{i}" for i in range(len(one_hot_slots))]
    inputs = df.select(
        fold.cast("bigint"),
        *(F.col(name).cast("double") for name in numeric_cols),
        *one_hot_slots,
    )
    inputs = inputs.toDF("fold", *numeric_names, *slot_names)
    # Shift by a sample median to preserve precision in columns with a large offset.
    sample_rows = inputs.select(numeric_names).take(ORIGIN_SAMPLE_SIZE) or [
        [0.0] * len(numeric_cols)
    ]
    origin, stride = np.quantile(sample_rows, 0.5, axis=0, method="lower"), width + 1

    def sum_products(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            ones, folds = np.ones(len(batch)), batch["fold"].to_numpy()
            terms = [*enumerate((stack_columns(batch, numeric_names) - origin).T)]
            terms += [(batch[name].to_numpy(), ones) for name in slot_names] + [
                (width, ones)
            ]
            partial_sums = []
            for (left, left_values), (
                right,
                right_values,
            ) in combinations_with_replacement(terms, 2):
                flat_indices = pa.array(
                    (folds * stride + left) * stride + right
                ).dictionary_encode()
                sums = np.bincount(
                    flat_indices.indices.to_numpy(), left_values * right_values
                )
                partial_sums.append(
                    pa.record_batch({"cell": flat_indices.dictionary, "sum": sums})
                )
            yield pa.concat_batches(partial_sums)

    products = (
        inputs.mapInArrow(sum_products, "cell bigint, sum double")
        .groupBy("cell")
        .agg(F.sum("sum").alias("sum"))
    )
    products = products.limit(MAX_PRODUCTS + 1).toArrow().sort_by("cell")
    if len(products) > MAX_PRODUCTS:
        raise ValueError(f"More than {MAX_PRODUCTS} pairs of features occur together")
    folds, left, right = np.unravel_index(
        products["cell"].to_numpy(), (n_folds, stride, stride)
    )
    origin, sums = np.pad(origin, (0, width - len(origin))), products["sum"].to_numpy()

    def build_fold_moments(fold_id: int) -> SparseMoments:
        in_fold = folds == fold_id
        off_diagonal = in_fold & (left != right)
        upper_triangle = SparseMoments(
            origin, left[in_fold], right[in_fold], sums[in_fold]
        )
        return upper_triangle + SparseMoments(
            origin, right[off_diagonal], left[off_diagonal], sums[off_diagonal]
        )

    return [build_fold_moments(fold_id) for fold_id in range(n_folds)]
