"""Single-pass, mergeable counts, means and covariances.

These moments are sufficient statistics for correlations, principal components, linear models and their squared errors.
A grid search or sweep therefore scans its input once, and a stream can update a model without rereading earlier rows.
"""

import operator
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import create_small_df
from fitmill.functions.batches import stack_columns, to_list_array, to_matrix

MOMENTS_SCHEMA = (
    "group bigint, n_rows bigint, mean array<double>, scatter array<double>"
)
MAX_WIDTH = 1024
# Per-task results are merged into this many buckets before being collected to the driver.
MERGE_BUCKETS = 16
NUMBERS_PER_BATCH = 4_000_000


@dataclass(frozen=True, eq=False)
class Moments:
    """The row count, column means and scatter matrix (summed products of deviations from the means).

    Centring preserves precision for columns with a large offset and gives constant columns exactly zero variance.
    """

    n_rows: int
    mean: np.ndarray
    scatter: np.ndarray

    @classmethod
    def empty(cls, width: int) -> "Moments":
        """Return the moments of an empty dataset with `width` columns."""
        return cls(0, np.zeros(width), np.zeros((width, width)))

    @classmethod
    def of(cls, values: np.ndarray) -> "Moments":
        """Compute the moments of a matrix's columns."""
        shifted = values - values[0]
        shifted_mean = shifted.mean(axis=0)
        centred = shifted - shifted_mean
        return cls(len(values), values[0] + shifted_mean, centred.T @ centred)

    def __add__(self, other: "Moments") -> "Moments":
        """Merge the moments of two sets of rows (Chan, Golub and LeVeque, 1979)."""
        if not self.n_rows or not other.n_rows:
            return self if self.n_rows else other
        n_rows = self.n_rows + other.n_rows
        delta = other.mean - self.mean
        other_weight = other.n_rows / n_rows
        scatter = (
            self.scatter
            + other.scatter
            + np.outer(delta, delta) * (self.n_rows * other_weight)
        )
        return Moments(n_rows, self.mean + delta * other_weight, scatter)

    def select(self, columns: np.ndarray) -> "Moments":
        """Return the moments of the columns at the given indices."""
        return Moments(
            self.n_rows, self.mean[columns], self.scatter[np.ix_(columns, columns)]
        )

    def project(self, weights: np.ndarray) -> "Moments":
        """Return the moments of a linear projection, where each row of `weights` defines one output column."""
        return Moments(
            self.n_rows, weights @ self.mean, weights @ self.scatter @ weights.T
        )

    @property
    def covariance(self) -> np.ndarray:
        """The population covariance matrix."""
        return self.scatter / max(self.n_rows, 1)

    @property
    def deviation(self) -> np.ndarray:
        """Each column's population standard deviation."""
        return np.sqrt(self.covariance.diagonal().clip(min=0))

    def covariance_times(self, vector: np.ndarray) -> np.ndarray:
        """Multiply the population covariance matrix by a vector."""
        return self.scatter @ vector / max(self.n_rows, 1)


def from_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[int, Moments]]:
    """Yield (group, moments) pairs from Arrow batches with `MOMENTS_SCHEMA`."""
    for batch in batches:
        means = to_matrix(batch["mean"])
        scatters = to_matrix(batch["scatter"])
        for group, n_rows, mean, scatter in zip(
            batch["group"].tolist(), batch["n_rows"].tolist(), means, scatters
        ):
            yield group, Moments(n_rows, mean, scatter.reshape(len(mean), -1))


def _to_batches(entries: Iterable[tuple[int, Moments]]) -> Iterator[pa.RecordBatch]:
    entries = iter(entries)
    for first in entries:
        groups, moments = zip(
            first, *islice(entries, NUMBERS_PER_BATCH // first[1].scatter.size)
        )
        yield pa.record_batch(
            {
                "group": pa.array(groups, pa.int64()),
                "n_rows": pa.array([entry.n_rows for entry in moments], pa.int64()),
                "mean": to_list_array(np.stack([entry.mean for entry in moments])),
                "scatter": to_list_array(
                    np.stack([entry.scatter.ravel() for entry in moments])
                ),
            }
        )


def _merge_consecutive_groups(
    entries: Iterable[tuple[int, Moments]],
) -> Iterator[tuple[int, Moments]]:
    for group, group_entries in groupby(entries, key=operator.itemgetter(0)):
        yield group, reduce(operator.add, (moments for _, moments in group_entries))


def partial_moments(df: DataFrame, columns: Sequence[str], group: Column) -> DataFrame:
    """Aggregate each partition into partial moments per `group`, which must be a non-null integer."""
    width = len(columns)
    if width > MAX_WIDTH:
        raise ValueError(
            f"Moments of {width} columns would be too large; the limit is {MAX_WIDTH}"
        )
    value_columns = [f"value_{i}" for i in range(len(columns))]

    def aggregate_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[tuple[int, Moments]]:
        totals = {}
        for batch in filter(len, batches):
            groups = batch["group"].to_numpy()
            values = stack_columns(batch, value_columns)
            order = np.argsort(groups, kind="stable")
            for row_idx in np.split(order, np.flatnonzero(np.diff(groups[order])) + 1):
                key = int(groups[row_idx[0]])
                moments = Moments.of(values[row_idx])
                totals[key] = totals[key] + moments if key in totals else moments
            if len(totals) * width**2 > NUMBERS_PER_BATCH:
                yield from totals.items()
                totals = {}
        yield from totals.items()

    input_df = df.select(
        group.cast("bigint"), *(F.col(name).cast("double") for name in columns)
    )
    return input_df.toDF("group", *value_columns).mapInArrow(
        lambda batches: _to_batches(aggregate_partition(batches)), MOMENTS_SCHEMA
    )


def merge_moments(partials_df: DataFrame, n_buckets: int = 1) -> DataFrame:
    """Merge partial moments into at most `n_buckets` rows per group."""
    return (
        partials_df.withColumn("lane", F.spark_partition_id() % n_buckets)
        .repartition("group", "lane")
        .sortWithinPartitions("group")
        .mapInArrow(
            lambda batches: _to_batches(
                _merge_consecutive_groups(from_batches(batches))
            ),
            MOMENTS_SCHEMA,
        )
    )


def collect_moments(table: DataFrame) -> dict[int, Moments]:
    """Collect moments to the driver and merge them by group. `table` must have few groups and few rows per group."""
    return dict(
        _merge_consecutive_groups(
            from_batches(table.toArrow().sort_by("group").to_batches())
        )
    )


def moments_by_fold(
    df: DataFrame, columns: Sequence[str], fold: Column, n_folds: int
) -> list[Moments]:
    """Compute the moments of folds 0 to `n_folds - 1` in a single pass."""
    fold_moments = collect_moments(
        merge_moments(partial_moments(df, columns, fold), MERGE_BUCKETS)
    )
    return [
        fold_moments.get(index, Moments.empty(len(columns))) for index in range(n_folds)
    ]


def table_moments(df: DataFrame, columns: Sequence[str]) -> Moments:
    """Compute the moments of `columns` over all rows."""
    return moments_by_fold(df, columns, F.lit(0), 1)[0]


def moments_by_key(df: DataFrame, columns: Sequence[str], key: str) -> DataFrame:
    """Compute the moments for each non-null integer key. Scales to any key cardinality and group size.

    Rows are shuffled by key before aggregating, since a key's moments take more space than a few of its rows.
    Rebalancing splits a hot key over several tasks, whose results are then merged.
    """
    rebalanced_df = (
        df.filter(F.col(key).isNotNull()).select(key, *columns).hint("rebalance", key)
    )
    return merge_moments(
        partial_moments(rebalanced_df.sortWithinPartitions(key), columns, F.col(key))
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute the Pearson correlation of every ordered pair of `columns`, or null if either is constant."""
    moments = table_moments(df, columns)
    covariance = moments.covariance
    scale = np.sqrt(np.outer(covariance.diagonal(), covariance.diagonal()))
    cells = [
        (
            columns[a],
            columns[b],
            np.clip(covariance[a, b] / scale[a, b], -1, 1) if scale[a, b] else None,
        )
        for a, b in np.ndindex(scale.shape)
    ]
    return create_small_df(
        df.sparkSession, cells, "column_a string, column_b string, correlation double"
    )
