"""Silhouette scores for evaluating cluster separation, using squared Euclidean distance.

A point's mean squared distance to a group is its squared distance to the group's centroid plus the group's variance.
Scores can therefore be computed in two passes, without pairwise distances between points.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import collect_at_most, create_small_df
from fitmill.functions.batches import squared_distances, stack_columns
from fitmill.operators.metrics import weighted_mean

MAX_GROUPS = 100_000
DISTANCES_PER_BATCH = 1_000_000


def group_silhouettes(
    df: DataFrame, columns: Sequence[str], group_col: str
) -> DataFrame:
    """Return `n_rows` and the mean `silhouette` for each value of the numeric column `group_col`.

    Points in singleton groups score 0. If there is only one group, the silhouette is null.
    """
    # Clamping makes the mean of equal values exact, so that groups of identical points have distance 0.
    centroid = F.array(
        *(
            F.least(F.greatest(F.avg(name), F.min(name)), F.max(name))
            for name in columns
        )
    )
    variance = sum(F.var_pop(name) for name in columns)
    stats = sorted(
        collect_at_most(
            df.groupBy(group_col).agg(F.count("*"), centroid, variance),
            MAX_GROUPS,
            "groups",
        )
    )
    schema = f"`{group_col}` {df.schema[group_col].dataType.simpleString()}"
    if len(stats) < 2:
        unscored_rows = [(key, n_rows, None) for key, n_rows, _, _ in stats]
        return create_small_df(
            df.sparkSession,
            unscored_rows,
            f"{schema}, n_rows bigint, silhouette double",
        )
    broadcast_stats = df.sparkSession.sparkContext.broadcast(
        [np.array(values) for values in zip(*stats)]
    )
    chunk_size = max(1, DISTANCES_PER_BATCH // len(stats))

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        keys, sizes, centroids, variances = broadcast_stats.value
        for batch in batches:
            for chunk in (
                batch.slice(start, chunk_size)
                for start in range(0, len(batch), chunk_size)
            ):
                group_idx = np.searchsorted(keys, chunk[group_col].to_numpy())
                distances = (
                    squared_distances(stack_columns(chunk, columns), centroids)
                    + variances
                )
                silhouettes = point_silhouettes(distances, group_idx, sizes[group_idx])
                yield pa.record_batch(
                    {group_col: chunk[group_col], "silhouette": silhouettes}
                )

    scored_df = df.select(*dict.fromkeys([group_col, *columns])).mapInArrow(
        score, f"{schema}, silhouette double"
    )
    return scored_df.groupBy(group_col).agg(
        F.count("*").alias("n_rows"), F.avg("silhouette").alias("silhouette")
    )


def point_silhouettes(
    distances: np.ndarray, group_idx: np.ndarray, group_sizes: np.ndarray
) -> np.ndarray:
    """Compute silhouettes from each point's mean squared distance to every group, including itself in its own group."""
    own_group_idx = np.arange(len(group_idx)), group_idx
    intra_dist = distances[own_group_idx] * group_sizes / np.maximum(group_sizes - 1, 1)
    distances[own_group_idx] = np.inf
    inter_dist = distances.min(axis=1)
    denom = np.maximum(intra_dist, inter_dist)
    return np.divide(
        inter_dist - intra_dist,
        denom,
        out=np.zeros(len(group_idx)),
        where=(group_sizes > 1) & (denom > 0),
    )


def overall_silhouette() -> Column:
    """Return an aggregate expression over `group_silhouettes` output for the mean silhouette of all points."""
    return weighted_mean(F.col("silhouette"))
