"""Skew-tolerant group aggregations and transformations, for data where one group may hold a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, functions as F

from fitmill.frames import unique_column_name
from fitmill.runtime import shuffle_partitions, task_count

ROWS_PER_TASK = 250_000
N_HASH_BUCKETS = 4096

Aggregate = tuple[Callable[[Column | str], Column], Column | str]


def aggregates_per_part(
    df: DataFrame, keys: Sequence[str], subgroup_col: str, **aggregates: Aggregate
) -> DataFrame:
    """Return one row per group and `subgroup_col` value, with aggregates computed over the whole group.

    Each aggregate is a (function, argument) pair. The function must be able to merge its own partial results, like
    `F.min`, `F.max` and `F.sum`. Only one row per subgroup is shuffled to the task that merges them.
    """
    partial_df = df.groupBy(*keys, subgroup_col).agg(
        *(fn(col).alias(name) for name, (fn, col) in aggregates.items())
    )
    window = Window.partitionBy(*keys)
    return partial_df.withColumns(
        {name: fn(name).over(window) for name, (fn, _) in aggregates.items()}
    )


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], salt_by: Sequence[str], **aggregates: Aggregate
) -> DataFrame:
    """Add group aggregates to each row, like a window over `keys`, but salting each group by the `salt_by` columns.

    The `keys` must be non-null. `df` is scanned twice, so it should be materialized.
    """
    salt_col = unique_column_name(df, "salt")
    salted_df = df.withColumn(
        salt_col,
        F.pmod(
            F.xxhash64(F.lit(salt_col), *salt_by), shuffle_partitions(df.sparkSession)
        ),
    )
    aggregated_df = aggregates_per_part(salted_df, keys, salt_col, **aggregates)
    return salted_df.join(aggregated_df, [*keys, salt_col]).select(
        *df.columns, *aggregates
    )


def transform_groups(
    df: DataFrame, key: str, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply `transform` so that its steps share a single shuffle by `key`. It must never combine rows across keys.

    A first pass counts the rows in each hash bucket of the key. A bucket that exceeds the average by a task's share of
    the rows may contain a skewed key. Its rows skip the repartition and go through the transform's own shuffles, which
    benefit from map-side partial aggregation.
    """
    bucket = F.pmod(F.xxhash64(key), N_HASH_BUCKETS)
    sizes = dict(df.groupBy(bucket).count().collect())
    n_rows = sum(sizes.values())
    n_tasks = task_count(n_rows, ROWS_PER_TASK)
    skewed_buckets = [
        bucket_id
        for bucket_id, size in sizes.items()
        if size > n_rows / N_HASH_BUCKETS + n_rows / n_tasks
    ]
    if not skewed_buckets:
        return transform(df.repartition(n_tasks, key))
    unskewed_df = df.filter(~bucket.isin(skewed_buckets)).repartition(n_tasks, key)
    return transform(unskewed_df).unionByName(
        transform(df.filter(bucket.isin(skewed_buckets)))
    )
