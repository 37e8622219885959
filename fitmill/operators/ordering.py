"""Row numbers, ranks and running totals that avoid moving a whole table or group into a single partition.

A plain window sends all rows of a key to one task. Here the rows are range-partitioned by the sort order instead.
Each partition is processed independently and then offset by the totals of the preceding partitions, which requires
only one or two summary rows per partition.
"""

import operator
from collections.abc import Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fitmill.functions.arrays import mark_run_starts, lengths_to_offsets, find_runs
from fitmill.functions.vectors import constant_array
from fitmill.runtime import PersistFn, materialize

Order = Sequence[Column | str]


def _range_partition(
    df: DataFrame, order: Order, n_partitions: int | None = None
) -> DataFrame:
    """Range-partition `df` by `order` and sort each partition. The partition count defaults to the session's."""
    # Using the source partition as a tiebreaker lets a large run of duplicates be split across partitions.
    return (
        df.withColumn("_source", F.spark_partition_id())
        .repartitionByRange(
            *([n_partitions] if n_partitions else []), *order, "_source"
        )
        .sortWithinPartitions(*order)
        .drop("_source")
    )


def _with_partition_positions(
    partitioned_df: DataFrame, keep: PersistFn | None = None
) -> DataFrame:
    """Add each row's partition id as `_range`, and a `_position` that is consecutive within the partition."""
    # Spark resamples the range boundaries on every evaluation, so materialize the result before anything uses them.
    return (keep or materialize)(
        partitioned_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )


def with_row_number(
    df: DataFrame,
    order: Order,
    name: str = "row_no",
    *,
    n_ranges: int | None = None,
    keep: PersistFn | None = None
) -> DataFrame:
    """Add consecutive row numbers, starting at 1, in the given order.

    The output partitions follow that order too, unless `keep` persists the rows by some means other than a checkpoint.
    """
    partitioned_df = _with_partition_positions(
        _range_partition(df, order, n_ranges), keep
    )
    partition_stats = (
        partitioned_df.groupBy("_range").agg(F.count("*"), F.min("_position")).collect()
    )
    n_ranges = 1 + max(
        (partition_id for partition_id, _, _ in partition_stats), default=0
    )
    sizes, starts = [0] * n_ranges, [0] * n_ranges
    for partition_id, size, start in partition_stats:
        sizes[partition_id], starts[partition_id] = size, start
    first_row_numbers = accumulate(sizes[:-1], initial=1)
    offsets = constant_array(
        (first - start for first, start in zip(first_row_numbers, starts, strict=True)),
        "bigint",
    )
    return partitioned_df.withColumn(
        name, F.col("_position") + offsets[F.col("_range")]
    ).drop("_range", "_position")


def with_running_totals(
    df: DataFrame, keys: Sequence[str], order: Order, amounts: Mapping[str, Column]
) -> DataFrame:
    """Add a per-group running total, including the current row, for each named integer expression in `amounts`.

    Rows that tie in `order` are accumulated one at a time. Nulls count as 0. The data is shuffled once.
    """
    # The hash is only compared between adjacent rows, so 64 bits make collisions negligible.
    group_hash = F.xxhash64(F.lit(0), *keys, *(F.isnull(key) for key in keys))
    partitioned_df = _range_partition(df, [*keys, *order]).withColumns(
        {"_group": group_hash}
        | {
            name: F.coalesce(amount, F.lit(0)).cast("bigint")
            for name, amount in amounts.items()
        }
    )
    local_totals_df = _with_partition_positions(
        partitioned_df.mapInArrow(
            partial(_running_totals_in_partition, list(amounts)),
            partitioned_df.schema.toNullable(),
        )
    )

    # When a group spans a partition boundary, carry its totals forward as the next partition's offsets.
    last_rows = dict(
        local_totals_df.groupBy("_range")
        .agg(F.max_by(F.array("_group", *amounts), "_position"))
        .collect()
    )
    offsets = [[0] * (1 + len(amounts))]
    for partition_id in range(max(last_rows, default=0)):
        previous = offsets[-1]
        last_row = last_rows.get(partition_id)
        is_same_group = last_row and last_row[0] == previous[0]
        offsets.append(
            [last_row[0], *map(operator.add, last_row[1:], previous[1:])]
            if is_same_group
            else last_row or previous
        )
    offset = constant_array(offsets, "array<bigint>")[F.col("_range")]
    totals = [
        (
            F.col(name) + F.when(F.col("_group") == offset[0], offset[i]).otherwise(0)
        ).alias(name)
        for i, name in enumerate(amounts, 1)
    ]
    return local_totals_df.select(
        *(name for name in df.columns if name not in amounts), *totals
    )


def _running_totals_in_partition(
    amounts: Sequence[str], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    last_group, last_totals = None, {}
    for batch in filter(len, batches):
        groups = batch["_group"].to_numpy()
        starts, lengths = find_runs(mark_run_starts(groups))
        for name in amounts:
            prefix_sums = lengths_to_offsets(batch[name].to_numpy())
            totals = prefix_sums[1:] - np.repeat(prefix_sums[starts], lengths)
            if groups[0] == last_group:
                totals[: lengths[0]] += last_totals[name]
            batch = batch.set_column(
                batch.schema.get_field_index(name), name, pa.array(totals)
            )
            last_totals[name] = totals[-1]
        last_group = groups[-1]
        yield batch


def with_rank(
    df: DataFrame, keys: Sequence[str], order: Order, name: str = "rank"
) -> DataFrame:
    """Number the rows of each group from 1 in the given order. Scales to groups of any size."""
    return with_running_totals(df, keys, order, {name: F.lit(1)})


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Order, k: int
) -> DataFrame:
    """Return the top `k` rows of each group, with their `rank`.

    Up to a threshold on `k`, Spark applies the group limit in each task before the shuffle, so hot keys cause no skew.
    """
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        ranked_df = df.withColumn(
            "rank", F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
        )
    else:
        ranked_df = with_rank(df, keys, order)
    return ranked_df.filter(F.col("rank") <= k).withColumn(
        "rank", F.col("rank").cast("int")
    )


def top_rows(df: DataFrame, order: Order, k: int) -> DataFrame:
    """Return the top `k` rows overall, with their `rank`. Each task keeps only its local top `k`."""
    return (
        df.orderBy(*order)
        .limit(k)
        .withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    )
