"""Spark execution helpers: shared scratch space, checkpointing, caching and concurrent actions."""

import math
import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, GroupedData, SparkSession, functions as F

from fitmill import filesystem

MAX_CONCURRENT_ACTIONS = 6
MIN_TASKS = 8
MAX_TASKS = 80_000
TRAINING_ROWS_PER_TASK = 1_000_000
CACHED_ROWS_PER_TASK = 1_000_000
# Must be a power of two, so that the first row of each partition starts a new `part`.
ROWS_PER_PART = 2**17

_PLANNING_LOCK = threading.Lock()
_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}

Item = TypeVar("Item")
Result = TypeVar("Result")
# A function that computes a DataFrame once and returns the persisted copy, such as `materialize` or `store`.
PersistFn = Callable[[DataFrame], DataFrame]


def get_shared_dir(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by `spark.checkpoint.dir`.

    Only a single-machine session may do without the setting.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if shared_dir is None:
        if not sc.master.startswith("local"):
            raise ValueError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="fitmill-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark).rstrip('/')}/fitmill-{uuid.uuid4().hex}"


@contextmanager
def temporary_folder(spark: SparkSession) -> Iterator[str]:
    """Yield a new scratch path and delete it recursively on exit."""
    scratch_path = new_scratch_path(spark)
    try:
        yield scratch_path
    finally:
        fs, hadoop_path = filesystem.resolve(spark, scratch_path)
        fs.delete(hadoop_path, True)


def materialize(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to the shared directory. The result keeps its partitions and survives executor loss."""
    get_shared_dir(rows.sparkSession)
    # Aliasing gives the columns new expression IDs. Otherwise, joining the checkpoint with its source can fail.
    return rows.checkpoint().toDF(*rows.columns)


def cleanup_shuffle_files(rows: DataFrame) -> None:
    """Delete the shuffle files produced by computing `rows`, without waiting for garbage collection."""
    rows._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)


@contextmanager
def temporary_checkpoint(rows: DataFrame) -> Iterator[DataFrame]:
    """Checkpoint like `materialize`, but clean up shuffle files immediately and delete the checkpoint on exit."""
    spark = rows.sparkSession
    get_shared_dir(spark)
    checkpoint_df = rows.checkpoint()
    try:
        cleanup_shuffle_files(rows)
        yield checkpoint_df.toDF(*rows.columns)
    finally:
        fs, hadoop_path = filesystem.resolve(
            spark, checkpoint_df._jdf.logicalPlan().rdd().getCheckpointFile().get()
        )
        fs.delete(hadoop_path, True)


def store(rows: DataFrame) -> DataFrame:
    """Write `rows` to Parquet in the shared directory, clean up the shuffle files, and read the result back.

    Unlike a checkpoint, the table is compressed and supports column pruning.
    """
    spark = rows.sparkSession
    scratch_path = new_scratch_path(spark)
    with configured(spark, _SHUFFLE_CLEANUP_CONF):
        rows.write.parquet(scratch_path)
    return spark.read.schema(rows.schema).parquet(scratch_path)


def store_bucketed(rows: DataFrame, n_rows: int) -> DataFrame:
    """Write like `store`, but bucket by a new `part` column that identifies contiguous chunks of each partition.

    The write needs no shuffle, and a join on `part` only has to shuffle the other side.
    `n_rows` is an estimate used only to choose the bucket count.
    """
    spark = rows.sparkSession
    n_buckets = min(
        max(shuffle_partitions(spark), math.ceil(n_rows / ROWS_PER_PART)), MAX_TASKS
    )
    chunked_df = rows.withColumn(
        "part", F.floor(F.monotonically_increasing_id() / ROWS_PER_PART)
    )
    # Spark reads bucketing metadata only from the catalog. The table is external, so dropping it keeps the files.
    table_name = f"spark_catalog.default.fitmill_{uuid.uuid4().hex}"
    # Most tasks write a single part, so allowing two concurrent writers lets them skip the sort by bucket.
    with configured(
        spark, _SHUFFLE_CLEANUP_CONF | {"spark.sql.maxConcurrentOutputFileWriters": "2"}
    ):
        chunked_df.write.bucketBy(n_buckets, "part").saveAsTable(
            table_name, format="parquet", path=new_scratch_path(spark)
        )
    try:
        return spark.table(table_name)
    finally:
        spark.sql(f"DROP TABLE {table_name}")


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings. Contexts in different threads may exit in any order."""
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(_CONF_OVERRIDES.applied(spark, name, value))
        yield


class _ConfOverrides:
    """Tracks the original value and the active `configured` overrides for each session and config key."""

    def __init__(self):
        self._lock, self._values = threading.Lock(), {}

    def __reduce__(self):
        # Operators are pickled for tasks with everything their methods reference. Locks and sessions are not picklable.
        return _ConfOverrides, ()

    @contextmanager
    def applied(self, spark: SparkSession, name: str, value: str) -> Iterator[None]:
        with self._lock:
            previous_value = spark.conf.get(name)
            spark.conf.set(name, value)
            values = self._values.setdefault((spark, name), [previous_value])
            values.append(value)
        try:
            yield
        finally:
            with self._lock:
                del values[-1 - values[::-1].index(value)]
                if len(values) == 1:
                    del self._values[spark, name]
                spark.conf.set(name, values[-1])


_CONF_OVERRIDES = _ConfOverrides()


def freeze_plan(rows: DataFrame) -> DataFrame:
    """Build the physical plan now with AQE disabled, to avoid replanning a long shuffle chain after every stage."""
    with _PLANNING_LOCK, configured(
        rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        rows._jdf.queryExecution().executedPlan()
    return rows


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for reuse within the context and unpersist on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


@contextmanager
def cached_as_planned(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist like `cached`, but with AQE disabled so that even an empty DataFrame keeps its partitioning."""
    with _PLANNING_LOCK, configured(
        rows.sparkSession, {"spark.sql.adaptive.enabled": "false"}
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()


def repartition_if_needed(rows: DataFrame, key: str) -> DataFrame:
    """Repartition a scan by `key` if it would leave most cores idle or has a partition too large to cache.

    Split size bounds the row count for text files, but a Parquet row group goes to one split regardless of its size.
    Parquet partitions are therefore counted, which decodes no columns as long as `rows` is unfiltered.
    """
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    n_partitions = rows.rdd.getNumPartitions()
    if n_partitions <= n_cores // 2:
        return rows.repartition(n_cores, key)
    if not any(".parquet" in path for path in rows.inputFiles()):
        return rows
    n_rows, max_partition_rows = (
        rows.groupBy(F.spark_partition_id())
        .count()
        .agg(F.sum("count"), F.max("count"))
        .first()
    )
    if not n_rows or max_partition_rows < 2 * CACHED_ROWS_PER_TASK:
        return rows
    return rows.repartition(
        max(n_cores, min(math.ceil(n_rows / CACHED_ROWS_PER_TASK), MAX_TASKS)), key
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def bucket_count(spark: SparkSession, amount: float, per_bucket: int) -> int:
    """Return the number of hash buckets needed to hold `amount` at about `per_bucket` each, at least two per core."""
    return max(
        math.ceil(amount / per_bucket), 2 * spark.sparkContext.defaultParallelism
    )


def group_by_bucket(
    rows: DataFrame, n_buckets: int, bucket: str = "bucket"
) -> GroupedData:
    """Group rows by bucket ID, assigning buckets to partitions round-robin, which is more even than hashing."""
    n_partitions = min(n_buckets, shuffle_partitions(rows.sparkSession))
    return (
        rows.withColumn(bucket, rows[bucket].cast("int"))
        .repartitionById(n_partitions, bucket)
        .groupBy(bucket)
    )


def task_count(n_rows: int, rows_per_task: int) -> int:
    """Return a partition count based only on data size, so that seeded fits are reproducible across clusters."""
    return min(
        MIN_TASKS * max(1, math.ceil(n_rows / (MIN_TASKS * rows_per_task))), MAX_TASKS
    )


def repartition_for_training(
    rows: DataFrame,
    keys: Sequence[str],
    n_rows: int,
    rows_per_task: int = TRAINING_ROWS_PER_TASK,
) -> DataFrame:
    """Hash-partition and sort rows by their unique `keys`, giving balanced partitions in a deterministic order.

    Spark's estimators sample per partition, so a seed alone does not make a fit reproducible.
    """
    return rows.repartition(
        task_count(n_rows, rows_per_task), *keys
    ).sortWithinPartitions(*keys)


def run_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `action` on each item in a thread pool so that Spark jobs overlap, and return the results in input order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        # Wrapping per item gives every thread its own copy of the caller's job group and tags.
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
        return [future.result() for future in futures]
