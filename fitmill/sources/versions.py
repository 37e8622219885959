"""Versioned outputs. Readers only ever see committed versions."""

import uuid
from collections.abc import Callable, Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from fitmill import filesystem
from fitmill.runtime import shuffle_partitions

_COMMIT_MARKER_DIR = "_committed"
_MANIFEST_FILE = "_listing.json"


class VersionStore:
    """Numbered version directories under `path`, each visible only once its commit marker exists.

    Failed writes are never read and commits need no overwrite or rename, so object stores are as safe as file
    systems. A single listing of the marker directory finds all versions.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path

    def commit(self, version: int, write_fn: Callable[[str], None]) -> None:
        """Call `write_fn` on a new directory and commit it as `version`. No-op if that version is already committed."""
        if version not in self.folders():
            dir_name = f"{version:010d}-{uuid.uuid4().hex}"
            write_fn(f"{self._path}/{dir_name}")
            filesystem.touch(
                self._spark, f"{self._path}/{_COMMIT_MARKER_DIR}/{dir_name}"
            )

    def add(self, write_fn: Callable[[str], None]) -> str:
        """Commit the next version and return its directory."""
        self.commit(max(self.folders(), default=-1) + 1, write_fn)
        return self.latest()

    def folders(self) -> dict[int, str]:
        """Return the directory of each committed version, oldest first."""
        marker_names = filesystem.children(
            self._spark, f"{self._path}/{_COMMIT_MARKER_DIR}"
        )
        return {
            int(name.partition("-")[0]): f"{self._path}/{name}" for name in marker_names
        }

    def latest(self) -> str | None:
        """Return the directory of the latest version, or None if nothing has been committed."""
        return next(reversed(self.folders().values()), None)


def read_merged(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest snapshot of the `MergedTable` at `path`, with one row per key.

    This is a plain scan and is safe to run while the table is being written.
    """
    latest_dir = VersionStore(spark, path).latest()
    if latest_dir is None:
        raise FileNotFoundError(f"{path} holds no finished version of a table")
    manifest = filesystem.read_json(spark, f"{latest_dir}/{_MANIFEST_FILE}")
    return _read_buckets(spark, path, manifest["schema"], manifest["buckets"].values())


def _read_buckets(
    spark: SparkSession, path: str, schema: str, bucket_dirs: Iterable[str]
) -> DataFrame:
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    return reader.parquet(*(f"{path}/{bucket_dir}" for bucket_dir in bucket_dirs))


class MergedTable:
    """A copy-on-write table with one row per key, updated by batch upserts.

    Rows are hash-partitioned into buckets by key. Each batch rewrites the affected buckets and commits a manifest
    that maps every bucket to its current directory.

    Args:
        merge_fn: Reduces a DataFrame to one row per value of the given columns. Must be commutative and associative.
        n_buckets: Number of buckets, fixed by the first batch. Defaults to the session's shuffle partition count.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType,
        keys: Sequence[str],
        merge_fn: Callable[[DataFrame, Sequence[str]], DataFrame],
        n_buckets: int | None = None,
    ):
        self._spark = spark
        self._path = path
        self._keys = keys
        self._merge = merge_fn
        self._versions = VersionStore(spark, path)
        self._empty = {
            "schema": schema.toDDL(),
            "n_buckets": n_buckets or shuffle_partitions(spark),
            "buckets": {},
        }

    def merge_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Upsert a batch into the table. No-op if `batch_id` is already committed."""
        self._versions.commit(
            batch_id, lambda version_dir: self._write(batch_df, version_dir)
        )

    def read(self) -> DataFrame:
        """Read the latest snapshot, which is empty until the first batch is committed."""
        manifest = self._listing()
        return _read_buckets(
            self._spark, self._path, manifest["schema"], manifest["buckets"].values()
        )

    def _listing(self) -> dict:
        latest_dir = self._versions.latest()
        return (
            filesystem.read_json(self._spark, f"{latest_dir}/{_MANIFEST_FILE}")
            if latest_dir
            else self._empty
        )

    def _write(self, batch_df: DataFrame, version_dir: str) -> None:
        manifest = self._listing()
        bucket_dirs = manifest["buckets"]
        bucket_col = F.pmod(F.hash(*self._keys), manifest["n_buckets"])
        affected = [
            str(bucket)
            for (bucket,) in batch_df.select(bucket_col).distinct().collect()
        ]
        old_df = _read_buckets(
            self._spark,
            self._path,
            manifest["schema"],
            filter(None, map(bucket_dirs.get, affected)),
        )
        # Pre-aggregate the batch to avoid skew from shuffling all rows of a hot key to a single task.
        union_df = (
            self._merge(batch_df, self._keys)
            .unionByName(old_df)
            .withColumn("bucket", bucket_col)
        )
        merged_df = self._merge(
            union_df.repartitionById(manifest["n_buckets"], "bucket"),
            ["bucket", *self._keys],
        )
        merged_df.write.partitionBy("bucket").parquet(version_dir)
        new_dirs = {
            bucket: f"{version_dir.rpartition('/')[2]}/bucket={bucket}"
            for bucket in affected
        }
        filesystem.write_json(
            self._spark,
            f"{version_dir}/{_MANIFEST_FILE}",
            manifest | {"buckets": bucket_dirs | new_dirs},
        )
