"""Idempotent Parquet sinks for `foreachBatch`. Replaying a committed batch has no effect."""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from fitmill.runtime import materialize
from fitmill.sources.versions import VersionStore

BATCHES_PER_SEGMENT = 100


def run_available_now(writer: DataStreamWriter, output_dir: str) -> None:
    """Run a streaming query from its checkpoint in `output_dir` until all available data has been processed."""
    query = (
        writer.option("checkpointLocation", f"{output_dir}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


def materialize_batch(batch_df: DataFrame) -> DataFrame:
    """Materialize a micro-batch produced by a stateful operator.

    The operator commits its state when the batch is evaluated. This must happen exactly once, even if the rows are
    then read multiple times or, on a replay, not at all.
    """
    return materialize(batch_df)


class BatchLog:
    """An append-only log that stores each batch as a version under `path`. Failed writes are never read."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType | str):
        self._spark = spark
        self._path = path
        self._schema = schema
        self._versions = VersionStore(spark, path)
        # Each segment is numbered by its last batch ID and contains all batches since the previous segment.
        self._segments = VersionStore(spark, f"{path}/segments")

    def append(self, batch_id: int, df: DataFrame) -> None:
        """Write a batch to the log. No-op if `batch_id` is already committed."""
        self._versions.commit(batch_id, df.write.parquet)

    def last_batch_id(self) -> int:
        """Return the latest committed batch ID, or -1 if the log is empty."""
        return max(self._versions.folders(), default=-1)

    def compact(self, min_batches: int = BATCHES_PER_SEGMENT) -> None:
        """Compact new batches into a segment once at least `min_batches` have accumulated. No row is copied twice."""
        uncompacted = self._batches_after(self._segments.folders())
        if uncompacted and len(uncompacted) >= min_batches:
            self._segments.commit(
                max(uncompacted),
                self._scan(uncompacted.values()).hint("rebalance").write.parquet,
            )

    def read(self, batch_ids: Iterable[int] | None = None) -> DataFrame:
        """Read the given batches, which must all be committed. Defaults to all committed batches."""
        if batch_ids is None:
            segment_dirs = self._segments.folders()
            return self._scan(
                [*segment_dirs.values(), *self._batches_after(segment_dirs).values()]
            )
        batch_dirs = self._versions.folders()
        requested_ids = list(batch_ids)
        if not batch_dirs.keys() >= set(requested_ids):
            raise FileNotFoundError(
                f"{self._path} lacks some of the batches {requested_ids}"
            )
        return self._scan(map(batch_dirs.get, requested_ids))

    def read_before(self, batch_id: int) -> DataFrame:
        """Read the batch preceding `batch_id`, or return an empty DataFrame for the first batch."""
        return self.read([batch_id - 1] if batch_id else [])

    def read_latest(self) -> DataFrame:
        """Read the latest batch. Intended for outputs where each batch writes a full snapshot."""
        return self.read_before(self.last_batch_id() + 1)

    def _batches_after(self, segment_ids: Iterable[int]) -> dict[int, str]:
        last_compacted_id = max(segment_ids, default=-1)
        return {
            batch_id: path
            for batch_id, path in self._versions.folders().items()
            if batch_id > last_compacted_id
        }

    def _scan(self, paths: Iterable[str]) -> DataFrame:
        return self._spark.read.schema(self._schema).parquet(*paths)
