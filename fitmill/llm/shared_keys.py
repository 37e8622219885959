"""Find hashed keys that occur in multiple documents, and assign one owner to each.

Documents emit many small records, most of which have unique keys. Records are packed into messages and shuffled into
buckets by key. Those with a shared key are then shuffled by holder (the source document, or a chunk of it).
"""

from collections.abc import Callable, Iterable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, functions as F

from fitmill.functions.arrays import (
    mark_run_starts,
    find_sorted_indices,
    find_runs,
    mix_hash64,
)
from fitmill.functions.sampling import uniform
from fitmill.llm.columns import BATCH_BYTES, limit_arrow_batch_size
from fitmill.llm.kernels.texts import CACHE_BYTES, iter_row_slices
from fitmill.llm.parcels import Records, ShuffleRouter, unpack
from fitmill.runtime import bucket_count, group_by_bucket

KEYS_PER_BUCKET = 2**19
# Minimum average number of records per message when packing a bucket's worth of records.
RECORDS_PER_MESSAGE = 64
# A key is salted if it fills this fraction of a bucket. The sample is sized to hit such a key about this many times.
HOT_KEY_FRACTION = 1 / 16
EXPECTED_SAMPLE_HITS = 128
# Beyond this limit, the least frequent keys stay unsalted. Each accounts for under a millionth of the records.
MAX_SALTED_KEYS = 1_000_000


def assign_buckets(holder_ids: np.ndarray, n_buckets: int) -> np.ndarray:
    """Return the output bucket for each holder's shared records."""
    return (mix_hash64(holder_ids) % n_buckets).view(np.int64)


@dataclass(frozen=True)
class KeyExtractor:
    """Extracts keyed records from rows with a `text` column.

    Attributes:
        fields: NumPy dtypes of the record fields other than `key` (uint64) and `doc_id` (int64).
        extract: Extracts the records from a batch of rows.
        holder_of: Returns each record's 64-bit holder id, which identifies its source document or a chunk of it.
    """

    fields: Mapping[str, type]
    extract: Callable[[pa.RecordBatch], Records]
    holder_of: Callable[[Records], np.ndarray]

    def shared_records(
        self, df: DataFrame, n_records: float, n_buckets: int, keys_per_bucket: int
    ) -> DataFrame:
        """Return the records whose key also occurs in another document, as messages in `n_buckets` buckets by holder.

        Adds `owner` (one of the key's holders) and `n_holders`, both constant per key. Hot keys detected by sampling
        are salted across all buckets and always treated as shared, with the maximum `n_holders`.
        `n_records` is an estimate used only to size buckets.
        """
        spark = df.sparkSession
        limit_arrow_batch_size(spark)
        hot_keys = spark.sparkContext.broadcast(
            self._frequent_keys(df, keys_per_bucket * HOT_KEY_FRACTION)
        )

        def salt_keys(records: Records) -> np.ndarray:
            keys = records["key"].copy()
            hot_indices = np.flatnonzero(
                find_sorted_indices(hot_keys.value[0], keys) >= 0
            )
            keys[hot_indices] += mix_hash64(
                self.holder_of(_select_records(records, hot_indices))
            )
            return keys

        fan_out = max(2, keys_per_bucket // RECORDS_PER_MESSAGE)
        key_router = ShuffleRouter(
            self._sent_types,
            salt_keys,
            bucket_count(spark, n_records, keys_per_bucket),
            fan_out,
        )
        holder_router = ShuffleRouter(
            self._types,
            lambda records: mix_hash64(self.holder_of(records)),
            n_buckets,
            fan_out,
        )

        def emit_records(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in self._records(batches):
                yield key_router.send(records, TaskContext.get().partitionId())

        def filter_shared(messages: pa.Table) -> pa.Table:
            shared = self._keep_shared(self.unpack(messages), *hot_keys.value)
            return pa.Table.from_batches(
                [holder_router.send(shared, messages["bucket"][0].as_py())]
            )

        routed = key_router.deliver(df.mapInArrow(emit_records, key_router.schema))
        return holder_router.deliver(
            group_by_bucket(routed, key_router.n_buckets).applyInArrow(
                filter_shared, holder_router.schema
            )
        )

    def unpack(self, messages: pa.Table) -> Records:
        """Unpack messages into records, including only the fields still present."""
        return unpack(messages, self._types)

    @property
    def _sent_types(self) -> dict[str, type]:
        return {"key": np.uint64, "doc_id": np.int64, **self.fields}

    @property
    def _types(self) -> dict[str, type]:
        return self._sent_types | {"owner": np.int64, "n_holders": np.int32}

    def _records(self, batches: Iterable[pa.RecordBatch]) -> Iterator[Records]:
        for batch in batches:
            for sub_batch in (
                batch[rows] for rows in iter_row_slices(batch["text"], BATCH_BYTES)
            ):
                parts = [
                    self._typed(self.extract(sub_batch[rows]))
                    for rows in iter_row_slices(sub_batch["text"], CACHE_BYTES)
                ]
                yield {
                    name: np.concatenate([part.pop(name) for part in parts])
                    for name in list(parts[0])
                }

    def _typed(self, records: Records) -> Records:
        return {
            name: records[name].astype(dtype, copy=False)
            for name, dtype in self._sent_types.items()
        }

    def _frequent_keys(
        self, df: DataFrame, min_records: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted keys estimated by sampling to have at least `min_records` records, and their owners."""

        def extract_keys(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for records in self._records(batches):
                yield pa.record_batch(
                    {
                        "key": records["key"].view(np.int64),
                        "holder": self.holder_of(records),
                    }
                )

        fraction = min(1.0, EXPECTED_SAMPLE_HITS / min_records)
        sample = df.filter(
            uniform([name for name in df.columns if name != "text"], "frequent keys")
            < fraction
        )
        counts = sample.mapInArrow(extract_keys, "key bigint, holder bigint").groupBy(
            "key"
        )
        counts = counts.agg(F.count("*").alias("n"), F.min("holder").alias("owner"))
        hot_keys = (
            counts.filter(F.col("n") >= fraction * min_records)
            .orderBy(F.desc("n"), "key")
            .limit(MAX_SALTED_KEYS)
        )
        keys, owners = (
            column.to_numpy()
            for column in hot_keys.select("key", "owner").toArrow().columns
        )
        order = np.argsort(keys.view(np.uint64))
        return keys.view(np.uint64)[order], owners[order]

    def _keep_shared(
        self, records: Records, hot_keys: np.ndarray, hot_key_owners: np.ndarray
    ) -> Records:
        order = np.argsort(records["key"])
        starts, counts = find_runs(mark_run_starts(records["key"][order]))
        hot_indices = find_sorted_indices(hot_keys, records["key"][order[starts]])
        doc_ids = records["doc_id"][order]
        is_shared = (hot_indices >= 0) | (
            np.minimum.reduceat(doc_ids, starts) < np.maximum.reduceat(doc_ids, starts)
        )

        shared = _select_records(records, order[np.repeat(is_shared, counts)])
        hot_indices = hot_indices[is_shared]
        counts = counts[is_shared]
        owners = np.minimum.reduceat(self.holder_of(shared), np.cumsum(counts) - counts)
        owners[hot_indices >= 0] = hot_key_owners[hot_indices[hot_indices >= 0]]
        n_holders = np.where(hot_indices >= 0, np.iinfo(np.int32).max, counts).astype(
            np.int32
        )
        return shared | {
            "owner": np.repeat(owners, counts),
            "n_holders": np.repeat(n_holders, counts),
        }


def _select_records(records: Records, indices: np.ndarray) -> Records:
    return {name: values[indices] for name, values in records.items()}
