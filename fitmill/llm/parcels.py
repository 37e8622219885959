"""Shuffle large numbers of small records as packed rows, each holding a columnar batch for one destination.

Spark's per-row overhead is several times the size of a record. With millions of buckets, though, a sender writing
directly to every bucket would have just one record per row. In that case the shuffle uses intermediate relays, each of
which merges the records from many senders for a range of buckets and repacks them. If one hop can reach `n` buckets,
two hops can reach `n ** 2`.
"""

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from fitmill.functions.arrays import mark_run_starts
from fitmill.llm.kernels.arrays import stable_argsort
from fitmill.llm.kernels.texts import Texts
from fitmill.runtime import group_by_bucket

Records = dict[str, np.ndarray]


def pack(records: Records, buckets: np.ndarray) -> pa.RecordBatch:
    """Serialise records into one packed row per non-empty bucket."""
    order = stable_argsort(buckets)
    starts = np.flatnonzero(mark_run_starts(buckets[order]))
    offsets = np.append(starts, len(order))
    columns = {
        name: Texts(values[order].view(np.uint8), offsets * values.itemsize).to_arrow()
        for name, values in records.items()
    }
    return pa.record_batch(
        {"bucket": buckets[order[starts]].astype(np.int64), **columns}
    )


def unpack(packed: pa.Table | pa.RecordBatch, dtypes: Mapping[str, type]) -> Records:
    """Deserialise packed rows into records, keeping the fields present in both `packed` and `dtypes`."""
    return {
        name: Texts.of(packed[name]).data.view(dtypes[name])
        for name in packed.column_names
        if name in dtypes
    }


@dataclass(frozen=True)
class ShuffleRouter:
    """Routes records to hash buckets. The number of hops affects only the query plan, never a record's final bucket.

    Attributes:
        types: The NumPy dtype of each record field.
        hash_of: Returns an unsigned hash per record. A record's bucket is its hash modulo `n_buckets`.
        max_fan_out: The maximum number of destinations per sender or relay. Must be at least 2.
    """

    types: Mapping[str, type]
    hash_of: Callable[[Records], np.ndarray]
    n_buckets: int
    max_fan_out: int

    @property
    def schema(self) -> str:
        """The DDL schema of a packed row."""
        return ", ".join(["bucket bigint", *(f"{name} binary" for name in self.types)])

    def send(self, records: Records, sender_id: int, hop: int = 0) -> pa.RecordBatch:
        """Pack records for a hop. `sender_id` determines the relays, so it must be stable across task retries."""
        span = self._spans[hop]
        buckets = self.hash_of(records) % self.n_buckets
        return pack(records, buckets // span * span + sender_id % span)

    def deliver(self, packed: DataFrame) -> DataFrame:
        """Shuffle the output of `send` through the remaining hops, so that `bucket` is each row's final bucket."""
        for hop in range(1, len(self._spans)):
            packed = self._relay(packed, hop)
        return packed

    @property
    def _spans(self) -> list[int]:
        """The width of the bucket range that each hop narrows a record's destination to."""
        n_hops = next(n for n in count(1) if self.max_fan_out**n >= self.n_buckets)
        fan_out = min(math.ceil(self.n_buckets ** (1 / n_hops)), self.max_fan_out)
        return [fan_out**remaining_hops for remaining_hops in reversed(range(n_hops))]

    def _relay(self, packed: DataFrame, hop: int) -> DataFrame:
        def repack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                yield self.send(
                    unpack(batch, self.types), batch["bucket"][0].as_py(), hop
                )

        return group_by_bucket(packed, self.n_buckets).applyInArrow(repack, self.schema)
