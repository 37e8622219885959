"""Partition a corpus into size-bounded shards by extendible hashing (Fagin, Nievergelt, Pippenger and Strong, 1979).

A shard contains the documents whose hash starts with its prefix. An oversized shard splits on the next bit without
affecting other shards, so when a corpus grows, only the documents in overflowing shards move.

Rows with the same id share a hash. If they alone exceed the limit, their sort order supplies additional prefix bits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window, functions as F

from fitmill.functions.arrays import mark_run_starts, lengths_to_offsets
from fitmill.llm.columns import (
    byte_count,
    limit_arrow_batch_size,
    to_struct_array,
    with_struct_fields,
)
from fitmill.operators.groups import with_group_aggregates
from fitmill.operators.ordering import with_running_totals
from fitmill.runtime import store

SHARD_BYTES = 64 * 2**20
HASH_BITS = 62
# The directory must fit in one process, so it is capped at this many shards and 2 ** MAX_SLOT_BITS slots.
MAX_SHARDS = 2**22
MAX_SLOT_BITS = 22
# Measure oversized shards this many bits deeper than an even split would need, which usually saves a pass.
SPARE_BITS = 1

_SHARD_FIELDS = "shard_id bigint, shard_depth int, shard_bytes bigint"


def document_hash() -> Column:
    """Return the sharding hash of a document, computed from its id, or from its text if the id is null."""
    hashed = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(
        F.xxhash64(F.col("doc_id").cast("bigint"))
    )
    return F.shiftrightunsigned(hashed, 64 - HASH_BITS)


@dataclass(frozen=True)
class Directory:
    """Shards covering the hash space in ascending order, each with its start hash, prefix length and text bytes."""

    starts: np.ndarray
    depths: np.ndarray
    sizes: np.ndarray
    max_bytes: int = SHARD_BYTES

    @classmethod
    def fit(cls, docs: DataFrame, max_bytes: int = SHARD_BYTES) -> "Directory":
        """Build a directory for `docs`, starting from a single shard."""
        return cls(*np.zeros((3, 1), np.int64), max_bytes).grow(docs)

    def grow(self, docs: DataFrame, max_bytes: int | None = None) -> "Directory":
        """Split oversized shards until each fits the limit or contains a single id. `docs` must be the full corpus.

        `max_bytes` defaults to the current limit. The texts are scanned once. Later passes read only hashes and sizes,
        and collect a few aggregates per shard.
        """
        max_bytes = self.max_bytes if max_bytes is None else max_bytes
        if max_bytes < 1:
            raise ValueError("The byte limit must be positive")
        doc_sizes = store(
            docs.select(
                document_hash().alias("hash"), byte_count("text").alias("n_bytes")
            )
        )
        directory, measured_depths = self, self.depths
        while True:
            prefix_stats = directory._measure(doc_sizes, measured_depths)
            directory, oversized = directory._split(
                prefix_stats, measured_depths, max_bytes
            )
            if not oversized.any():
                return directory
            n_parts = np.where(oversized, np.ceil(directory.sizes / max_bytes), 1)
            if n_parts.sum() > MAX_SHARDS:
                raise ValueError(
                    f"The corpus needs more than {MAX_SHARDS} shards; raise the byte limit"
                )
            extra_bits = np.where(
                oversized, np.ceil(np.log2(n_parts)) + SPARE_BITS, 0
            ).astype(np.int64)
            measured_depths = np.minimum(directory.depths + extra_bits, HASH_BITS)

    def assign(self, docs: DataFrame) -> DataFrame:
        """Add `shard_id`, `shard_depth`, `shard_bytes` and `shard_prefix` (the shard's common leading bits).

        In binary, the id is a 1 followed by the prefix, so a shard's id is stable until it splits. Rows with the same
        document id stay together if they fit. A shard is oversized only when a single text exceeds the limit.
        """
        sharded = with_struct_fields(
            docs, self._shard_of(docs.sparkSession, document_hash())
        )
        if self.sizes.max() > self.max_bytes:
            fits = F.col("shard_bytes") <= self.max_bytes
            sharded = sharded.filter(fits).union(
                _split_oversized_shards(sharded.filter(~fits), self.max_bytes)
            )
        return sharded.withColumn(
            "shard_prefix", F.substring(F.bin("shard_id"), 2, HASH_BITS)
        )

    def arrange(self, docs: DataFrame) -> DataFrame:
        """Assign shards, repartition by shard, and sort each shard by document hash for a pseudorandom row order."""
        return (
            self.assign(docs)
            .repartition("shard_id")
            .sortWithinPartitions("shard_id", document_hash())
        )

    def write(self, docs: DataFrame, path: str) -> DataFrame:
        """Write one Parquet file per shard to `path/shards`, save this directory alongside, and return the shards."""
        spark = docs.sparkSession
        sharded = self.arrange(docs)
        sharded.write.partitionBy("shard_id").parquet(f"{path}/shards")
        entries = pa.table(
            vars(self) | {"max_bytes": np.full(len(self.starts), self.max_bytes)}
        )
        spark.createDataFrame(entries).write.parquet(f"{path}/directory")
        return spark.read.schema(sharded.schema).parquet(f"{path}/shards")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Directory":
        """Load the shard directory that `write` saved under `path`."""
        table = spark.read.parquet(f"{path}/directory").toArrow().sort_by("starts")
        return cls(
            *(table[name].to_numpy() for name in ("starts", "depths", "sizes")),
            table["max_bytes"][0].as_py(),
        )

    def _shard_of(
        self, spark: SparkSession, hashes: Column, depths: np.ndarray | None = None
    ) -> Column:
        """Look up each hash's shard by prefix. If `depths` is given, subdivide each shard to that many bits."""
        slot_shift = HASH_BITS - min(int(self.depths.max()), MAX_SLOT_BITS)
        slots = (
            np.searchsorted(
                self.starts,
                np.arange(1 << (HASH_BITS - slot_shift)) << slot_shift,
                "right",
            )
            - 1
        )
        depths = self.depths if depths is None else depths
        broadcast = spark.sparkContext.broadcast(
            (slots.astype(np.int32), self.starts, depths.astype(np.int8), self.sizes)
        )

        def look_up_shards(batch: pa.Array) -> pa.Array:
            slots, starts, depths, sizes = broadcast.value
            values = batch.to_numpy()
            shards = slots[values >> slot_shift]
            # Near a very large document, shard prefixes can be longer than the slot table resolves.
            needs_search = depths[shards] > HASH_BITS - slot_shift
            shards[needs_search] = (
                np.searchsorted(starts, values[needs_search], "right") - 1
            )
            prefix_bits = depths[shards].astype(np.int32)
            shard_ids = (values | 1 << HASH_BITS) >> (HASH_BITS - prefix_bits)
            return to_struct_array(
                shard_id=shard_ids, shard_depth=prefix_bits, shard_bytes=sizes[shards]
            )

        return F.arrow_udf(look_up_shards, _SHARD_FIELDS)(hashes)

    def _measure(self, doc_sizes: DataFrame, depths: np.ndarray) -> pa.Table:
        """Collect the `low` and `high` hash and total bytes of each non-empty prefix at `depths`, sorted by hash."""
        prefix = self._shard_of(doc_sizes.sparkSession, F.col("hash"), depths)[
            "shard_id"
        ]
        stats = doc_sizes.withColumn("prefix", prefix).groupBy("prefix")
        stats = stats.agg(
            F.min("hash").alias("low"),
            F.max("hash").alias("high"),
            F.sum("n_bytes").alias("n_bytes"),
        )
        return stats.drop("prefix").toArrow().sort_by("low")

    def _split(
        self, prefix_stats: pa.Table, measured_depths: np.ndarray, max_bytes: int
    ) -> tuple["Directory", np.ndarray]:
        """Split oversized shards up to `measured_depths`. Return the directory and a mask of shards still to split."""
        low, high, n_bytes = (column.to_numpy() for column in prefix_stats.columns)
        starts = self.starts
        depths = self.depths
        byte_offsets = lengths_to_offsets(n_bytes)
        while True:
            bounds = np.append(np.searchsorted(low, starts), len(low))
            sizes = np.diff(byte_offsets[bounds])
            oversized = sizes > max_bytes
            oversized[oversized] = (
                low[bounds[:-1][oversized]] < high[bounds[1:][oversized] - 1]
            )
            should_split = oversized & (depths < measured_depths)
            if not should_split.any():
                return Directory(starts, depths, sizes, max_bytes), oversized
            parents = np.repeat(np.arange(len(starts)), 1 + should_split)
            depths = (depths + should_split)[parents]
            measured_depths = measured_depths[parents]
            starts = starts[parents] + np.where(
                mark_run_starts(parents), 0, 1 << (HASH_BITS - depths)
            )


def _split_oversized_shards(sharded: DataFrame, max_bytes: int) -> DataFrame:
    """Split oversized shards into parts that fit the limit, and append each part number to the prefix.

    Rows are sorted by descending size and binned by cumulative start offset, using a bin width of half the limit.
    A text larger than a bin counts as exactly one bin, so it gets its own part.
    """
    limit_arrow_batch_size(sharded.sparkSession)
    bin_bytes = max(1, max_bytes // 2)
    df = sharded.select(
        "shard_id", byte_count("text").alias("n_bytes"), F.struct("*").alias("row")
    )
    weight = F.least("n_bytes", F.lit(bin_bytes))
    order_by = [F.desc("n_bytes"), F.xxhash64("row.text")]
    df = with_running_totals(df, ["shard_id"], order_by, {"end": weight})
    df = df.withColumn(
        "part", F.call_function("div", F.col("end") - weight, F.lit(bin_bytes))
    )
    df = with_group_aggregates(df, ["shard_id"], ["part"], last_part=(F.max, "part"))
    n_bits = F.when(F.col("last_part") > 0, F.length(F.bin("last_part"))).otherwise(0)
    row = (
        F.col("row")
        .withField(
            "shard_id",
            F.call_function("shiftleft", F.col("shard_id"), n_bits) + F.col("part"),
        )
        .withField("shard_depth", F.col("row.shard_depth") + n_bits)
        .withField(
            "shard_bytes", F.sum("n_bytes").over(Window.partitionBy("shard_id", "part"))
        )
    )
    return df.select(row.alias("row")).select("row.*")
