"""Skew-aware lookup joins that add per-key values, such as a user's vector or a title, to a DataFrame."""

import math
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, functions as F
from pyspark.sql.types import ArrayType, StringType, StructField

from fitmill.runtime import materialize

MAX_BROADCAST_BYTES = 64 * 2**20
ROW_OVERHEAD_BYTES = 48
ROWS_PER_SALT = 250_000
# Salt buckets grow in size rather than exceed this count, so the skewed keys can always be broadcast.
MAX_SALTS = 1_000_000


def find_skewed_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the keys that need more than one salt bucket, with their bucket count in `_n_salts`. Scans `df` once."""
    counts = materialize(
        df.groupBy(key)
        .agg(F.count("*").alias("_n_rows"))
        .filter(F.col("_n_rows") > ROWS_PER_SALT)
    )
    rows_per_salt = F.greatest(
        counts.agg(F.sum("_n_rows")).scalar() / MAX_SALTS, F.lit(ROWS_PER_SALT)
    )
    return counts.select(
        key, F.ceil(F.col("_n_rows") / rows_per_salt).alias("_n_salts")
    ).filter("_n_salts > 1")


@dataclass(frozen=True)
class KeyedTable:
    """A lookup table with one row per key, along with its size statistics.

    Attributes:
        size: An upper bound on the number of keys, from an exact count.
        width: The row width, as a number of 8-byte values or the equivalent in size.
    """

    key: str
    table: DataFrame
    size: int
    width: int

    @classmethod
    def measure(cls, key: str, table: DataFrame) -> "KeyedTable":
        """Compute the row count and estimated row width of a table of numeric, string and array columns."""
        row_count, avg_row_bytes = table.agg(
            F.count("*"), F.avg(sum(map(_byte_size, table.schema)))
        ).first()
        return cls(key, table, row_count, math.ceil((avg_row_bytes or 0) / 8))

    @property
    def is_small(self) -> bool:
        """Whether the table is small enough to broadcast."""
        return self.size * (ROW_OVERHEAD_BYTES + 8 * self.width) <= MAX_BROADCAST_BYTES

    def attach(
        self, df: DataFrame, column: str, name: str | None = None, how: str = "inner"
    ) -> DataFrame:
        """Join this table's `column` onto `df`, optionally aliased as `name`."""
        return replace(
            self, table=self.table.select(self.key, F.col(column).alias(name or column))
        ).join(df, how)

    def join(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Join all of this table's columns onto `df`.

        A small table is broadcast. Otherwise a first pass finds the skewed keys in `df`, and salting distributes
        each across multiple tasks, with or without adaptive query execution. Null keys are salted too. A streaming
        DataFrame cannot be counted in advance, so it is salted only when joined inside `foreachBatch`.
        """
        if self.is_small:
            return df.join(F.broadcast(self.table), self.key, how)
        if df.isStreaming:
            return df.join(self.table, self.key, how)
        skewed_keys = F.broadcast(find_skewed_keys(df, self.key))
        n_salts = F.coalesce("_n_salts", F.lit(1))
        # Include the partition ID in the hash so that duplicate rows are also spread across salt buckets.
        hashable_columns = [name for name, dtype in df.dtypes if "map<" not in dtype]
        row_hash = F.xxhash64(F.spark_partition_id(), *hashable_columns)
        salt = F.when(F.col(self.key).isNull(), row_hash).otherwise(
            F.pmod(row_hash, n_salts)
        )
        salted = df.join(skewed_keys, self.key, "left").select(
            *df.columns, salt.alias("_salt")
        )
        all_salts = F.explode(F.sequence(F.lit(0), n_salts - 1))
        exploded = self.table.join(skewed_keys, self.key, "left").select(
            *self.table.columns, all_salts.alias("_salt")
        )
        return salted.join(exploded, [self.key, "_salt"], how).drop("_salt")

    def only(self, keys_df: DataFrame) -> "KeyedTable":
        """Return this table filtered to the keys present in `keys_df`."""
        return replace(
            self, table=self.table.join(keys_df.select(self.key), self.key, "left_semi")
        )


def _byte_size(column: StructField) -> Column:
    if isinstance(column.dataType, StringType):
        return 8 + F.coalesce(F.octet_length(column.name), F.lit(0))
    if isinstance(column.dataType, ArrayType):
        return 8 + 32 * F.coalesce(F.array_size(column.name), F.lit(0)).cast("bigint")
    return F.lit(8)
