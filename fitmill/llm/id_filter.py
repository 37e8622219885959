"""Prefilter documents by id before a join to avoid shuffling text that cannot match."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

IDS_PER_WORD = 4
BITS_PER_ID = 4
# Caps the filter size. Beyond this capacity the filter still works, but its false positive rate rises.
MAX_WORDS = 2**22


def build_bloom_filter(ids: DataFrame) -> Column:
    """Build a bounded-size Bloom filter predicate matching every `doc_id` in `ids`, with about 0.5% false positives."""
    n_words = min(ids.count() // IDS_PER_WORD + 1, MAX_WORDS)
    id_expr = "cast(doc_id AS bigint)"
    word_index = F.expr(f"pmod(xxhash64({id_expr}, -1), {n_words})")
    bitmask = F.expr(
        " | ".join(
            f"shiftleft(1L, hash({id_expr}, {seed}) & 63)"
            for seed in range(BITS_PER_ID)
        )
    )
    word_indices, word_values = (
        ids.groupBy(word_index).agg(F.bit_or(bitmask)).toArrow().columns
    )
    words = np.zeros(n_words, np.int64)
    words[word_indices.to_numpy()] = word_values.to_numpy()
    broadcast_words = ids.sparkSession.sparkContext.broadcast(words)

    def lookup_words(indices: pa.Array) -> pa.Array:
        return pa.array(broadcast_words.value[indices.to_numpy()])

    return (
        F.arrow_udf(lookup_words, "bigint")(word_index).bitwiseAND(bitmask) == bitmask
    )
