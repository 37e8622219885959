"""Partition documents into candidate groups (`family`) so that every similar pair falls in the same group.

Shingles are hashed into more partitions than the maximum number of differences between two similar sets, and each
partition's contents yield a signature. Similar sets must therefore share a signature, even among their rarest few
(prefix filtering). Candidate groups are the connected components over these signatures. There are no false negatives,
and most documents end up in no group.
"""

from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitmill.functions.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
    mix_hash64,
)
from fitmill.llm.columns import total_bytes
from fitmill.llm.components import connected_components
from fitmill.llm.kernels.arrays import offsets_to_segment_ids
from fitmill.llm.kernels.texts import ShingleSets
from fitmill.llm.parcels import Records
from fitmill.llm.shared_keys import KeyExtractor
from fitmill.runtime import bucket_count, group_by_bucket, store

# Extra hash partitions let a document skip its most frequent signatures, such as those from boilerplate.
GROUPS_PER_DIFFERENCE = 1.5
MIN_GROUPS = 16
BYTES_PER_WORD = 6
# Each signature carries the quantized fraction of partitions its document can skip. Rounding down loses no pairs.
SHARE_STEPS = 256


def find_candidate_groups(
    docs: DataFrame, shingle_words: int, threshold: Fraction, keys_per_bucket: int
) -> DataFrame:
    """Return the `doc_id` and candidate group (`family`) of each document that may be similar to another."""
    extractor = KeyExtractor(
        {"level": np.uint8, "n_members": np.int8, "spare_share": np.uint8},
        partial(_compute_signatures, shingle_words, threshold),
        lambda records: records["doc_id"],
    )
    n_records = (
        total_bytes(docs, "text")
        / BYTES_PER_WORD
        * float(1 / threshold - 1)
        * 1.5
        * GROUPS_PER_DIFFERENCE
    )
    n_buckets = bucket_count(docs.sparkSession, n_records, keys_per_bucket)
    buckets = group_by_bucket(
        extractor.shared_records(docs, n_records, n_buckets, keys_per_bucket).drop(
            "key"
        ),
        n_buckets,
    )
    edges = buckets.applyInArrow(
        lambda packed: _link_to_signature_owners(extractor.unpack(packed)),
        "doc_id bigint, owner bigint",
    )
    edges = store(edges)
    roots = connected_components(edges).withColumnRenamed("node", "doc_id")
    candidates = edges.select("doc_id").distinct().join(roots, "doc_id", "left")
    return candidates.select("doc_id", F.coalesce("root", "doc_id").alias("family"))


def _max_candidate_size(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum size of a similar set, which also bounds the size of the union."""
    return sizes * threshold.denominator // threshold.numerator


def _n_probes(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the maximum number of shingles by which a set can differ from a similar set, plus one."""
    return _max_candidate_size(sizes, threshold) - sizes + 1


def _partition_level(sizes: np.ndarray, threshold: Fraction) -> np.ndarray:
    """Return the level for each set size. A pair is compared in `2 ** level` partitions, based on its larger set."""
    n_partitions = np.maximum(
        GROUPS_PER_DIFFERENCE * _n_probes(sizes, threshold), MIN_GROUPS
    )
    return np.ceil(np.log2(n_partitions)).astype(np.int64)


def _compute_signatures(
    shingle_words: int, threshold: Fraction, docs: pa.RecordBatch
) -> Records:
    """Compute signatures at every level where a document may have a match. `spare_share` is the share it can skip."""
    sets = ShingleSets.of(docs["text"], shingle_words)
    min_levels = _partition_level(sets.sizes, threshold)
    max_levels = _partition_level(_max_candidate_size(sets.sizes, threshold), threshold)
    n_levels = np.where(sets.sizes > 0, max_levels - min_levels + 1, 0)
    rows = np.repeat(np.arange(len(docs)), n_levels)
    levels = concat_ranges(min_levels, n_levels)
    sets = sets.select(rows)
    n_partitions = 1 << levels

    partition_offsets = lengths_to_offsets(n_partitions)
    set_ids = offsets_to_segment_ids(sets.offsets)
    partition_ids = partition_offsets[set_ids] + (
        sets.hashes >> (64 - levels).view(np.uint64)[set_ids]
    ).view(np.int64)
    starts, _ = find_runs(mark_run_starts(partition_ids))
    signatures = concat_ranges(n_partitions, n_partitions).view(np.uint64)
    signatures[partition_ids[starts]] += np.add.reduceat(sets.hashes, starts)
    n_members = np.bincount(partition_ids, minlength=len(signatures))

    # Empty partitions match across most documents, so emit them only for sets with too few non-empty ones.
    n_skippable = np.bincount(set_ids[starts], minlength=len(rows)) - _n_probes(
        sets.sizes, threshold
    )
    set_ids = offsets_to_segment_ids(partition_offsets)
    emitted = np.flatnonzero((n_members > 0) | (n_skippable < 0)[set_ids])
    return {
        "key": mix_hash64(signatures[emitted]),
        "doc_id": docs["doc_id"].to_numpy()[rows][set_ids[emitted]],
        "level": levels[set_ids[emitted]],
        "n_members": np.minimum(n_members[emitted], 2),
        "spare_share": (np.maximum(n_skippable, 0) * SHARE_STEPS // n_partitions)[
            set_ids[emitted]
        ],
    }


def _link_to_signature_owners(records: Records) -> pa.Table:
    """Build edges from each document to the owners of its shared signatures, omitting the skippable ones ranked last.

    All documents use the same ordering: rare before frequent, with single-shingle signatures last because unrelated
    texts share them by chance. Signatures that tie in this ordering have the same owner, so their keys are not needed.
    """
    order = np.lexsort(
        (
            records["owner"],
            records["n_holders"],
            -records["n_members"],
            records["level"],
            records["doc_id"],
        )
    )
    starts, counts = find_runs(
        mark_run_starts(records["doc_id"][order], records["level"][order])
    )
    n_partitions = 1 << records["level"][order[starts]].astype(np.int64)
    n_skippable = (
        np.minimum.reduceat(records["spare_share"][order], starts)
        * n_partitions
        // SHARE_STEPS
    )
    prefix_lengths = np.maximum(counts - n_skippable, 0)
    prefix_rows = order[concat_ranges(starts, prefix_lengths)]
    edges = pa.table({name: records[name][prefix_rows] for name in ("doc_id", "owner")})
    return edges.group_by(edges.column_names, use_threads=False).aggregate([])
