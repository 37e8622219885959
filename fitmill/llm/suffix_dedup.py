"""Deduplicate exact substrings across documents using suffix arrays (based on Lee et al., 2022).

Identical text windows are adjacent in a suffix array. A single corpus-wide array would shuffle every suffix, so
suffixes are first partitioned into buckets in a way that co-locates identical windows:

1. Each window selects a content-defined anchor, a substring of over half its length. Adjacent windows usually
   select the same anchor, so only about one fingerprint per 15 bytes is shuffled.
2. A window whose anchor occurs in no other document cannot be a duplicate. The rest are bucketed by their anchor's
   owner. A copied passage has the same owner throughout, so it is shuffled as a unit.
3. Each bucket's suffixes are sorted blockwise with a difference cover, and compared byte for byte.
4. An owner with too much text is split across buckets. Each bucket's first occurrences are compared at the next level.

Fingerprints are used only for routing, so hash collisions cannot change the result.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from fitmill.frames import with_expensive_column
from fitmill.functions.arrays import (
    GOLDEN_RATIO,
    mark_run_starts,
    concat_ranges,
    find_runs,
    mix_hash64,
)
from fitmill.llm.columns import total_bytes, with_struct_fields
from fitmill.llm.kernels.arrays import find_true_runs
from fitmill.llm.kernels.difference_cover import SuffixSorter
from fitmill.llm.kernels.texts import Texts, sliding_uint64
from fitmill.llm.parcels import Records
from fitmill.llm.shared_keys import KEYS_PER_BUCKET, KeyExtractor, assign_buckets
from fitmill.llm.spans import remove_spans
from fitmill.operators.groups import with_group_aggregates
from fitmill.runtime import bucket_count, group_by_bucket, store

SEED_BYTES = 7
MIN_WINDOW = SEED_BYTES + 1
MAX_STRIDE = 255

# A passage is a substring of a document. `version`, a hash of the full text, distinguishes rows with the same id.
_PASSAGE_SCHEMA = "doc_id bigint, version bigint, start bigint, text binary"


@dataclass(frozen=True)
class SuffixDedup:
    """Removes every byte covered by a `window`-byte substring that also occurs in a document with a smaller id.

    Texts are compared as UTF-8 bytes against the original input, and matches never cross document boundaries. Rows with
    the same id are not deduplicated against each other. Rows with a null id are left intact and excluded from matching.

    Attributes:
        bucket_bytes: Approximate bytes of text that one task sorts at a time. A bucket only grows beyond this when a
            single document repeats itself for more than this many bytes.
    """

    window: int = 50
    bucket_bytes: int = 2**21
    keys_per_bucket: int = KEYS_PER_BUCKET

    def __post_init__(self):
        if not MIN_WINDOW <= self.window <= self.bucket_bytes // 5:
            raise ValueError(
                f"The window must have from {MIN_WINDOW} bytes to a fifth of a bucket"
            )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with `doc_id`, the remaining bytes (`kept`) and the merged removed `spans`.

        A span may split a multi-byte character. Use `make_valid_utf8(cast(kept AS string))` to get valid text.
        """
        texts = _with_text_version(docs)
        spans = self.repeated_spans(docs).groupBy("doc_id", "version")
        spans = spans.agg(F.collect_set(F.struct("start", "end")).alias("spans"))
        joined = texts.join(spans, ["doc_id", "version"], "left")
        return with_struct_fields(
            joined, remove_spans(F.col("text"), F.col("spans"))
        ).select("doc_id", "kept", "spans")

    def repeated_spans(self, docs: DataFrame) -> DataFrame:
        """Return the possibly overlapping byte spans to remove, as `doc_id`, `version`, `start` and `end`."""
        passages = self._pieces(_with_text_version(docs))
        span_dfs = []
        for level in count():
            # After the first level each window is its own anchor, which breaks up groups formed by a frequent anchor.
            stride = (
                1 if level else min((self.window - SEED_BYTES + 1) // 2, MAX_STRIDE)
            )
            results = store(
                self._sort_buckets(
                    store(self._shared_passages(passages, stride)), level
                )
            )
            span_dfs.append(results.filter(F.col("text").isNull()).drop("text"))
            passages = results.filter(F.col("text").isNotNull()).drop("end")
            if passages.isEmpty():
                return reduce(DataFrame.union, span_dfs)

    @property
    def _piece_windows(self) -> int:
        """Windows per chunk. Extracted separately, its distinct windows fill under half a part, so levels shrink."""
        return self.bucket_bytes // (5 * self.window)

    def _pieces(self, texts: DataFrame) -> DataFrame:
        """Split documents into overlapping chunks so that each window falls in exactly one."""
        last_start = F.length("text").cast("bigint") - self.window
        step = self._piece_windows
        eligible = texts.filter(F.col("doc_id").isNotNull() & (last_start >= 0))
        exploded = eligible.withColumn(
            "start", F.explode(F.sequence(F.lit(0), last_start, F.lit(step)))
        )
        chunk = F.substring(
            "text", F.col("start").cast("int") + 1, step + self.window - 1
        )
        # Take the substring immediately so that Spark does not carry the full text along with every chunk.
        return with_expensive_column(exploded, "text", chunk).select(
            "doc_id", "version", "start", "text"
        )

    def _piece_of(self, records: Records) -> np.ndarray:
        chunk_indices = (records["start"] // self._piece_windows).astype(np.uint64)
        return mix_hash64(mix_hash64(records["doc_id"]) + chunk_indices).view(np.int64)

    def _shared_passages(self, passages: DataFrame, stride: int) -> DataFrame:
        """Return the runs of windows whose anchors also occur in another document, with the anchors' `owner`."""
        n_bytes = total_bytes(passages, "text")
        n_buckets = bucket_count(passages.sparkSession, n_bytes, 4 * self.bucket_bytes)
        extractor = KeyExtractor(
            {"start": np.int32, "n_windows": np.uint8},
            partial(self._anchors, stride),
            self._piece_of,
        )
        shared = extractor.shared_records(
            passages, n_bytes * 3 / (2 * stride + 1), n_buckets, self.keys_per_bucket
        )

        def compute_buckets(doc_ids: pa.Array, starts: pa.Array) -> pa.Array:
            chunk_ids = self._piece_of(
                {"doc_id": doc_ids.to_numpy(), "start": starts.to_numpy()}
            )
            return pa.array(assign_buckets(chunk_ids, n_buckets))

        def extract_passages(bucket: pa.Table, messages: pa.Table) -> pa.Table:
            return self._cut_out(bucket, extractor.unpack(messages))

        bucketed = passages.withColumn(
            "bucket", F.arrow_udf(compute_buckets, "bigint")("doc_id", "start")
        )
        cogrouped = group_by_bucket(bucketed, n_buckets).cogroup(
            group_by_bucket(store(shared.drop("key", "n_holders")), n_buckets)
        )
        return cogrouped.applyInArrow(
            extract_passages, f"{_PASSAGE_SCHEMA}, owner bigint"
        )

    def _anchors(self, stride: int, passages: pa.RecordBatch) -> Records:
        """Emit one record per run of windows sharing an anchor, using mod-minimizers (Groot Koerkamp and Pibiri, 2024).

        The minimizer is the leftmost seed with the smallest hash among a window's first `2 * stride` seeds. The anchor
        starts at the minimizer's offset modulo `stride`.
        """
        texts = Texts.of(passages["text"])
        words64 = sliding_uint64(texts.data, 2 * stride).copy()
        positions = np.arange(len(texts.data) + 2 * stride)
        minimizers = ((words64 << 64 - 8 * SEED_BYTES) * GOLDEN_RATIO >> 32 << 31).view(
            np.int64
        ) | positions
        width = 1
        while width < 2 * stride:
            step = min(width, 2 * stride - width)
            minimizers = np.minimum(minimizers[:-step], minimizers[step:])
            width = width + step
        anchors = minimizers[: len(texts.data)] & (2**31 - 1)
        anchors -= stride * (anchors >= positions[stride:-stride])

        is_window_start = self._window_starts(texts)
        starts, n_windows = find_runs(mark_run_starts(anchors, is_window_start))
        starts, n_windows = (
            starts[is_window_start[starts]],
            n_windows[is_window_start[starts]],
        )
        anchors = anchors[starts]
        keys = np.zeros(len(starts), np.uint64)
        anchor_length = self.window - stride + 1
        for offset in [*range(0, anchor_length - 8, 8), anchor_length - 8]:
            keys = mix_hash64(keys + words64[anchors + offset])
        rows = texts.text_at(starts)
        return {
            "key": keys,
            "doc_id": passages["doc_id"].to_numpy()[rows],
            "start": passages["start"].to_numpy()[rows] + starts - texts.offsets[rows],
            "n_windows": n_windows,
        }

    def _window_starts(self, texts: Texts) -> np.ndarray:
        tail_lengths = np.full(len(texts.offsets) - 1, self.window - 1)
        lengths = np.column_stack(
            [np.diff(texts.offsets) - tail_lengths, tail_lengths]
        ).ravel()
        return np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)

    def _cut_out(self, passages: pa.Table, shared: Records) -> pa.Table:
        """Extract the shared runs of windows from their passages, merging adjacent runs with the same owner."""
        texts = Texts.of(passages["text"])
        doc_ids = passages["doc_id"].to_numpy()
        unique_ids = np.unique(doc_ids)
        run_keys = np.searchsorted(unique_ids, shared["doc_id"]) << 32 | shared["start"]
        order = np.lexsort((shared["n_windows"], shared["owner"], run_keys))
        order = order[
            mark_run_starts(
                run_keys[order], shared["owner"][order], shared["n_windows"][order]
            )
        ]

        passage_keys = (
            np.searchsorted(unique_ids, doc_ids) << 32 | passages["start"].to_numpy()
        )
        n_windows = np.diff(texts.offsets) - self.window + 1
        first, last = np.searchsorted(
            run_keys[order], [passage_keys, passage_keys + n_windows]
        )
        rows = np.repeat(np.arange(len(passages)), last - first)
        run_indices = order[concat_ranges(first, last - first)]
        starts = run_keys[run_indices] - passage_keys[rows]
        owners = shared["owner"][run_indices]
        ends = np.minimum(starts + shared["n_windows"][run_indices], n_windows[rows])

        is_group_start = mark_run_starts(rows, owners)
        is_group_start[1:] |= starts[1:] > ends[:-1]
        group_starts = np.flatnonzero(is_group_start)
        offsets = texts.offsets[rows[group_starts]]
        merged = self._passages(
            passages,
            texts,
            offsets + starts[group_starts],
            offsets + np.maximum.reduceat(ends, group_starts),
        )
        return merged.append_column("owner", pa.array(owners[group_starts]))

    def _passages(
        self, passages: pa.Table, texts: Texts, starts: np.ndarray, ends: np.ndarray
    ) -> pa.Table:
        """Build new passages from ranges of window start positions in the `texts` of `passages`."""
        substrings = texts.cut(starts, ends + self.window - 1)
        return _to_document_positions(passages, texts, starts).append_column(
            "text", substrings.to_arrow()
        )

    def _sort_buckets(self, passages: DataFrame, level: int) -> DataFrame:
        """Return the spans to remove (null `text`) and the passages to compare again at the next level."""
        # Only repeats within a document remain after a few levels. Increasing the part size ensures termination.
        part_bytes = (self.bucket_bytes // 2) << max(0, level - 1)
        with_sizes = with_group_aggregates(
            passages, ["owner"], ["doc_id", "start"], n_bytes=(F.sum, F.length("text"))
        )
        n_parts = F.ceil(F.col("n_bytes") / part_bytes)
        salt = F.pmod(F.xxhash64(F.lit(level), "doc_id", "start"), n_parts)
        n_buckets = bucket_count(
            passages.sparkSession, total_bytes(passages, "text"), self.bucket_bytes
        )
        bucket = F.pmod(F.pmod(F.xxhash64("owner"), n_buckets) + salt, n_buckets)
        bucketed = with_sizes.withColumns(
            {"is_split": n_parts > 1, "bucket": bucket}
        ).drop("owner", "n_bytes")
        return group_by_bucket(bucketed, n_buckets).applyInArrow(
            lambda table: self._sort_bucket(table), f"{_PASSAGE_SCHEMA}, end bigint"
        )

    def _sort_bucket(self, passages: pa.Table) -> pa.Table:
        texts = Texts.of(passages["text"])
        lengths = np.diff(texts.offsets)
        is_window_start = self._window_starts(texts)
        _, id_ranks = np.unique_inverse(passages["doc_id"].to_numpy())
        doc_rank_by_position = np.repeat(id_ranks.astype(np.int32), lengths)

        sorter = SuffixSorter(texts.data, self.window)
        is_duplicate = np.zeros(len(texts.data), bool)
        for suffixes in sorter.blocks(is_window_start):
            starts, sizes = find_runs(sorter.prefix_changes(suffixes, self.window))
            doc_ranks = doc_rank_by_position[suffixes]
            is_duplicate[suffixes] = doc_ranks > np.repeat(
                np.minimum.reduceat(doc_ranks, starts), sizes
            )

        starts, ends = find_true_runs(is_duplicate)
        spans = _to_document_positions(passages, texts, starts)
        spans = spans.append_column(
            "end", pa.array(spans["start"].to_numpy() + ends - starts + self.window - 1)
        )
        is_unresolved = (
            is_window_start
            & ~is_duplicate
            & np.repeat(passages["is_split"].to_numpy(), lengths)
        )
        unresolved = self._passages(passages, texts, *find_true_runs(is_unresolved))
        return pa.concat_tables([unresolved, spans], promote_options="default")


def _with_text_version(docs: DataFrame) -> DataFrame:
    text = F.col("text").cast("string").cast("binary")
    return docs.select(
        F.col("doc_id").cast("bigint"),
        F.xxhash64(text).alias("version"),
        text.alias("text"),
    )


def _to_document_positions(
    passages: pa.Table, texts: Texts, positions: np.ndarray
) -> pa.Table:
    """Map positions in the `texts` of `passages` to `doc_id`, `version` and a document-relative `start`."""
    rows = texts.text_at(positions)
    starts = passages["start"].to_numpy()[rows] + positions - texts.offsets[rows]
    return (
        passages.select(["doc_id", "version"])
        .take(rows)
        .append_column("start", pa.array(starts))
    )
