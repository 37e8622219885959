"""Detect and remove benchmark contamination using an FM-index per shard of the training documents.

Each task splits its documents into shards and builds a word-level index for each. It runs a backward search for every
benchmark n-gram, locates matches with a sampled suffix array and merges them into spans. Documents are never
shuffled, and words are compared by their bytes, not by hashes.

Words are runs of ASCII letters, digits and non-ASCII characters. Only A to Z are lowercased.
"""

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import unique_column_name
from fitmill.functions.arrays import (
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    find_runs,
)
from fitmill.llm.columns import (
    byte_count,
    group_values_by_row,
    to_struct_array,
    make_text_udf,
    with_struct_fields,
)
from fitmill.llm.kernels.arrays import offsets_to_segment_ids, value_counts
from fitmill.llm.kernels.fm_index import SEPARATOR, FmIndex
from fitmill.llm.kernels.texts import ALPHANUMERIC, Words
from fitmill.llm.spans import remove_spans, merge_spans_by_row, unpack_spans
from fitmill.operators.ordering import with_running_totals
from fitmill.runtime import store

WINDOW_WORDS = 10
SHARD_BYTES = 4 * 2**20
BENCHMARK_BLOCK_BYTES = 8 * 2**20

_SPANS_TYPE = (
    "array<struct<first_word: bigint, end_word: bigint, start: bigint, end: bigint>>"
)
_HIT_FIELDS = (
    f"n_words bigint, n_hit bigint, item_ids array<string>, spans {_SPANS_TYPE}"
)


def with_benchmark_hits(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with its matches against benchmark n-grams of `window` words.

    `benchmark` has `item_id` and `text`. An item shorter than `window` is a single n-gram, and an item with no words
    is ignored. Ids are cast to strings, with null as the empty string; rows with the same id count as one item.

    Adds `n_words`, `n_hit`, the sorted matching `item_ids`, and the maximal `spans` of matched words, each with word
    and byte offsets. Rows are evaluated independently, by text only. The benchmark is broadcast in blocks of
    `block_bytes`, and each additional block requires another pass over the documents.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    hits_col = unique_column_name(docs, "hits")
    hits = F.col(hits_col)
    no_hits = F.struct(
        F.array().cast("array<string>").alias("item_ids"),
        F.array().cast(_SPANS_TYPE).alias("spans"),
    )
    df = docs.withColumn(hits_col, no_hits)
    for block_id, block in enumerate(_split_benchmark(benchmark, block_bytes)):
        search_udf = _make_search_udf(block, window, shard_bytes)
        df = (store(df) if block_id else df).withColumn(
            hits_col, search_udf("text", hits["item_ids"], hits["spans"])
        )
    return with_struct_fields(
        df, hits.withField("item_ids", F.sort_array(F.array_distinct(hits["item_ids"])))
    ).drop(hits_col)


def remove_benchmark_hits(text: Column, spans: Column) -> Column:
    """Remove the `spans` found by `with_benchmark_hits` from `text`."""
    return F.when(text.isNotNull(), remove_spans(text, spans)["kept"].cast("string"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop documents that contain any benchmark n-gram, leaving other rows unchanged."""
    annotated_docs = with_benchmark_hits(
        docs.select("text", F.struct("*").alias("row")), benchmark, window
    )
    return annotated_docs.filter(F.col("n_hit") == 0).select("row.*")


def _split_benchmark(benchmark: DataFrame, block_bytes: int) -> list[DataFrame]:
    """Split the benchmark into blocks of about `block_bytes`. A block may exceed that by less than one item."""
    items = benchmark.select(
        F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item_id"), "text"
    )
    item_bytes = byte_count("item_id") + byte_count("text") + 1
    n_blocks = math.ceil((items.agg(F.sum(item_bytes)).first()[0] or 0) / block_bytes)
    if n_blocks <= 1:
        return [items]
    items_with_offsets = store(
        with_running_totals(items, [], ["item_id"], {"end": item_bytes})
    )
    return [
        items_with_offsets.filter(F.ceil(F.col("end") / block_bytes) == i + 1)
        for i in range(n_blocks)
    ]


def _make_search_udf(items: DataFrame, window: int, shard_bytes: int):
    broadcast_index = items.sparkSession.sparkContext.broadcast(
        _build_window_index(items.select("item_id", "text").toArrow(), window)
    )
    return make_text_udf(
        lambda *columns: _search_shard(broadcast_index.value, *columns),
        _HIT_FIELDS,
        shard_bytes,
    )


def _build_window_index(items: pa.Table, window: int) -> dict:
    """Build an inverted index from distinct n-grams (`phrases`) to the items that contain them (`holders`).

    N-grams are encoded as one-based word ids into `vocabulary`.
    """
    words = Words.of(items["text"], ALPHANUMERIC)
    encoded = words.strings().dictionary_encode()
    word_ids = np.append(encoded.indices.to_numpy() + 1, np.int32(SEPARATOR))
    n_ngrams = np.where(words.counts > 0, np.maximum(words.counts - window + 1, 1), 0)
    item_indices = np.repeat(np.arange(len(items)), n_ngrams)
    starts = concat_ranges(words.offsets[:-1], n_ngrams)
    lengths = np.minimum(words.counts[item_indices], window)
    ngrams = np.column_stack(
        [word_ids[np.where(i < lengths, starts + i, -1)] for i in range(window)]
    )
    order = np.lexsort(ngrams.T)
    run_starts, run_lengths = find_runs(mark_run_starts(*ngrams[order].T))
    return {
        "vocabulary": encoded.dictionary,
        "phrases": ngrams[order[run_starts]],
        "shortest": lengths.min(initial=window),
        "holder_offsets": lengths_to_offsets(run_lengths),
        "holders": item_indices[order],
        "item_ids": items["item_id"].combine_chunks(),
    }


def _find_occurrences(index: dict, words: Words) -> tuple[np.ndarray, np.ndarray]:
    """Build and search a shard's FM-index, returning the n-gram id and starting word position of every match.

    Out-of-vocabulary words cannot be part of a match, nor can segments between them that are shorter than every
    n-gram. Both are indexed as separators, as are document boundaries.
    """
    word_ids = (
        pc.index_in(words.strings(), value_set=index["vocabulary"])
        .fill_null(-1)
        .to_numpy()
        + 1
    )
    known_positions = np.flatnonzero(word_ids)
    run_starts, lengths = find_runs(
        mark_run_starts(
            known_positions - np.arange(len(known_positions)),
            offsets_to_segment_ids(words.offsets)[known_positions],
        )
    )
    is_long_enough = lengths >= index["shortest"]
    segment_starts = known_positions[run_starts[is_long_enough]]
    lengths = lengths[is_long_enough]

    offsets = lengths_to_offsets(lengths + 1)
    encoded_text = np.full(offsets[-1] + 1, SEPARATOR, np.int32)
    encoded_text[concat_ranges(offsets[:-1], lengths)] = word_ids[
        concat_ranges(segment_starts, lengths)
    ]
    ngram_ids, positions = FmIndex(
        encoded_text, len(index["vocabulary"]) + 1
    ).occurrences(index["phrases"])
    segment_ids = np.searchsorted(offsets, positions, "right") - 1
    return ngram_ids, segment_starts[segment_ids] + positions - offsets[segment_ids]


def _search_shard(
    index: dict, texts: pa.Array, prev_item_ids: pa.ListArray, prev_spans: pa.ListArray
) -> dict:
    words = Words.of(texts, ALPHANUMERIC)
    ngram_ids, starts = _find_occurrences(index, words)
    row_ids = np.searchsorted(words.offsets, starts, "right") - 1
    item_ids = _merge_item_ids_by_row(index, row_ids, ngram_ids, prev_item_ids)

    starts = starts - words.offsets[row_ids]
    new_hits = (
        row_ids,
        starts,
        starts + np.count_nonzero(index["phrases"], axis=1)[ngram_ids],
    )
    prev_hits = unpack_spans(prev_spans, "first_word", "end_word")
    row_ids, starts, ends = merge_spans_by_row(
        *map(np.concatenate, zip(new_hits, prev_hits, strict=True))
    )
    spans = to_struct_array(
        first_word=starts,
        end_word=ends,
        start=words.starts[words.offsets[row_ids] + starts]
        - words.texts.offsets[row_ids],
        end=words.ends[words.offsets[row_ids] + ends - 1]
        - words.texts.offsets[row_ids],
    )
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(row_ids, ends - starts, len(texts)),
        "item_ids": item_ids,
        "spans": group_values_by_row(len(texts), row_ids, spans),
    }


def _merge_item_ids_by_row(
    index: dict, row_ids: np.ndarray, ngram_ids: np.ndarray, prev_item_ids: pa.ListArray
) -> pa.ListArray:
    """For each row, append the ids of items with a matching n-gram to the ids from previous benchmark blocks."""
    row_ids, ngram_ids = _distinct_pairs(row_ids, ngram_ids)
    starts = index["holder_offsets"][ngram_ids]
    ends = index["holder_offsets"][ngram_ids + 1]
    row_ids, item_indices = _distinct_pairs(
        np.repeat(row_ids, ends - starts),
        index["holders"][concat_ranges(starts, ends - starts)],
    )
    row_ids = np.append(
        row_ids,
        np.repeat(
            np.arange(len(prev_item_ids)), prev_item_ids.value_lengths().to_numpy()
        ),
    )
    order = np.argsort(row_ids, kind="stable")
    item_ids = pa.concat_arrays(
        [index["item_ids"].take(item_indices), prev_item_ids.flatten()]
    )
    return group_values_by_row(len(prev_item_ids), row_ids[order], item_ids.take(order))


def _distinct_pairs(
    left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    stride = right.max(initial=0) + 1
    return np.divmod(value_counts(left * stride + right)[0], stride)
