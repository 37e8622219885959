"""Mix sources to target weights by Sainte-Laguë apportionment of fixed-size blocks of words.

The word budget is split into blocks, which are allocated to sources by highest quotient. Documents are hash-partitioned
into shards, and each source's blocks are apportioned across its shards in the same way, so every shard approximates the
overall mix. Within a shard, a source's documents are concatenated in seeded order into a ring (a circular sequence).
Its quota is read from the ring as consecutive blocks, starting at a seeded block offset. As a result, no word in a ring
is repeated until all the others have been sampled, and at most two of its documents are truncated.
"""

import heapq
import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import collect_at_most, create_small_df, unique_column_name
from fitmill.functions.sampling import SEED
from fitmill.llm.columns import make_text_udf
from fitmill.llm.kernels.texts import NON_WHITESPACE, Words
from fitmill.operators.ordering import with_running_totals
from fitmill.runtime import store

MAX_SOURCES = 1_000_000
MAX_BROADCAST_QUOTAS = 200_000

Source = str | None
Weights = Mapping[Source, float] | Callable[[Sequence[Source]], Mapping[Source, float]]


def repeating_weights(pattern: Sequence[float]) -> Weights:
    """Return a function that assigns weights by cycling `pattern` over the sources (code point order, null last)."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


def allocate_capped_shares(
    weights: np.ndarray, caps: np.ndarray, budget: float
) -> np.ndarray:
    """Allocate `budget` by weight, capping each share and redistributing the excess by weight among the others."""
    shares = np.zeros(len(weights))
    active = np.flatnonzero(weights > 0)
    saturation_order = active[np.argsort(caps[active] / weights[active], kind="stable")]
    remaining_weights = np.cumsum(weights[saturation_order][::-1])[::-1]
    for index, remaining_weight in zip(
        saturation_order, remaining_weights, strict=True
    ):
        shares[index] = min(caps[index], budget * weights[index] / remaining_weight)
        budget -= shares[index]
    return shares


def sainte_lague(weights: np.ndarray, n_units: int) -> np.ndarray:
    """Allocate each unit in turn to the entry with the highest `weight / (2 * count + 1)`; ties go to the first.

    As a shortcut, the counts start from rounded shares of a slightly smaller total. This is a valid intermediate state
    of the sequential method and leaves at most `len(weights)` units to allocate.
    """
    if not n_units:
        return np.zeros(len(weights), np.int64)
    counts = np.floor(
        weights / weights.sum() * max(n_units - len(weights) / 2, 0) + 0.5
    ).astype(np.int64)
    quotients = list(
        zip((-weights / (2 * counts + 1)).tolist(), range(len(weights)), strict=True)
    )
    heapq.heapify(quotients)
    for _ in range(n_units - counts.sum()):
        index = quotients[0][1]
        counts[index] += 1
        heapq.heapreplace(quotients, (-weights[index] / (2 * counts[index] + 1), index))
    return counts


@dataclass(frozen=True)
class Mix:
    """A weighted mixture of documents, sampled by `source`. Sizes are in whitespace-separated words.

    A null source is treated like any other. Documents without words are never sampled. Duplicate rows count separately.

    Attributes:
        weights: Weights by source, or a function that computes them from the sorted sources. Missing sources get 0.
        budget: The output size as a multiple of the corpus size. It falls short only if all sources reach their caps.
        max_repeats: The maximum number of times a word can be sampled, which caps each source's target.
        max_block_words: The block size, reduced if the smallest target would have fewer than `min_blocks` blocks. A
            source deviates from its target by about half a block.
    """

    weights: Weights
    budget: float = 1.0
    max_repeats: int = 1
    max_block_words: int = 1024
    min_blocks: int = 500
    shard_words: int = 2**24
    seed: int = SEED

    def __post_init__(self):
        if (
            self.budget < 0
            or min(
                self.max_repeats,
                self.max_block_words,
                self.min_blocks,
                self.shard_words,
            )
            < 1
        ):
            raise ValueError(
                "The budget must not be negative, and repeats and sizes must be positive"
            )

    def select(self, docs: DataFrame) -> DataFrame:
        """Return one row per document with its `size`, its source's `source_size` and `target`, and `taken`.

        `taken` is the number of words sampled, including repeats, and `n_copies` rounds it to whole documents. The
        result also has `source`, `shard`, `quota`, `block_words` and ring offsets, for `blocks` to expand into blocks.
        """
        count_words = make_text_udf(
            lambda texts: {"size": Words.of(texts, NON_WHITESPACE, False).counts},
            "size bigint",
        )
        sizes = store(
            docs.select(
                "doc_id",
                "source",
                count_words("text")["size"].alias("size"),
                self._draw(),
            )
        )
        sources = collect_at_most(
            sizes.groupBy("source").agg(F.sum("size"), F.count("*")),
            MAX_SOURCES,
            "sources",
        )
        # Count one extra word per row so that shards full of empty documents are also bounded in size.
        n_shards = max(
            1,
            math.ceil(
                sum(size + n_rows for _, size, n_rows in sources) / self.shard_words
            ),
        )
        sharded = sizes.withColumn("shard", F.pmod("draw", F.lit(n_shards)))

        quotas = self._quotas(sharded, {source: size for source, size, _ in sources})
        if len(sources) * n_shards <= MAX_BROADCAST_QUOTAS:
            quotas = F.broadcast(quotas)
        doc_offsets = with_running_totals(
            sharded, ["source", "shard"], ["draw", "doc_id"], {"end": F.col("size")}
        )
        doc_offsets = doc_offsets.withColumn("origin", F.struct("source")).join(
            quotas, ["origin", "shard"]
        )

        sampled_words = _count_words_before(F.col("read_to")) - _count_words_before(
            F.col("read_from")
        )
        return doc_offsets.select(
            *("doc_id", "size", "source_size", "target", sampled_words.alias("taken")),
            F.coalesce(F.round(F.try_divide(sampled_words, "size")), F.lit(0))
            .cast("int")
            .alias("n_copies"),
            *(
                "source",
                "shard",
                "quota",
                "block_words",
                "draw",
                "end",
                "ring_size",
                "read_from",
                "read_to",
            ),
        )

    def blocks(self, selection: DataFrame) -> DataFrame:
        """Return each selected block's document spans: `source`, `shard`, `block`, `doc_id`, `first_word`, `n_words`.

        Every block has `block_words` words, except that a ring's last block is truncated at the `max_repeats` limit.
        """
        epochs = selection.filter("taken > 0").withColumn(
            "lap", F.explode(F.sequence(F.lit(0), F.lit(self.max_repeats)))
        )
        end = F.col("lap") * F.col("ring_size") + F.col("end") - F.col("read_from")
        start = end - F.col("size")
        block_words = F.col("block_words")
        low = F.greatest(start, F.lit(0))
        high = F.least(end, F.col("read_to") - F.col("read_from"))
        block_ids = F.sequence(
            _integer_divide(low, block_words), _integer_divide(high - 1, block_words)
        )
        spans = epochs.filter(low < high).withColumn("block", F.explode(block_ids))
        low = F.greatest(low, F.col("block") * block_words)
        high = F.least(high, (F.col("block") + 1) * block_words)
        return spans.select(
            "source",
            "shard",
            "block",
            "doc_id",
            (low - start).alias("first_word"),
            (high - low).alias("n_words"),
        )

    def apply(self, docs: DataFrame) -> DataFrame:
        """Resample `docs` as whole documents, repeating each row by its sample count rounded to the nearest copy."""
        key_col = unique_column_name(docs, "key")
        copies_col = unique_column_name(docs, "n_copies")
        # Duplicate rows have the same join key, so their copies are split evenly between them.
        copy_counts = self.select(docs).groupBy(
            F.struct("doc_id", "draw").alias(key_col)
        )
        copy_counts = copy_counts.agg(
            F.round(F.avg("n_copies")).cast("int").alias(copies_col)
        )
        joined = docs.withColumn(key_col, F.struct("doc_id", self._draw())).join(
            copy_counts, key_col
        )
        return joined.withColumn(
            key_col, F.explode(F.array_repeat(F.lit(0), F.col(copies_col)))
        ).drop(key_col, copies_col)

    def _draw(self) -> Column:
        return F.xxhash64(F.lit(self.seed), "doc_id", "source", "text").alias("draw")

    def _targets(self, source_sizes: Mapping[Source, int]) -> tuple[list[tuple], int]:
        """Return one (source key, size, target, block count) row per source, along with the block size."""
        sources = sorted(source_sizes, key=lambda source: (source is None, source))
        source_weights = (
            self.weights(sources) if callable(self.weights) else self.weights
        )
        weights = np.array([source_weights.get(source, 0) for source in sources], float)
        if not np.isfinite(weights).all() or (weights < 0).any():
            raise ValueError("Weights must be finite and not negative")
        sizes = np.array([source_sizes[source] for source in sources], np.int64)
        targets = allocate_capped_shares(
            weights, self.max_repeats * sizes, self.budget * sizes.sum()
        )
        block_words = int(
            np.clip(
                targets[targets > 0].min(initial=np.inf) / self.min_blocks,
                1,
                self.max_block_words,
            )
        )
        n_blocks = sainte_lague(targets, round(targets.sum() / block_words))
        source_keys = ({"source": source} for source in sources)
        return (
            list(
                zip(
                    source_keys,
                    sizes.tolist(),
                    targets.tolist(),
                    n_blocks.tolist(),
                    strict=True,
                )
            ),
            block_words,
        )

    def _quotas(
        self, sharded: DataFrame, source_sizes: Mapping[Source, int]
    ) -> DataFrame:
        """Compute the block `quota` for each source and shard, and the range it covers on the unrolled ring.

        The source is wrapped in the `origin` struct to make the join key null-safe.
        """
        origin_ddl = (
            f"origin struct<source: {sharded.schema['source'].dataType.simpleString()}>"
        )
        schema = f"{origin_ddl}, source_size bigint, target double, quota bigint"
        targets, block_words = self._targets(source_sizes)
        rings = sharded.groupBy(F.struct("source").alias("origin"), "shard").agg(
            F.sum("size").alias("ring_size")
        )
        rings = rings.join(
            create_small_df(sharded.sparkSession, targets, schema), "origin"
        )
        quotas = rings.groupBy("origin").applyInArrow(
            _allocate_shard_quotas, rings.schema
        )

        n_blocks = F.greatest(F.ceil(F.col("ring_size") / block_words), F.lit(1))
        read_from = (
            F.pmod(F.xxhash64(F.lit(self.seed), "origin", "shard"), n_blocks)
            * block_words
        )
        n_words = F.least(
            F.col("quota") * block_words, F.col("ring_size") * self.max_repeats
        )
        read_range = {"read_from": read_from, "read_to": read_from + n_words}
        return quotas.withColumns({"block_words": F.lit(block_words), **read_range})


def _allocate_shard_quotas(rings: pa.Table) -> pa.Table:
    """Replace the source-level `quota` on each row with that shard's share, apportioned by ring size."""
    rings = rings.sort_by("shard")
    quotas = sainte_lague(rings["ring_size"].to_numpy(), rings["quota"][0].as_py())
    return rings.set_column(
        rings.column_names.index("quota"), "quota", pa.array(quotas)
    )


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _count_words_before(position: Column) -> Column:
    """Count the document's words before `position` on the unrolled ring, including repeats."""
    ring_size = F.greatest("ring_size", F.lit(1))
    size = F.col("size")
    offset_in_doc = position % ring_size - (F.col("end") - size)
    return _integer_divide(position, ring_size) * size + F.least(
        F.greatest(offset_in_doc, F.lit(0)), size
    )
