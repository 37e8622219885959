"""Group near duplicates with an exact Jaccard self-join on word shingles, using R-trees of count vectors.

Documents are partitioned into candidate groups (`family`) so that no similar pair spans two groups. A group that fits
in a tile, a size-bounded batch of documents, is joined in one task: its count vectors are bulk-loaded into an R-tree,
sums of element-wise minima bound the overlaps, and the remaining candidate pairs are verified. Small groups share a
tile and its tree, because the setup costs more than joining a few documents.

Larger groups are split across tiles. A few representatives of each component found there are joined in further rounds,
which merges the dense components. The documents are then packed into blocks, the top level of an R-tree, and two blocks
are joined only if their bounding boxes allow a match between separate components. A very large group of duplicates
therefore takes linear time, and pairs are never materialized.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window, functions as F

from fitmill.functions.arrays import mark_run_starts, concat_ranges, find_runs
from fitmill.functions.batches import to_list_array
from fitmill.llm.columns import byte_count, make_text_udf
from fitmill.llm.components import connected_components
from fitmill.llm.families import find_candidate_groups
from fitmill.llm.id_filter import build_bloom_filter
from fitmill.llm.kernels.count_rtree import SelfJoin, count_vectors, is_similar
from fitmill.llm.kernels.texts import ShingleSets
from fitmill.llm.shared_keys import KEYS_PER_BUCKET
from fitmill.operators.groups import with_group_aggregates
from fitmill.operators.ordering import with_running_totals
from fitmill.runtime import (
    bucket_count,
    configured,
    shuffle_partitions,
    store,
    store_bucketed,
)

# Per-document overhead in bytes, added to the text size. This also bounds the number of documents in a tile.
DOCUMENT_WEIGHT = 1024
# A tile has capacity for at least this many documents, regardless of their length.
MIN_TILE_DOCUMENTS = 16
# Approximate size ratio of a full tile to a tile shared by small candidate groups.
SHARED_TILES_PER_TILE = 32
MAX_REPRESENTATIVES = 8
BOX_GROUPS = 64

_TILE_RESULT_SCHEMA = (
    "doc_id bigint, family bigint, weight bigint, is_split boolean, "
    "label bigint, is_envoy boolean, n_shingles bigint, counts array<int>"
)


@dataclass(frozen=True)
class JaccardJoin:
    """Matches documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    Text is split on ASCII whitespace and A-Z is lowercased. A text with fewer than `shingle_words` words is a single
    shingle, and a text with no words never matches. Shingles are compared by 64-bit hash. Rows with the same id are
    treated as one document with the union of their matches; rows with a null id never match.

    Cost is quadratic in the size of a candidate group only for documents whose similarity is just below the threshold.
    Candidate groups become large at thresholds below about 0.6.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    tile_bytes: int = 2**23
    keys_per_bucket: int = KEYS_PER_BUCKET

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self._threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must lie above 0 and not above 1"
            )

    def classify(self, docs: DataFrame) -> DataFrame:
        """Return each document's `doc_id`, `n_shingles` and `component_id`, the smallest id in its component."""
        count_shingles = make_text_udf(
            lambda texts: {"n": ShingleSets.of(texts, self.shingle_words).sizes},
            "n bigint",
        )
        sizes = docs.select("doc_id", count_shingles("text")["n"].alias("n_shingles"))
        classified = sizes.join(self.duplicates(docs), "doc_id", "left")
        return classified.withColumn(
            "component_id", F.coalesce("component_id", "doc_id")
        )

    def drop_duplicates(self, docs: DataFrame) -> DataFrame:
        """Deduplicate `docs`, keeping the rows with the smallest id in each connected component unchanged."""
        duplicate_ids = store(self.duplicates(docs).select("doc_id"))
        is_candidate = build_bloom_filter(duplicate_ids)
        return docs.filter(~is_candidate).unionByName(
            docs.filter(is_candidate).join(duplicate_ids, "doc_id", "left_anti")
        )

    def duplicates(self, docs: DataFrame) -> DataFrame:
        """Return the `doc_id` and `component_id` of each document whose connected component contains a smaller id."""
        texts = docs.select(
            F.col("doc_id").cast("bigint"), F.col("text").cast("string")
        ).dropna()
        groups = store(
            find_candidate_groups(
                texts, self.shingle_words, self._threshold, self.keys_per_bucket
            )
        )
        weight = F.least(
            byte_count("text") + DOCUMENT_WEIGHT,
            F.lit(max(1, self.tile_bytes // MIN_TILE_DOCUMENTS)),
        )
        candidates = store_bucketed(
            texts.filter(build_bloom_filter(groups)).withColumn("weight", weight),
            groups.count(),
        )
        tile_results = self._join_tiles(candidates, groups)

        duplicates = (
            tile_results.filter("doc_id != label AND NOT is_split")
            .select("doc_id", "label")
            .distinct()
        )
        points = tile_results.filter("counts IS NOT NULL").drop(
            "label", "is_split", "is_envoy"
        )
        if not points.isEmpty():
            roots = self._connect_tiles(candidates, tile_results.filter("is_split"))
            points = points.join(roots, "doc_id", "left").withColumn(
                "label", F.coalesce("label", "doc_id")
            )
            duplicates = duplicates.union(
                connected_components(
                    roots.union(self._join_blocks(store(points), candidates))
                )
            )
        return duplicates.withColumnRenamed("label", "component_id")

    @property
    def _threshold(self) -> Fraction:
        return Fraction(self.threshold).limit_denominator(1_000_000)

    def _join_tiles(self, candidates: DataFrame, groups: DataFrame) -> DataFrame:
        """Compute each document's tile-local `label`, plus representatives and count vectors for split groups."""
        spark = candidates.sparkSession
        assignments = self._assign_tiles(candidates, groups)
        # Shuffle the assignments to the buckets holding the texts, so each text is shuffled only once, into its tile.
        texts = candidates.join(
            store(assignments).hint("shuffle_hash"), ["part", "doc_id"]
        )
        tiles = texts.repartition(
            shuffle_partitions(spark), "sole_family", "tile"
        ).groupBy("sole_family", "tile")
        # Allow co-partitioning on `part` alone. This would also undo group salting, so `assignments` is materialized.
        with configured(
            spark, {"spark.sql.requireAllClusterKeysForCoPartition": "false"}
        ):
            return store(
                tiles.applyInArrow(
                    lambda tile: self._join_tile(tile), _TILE_RESULT_SCHEMA
                )
            )

    def _assign_tiles(self, candidates: DataFrame, groups: DataFrame) -> DataFrame:
        """Assign each document a `tile` dedicated to its `sole_family`, or a shared tile if `sole_family` is null."""
        doc_weights = store(
            candidates.groupBy("part", "doc_id")
            .agg(F.sum("weight").alias("total"))
            .join(groups, "doc_id")
        )
        with_group_weight = with_group_aggregates(
            doc_weights, ["family"], ["doc_id"], family_weight=(F.sum, "total")
        )
        shared_bytes = max(1, self.tile_bytes // SHARED_TILES_PER_TILE)
        n_shared = bucket_count(
            candidates.sparkSession,
            doc_weights.agg(F.sum("total")).first()[0] or 0,
            shared_bytes,
        )
        n_dedicated = F.ceil(F.col("family_weight") / self.tile_bytes)
        is_large = F.col("family_weight") > shared_bytes // 2
        dedicated_tile = F.pmod(F.xxhash64("doc_id", n_dedicated), n_dedicated)
        shared_tile = F.pmod(F.xxhash64("family"), n_shared)
        return with_group_weight.withColumns(
            {
                "is_split": n_dedicated > 1,
                "sole_family": F.when(is_large, F.col("family")),
                "tile": F.when(is_large, dedicated_tile).otherwise(shared_tile),
            }
        )

    def _join_tile(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("doc_id")
        sets = ShingleSets.of(tile["text"], self.shingle_words)
        doc_ids = tile["doc_id"].to_numpy()
        labels = SelfJoin(
            sets, self._threshold, doc_ids, tile["family"].to_numpy()
        ).merged_labels()
        is_representative = np.zeros(len(tile), bool)
        counts = pa.nulls(len(tile), pa.list_(pa.int32()))
        if tile["is_split"][0].as_py():
            by_label = np.lexsort((doc_ids, labels))
            by_label = by_label[mark_run_starts(doc_ids[by_label])]
            starts, sizes = find_runs(mark_run_starts(labels[by_label]))
            is_representative[
                by_label[
                    concat_ranges(starts, np.minimum(sizes // 2, MAX_REPRESENTATIVES))
                ]
            ] = True
            # Among identical sets, only the first needs a count vector.
            vectors = to_list_array(count_vectors(sets, BOX_GROUPS).astype(np.int32))
            rows = np.arange(len(tile))
            counts = vectors.take(pa.array(rows, mask=sets.first_equal() != rows))
        passthrough = {
            name: tile[name] for name in ("doc_id", "family", "weight", "is_split")
        }
        return pa.table(
            {
                **passthrough,
                "label": labels,
                "is_envoy": is_representative,
                "n_shingles": sets.sizes,
                "counts": counts,
            }
        )

    def _connect_tiles(
        self, candidates: DataFrame, tile_results: DataFrame
    ) -> DataFrame:
        """Propagate the smallest `label` across tiles by joining representatives. Each round keeps at most half."""
        edges = tile_results.select("doc_id", "label")
        while not (
            representatives := tile_results.filter("is_envoy").select(
                "doc_id", "family"
            )
        ).isEmpty():
            tile_results = self._join_tiles(
                candidates.filter(build_bloom_filter(representatives)), representatives
            )
            edges = edges.union(tile_results.select("doc_id", "label"))
        return connected_components(edges).toDF("doc_id", "label")

    def _join_blocks(self, points: DataFrame, candidates: DataFrame) -> DataFrame:
        """Return the label pairs connected by matches across tiles."""
        block_bytes = self.tile_bytes // 2
        points = with_group_aggregates(
            points, ["label"], ["doc_id"], label_weight=(F.sum, "weight")
        )
        # Each large component is a cluster with dedicated blocks. The rest go in cluster (0, 0), which sorts first.
        is_large = F.col("label_weight") > block_bytes
        cluster_fields = (
            F.when(is_large, F.col(name)).otherwise(0).alias(name)
            for name in ("label_weight", "label")
        )
        points = points.withColumn("cluster", F.struct(*cluster_fields))
        assignments = with_running_totals(
            points,
            ["family", "cluster"],
            ["n_shingles", "doc_id"],
            {"end": F.col("weight")},
        )
        block = F.struct(
            "family", "cluster", F.ceil(F.col("end") / block_bytes).alias("number")
        )
        assignments = store(
            assignments.select(
                "doc_id", "label", "n_shingles", "counts", block.alias("block")
            )
        )

        pair_blocks = self._block_pairs(assignments).select(
            "pair", F.explode(F.array_distinct("pair")).alias("block")
        )
        texts = assignments.select("doc_id", "label", "block").join(
            candidates.select("doc_id", "text"), "doc_id"
        )
        texts_by_pair = (
            texts.join(store(pair_blocks), "block")
            .select("pair", "label", "text")
            .groupBy("pair")
        )
        return texts_by_pair.applyInArrow(
            lambda blocks: self._join_block_pair(blocks), "label bigint, merged bigint"
        )

    def _block_pairs(self, assignments: DataFrame) -> DataFrame:
        """Return each `pair` of a group's blocks whose bounding boxes allow a match, except within a large component."""
        boxes = assignments.groupBy("block").agg(
            F.min("n_shingles").alias("min_size"),
            F.max("n_shingles").alias("max_size"),
            F.expr(
                f"array({', '.join(f'max(counts[{group}])' for group in range(BOX_GROUPS))})"
            ).alias("corner"),
        )
        boxes = store(boxes.select("*", "block.family", "block.cluster"))
        # The largest cluster is never needed on the left side, so excluding it avoids self-joining its blocks.
        max_cluster = F.max("cluster").over(Window.partitionBy("family"))
        left_boxes = boxes.withColumn(
            "leads",
            _has_zero_label_weight(F.col("cluster")) | (F.col("cluster") < max_cluster),
        ).filter("leads")

        minima = F.zip_with(
            "a.corner",
            "b.corner",
            lambda left, right: F.least(left, right).cast("bigint"),
        )
        minima_sum = F.aggregate(
            minima, F.lit(0).cast("bigint"), lambda acc, x: acc + x
        )
        bound = F.least(minima_sum, "a.max_size", "b.max_size")
        return (
            left_boxes.alias("a")
            .join(boxes.alias("b"), "family")
            .filter(F.col("a.block") <= F.col("b.block"))
            .filter(
                _has_zero_label_weight(F.col("a.cluster"))
                | (F.col("a.cluster") != F.col("b.cluster"))
            )
            .filter(
                is_similar(
                    bound,
                    F.greatest(bound, "a.min_size"),
                    F.greatest(bound, "b.min_size"),
                    self._threshold,
                )
            )
            .select(F.array("a.block", "b.block").alias("pair"))
        )

    def _join_block_pair(self, blocks: pa.Table) -> pa.Table:
        labels = blocks["label"].to_numpy()
        merged = SelfJoin(
            ShingleSets.of(blocks["text"], self.shingle_words), self._threshold, labels
        ).merged_labels()
        changed = np.unique(np.column_stack([labels, merged])[labels != merged], axis=0)
        return pa.table({"label": changed[:, 0], "merged": changed[:, 1]})


def _has_zero_label_weight(cluster: Column) -> Column:
    return cluster["label_weight"] == 0
