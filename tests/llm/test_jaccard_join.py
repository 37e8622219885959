import random
from collections import Counter
from fractions import Fraction
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import DataFrameWriter

from fitmill.frames import create_small_df
from fitmill.llm import families, jobs
from fitmill.llm.components import connected_components
from fitmill.llm.jaccard_join import JaccardJoin
from fitmill.runtime import materialize
from tests.helpers import shuffled_columns
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
)


def reference_connected_components(edges):
    components = {}
    for src, dst in edges:
        merged = components.get(src, {src}) | components.get(dst, {dst})
        if len(merged) > len(components.get(src, ())):
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def brute_force_jaccard_clusters(rows, shingle_size, threshold_percent):
    shingle_sets = []
    for doc_id, text in rows:
        words = (text or "").encode().lower().split()
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        shingle_sets.append(
            (doc_id, {tuple(words[start : start + shingle_size]) for start in starts})
        )
    candidates = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    roots = reference_connected_components(
        (id_a, id_b)
        for (id_a, a), (id_b, b) in combinations(candidates, 2)
        if (100 + threshold_percent) * len(a & b)
        >= threshold_percent * (len(a) + len(b))
    )
    return Counter(
        (doc_id, len(shingles), roots.get(doc_id, doc_id))
        for doc_id, shingles in shingle_sets
    )


@pytest.fixture
def shuffles(monkeypatch):
    """Record the columns of each shuffle in the plans of DataFrames written to Parquet during the test."""
    recorded_shuffles = []
    original_parquet = DataFrameWriter.parquet

    def record_and_write(writer, path):
        recorded_shuffles.extend(shuffled_columns(writer._df))
        original_parquet(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", record_and_write)
    return recorded_shuffles


def test_connected_components_on_path_and_star_graphs(spark):
    rng = random.Random(1)
    path = rng.sample(range(100), 24)
    edges = [
        *zip(path, path[1:]),
        *((999, leaf) for leaf in range(200, 300)),
        (500, 500),
        (-3, 2**60),
        (2**60, -3),
    ]
    actual = connected_components(
        create_small_df(spark, edges, "a bigint, b bigint")
    ).collect()
    assert sorted(actual) == sorted(
        (node, root)
        for node, root in reference_connected_components(edges).items()
        if node != root
    )


def test_near_duplicate_groups_match_brute_force(spark, corpus_dir, corpus):
    assert Counter(
        map(tuple, jobs.near_duplicate_groups(spark, corpus_dir).collect())
    ) == brute_force_jaccard_clusters(corpus, 3, 90)


@pytest.mark.parametrize("n_words, percent", [(1, 50), (5, 80)])
def test_similarity_threshold_is_inclusive(spark, n_words, percent):
    rng, texts = random.Random(percent), []
    for n_shingles in range(1, 130):
        words = random_words(rng, n_shingles + n_words - 1)
        n_removed = n_shingles * (100 - percent) // 100 + (n_shingles % 3 == 0)
        texts += [" ".join(words), "\n".join(words[n_removed:]).upper()]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts)) + list(
        enumerate(EDGE_CASE_TEXTS * 2, 2**40)
    )
    rows += [(None, texts[50]), rows[60], (rows[70][0], texts[90])]
    actual = (
        JaccardJoin(n_words, percent / 100)
        .classify(make_documents(spark, rows))
        .collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_jaccard_clusters(
        rows, n_words, percent
    )


def test_texts_are_shuffled_once_without_a_broadcast(spark, as_on_a_cluster, shuffles):
    rng = random.Random(2)
    texts = [" ".join(random_words(rng, 40)) for _ in range(10)]
    rows = list(enumerate((texts + EDGE_CASE_TEXTS) * 2))
    # Rows that share an ID span several partitions and connect otherwise dissimilar texts.
    rows += [(-1, text) for text in texts[:6]] + [rows[7]] * 3 + [(None, texts[8])]
    actual = (
        JaccardJoin(3, 0.9).classify(materialize(make_documents(spark, rows))).collect()
    )
    assert Counter(map(tuple, actual)) == brute_force_jaccard_clusters(rows, 3, 90)
    assert sum("text" in columns for columns in shuffles) == 1


def test_long_documents_match_at_threshold_without_shuffling_keys_back(spark, shuffles):
    rng, texts = random.Random(3), []
    for n_words in (1500, 3000, 7000, 20_000):
        words = [f"{n_words}w{index}" for index in range(n_words)]
        texts += [
            words,
            *(
                rng.sample(words, n_words * 9 // 10 - n_below_threshold)
                for n_below_threshold in (0, 1)
            ),
        ]
    rows = list(enumerate(map(" ".join, texts)))
    actual = JaccardJoin(1, 0.9).classify(make_documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_clusters(rows, 1, 90)
    (return_shuffle_columns,) = (
        columns for columns in shuffles if "n_holders" in columns
    )
    assert "key" not in return_shuffle_columns


@pytest.mark.parametrize("n_words", [5, 200, 3001, 20_000])
def test_pruning_retains_required_number_of_signatures(n_words):
    threshold = Fraction(9, 10)
    text = " ".join(map(str, range(n_words)))
    signatures = families._compute_signatures(
        1, threshold, pa.record_batch({"doc_id": [1], "text": [text]})
    )
    n_emitted = len(signatures.pop("key"))
    assert signatures["spare_share"].max() <= np.iinfo(np.uint8).max
    edges = families._link_to_signature_owners(
        signatures | {"owner": np.arange(n_emitted), "n_holders": np.full(n_emitted, 2)}
    )
    n_required = (n_words // 9 + 1) * len(set(signatures["level"]))
    assert n_required <= len(edges) <= n_required + n_emitted // 128


def test_small_candidate_groups_share_tiles_without_merging(spark):
    n_tiles = spark.sparkContext.accumulator(0)
    n_cores = spark.sparkContext.defaultParallelism

    class TileCountingJoin(JaccardJoin):
        def _join_tile(self, tile):
            n_tiles.add(1)
            return super()._join_tile(tile)

    rng = random.Random(4)
    rows = list(
        enumerate([" ".join(random_words(rng, 30)) for _ in range(10 * n_cores)] * 2)
    )
    rows += [(doc_id, text) for doc_id, _ in rows for text in ("", None)]
    actual = TileCountingJoin(3, 0.9).classify(make_documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_clusters(rows, 3, 90)
    assert n_tiles.value <= 2 * n_cores


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, ""), (None, "no id"), (3, "all alone")]]
)
def test_corpus_without_near_duplicates(spark, rows):
    actual = JaccardJoin(3, 0.9).classify(make_documents(spark, rows)).collect()
    assert Counter(map(tuple, actual)) == brute_force_jaccard_clusters(rows, 3, 90)


def test_splitting_candidate_group_across_tiles_preserves_matches(spark):
    rng = random.Random(1)
    base = random_words(rng, 120)
    variant = replace_random_words(rng, base, 3)
    texts = [replace_random_words(rng, base, n % 2) for n in range(120)] + [
        replace_random_words(rng, variant, n % 2) for n in range(60)
    ]
    outliers = [replace_random_words(rng, base, 3) for _ in range(40)]
    texts += (
        outliers
        + [replace_random_words(rng, words, 1) for words in outliers[:20]]
        + [random_words(rng, 120) for _ in range(30)]
    )
    rows = list(zip(rng.sample(range(10**6), len(texts)), map(" ".join, texts)))
    docs = make_documents(spark, rows)
    deduplicated_df = JaccardJoin(
        3, 0.9, tile_bytes=60_000, keys_per_bucket=1000
    ).drop_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes
    assert sorted(row.doc_id for row in deduplicated_df.collect()) == sorted(
        {root for _, _, root in brute_force_jaccard_clusters(rows, 3, 90)}
    )
