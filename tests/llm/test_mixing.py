import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, strategies as st
from pyspark.sql import functions as F

from fitmill.llm import jobs
from fitmill.llm.mixing import Mix, allocate_capped_shares, sainte_lague
from tests.llm.corpus import make_documents


def reference_capped_targets(weights, caps, total):
    capped = np.zeros(len(weights), bool)
    while True:
        targets = np.where(
            capped,
            caps,
            (total - caps[capped].sum()) * weights / max(weights[~capped].sum(), 1e-9),
        )
        if (targets <= caps).all():
            return targets
        capped |= targets > caps


@given(
    st.lists(st.integers(0, 50), min_size=1, max_size=8).filter(any), st.integers(0, 60)
)
def test_sainte_lague_allocates_by_highest_quotient(weights, total):
    weights, allocations = np.array(weights), np.zeros(len(weights), int)
    for _ in range(total):
        allocations[np.argmax(weights / (2 * allocations + 1))] += 1
    assert sainte_lague(weights, total).tolist() == allocations.tolist()


@given(
    st.lists(st.tuples(st.integers(0, 5), st.integers(0, 100)), min_size=1, max_size=8),
    st.integers(0, 400),
)
def test_excess_over_cap_is_redistributed_by_weight(sources, total):
    weights, caps = np.array(sources, float).T
    assert allocate_capped_shares(weights, caps, total) == pytest.approx(
        reference_capped_targets(weights, caps, total)
    )


def test_source_mix_meets_target_word_counts(spark, corpus_dir, corpus):
    mix = jobs.source_mix(spark, corpus_dir).toPandas()
    assert dict(zip(mix.doc_id, mix["size"])) == {
        doc_id: len((text or "").encode().split()) for doc_id, text in corpus
    }
    assert mix.taken.between(0, 2 * mix["size"]).all()
    aggregations = {
        "size": "sum",
        "source_size": "max",
        "target": "max",
        "taken": "sum",
    }
    source_stats = mix.groupby("source", dropna=False).agg(aggregations)
    sizes = source_stats["size"].to_numpy()
    targets = reference_capped_targets(
        np.resize([5, 2, 1], len(sizes)), 2 * sizes, 1.5 * sizes.sum()
    )
    assert (
        source_stats.source_size.tolist() == sizes.tolist()
        and source_stats.target.tolist() == pytest.approx(targets)
    )
    assert source_stats.taken.tolist() == pytest.approx(targets, rel=0.002, abs=1)


@pytest.fixture
def sourced(spark):
    rng = random.Random(1)
    rows = (
        [(doc_id, "word " * rng.randrange(60)) for doc_id in range(300)]
        + [(7, "again again")] * 3
        + [(None, None)]
    )
    source = F.get(
        F.lit(["hot", "hot", "rare", None, "unlisted"]), F.expr("int(doc_id % 5)")
    )
    return make_documents(spark, rows).withColumn("source", source)


def test_every_shard_fills_its_quota_with_fixed_size_blocks(sourced):
    mix = Mix(
        {"hot": 1, "rare": 2, None: 1},
        max_repeats=4,
        max_block_words=16,
        min_blocks=1,
        shard_words=3000,
    )
    selection_df = mix.select(sourced)
    selected, segments = (
        df.toPandas().fillna({"source": ""})
        for df in (selection_df, mix.blocks(selection_df))
    )
    block_sizes = segments.groupby(["source", "shard", "block"]).n_words.sum()
    quotas = selected.groupby(["source", "shard"]).quota.max()
    assert selected.shard.nunique() > 2 and set(block_sizes) == {16}
    assert (
        block_sizes.groupby(["source", "shard"]).size().to_dict()
        == quotas[quotas > 0].to_dict()
    )
    words_per_doc = selected[selected.taken > 0].groupby("doc_id").taken.sum()
    assert segments.groupby("doc_id").n_words.sum().to_dict() == words_per_doc.to_dict()
    shares = selected.groupby("source").taken.sum() / selected["size"].sum()
    assert shares.to_dict() == pytest.approx(
        {"hot": 0.25, "rare": 0.5, "": 0.25, "unlisted": 0}, abs=0.005
    )


def test_document_sampling_depends_on_seed_not_partitioning(sourced):
    weights = {"hot": 1, "rare": 2}
    mixed = Mix(weights, 0.5, 2).apply(sourced.repartition(5))
    default_seed_counts, other_seed_counts = (
        Counter(
            dict(
                Mix(weights, 0.5, 2, seed=seed)
                .select(sourced)
                .groupBy("doc_id")
                .sum("n_copies")
                .collect()
            )
        )
        for seed in (Mix.seed, 1)
    )
    assert mixed.dtypes == sourced.dtypes
    assert (
        Counter(row.doc_id for row in mixed.collect())
        == default_seed_counts
        != other_seed_counts
    )
