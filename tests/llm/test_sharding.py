import random
from collections import Counter
from itertools import pairwise

from fitmill.llm import jobs
from fitmill.llm.columns import byte_count
from fitmill.llm.sharding import HASH_BITS, Directory, document_hash
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents


def split_recursively(entries, max_bytes, prefix=""):
    total_bytes = sum(n_bytes for _, n_bytes in entries)
    if total_bytes <= max_bytes or len({bits for bits, _ in entries}) == 1:
        return {bits: (prefix, total_bytes) for bits, _ in entries}
    children = (
        split_recursively(
            [e for e in entries if e[0][len(prefix)] == bit], max_bytes, prefix + bit
        )
        for bit in "01"
    )
    return next(children) | next(children)


def test_only_oversized_shards_split(spark, monkeypatch):
    monkeypatch.setattr("fitmill.llm.sharding.MAX_SLOT_BITS", 4)
    rng = random.Random(1)
    rows = [(doc_id, "é" * rng.randrange(100)) for doc_id in range(400)] + list(
        enumerate(EDGE_CASE_TEXTS, -7)
    )
    docs = make_documents(
        spark, rows + [(None, "no id"), (None, None), (5, "same id"), (5, "same id")]
    )
    assigned = Directory.fit(docs, 2000).assign(docs)
    actual = assigned.select(
        document_hash(), byte_count("text"), "shard_prefix", "shard_bytes"
    ).collect()
    entries = [(f"{row[0]:0{HASH_BITS}b}", row[1]) for row in actual]
    assert len(actual) == docs.count()
    assert {
        bits: row[2:] for (bits, _), row in zip(entries, actual)
    } == split_recursively(entries, 2000)


def test_growing_saved_directory_splits_only_oversized_shards(spark, output_dir):
    docs = make_documents(spark, ((doc_id, "x" * 100) for doc_id in range(330)))
    initial_docs = docs.where("doc_id < 280")
    before = {
        row.doc_id: row.shard_prefix
        for row in Directory.fit(initial_docs, 2000)
        .write(initial_docs, output_dir)
        .collect()
    }
    directory = Directory.load(spark, output_dir)
    docs_per_shard = Counter(
        row.shard_prefix for row in directory.assign(docs).collect()
    )
    after = {
        row.doc_id: row.shard_prefix
        for row in directory.grow(docs).assign(docs).collect()
    }
    assert max(Counter(after.values()).values()) <= 20 < max(docs_per_shard.values())
    assert all(after[doc_id].startswith(prefix) for doc_id, prefix in before.items())
    assert all(
        (after[doc_id] == prefix) == (docs_per_shard[prefix] <= 20)
        for doc_id, prefix in before.items()
    )


def test_writes_all_documents_with_one_file_per_shard(
    spark, corpus_dir, corpus, output_dir
):
    assignments = jobs.hashed_shards(
        spark, corpus_dir, output_dir, max_bytes=100_000
    ).toPandas()
    shards = spark.read.parquet(f"{output_dir}/shards")
    assert Counter(map(tuple, shards.select("doc_id", "text").collect())) == Counter(
        corpus
    )
    assert len(shards.inputFiles()) == assignments.shard_id.nunique() > 4
    assert (
        assignments.groupby("shard_id")
        .n_bytes.transform("sum")
        .eq(assignments.shard_bytes)
        .all()
    )
    assert assignments.shard_bytes.max() <= 100_000


def test_skewed_doc_ids_are_split_to_fit_shard_size_limit(
    spark, output_dir, as_on_a_cluster
):
    rng = random.Random(1)
    rows = (
        [(doc_id, "x" * 50) for doc_id in range(300)]
        + [(7, "copy" * 10)] * 300
        + [(None, "no id" * 9)] * 200
    )
    rows += [(9, "é" * rng.randrange(1000)) for _ in range(40)] + [
        (9, text) for text in EDGE_CASE_TEXTS
    ]
    docs = make_documents(spark, rows)
    written = (
        Directory.fit(docs, 2000)
        .write(docs, output_dir)
        .withColumn("n_bytes", byte_count("text"))
    )
    assert Counter(map(tuple, written.select("doc_id", "text").collect())) == Counter(
        rows
    )
    shards = (
        written.toPandas()
        .groupby(["shard_prefix", "shard_depth", "shard_id", "shard_bytes"])
        .n_bytes
    )
    for (prefix, depth, shard_id, n_bytes), sizes in shards:
        assert (len(prefix), int(f"1{prefix}", 2), sizes.sum()) == (
            depth,
            shard_id,
            n_bytes,
        )
        assert n_bytes <= 2000 or len(sizes) == 1
    assert not any(
        key[0].startswith(prev_key[0])
        for prev_key, key in pairwise(sorted(shards.groups))
    )
