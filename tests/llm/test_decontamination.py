import hashlib
import random
import re
from collections import defaultdict

import pyarrow.parquet as pq

from fitmill.frames import create_small_df
from fitmill.llm import jobs
from fitmill.llm.decontamination import (
    drop_contaminated,
    with_benchmark_hits,
    remove_benchmark_hits,
)
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def make_reference_scanner(items, window):
    """Build a brute-force n-gram scanner returning a text's word count, matched word positions and matched item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        for start in range(max(len(tokenize(text)) - window, 0) + 1):
            item_ids_by_ngram[tokenize(text)[start : start + window]].add(str(item_id))
    lengths = {len(ngram) for ngram in item_ids_by_ngram} - {0}

    def scan(text):
        words = tokenize(text)
        hit_positions = set()
        item_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    item_ids |= item_ids_by_ngram[words[start : start + length]]
        return len(words), sorted(hit_positions), sorted(item_ids)

    return scan


def test_contamination_counts_match_brute_force_scan(spark, corpus_dir, corpus):
    scan = make_reference_scanner(
        (
            row.values()
            for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
        ),
        10,
    )
    actual = {
        row.doc_id: row[1:6]
        for row in jobs.benchmark_contamination(spark, corpus_dir).collect()
    }
    for doc_id, text in corpus:
        n_words, hit_positions, item_ids = scan(text)
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert actual[doc_id] == (
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        )
    assert any(row[-1] for row in actual.values())


def test_spans_merge_across_benchmark_blocks_but_not_across_documents(spark):
    rng = random.Random(1)
    items = [
        (rng.randrange(12), " ".join(random_words(rng, rng.randrange(2, 8), 5)))
        for _ in range(14)
    ]
    items += [(20, None), (21, "X!"), (22, "two, WORDS")]
    texts = [
        ", ".join(random_words(rng, rng.randrange(30), 6)).upper() for _ in range(150)
    ] + EDGE_CASE_TEXTS * 2
    docs = make_documents(spark, ((rng.choice([None, 1, 2]), text) for text in texts))
    benchmark = create_small_df(spark, items, "item_id bigint, text string")
    annotated_rows = with_benchmark_hits(
        docs, benchmark, window=4, shard_bytes=500, block_bytes=100
    ).collect()
    scan = make_reference_scanner(items, 4)
    assert len(annotated_rows) == len(texts)
    for row in annotated_rows:
        hit_positions = [
            position
            for span in row.spans
            for position in range(span.first_word, span.end_word)
        ]
        assert (row.n_words, hit_positions, row.item_ids) == scan(
            row.text
        ) and row.n_hit == len(hit_positions)
        assert all(
            span.end_word < next_span.first_word
            for span, next_span in zip(row.spans, row.spans[1:])
        )


def test_removes_contaminated_spans_or_drops_documents(spark):
    docs = make_documents(
        spark,
        [(1, "Ünder 😀: The Answer, is 42! More."), (2, "the answer is"), (3, None)],
    )
    benchmark = create_small_df(
        spark, [(None, "the answer is 42")], "item_id string, text string"
    )
    annotated_df = with_benchmark_hits(docs, benchmark)
    cleaned = dict(
        annotated_df.select(
            "doc_id", remove_benchmark_hits(annotated_df.text, annotated_df.spans)
        ).collect()
    )
    assert cleaned == {1: "Ünder 😀: ! More.", 2: "the answer is", 3: None}
    assert sorted(drop_contaminated(docs, benchmark).collect()) == sorted(
        docs.filter("doc_id > 1").collect()
    )
    assert drop_contaminated(docs, benchmark.limit(0)).count() == 3
