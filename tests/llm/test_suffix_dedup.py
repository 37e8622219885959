import hashlib
import random
from collections import Counter

import numpy as np
import pytest

from fitmill.llm import jobs
from fitmill.llm.suffix_dedup import SuffixDedup
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents,
    replace_random_words,
    random_words,
)


def reference_dedup(rows, window):
    """Yield (doc_id, original bytes, deduplicated bytes, removed span count) for each row."""
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    min_id_by_window = {}
    for doc_id, text in sorted(row for row in rows if row[0] is not None):
        for start in range(len(text) - window + 1):
            min_id_by_window.setdefault(text[start : start + window], doc_id)
    for doc_id, text in rows:
        removed = np.zeros(len(text), bool)
        for start in range(len(text) - window + 1):
            if (
                doc_id is not None
                and min_id_by_window[text[start : start + window]] < doc_id
            ):
                removed[start : start + window] = True
        yield doc_id, text, np.frombuffer(text, np.uint8)[~removed].tobytes(), (
            np.diff(removed, prepend=0) == 1
        ).sum()


def assert_matches_reference(spark, dedup, rows):
    results = dedup.apply(make_documents(spark, rows)).collect()
    actual = Counter((row.doc_id, bytes(row.kept), len(row.spans)) for row in results)
    assert actual == Counter(
        (doc_id, deduped, n)
        for doc_id, _, deduped, n in reference_dedup(rows, dedup.window)
    )


def test_corpus_dedup_matches_brute_force_reference(spark, corpus_dir, corpus):
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduped),
            n_spans,
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, deduped, n_spans in reference_dedup(corpus, 50)
    ]
    assert sorted(jobs.repeated_passages(spark, corpus_dir).collect()) == sorted(
        expected
    )


@pytest.mark.parametrize("window", [8, 13, 50])
def test_removes_duplicates_of_exactly_window_length(spark, window):
    rng = random.Random(window)
    passage = "".join(rng.choices("abcdefgh", k=200))
    rows = [(-5, passage)] + [
        (n, f"é{n}{passage[n : n + window - n % 2]}{n}") for n in range(100)
    ]
    rows += [
        (rng.randrange(100, 140), "".join(rng.choices("xy", k=rng.randrange(90))))
        for _ in range(80)
    ]
    rows += [
        (None, passage),
        (-5, passage),
        (2**62, passage),
        *enumerate(EDGE_CASE_TEXTS * 2, 200),
    ]
    assert_matches_reference(spark, SuffixDedup(window), rows)


def test_frequent_passages_are_split_across_buckets_and_levels(spark):
    rng = random.Random(1)
    shared_words = random_words(rng, 30)
    template_words = random_words(rng, 80)
    texts = [
        " ".join(random_words(rng, 5) + shared_words + random_words(rng, 5))
        for _ in range(200)
    ]
    texts += [
        " ".join(replace_random_words(rng, template_words, n % 3)) for n in range(200)
    ] + ["ab" * 3000] * 2
    rows = list(zip(rng.sample(range(10**12), len(texts)), texts))
    assert_matches_reference(
        spark, SuffixDedup(bucket_bytes=30_000, keys_per_bucket=1000), rows
    )


def test_large_document_is_not_copied_per_chunk(spark):
    text = random.Random(1).randbytes(5_000_000).hex()
    results = (
        SuffixDedup()
        .apply(make_documents(spark, [(2, text), (1, text[1000:500_000])]))
        .select("doc_id", "spans")
    )
    assert dict(results.collect()) == {1: [], 2: [(1000, 500_000)]}
