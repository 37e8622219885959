import random
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from fitmill.llm import jobs, jobs_sql
from fitmill.llm.chunk_dedup import (
    content_defined_chunks,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.helpers import assert_matches_sql
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents, random_words


def test_duplicate_groups_match_reference_sql(spark, corpus_dir):
    connection = duckdb.connect()
    connection.execute(
        f"CREATE VIEW documents AS FROM '{corpus_dir}/documents.parquet'"
    )
    assert_matches_sql(
        jobs.exact_duplicate_groups(spark, corpus_dir),
        connection,
        jobs_sql.EXACT_DUPLICATE_GROUPS,
    )


def test_chunking_is_lossless_and_stable_after_insertion(spark):
    base_text = ". ".join(random_words(random.Random(1), 2000))
    texts = [
        base_text,
        "A new start. " + base_text,
        "?" * 700,
        *filter(None, EDGE_CASE_TEXTS),
    ]
    docs = make_documents(spark, enumerate(texts))
    chunks = dict(
        docs.select("doc_id", content_defined_chunks(docs.text, 100)).collect()
    )
    assert ["".join(chunks[doc_id]) for doc_id in range(len(texts))] == texts
    assert (
        100 < len(chunks[0]) < 250 and chunks[1][-len(chunks[0]) + 2 :] == chunks[0][2:]
    )


def test_grouping_handles_hash_collisions_and_duplicate_rows(spark):
    rows = [
        (5, "ab.cd."),
        (1, "cd.ab."),
        (2, "ab.cd."),
        (2, "ab.cd."),
        (None, "cd.ab."),
    ]
    rows += [(3, "ab.ce."), (4, None), (6, "")]
    result_df = find_exact_duplicates(
        make_documents(spark, rows), chunk_bytes=1, digest=lambda chunk: F.lit(0)
    )
    assert Counter(
        map(
            tuple, result_df.select("doc_id", "keep_id", "group_size", "kept").collect()
        )
    ) == Counter(
        [
            (5, 2, 3, False),
            (2, 2, 3, True),
            (2, 2, 3, False),
            (1, 1, 2, True),
            (None, 1, 2, False),
        ]
        + [(3, 3, 1, True), (4, 4, 2, True), (6, 4, 2, False)]
    )


def test_deduplication_leaves_retained_rows_unchanged(spark):
    docs = make_documents(spark, [(2, "a\tb"), (1, "a \n b"), (3, " a b")])
    assert sorted(drop_exact_duplicates(docs).collect()) == sorted(
        docs.filter("doc_id != 2").collect()
    )
