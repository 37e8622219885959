import shutil
import zlib
from collections import Counter
from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from fitmill.llm import jobs
from fitmill.runtime import store
from tests.helpers import lose_executor_state
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents
from tests.llm.test_decontamination import make_reference_scanner
from tests.llm.test_jaccard_join import brute_force_jaccard_clusters


@pytest.fixture(scope="module")
def empty_corpus_dir(corpus_dir, tmp_path_factory):
    empty_dir = tmp_path_factory.mktemp("no_corpus")
    for path in Path(corpus_dir).iterdir():
        pq.write_table(pq.read_schema(path).empty_table(), empty_dir / path.name)
    return str(empty_dir)


@pytest.mark.parametrize(
    "job", [*(getattr(jobs, name) for name in jobs.__all__), corpus_pipeline.run]
)
def test_empty_input_returns_empty_output(spark, empty_corpus_dir, job):
    assert job(spark, empty_corpus_dir).collect() == []


@pytest.mark.parametrize(
    "job, label, accuracy",
    [(jobs.toxicity_scores, "toxic", 0.95), (jobs.quality_grades, "quality", 0.98)],
)
def test_predicts_held_out_labels_without_leakage(
    spark, sample_dir, tmp_path, job, label, accuracy
):
    source_dir = sample_dir.parent / "sf0.01"
    labels = pd.read_parquet(source_dir / "labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 0
    )
    shutil.copy(source_dir / "documents.parquet", tmp_path)
    labels.assign(
        **{label: labels[label].mask(held_out, 1 - labels[label])}
    ).to_parquet(tmp_path / "labels.parquet")
    scored = labels.merge(job(spark, str(tmp_path)).toPandas())
    assert (
        scored.held_out.equals(held_out)
        and scored.predicted.eq(scored.score >= 0.5).all()
    )
    assert scored.predicted.eq(scored[label])[held_out].mean() >= accuracy


def test_each_pipeline_stage_produces_expected_output(spark, corpus_dir):
    docs = jobs.read_documents(spark, corpus_dir)
    input_dtypes, stage_outputs = docs.dtypes, []
    for _, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = store(stage(spark, docs, corpus_dir))
        stage_outputs.append([(row.doc_id, row.text) for row in docs.collect()])
    filtered, deduped, decontaminated, mixed, sharded = stage_outputs

    labels = pd.read_parquet(f"{corpus_dir}/labels.parquet").dropna()
    assert labels.doc_id.isin(dict(filtered)).eq(labels.quality == 1).mean() > 0.97
    assert (
        set(dict(deduped))
        == {root for _, _, root in brute_force_jaccard_clusters(filtered, 5, 80)}
        != set(dict(filtered))
    )
    scan = make_reference_scanner(
        (
            row.values()
            for row in pq.read_table(f"{corpus_dir}/benchmark.parquet").to_pylist()
        ),
        10,
    )
    assert (
        set(decontaminated)
        == {row for row in deduped if not scan(row[1])[1]}
        != set(deduped)
    )
    n_mixed_words, n_input_words = (
        sum(len((text or "").split()) for _, text in rows)
        for rows in (mixed, decontaminated)
    )
    assert set(mixed) <= set(decontaminated) and max(Counter(mixed).values()) == 2
    assert n_mixed_words == pytest.approx(1.5 * n_input_words, rel=0.05)
    assert Counter(sharded) == Counter(mixed) and "shard_id" in docs.columns


def test_every_stage_handles_edge_case_rows_and_columns(spark, corpus_dir):
    rows = [*enumerate(EDGE_CASE_TEXTS * 2), (None, "no id"), (None, None)] * 2
    docs = make_documents(spark, rows).withColumn(
        "source", F.when(F.col("doc_id") > 3, "web")
    )
    stage_outputs = {
        name: stage(spark, docs, corpus_dir) for name, stage in corpus_pipeline.STAGES
    }
    id_counts = {
        name: Counter(row.doc_id for row in df.collect())
        for name, df in stage_outputs.items()
    }
    assert all(
        df.dtypes == docs.dtypes
        for name, df in stage_outputs.items()
        if name != "sharding"
    )
    assert (
        id_counts["decontamination"]
        == id_counts["sharding"]
        == Counter(doc_id for doc_id, _ in rows)
        >= id_counts["quality"]
    )
    assert id_counts["sharding"] - id_counts["near_duplicates"] == dict.fromkeys(
        [10, 11, 12, 13], 2
    )
    assert (
        set(id_counts["mixing"]) <= {None, 3, 4, 5, 6, 10, 11, 12, 13}
        and max(id_counts["mixing"].values()) == 4
    )


@pytest.mark.parametrize(
    "job", [jobs.exact_duplicate_groups, jobs.source_mix, jobs.near_duplicate_groups]
)
def test_results_are_unchanged_after_executor_state_loss(spark, corpus_dir, job):
    result = job(spark, corpus_dir)
    before = sorted(result.collect())
    lose_executor_state(spark)
    assert sorted(result.collect()) == before
