"""Corpus preparation pipeline: quality filtering, deduplication, decontamination, source mixing and sharding.

Each stage takes the previous stage's output and a data directory containing the `documents`, `labels` and
`benchmark` tables. Each result is materialized as Parquet in shared storage before the next stage starts.
"""

from pyspark.sql import DataFrame, SparkSession

from fitmill.llm.decontamination import drop_contaminated
from fitmill.llm.jaccard_join import JaccardJoin
from fitmill.llm.jobs import TRAINING_MIX, read_documents, read_table
from fitmill.llm.quality import OrdinalRegression
from fitmill.llm.sharding import Directory
from fitmill.runtime import store


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Fit a model on the quality labels in `sf_dir` and drop documents predicted to be low quality."""
    model = OrdinalRegression().fit(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "labels"), "quality"
    )
    return model.select(docs)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (Jaccard similarity >= 0.8 on five-word shingles)."""
    return JaccardJoin(shingle_words=5, threshold=0.8).drop_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item or contain a shorter item in full."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample whole documents to match the target source weights."""
    return TRAINING_MIX.apply(docs)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document to a shard and cluster the rows by shard."""
    return Directory.fit(docs).arrange(docs)


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all pipeline stages on the documents in `sf_dir`."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        docs = store(stage(spark, docs, sf_dir))
    return docs
