"""Jobs that run each corpus operator on a directory of Parquet tables: `documents`, `labels`, `benchmark`, `pages`."""

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from fitmill import filesystem
from fitmill.llm.capture_index import CaptureIndex
from fitmill.llm.chunk_dedup import find_exact_duplicates
from fitmill.llm.columns import byte_count
from fitmill.llm.decontamination import with_benchmark_hits
from fitmill.llm.examples import is_held_out
from fitmill.llm.jaccard_join import JaccardJoin
from fitmill.llm.mixing import Mix, repeating_weights
from fitmill.llm.pii import DETECTORS, with_pii_redaction
from fitmill.llm.quality import OrdinalRegression
from fitmill.llm.sharding import SHARD_BYTES, Directory
from fitmill.llm.suffix_dedup import SuffixDedup
from fitmill.llm.toxicity import KneserNeyClassifier
from fitmill.llm.warc import WarcWriter, read_records
from fitmill.sources.outputs import Outputs

__all__ = [
    "exact_duplicate_groups",
    "source_mix",
    "hashed_shards",
    "benchmark_contamination",
    "toxicity_scores",
    "personal_data",
    "archived_pages",
    "repeated_passages",
    "quality_grades",
    "near_duplicate_groups",
]

MIN_BYTES_PER_CORE = 3 * 2**20
TRAINING_MIX = Mix(repeating_weights([5, 2, 1]), budget=1.5, max_repeats=2)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the named Parquet table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning small inputs to use all cores."""
    docs = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.get_size_bytes(spark, f"{data_dir}/documents.parquet")
        < n_cores * MIN_BYTES_PER_CORE
    )
    return docs.repartition(n_cores, "doc_id") if is_small else docs


def exact_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents with identical text after whitespace normalization, and keep the smallest id in each group."""
    return find_exact_duplicates(read_documents(spark, data_dir)).drop("n_chunks")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words sampled from each document for a training mix whose source weights cycle through 5, 2 and 1.

    The mix has 1.5 times the corpus word count and samples each word at most twice.
    """
    selection = TRAINING_MIX.select(read_documents(spark, data_dir))
    return selection.drop("draw", "end", "ring_size", "read_from", "read_to")


def hashed_shards(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Write the documents to size-bounded shards and return each document's shard assignment.

    Outputs: `shards` and their `directory`.
    """
    docs = read_table(spark, data_dir, "documents")
    shards = Directory.fit(docs, max_bytes).write(
        docs, Outputs(spark, output_dir).folder
    )
    return shards.select(
        "doc_id",
        "shard_id",
        "shard_prefix",
        "shard_depth",
        byte_count("text").alias("n_bytes"),
        "shard_bytes",
    )


def benchmark_contamination(
    spark: SparkSession, data_dir: str, *, window: int = 10
) -> DataFrame:
    """Count the words in each document that overlap a benchmark passage, and return the spans to remove."""
    annotated = with_benchmark_hits(
        read_documents(spark, data_dir),
        read_table(spark, data_dir, "benchmark"),
        window,
    )
    return annotated.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        _format_spans(F.col("spans"), "start", "end").alias("byte_spans"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on all labels except the held-out 20%."""
    docs = read_documents(spark, data_dir)
    scored = (
        KneserNeyClassifier()
        .fit(docs, _read_training_labels(spark, data_dir), "toxic")
        .transform(docs)
    )
    return scored.select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        _predict_label("score"),
        "evidence",
    )


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the PII spans in each document.

    Spans of addresses, card numbers and phone numbers are reported regardless of context, and also counted and hashed.
    """
    always_reported = [
        detector.kind for detector in DETECTORS if detector.always_report
    ]

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    return with_pii_redaction(read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in always_reported
        ),
        F.sha2(
            _format_spans(filter_spans(*always_reported), "kind", "start", "end"), 256
        ).alias("base_sha256"),
        _format_spans(F.col("spans"), "kind", "start", "end").alias("spans"),
        F.array_max("spans.score").alias("max_score"),
    )


def archived_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the pages to WARC files, index them, and verify both by reading every page back through the index.

    Outputs: `archives` and `index`.
    """
    pages = read_table(spark, data_dir, "pages")
    outputs = Outputs(spark, output_dir)
    index = CaptureIndex.build(
        WarcWriter().write(pages, outputs.path("archives")), outputs.path("index")
    )
    return read_records(index.captures_of(pages), outputs.path("archives")).select(
        "page_id",
        byte_count("payload").alias("payload_bytes"),
        "payload_digest",
        "record_type",
        "refers_to",
        "url",
    )


def repeated_passages(
    spark: SparkSession, data_dir: str, *, window: int = 50
) -> DataFrame:
    """Remove passages that also occur in a document with a smaller id, and summarize the result per document."""
    n_removed = F.aggregate(
        "spans",
        F.lit(0).cast("bigint"),
        lambda acc, span: acc + span["end"] - span["start"],
    )
    return (
        SuffixDedup(window)
        .apply(read_documents(spark, data_dir))
        .select(
            "doc_id",
            (byte_count("kept") + n_removed).alias("n_bytes"),
            n_removed.alias("n_removed"),
            F.size("spans").cast("bigint").alias("n_spans"),
            F.sha2("kept", 256).alias("kept_sha256"),
        )
    )


def quality_grades(
    spark: SparkSession, data_dir: str, *, n_grades: int = 2, min_grade: int = 1
) -> DataFrame:
    """Predict each document's quality grade, training on all ratings except the held-out 20%.

    `score` is the probability of a grade of at least `min_grade`, and a document is `kept` if `score` is at least 0.5.
    """
    docs = read_documents(spark, data_dir)
    model = OrdinalRegression(n_grades).fit(
        docs, _read_training_labels(spark, data_dir), "quality"
    )
    return model.transform(docs, min_grade).select(
        "doc_id",
        is_held_out().alias("held_out"),
        F.col("tail_probability").alias("score"),
        _predict_label("tail_probability"),
        "expected_grade",
        (F.col("tail_probability") >= 0.5).alias("kept"),
    )


def near_duplicate_groups(
    spark: SparkSession,
    data_dir: str,
    *,
    shingle_words: int = 3,
    threshold: float = 0.9,
) -> DataFrame:
    """Group near duplicates into connected components by the Jaccard similarity of their word shingles."""
    return JaccardJoin(shingle_words, threshold).classify(
        read_documents(spark, data_dir)
    )


def _read_training_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").filter(~is_held_out())


def _predict_label(probability_col: str) -> Column:
    return (F.col(probability_col) >= 0.5).cast("int").alias("predicted")


def _format_spans(spans: Column, *fields: str) -> Column:
    return F.array_join(
        F.transform(
            spans, lambda span: F.concat_ws(":", *(span[name] for name in fields))
        ),
        ",",
    )
