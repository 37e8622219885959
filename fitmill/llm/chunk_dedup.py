"""Exact deduplication with content-defined chunking, using only built-in Spark functions.

Each text is split at content-defined boundaries. Every distinct chunk gets an id, verified against the chunk's bytes,
and a text's manifest (the `recipe` column) is its ordered list of chunk ids. Texts are equal if and only if their
manifests are. Chunks are shuffled once, after map-side deduplication; full texts are never shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, functions as F

from fitmill.frames import with_expensive_column
from fitmill.llm.columns import WHITESPACE_CHARS, let, total_bytes
from fitmill.operators.groups import with_group_aggregates
from fitmill.runtime import store

CHUNK_BYTES = 2048
MAX_BROADCAST_CHUNK_BYTES = 8 * 2**20

# Matches any whitespace run except a single space, which is already normalized.
_IRREGULAR_WHITESPACE_PATTERN = rf"[{WHITESPACE_CHARS}]{{2,}}+|[\x09-\x0D]"
# Defines candidate chunk boundaries: after a sentence, or after 256 characters with no sentence terminator.
_SENTENCE_PATTERN = r"[^.!?]{1,256}+[.!?]{0,256}+|[.!?]{1,256}+"


def normalise_whitespace(text: Column) -> Column:
    """Collapse each run of ASCII whitespace to a single space. Null becomes the empty string."""
    return F.regexp_replace(
        F.coalesce(text, F.lit("")), _IRREGULAR_WHITESPACE_PATTERN, " "
    )


def content_defined_chunks(text: Column, chunk_bytes: int = CHUNK_BYTES) -> Column:
    """Split `text` into chunks averaging `chunk_bytes` that concatenate back to the original text.

    Each sentence's hash determines whether it ends a chunk, so an edit only affects nearby chunks.
    """

    def build_chunks(sentences: Column) -> Column:
        def get_boundary(sentence: Column, index: Column) -> Column:
            is_boundary = F.pmod(F.xxhash64(sentence), chunk_bytes) < F.octet_length(
                sentence
            )
            return F.when(is_boundary | (index + 1 == F.size(sentences)), index + 1)

        def join_slice(start: Column, end: Column) -> Column:
            return F.concat_ws("", F.slice(sentences, start + 1, end - start))

        return let(
            F.filter(F.transform(sentences, get_boundary), lambda end: end.isNotNull()),
            lambda ends: F.transform(
                ends,
                lambda end, i: join_slice(
                    F.coalesce(F.get(ends, i - 1), F.lit(0)), end
                ),
            ),
        )

    return let(F.regexp_extract_all(text, F.lit(_SENTENCE_PATTERN), 0), build_chunks)


def build_chunk_manifests(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Return each row's `doc_id`, a unique `row_key`, and the `text_sha256` and `recipe` of its normalized text.

    `recipe` is the chunk manifest. Each chunk id consists of a `digest` and a `variant` that resolves hash collisions.
    """
    normalized_docs = with_expensive_column(
        docs.select("doc_id", "text"), "text", normalise_whitespace(F.col("text"))
    )
    chunked = store(
        normalized_docs.select(
            F.monotonically_increasing_id().alias("row_key"),
            "doc_id",
            F.sha2("text", 256).alias("text_sha256"),
            content_defined_chunks(F.col("text"), chunk_bytes).alias("chunks"),
        )
    )
    chunks = chunked.select(
        "row_key",
        "doc_id",
        "text_sha256",
        F.posexplode_outer("chunks").alias("place", "chunk"),
    )
    chunks = chunks.withColumn("digest", digest(F.col("chunk")))

    collisions = _find_digest_collisions(chunks)
    if total_bytes(collisions, "chunk") <= MAX_BROADCAST_CHUNK_BYTES:
        collisions = F.broadcast(collisions)
    chunk_id = F.struct("digest", F.coalesce("variant", F.lit(0)).alias("variant"))
    manifest_entry = F.when(
        F.col("place").isNotNull(), F.struct("place", chunk_id.alias("identifier"))
    )
    return (
        chunks.join(collisions, ["digest", "chunk"], "left")
        .groupBy("row_key", "doc_id", "text_sha256")
        .agg(F.sort_array(F.collect_list(manifest_entry))["identifier"].alias("recipe"))
    )


def _find_digest_collisions(chunks: DataFrame) -> DataFrame:
    """Find chunks that share a digest but differ in content, and assign each a `variant` number."""
    chunks_by_digest = chunks.groupBy("digest").agg(
        F.collect_set("chunk").alias("contents")
    )
    collisions = chunks_by_digest.filter(F.size("contents") > 1)
    return store(
        collisions.select(
            "digest", F.posexplode(F.sort_array("contents")).alias("variant", "chunk")
        )
    )


def find_exact_duplicates(
    docs: DataFrame,
    chunk_bytes: int = CHUNK_BYTES,
    digest: Callable[[Column], Column] = F.xxhash64,
) -> DataFrame:
    """Group documents whose texts are identical after whitespace normalization.

    Returns one row per input row: `doc_id`, `keep_id` (the group's smallest id), `group_size`, `kept`, `text_sha256`
    and `n_chunks`. Null and empty texts form one group. Exactly one row per group is marked `kept`, even if the input
    has duplicate rows. Null ids sort last.
    """
    groups = with_group_aggregates(
        store(build_chunk_manifests(docs, chunk_bytes, digest)),
        ["recipe"],
        ["row_key"],
        first=(
            F.min,
            F.struct(F.col("doc_id").isNull().alias("lacks_id"), "doc_id", "row_key"),
        ),
        group_size=(F.sum, F.lit(1)),
    )
    return groups.select(
        "doc_id",
        F.col("first.doc_id").alias("keep_id"),
        "group_size",
        (F.col("row_key") == F.col("first.row_key")).alias("kept"),
        "text_sha256",
        F.size("recipe").alias("n_chunks"),
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Drop all rows of any `doc_id` whose text duplicates that of a smaller id, leaving other rows unchanged."""
    duplicate_ids = (
        find_exact_duplicates(docs)
        .filter(F.col("doc_id") != F.col("keep_id"))
        .select("doc_id")
    )
    return docs.join(duplicate_ids, "doc_id", "left_anti").to(docs.schema)
