"""A two-level index for looking up web archive captures by URL.

Captures are sorted by a SURT-style key (host reversed), so a site's pages and subdomains are adjacent, and stored as
lines in independently compressed blocks. A sparse index, the directory, holds each block's first key. A lookup
binary-searches the directory, fetches the candidate blocks with range reads, and binary-searches their lines.
"""

import math
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import batched, chain

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession, functions as F
from pyspark.sql.types import StructType

from fitmill import filesystem
from fitmill.llm import task_files
from fitmill.llm.columns import let
from fitmill.runtime import store

LINES_PER_BLOCK = 1000
# The block size grows as needed to limit the block count, so the directory is always small enough to broadcast.
MAX_BLOCKS = 200_000
MAX_DIRECTORY_KEY_LENGTH = 256

# Lines have the form "<key> <json>", and keys contain no characters at or below U+0020. Appending one of these
# suffixes to a key therefore gives the exclusive upper bound for an exact-match or prefix range scan.
_AFTER_EQUAL = "!"
_AFTER_PREFIX = chr(0x10FFFF) * 2
_URL_PATTERN = (
    r"(?s)^(?:[a-z][a-z0-9+.-]*+://)?+(?:[^/?#@]*+@)?+(?:www[0-9]*+\.)?+"  # Dropped: scheme, user and www.
    r"(\[[^]/?#]*+]|[^/?#:]*+)([^/?#]*+)/?([^?#]*+)\??([^#]*+)"  # Host, port, path and query.
)
_DIRECTORY_SCHEMA = "first_key string, file string, offset bigint, length bigint"


def url_key(url: Column) -> Column:
    """A URL's canonical key: `https://www.Blog.Example.org:443/a/?y=2&x=1#top` gives `org,example,blog)/a?x=1&y=2`.

    Any string has a key. Null has that of the empty string.
    """

    def build_key(clean_url: Column) -> Column:
        host, port, path, query = (
            F.regexp_extract(clean_url, _URL_PATTERN, group) for group in range(1, 5)
        )
        sorted_query = F.nullif(
            F.array_join(F.sort_array(F.split(query, "&")), "&"), F.lit("")
        )
        site = F.concat(
            F.array_join(F.reverse(F.split(host, r"\.")), ","),
            F.regexp_replace(port, "^:(?:80|443)$", ""),
        )
        return F.concat_ws(
            "?", F.concat(site, F.lit(")/"), F.rtrim(path, F.lit("/"))), sorted_query
        )

    escaped_url = F.regexp_replace(
        F.lower(F.trim(F.coalesce(url, F.lit("")))), r"[\x00-\x20]", "%20"
    )
    return let(escaped_url, build_key)


@dataclass(frozen=True)
class CaptureIndex:
    """A URL index of web archive captures, stored in `folder`."""

    spark: SparkSession
    folder: str

    @classmethod
    def build(
        cls, captures: DataFrame, folder: str, lines_per_block: int = LINES_PER_BLOCK
    ) -> "CaptureIndex":
        """Index `captures` by `url` and write the index to a new folder.

        Sorting by the whole line lets a hot URL span several partitions, which avoids skew.
        """
        spark = captures.sparkSession
        filesystem.write_json(
            spark, f"{folder}/schema.json", captures.schema.jsonValue()
        )
        lines = store(
            captures.select(
                F.concat_ws(" ", url_key(F.col("url")), F.to_json(F.struct("*"))).alias(
                    "line"
                )
            )
        )
        uri = filesystem.qualify_path(spark, folder)
        block_size = max(lines_per_block, math.ceil(lines.count() / MAX_BLOCKS))

        def write_blocks(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            file_name = f"blocks/lines-{TaskContext.get().partitionId():08d}.cdxj.gz"
            entries = []
            with task_files.create(f"{uri}/{file_name}") as stream:
                for block in batched(
                    chain.from_iterable(batch["line"].to_pylist() for batch in batches),
                    block_size,
                ):
                    first_key = block[0].partition(" ")[0][:MAX_DIRECTORY_KEY_LENGTH]
                    byte_range = task_files.append_member(
                        stream, "\n".join([*block, ""]).encode()
                    )
                    entries.append(
                        {"first_key": first_key, "file": file_name, **byte_range}
                    )
            if entries:
                yield pa.RecordBatch.from_pylist(entries)

        lines.orderBy("line").mapInArrow(write_blocks, _DIRECTORY_SCHEMA).write.parquet(
            f"{folder}/directory"
        )
        return cls(spark, folder)

    def captures_of(self, urls: DataFrame) -> DataFrame:
        """Look up captures by the canonical key of each `url`. Each matching capture is returned once."""
        return self._between(
            urls.select(url_key(F.col("url")).alias("low")), _AFTER_EQUAL
        )

    def captures_under(self, prefixes: DataFrame) -> DataFrame:
        """Return the captures matching each distinct key `prefix`, e.g. `org,example,` for a site's subdomains."""
        return self._between(
            prefixes.select(F.col("prefix").alias("low")).dropna(), _AFTER_PREFIX
        )

    def _between(self, keys: DataFrame, upper_suffix: str) -> DataFrame:
        """Return the captures whose lines sort within `[low, low + upper_suffix)` for each distinct key `low`."""
        uri = filesystem.qualify_path(self.spark, self.folder)
        blocks = (
            self.spark.read.schema(_DIRECTORY_SCHEMA)
            .parquet(f"{self.folder}/directory")
            .toArrow()
        )
        blocks = blocks.sort_by([("file", "ascending"), ("offset", "ascending")])
        directory = self.spark.sparkContext.broadcast(blocks.to_pydict())

        def find_blocks(lower_bounds: pa.Array) -> pa.Array:
            first_keys = directory.value["first_key"]
            block_ranges = []
            for low in lower_bounds.to_pylist():
                start = bisect_left(first_keys, low[:MAX_DIRECTORY_KEY_LENGTH])
                end = bisect_right(
                    first_keys, (low + upper_suffix)[:MAX_DIRECTORY_KEY_LENGTH]
                )
                block_ranges.append(range(max(start - 1, 0), end))
            return pa.array(map(list, block_ranges), pa.list_(pa.int32()))

        def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            lines = None
            for batch in batches:
                lines = lines or _read_block(
                    uri, directory.value, batch["block"][0].as_py()
                )
                lower_bounds = batch["low"].to_pylist()
                spans = (
                    slice(
                        bisect_left(lines, low), bisect_left(lines, low + upper_suffix)
                    )
                    for low in lower_bounds
                )
                records = [
                    line.partition(" ")[2] for span in spans for line in lines[span]
                ]
                yield pa.record_batch({"json": pa.array(records, pa.string())})

        find_blocks_udf = F.arrow_udf(find_blocks, "array<int>").asNondeterministic()
        lookups = keys.distinct().withColumn("blocks", find_blocks_udf("low"))
        lookups = lookups.select("low", F.explode("blocks").alias("block"))
        matches = task_files.group_reads(lookups, "block").applyInArrow(
            search_block, "json string"
        )
        schema = StructType.fromJson(
            filesystem.read_json(self.spark, f"{self.folder}/schema.json")
        )
        return matches.select(F.inline(F.array(F.from_json("json", schema))))


def _read_block(uri: str, directory: dict[str, list], block_id: int) -> list[str]:
    with task_files.open_random_access(f"{uri}/{directory['file'][block_id]}") as file:
        content = task_files.read_member(
            file, directory["offset"][block_id], directory["length"][block_id]
        )
    return content.decode().split("\n")[:-1]
