"""Write web pages to WARC 1.1 archives with deduplicated payloads, and read records back by byte range.

Both writing and scanning archives return captures, which a `CaptureIndex` makes searchable by URL.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Iterator, Mapping
from contextlib import ExitStack
from dataclasses import dataclass
from datetime import UTC, datetime
from functools import lru_cache
from itertools import batched

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from fitmill import filesystem
from fitmill.llm import task_files
from fitmill.operators.groups import aggregates_per_part, with_group_aggregates
from fitmill.runtime import bucket_count, group_by_bucket, store

RESPONSE, REVISIT = "response", "revisit"
UNKNOWN_URL = "about:blank"
RECORDS_PER_BATCH = 256
# Standard WARC profile for a revisit whose payload is identical to that of an earlier record.
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_LINE_END = "\r\n"
_BLANK_LINE = b"\r\n\r\n"
# Some servers end their header lines without a carriage return.
_END_OF_HTTP_HEAD = re.compile(rb"\n\r?\n|\Z")
_BASE32_SHA1 = re.compile("SHA-?1:([A-Z2-7]{32})")
_CAPTURE_SCHEMA = (
    "page_id bigint, url string, captured_at string, record_type string, payload_digest string, content_key string, "
    "location struct<file: string, offset: bigint, length: bigint>"
)
_RECORD_SCHEMA = (
    "page_id bigint, url string, captured_at string, record_type string, refers_to bigint, payload_digest string, "
    "payload binary"
)


def base32_sha1(content: bytes) -> str:
    """Return the base32 SHA-1 digest used in WARC headers, without the algorithm prefix."""
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def format_message(
    start_line: str, headers: Mapping[str, object], body: bytes = b""
) -> bytes:
    """Serialise a WARC or HTTP message, omitting headers whose value is None."""
    lines = [
        start_line,
        *(f"{name}: {value}" for name, value in headers.items() if value is not None),
    ]
    return _LINE_END.join(lines).encode() + _BLANK_LINE + body


def parse_record(record: bytes) -> tuple[dict[str, str], bytes]:
    """Parse a WARC record into its headers, with lowercased names, and its raw payload, without HTTP headers."""
    header_bytes, _, body = record.partition(_BLANK_LINE)
    fields = (
        line.partition(":")
        for line in header_bytes.decode(errors="replace").split(_LINE_END)[1:]
    )
    headers = {name.lower(): value.strip(" \t") for name, _, value in fields}
    length = int(headers["content-length"])
    if len(body) < length or body[length:].strip():
        raise ValueError(
            f"Record {headers.get('warc-record-id')} does not fill exactly one gzip member"
        )
    is_http = headers.get("content-type", "").startswith("application/http")
    return (
        headers,
        body[
            _END_OF_HTTP_HEAD.search(body, 0, length).end() if is_http else 0 : length
        ],
    )


def format_record(headers: Mapping[str, object], block: bytes) -> bytes:
    """Serialise a WARC record, adding the block digest and content length headers."""
    all_headers = {
        **headers,
        "WARC-Block-Digest": f"sha1:{base32_sha1(block)}",
        "Content-Length": len(block),
    }
    return format_message("WARC/1.1", all_headers, block) + _BLANK_LINE


def target_uri(url: str | None) -> str:
    """Percent-encode spaces and control characters so that the URL is safe to use in a header."""
    return re.sub(
        r"[\x00-\x20\x7f]", lambda match: f"%{ord(match[0]):02X}", url or UNKNOWN_URL
    )


@dataclass(frozen=True)
class WarcWriter:
    """Writes pages with `page_id`, `url` and `html` columns to WARC archives.

    Among pages with identical payloads, including duplicate rows, the one with the smallest ID becomes a response and
    the rest become revisits. Null html is an empty payload, a null URL becomes `UNKNOWN_URL`, and null IDs sort last.

    Attributes:
        captured_at: Timestamp of all records. Defaults to the time of writing.
        min_revisit_bytes: Minimum payload size to deduplicate. Smaller payloads are always stored as responses.
        archive_bytes: Target uncompressed size per archive, and therefore per task.
    """

    captured_at: datetime | None = None
    min_revisit_bytes: int = 0
    archive_bytes: int = 2**24

    def write(self, pages: DataFrame, output_dir: str) -> DataFrame:
        """Write `.warc.gz` files to a new directory and return one capture per page.

        A capture has the record's `location` and a `payload_location`, which for a revisit points to its response.
        Payloads are shuffled once. An archive's bytes depend only on its pages, so task retries are idempotent.
        """
        spark = pages.sparkSession
        if filesystem.children(spark, output_dir):
            raise FileExistsError(f"{output_dir} is not empty")
        payload = F.coalesce(F.col("html").cast("string"), F.lit("")).cast("binary")
        url = F.make_valid_utf8("url").alias("url")
        pages = pages.select(
            F.col("page_id").cast("bigint"), url, payload.alias("payload")
        )
        pages = pages.withColumn("content_key", F.sha2("payload", 256))
        page_metadata = store(
            pages.withColumn("n_bytes", F.length("payload")).drop("payload")
        )

        # A record's headers take about a kilobyte.
        n_bytes = (
            page_metadata.agg(F.sum(F.col("n_bytes").cast("bigint") + 1024)).first()[0]
            or 0
        )
        n_archives = bucket_count(spark, n_bytes, self.archive_bytes)
        archive_id = F.pmod(F.xxhash64("page_id", "url", "content_key"), n_archives)
        originals = aggregates_per_part(
            page_metadata.where(F.col("n_bytes") >= self.min_revisit_bytes).withColumn(
                "archive", archive_id
            ),
            ["content_key"],
            "archive",
            original=(
                F.min,
                F.struct(F.col("page_id").isNull().alias("lacks_id"), "page_id", "url"),
            ),
            n_copies=(F.sum, F.lit(1)),
        ).where("n_copies > 1")

        base_uri = filesystem.qualify_path(spark, output_dir)
        date = (
            (self.captured_at or datetime.now(UTC))
            .astimezone(UTC)
            .strftime("%Y-%m-%dT%H:%M:%SZ")
        )
        schema = to_arrow_schema(StructType.fromDDL(_CAPTURE_SCHEMA))

        def write_archive(
            archive_pages: pa.Table, duplicate_groups: pa.Table
        ) -> pa.Table:
            return pa.Table.from_pylist(
                list(_write_archive(base_uri, date, archive_pages, duplicate_groups)),
                schema,
            )

        grouped_pages = group_by_bucket(
            pages.withColumn("archive", archive_id), n_archives, "archive"
        )
        cogrouped = grouped_pages.cogroup(
            group_by_bucket(originals, n_archives, "archive")
        )
        return _with_payload_locations(
            cogrouped.applyInArrow(write_archive, _CAPTURE_SCHEMA)
        )


def scan_archives(spark: SparkSession, archive_dir: str) -> DataFrame:
    """Scan a directory of `.warc.gz` files and return captures in the same format as `WarcWriter.write`.

    Tasks stream whole files, and each record must be its own gzip member; a corrupt file raises an error. Records
    other than responses and revisits are skipped. A revisit is resolved by its payload digest, and has a null
    `payload_location` if no response in the directory matches. Records written by other tools have no `page_id`.
    """
    base_uri = filesystem.qualify_path(spark, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(_CAPTURE_SCHEMA))

    def scan_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for file_name in (
            name for batch in batches for name in batch["file_name"].to_pylist()
        ):
            for captures in batched(
                _scan_archive(base_uri, file_name), RECORDS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(captures, schema)

    # Spark lists the files and packs them into tasks by size, but reads none of their content here.
    files = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.warc.gz")
        .load(archive_dir)
    )
    return _with_payload_locations(
        files.select("_metadata.file_name").mapInArrow(scan_partition, _CAPTURE_SCHEMA)
    )


def _scan_archive(base_uri: str, file_name: str) -> Iterator[dict]:
    for byte_range, record in task_files.stream_members(f"{base_uri}/{file_name}"):
        headers, payload = parse_record(record)
        if headers["warc-type"] in (RESPONSE, REVISIT):
            row = _to_validated_row(
                headers, payload if headers["warc-type"] == RESPONSE else None
            )
            content_key = (
                headers.get("warc-payload-digest")
                or f"sha1:{row['payload_digest'] or ''}"
            )
            yield row | {
                "payload": None,
                "content_key": content_key.upper(),
                "location": {"file": file_name, **byte_range},
            }


def _with_payload_locations(captures: DataFrame) -> DataFrame:
    """Replace each capture's `content_key` with the location of a response that has that key."""
    captures = store(captures)
    response_location = F.when(F.col("record_type") == RESPONSE, F.col("location"))
    resolved = with_group_aggregates(
        captures,
        ["content_key"],
        ["location"],
        payload_location=(F.min, response_location),
    )
    return resolved.withColumn(
        "payload_location", F.coalesce(response_location, "payload_location")
    ).drop("content_key")


def _record_id(*key_parts: object) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr(key_parts)).urn}>"


def _write_archive(
    base_uri: str, date: str, pages: pa.Table, duplicate_groups: pa.Table
) -> Iterator[dict]:
    file_name = f"pages-{pages['archive'][0].as_py():08d}.warc.gz"
    originals = {
        row["content_key"]: row["original"] for row in duplicate_groups.to_pylist()
    }
    pages = pages.sort_by(
        [(column, "ascending") for column in ("page_id", "url", "content_key")]
    )
    warcinfo = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(file_name, date),
        "WARC-Date": date,
    }
    warcinfo |= {"WARC-Filename": file_name, "Content-Type": "application/warc-fields"}

    with task_files.create(f"{base_uri}/{file_name}") as stream:
        task_files.append_member(
            stream,
            format_record(
                warcinfo, b"software: fitmill\r\nformat: WARC File Format 1.1\r\n"
            ),
        )
        previous, duplicate_index = None, 0
        for page in pages.to_pylist():
            previous, duplicate_index = page, (
                duplicate_index + 1 if page == previous else 0
            )
            headers, block = _build_page_record(
                page, duplicate_index, originals.get(page["content_key"]), date
            )
            yield {
                "page_id": page["page_id"],
                "url": page["url"],
                "captured_at": date,
                "record_type": headers["WARC-Type"],
                "payload_digest": headers["WARC-Payload-Digest"].removeprefix("sha1:"),
                "content_key": page["content_key"],
                "location": {
                    "file": file_name,
                    **task_files.append_member(stream, format_record(headers, block)),
                },
            }


def _build_page_record(
    page: dict, duplicate_index: int, original: dict | None, date: str
) -> tuple[dict, bytes]:
    """Build the headers and content block of a page's record. `duplicate_index` distinguishes identical rows."""
    payload = page["payload"]
    headers = {
        "WARC-Type": RESPONSE,
        "WARC-Record-ID": _record_id(
            page["page_id"], page["url"], page["content_key"], date, duplicate_index
        ),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri(page["url"]),
        "WARC-Payload-Digest": f"sha1:{base32_sha1(payload)}",
        "Content-Type": "application/http; msgtype=response",
        "Page-ID": page["page_id"],
    }
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    http_head = format_message("HTTP/1.1 200 OK", http_headers)
    original_id = original and _record_id(
        original["page_id"], original["url"], page["content_key"], date, 0
    )
    if original_id in (None, headers["WARC-Record-ID"]):
        return headers, http_head + payload
    revisit_headers = {
        "WARC-Type": REVISIT,
        "WARC-Profile": REVISIT_PROFILE,
        "WARC-Refers-To": original_id,
        "WARC-Refers-To-Target-URI": target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
        "Refers-To-Page-ID": original["page_id"],
    }
    return headers | revisit_headers, http_head


def read_records(captures: DataFrame, archive_dir: str) -> DataFrame:
    """Fetch the records for the given captures using range reads, one archive at a time.

    Returns `page_id`, `url`, `captured_at`, `record_type`, `refers_to`, `payload_digest` and the full `payload`, all
    read from the archives. A revisit's payload comes from its response, or is null if there is none. Raises an error
    if a payload does not match its base32 SHA-1 digest.
    """
    base_uri = filesystem.qualify_path(captures.sparkSession, archive_dir)
    schema = to_arrow_schema(StructType.fromDDL(_RECORD_SCHEMA))

    def read_archive(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        @lru_cache(maxsize=16)
        def read_payload(file: str, offset: int, length: int) -> bytes:
            with task_files.open_random_access(
                f"{base_uri}/{file}"
            ) as response_archive:
                return parse_record(
                    task_files.read_member(response_archive, offset, length)
                )[1]

        with ExitStack() as stack:
            archive = None
            for batch in batches:
                archive = archive or stack.enter_context(
                    task_files.open_random_access(f"{base_uri}/{batch['file'][0]}")
                )
                for start in range(0, len(batch), RECORDS_PER_BATCH):
                    records = []
                    for capture in batch.slice(start, RECORDS_PER_BATCH).to_pylist():
                        record = task_files.read_member(
                            archive, capture["offset"], capture["length"]
                        )
                        headers, payload = parse_record(record)
                        if headers["warc-type"] == REVISIT:
                            payload = capture["payload_location"] and read_payload(
                                **capture["payload_location"]
                            )
                        records.append(_to_validated_row(headers, payload))
                    yield pa.RecordBatch.from_pylist(records, schema)

    locations = captures.select("location.*", "payload_location")
    return task_files.group_reads(locations, "file").applyInArrow(
        read_archive, _RECORD_SCHEMA
    )


def _to_validated_row(headers: Mapping[str, str], payload: bytes | None) -> dict:
    declared_digest = _BASE32_SHA1.fullmatch(
        headers.get("warc-payload-digest", "").upper()
    )
    digest = (
        (declared_digest and declared_digest[1])
        if payload is None
        else base32_sha1(payload)
    )
    if declared_digest and declared_digest[1] != digest:
        raise ValueError(
            f"The payload of record {headers['warc-record-id']} does not match its digest"
        )
    page_id, refers_to = (
        int(headers[name]) if name in headers else None
        for name in ("page-id", "refers-to-page-id")
    )
    url = headers["warc-target-uri"]
    return {
        "page_id": page_id,
        # WARC 1.0 puts the URL in angle brackets.
        "url": url[1:-1] if url.startswith("<") and url.endswith(">") else url,
        "captured_at": headers["warc-date"],
        "record_type": headers["warc-type"],
        "refers_to": refers_to,
        "payload_digest": digest,
        "payload": payload,
    }
