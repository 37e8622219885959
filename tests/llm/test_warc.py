import base64
import gzip
import hashlib
import random
from collections import Counter
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from fitmill.frames import create_small_df
from fitmill.llm import jobs, task_files
from fitmill.llm.capture_index import CaptureIndex, url_key
from fitmill.llm.warc import WarcWriter, parse_record, read_records, scan_archives


def read_records_sequentially(archive_dir):
    """Read each archive sequentially, as other WARC tools do, and yield the headers of each validated record."""
    for path in Path(archive_dir).glob("*.warc.gz"):
        with gzip.open(path) as stream:
            while stream.readline() == b"WARC/1.1\r\n":
                headers = dict(
                    line.decode().rstrip().split(": ", 1)
                    for line in iter(stream.readline, b"\r\n")
                )
                block = stream.read(int(headers["Content-Length"]))
                assert (
                    stream.read(4) == b"\r\n\r\n"
                    and headers["WARC-Block-Digest"] == f"sha1:{digest(block)}"
                )
                yield headers


def digest(content):
    return base64.b32encode(hashlib.sha1(content).digest()).decode()


def strings(spark, column_name, values):
    return create_small_df(
        spark, ((value,) for value in values), f"{column_name} string"
    )


def test_pages_round_trip_through_capture_index(spark, corpus_dir, output_dir):
    first_id_by_payload, expected = {}, []
    for page in (
        pq.read_table(f"{corpus_dir}/pages.parquet").sort_by("page_id").to_pylist()
    ):
        payload = (page["html"] or "").encode()
        original_id = first_id_by_payload.setdefault(payload, page["page_id"])
        type_and_ref = (
            ("response", None)
            if original_id == page["page_id"]
            else ("revisit", original_id)
        )
        expected.append((page["page_id"], len(payload), digest(payload), *type_and_ref))
    assert (
        sorted(
            row[:5]
            for row in jobs.archived_pages(spark, corpus_dir, output_dir).collect()
        )
        == expected
    )


def test_edge_case_pages_produce_valid_archives(spark, output_dir):
    # The payload imitates a WARC record, and one URL attempts header injection.
    html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
    rows = [(2, "http://a.org/\r\nWARC-Type: x", html)] * 2 + [
        (None, None, html),
        (9, "", html),
    ]
    rows += [
        (3, "http://b.org", "ab"),
        (4, "http://b.org", "ab"),
        (5, "http://c.org", None),
    ]
    pages = create_small_df(
        spark, rows, "page_id bigint, url string, html string"
    ).withColumn("payload", F.lit(1))
    writer = WarcWriter(min_revisit_bytes=3)
    captures = writer.write(pages, output_dir)
    assert Counter(scan_archives(spark, output_dir).drop("url").collect()) == Counter(
        captures.drop("url").collect()
    )
    records = read_records(captures, output_dir).collect()
    assert Counter(
        (row.page_id, row.refers_to, row.payload.decode()) for row in records
    ) == Counter(
        [(2, None, html), (2, 2, html), (None, 2, html), (9, 2, html)]
        + [(3, None, "ab"), (4, None, "ab"), (5, None, "")]
    )
    record_headers = [
        headers
        for headers in read_records_sequentially(output_dir)
        if headers["WARC-Type"] != "warcinfo"
    ]
    by_id = {headers["WARC-Record-ID"]: headers for headers in record_headers}
    target_types = [
        by_id[headers["WARC-Refers-To"]]["WARC-Type"]
        for headers in record_headers
        if "WARC-Refers-To" in headers
    ]
    assert len(by_id) == len(rows) and target_types == ["response"] * 3
    with pytest.raises(FileExistsError):
        writer.write(pages, output_dir)


def test_url_key_reverses_host_and_canonicalises_url(spark):
    expected = {
        "https://www.Blog.Example.org:443/a/?y=2&x=1#top": "org,example,blog)/a?x=1&y=2",
        "http://me@example.org:8080": "org,example:8080)/",
        "example.org/a b\n?": "org,example)/a%20b%20",
        "http://[::1]:80/x": "[::1])/x",
        None: ")/",
    }
    assert (
        dict(
            strings(spark, "url", expected)
            .select("url", url_key(F.col("url")))
            .collect()
        )
        == expected
    )


def test_multi_block_lookups_skip_unrelated_blocks(spark, output_dir, as_on_a_cluster):
    long_url = "http://long.org/" + "x" * 300
    urls = [f"http://s{n % 7}.example.org/{n}" for n in range(200)] + [
        "http://hot.org/"
    ] * 100
    urls += [f"{long_url}{n}" for n in range(20)]
    index = CaptureIndex.build(
        create_small_df(spark, enumerate(urls), "id int, url string"),
        output_dir,
        lines_per_block=6,
    )
    # Deliberately corrupt the first block, which none of these lookups should need.
    with min(Path(output_dir, "blocks").glob("*.gz")).open("r+b") as file:
        file.write(b"broken")

    lookup_urls = strings(
        spark,
        "url",
        [
            "HTTPS://hot.org",
            "hot.org#x",
            urls[12],
            f"{long_url}1",
            "http://zz.org",
            "m.org",
        ],
    )
    assert sorted(row.id for row in index.captures_of(lookup_urls).collect()) == [
        12,
        *range(200, 300),
        301,
    ]
    prefix_matches = index.captures_under(strings(spark, "prefix", ["org,example,s3)"]))
    assert sorted(row.id for row in prefix_matches.collect()) == list(range(3, 200, 7))


def make_warc_record(record_type, url, block, *headers):
    """Build a synthetic WARC/1.0 record formatted like third-party crawler output."""
    lines = [
        "WARC/1.0",
        f"warc-type:{record_type}",
        f"WARC-Target-URI: <{url}>",
        "WARC-Date: 2020-01-01T00:00:00Z",
        *headers,
    ]
    lines += [
        f"WARC-Record-ID: <urn:{record_type}:{url}>",
        "Content-Type: application/http",
        f"Content-Length: {len(block)}",
    ]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block + b"\r\n\r\n"


def test_indexes_and_reads_third_party_archives(spark, tmp_path, output_dir):
    image = random.Random(1).randbytes(100_000)
    http_headers = b"HTTP/1.0 200 OK\nServer: caf\xe9\n\n"
    image_digest, missing_digest = (
        f"WARC-Payload-Digest: sha1:{digest(content)}"
        for content in (image, b"elsewhere")
    )
    archives = {
        "first crawl": [
            make_warc_record("request", "http://a.org/", b"GET / HTTP/1.0\r\n\r\n"),
            make_warc_record(
                "response", "http://a.org/", http_headers + image, image_digest
            ),
            make_warc_record(
                "response", "http://b.org/", http_headers + b"one\r\n\r\ntwo"
            ),
        ],
        "second": [
            make_warc_record("revisit", "http://c.org/", http_headers, image_digest),
            make_warc_record("revisit", "http://d.org/", b"", missing_digest),
        ],
        "empty": [],
    }
    for name, records in archives.items():
        (tmp_path / f"{name}.warc.gz").write_bytes(
            b"".join(map(gzip.compress, records))
        )
    index = CaptureIndex.build(scan_archives(spark, str(tmp_path)), output_dir)
    records = read_records(
        index.captures_under(strings(spark, "prefix", ["org,"])), str(tmp_path)
    )
    expected = zip(
        (f"http://{site}.org/" for site in "abcd"),
        [image, b"one\r\n\r\ntwo", image, None],
    )
    assert sorted(records.select("url", "payload").collect()) == list(expected)


def test_rejects_malformed_archives(tmp_path):
    record = make_warc_record(
        "response", "http://a.org/", b"HTTP/1.1 200 OK\r\n\r\ntext"
    )
    # Deliberately truncate the file.
    (tmp_path / "cut.warc.gz").write_bytes((gzip.compress(record) * 2)[:-5])
    with pytest.raises(ValueError, match="cut off"):
        list(task_files.stream_members((tmp_path / "cut.warc.gz").as_uri()))
    with pytest.raises(ValueError, match="exactly one gzip member"):
        parse_record(record * 2)
