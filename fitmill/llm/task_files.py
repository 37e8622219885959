"""Write and read binary files from inside tasks, for formats that Spark has no writer for."""

import uuid
import zlib
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, GroupedData

from fitmill.runtime import shuffle_partitions

COMPRESSION_LEVEL = 3
DECOMPRESS_CHUNK_BYTES = 2**14
_GZIP_WBITS = 16 + zlib.MAX_WBITS


def _resolve(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri.replace("s3a://", "s3://", 1))


@contextmanager
def create(uri: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename on success, so a failed or retried task leaves no partial file at `uri`."""
    filesystem, path = _resolve(uri)
    parent_dir, _, filename = path.rpartition("/")
    filesystem.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{filename}.{uuid.uuid4().hex}"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    filesystem.move(temp_path, path)


def open_random_access(uri: str) -> pa.NativeFile:
    """Open a file for random access with `read_member`."""
    filesystem, path = _resolve(uri)
    return filesystem.open_input_file(path)


def append_member(stream: pa.NativeFile, content: bytes) -> dict[str, int]:
    """Append an independently readable gzip member and return its `offset` and `length`."""
    return {
        "offset": stream.tell(),
        "length": stream.write(zlib.compress(content, COMPRESSION_LEVEL, _GZIP_WBITS)),
    }


def read_member(file: pa.NativeFile, offset: int, length: int) -> bytes:
    """Fetch one gzip member with a single range read and decompress it."""
    return zlib.decompress(file.read_at(length, offset), _GZIP_WBITS)


def stream_members(uri: str) -> Iterator[tuple[dict[str, int], bytes]]:
    """Yield each gzip member's `offset` and `length` with its content, holding one member in memory at a time."""
    filesystem, path = _resolve(uri)
    with filesystem.open_input_stream(
        path, compression=None, buffer_size=2**20
    ) as stream:
        offset, pending = 0, b""
        while pending := pending or stream.read(DECOMPRESS_CHUNK_BYTES):
            decompressor, chunks, length = zlib.decompressobj(_GZIP_WBITS), [], 0
            while not decompressor.eof:
                if not (compressed := pending or stream.read(DECOMPRESS_CHUNK_BYTES)):
                    raise ValueError(
                        f"{uri} is cut off in the gzip member at offset {offset}"
                    )
                chunks.append(decompressor.decompress(compressed))
                pending = decompressor.unused_data
                length += len(compressed) - len(pending)
            yield {"offset": offset, "length": length}, b"".join(chunks)
            offset += length


def group_reads(locations: DataFrame, key: str) -> GroupedData:
    """Group file locations by `key`. Repartition explicitly, or Spark would put these small rows in too few tasks."""
    return locations.repartition(
        shuffle_partitions(locations.sparkSession), key
    ).groupBy(key)
