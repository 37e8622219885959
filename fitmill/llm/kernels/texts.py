"""Vectorised tokenisation, hashing and shingling of text batches, without allocating a Python object per word."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fitmill.functions.arrays import (
    GOLDEN_RATIO,
    mark_run_starts,
    lengths_to_offsets,
    concat_ranges,
    mix_hash64,
)
from fitmill.llm.kernels.arrays import offsets_to_segment_ids, find_true_runs

# Lookup tables that flag the bytes counted as part of a word, including all bytes of non-ASCII characters.
NON_WHITESPACE = bytes(not bytes([byte]).isspace() for byte in range(256))
ALPHANUMERIC = bytes(byte > 0x7F or bytes([byte]).isalnum() for byte in range(256))

# Bytes of text per chunk, small enough for the intermediate arrays to fit in a CPU core's cache.
CACHE_BYTES = 2**17

_PREFIX_MASKS = np.array([256**n_bytes - 1 for n_bytes in range(9)], np.uint64)


def _to_binary_array(texts: pa.Array | pa.ChunkedArray) -> pa.LargeBinaryArray:
    filled = texts.cast(pa.large_binary()).fill_null(b"")
    return filled.combine_chunks() if isinstance(filled, pa.ChunkedArray) else filled


def iter_row_slices(
    texts: pa.Array | pa.ChunkedArray, max_bytes: int
) -> Iterator[slice]:
    """Split a column into row slices. A slice may exceed `max_bytes`, but by less than the size of its last row."""
    starts = lengths_to_offsets(pc.binary_length(_to_binary_array(texts)).to_numpy())[
        :-1
    ]
    boundaries = np.flatnonzero(mark_run_starts(starts // max_bytes))[1:]
    return (
        slice(start, end)
        for start, end in pairwise([0, *boundaries.tolist(), len(texts)])
    )


def sliding_uint64(data: np.ndarray, padding: int = 0) -> np.ndarray:
    """Return the 8-byte window at each position as a little-endian uint64, zero-padded past the end of `data`."""
    padded = np.concatenate([data, np.zeros(padding + 8, np.uint8)])
    return np.ndarray(len(data) + padding, "<u8", padded, strides=(1,))


def hash_bytes(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Compute a 64-bit hash of each byte range in `data`. Ranges must be non-empty."""
    chunks = sliding_uint64(data)
    hashes = mix_hash64(
        (chunks[starts] & _PREFIX_MASKS[np.minimum(lengths, 8)])
        + lengths.view(np.uint64) * GOLDEN_RATIO
    )
    long_ids = np.flatnonzero(lengths > 8)
    n_tail = (lengths[long_ids] - 1) // 8
    range_ids = np.repeat(long_ids, n_tail)
    offsets = 8 * concat_ranges(1, n_tail)
    tail = (
        chunks[starts[range_ids] + offsets]
        & _PREFIX_MASKS[np.minimum(lengths[range_ids] - offsets, 8)]
    )
    hashes[long_ids] += np.add.reduceat(
        mix_hash64(mix_hash64(tail) + offsets.view(np.uint64)),
        lengths_to_offsets(n_tail)[:-1],
    )
    return hashes


@dataclass(frozen=True)
class Texts:
    """Byte strings in a contiguous buffer; string `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Texts":
        """Build from an Arrow string or binary column, treating nulls as empty strings."""
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        column = _to_binary_array(texts)
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> "Texts":
        """Extract the given byte ranges of `data` as separate strings."""
        return Texts(
            self.data[concat_ranges(starts, ends - starts)],
            lengths_to_offsets(ends - starts),
        )

    def text_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the string that contains each byte position in `data`."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def to_arrow(self) -> pa.BinaryArray:
        """Convert the strings to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(
            pa.large_binary(), len(self.offsets) - 1, buffers
        ).cast(pa.binary())


@dataclass(frozen=True)
class Words:
    """Word boundaries for a batch of texts. Text `i` contains the words from `offsets[i]` to `offsets[i + 1]`.

    Attributes:
        texts: The texts, each followed by a space.
    """

    texts: Texts
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(
        cls, texts: pa.Array | pa.ChunkedArray, alphabet: bytes, lower_case: bool = True
    ) -> "Words":
        """Tokenise texts into maximal runs of bytes from `alphabet`, lowercasing ASCII letters by default."""
        empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
        padded = Texts.of(
            pc.binary_join_element_wise(_to_binary_array(texts), empty, space)
        )
        content = padded.data.tobytes().lower() if lower_case else padded.data.tobytes()
        starts, ends = find_true_runs(np.frombuffer(content.translate(alphabet), bool))
        offsets = np.searchsorted(starts, padded.offsets)
        return cls(
            Texts(np.frombuffer(content, np.uint8), padded.offsets),
            starts,
            ends,
            offsets,
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    def strings(self) -> pa.LargeBinaryArray:
        """Return all words as an Arrow binary array."""
        boundaries = np.append(
            np.column_stack([self.starts, self.ends]), len(self.texts.data)
        )
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(self.texts.data)]
        words_and_gaps = pa.Array.from_buffers(
            pa.large_binary(), len(boundaries) - 1, buffers
        )
        return words_and_gaps.take(np.arange(0, len(words_and_gaps), 2))

    def hashes(self, max_bytes: int | None = None) -> np.ndarray:
        """Compute a 64-bit hash of each word, truncated to `max_bytes` if given."""
        return hash_bytes(
            self.texts.data, self.starts, (self.ends - self.starts).clip(0, max_bytes)
        )


@dataclass(frozen=True)
class ShingleSets:
    """Each text's distinct word n-grams as sorted 64-bit hashes; set `i` is `hashes[offsets[i]:offsets[i + 1]]`."""

    hashes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int) -> "ShingleSets":
        """Build shingle sets from whitespace-separated words, lowercasing ASCII letters.

        A text with at least one word but fewer than `shingle_size` yields a single shingle.
        """
        chunks = [
            cls._of_slice(texts[rows], shingle_size)
            for rows in iter_row_slices(texts, CACHE_BYTES)
        ]
        hashes, sizes = (
            np.concatenate(arrays)
            for arrays in zip(*((chunk.hashes, chunk.sizes) for chunk in chunks))
        )
        return cls(hashes, lengths_to_offsets(sizes))

    @classmethod
    def _of_slice(
        cls, texts: pa.Array | pa.ChunkedArray, shingle_size: int
    ) -> "ShingleSets":
        words = Words.of(texts, NON_WHITESPACE)
        # Zero-pad each text so that short texts still produce one full shingle.
        padded_offsets = words.offsets + (shingle_size - 1) * np.arange(
            len(words.offsets)
        )
        padded = np.zeros(padded_offsets[-1] + shingle_size, np.uint64)
        padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
        combined = np.zeros(padded_offsets[-1], np.uint64)
        for shift in range(shingle_size):
            combined *= GOLDEN_RATIO
            combined += padded[shift : shift + len(combined)]

        counts = np.where(
            words.counts > 0, np.maximum(words.counts - shingle_size + 1, 1), 0
        )
        hashes = mix_hash64(combined[concat_ranges(padded_offsets[:-1], counts)])
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        unique_indices = np.flatnonzero(
            mark_run_starts(hashes, offsets_to_segment_ids(offsets))
        )
        return cls(hashes[unique_indices], np.searchsorted(unique_indices, offsets))

    @property
    def sizes(self) -> np.ndarray:
        """The number of shingles in each set."""
        return np.diff(self.offsets)

    def select(self, indices: np.ndarray) -> "ShingleSets":
        """Return the sets at the given indices."""
        sizes = self.sizes[indices]
        return ShingleSets(
            self.hashes[concat_ranges(self.offsets[indices], sizes)],
            lengths_to_offsets(sizes),
        )

    def first_equal(self) -> np.ndarray:
        """Return the index of each set's first occurrence."""
        first_seen = {}
        keys = (
            self.hashes[start:end].tobytes()
            for start, end in pairwise(self.offsets.tolist())
        )
        return np.array(
            [first_seen.setdefault(key, index) for index, key in enumerate(keys)],
            np.int64,
        )
