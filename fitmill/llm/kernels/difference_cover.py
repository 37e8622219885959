"""Build a suffix array block by block with a difference cover (Kärkkäinen, "Fast BWT in small space", 2007).

Only the sample suffixes, whose position modulo `PERIOD` is in `COVER`, are ranked up front. For any two positions, some
common offset below `PERIOD` shifts both onto sample suffixes. Two suffixes that share their first `PERIOD` bytes can
therefore be ordered by a single rank comparison, regardless of the length of their common prefix.
"""

from collections.abc import Iterator

import numpy as np

from fitmill.functions.arrays import mark_run_starts, lengths_to_offsets, find_runs
from fitmill.llm.kernels.arrays import is_tied, stable_argsort

# A perfect difference set: every residue modulo 21 is the difference of two of these five values.
PERIOD = 21
COVER = (0, 1, 4, 14, 16)
SUFFIXES_PER_BLOCK = 20_000

_IS_COVERED = np.isin(
    np.add.outer(np.arange(PERIOD), np.arange(PERIOD)) % PERIOD, COVER
)
_STEPS_TO_COVER = (_IS_COVERED[:, None] & _IS_COVERED[None, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts the suffixes of `data` by at least their first `depth` bytes, treating the data as zero-padded."""

    def __init__(self, data: np.ndarray, depth: int):
        self._data = np.concatenate([data, np.zeros(depth + 3 * PERIOD, np.uint8)])
        self._ranks = self._rank_cover(len(data) + PERIOD, depth)

    def blocks(
        self, mask: np.ndarray, block_size: int = SUFFIXES_PER_BLOCK
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the positions selected by `mask` in consecutive blocks, sorted one at a time.

        Suffixes with the same first two bytes share a block.
        """
        for suffixes, is_run_start in self._sort_by_head(
            np.flatnonzero(mask), block_size
        ):
            yield self._resolve_ties(suffixes, is_run_start)

    def prefix_changes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return whether each suffix differs from the previous one within the first `length` bytes."""
        return mark_run_starts(*self._prefixes(suffixes, length).view(np.uint64).T)

    def _prefixes(self, suffixes: np.ndarray, length: int) -> np.ndarray:
        """Return one row per suffix with its first `length` bytes, zero-padded to a multiple of eight."""
        width = length + -length % 8
        windows = np.ndarray(
            len(self._data) - width + 1, f"V{width}", self._data, strides=(1,)
        )
        prefixes = windows[suffixes].view(np.uint8).reshape(-1, width)
        prefixes.view("<u8")[:, -1] &= 256 ** (8 + length - width) - 1
        return prefixes

    def _sort_by_head(
        self, suffixes: np.ndarray, block_size: int
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield blocks of suffixes sorted by their first `PERIOD` bytes, with a mask of where that prefix changes."""
        bucket_keys = np.ndarray(
            len(self._data) - 1, ">u2", self._data, strides=(1,)
        ).astype(np.uint16)[suffixes]
        starts = np.unique(lengths_to_offsets(np.bincount(bucket_keys))[:-1])
        for block in np.split(
            suffixes[stable_argsort(bucket_keys)],
            starts[mark_run_starts(starts // block_size)],
        )[1:]:
            # LSD radix sort, where each digit has as many bytes as fit in 64 bits alongside an index.
            prefixes, order = self._prefixes(block, PERIOD + 8), np.arange(len(block))
            width, digits = (64 - len(block).bit_length()) // 8, []
            for start in reversed(range(0, PERIOD, width)):
                digits.append(
                    prefixes[:, start : start + 8].view(">u8")[:, 0]
                    >> 64 - 8 * min(width, PERIOD - start)
                )
                order = order[stable_argsort(digits[-1][order])]
            yield block[order], mark_run_starts(*(digit[order] for digit in digits))

    def _rank_cover(self, end: int, depth: int) -> np.ndarray:
        """Rank the sample suffixes by prefix doubling. Shifting by a multiple of `PERIOD` stays within the sample."""
        samples = np.add.outer(np.arange(0, end, PERIOD), COVER).ravel()
        samples = samples[samples < end]
        ranks = np.zeros(end + 1, np.int32)
        prefix_length = PERIOD
        sorted_samples, is_run_start = map(
            np.concatenate, zip(*self._sort_by_head(samples, SUFFIXES_PER_BLOCK))
        )
        ranks[sorted_samples] = np.cumsum(is_run_start) - 1
        while prefix_length < depth:
            keys = (
                ranks[samples].astype(np.int64) * len(samples)
                + ranks[np.minimum(samples + prefix_length, end)]
            )
            by_key = stable_argsort(keys)
            prefix_length = 2 * prefix_length
            ranks[samples[by_key]] = np.cumsum(mark_run_starts(keys[by_key])) - 1
        return ranks

    def _resolve_ties(
        self, suffixes: np.ndarray, is_run_start: np.ndarray
    ) -> np.ndarray:
        """Sort all groups of tied suffixes at once with a three-way quicksort on sample suffix ranks."""
        indices = np.flatnonzero(is_tied(is_run_start))
        is_run_start = is_run_start[indices]
        while len(indices):
            tied, (starts, sizes) = suffixes[indices], find_runs(is_run_start)
            pivots = tied[starts + sizes // 2]
            steps = _STEPS_TO_COVER.take(
                np.repeat(pivots % PERIOD * PERIOD, sizes)
                + tied
                - tied // PERIOD * PERIOD
            )
            comparisons = np.sign(
                self._ranks[tied + steps]
                - self._ranks[np.repeat(pivots, sizes) + steps]
            )
            partition_ids = np.repeat(3 * starts + 1, sizes) + comparisons
            by_partition = stable_argsort(partition_ids)
            suffixes[indices], is_run_start = tied[by_partition], mark_run_starts(
                partition_ids[by_partition]
            )
            is_unresolved = is_tied(is_run_start) & (comparisons[by_partition] != 0)
            indices = indices[is_unresolved]
            is_run_start = is_run_start[is_unresolved]
        return suffixes
