"""Sorting and span helpers that complement `fitmill.functions.arrays`."""

import numpy as np

from fitmill.functions.arrays import mark_run_starts, find_runs


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def is_tied(is_run_start: np.ndarray) -> np.ndarray:
    """Return a mask of the elements in runs longer than one."""
    tied = ~is_run_start
    tied[:-1] |= ~is_run_start[1:]
    return tied


def find_true_runs(mask: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and exclusive end of each run of True values."""
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False))
    return boundaries[::2], boundaries[1::2]


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return a stable `argsort` of non-negative integers. Packing key and index together is several times faster."""
    index_bits = len(keys).bit_length()
    if not len(keys) or int(keys.max()).bit_length() + index_bits > 64:
        return np.argsort(keys, kind="stable")
    packed = keys.astype(np.uint64, copy=False) << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    return packed.view(np.int64)


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order and their counts."""
    sorted_values = np.sort(values)
    starts, counts = find_runs(mark_run_starts(sorted_values))
    return sorted_values[starts], counts


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans and return them in ascending order."""
    starts, ends = np.sort(starts), np.sort(ends)
    gaps = np.flatnonzero(starts[1:] > ends[:-1])
    return np.concatenate([starts[:1], starts[gaps + 1]]), np.concatenate(
        [ends[gaps], ends[-1:]]
    )
