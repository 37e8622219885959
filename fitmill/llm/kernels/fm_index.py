"""An FM-index (Ferragina and Manzini, 2000) over integer symbols, with batched phrase search."""

import numpy as np

from fitmill.functions.arrays import mark_run_starts, lengths_to_offsets, concat_ranges
from fitmill.llm.kernels.arrays import is_tied, stable_argsort

SEPARATOR = 0
SAMPLE_INTERVAL = 8


class BitVector:
    """A bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        self._ones_before = lengths_to_offsets(np.bitwise_count(self._words))

    def at(self, positions: np.ndarray) -> np.ndarray:
        """Return the bit at each position."""
        return (
            self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1
        ).astype(bool)

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Return the number of set bits before each position."""
        word_indices = positions >> 6
        masks = (np.uint64(1) << (positions & 63).view(np.uint64)) - 1
        return self._ones_before[word_indices] + np.bitwise_count(
            self._words[word_indices] & masks
        )


class WaveletTree:
    """A balanced wavelet tree that concatenates the nodes of each level into a single bit vector."""

    def __init__(self, symbols: np.ndarray, alphabet_size: int):
        depth = max(alphabet_size - 1, 1).bit_length()
        self._n_smaller = lengths_to_offsets(np.bincount(symbols, minlength=1 << depth))
        self._levels = {}
        for shift in reversed(range(depth)):
            self._levels[shift] = BitVector((symbols >> shift & 1).astype(bool))
            symbols = symbols[stable_argsort(symbols >> shift)]

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the number of smaller symbols plus the symbol's rank at each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        min_symbols = np.zeros(len(positions), np.int64)
        for shift, bits in self._levels.items():
            goes_right = (
                bits.at(positions)
                if symbols is None
                else (symbols >> shift & 1).astype(bool)
            )
            n_ones = bits.rank(positions) - bits.rank(self._n_smaller[min_symbols])
            min_symbols[goes_right] += 1 << shift
            positions = np.where(
                goes_right, self._n_smaller[min_symbols] + n_ones, positions - n_ones
            )
        return positions


class FmIndex:
    """Finds phrases in a `SEPARATOR`-terminated text of symbols below `alphabet_size`. No match contains a separator."""

    def __init__(self, text: np.ndarray, alphabet_size: int):
        suffixes = _suffix_array(text)
        bwt = text[suffixes - 1]
        # Also sample the position after each separator, so LF mapping never has to cross one.
        is_sampled = (suffixes % SAMPLE_INTERVAL == 0) | (bwt == SEPARATOR)
        self._length = len(text)
        self._preceding = WaveletTree(bwt, alphabet_size)
        self._is_sampled = BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def occurrences(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the phrase index and start of every match. Each row of `phrases` is a separator-padded phrase."""
        low, high = self._search_backwards(phrases)
        return np.repeat(np.arange(len(phrases)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _search_backwards(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._length)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((symbols != SEPARATOR) & (low < high))
            for bound in (low, high):
                bound[active] = self._preceding.sorted_place(
                    bound[active], symbols[active]
                )
        return low, high

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by applying the LF mapping until a sampled suffix is reached."""
        positions = np.empty(len(rows), np.int64)
        pending = np.arange(len(rows))
        for n_steps in range(SAMPLE_INTERVAL):
            is_sampled = self._is_sampled.at(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._is_sampled.rank(rows[is_sampled])] + n_steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
        return positions


def _suffix_array(text: np.ndarray) -> np.ndarray:
    """Build a suffix array by prefix doubling. Separators are ranked by position, so they break any remaining ties."""
    order = stable_argsort(text)
    is_run_start = mark_run_starts(text[order]) | (text[order] == SEPARATOR)
    indices = np.arange(len(text))
    ranks = np.empty(len(text), np.int64)
    step = 1
    while True:
        ranks[order[indices]] = np.maximum.accumulate(
            np.where(is_run_start, indices, 0)
        )
        indices = indices[is_tied(is_run_start)]
        if not len(indices):
            return order
        tied = order[indices]
        keys = ranks[tied] * len(text) + ranks[tied + step]
        by_key = stable_argsort(keys)
        order[indices], is_run_start, step = (
            tied[by_key],
            mark_run_starts(keys[by_key]),
            2 * step,
        )
