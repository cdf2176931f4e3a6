"""An FM-index (Ferragina and Manzini, 2000) over one shard of word ids, with batched phrase search."""

from __future__ import annotations

import numpy as np

from playmart.llm.arrays import sizes_to_offsets, concat_ranges, run_start_mask

_SAMPLE_DISTANCE = 16


class FMIndex:
    """Stores the Burrows-Wheeler transform of positive `symbols` as a wavelet tree, plus every 16th suffix position."""

    def __init__(self, symbols: np.ndarray):
        symbols = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(symbols)
        is_sampled = suffixes & (_SAMPLE_DISTANCE - 1) == 0
        self._size = len(symbols)
        self._preceding = _WaveletTree(symbols[suffixes - 1])
        self._sampled = _BitVector(is_sampled)
        self._samples = suffixes[is_sampled]

    def find(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return (phrase indices, positions) of all matches. Each phrase is a zero-padded row of indexed symbols."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self._size)
        for symbols in phrases.T[::-1]:
            active = np.flatnonzero((low < high) & (symbols > 0))
            for bound in (low, high):
                bound[active] = self._preceding.sorted_place(
                    bound[active], symbols[active]
                )
        return np.repeat(np.arange(len(phrases)), high - low), self._locate(
            concat_ranges(low, high - low)
        )

    def _locate(self, rows: np.ndarray) -> np.ndarray:
        """Resolve suffix array rows to text positions by following the LF mapping to a sampled suffix."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        for steps in range(_SAMPLE_DISTANCE):
            is_sampled = self._sampled.bits(rows)
            positions[pending[is_sampled]] = (
                self._samples[self._sampled.rank(rows[is_sampled])] + steps
            )
            pending = pending[~is_sampled]
            rows = self._preceding.sorted_place(rows[~is_sampled])
        return positions


def suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array by prefix doubling, re-sorting only tied suffixes. The last symbol must be the only 0."""
    size = len(symbols)
    bits_per_symbol = int(symbols.max(initial=1)).bit_length()
    prefix_length = 63 // bits_per_symbol
    padded = np.pad(symbols, (0, prefix_length))
    keys = np.zeros(size, np.int64)
    for offset in range(prefix_length):
        keys <<= bits_per_symbol
        keys |= padded[offset : offset + size]

    order = np.empty(size, np.int64)
    ranks = np.empty(size, np.int64)
    slots = suffixes = np.arange(size)
    while len(slots):
        sort_indices = np.argsort(keys)
        suffixes = suffixes[sort_indices]
        is_run_start = run_start_mask(keys[sort_indices])
        order[slots] = suffixes
        ranks[suffixes] = np.maximum.accumulate(slots * is_run_start)
        tied = np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        slots, suffixes = slots[tied], suffixes[tied]
        keys = ranks[suffixes] * size + ranks[suffixes + prefix_length]
        prefix_length *= 2
    return order


class _BitVector:
    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 + -len(packed) % 8)).view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words))
        self.zeros = len(bits) - self._before[-1]

    def bits(self, positions: np.ndarray) -> np.ndarray:
        return (
            self._words[positions >> 6] >> (positions & 63).astype(np.uint64) & 1 == 1
        )

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        lower_mask = (1 << (positions & 63).astype(np.uint64)) - 1
        return self._before[positions >> 6] + np.bitwise_count(
            self._words[positions >> 6] & lower_mask
        )


class _WaveletTree:
    """A wavelet tree with one bit vector per level, as in a wavelet matrix.

    The root splits on the least significant bit, so the leaves are sorted by symbol.
    """

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            self._levels.append(_BitVector(bits))
            symbols = np.concatenate([symbols.compress(~bits), symbols.compress(bits)])

    def sorted_place(
        self, positions: np.ndarray, symbols: np.ndarray | None = None
    ) -> np.ndarray:
        """Compute the LF mapping: the number of smaller symbols plus the symbol's rank at each position.

        `symbols` defaults to the symbols stored at `positions`.
        """
        for level, vector in enumerate(self._levels):
            go_right = (
                vector.bits(positions) if symbols is None else symbols >> level & 1
            )
            ones = vector.rank(positions)
            positions = np.where(go_right, vector.zeros + ones, positions - ones)
        return positions
