"""A compressed full-text index over numbers (here, of words) that answers fixed-length searches.

The index is the Burrows-Wheeler transform of the text in a wavelet tree: one bit a symbol and
level, and a running count for every 64 of them. A search reads its pattern backwards and narrows
the range of suffixes that begin with what was read. All searches advance together.
"""

from __future__ import annotations

import numpy as np


class WaveletTree:
    """Counts a symbol's occurrences in any prefix of a sequence."""

    def __init__(self, symbols: np.ndarray):
        self.levels, n = [], len(symbols)
        for bit in range(int(symbols.max(initial=1)).bit_length() - 1, -1, -1):
            ones = (symbols >> bit & 1).astype(bool)
            packed = np.zeros(n // 64 + 1, np.uint64)
            packed.view(np.uint8)[:-(-n // 8)] = np.packbits(ones, bitorder="little")
            before = np.concatenate([[0], np.cumsum(np.bitwise_count(packed[:-1]), dtype=np.int32)]).astype(np.int32)
            self.levels.append((bit, packed, before, n - int(ones.sum())))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])

    def rank(self, symbol: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Where symbol[i] would stand among all symbols of its kind, after those before end[i]: the
        place in the last level, which is sorted by symbol (least significant bit first)."""
        for bit, packed, before, zeros in self.levels:
            block = end >> 6
            ones = before[block] + np.bitwise_count(packed[block] & ((np.uint64(1) << (end & 63).astype(np.uint64)) - np.uint64(1)))
            end = np.where(symbol >> bit & 1, zeros + ones, end - ones)
        return end


def _ranks(text: np.ndarray, length: int) -> tuple[np.ndarray, int]:
    """Ranks of the runs from each place by their first `width` symbols, the largest power of two
    up to `length`; behind the end there are zeros."""
    rank, width = text.astype(np.int64), 1
    while 2 * width <= length:
        rank, width = _combined(rank, width), 2 * width
    return rank, width


def _combined(rank: np.ndarray, shift: int) -> np.ndarray:
    """Ranks by the run at each place, then by the one `shift` places on."""
    key = rank * (int(rank.max(initial=0)) + 1)
    key[:-shift] += rank[shift:]
    return np.unique(key, return_inverse=True)[1]


class FMIndex:
    """Finds runs of `length` symbols in a text of positive numbers; zeros end its parts."""

    def __init__(self, text: np.ndarray, length: int):
        self.length = length
        text = np.append(text, np.zeros(length, text.dtype))
        rank, width = _ranks(text, length - 1)
        self.order = np.argsort(_combined(rank, length - width), kind="stable")
        shorter = (_combined(rank, length - 1 - width) if length - 1 > width else rank)[self.order]
        # Suffixes that agree in all but the last symbol of a run.
        edges = np.flatnonzero(np.concatenate([[True], shorter[1:] != shorter[:-1], [True]]))
        group = np.repeat(np.arange(len(edges) - 1), np.diff(edges))
        self.low, self.high = edges[group].astype(np.int32), edges[group + 1].astype(np.int32)
        self.tree = WaveletTree(text[self.order - 1])
        every = np.arange(int(text.max(initial=0)) + 1)
        self.base = self.tree.rank(every, np.zeros(len(every), np.int64))
        self.first = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=len(every)))])

    def search(self, streams: np.ndarray, sizes: np.ndarray):
        """For rows of symbols that occur in the text (row i has sizes[i], at the left): yields the place of a
        window of `length` symbols in its row, the rows, and the range of suffixes that begin with it."""
        by = np.argsort(-sizes, kind="stable")
        streams, sizes = streams[by], sizes[by]
        low, high = np.zeros(len(by), np.int64), np.full(len(by), len(self.order))
        for read in range(int(sizes.max(initial=0))):
            n = int(np.searchsorted(-sizes, -read, "left"))
            a, b = low[:n], high[:n]
            if read >= self.length:
                # The window moves on: its last symbol no longer counts.
                a, b = self.low[a], self.high[a]
            at = sizes[:n] - 1 - read
            symbol = streams[np.arange(n), at]
            place = self.tree.rank(np.tile(symbol, 2), np.concatenate([a, b])) + np.tile(self.first[symbol] - self.base[symbol], 2)
            low[:n], high[:n] = place[:n], place[n:]
            if read >= self.length - 1:
                yield at, by[:n], low[:n], high[:n]
