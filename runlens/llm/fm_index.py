"""A compressed full-text index over word numbers, searched backwards.

The Burrows-Wheeler transform of the text lies in a wavelet matrix: one bit per
word and level, with a running count every 64 bits.  Suffixes are sorted by
their first ``window`` words and then by place, so the first row of a match is
its earliest occurrence.
"""

from __future__ import annotations

import numpy as np


class BitRanks:
    """Counts of ones before any position of a packed bit array."""

    def __init__(self, bits: np.ndarray):
        padded = np.zeros((len(bits) // 64 + 1) * 64, np.uint8)
        padded[: len(bits)] = bits
        self.words = np.packbits(padded, bitorder="little").view(np.uint64)
        self.before = np.concatenate([[0], np.bitwise_count(self.words).cumsum(dtype=np.int64)[:-1]]).astype(np.int32)

    def ones(self, at: np.ndarray) -> np.ndarray:
        block = at >> 6
        below = (np.uint64(1) << (at & 63).astype(np.uint64)) - np.uint64(1)
        return self.before[block] + np.bitwise_count(self.words[block] & below)


class WaveletMatrix:
    """For any symbol and position, how many of the symbol stand before the position."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.levels: list[tuple[int, BitRanks, int]] = []
        for shift in reversed(range(max(1, (n_symbols - 1).bit_length()))):
            bits = (symbols >> shift & 1).astype(np.uint8)
            self.levels.append((shift, BitRanks(bits), int(len(bits) - bits.sum())))
            symbols = np.concatenate([symbols[bits == 0], symbols[bits == 1]])
        self.base = self.descend(np.arange(n_symbols), np.zeros(n_symbols, np.int64))

    def descend(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        for shift, ranks, zeros in self.levels:
            ones = ranks.ones(at)
            at = np.where(symbol >> shift & 1, zeros + ones, at - ones)
        return at

    def count_before(self, symbol: np.ndarray, at: np.ndarray) -> np.ndarray:
        return self.descend(symbol, at) - self.base[symbol]


def _joint_ranks(first: np.ndarray, second: np.ndarray, ahead: int) -> np.ndarray:
    """Ranks of (first at i, second at i + ahead); past the end counts as 0."""
    later = np.zeros_like(second)
    later[: max(0, len(second) - ahead)] = second[ahead:]
    return np.unique(first * (int(second.max(initial=0)) + 1) + later, return_inverse=True)[1]


class FMIndex:
    """Index of a text of numbers from 0 up, for patterns of up to ``window`` of them (at least 2)."""

    def __init__(self, text: np.ndarray, window: int):
        self.window, self.size = window, len(text)
        text = text.astype(np.int64)
        ranks, depth = {1: text}, 1
        while depth * 2 <= window:
            ranks[depth * 2] = _joint_ranks(ranks[depth], ranks[depth], depth)
            depth *= 2

        def to_depth(wanted: int) -> np.ndarray:
            reached, result = depth, ranks[depth]
            if wanted < depth:
                reached, result = depth // 2, ranks[depth // 2]
            for step in sorted(ranks, reverse=True):
                while reached + step <= wanted:
                    result = _joint_ranks(result, ranks[step], reached)
                    reached += step
            return result

        self.places = np.argsort(to_depth(window), kind="stable")
        # Rows that agree in all but the last word of a window: dropping that word widens a match to them.
        shorter = to_depth(window - 1)[self.places]
        starts = np.flatnonzero(np.concatenate([[True], shorter[1:] != shorter[:-1]])) if len(text) else np.array([], int)
        group = np.cumsum(np.isin(np.arange(len(text)), starts)) - 1
        self.widened_from = starts[group]
        self.widened_to = np.append(starts[1:], len(text))[group]
        n_symbols = int(text.max(initial=0)) + 1
        self.first_row = np.concatenate([[0], np.bincount(text, minlength=n_symbols).cumsum()[:-1]])
        self.transform = WaveletMatrix(text[self.places - 1], n_symbols)

    def earliest_matches(self, ends: np.ndarray, lengths: np.ndarray, text: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """(start, earliest occurrence) of every full window in stretches of the indexed ``text``.

        All stretches are read backwards in step.  A match grows by one word per
        step until it spans a window; then its last word is dropped each time, so
        every window costs one search step.
        """
        low, high = np.zeros(len(ends), np.int64), np.full(len(ends), self.size)
        starts, earliest = [], []
        order = np.argsort(-lengths, kind="stable")
        ends, lengths = ends[order], lengths[order]
        for step in range(int(lengths.max(initial=0))):
            alive = int(np.searchsorted(-lengths, -step, "left"))
            low, high, at = low[:alive], high[:alive], ends[:alive] - 1 - step
            if step >= self.window:
                low, high = self.widened_from[low], self.widened_to[low]
            word = text[at]
            both = self.transform.count_before(np.concatenate([word, word]), np.concatenate([low, high]))
            low, high = self.first_row[word] + both[:alive], self.first_row[word] + both[alive:]
            if step >= self.window - 1:
                starts.append(at)
                earliest.append(self.places[low])
        if not starts:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(starts), np.concatenate(earliest)
