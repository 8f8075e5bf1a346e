"""FM-index over a shard of words: wavelet-matrix ranks, backward search and sampled positions.

A text is an array of word codes; code 0 separates pieces that no match may
span.  Everything works on arrays of patterns at once.
"""

from __future__ import annotations

import numpy as np

ONE = np.uint64(1)


def suffix_order(text: np.ndarray) -> np.ndarray:
    """Positions of all suffixes in order; a separator sorts first, earlier ones before later ones.

    The text must end with a separator.  Suffixes are sorted by as many leading
    words as fit in 64 bits beside the position, then groups of ties are
    refined by doubling the compared length.
    """
    n = len(text)
    place = max(1, int(n - 1).bit_length())
    bits = max(1, int(text.max()).bit_length())
    depth = max(1, (64 - place) // bits)
    key = np.zeros(n, np.uint64)
    ended = np.zeros(n, bool)
    for k in range(depth):
        code = np.zeros(n, np.uint64)
        code[:max(0, n - k)] = text[k:]
        code[ended] = 0
        ended |= code == 0
        key = (key << np.uint64(bits)) | code
    packed = np.sort((key << np.uint64(place)) | np.arange(n, dtype=np.uint64))
    order = (packed & np.uint64((1 << place) - 1)).astype(np.int64)
    key = packed >> np.uint64(place)
    head = np.ones(n, bool)
    head[1:] = (key[1:] != key[:-1]) | ended[order[1:]]
    rank = np.empty(n, np.int64)
    group = np.maximum.accumulate(np.where(head, np.arange(n), 0))
    rank[order] = group
    tied = ~head
    tied[:-1] |= ~head[1:]
    at = np.flatnonzero(tied)
    while len(at):
        suffixes = order[at]
        pair = rank[suffixes] * np.int64(n) + rank[suffixes + depth]
        by = np.argsort(pair)
        order[at] = suffixes = suffixes[by]
        pair = pair[by]
        head = np.ones(len(at), bool)
        head[1:] = pair[1:] != pair[:-1]
        rank[suffixes] = at[np.maximum.accumulate(np.where(head, np.arange(len(at)), 0))]
        tied = ~head
        tied[:-1] |= ~head[1:]
        at = at[tied]
        depth *= 2
    return order


class WaveletMatrix:
    """Counts of a symbol before a position, in packed bits with one running count per 64."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        self.size = len(symbols)
        self.levels = []
        symbols = symbols.astype(np.uint32)
        for bit in range(max(1, int(n_symbols - 1).bit_length()) - 1, -1, -1):
            ones = (symbols >> np.uint32(bit)) & np.uint32(1) != 0
            packed = np.packbits(ones, bitorder="little")
            blocks = np.zeros((len(packed) // 8 + 2) * 8, np.uint8)
            blocks[:len(packed)] = packed
            blocks = blocks.view(np.uint64)
            before = np.zeros(len(blocks), np.int64)
            np.cumsum(np.bitwise_count(blocks[:-1]), out=before[1:])
            zeros = self.size - int(before[-1])
            self.levels.append((bit, blocks, before, zeros))
            symbols = np.concatenate([symbols[~ones], symbols[ones]])
        self.begin = np.zeros(n_symbols, np.int64)
        new = np.flatnonzero(np.concatenate([[True], symbols[1:] != symbols[:-1]])) if self.size else []
        self.begin[symbols[new]] = new

    def rank(self, symbols: np.ndarray, before: np.ndarray) -> np.ndarray:
        """How often each symbol occurs before the position beside it."""
        at = before
        for bit, blocks, counts, zeros in self.levels:
            word = at >> 6
            below = (ONE << (at & 63).astype(np.uint64)) - ONE
            ones = counts[word] + np.bitwise_count(blocks[word] & below)
            at = np.where((symbols >> bit) & 1, zeros + ones, at - ones)
        return at - self.begin[symbols]

    def symbol(self, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The symbol at each position and how often it occurs before it."""
        found = np.zeros(len(at), np.int64)
        for bit, blocks, counts, zeros in self.levels:
            word, low = at >> 6, (at & 63).astype(np.uint64)
            one = (blocks[word] >> low) & ONE != 0
            ones = counts[word] + np.bitwise_count(blocks[word] & ((ONE << low) - ONE))
            at = np.where(one, zeros + ones, at - ones)
            found |= one.astype(np.int64) << bit
        return found, at - self.begin[found]


class FMIndex:
    """Self-index of one shard; ``text`` must end with a separator (code 0)."""

    def __init__(self, text: np.ndarray, n_symbols: int, sample: int = 0):
        order = suffix_order(text)
        self.size = len(text)
        self.ranks = WaveletMatrix(text[order - 1], n_symbols)
        self.before = np.concatenate([[0], np.cumsum(np.bincount(text, minlength=n_symbols))])
        if sample:  # also where a piece starts, so that a walk never crosses a separator
            known = (order % sample == 0) | (text[order - 1] == 0)
            self.position = np.where(known, order, -1).astype(np.int32)

    def extend(self, codes: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Ranges of suffixes that start with each code followed by what the given range starts with."""
        both = self.ranks.rank(np.concatenate([codes, codes]), np.concatenate([low, high]))
        start = self.before[codes]
        return start + both[:len(codes)], start + both[len(codes):]

    def search(self, patterns: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Suffix range of each pattern (rows, aligned left, of the given lengths)."""
        low, high = np.zeros(len(patterns), np.int64), np.full(len(patterns), self.size, np.int64)
        for step in range(int(lengths.max(initial=0))):
            live = np.flatnonzero((lengths > step) & (low < high))
            codes = patterns[live, lengths[live] - 1 - step].astype(np.int64)
            low[live], high[live] = self.extend(codes, low[live], high[live])
        return low, high

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Text positions of suffixes, walking back to the nearest sampled one."""
        found, walked = self.position[rows].astype(np.int64), 0
        open_ = np.flatnonzero(found < 0)
        rows = rows[open_]
        while len(open_):
            walked += 1
            symbols, count = self.ranks.symbol(rows)
            rows = self.before[symbols] + count
            position = self.position[rows]
            found[open_] = np.where(position >= 0, position + walked, -1)
            rows, open_ = rows[position < 0], open_[position < 0]
        return found
