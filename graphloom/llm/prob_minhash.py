"""ProbMinHash signatures of weighted word shingles, for many texts at once.

Each shingle is a Poisson process whose rate is its share of the text's
shingles; every arrival falls into a random register, and a register keeps the
shingle that arrives first.  Two texts agree in a register with the probability
Jaccard similarity of their shingle weights.  A shingle is dropped once its
next arrival cannot beat any register of its text.
"""

from __future__ import annotations

import numpy as np

from graphloom.llm.words import Words, mix, window_hashes

STEP = np.uint64(0x9E3779B97F4A7C15)


def weighted_shingles(words: Words, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text number, hash and count of each distinct shingle, ordered by text; a shorter text is one shingle.

    A hash keeps its first 40 bits in every batch, so that equal shingles of any two texts agree.
    """
    n_texts, sizes = len(words.first) - 1, np.diff(words.first)
    hashes = words.hashes()
    doc = np.repeat(np.arange(n_texts), sizes)
    shingles = window_hashes(hashes, width)
    whole = doc[:len(shingles)] == doc[len(doc) - len(shingles):]
    keys, owner = shingles[whole], doc[:len(shingles)][whole]
    short = np.flatnonzero((sizes > 0) & (sizes < width))
    if len(short):
        first = words.first[short]
        h = hashes[first]
        for k in range(1, width):
            more = sizes[short] > k
            h[more] = mix(h[more] * np.uint64(3) + hashes[first[more] + k])
        keys, owner = np.concatenate([keys, h]), np.concatenate([owner, short])
    bits = np.uint64(40)
    packed = np.sort((owner.astype(np.uint64) << bits) | (keys >> (np.uint64(64) - bits)))
    new = np.flatnonzero(np.concatenate([[True], packed[1:] != packed[:-1]])) if len(packed) else np.zeros(0, np.int64)
    count = np.diff(np.append(new, len(packed)))
    packed = packed[new]
    return (packed >> bits).astype(np.int64), packed << (np.uint64(64) - bits), count


def signatures(doc: np.ndarray, shingle: np.ndarray, count: np.ndarray, n_texts: int, size: int) -> np.ndarray:
    """One row of ``size`` registers per text, each naming a shingle by 32 bits; texts without shingles keep zeros."""
    total = np.bincount(doc, count, n_texts)
    scale = total[doc] / count
    # Arrival time (as ordered bits of a float) above the shingle's name: the minimum keeps both.
    registers = np.full(n_texts * size, np.iinfo(np.uint64).max, np.uint64)
    name, state, time = mix(shingle) >> np.uint64(32), shingle, np.zeros(len(doc), np.float32)
    while len(doc):
        state = state + STEP
        draw = mix(state)
        time = time - (np.log(((draw >> np.uint64(40)) + np.uint64(1)) * 2.0 ** -24) * scale).astype(np.float32)
        slot = doc * size + ((draw & np.uint64(0xFFFFFFFF)) * np.uint64(size) >> np.uint64(32)).astype(np.int64)
        np.minimum.at(registers, slot, (time.view(np.uint32).astype(np.uint64) << np.uint64(32)) | name)
        texts = np.flatnonzero(np.bincount(doc, minlength=1))
        last = np.zeros(n_texts, np.uint64)
        last[texts] = registers.reshape(n_texts, size)[texts].max(axis=1) >> np.uint64(32)
        live = time.view(np.uint32) < last[doc]
        doc, state, scale, name, time = doc[live], state[live], scale[live], name[live], time[live]
    rows = registers.reshape(n_texts, size)
    return np.where(rows == np.iinfo(np.uint64).max, 0, rows & np.uint64(0xFFFFFFFF)).astype(np.uint32)


def probability_jaccard(a: np.ndarray, x: np.ndarray, b: np.ndarray, y: np.ndarray) -> float:
    """Exact similarity of two texts from their sorted shingle hashes and counts.

    Sum over common shingles i of 1 / sum_j max(x_j / x_i, y_j / y_i), with weights x and y that each sum to 1.
    Sorted by x / y, the inner sum takes its y part from smaller ratios and its x part from the others.
    """
    common, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
    if not len(common):
        return 0.0
    x, y = x / x.sum(), y / y.sum()
    x, y, only_x, only_y = x[i], y[j], 1 - x[i].sum(), 1 - y[j].sum()
    by = np.argsort(x / y)
    x, y = x[by], y[by]
    below = only_y + np.cumsum(y) - y
    above = only_x + np.cumsum(x[::-1])[::-1]
    return float((1 / (above / x + below / y)).sum())
