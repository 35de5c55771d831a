"""Suffix arrays over byte texts: prefix-doubling refinement and common prefixes, both vectorized."""

from __future__ import annotations

import numpy as np


def _words(text: np.ndarray) -> np.ndarray:
    """The 8 bytes from each position on as a number that sorts like them; zeros follow the text."""
    padded = np.concatenate([text, np.zeros(8, dtype=np.uint8)])
    words = np.zeros(len(text), dtype=np.uint64)
    for k in range(8):
        words = words << np.uint64(8) | padded[k : k + len(text)]
    return words


def suffix_order(words: np.ndarray) -> np.ndarray:
    """The suffix array: all positions, sorted by the text from each on.

    The first sort is by 8 bytes. Each further round doubles the length by ranking positions on the rank of what
    follows, and only touches groups that are still tied (Larsson and Sadakane).
    """
    size = len(words)
    order = np.argsort(words)
    rank = np.zeros(size + 1, dtype=np.uint64)  # 0 stands for the end of the text
    ordered, where, length = words[order], np.arange(size), 8
    while True:
        starts = np.ones(len(where), dtype=bool)
        starts[1:] = ordered[1:] != ordered[:-1]
        first = where[np.maximum.accumulate(np.where(starts, np.arange(len(where)), 0))]
        rank[order[where]] = first + 1
        tied = ~starts
        tied[:-1] |= ~starts[1:]
        where = where[tied]
        if not len(where):
            return order
        own = order[where]
        keys = rank[own] << np.uint64(32) | rank[np.minimum(own + length, size)]
        sort = np.argsort(keys)
        order[where], ordered = own[sort], keys[sort]
        length *= 2


def common_prefixes(
    words: np.ndarray, before: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, most: int
) -> np.ndarray:
    """Bytes that each position has in common with `before`, its neighbour in suffix order (-1: none), up to `most`.

    Kasai's rule leaves each position all but one of the common bytes of the one to its left. It runs along all
    stretches (firsts, sizes) at the same time; positions outside them have no neighbour and get 0.
    """
    common = np.zeros(len(words) + 1, dtype=np.int64)
    last = len(words) - 1
    by_size = np.argsort(-sizes, kind="stable")
    firsts, sizes = firsts[by_size], sizes[by_size]
    known = np.append(before >= 0, False)
    for step in range(int(sizes.max(initial=0))):
        own = firsts[: np.searchsorted(-sizes, -step)] + step
        own = own[before[own] >= 0]
        other = before[own]
        length = np.zeros(len(own), dtype=np.int64)
        if step:
            left = before[own - 1]
            carried = (left >= 0) & known[left + 1]
            length[carried] = np.maximum(common[own - 1][carried] - 1, 0)
        going = np.arange(len(own))
        while len(going):
            a, b = own[going] + length[going], other[going] + length[going]
            differ = words[np.minimum(a, last)] ^ words[np.minimum(b, last)]
            same = np.full(len(going), 8)
            for k in range(8):
                same[differ >> np.uint64(8 * k) != 0] = 7 - k
            length[going] += same
            going = going[(same == 8) & (length[going] < most)]
        common[own] = length
    return np.minimum(common[:-1], most)


def repeated_starts(text: np.ndarray, firsts: np.ndarray, sizes: np.ndarray, length: int) -> np.ndarray:
    """Which positions of the stretches (firsts, sizes) start `length` bytes that another of them starts too.

    The `length` bytes from each such position on must lie in `text`.
    """
    wanted = np.zeros(len(text), dtype=bool)
    for first, size in zip(firsts.tolist(), sizes.tolist(), strict=True):
        wanted[first : first + size] = True
    words = _words(text)
    order = suffix_order(words)
    order = order[wanted[order]]
    before = np.full(len(text), -1, dtype=np.int64)
    before[order[1:]] = order[:-1]
    found = common_prefixes(words, before, firsts, sizes, length) >= length
    found[before[found]] = True
    return found
