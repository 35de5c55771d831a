"""Cutting-stock patterns by column generation, on a histogram of item sizes.

The histogram has at most `capacity` sizes, so this runs on the driver whatever the number of items.
"""

from __future__ import annotations

import numpy as np

# Columns are added until no pattern can lower the number of bins by more than this share.
TOLERANCE = 1e-4


def best_pattern(values: np.ndarray, sizes: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The pattern of most total value that fits the capacity (unbounded knapsack)."""
    best = np.zeros(capacity + 1)
    took = np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            totals = best[room - sizes[:fits]] + values[:fits]
            k = int(totals.argmax())
            if totals[k] > best[room]:
                best[room], took[room] = totals[k], k
    pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
    while room > 0:
        if took[room] < 0:
            room -= 1
        else:
            pattern[took[room]] += 1
            room -= int(sizes[took[room]])
    return float(best[capacity]), pattern


def relaxed_patterns(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a column) and how often the linear program uses each, fractions included."""
    basis = np.diag(capacity // sizes).astype(float)
    inverse = np.diag(1 / np.diag(basis))
    used = inverse @ counts
    while True:
        value, pattern = best_pattern(inverse.sum(axis=0), sizes, capacity)
        if value <= 1 + TOLERANCE:
            return basis, used
        enters = inverse @ pattern
        with np.errstate(divide="ignore", invalid="ignore"):
            ratios = np.where(enters > 1e-9, used / enters, np.inf)
        leaves = int(ratios.argmin())
        step = ratios[leaves]
        used -= step * enters
        used[leaves] = step
        basis[:, leaves] = pattern
        row = inverse[leaves] / enters[leaves]
        inverse -= np.outer(enters, row)
        inverse[leaves] = row


def fill_greedily(sizes: np.ndarray, counts: np.ndarray, capacity: int) -> list[np.ndarray]:
    """Bins for a few items, the largest that fits first."""
    left, bins = counts.copy(), []
    while left.any():
        pattern, room = np.zeros(len(sizes), dtype=np.int64), capacity
        for k in range(len(sizes) - 1, -1, -1):
            take = min(int(left[k]), room // int(sizes[k]))
            pattern[k] += take
            room -= take * int(sizes[k])
        left -= pattern
        bins.append(pattern)
    return bins


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[tuple[dict[int, int], int]]:
    """Patterns ({size: items}) with whole repetitions that hold every item of the histogram exactly once."""
    if not histogram:
        return []
    sizes = np.array(sorted(histogram))
    counts = np.array([histogram[int(s)] for s in sizes])
    basis, used = relaxed_patterns(sizes, counts, capacity)
    times = np.floor(used + 1e-6).astype(np.int64).clip(0)
    patterns = basis.T.round().astype(np.int64)
    for k in range(len(times)):  # rounding must not place an item twice
        while times[k] and patterns[k][patterns.T @ times > counts].any():
            times[k] -= 1
    rest = fill_greedily(sizes, counts - patterns.T @ times, capacity)
    chosen = [*zip(patterns, times, strict=True), *((p, 1) for p in rest)]
    return [({int(s): int(n) for s, n in zip(sizes, p, strict=True) if n}, int(t)) for p, t in chosen if t]
