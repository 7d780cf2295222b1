"""Which lengths to put together in sequences of one capacity, as a cutting-stock plan.

The plan works on a histogram of piece lengths, so its size depends on the capacity
alone.  Patterns (how many pieces of each length class share a sequence) come from
column generation: a linear program over the patterns so far prices the classes, and a
knapsack over these prices finds the pattern that helps most, until none helps.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

#: The program ends once no plan can use fewer sequences by more than this share.
GAP = 0.001


@dataclass
class Slots:
    """Where pieces go: pieces ``rank`` to the next row's rank of a class fill sequences from ``sequence`` on, ``copies`` in each."""

    length_class: np.ndarray
    rank: np.ndarray
    sequence: np.ndarray
    copies: np.ndarray

    def sequences(self, length_class: np.ndarray, rank: np.ndarray) -> np.ndarray:
        """The sequence of each piece, given its class and its rank among the class's pieces."""
        span = np.int64(1) << np.int64(40)
        if len(rank) and rank.max() >= span:
            raise ValueError("more than 2^40 pieces of one length class")
        row = np.searchsorted(self.length_class * span + self.rank, length_class * span + rank, side="right") - 1
        return self.sequence[row] + (rank - self.rank[row]) // self.copies[row]


def best_pattern(sizes: np.ndarray, prices: np.ndarray, capacity: int) -> tuple[float, np.ndarray]:
    """The unbounded knapsack of greatest price; ``sizes`` ascend."""
    best, pick = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(1, capacity + 1):
        best[room] = best[room - 1]
        fits = np.searchsorted(sizes, room, side="right")
        if fits:
            values = best[room - sizes[:fits]] + prices[:fits]
            i = int(values.argmax())
            if values[i] > best[room]:
                best[room], pick[room] = values[i], i
    pattern, room = np.zeros(len(sizes), np.int64), capacity
    while room > 0:
        if pick[room] < 0:
            room -= 1
        else:
            pattern[pick[room]] += 1
            room -= sizes[pick[room]]
    return best[capacity], pattern


def patterns(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Patterns (one a row) and how often to use each, as the linear program has it (not whole numbers)."""
    count = len(sizes)
    fill = capacity // sizes
    columns = np.diag(fill)
    inverse, used = np.diag(1.0 / fill), demand / fill
    least = sizes @ demand / capacity  # no plan uses fewer sequences
    for _ in range(50 * count):  # every step leaves a usable plan, so a bound on steps is safe
        prices = inverse.sum(axis=0)
        value, pattern = best_pattern(sizes, prices, capacity)
        least = max(least, used.sum() / value)
        if used.sum() <= least * (1 + GAP):
            break
        change = inverse @ pattern
        ratio = np.full(count, np.inf)
        np.divide(used, change, out=ratio, where=change > 1e-9)
        out = int(ratio.argmin())
        step = ratio[out]
        used = np.maximum(used - step * change, 0)
        used[out] = step
        columns[:, out] = pattern
        row = inverse[out] / change[out]
        inverse -= np.outer(change, row)
        inverse[out] = row
    return columns.T, used


def plan(sizes: np.ndarray, demand: np.ndarray, capacity: int) -> Slots:
    """A place for each of ``demand[i]`` pieces of size ``sizes[i]`` (ascending, distinct, at most ``capacity``).

    Patterns are used a whole number of times, rounded down; the few pieces left over
    go, largest first, to the first further sequence with room.
    """
    used_patterns: list[tuple[np.ndarray, int]] = []
    left = demand.astype(np.int64).copy()
    if len(sizes):
        for pattern, used in zip(*patterns(sizes, demand.astype(float), capacity)):
            times = int(used + 1e-6)
            times = min([times, *(left[pattern > 0] // pattern[pattern > 0]).tolist()])
            if times:
                used_patterns.append((pattern, times))
                left -= times * pattern
    rooms: list[int] = []
    rest: list[np.ndarray] = []
    for i in reversed(range(len(sizes))):
        for _ in range(left[i]):
            at = next((k for k, room in enumerate(rooms) if room >= sizes[i]), len(rooms))
            if at == len(rooms):
                rooms.append(capacity)
                rest.append(np.zeros(len(sizes), np.int64))
            rooms[at] -= sizes[i]
            rest[at][i] += 1
    rows, taken, sequence = [], np.zeros(len(sizes), np.int64), 0
    for pattern, times in [*used_patterns, *((p, 1) for p in rest)]:
        for i in np.flatnonzero(pattern):
            rows.append((sizes[i], taken[i], sequence, pattern[i]))
            taken[i] += times * pattern[i]
        sequence += times
    table = np.array(sorted(rows), np.int64).reshape(-1, 4)
    return Slots(*table.T)
