"""Bands of an ordered scale whose event rate rises from band to band."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np


def pool_adjacent(rows: Sequence[int], events: Sequence[int]) -> list[int]:
    """Ends of the runs of values that remain after pooling neighbours until the event rate rises strictly."""
    pools: list[tuple[int, int, int]] = []  # rows, events, end
    for end, (n, hits) in enumerate(zip(rows, events), 1):
        pool = (int(n), int(hits), end)
        while pools and pools[-1][1] * pool[0] >= pool[1] * pools[-1][0]:
            n_before, hits_before, _ = pools.pop()
            pool = (n_before + pool[0], hits_before + pool[1], end)
        pools.append(pool)
    return [end for _, _, end in pools]


def rising_bands(rows: Sequence[int], events: Sequence[int], most: int) -> list[int]:
    """Ends of at most ``most`` bands with strictly rising event rates and the least variance within bands.

    ``rows`` and ``events`` count each value of the scale, in order.  The best bands are
    unions of the pooled runs, so only the ends of those are tried, by dynamic programming.
    """
    ends = [0, *pool_adjacent(rows, events)]
    n = np.concatenate([[0], np.cumsum(np.asarray(rows, dtype=np.int64))])[ends].astype(float)
    hits = np.concatenate([[0], np.cumsum(np.asarray(events, dtype=np.int64))])[ends].astype(float)
    runs = len(ends) - 1
    best, chosen = np.full(runs + 1, np.inf), []
    best[0] = 0.0
    for _ in range(min(most, runs)):
        following, start = np.full(runs + 1, np.inf), np.zeros(runs + 1, dtype=int)
        for end in range(1, runs + 1):
            size, found = n[end] - n[:end], hits[end] - hits[:end]
            costs = best[:end] + found * (1 - found / size)
            start[end] = int(costs.argmin())
            following[end] = costs[start[end]]
        best = following
        chosen.append(start)
    bands, end = [], runs
    for start in reversed(chosen):
        bands.append(ends[end])
        end = int(start[end])
    return bands[::-1]
