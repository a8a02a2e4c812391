"""Bin packing by bin completion over the histogram of item lengths."""

from __future__ import annotations

from bisect import bisect_right
from itertools import combinations

# Search steps inside one bin, fillings kept for branching, and bins tried in all.
MOST_STEPS = 3_000
MOST_FILLINGS = 6
MOST_BINS_TRIED = 6_000

Filling = tuple[int, ...]


class _Stock:
    """Items left, by length."""

    def __init__(self, counts: dict[int, int]):
        self.counts = dict(counts)
        self.lengths = sorted(length for length, count in counts.items() if count)

    def change(self, filling: Filling, times: int) -> None:
        """Take ``times`` copies of a filling out, or put them back if negative."""
        for length in set(filling):
            left = self.counts[length] - times * filling.count(length)
            if left and not self.counts[length]:
                self.lengths.insert(bisect_right(self.lengths, length), length)
            elif not left:
                del self.lengths[bisect_right(self.lengths, length) - 1]
            self.counts[length] = left

    def supply(self, filling: Filling) -> int:
        return min(self.counts[length] // filling.count(length) for length in set(filling))


def _dominated(filling: Filling, room: int, lengths: list[int]) -> bool:
    """Whether one longer item could stand in for one or two of the added items."""
    slack = room - sum(filling[1:])
    if not slack:
        return False
    for size in (1, 2):
        for part in combinations(filling[1:], size):
            fit = lengths[bisect_right(lengths, sum(part) + slack) - 1]
            if fit > sum(part) and fit not in filling:
                return True
    return bool(lengths) and lengths[0] <= slack and lengths[0] not in filling


def fillings(stock: _Stock, capacity: int) -> list[Filling]:
    """Undominated fillings around the largest item, fullest first; the search ends at a full bin."""
    largest = stock.lengths[-1]
    found: list[Filling] = []
    steps = 0
    path = [largest]
    room = capacity - largest
    fit = largest
    while True:
        steps += 1
        at = bisect_right(stock.lengths, min(fit, room)) - 1
        while at >= 0 and path.count(stock.lengths[at]) >= stock.counts[stock.lengths[at]]:
            at -= 1
        if at >= 0 and room:
            fit = stock.lengths[at]
            path.append(fit)
            room -= fit
            continue
        found.append(tuple(path))
        if not room or steps > MOST_STEPS or len(path) == 1:
            break
        last = path.pop()
        room += last
        fit = last - 1
        # The shortest item cannot be replaced by a shorter one: step back further.
        while fit < stock.lengths[0] and len(path) > 1:
            last = path.pop()
            room += last
            fit = last - 1
        if fit < stock.lengths[0]:
            break
    found.sort(key=sum, reverse=True)
    kept: list[Filling] = []
    for filling in found:
        if len(kept) == MOST_FILLINGS:
            break
        if filling not in kept and not (kept and _dominated(filling, capacity - largest, stock.lengths)):
            kept.append(filling)
    return kept


def complete_bins(counts: dict[int, int], capacity: int) -> list[tuple[Filling, int]]:
    """Pack items into few bins; returns fillings with the number of bins that use each.

    ``counts`` maps a length to its number of items.  The branch always fills a bin
    around the largest item left, and repeats that filling as long as the supply
    lasts.  The first descent takes the best-fitting filling each time and is the
    incumbent.  Later branches are cut once their waste reaches that of the incumbent.
    The search ends when no packing can be better, or after a fixed number of bins.
    """
    stock = _Stock(counts)
    total = sum(length * count for length, count in counts.items())
    fewest = max(-(-total // capacity), sum(count for length, count in counts.items() if 2 * length > capacity))
    best: list[tuple[Filling, int]] = []
    best_bins = None
    trail: list[tuple[list[Filling], Filling, int]] = []
    options = fillings(stock, capacity) if stock.lengths else []
    tried = bins = waste = 0
    while True:
        if options and (best_bins is None or tried < MOST_BINS_TRIED):
            tried += 1
            filling, options = options[0], options[1:]
            times = stock.supply(filling)
            spare = times * (capacity - sum(filling))
            if best_bins is not None and waste + spare > (best_bins - 1) * capacity - total:
                continue
            stock.change(filling, times)
            trail.append((options, filling, times))
            bins, waste = bins + times, waste + spare
            if stock.lengths:
                options = fillings(stock, capacity)
                continue
            best, best_bins = [(f, n) for _, f, n in trail], bins
            if best_bins == fewest:
                return best
            options = []
        if not trail or tried >= MOST_BINS_TRIED:
            return best
        options, filling, times = trail.pop()
        stock.change(filling, -times)
        bins, waste = bins - times, waste - times * (capacity - sum(filling))
