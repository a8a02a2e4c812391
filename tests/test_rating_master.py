"""Learned rating bands against all divisions of a short scale, and on the loans of the sample."""

from __future__ import annotations

import random
from itertools import combinations

from lendscope.operators.monotone_bins import rising_bands
from lendscope.plans.rating_master import rating_master_calibration


def _cost(rows, events, ends) -> float | None:
    """Variance within the bands, or None if the rates do not rise strictly."""
    cost, before, start = 0.0, -1.0, 0
    for end in ends:
        n, hits = sum(rows[start:end]), sum(events[start:end])
        if hits / n <= before:
            return None
        cost, before, start = cost + hits * (1 - hits / n), hits / n, end
    return cost


def test_no_other_division_is_better():
    chance = random.Random(8)
    for _ in range(200):
        size, most = chance.randint(1, 8), chance.randint(1, 4)
        rows = [chance.randint(1, 9) for _ in range(size)]
        events = [chance.randint(0, n) for n in rows]
        costs = [_cost(rows, events, [*cuts, size]) for k in range(most) for cuts in combinations(range(1, size), k)]
        found = rising_bands(rows, events, most)
        assert len(found) <= most and found[-1] == size
        assert abs(_cost(rows, events, found) - min(c for c in costs if c is not None)) < 1e-9


def test_learned_master_of_the_sample(spark, sf01_dir, scratch_dir):
    bands = sorted(rating_master_calibration(spark, sf01_dir, f"{scratch_dir}/master").collect())
    assert [b.band for b in bands] == list(range(1, len(bands) + 1)) and 1 < len(bands) <= 14
    for low, high in zip(bands, bands[1:]):
        assert low.default_rate < high.default_rate and low.pd_to < high.pd_from
    assert all(b.pd_from <= b.mean_pd <= b.pd_to and b.first_code and b.last_code for b in bands)
    assert spark.read.parquet(f"{scratch_dir}/master").count() == len(bands)
