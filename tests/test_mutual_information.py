"""Mutual information against a plain computation on distinct values, and its ranking."""

from __future__ import annotations

import random
from collections import Counter
from math import log

from lendscope.operators.selection import mutual_information


def plain(pairs: list[tuple[float, int]]) -> float:
    n, both, x, y = len(pairs), Counter(pairs), Counter(a for a, _ in pairs), Counter(b for _, b in pairs)
    return sum(count / n * log(count * n / (x[a] * y[b])) for (a, b), count in both.items())


def test_few_valued_features_match_a_plain_computation(spark):
    """Four equally frequent values fall into bins of their own, so binning loses nothing."""
    draw, rows = random.Random(7), []
    for n in range(800):
        target = int(draw.random() < 0.3)
        rows.append((target, float(n % 4), float(n // 4 % 4) if draw.random() < 0.5 else float(3 * target), float(target), 1.0))
    names = ["noise", "mixed", "copy", "constant"]
    table = spark.createDataFrame(rows, ", ".join(["target int", *[f"{name} double" for name in names]]))
    found = mutual_information(table, names, "target", bins=20, k=2).collect()
    expected = {name: plain([(row[k + 1], row[0]) for row in rows]) for k, name in enumerate(names)}
    assert [row.feature for row in found] == sorted(names, key=lambda name: -expected[name])
    assert all(abs(row.mutual_info - expected[row.feature]) < 1e-9 for row in found)
    assert [(row.rank, row.selected) for row in found] == [(1, True), (2, True), (3, False), (4, False)]
