"""Exact distributed order statistics against numpy on random data with ties, over many partitions."""

from __future__ import annotations

import numpy as np
import pytest

from lendscope.operators import order_stats


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_interpolated_quantiles_match_numpy(spark, seed):
    rng = np.random.default_rng(seed)
    groups = {"a": rng.integers(0, 50, 700).astype(float),       # many ties
              "b": rng.normal(size=333),
              "c": np.array([5.0])}                               # a single value
    rows = [(g, float(v)) for g, vals in groups.items() for v in vals] + [("a", None), ("d", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(7)
    fractions = {"p0": 0.0, "p10": 0.1, "p25": 0.25, "p50": 0.5, "p90": 0.9, "p100": 1.0}
    got = {(r["g"], r["key"]): r["quantile"]
           for r in order_stats.interpolated_quantiles(df, ["g"], "v", fractions, buckets=4).collect()}
    for g, vals in groups.items():
        for key, p in fractions.items():
            assert got[(g, key)] == pytest.approx(float(np.quantile(vals, p)), abs=1e-9)
    assert not any(g == "d" for g, _ in got)


def test_running_totals_are_exact_across_buckets(spark):
    rng = np.random.default_rng(5)
    vals = rng.integers(0, 200, 2000)
    df = spark.createDataFrame([("x", int(v)) for v in vals], "g string, v long").repartition(5)
    counts = order_stats.value_weights(df, ["g"], "v")
    cum = {r["value"]: r["cum_n"] for r in order_stats.running_totals(counts, ["g"], ["n"], buckets=8).collect()}
    for v in set(vals.tolist()):
        assert cum[v] == int((vals <= v).sum())
