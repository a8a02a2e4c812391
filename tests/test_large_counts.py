"""Formulas that multiply row counts hold beyond four billion rows."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.operators import metrics, order_stats


def test_auc_of_billions_of_rows(spark, monkeypatch):
    """Each row stands for five billion equal ones."""
    plain = order_stats.value_weights

    def weighty(*args, **kwargs):
        counts = plain(*args, **kwargs)
        return counts.select(*[(F.col(c) * 5_000_000_000).alias(c) if c in ("n", "pos", "neg") else F.col(c) for c in counts.columns])

    monkeypatch.setattr(order_stats, "value_weights", weighty)
    rows = spark.createDataFrame([("m", 0.9, 1), ("m", 0.8, 0), ("m", 0.7, 1), ("m", 0.1, 0)], "model string, score double, target int")
    assert metrics.ranking_metrics(rows, ["model"]).first()["auc"] == pytest.approx(0.75)
