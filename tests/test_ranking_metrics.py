"""Ranking metrics on small hand-made score tables, ties and empty classes included."""

from __future__ import annotations

import pytest

from lendscope.operators import metrics


def test_auc_and_ks_of_the_worked_example(spark):
    df = spark.createDataFrame([("m", 0, 0.1), ("m", 0, 0.4), ("m", 1, 0.35), ("m", 1, 0.8)],
                               "g string, target int, score double")
    r = metrics.ranking_metrics(df, ["g"]).first()
    assert r["auc"] == pytest.approx(0.75)
    assert r["ks"] == pytest.approx(0.5)
    assert r["ks_score"] == pytest.approx(0.1)


def test_ties_count_half_and_transforms_keep_auc(spark):
    df = spark.createDataFrame([("m", 0, 0.5), ("m", 1, 0.5), ("m", 0, 0.2), ("m", 1, 0.9)],
                               "g string, target int, score double")
    assert metrics.ranking_metrics(df, ["g"]).first()["auc"] == pytest.approx(0.875)
    cubed = df.selectExpr("g", "target", "pow(score, 3) AS score")
    assert metrics.ranking_metrics(cubed, ["g"]).first()["auc"] == pytest.approx(0.875)


def test_single_class_gives_null(spark):
    df = spark.createDataFrame([("m", 0, 0.3), ("m", 0, 0.7)], "g string, target int, score double")
    r = metrics.ranking_metrics(df, ["g"]).first()
    assert r["auc"] is None and r["ks"] is None
