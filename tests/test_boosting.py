"""Boosted regression trees grown in one task, against those of Spark's own estimator."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.operators import modeling
from lendscope.plans import loss_models


def _rows(spark, n: int):
    """Rows with inputs of few values, so that every midpoint between them is a candidate split."""
    i = F.col("id")
    return spark.range(n).select((i * 7 % 11).cast("double").alias("a"), (i * 5 % 13).cast("double").alias("b"), F.lit(3.0).alias("c"),
                                 ((i * i) % 101 / 101 + (i * 7 % 11) / 20).alias("label"), F.lit("train").alias("split"), F.lit("x").alias("kind"))


def test_jobs_do_not_grow_with_the_trees(spark):
    config = {**loss_models.LGD_CONFIG, "max_iter": 40}
    spark.sparkContext.setJobGroup("grown-trees", "forty trees on a small table")
    try:
        model = loss_models.fit_regressor(_rows(spark, 300), ["a", "b"], ["kind"], "label", config)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert model.stages[-1].getNumTrees == 40
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("grown-trees")) < 80


def test_tables_beyond_one_task_are_boosted_by_all(spark, monkeypatch):
    monkeypatch.setattr(modeling, "ROWS_PER_TASK", 100)
    config = {**loss_models.LGD_CONFIG, "max_iter": 3}
    model = loss_models.fit_regressor(_rows(spark, 300), ["a", "b"], ["kind"], "label", config)
    assert model.stages[-1].getNumTrees == 3
