"""Champion against challenger on small made-up scores."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from lendscope.plans.model_promotion import compare_models

SCHEMA = "score_id long, loan_id string, model_name string, score_month date, split string, target int, score double"


def scores(spark):
    """A challenger that ranks 60 loans rightly, a champion that ranks them at random, and rows that do not count."""
    month, rows = date(2024, 6, 30), []
    for n in range(60):
        rows += [(n, f"L{n}", "old", month, "test", n % 2, (n * 37 % 60) / 60), (100 + n, f"L{n}", "new", month, "test", n % 2 if n % 5 else None, n % 2 * 0.5 + n / 200)]
    # An older repeat, a loan with two outcomes, one with a single score, a training loan and a month with one default.
    rows += [(-1, "L3", "new", month, "test", 1, 0.0), (200, "X", "old", month, "test", 1, 0.1), (201, "X", "new", month, "test", 0, 0.9),
             (202, "Y", "new", month, "test", 1, 0.0), (203, "Z", "old", month, "train", 1, 0.0), (204, "Z", "new", month, "train", 1, 0.0)]
    rows += [(300 + 2 * n + k, f"L{n}", name, date(2024, 7, 31), "test", int(n == 0), 0.5) for n in range(5) for k, name in enumerate(["old", "new"])]
    return spark.createDataFrame(rows, SCHEMA)


def test_a_clearly_better_challenger_is_promoted(spark):
    table = scores(spark)
    row, = compare_models(table, "old", "new").collect()
    assert (row.loans, row.defaults, row.auc_challenger, row.decision) == (60, 30, 1.0, "promote")
    back, = compare_models(table, "new", "old").collect()
    assert back.decision == "keep" and abs(back.difference + row.difference) < 1e-12 and abs(back.std_error - row.std_error) < 1e-12


def test_only_the_order_of_scores_matters(spark):
    table = scores(spark)
    assert compare_models(table, "old", "new").collect() == compare_models(table.withColumn("score", F.exp(F.col("score") * 3)), "old", "new").collect()


def test_empty_table(spark):
    assert compare_models(spark.createDataFrame([], SCHEMA), "old", "new").count() == 0
