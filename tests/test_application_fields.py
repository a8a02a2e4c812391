"""Application risk fields on hand-built rows, boundaries and missing parts included."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from lendscope.functions import applications as A

SCHEMA = ("person_age int, person_income bigint, loan_grade string, loan_int_rate double, "
          "cb_person_default_on_file string, loan_amnt bigint, loan_status string")


@pytest.fixture()
def rows(spark):
    data = [
        (25, 50_000, "A", 23.22, "Y", 10_000, "Default"),      # the score's maximum: 30 + 70 + 40
        (26, 50_001, "G", None, "N", 10_000, "Fully Paid"),    # missing rate contributes 0
        (65, 100_000, "Z", 46.44, None, 0, None),              # unknown grade 0, rate capped at 40
        (66, 100_001, None, 0.0, "Y", None, "closed"),
        (None, None, "B", 11.61, "N", 5_000, "Current"),
    ]
    return spark.createDataFrame(data, SCHEMA)


def test_rule_score_and_bands(rows):
    out = rows.select(A.risk_score().alias("s"), A.age_group().alias("a"), A.income_bracket().alias("i"),
                      A.lgd_estimate().alias("l"), A.final_status().alias("f")).collect()
    assert [r["s"] for r in out] == [140.0, 10.0, 40.0, 30.0, 80.0]
    assert [r["a"] for r in out] == ["18-25", "26-35", "51-65", "65+", None]
    assert [r["i"] for r in out] == ["Low", "Medium", "Medium", "High", None]
    assert [r["l"] for r in out] == [0.1, 0.7, 0.4, 0.4, 0.2]
    assert [r["f"] for r in out] == ["Default", "Closed", "Active", "Closed", "Active"]


def test_annuity_examples(spark):
    df = spark.createDataFrame([(10_000, 12.0), (10_000, 0.0)], "loan_amnt bigint, loan_int_rate double")
    got = [r[0] for r in df.select(A.annuity_installment(36)).collect()]
    assert got[0] == pytest.approx(332.14, abs=0.01)
    assert got[1] == pytest.approx(277.78, abs=0.01)


def test_implied_term_needs_positive_inputs(spark):
    df = spark.createDataFrame([(10_000, 12.0, 332.15), (10_000, 12.0, 50.0), (10_000, None, 300.0),
                                (1_000, 12.0, 900.0)], "loan_amnt bigint, loan_int_rate double, monthly_payment double")
    got = [r[0] for r in df.select(A.implied_term()).collect()]
    assert got == [36, None, None, 6]
    assert df.select(F.count_if(A.implied_term().isNull())).first()[0] == 2


def test_implied_term_worked_examples(spark):
    df = spark.createDataFrame([(10_000, 12.0, 500.0), (10_000, 12.0, 90.0)],
                               "loan_amnt bigint, loan_int_rate double, monthly_payment double")
    assert [r[0] for r in df.select(A.implied_term()).collect()] == [23, None]
