"""Observed loss and exposure targets and status classes on hand-made tape rows."""

from __future__ import annotations

import pytest

from lendscope.functions.tape import clean_status, observed_targets


def test_targets_and_status_classes(spark):
    rows = [("a", "Charged Off", 1000.0, 300.0, 100.0, 50.0),
            ("b", "Fully Paid", 1000.0, 1000.0, 0.0, 0.0),
            ("c", "Default", 0.0, 0.0, 0.0, 10.0),
            ("d", "charged off ", 500.0, 0.0, 900.0, 5.0),
            ("e", None, None, 1.0, 1.0, 1.0)]
    df = spark.createDataFrame(rows, "loan_id string, loan_status string, funded_amnt double, total_rec_prncp double, "
                                     "recoveries double, out_prncp double")
    out = {r["loan_id"]: r for r in df.select("loan_id", clean_status().alias("cls"),
                                              *[v.alias(k) for k, v in observed_targets().items()]).collect()}
    assert out["a"]["cls"] == "Default" and out["a"]["default_flag"] == 1
    assert out["a"]["loss_amount"] == 600.0 and out["a"]["loss_rate"] == pytest.approx(0.6)
    assert out["a"]["ead_ratio"] == pytest.approx(0.05)
    assert out["b"]["cls"] == "Paid" and out["b"]["loss_rate"] is None
    assert out["c"]["loss_rate"] is None and out["c"]["ead_ratio"] is None
    assert out["d"]["cls"] == "Other" and out["d"]["default_flag"] == 0
    assert out["e"]["cls"] == "Other" and out["e"]["loss_amount"] is None
