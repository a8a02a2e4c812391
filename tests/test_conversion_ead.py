"""Credit-conversion exposure at default on hand-made line-months."""

from __future__ import annotations

import pytest

from lendscope.plans import credit_lines


def test_conversion_factors_and_undrawn_limit(spark):
    rows = [("TARJETA", 1000.0, 100.0), ("ROTATIVO", 1000.0, 1200.0), ("OTRO", 500.0, 0.0), ("SOBREGIRO", 800.0, None)]
    df = spark.createDataFrame(rows, "credit_line_type string, credit_limit double, current_balance double")
    got = {r["credit_line_type"]: r for r in credit_lines.with_conversion_ead(df).collect()}
    card = got["TARJETA"]
    assert (card["undrawn"], card["ead_typical"], card["ead_stressed"]) == pytest.approx((900.0, 775.0, 865.0))
    over = got["ROTATIVO"]
    assert (over["undrawn"], over["ead_typical"], over["ead_stressed"]) == pytest.approx((0.0, 1200.0, 1200.0))
    other = got["OTRO"]
    assert (other["ccf_typical"], other["ccf_stressed"], other["ead_typical"]) == pytest.approx((0.5, 0.7, 250.0))
    missing = got["SOBREGIRO"]
    assert missing["undrawn"] is None and missing["ead_typical"] is None and missing["ead_stressed"] is None
