"""Rolled-up borrowers and balances against exact figures over the loans themselves."""

from __future__ import annotations

import math

from lendscope.plans import calendar_rollups
from lendscope.sources.warehouse import open_loan_months

PERIODS = {"month": lambda key: f"{key // 10000}-{key // 100 % 100:02}", "quarter": lambda key: f"{key // 10000}-Q{(key // 100 % 100 + 2) // 3}",
           "year": lambda key: str(key // 10000)}


def test_every_period_agrees_with_the_loans(spark, sf01_dir, scratch_dir):
    found = {(r.level, r.period): r for r in calendar_rollups.calendar_rollups(spark, sf01_dir, f"{scratch_dir}/months").collect()}
    loans = open_loan_months(spark, sf01_dir, ["id_cliente", "saldo_pendiente"]).toPandas()
    expected = 0
    for level, name in PERIODS.items():
        for period, rows in loans.groupby(loans["id_fecha"].map(name)):
            expected += 1
            row, balances = found[level, period], sorted(float(b) for b in rows["saldo_pendiente"])
            borrowers = rows["id_cliente"].nunique()
            assert row.rows == len(rows) and abs(row.borrowers - borrowers) <= 0.05 * borrowers
            assert row.closing_balance == rows[rows["id_fecha"] == rows["id_fecha"].max()]["saldo_pendiente"].sum()
            for value, rank in ((row.balance_p50, 0.5), (row.balance_p95, 0.95)):
                at = math.ceil(rank * len(balances)) - 1
                slack = 1 + int(0.01 * len(balances))
                assert value in balances[max(0, at - slack):at + slack + 1]
    assert len(found) == expected
