"""Latest-row selection and restatement resolution on small hand-built tables."""

from __future__ import annotations

import datetime as dt

from lendscope.operators.dedup import latest_per_key, resolve_restatements


def test_latest_per_key_picks_greatest_order_and_breaks_ties(spark):
    rows = [("a", 1, 10, "x"), ("a", 2, 10, "y"), ("a", 2, 11, "z"), ("b", None, 1, "n"), ("b", 0, 1, "m")]
    df = spark.createDataFrame(rows, "k string, t int, tie int, v string")
    got = {r["k"]: r["v"] for r in latest_per_key(df, ["k"], ["t", "tie"]).collect()}
    assert got == {"a": "z", "b": "m"}


def test_resolve_restatements_keeps_latest_version(spark):
    ts = dt.datetime(2024, 1, 1)
    later = dt.datetime(2024, 2, 1)
    rows = [
        (1, "L1", 20240131, ts, 100.0),
        (2, "L1", 20240131, later, 90.0),   # restated: later update wins
        (3, "L1", 20240229, ts, 80.0),
        (4, "L2", 20240131, ts, 5.0),
        (5, "L2", 20240131, ts, 6.0),       # same update time: greater row id wins
    ]
    df = spark.createDataFrame(
        rows, "id_prestamo long, numero_prestamo string, id_fecha int, fecha_actualizacion timestamp, saldo double"
    )
    got = {(r["numero_prestamo"], r["id_fecha"]): r["saldo"]
           for r in resolve_restatements(df, ["saldo"]).collect()}
    assert got == {("L1", 20240131): 90.0, ("L1", 20240229): 80.0, ("L2", 20240131): 6.0}
