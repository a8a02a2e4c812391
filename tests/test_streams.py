"""Streaming upserts survive a restart: a second run on the same checkpoint picks up only new files."""

from __future__ import annotations

import shutil
from pathlib import Path

import duckdb
import pyarrow.parquet as pq

from lendscope.streaming import upserts


def _split_table(spark, source: str, name: str, target: Path, parts: int) -> list[Path]:
    """Write the table as ``parts`` Parquet files of consecutive rows (the arrival order)."""
    rows = pq.read_table(f"{source}/{name}.parquet")
    size = -(-rows.num_rows // parts)
    files = []
    for i in range(parts):
        f = target / f"part-{i:03d}.parquet"
        pq.write_table(rows.slice(i * size, size), f)
        files.append(f)
    return files


def test_payment_totals_resume_after_restart(spark, sf01_dir, scratch_dir):
    scratch = Path(scratch_dir)
    staging = scratch / "staging"
    staging.mkdir()
    files = _split_table(spark, sf01_dir, "loan_payments", staging, 3)
    base = scratch / "data"
    table = base / "loan_payments.parquet"
    table.mkdir(parents=True)
    for f in files[:2]:
        shutil.copy(f, table / f.name)
    totals, ckpt = str(scratch / "totals"), str(scratch / "ckpt")
    upserts.payment_stream_totals(spark, str(base), totals, ckpt, max_files_per_trigger=1).count()
    shutil.copy(files[2], table / files[2].name)
    # A second copy of an already counted file: its payments repeat and must count once.
    shutil.copy(files[0], table / "part-repeat.parquet")
    got = {r["numero_prestamo"]: (r["payments"], float(r["total_paid"]), r["last_payment"])
           for r in upserts.payment_stream_totals(spark, str(base), totals, ckpt, max_files_per_trigger=1).collect()}
    expected = duckdb.sql(f"""
        WITH p AS (SELECT DISTINCT * FROM read_parquet('{sf01_dir}/loan_payments.parquet') WHERE estado_pago = 'APLICADO')
        SELECT numero_prestamo, count(*), CAST(sum(monto_total_pago) AS DOUBLE), max(id_fecha_pago)
        FROM p GROUP BY 1""").fetchall()
    assert got == {k: (n, t, last) for k, n, t, last in expected}


def test_snapshot_upserts_resume_after_restart(spark, sf01_dir, scratch_dir):
    scratch = Path(scratch_dir)
    staging = scratch / "staging"
    staging.mkdir()
    files = _split_table(spark, sf01_dir, "snapshot_feed", staging, 3)
    base = scratch / "data"
    table = base / "snapshot_feed.parquet"
    table.mkdir(parents=True)
    shutil.copy(files[0], table / files[0].name)
    store, ckpt = str(scratch / "store"), str(scratch / "ckpt")
    upserts.snapshot_stream_upsert(spark, str(base), store, ckpt).count()
    for f in files[1:]:
        shutil.copy(f, table / f.name)
    shutil.copy(files[1], table / "part-repeat.parquet")
    got = upserts.snapshot_stream_upsert(spark, str(base), store, ckpt, max_files_per_trigger=1)
    rows = {(r["snapshot_date"], r["loan_id"]): r["processing_timestamp"] for r in got.collect()}
    expected = duckdb.sql(f"""
        SET TimeZone = 'UTC';
        SELECT snapshot_date, loan_id, max(processing_timestamp)
        FROM read_parquet('{sf01_dir}/snapshot_feed.parquet') GROUP BY 1, 2""").fetchall()
    assert rows == {(d, k): ts.replace(tzinfo=None) for d, k, ts in expected}
