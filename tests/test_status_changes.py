"""The log of status changes: late and repeated rows, any order of arrival, and restarts."""

from __future__ import annotations

import random
import shutil
from datetime import date, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from lendscope.plans.reference_sql import reference_sql
from lendscope.streaming.status_changes import status_change_stream, status_changes


def expected_log(files: list[Path]) -> list[tuple]:
    engine = duckdb.connect()
    engine.execute(f"CREATE VIEW snapshot_feed AS SELECT * FROM read_parquet({[str(f) for f in files]})")
    return sorted(engine.execute(reference_sql("status_change_stream")).fetchall(), key=repr)


@pytest.mark.parametrize("seed", [1, 2])
def test_log_is_corrected_in_any_order_and_after_restarts(spark, sf01_dir, scratch_dir, seed):
    """Shuffled rows arrive in three runs on one checkpoint; the log is right after each, also when a file comes twice."""
    scratch = Path(scratch_dir)
    table = scratch / f"data{seed}" / "snapshot_feed.parquet"
    table.mkdir(parents=True)
    rows = pq.read_table(f"{sf01_dir}/snapshot_feed.parquet")
    order = random.Random(seed).sample(range(rows.num_rows), rows.num_rows)
    size = -(-len(order) // 3)
    files: list[Path] = []
    for part in range(3):
        files.append(table / f"part-{part}.parquet")
        pq.write_table(rows.take(pa.array(order[part * size:(part + 1) * size])), files[-1])
        if part == 1:
            shutil.copy(files[0], table / "part-again.parquet")
        found = status_change_stream(spark, str(table.parent), f"{scratch}/log{seed}", f"{scratch}/checkpoint{seed}", max_files_per_trigger=1)
        assert sorted((tuple(row) for row in found.collect()), key=repr) == expected_log(files)


def test_a_late_row_can_remove_a_change():
    history = {0: (1, "PERFORMING"), 10: (1, "DEFAULT"), 20: (1, "DEFAULT")}
    start = date(1970, 1, 1)
    assert status_changes(history) == [(start, None, "PERFORMING", None), (start + timedelta(10), "PERFORMING", "DEFAULT", 10)]
    assert status_changes({**history, 10: (2, "PERFORMING")})[1] == (start + timedelta(20), "PERFORMING", "DEFAULT", 20)
    assert status_changes({**history, 10: (2, "PERFORMING"), 20: (2, "PERFORMING")}) == [(start, None, "PERFORMING", None)]
