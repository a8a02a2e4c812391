"""Gapless numbers within groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_CHUNK = 200_000


def number_within(rows: DataFrame, group: str, order: list[str], n_rows: int, name: str) -> DataFrame:
    """Add ``name``: the numbers 0, 1, 2, ... within each value of ``group``.

    A group is dealt over hashed chunks whose number follows ``n_rows``, the rows of
    the whole table.  Each chunk is numbered on its own, after the rows of the
    chunks before it, so no task sorts a whole group.  Ties in ``order`` may swap.
    """
    chunks = 16 + n_rows // ROWS_PER_CHUNK
    chunk = F.pmod(F.xxhash64(*order, F.lit("chunk")), F.lit(chunks))
    counts = rows.groupBy(F.col(group).alias("_group"), chunk.alias("_chunk")).agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.partitionBy("_group").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_group", "_chunk", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_before"))
    within = Window.partitionBy("_group", "_chunk").orderBy(*order)
    numbered = rows.withColumns({"_group": F.col(group), "_chunk": chunk}).withColumn("_at", F.row_number().over(within) - 1)
    return numbered.join(offsets, ["_group", "_chunk"]).withColumn(name, F.col("_at") + F.col("_before")).drop(
        "_group", "_chunk", "_at", "_before")
