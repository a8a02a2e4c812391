"""Which rows a classifier may learn from, and bounded samples of them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(key: str = "doc_id") -> Column:
    """True for the third of all ids that no classifier learns from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 3 == 1


def bounded_sample(rows: DataFrame, n_rows: int, most: int, key: str = "doc_id") -> DataFrame:
    """About ``most`` of the ``n_rows`` rows, chosen by a hash of their key; all of them if there are fewer."""
    if n_rows <= most:
        return rows
    steps = 1 << 30
    return rows.filter(F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(steps)) < int(steps * most / n_rows))
