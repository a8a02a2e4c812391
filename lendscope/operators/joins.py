"""Join helpers: size-checked broadcast and dimension lookups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Largest row count a derived lookup table may have to be broadcast.
DEFAULT_BROADCAST_ROWS = 200_000


def bounded_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Broadcast ``df`` only after proving it has at most ``max_rows`` rows.

    The table is cached so that the counting job and the join read the same
    materialised rows; above the bound it is returned unhinted and the join
    falls back to a shuffle (with adaptive skew handling).
    """
    cached = df.cache()
    rows = cached.count()
    return F.broadcast(cached) if rows <= max_rows else cached


def catalogue_join(fact: DataFrame, catalogue: DataFrame, on: str | Sequence[str] | Column, how: str = "inner",
                   max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Join a fact to a small catalogue (products, rating bands, calendar).

    Catalogues have a fixed or slowly growing size; the broadcast is still
    guarded by a row-count check.
    """
    return fact.join(bounded_broadcast(catalogue, max_rows), on, how)
