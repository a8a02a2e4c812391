"""De-duplication and latest-row-per-key selection.

``latest_per_key`` keeps one row per key by the greatest ordering tuple.  It is
an aggregation (``max_by`` over a struct), not a window, so each map task first
reduces its own rows per key before the shuffle: a key that holds a large share
of the rows arrives at its reducer as one row per map task instead of all of
them.  Callers should select only the columns they need first; the winning
struct carries every non-key column.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def distinct_rows(df: DataFrame) -> DataFrame:
    """Identical rows once (hash aggregation on all columns, pre-aggregated per task)."""
    return df.distinct()


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str | Column],
) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order_by`` tuple.

    ``order_by`` should end in a column that is unique within a key (or the rows
    tied on it must be identical) so the choice is deterministic.  Nulls order
    first, so a null ordering value never beats a present one.
    """
    keys = list(keys)
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.select(*keys).distinct()
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order_by]
    order_struct = F.struct(*[c.alias(f"_o{i}") for i, c in enumerate(order_cols)])
    winner = F.max_by(F.struct(*[F.col(c) for c in others]), order_struct)
    return (
        df.groupBy(*keys)
        .agg(winner.alias("_winner"))
        .select(*keys, *[F.col(f"_winner.{c}").alias(c) for c in others])
        .select(*df.columns)
    )


LOAN_MONTH_KEY = ["numero_prestamo", "id_fecha"]


def resolve_restatements(loan_months: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Keep the current version of each loan-month.

    A restated loan-month has several rows for one (numero_prestamo, id_fecha);
    the current one has the greatest fecha_actualizacion, then id_prestamo.
    ``columns`` prunes the row first so only needed columns travel.
    """
    if columns is not None:
        wanted = list(dict.fromkeys([*LOAN_MONTH_KEY, "fecha_actualizacion", "id_prestamo", *columns]))
        loan_months = loan_months.select(*wanted)
    resolved = latest_per_key(loan_months, LOAN_MONTH_KEY, ["fecha_actualizacion", "id_prestamo"])
    if columns is not None:
        resolved = resolved.select(*dict.fromkeys([*LOAN_MONTH_KEY, *columns]))
    return resolved


OPEN_STATES = ["VIGENTE", "VENCIDO", "DEFAULT"]


def open_rows(loan_months: DataFrame) -> DataFrame:
    """Loan-months that are still on the book (current, overdue or defaulted)."""
    return loan_months.filter(F.col("estado_prestamo").isin(OPEN_STATES))
