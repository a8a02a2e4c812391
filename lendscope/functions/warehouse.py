"""Column expressions shared by the warehouse reports."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MONEY = "decimal(22,2)"


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def ratio(num: str | Column, den: str | Column, scale: float = 1.0) -> Column:
    """scale * num / den as double; null when the denominator is 0 or null."""
    n, d = col(num).cast("double"), col(den).cast("double")
    return F.when(d != 0, F.lit(scale) * n / d)


def pct(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """100 * num / den rounded half up; null on a zero denominator."""
    return F.round(ratio(num, den, 100.0), places)


def pct_even(num: str | Column, den: str | Column, places: int = 2) -> Column:
    """100 * num / den rounded half to even; null on a zero denominator."""
    return F.bround(ratio(num, den, 100.0), places)


def money_sum(c: str | Column) -> Column:
    """Sum of a money column as decimal(22,2) (nulls skipped)."""
    return F.sum(col(c)).cast(MONEY)


def sum_where(cond: Column, c: str | Column) -> Column:
    """Sum of ``c`` over rows meeting ``cond``; 0 when none do."""
    return F.sum(F.when(cond, col(c)).otherwise(F.lit(0))).cast(MONEY)


def date_key_to_date(key: str | Column) -> Column:
    """yyyymmdd integer key to a date."""
    k = col(key)
    return F.make_date((k / 10000).cast("int"), ((k / 100) % 100).cast("int"), (k % 100).cast("int"))


def valid_date(key: str | Column) -> Column:
    """yyyymmdd integer key to a date; null if it is no calendar day."""
    return F.try_to_date(col(key).cast("string"), "yyyyMMdd")


def date_to_key(d: str | Column) -> Column:
    c = col(d)
    return (F.year(c) * 10000 + F.month(c) * 100 + F.dayofmonth(c)).cast("int")


def month_index(key: str | Column) -> Column:
    """Months since year 0 of a yyyymmdd key, for month arithmetic on keys."""
    k = col(key)
    return (F.floor(k / 10000) * 12 + F.floor(k / 100) % 100).cast("int")


def arrears_class(days: str | Column = "dias_mora") -> Column:
    """Arrears class from days past due: 0 or unknown, 1-30, 31-60, 61-90, over 90."""
    d = col(days)
    return (F.when(d.isNull() | (d <= 0), "AL_DIA").when(d <= 30, "MORA_30").when(d <= 60, "MORA_60")
            .when(d <= 90, "MORA_90").otherwise("DEFAULT"))


def completed_months(start: Column, end: Column) -> Column:
    """Whole months elapsed from ``start`` to ``end`` (a month counts once completed)."""
    return F.timestamp_diff("MONTH", start.cast("timestamp"), end.cast("timestamp")).cast("int")
