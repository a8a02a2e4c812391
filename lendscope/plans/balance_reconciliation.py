"""What changed the loan book's balance from month to month, against the payments and provisions ledgers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.dedup import distinct_rows
from lendscope.session import work_path
from lendscope.sources.tables import read_table
from lendscope.sources.warehouse import current_loan_months

_MONEY = "decimal(22,2)"


def _total(amount: Column) -> Column:
    return F.coalesce(F.sum(amount), F.lit(0)).cast(_MONEY)


def loan_movements(loan_months: DataFrame, payments: DataFrame) -> DataFrame:
    """One row per loan and month-end at which it has a balance now or had one at the month-end before.

    ``unexplained`` is the fall of the balance less the principal paid since then, for loans
    with both balances.  Each balance is sent to its own month-end and to the next, so the
    months meet in one aggregation instead of a join of the fact with itself.
    """
    # One number per month-end of the data.
    month_ends = sorted(row[0] for row in loan_months.select("id_fecha").distinct().collect())
    ends = F.lit(month_ends) if month_ends else F.array().cast("array<int>")
    balance, nothing = F.coalesce("saldo_pendiente", F.lit(0)).cast(_MONEY), F.lit(None).cast(_MONEY)
    now = loan_months.select("numero_prestamo", "id_fecha", nothing.alias("before"), balance.alias("now"), nothing.alias("paid"), F.col("provision_constituida").cast(_MONEY).alias("provision"))
    following = F.array_min(F.filter(ends, lambda end: end > F.col("id_fecha")))
    before = loan_months.select("numero_prestamo", following.alias("id_fecha"), balance.alias("before"), nothing.alias("now"), nothing.alias("paid"), nothing.alias("provision"))
    period = F.array_min(F.filter(ends, lambda end: end >= F.col("id_fecha_pago")))
    paid = distinct_rows(payments).filter("estado_pago = 'APLICADO'").select(
        "numero_prestamo", period.alias("id_fecha"), nothing.alias("before"), nothing.alias("now"), F.col("monto_capital").cast(_MONEY).alias("paid"), nothing.alias("provision"))
    cells = now.unionAll(before).unionAll(paid).filter("id_fecha IS NOT NULL").groupBy("numero_prestamo", "id_fecha").agg(
        *[F.sum(name).cast(_MONEY).alias(name) for name in ("before", "now", "paid", "provision")])
    # A null difference marks loans without one of the two balances.
    return cells.filter("before IS NOT NULL OR now IS NOT NULL").withColumn(
        "unexplained", (F.col("before") - F.col("now") - F.coalesce("paid", F.lit(0))).cast(_MONEY))


def reconcile(movements: DataFrame, provisions: DataFrame) -> DataFrame:
    """The movements summed by month-end, beside the provisions ledger; ``closing = opening + new_loans - dropped - reduction``."""
    before, now = F.col("before"), F.col("now")
    both = before.isNotNull() & now.isNotNull()
    book = movements.groupBy("id_fecha").agg(
        _total(before).alias("opening"), _total(F.when(before.isNull(), now)).alias("new_loans"), _total(F.when(now.isNull(), before)).alias("dropped"),
        _total(before - now).alias("reduction"), _total(now).alias("closing"), _total(F.when(both, F.col("paid"))).alias("principal_paid"),
        _total(F.col("unexplained")).alias("unexplained"), _total(F.col("provision")).alias("provisions_loans"))
    return book.join(provisions.groupBy("id_fecha").agg(_total(F.col("provision_constituida")).alias("provisions_ledger")), "id_fecha", "left")


def balance_reconciliation(spark: SparkSession, base_dir: str, movements_path: str | None = None) -> DataFrame:
    """Store each loan's movements and unexplained difference per month, and return the monthly reconciliation."""
    path = movements_path or work_path(spark, "loan_movements")
    months = current_loan_months(spark, base_dir, ["numero_prestamo", "id_fecha", "saldo_pendiente", "provision_constituida"])
    loan_movements(months, read_table(spark, base_dir, "loan_payments")).write.parquet(path)
    return reconcile(spark.read.parquet(path), read_table(spark, base_dir, "loan_provisions"))
