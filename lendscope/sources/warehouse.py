"""Readers for the loan warehouse: the current loan-month fact and its dimensions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.dedup import latest_per_key, open_rows, resolve_restatements
from lendscope.operators.joins import bounded_broadcast
from lendscope.sources.tables import read_table

# Largest customer lookup broadcast to the fact; above it the join shuffles
# and adaptive execution splits the partitions of heavily used customers.
CUSTOMER_BROADCAST_ROWS = 2_000_000


def current_loan_months(spark: SparkSession, base_dir: str, columns: Sequence[str] | None = None,
                        month: int | None = None) -> DataFrame:
    """The loan-month fact with restatements resolved, optionally for one month-end key.

    The month filter is on the key, so it is applied before resolution and
    reaches the Parquet scan.
    """
    lm = read_table(spark, base_dir, "loan_months")
    if month is not None:
        lm = lm.filter(F.col("id_fecha") == month)
    return resolve_restatements(lm, columns)


def open_loan_months(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    cols = list(dict.fromkeys([*columns, "estado_prestamo"]))
    return open_rows(current_loan_months(spark, base_dir, cols))


def latest_month(spark: SparkSession, base_dir: str) -> int | None:
    """The newest month-end key of the fact (read from Parquet statistics where possible)."""
    row = read_table(spark, base_dir, "loan_months").agg(F.max("id_fecha")).first()
    return None if row is None else row[0]


def current_customers(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    """Each customer's latest profile (by observation date, then update time)."""
    cp = read_table(spark, base_dir, "customer_profiles").select(
        *dict.fromkeys(["id_cliente", "fecha_observacion", "fecha_actualizacion", *columns])
    )
    latest = latest_per_key(cp, ["id_cliente"], ["fecha_observacion", "fecha_actualizacion"])
    return latest.select("id_cliente", *[c for c in columns if c != "id_cliente"])


def with_customer(fact: DataFrame, customers: DataFrame, how: str = "left") -> DataFrame:
    """Attach customer attributes to fact rows by id_cliente.

    The lookup is broadcast only when its row count is proven small; otherwise
    a shuffle join with adaptive skew splitting handles customers that hold a
    large share of the fact.
    """
    return fact.join(bounded_broadcast(customers, CUSTOMER_BROADCAST_ROWS), "id_cliente", how)


def products(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    return read_table(spark, base_dir, "credit_products").select("id_producto", *columns)


def rating_bands(spark: SparkSession, base_dir: str, columns: Sequence[str]) -> DataFrame:
    return read_table(spark, base_dir, "rating_bands").select("id_riesgo", *columns)
