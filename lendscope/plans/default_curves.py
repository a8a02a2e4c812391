"""Cumulative default curves of origination cohorts, with repayment as a competing outcome.

A loan that is still open has told nothing yet about its later months, so plain shares
of a cohort would understate young cohorts.  The product-limit estimator counts each
loan in the months in which it was observed and no longer.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.warehouse import month_index
from lendscope.sources.warehouse import current_loan_months

FINAL_STATES = ["DEFAULT", "PAGADO"]


def loan_outcomes(loan_months: DataFrame) -> DataFrame:
    """How and at which age each loan's observation ended: one row per loan.

    ``loan_months`` has one row per loan and month.  ``outcome`` is the loan's first final
    state, or null if it was still open in its last month.  Rows before the origination month
    are left out.
    """
    age = month_index("id_fecha") - month_index("id_fecha_originacion")
    rows = loan_months.select("numero_prestamo", "id_fecha", "id_fecha_originacion", "estado_prestamo", age.alias("age")).filter("age >= 0")
    seen = F.struct("id_fecha", "age", "estado_prestamo")
    loans = rows.groupBy("numero_prestamo").agg(
        F.min_by("id_fecha_originacion", "id_fecha").alias("origination"),
        F.min(F.when(F.col("estado_prestamo").isin(FINAL_STATES), seen)).alias("ended"), F.max(seen).alias("last"))
    return loans.select("numero_prestamo", quarter_name("origination").alias("cohort"), F.coalesce("ended.age", "last.age").alias("age"),
                        F.col("ended.estado_prestamo").alias("outcome"))


def quarter_name(key: str) -> Column:
    """``YYYY-Qn`` of a yyyymmdd key."""
    month = F.floor(F.col(key) / 100) % 100
    return F.concat(F.floor(F.col(key) / 10000).cast("string"), F.lit("-Q"), F.ceil(month / 3).cast("string"))


def cumulative_incidence(outcomes: DataFrame) -> DataFrame:
    """Default and repayment curves per ``cohort`` from its loans' final ``age`` and ``outcome``.

    Each age adds to a curve the share of loans that had reached neither end before,
    times the share of the loans at risk that ends that way now.  Windows run over the
    ages of a cohort, never over loans.
    """
    ended = outcomes.groupBy("cohort", "age").agg(
        F.count_if(F.col("outcome") == "DEFAULT").alias("defaults"), F.count_if(F.col("outcome") == "PAGADO").alias("repayments"),
        F.count_if(F.col("outcome").isNull()).alias("censored"))
    every_age = ended.groupBy("cohort").agg(F.max("age").alias("last")).select("cohort", F.explode(F.sequence(F.lit(0), "last")).alias("age"))
    counts = every_age.join(ended, ["cohort", "age"], "left").fillna(0, ["defaults", "repayments", "censored"])
    by_age = Window.partitionBy("cohort").orderBy("age")
    so_far, before = (by_age.rowsBetween(Window.unboundedPreceding, end) for end in (0, -1))
    at_risk = F.sum(F.col("defaults") + F.col("repayments") + F.col("censored")).over(by_age.rowsBetween(0, Window.unboundedFollowing))
    exits = counts.withColumn("at_risk", at_risk).withColumn("stays", 1 - (F.col("defaults") + F.col("repayments")) / F.col("at_risk"))
    surviving = exits.withColumn("survival", F.coalesce(F.product("stays").over(before), F.lit(1.0)))
    grown = lambda ends: F.sum(F.col("survival") * F.col(ends) / F.col("at_risk")).over(so_far)
    return surviving.select("cohort", F.col("age").alias("month_on_book"), "at_risk", "defaults", "repayments", "censored",
                            grown("defaults").alias("cumulative_default"), grown("repayments").alias("cumulative_repayment"))


def cumulative_default_curves(spark: SparkSession, base_dir: str) -> DataFrame:
    """Cumulative default and repayment per origination quarter and month on book."""
    months = current_loan_months(spark, base_dir, ["id_fecha_originacion", "estado_prestamo"])
    return cumulative_incidence(loan_outcomes(months))
