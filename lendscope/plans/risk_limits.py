"""Portfolio risk limits, risk-adjusted return and the rolling PD backtest.

All three read the loan-month fact with restatements resolved.  Monthly
measures come from one grouped aggregation; windows then run over the
aggregated months (a few dozen rows per line or grade), never over loans,
except the forward-looking default flag of the backtest, whose window is
partitioned by loan (at most one row per loan per month).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.warehouse import month_index, ratio
from lendscope.operators.joins import catalogue_join
from lendscope.sources.tables import read_table
from lendscope.sources.warehouse import (
    current_customers, current_loan_months, open_loan_months, products, rating_bands, with_customer,
)

# Concentration limits (percent of the open balance) and alert thresholds (percent).
REGION_LIMIT_PCT = 5.0
PRODUCT_LIMIT_PCT = 15.0
COVERAGE_TARGET_PCT = 95.0
DEFAULT_RATE_JUMP_PCT = 10.0

ALERT_COLUMNS = ["id_fecha", "alert_type", "subject", "value", "limit_value"]


def _alerts(df: DataFrame, alert_type: str, subject: Column, value: Column, limit: float) -> DataFrame:
    return df.select(
        "id_fecha", F.lit(alert_type).alias("alert_type"), subject.cast("string").alias("subject"),
        value.cast("double").alias("value"), F.lit(float(limit)).alias("limit_value"),
    )


def concentration_shares(df: DataFrame, subject: str) -> DataFrame:
    """Percent share of each subject in each month's open balance.

    The month totals are a second aggregation of the (month, subject) table,
    joined back on the month; both tables have one row per month or subject.
    """
    by_subject = df.groupBy("id_fecha", subject).agg(F.sum("saldo_pendiente").alias("_bal"))
    totals = by_subject.groupBy("id_fecha").agg(F.sum("_bal").alias("_total"))
    return by_subject.join(totals, "id_fecha").withColumn("share_pct", ratio("_bal", "_total", 100.0))


def limit_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly breaches of region and product concentration limits, provision coverage and default-rate jumps."""
    cols = ["id_fecha", "id_cliente", "id_producto", "saldo_pendiente", "perdida_esperada",
            "provision_constituida", "en_default"]
    book = open_loan_months(spark, base_dir, cols).cache()
    regions = current_customers(spark, base_dir, ["region"])
    by_region = concentration_shares(with_customer(book, regions).select("id_fecha", "region", "saldo_pendiente"),
                                     "region")
    codes = products(spark, base_dir, ["codigo_producto"])
    by_product = concentration_shares(
        catalogue_join(book, codes, "id_producto", "left").select("id_fecha", "codigo_producto", "saldo_pendiente"),
        "codigo_producto")

    monthly = book.groupBy("id_fecha").agg(
        ratio(F.sum("provision_constituida"), F.sum("perdida_esperada"), 100.0).alias("coverage"),
        ratio(F.count_if(F.col("en_default")), F.count(F.lit(1))).alias("rate"),
    )
    # One row per month: the ordered window spans the months only.
    prev = F.lag("rate", 1).over(Window.orderBy("id_fecha"))
    monthly = monthly.withColumn("rate_change_pct", ratio(F.col("rate") - prev, prev, 100.0))

    alerts = [
        _alerts(by_region.filter(F.col("share_pct") > REGION_LIMIT_PCT), "region_concentration",
                F.col("region"), F.col("share_pct"), REGION_LIMIT_PCT),
        _alerts(by_product.filter(F.col("share_pct") > PRODUCT_LIMIT_PCT), "product_concentration",
                F.col("codigo_producto"), F.col("share_pct"), PRODUCT_LIMIT_PCT),
        _alerts(monthly.filter(F.col("coverage") < COVERAGE_TARGET_PCT), "coverage",
                F.lit(None), F.col("coverage"), COVERAGE_TARGET_PCT),
        _alerts(monthly.filter(F.col("rate_change_pct") > DEFAULT_RATE_JUMP_PCT), "default_rate_increase",
                F.lit(None), F.col("rate_change_pct"), DEFAULT_RATE_JUMP_PCT),
    ]
    out = alerts[0]
    for a in alerts[1:]:
        out = out.unionByName(a)
    return out


# ---------------------------------------------------------------- RAROC

CAPITAL_RATE = 0.08


def raroc(spark: SparkSession, base_dir: str, capital_rate: float = CAPITAL_RATE) -> DataFrame:
    """Monthly income, expected and unexpected loss, economic capital and RAROC per business line.

    Unexpected loss is the sample standard deviation of the line's monthly
    expected loss over all its months up to the current one.
    """
    cols = ["id_fecha", "id_producto", "saldo_pendiente", "tasa_interes", "perdida_esperada"]
    book = open_loan_months(spark, base_dir, cols)
    joined = catalogue_join(book, products(spark, base_dir, ["linea_negocio"]), "id_producto")
    bal = F.col("saldo_pendiente")
    monthly = joined.groupBy("linea_negocio", "id_fecha").agg(
        F.sum(bal * F.col("tasa_interes")).alias("_interest"),
        F.sum("perdida_esperada").alias("_el"),
        F.sum(bal).alias("_bal"),
    )
    # One row per (line, month): each line's window spans its months only.
    upto = Window.partitionBy("linea_negocio").orderBy("id_fecha").rowsBetween(Window.unboundedPreceding, 0)
    income = F.col("_interest").cast("double") / 1200.0
    el = F.col("_el").cast("double")
    capital = F.lit(capital_rate) * F.col("_bal").cast("double")
    out = monthly.select(
        "linea_negocio", "id_fecha", income.alias("income"), el.alias("el"),
        F.stddev_samp(el).over(upto).alias("unexpected_loss"),
        capital.alias("economic_capital"),
    )
    return out.withColumn("raroc", ratio(F.col("income") - F.col("el"), F.col("economic_capital")))


# ---------------------------------------------------------------- rolling PD backtest

PERFORMING_STATES = ["VIGENTE", "VENCIDO"]
BACKTEST_HORIZON = 12


def performing_loans(spark: SparkSession, base_dir: str, columns: list[str], horizon: int) -> DataFrame:
    """Performing loan-months at least ``horizon`` months before the newest, with ``defaults_ahead``: 1 if the loan defaults in those months.

    ``month`` is the row's month as a running number.
    """
    lm = current_loan_months(spark, base_dir, ["id_fecha", "estado_prestamo", *columns]).withColumn("month", month_index("id_fecha"))
    last = read_table(spark, base_dir, "loan_months").agg(F.max(month_index("id_fecha"))).first()[0]
    # Each loan has at most one row per month, so a loan's window is short.
    ahead = Window.partitionBy("numero_prestamo").orderBy("month").rangeBetween(1, horizon)
    defaults = F.coalesce(F.max(F.when(F.col("estado_prestamo") == "DEFAULT", 1).otherwise(0)).over(ahead), F.lit(0))
    return lm.withColumn("defaults_ahead", defaults).filter(F.col("estado_prestamo").isin(PERFORMING_STATES) & (F.col("month") <= (last or 0) - horizon))


def rolling_backtest(spark: SparkSession, base_dir: str, horizon: int = BACKTEST_HORIZON) -> DataFrame:
    """Predicted PD of each month's performing loans against their default over the next ``horizon`` months.

    Per (month, internal grade): cohort size, mean predicted PD, observed
    default rate, and the grade's pooled default rate over cohorts at least
    ``horizon`` months older (a historical benchmark known at that month).
    """
    if horizon not in (12, 24):
        raise ValueError("horizon must be 12 or 24 months")
    cohort = performing_loans(spark, base_dir, ["id_riesgo", "probabilidad_default"], horizon)
    grades = rating_bands(spark, base_dir, ["grado_interno"])
    g = catalogue_join(cohort, grades, "id_riesgo", "left").groupBy("id_fecha", "month", "grado_interno").agg(
        F.count(F.lit(1)).alias("loans"),
        F.avg(F.col("probabilidad_default").cast("double")).alias("predicted"),
        F.sum("defaults_ahead").alias("_defaulted"),
    )
    # One row per (month, grade): each grade's window spans its months only.
    older = Window.partitionBy("grado_interno").orderBy("month").rangeBetween(Window.unboundedPreceding, -horizon)
    return g.select(
        "id_fecha", "grado_interno", "loans", "predicted",
        (F.col("_defaulted") / F.col("loans")).alias("observed"),
        ratio(F.sum("_defaulted").over(older), F.sum("loans").over(older)).alias("historical"),
    )
