"""Month-end close: load one month of the loan fact, then publish that month's reports.

The month's rows go through the fact load (latest restatement per loan,
warehouse rules with rejects to quarantine, rating band, arrears class and
recomputed EL) and are written as the month's partition of the fact store;
every report is then computed from that stored partition, so all of them
describe the same accepted rows.  Each report is
written as the month's partition of its own table (dynamic partition
overwrite), so re-running a close replaces that month and nothing else.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.warehouse import pct_even, ratio
from lendscope.operators.dedup import open_rows
from lendscope.operators.joins import catalogue_join
from lendscope.plans.dimensions import load_loan_month_fact
from lendscope.plans.warehouse import kpi_aggregates
from lendscope.session import work_path
from lendscope.sources.sinks import overwrite_partitions
from lendscope.sources.warehouse import current_customers, latest_month, products, with_customer


def _long(df: DataFrame, report: str, subject: str | None, month: int) -> DataFrame:
    """A report as (id_fecha, report, subject, metric, value) rows over its numeric columns."""
    numeric = [f.name for f in df.schema.fields
               if f.name not in ("id_fecha", subject) and f.dataType.simpleString() not in ("string", "boolean")]
    cast = df.select(F.col(subject).cast("string").alias("subject") if subject else F.lit(None).cast("string")
                     .alias("subject"), *[F.col(c).cast("double").alias(c) for c in numeric])
    long = cast.unpivot(["subject"], numeric, "metric", "value")
    return long.select(F.lit(month).alias("id_fecha"), F.lit(report).alias("report"), "subject", "metric", "value")


def month_end_close(spark: SparkSession, base_dir: str, month: int | None = None,
                    output_root: str | None = None) -> DataFrame:
    """Close month ``month`` (default: the newest): store its fact partition and publish its reports.

    Returns every published figure as (id_fecha, report, subject, metric, value).
    """
    month = month if month is not None else latest_month(spark, base_dir)
    root = (output_root or work_path(spark, "month_end_close")).rstrip("/")

    paths = load_loan_month_fact(spark, base_dir, f"{root}/load", month=month)
    fact = spark.read.parquet(paths["fact"]).filter(F.col("id_fecha") == month).cache()
    book = open_rows(fact)

    kpis = kpi_aggregates(book, ["id_fecha"])
    customers = current_customers(spark, base_dir, ["bracket_ingreso", "region"])
    lines = products(spark, base_dir, ["linea_negocio", "categoria_riesgo"])
    with_dims = catalogue_join(with_customer(fact, customers), lines, "id_producto", "left")

    def top(col: str) -> DataFrame:
        by = (with_dims.filter(F.col(col).isNotNull()).groupBy(col).agg(F.sum("saldo_pendiente").alias("b")))
        return by.agg(F.min_by(col, F.struct((-F.col("b")).alias("nb"), F.col(col).alias("t"))).alias(col))

    m = book.agg(
        F.count(F.lit(1)).alias("_rows"), F.count_if(F.col("en_default")).alias("_def"),
        F.sum("saldo_pendiente").alias("_bal"), F.sum("perdida_esperada").alias("_el"),
        F.sum("provision_constituida").alias("_prov"),
        F.sum(F.when(F.col("dias_mora") > 30, F.col("saldo_pendiente")).otherwise(0)).alias("_par"),
    )
    rate, par, cov = ratio("_def", "_rows", 100.0), ratio("_par", "_bal", 100.0), ratio("_prov", "_el", 100.0)
    dashboard = m.select(
        F.lit(month).alias("id_fecha"), F.col("_rows").alias("total_prestamos"),
        F.round(F.col("_bal").cast("double") / 1e6, 2).alias("saldo_pendiente_millones"),
        F.round(F.col("_el").cast("double") / 1e6, 2).alias("perdida_esperada_millones"),
        F.round(rate, 2).alias("tasa_default"), F.round(par, 2).alias("par_30"),
        F.round(ratio("_el", "_bal", 100.0), 2).alias("el_rate"), F.round(cov, 2).alias("cobertura_provision"),
        F.when(rate > 25, "ALTO").otherwise("NORMAL").alias("alerta_default"),
        F.when(par > 15, "ALTO").otherwise("NORMAL").alias("alerta_par"),
        F.when(cov < 80, "BAJO").otherwise("ADECUADO").alias("alerta_cobertura"),
    )
    for col in ("bracket_ingreso", "linea_negocio"):
        dashboard = dashboard.join(top(col).withColumn("id_fecha", F.lit(month)), "id_fecha", "left")

    delinquency = with_dims.filter(F.col("categoria_riesgo").isNotNull()).groupBy("categoria_riesgo").agg(
        pct_even(F.count_if(F.col("dias_mora") > 30), F.count(F.lit(1))).alias("indice_mora_pct"))
    by_region = with_dims.groupBy("region").agg(F.sum("monto_original").alias("amt"))
    # One row per region: the total window spans the regions only.
    regional = by_region.select("region", pct_even("amt", F.sum("amt").over(Window.partitionBy()))
                                .alias("concentracion_pct")).filter(F.col("region").isNotNull())
    coverage = fact.agg(F.sum("provision_constituida").alias("provisions"),
                        F.sum(F.when(F.col("dias_mora") > 30, F.col("saldo_pendiente")).otherwise(0))
                        .alias("overdue_balance")).select(
        "provisions", "overdue_balance", pct_even("provisions", "overdue_balance").alias("cobertura_pct"))

    reports = {
        "executive_kpis": (kpis, None),
        "dashboard": (dashboard, None),
        "delinquency_index": (delinquency, "categoria_riesgo"),
        "regional_concentration": (regional, "region"),
        "provision_coverage": (coverage, None),
    }
    for name, (table, _) in reports.items():
        stamped = table if "id_fecha" in table.columns else table.withColumn("id_fecha", F.lit(month))
        overwrite_partitions(stamped, f"{root}/{name}", ["id_fecha"])
    published = [
        _long(spark.read.parquet(f"{root}/{name}").filter(F.col("id_fecha") == month), name, subject, month)
        for name, (_, subject) in reports.items()
    ]
    return reduce(DataFrame.unionByName, published)
