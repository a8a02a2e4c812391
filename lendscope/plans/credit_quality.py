"""Monthly credit quality of the open book: impairment stages, expected-loss definitions and roll rates.

Each job resolves restatements first.  What a loan did in its other months comes from
windows partitioned by loan, which hold at most one row per month.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.warehouse import arrears_class, month_index, ratio
from lendscope.session import work_path
from lendscope.sources.sinks import overwrite_partitions
from lendscope.sources.warehouse import current_loan_months, open_loan_months

# Days past due from which credit risk has risen significantly, and from which a loan is impaired.
STAGE_2_DAYS, STAGE_3_DAYS = 30, 90
# A default probability above this multiple of the first one is a significant rise too.
PD_RISE = 2
HORIZON_MONTHS = 12


def staged_loans(book: DataFrame) -> DataFrame:
    """Stage and expected credit loss of every open loan-month, with the loan's stage before."""
    by_month = Window.partitionBy("numero_prestamo").orderBy("id_fecha")
    first_pd = F.first("probabilidad_default").over(by_month)
    stage = (F.when((F.col("estado_prestamo") == "DEFAULT") | (F.col("dias_mora") > STAGE_3_DAYS), 3)
             .when((F.col("dias_mora") > STAGE_2_DAYS) | (F.col("probabilidad_default") > PD_RISE * first_pd), 2).otherwise(1))
    pd_ = F.when(F.col("stage") == 3, 1.0).when(
        F.col("probabilidad_default").isNotNull(), F.least(F.greatest(F.col("probabilidad_default").cast("double"), F.lit(0.0)), F.lit(1.0)))
    severity = F.col("perdida_dado_default").cast("double") * F.col("exposicion_en_default")
    years = F.greatest("plazo_restante", F.lit(HORIZON_MONTHS)) / HORIZON_MONTHS
    return book.withColumn("stage", stage).withColumns({
        "stage_before": F.lag("stage").over(by_month),
        "ecl_12m": F.coalesce(pd_ * severity, F.lit(0.0)),
        "ecl_lifetime": F.coalesce((1 - F.pow(1 - pd_, years)) * severity, F.lit(0.0)),
    })


def impairment_staging(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Monthly impairment run: loans, exposure and expected credit loss per stage against the provisions held.

    The staged loan-months are written by month; a stage 1 loan requires its 12-month
    loss, the others their lifetime loss.
    """
    columns = ["dias_mora", "probabilidad_default", "perdida_dado_default", "exposicion_en_default", "plazo_restante", "provision_constituida"]
    path = output_path or work_path(spark, "impairment_staging")
    overwrite_partitions(staged_loans(open_loan_months(spark, base_dir, columns)), path, ["id_fecha"])

    def total(c: str) -> Column:
        return F.coalesce(F.sum(F.col(c).cast("double")), F.lit(0.0))

    grouped = spark.read.parquet(path).groupBy("id_fecha", "stage").agg(
        F.count(F.lit(1)).alias("loans"), total("exposicion_en_default").alias("exposure"), total("ecl_12m").alias("ecl_12m"),
        total("ecl_lifetime").alias("ecl_lifetime"), total("provision_constituida").alias("held"),
        F.count_if(F.col("stage_before") != F.col("stage")).alias("moved_in"))
    required = F.when(F.col("stage") == 1, F.col("ecl_12m")).otherwise(F.col("ecl_lifetime"))
    return grouped.select("id_fecha", "stage", "loans", "exposure", "ecl_12m", "ecl_lifetime", required.alias("required"), "held", "moved_in")


def expected_loss_reconciliation(spark: SparkSession, base_dir: str) -> DataFrame:
    """Four definitions of expected loss side by side per month, and what explains their gaps.

    Everything stays decimal until the one rounding at the end.
    """
    columns = ["probabilidad_default", "perdida_dado_default", "exposicion_en_default", "perdida_esperada", "en_default"]
    severity = F.col("perdida_dado_default") * F.col("exposicion_en_default")
    book = open_loan_months(spark, base_dir, columns).select(
        "id_fecha", F.coalesce("en_default", F.lit(False)).alias("defaulted"), severity.alias("s"),
        (F.col("probabilidad_default") * severity).alias("p"), F.col("perdida_esperada").alias("stored"))

    def total(value: str | Column, where: Column | None = None) -> Column:
        value = F.col(value) if isinstance(value, str) else value
        return F.coalesce(F.sum(value if where is None else F.when(where, value)), F.lit(0))

    defaulted, p, stored = F.col("defaulted"), F.col("p"), F.col("stored")
    sums = book.groupBy("id_fecha").agg(
        total("p").alias("el_model"), total("stored").alias("el_stored"), total("s", defaulted).alias("el_defaults"),
        (total("s", ~defaulted).cast("decimal(26,6)") * F.count_if(defaulted).cast("decimal(11,0)") / F.count(F.lit(1)).cast("decimal(11,0)")).alias("proxy_performing"),
        total("p", ~defaulted).alias("model_performing"), total(stored - p).alias("value_gap"),
        total("stored", p.isNull()).alias("stored_only"), total("p", stored.isNull()).alias("model_only"))
    names = ["el_model", "el_stored", "el_proxy", "el_defaults", "proxy_performing", "model_performing", "value_gap", "stored_only", "model_only"]
    return sums.withColumn("el_proxy", F.col("el_defaults") + F.col("proxy_performing")).select(
        "id_fecha", *[F.round(name, 2).cast("decimal(22,2)").alias(name) for name in names])


def arrears_roll_rates(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many loans and how much balance move from each arrears class to another by the next month."""
    state = F.col("estado_prestamo")
    rows = current_loan_months(spark, base_dir, ["estado_prestamo", "dias_mora", "saldo_pendiente"]).select(
        "numero_prestamo", "id_fecha", "saldo_pendiente", month_index("id_fecha").alias("month"),
        F.when(state.isin("PAGADO", "DEFAULT"), state).otherwise(arrears_class("dias_mora")).alias("from_class"))
    latest = rows.agg(F.max("id_fecha")).first()[0]
    following = Window.partitionBy("numero_prestamo").orderBy("month").rangeBetween(1, 1)
    starting = rows.withColumn("to_class", F.max("from_class").over(following)).filter(
        (F.col("from_class") != "PAGADO") & (F.col("id_fecha") != F.lit(latest)))
    moves = starting.groupBy("id_fecha", "from_class", "to_class").agg(
        F.count(F.lit(1)).alias("loans"), F.coalesce(F.sum("saldo_pendiente"), F.lit(0)).cast("decimal(22,2)").alias("balance"))
    # At most seven rows per month and class.
    start = Window.partitionBy("id_fecha", "from_class")
    return moves.withColumns({
        "loans_pct": ratio("loans", F.sum("loans").over(start), 100.0),
        "balance_pct": ratio("balance", F.sum("balance").over(start), 100.0),
    })
