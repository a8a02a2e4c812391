"""A rating master learned from observed defaults, beside the given one."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.monotone_bins import rising_bands
from lendscope.plans.dimensions import assign_bands
from lendscope.plans.risk_limits import BACKTEST_HORIZON, performing_loans
from lendscope.session import work_path
from lendscope.sources.tables import read_table

MOST_BANDS = 14
LEARNED = ("band int, pd_from decimal(6,4), pd_to decimal(6,4), observations bigint, defaults bigint, default_rate double, mean_pd double")


def learn_bands(by_pd: pd.DataFrame, most: int = MOST_BANDS) -> list[tuple]:
    """Bands of the PD scale from ``pd``, ``rows`` and ``defaults``, one row per PD."""
    by_pd = by_pd.sort_values("pd").reset_index(drop=True)
    learned, start = [], 0
    for number, end in enumerate(rising_bands(by_pd["rows"], by_pd["defaults"], most) if len(by_pd) else [], 1):
        part = by_pd.iloc[start:end]
        rows, defaults = int(part["rows"].sum()), int(part["defaults"].sum())
        mean = float((part["pd"].astype(float) * part["rows"]).sum() / rows)
        learned.append((number, part["pd"].iloc[0], part["pd"].iloc[-1], rows, defaults, defaults / rows, mean))
        start = end
    return learned


def rating_master_calibration(spark: SparkSession, base_dir: str, output_path: str | None = None) -> DataFrame:
    """Learn PD bands whose default rate rises from band to band, store them as a rating master and name the given bands they span."""
    loans = performing_loans(spark, base_dir, ["probabilidad_default"], BACKTEST_HORIZON).filter("probabilidad_default between 0 and 1")
    # A PD has four decimals, so however many loans there are, this table has at most 10,001 rows.
    by_pd = loans.groupBy(F.col("probabilidad_default").alias("pd")).agg(F.count(F.lit(1)).alias("rows"), F.sum("defaults_ahead").alias("defaults")).toPandas()
    path = output_path or work_path(spark, "rating_master")
    spark.createDataFrame(learn_bands(by_pd), LEARNED).coalesce(1).write.mode("overwrite").parquet(path)
    learned = spark.read.parquet(path)
    given = read_table(spark, base_dir, "rating_bands").select("codigo_riesgo", "pd_minimo", "pd_maximo")
    for end, name in (("pd_from", "first_code"), ("pd_to", "last_code")):
        learned = assign_bands(learned, given, end).select("f.*", F.col("b.codigo_riesgo").alias(name))
    return learned
