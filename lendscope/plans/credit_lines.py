"""Revolving credit lines: exposure at default by conversion factor, usage segments and EAD examples.

The monthly line table has one row per line per month-end.  Exposure and
segment jobs are row-wise expressions and one grouped aggregation; the EAD
examples look back over each line's own months with windows partitioned by
line, so a line's history (at most a few dozen months) stays in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.sources.tables import read_table

# Credit conversion factors on the undrawn limit per line type: (typical, stressed).
CONVERSION_FACTORS = {
    "TARJETA": (0.75, 0.85),
    "ROTATIVO": (0.50, 0.70),
    "SOBREGIRO": (0.50, 0.70),
}
# Factors for any other line type, and the regulatory floor every factor respects.
DEFAULT_CONVERSION = (0.50, 0.70)
CONVERSION_FLOOR = 0.20

HIGH_UTILISATION = 0.8
LOW_UTILISATION = 0.2
NEW_ACCOUNT_MONTHS = 12
SEASONED_ACCOUNT_MONTHS = 24


def conversion_factor(line_type: Column, stressed: bool) -> Column:
    """The typical or stressed factor of a line type, floored."""
    idx = 1 if stressed else 0
    expr = F.lit(DEFAULT_CONVERSION[idx])
    for kind, factors in CONVERSION_FACTORS.items():
        expr = F.when(line_type == kind, F.lit(factors[idx])).otherwise(expr)
    return F.greatest(expr, F.lit(CONVERSION_FLOOR))


def with_conversion_ead(lines: DataFrame) -> DataFrame:
    """Add undrawn limit and typical and stressed exposure at default.

    undrawn = max(limit - balance, 0); EAD = balance + factor * undrawn; a
    missing balance leaves all three null.
    """
    bal, limit = F.col("current_balance"), F.col("credit_limit")
    undrawn = F.when(bal.isNotNull(), F.greatest(limit - bal, F.lit(0.0)))
    return lines.withColumns({
        "ccf_typical": conversion_factor(F.col("credit_line_type"), stressed=False),
        "ccf_stressed": conversion_factor(F.col("credit_line_type"), stressed=True),
        "undrawn": undrawn,
    }).withColumns({
        "ead_typical": bal + F.col("ccf_typical") * F.col("undrawn"),
        "ead_stressed": bal + F.col("ccf_stressed") * F.col("undrawn"),
    })


def ead_conversion(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical and stressed exposure at default of every line-month by conversion factor."""
    lines = read_table(spark, base_dir, "credit_line_months").select(
        "line_id", "month_end", "credit_line_type", "credit_limit", "current_balance")
    return with_conversion_ead(lines).select(
        "line_id", "month_end", "ccf_typical", "ccf_stressed", "undrawn", "ead_typical", "ead_stressed")


def utilisation_segment(rate: Column) -> Column:
    return (F.when(rate.isNull() | F.isnan(rate), "unknown")
            .when(rate > HIGH_UTILISATION, "high_utilizers")
            .when(rate >= LOW_UTILISATION, "moderate_utilizers")
            .otherwise("low_utilizers"))


def age_segment(months: Column) -> Column:
    return (F.when(months < NEW_ACCOUNT_MONTHS, "new_accounts")
            .when(months > SEASONED_ACCOUNT_MONTHS, "seasoned_accounts")
            .otherwise("other"))


def utilisation_segments(spark: SparkSession, base_dir: str) -> DataFrame:
    """Lines, limits, balances, mean utilisation and defaults per month, utilisation and age segment."""
    lines = read_table(spark, base_dir, "credit_line_months")
    seg = lines.select(
        "month_end",
        utilisation_segment(F.col("utilization_rate")).alias("utilisation_segment"),
        age_segment(F.col("months_since_origination")).alias("age_segment"),
        "credit_limit", "current_balance", "utilization_rate", "defaulted",
    )
    return seg.groupBy("month_end", "utilisation_segment", "age_segment").agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("credit_limit").alias("total_limit"),
        F.sum("current_balance").alias("total_balance"),
        F.avg("utilization_rate").alias("mean_utilisation"),
        F.sum("defaulted").cast("bigint").alias("defaults"),
    )


# ---------------------------------------------------------------- EAD model examples

LOOKBACKS = [1, 3, 6, 12]
EAD_RATIO_CAP = 1.5


def ead_examples(lines: DataFrame) -> DataFrame:
    """One example per defaulted line: usage history before the default month and the observed EAD ratio.

    Month offsets are calendar months, found with range frames over a month
    index, so a missing month gives a null feature rather than a shifted one.
    """
    midx = (F.year("month_end") * 12 + F.month("month_end")).alias("_m")
    base = lines.select("*", midx)
    per_line = Window.partitionBy("line_id").orderBy("_m")

    def at(k: int, c: str) -> Column:
        return F.max(F.col(c)).over(per_line.rangeBetween(-k, -k))

    feats = {}
    for k in LOOKBACKS:
        feats[f"util_{k}m"] = at(k, "utilization_rate")
        feats[f"balance_{k}m"] = at(k, "current_balance")
    feats["balance_std_12m"] = F.stddev_samp("current_balance").over(per_line.rangeBetween(-12, -1))
    with_hist = base.withColumns(feats)
    trends = {f"util_trend_{k}m": F.col("util_1m") - F.col(f"util_{k}m") for k in (3, 6, 12)}
    ratio = F.when(F.col("credit_limit") > 0, F.col("ead_at_default") / F.col("credit_limit"))
    target = F.when(ratio.isNotNull(), F.least(F.greatest(ratio, F.lit(0.0)), F.lit(EAD_RATIO_CAP)))
    return (with_hist.filter(F.col("defaulted") == 1)
            .withColumns(trends)
            .withColumn("ead_ratio", target)
            .drop("_m"))


EAD_NUMERIC_FEATURES = ([f"util_{k}m" for k in LOOKBACKS] + [f"balance_{k}m" for k in LOOKBACKS]
                        + ["util_trend_3m", "util_trend_6m", "util_trend_12m", "balance_std_12m",
                           "credit_limit", "int_rate", "months_since_origination"])
EAD_CATEGORICAL_FEATURES = ["grade", "credit_line_type"]
