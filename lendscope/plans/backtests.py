"""Loss parameters against outcomes: rolling LGD and exposure backtests, provision accuracy and alerts.

Windows of months overlap, so each case is copied into the windows that hold it (at
most 24).  Benchmarks known before a window come from monthly totals, not from cases.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.warehouse import ratio, valid_date
from lendscope.plans.credit_lines import EAD_RATIO_CAP, conversion_factor
from lendscope.sources.tables import read_table
from lendscope.sources.warehouse import open_loan_months

LGD_WINDOW, EAD_WINDOW = 24, 12
REGULATORY_FACTOR = 0.20
SUFFICIENT_LINES = 1_000


def _month(c: str | Column) -> Column:
    return F.year(c) * 12 + F.month(c) - 1


def _month_end(month: Column) -> Column:
    return F.last_day(F.make_date(F.floor(month / 12).cast("int"), (month % 12 + 1).cast("int"), F.lit(1)))


def _clipped(c: Column, high: float) -> Column:
    return F.least(F.greatest(c, F.lit(0.0)), F.lit(high))


def _rmse(predicted: str | Column) -> Column:
    predicted = F.col(predicted) if isinstance(predicted, str) else predicted
    return F.sqrt(F.avg(F.pow(predicted - F.col("realised"), 2)))


def _known_before(cases: DataFrame, group: Column, known: str, last: int) -> DataFrame:
    """Mean realised value of each group over the cases known before each month up to ``last``."""
    monthly = cases.filter(F.col(known) < last).groupBy(group.alias("group"), known).agg(F.sum("realised").alias("total"), F.count(F.lit(1)).alias("n"))
    later = monthly.select("group", "total", "n", F.explode(F.sequence(F.col(known) + 1, F.lit(last))).alias("first_month"))
    return later.groupBy("group", "first_month").agg((F.sum("total") / F.sum("n")).alias("mean"))


def lgd_rolling_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """LGD assigned at default against realised loss over overlapping 24-month windows, with three benchmarks."""
    loss = F.col("exposure_at_default") - F.col("recovered_amount") + F.coalesce("collection_cost", F.lit(0.0))
    cases = read_table(spark, base_dir, "loan_workouts").filter("lgd_estimate is not null and exposure_at_default > 0").select(
        _month("default_month").alias("month"), _month("closed_month").alias("closed"), F.coalesce("grade", F.lit("")).alias("grade"),
        F.year("issue_d").cast("string").alias("vintage"), "lgd_estimate", _clipped(loss / F.col("exposure_at_default"), 1.0).alias("realised"))
    span = cases.agg(F.min("month"), F.max("month")).first()
    earliest, last = (span[0] or 0), (span[1] or 0)
    ends = cases.select(F.col("month").alias("end")).distinct().filter(F.col("end") >= earliest + LGD_WINDOW - 1)
    inside = cases.withColumn("end", F.explode(F.sequence("month", F.col("month") + LGD_WINDOW - 1))).join(ends, "end").withColumn(
        "first_month", F.col("end") - LGD_WINDOW + 1)
    for name, group in {"historical": F.lit(""), "grade": F.col("grade"), "vintage": F.col("vintage")}.items():
        means = _known_before(cases, group, "closed", last).select("first_month", F.col("group").alias(f"{name}_group"), F.col("mean").alias(f"by_{name}"))
        inside = inside.withColumn(f"{name}_group", group).join(means, ["first_month", f"{name}_group"], "left")
    rows = inside.groupBy("end").agg(
        F.count(F.lit(1)).alias("loans"), F.avg("realised").alias("mean_realised"), F.avg("lgd_estimate").alias("mean_estimate"),
        _rmse("lgd_estimate").alias("rmse_estimate"), _rmse("by_historical").alias("rmse_historical"),
        _rmse(F.coalesce("by_grade", "by_historical")).alias("rmse_grade"), _rmse(F.coalesce("by_vintage", "by_historical")).alias("rmse_vintage"))
    best = F.when(F.col("rmse_historical").isNotNull(), F.col("rmse_estimate") < F.least("rmse_historical", "rmse_grade", "rmse_vintage"))
    return rows.select(_month_end(F.col("end")).alias("window_end"), *rows.columns[1:], best.alias("beats_benchmarks"))


def line_months(spark: SparkSession, base_dir: str) -> DataFrame:
    """The live credit lines and the archive of defaulted ones."""
    return read_table(spark, base_dir, "credit_line_months").unionByName(read_table(spark, base_dir, "defaulted_line_months"))


def defaults_with_start(lines: DataFrame) -> DataFrame:
    """Defaulted lines with their observed exposure and the limit and balance exactly a year before."""
    year_before = Window.partitionBy("line_id").orderBy("month").rangeBetween(-EAD_WINDOW, -EAD_WINDOW)
    start = F.max(F.struct("credit_limit", "current_balance")).over(year_before)
    return lines.withColumn("month", _month("month_end")).withColumn("start", start).filter("defaulted = 1 and ead_at_default is not null").select(
        "line_id", "month", "credit_line_type", "ead_at_default", F.col("start.credit_limit").alias("limit"), F.col("start.current_balance").alias("balance"))


def ead_rolling_backtest(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typical conversion factors against realised exposure over the 12 months to each quarter-end."""
    lines = line_months(spark, base_dir)
    span = lines.agg(F.min(_month("month_end")), F.max(_month("month_end"))).first()
    first, last = (span[0] or 0), (span[1] or 0)
    undrawn = F.greatest(F.col("limit") - F.col("balance"), F.lit(0.0))

    def predicted(factor: Column) -> Column:
        return _clipped((F.col("balance") + factor * undrawn) / F.col("limit"), EAD_RATIO_CAP)

    cases = defaults_with_start(lines).filter("balance is not null and limit > 0").select(
        "month", _clipped(F.col("ead_at_default") / F.col("limit"), EAD_RATIO_CAP).alias("realised"),
        predicted(conversion_factor(F.col("credit_line_type"), stressed=False)).alias("typical"), predicted(F.lit(REGULATORY_FACTOR)).alias("regulatory"))
    history = _known_before(cases, F.lit(""), "month", last).select("first_month", F.col("mean").alias("historical"))
    inside = cases.withColumn("end", F.explode(F.sequence("month", F.col("month") + EAD_WINDOW - 1))).filter(
        (F.col("end") % 3 == 2) & F.col("end").between(first, last)).withColumn("first_month", F.col("end") - EAD_WINDOW + 1)
    rows = inside.join(history, "first_month", "left").groupBy("end").agg(
        F.count(F.lit(1)).alias("lines"), F.avg("realised").alias("mean_realised"), _rmse("typical").alias("rmse_typical"),
        _rmse("regulatory").alias("rmse_regulatory"), _rmse("historical").alias("rmse_historical"))
    return rows.select(_month_end(F.col("end")).alias("window_end"), *rows.columns[1:], (F.col("lines") >= SUFFICIENT_LINES).alias("sufficient"))


def provision_accuracy(spark: SparkSession, base_dir: str) -> DataFrame:
    """What was set aside at default against what was finally lost, per default quarter and grade."""
    loss = F.greatest(F.col("exposure_at_default") - F.col("recovered_amount") + F.coalesce("collection_cost", F.lit(0.0)), F.lit(0.0))
    quarter = F.concat(F.year("default_month"), F.lit("-Q"), F.quarter("default_month"))
    cases = read_table(spark, base_dir, "loan_workouts").select(
        quarter.alias("quarter"), "grade", "exposure_at_default", F.coalesce("provision_held", F.lit(0.0)).alias("held"), loss.alias("loss"))
    gap = F.col("loss") - F.col("held")
    rows = cases.groupBy("quarter", "grade").agg(
        F.count(F.lit(1)).alias("loans"), F.sum("exposure_at_default").alias("exposure"), F.sum("held").alias("provisions"), F.sum("loss").alias("actual_loss"),
        F.sum(F.greatest(gap, F.lit(0.0))).alias("shortfall"), F.sum(F.greatest(-gap, F.lit(0.0))).alias("surplus"))
    return rows.select("quarter", "grade", "loans", "exposure", "provisions", "actual_loss", ratio("provisions", "actual_loss", 100.0).alias("coverage_pct"), "shortfall", "surplus")


# Percent changes beyond which a loss parameter raises an alert.
LGD_RISE, RECOVERY_FALL, UTILISATION_RISE, FACTOR_DEVIATION = 5.0, 10.0, 10.0, 5.0


def risk_parameter_alerts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Monthly alerts on LGD, recoveries, line utilisation and conversion factors."""

    def changes(monthly: DataFrame, alert_type: str, limit: float, falling: bool = False) -> DataFrame:
        """Alerts on the change in percent since the latest earlier month with a value."""
        # One row per month: the ordered window spans the months only.
        before = F.lag("level").over(Window.orderBy("month"))
        change = monthly.filter("level is not null").select("month", ratio(F.col("level") - before, before, 100.0).alias("value"))
        beyond = F.col("value") < -limit if falling else F.col("value") > limit
        return change.filter(beyond).select("month", F.lit(alert_type).alias("alert_type"), F.lit(None).cast("string").alias("subject"), "value", F.lit(limit).alias("limit_value"))

    lgd = open_loan_months(spark, base_dir, ["perdida_dado_default"]).groupBy(valid_date("id_fecha").alias("month")).agg(
        F.avg(F.col("perdida_dado_default").cast("double")).alias("level"))
    recoveries = read_table(spark, base_dir, "loan_workouts").groupBy(F.col("closed_month").alias("month")).agg(
        ratio(F.sum("recovered_amount"), F.sum("exposure_at_default")).alias("level"))
    utilisation = read_table(spark, base_dir, "credit_line_months").groupBy(F.col("month_end").alias("month")).agg(F.avg("utilization_rate").alias("level"))
    typical = conversion_factor(F.col("credit_line_type"), stressed=False)
    factors = defaults_with_start(line_months(spark, base_dir)).filter("balance < limit").groupBy("month", "credit_line_type").agg(
        ratio(F.sum(F.col("ead_at_default") - F.col("balance")), F.sum(F.col("limit") - F.col("balance"))).alias("factor"))
    deviating = factors.select(
        _month_end(F.col("month")).alias("month"), F.lit("ccf_deviation").alias("alert_type"), F.col("credit_line_type").alias("subject"),
        (100.0 * (F.col("factor") - typical) / typical).alias("value"), F.lit(FACTOR_DEVIATION).alias("limit_value")).filter(F.abs("value") > FACTOR_DEVIATION)
    return changes(lgd, "lgd_increase", LGD_RISE).unionByName(changes(recoveries, "recovery_decrease", RECOVERY_FALL, falling=True)).unionByName(
        changes(utilisation, "utilisation_increase", UTILISATION_RISE)).unionByName(deviating)
