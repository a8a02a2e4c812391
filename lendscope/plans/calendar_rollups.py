"""Borrowers and balances by month, quarter and year, from stored monthly summaries.

Distinct borrowers and quantiles of a year cannot be had from those of its months, and
reading all loans again for each level grows costly.  A month is therefore stored as
sketches, which merge into those of any longer period.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.warehouse import MONEY, money_sum
from lendscope.plans.default_curves import quarter_name
from lendscope.session import work_path
from lendscope.sources.sinks import overwrite_partitions
from lendscope.sources.warehouse import open_loan_months

# 2 ** 14 registers count distinct borrowers to about 1%.
BORROWER_SKETCH = 14
# A quantile's rank is off by about 0.15% of the rows.
BALANCE_SKETCH = 2000


def summarise_months(loan_months: DataFrame) -> DataFrame:
    """One row per month-end: rows, total balance, and sketches of borrowers and balances."""
    return loan_months.groupBy("id_fecha").agg(
        F.count(F.lit(1)).alias("rows"), money_sum("saldo_pendiente").alias("balance"),
        F.hll_sketch_agg("id_cliente", BORROWER_SKETCH).alias("borrowers"),
        F.kll_sketch_agg_double(F.col("saldo_pendiente").cast("double"), BALANCE_SKETCH).alias("balances"))


def roll_up(summaries: DataFrame) -> DataFrame:
    """Months, quarters and years from monthly summaries.

    Rows and borrowers cover the whole period, borrowers once each.  A balance is a state,
    not a flow, so a period closes with that of its last month.
    """
    year = F.floor(F.col("id_fecha") / 10000).cast("string")
    month = F.concat(year, F.lit("-"), F.lpad((F.floor(F.col("id_fecha") / 100) % 100).cast("string"), 2, "0"))
    periods = F.array(*[F.struct(F.lit(level).alias("level"), name.alias("period"))
                        for level, name in (("month", month), ("quarter", quarter_name("id_fecha")), ("year", year))])
    merged = summaries.select("*", F.inline(periods)).groupBy("level", "period").agg(
        F.sum("rows").alias("rows"), F.hll_union_agg("borrowers").alias("borrowers"), F.kll_merge_agg_double("balances").alias("balances"),
        F.max_by("balance", "id_fecha").alias("closing_balance"))
    quantile = lambda rank: F.kll_sketch_get_quantile_double("balances", F.lit(rank))
    return merged.select("level", "period", "rows", F.hll_sketch_estimate("borrowers").alias("borrowers"), quantile(0.5).alias("balance_p50"),
                         quantile(0.95).alias("balance_p95"), F.col("closing_balance").cast(MONEY).alias("closing_balance"))


def calendar_rollups(spark: SparkSession, base_dir: str, store_path: str | None = None) -> DataFrame:
    """Store a summary of every month's open book and roll the summaries up along the calendar."""
    store = store_path or work_path(spark, "month_summaries")
    overwrite_partitions(summarise_months(open_loan_months(spark, base_dir, ["id_cliente", "saldo_pendiente"])), store, ["id_fecha"])
    return roll_up(spark.read.parquet(store))
