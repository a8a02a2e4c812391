"""Credit loss of the open book as a distribution, for economic capital."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.loss_distribution import loss_distribution
from lendscope.sources.warehouse import open_loan_months

QUANTILES = {"var_99": 0.99, "var_999": 0.999}


def portfolio_loss_distribution(spark: SparkSession, base_dir: str) -> DataFrame:
    """Expected loss, its deviation and tail quantiles of each month's open book, loans defaulting independently."""
    book = open_loan_months(spark, base_dir, ["probabilidad_default", "perdida_dado_default", "exposicion_en_default"])
    amount = F.col("perdida_dado_default").cast("double") * F.col("exposicion_en_default").cast("double")
    losses = book.select("id_fecha", F.col("probabilidad_default").cast("double").alias("chance"), amount.alias("amount"))
    return loss_distribution(losses, "id_fecha", QUANTILES)
