"""Whether a challenger default model should replace the champion, judged on the same loans."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators import order_stats
from lendscope.sources.tables import read_table

# Two-sided 95% quantile of the normal distribution.
LEAST_STANDARD_ERRORS = 1.96


def loans_scored_by_both(scores: DataFrame, champion: str, challenger: str) -> DataFrame:
    """Month, loan, observed default and both scores of each test loan; loans without one clear outcome are left out."""
    test = scores.filter((F.col("split") == "test") & F.col("score").isNotNull() & ~F.isnan("score"))
    latest = F.struct("score_id", "score", "target")
    both = test.filter(F.col("model_name").isin(champion, challenger)).groupBy("score_month", "loan_id").agg(
        F.max(F.when(F.col("model_name") == champion, latest)).alias("a"), F.max(F.when(F.col("model_name") == challenger, latest)).alias("b"))
    agreed = F.when(F.coalesce(F.col("a.target") == F.col("b.target"), F.lit(True)), F.coalesce("a.target", "b.target"))
    return both.filter("a IS NOT NULL AND b IS NOT NULL").select(
        "score_month", "loan_id", agreed.alias("target"), F.col("a.score").alias("champion"), F.col("b.score").alias("challenger")).filter("target IS NOT NULL")


def rank_shares(scored: DataFrame, groups: list[str]) -> DataFrame:
    """Each row with its ``share``: of a default, the non-defaults scored lower; of a non-default, the defaults scored higher.

    Ties count half.  The shares come from running totals over distinct scores, so no group is sorted in one task.
    """
    is_default = F.when(F.col("target") == 1, 1).otherwise(0)
    counts = order_stats.value_weights(scored, groups, "score", {"pos": is_default, "neg": 1 - is_default})
    totals = counts.groupBy(*groups).agg(F.sum("pos").alias("all_pos"), F.sum("neg").alias("all_neg"))
    places = order_stats.running_totals(counts, groups, ["pos", "neg"]).join(totals, groups).select(
        *groups, F.col("value").alias("score"),
        F.try_divide(F.col("cum_neg") - F.col("neg") / 2, "all_neg").alias("above"),
        F.try_divide(F.col("all_pos") - F.col("cum_pos") + F.col("pos") / 2, "all_pos").alias("below"))
    return scored.join(places, [*groups, "score"]).withColumn("share", F.when(F.col("target") == 1, F.col("above")).otherwise(F.col("below"))).drop("above", "below")


def compare_models(scores: DataFrame, champion: str, challenger: str) -> DataFrame:
    """Per month the AUC of both models, their difference with its standard error, and the decision.

    Both models score the same loans, so the error is that of paired differences: the
    variances, over defaults and over non-defaults, of the loans' differences in rank share.
    Only the order of the scores matters.  Months need two defaults and two non-defaults.
    """
    loans = loans_scored_by_both(scores, champion, challenger)
    each = loans.select("score_month", "loan_id", "target", F.inline(F.array(
        *[F.struct(F.lit(name).alias("model"), F.col(name).alias("score")) for name in ("champion", "challenger")])))
    shares = rank_shares(each, ["score_month", "model"]).groupBy("score_month", "loan_id", "target").agg(
        *[F.max(F.when(F.col("model") == name, F.col("share"))).alias(name) for name in ("champion", "challenger")])
    default, gain = F.col("target") == 1, F.col("challenger") - F.col("champion")
    found = shares.groupBy("score_month").agg(
        F.count("*").alias("loans"), F.count_if(default).alias("defaults"),
        F.avg(F.when(default, F.col("champion"))).alias("auc_champion"), F.avg(F.when(default, F.col("challenger"))).alias("auc_challenger"),
        F.var_samp(F.when(default, gain)).alias("v1"), F.var_samp(F.when(~default, gain)).alias("v0"),
    ).filter("defaults >= 2 AND loans - defaults >= 2")
    error = F.sqrt(F.col("v1") / F.col("defaults") + F.col("v0") / (F.col("loans") - F.col("defaults")))
    return found.withColumns({"difference": F.col("auc_challenger") - F.col("auc_champion"), "std_error": error}).select(
        "score_month", "loans", "defaults", "auc_champion", "auc_challenger", "difference", "std_error",
        F.when(F.col("difference") > LEAST_STANDARD_ERRORS * F.col("std_error"), "promote").otherwise("keep").alias("decision"))


def model_promotion(spark: SparkSession, base_dir: str, champion: str = "pd_gbt_v1", challenger: str = "pd_scorecard_v2") -> DataFrame:
    """The monthly decision on the stored scores."""
    return compare_models(read_table(spark, base_dir, "model_scores"), champion, challenger)
