"""Binary-classification metrics of scores per group, computed without gathering a group.

AUC, KS and concordance need the score order.  Rows are reduced to one row
per (group, score) with positive and negative counts, and running totals over
the score order come from ``order_stats.running_totals``; everything else is a
plain aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators import order_stats

EPS = 1e-6


def labelled(df: DataFrame, score: str = "score", label: str = "target") -> DataFrame:
    """Rows with both a score and a label (NaN scores count as missing)."""
    return df.filter(F.col(score).isNotNull() & ~F.isnan(F.col(score)) & F.col(label).isNotNull())


def ranking_metrics(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "target") -> DataFrame:
    """Per group: positives, negatives, exact AUC (ties count half), KS and the score reaching it.

    AUC is the share of (positive, negative) pairs in which the positive scores
    higher; KS the largest gap between the cumulative score distributions of
    positives and negatives at any score s (share with score <= s).
    """
    gcols = list(groups)
    y = F.col(label)
    counts = order_stats.value_weights(df, gcols, score, {"pos": F.when(y == 1, 1).otherwise(0),
                                                           "neg": F.when(y == 1, 0).otherwise(1)})
    cum = order_stats.running_totals(counts, gcols, ["pos", "neg"])
    totals = counts.groupBy(*gcols).agg(F.sum("pos").alias("_tp"), F.sum("neg").alias("_tn"))
    rows = cum.join(totals, gcols)
    gap = F.abs(F.col("cum_pos") / F.col("_tp") - F.col("cum_neg") / F.col("_tn"))
    per = rows.withColumn("_gap", F.when((F.col("_tp") > 0) & (F.col("_tn") > 0), gap))
    agg = per.groupBy(*gcols).agg(
        F.first("_tp").alias("positives"), F.first("_tn").alias("negatives"),
        F.sum(F.col("pos") * (F.col("cum_neg") - 0.5 * F.col("neg"))).alias("_pairs"),
        F.max("_gap").alias("ks"),
        F.max_by("value", F.struct(F.col("_gap"), (-F.col("value")).alias("v"))).alias("ks_score"),
    )
    ok = (F.col("positives") > 0) & (F.col("negatives") > 0)
    auc = F.when(ok, F.col("_pairs") / (F.col("positives").cast("double") * F.col("negatives")))
    return agg.select(*gcols, "positives", "negatives", auc.alias("auc"), F.when(ok, F.col("ks")).alias("ks"),
                      F.when(ok, F.col("ks_score")).alias("ks_score"))


def threshold_counts(df: DataFrame, groups: Sequence[str], cut: float = 0.5, score: str = "score",
                     label: str = "target") -> DataFrame:
    """Confusion counts at ``score > cut`` with precision, recall, F1 (0 on a zero denominator) and accuracy."""
    pred, y = F.col(score) > cut, F.col(label) == 1
    g = df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(pred & y).alias("tp"), F.count_if(pred & ~y).alias("fp"),
        F.count_if(~pred & y).alias("fn"), F.count_if(~pred & ~y).alias("tn"),
    )

    def div0(a: Column, b: Column) -> Column:
        return F.when(b != 0, a / b).otherwise(F.lit(0.0))

    precision = div0(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = div0(F.col("tp"), F.col("tp") + F.col("fn"))
    return g.withColumns({"precision": precision, "recall": recall}).withColumns({
        "f1": div0(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")),
        "accuracy": div0(F.col("tp") + F.col("tn"), F.col("rows")),
    })


def log_loss(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "target",
             eps: float = 1e-15) -> DataFrame:
    p = F.least(F.greatest(F.col(score), F.lit(eps)), F.lit(1 - eps))
    y = F.col(label).cast("double")
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("rows"),
        (-F.avg(y * F.log(p) + (1 - y) * F.log(1 - p))).alias("log_loss"),
    )


def decile_edges(df: DataFrame, groups: Sequence[str], score: str, bins: int = 10) -> DataFrame:
    """Per group, the distinct interpolated 0, 1/bins, ..., 1 quantiles of the score, ascending."""
    fractions = {f"q{i:02d}": i / bins for i in range(bins + 1)}
    q = order_stats.interpolated_quantiles(df, groups, score, fractions)
    return q.groupBy(*groups).agg(F.array_sort(F.array_distinct(F.collect_list("quantile"))).alias("edges"))


def bin_of(score: Column, edges: Column) -> Column:
    """0-based right-closed bin: the number of inner edges strictly below the score."""
    inner = F.slice(edges, 2, F.greatest(F.size(edges) - 2, F.lit(0)))
    return F.size(F.filter(inner, lambda e: e < score)).cast("int")


def woe_iv(df: DataFrame, groups: Sequence[str], score: str = "score", label: str = "target",
           bins: int = 10) -> DataFrame:
    """Weight of evidence per score-decile bin and the information value of each group."""
    gcols = list(groups)
    edges = decile_edges(df, gcols, score, bins)
    binned = df.join(edges, gcols).withColumn("bin", bin_of(F.col(score), F.col("edges")))
    per_bin = binned.groupBy(*gcols, "bin").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col(label) == 1).alias("defaults"),
    )
    # Each group has at most ``bins`` rows here.
    w = Window.partitionBy(*gcols)
    goods = F.sum(F.col("rows") - F.col("defaults")).over(w)
    bads = F.sum("defaults").over(w)
    shares = per_bin.withColumns({
        "_g": F.when(goods > 0, (F.col("rows") - F.col("defaults")) / goods).otherwise(F.lit(0.0)),
        "_b": F.when(bads > 0, F.col("defaults") / bads).otherwise(F.lit(0.0)),
    }).withColumn("woe", F.log((F.col("_g") + EPS) / (F.col("_b") + EPS)))
    return shares.withColumn("iv", F.sum((F.col("_g") - F.col("_b")) * F.col("woe")).over(w)).select(
        *gcols, "bin", "rows", "defaults", "woe", "iv"
    )


def psi_against_baseline(baseline: DataFrame, current: DataFrame, model_cols: Sequence[str],
                         period_cols: Sequence[str], score: str = "score", bins: int = 10) -> DataFrame:
    """Population stability of each current period against its model's baseline.

    Bins are the baseline's decile edges (duplicates merged); shares are
    floored at 1e-6; psi = sum (a - e) * ln(a / e) over every bin.
    """
    mcols, pcols = list(model_cols), list(period_cols)
    edges = decile_edges(baseline, mcols, score, bins).withColumn("bins", F.greatest(F.size("edges") - 1, F.lit(1)))
    base = baseline.join(edges, mcols).withColumn("bin", bin_of(F.col(score), F.col("edges")))
    e = base.groupBy(*mcols, "bin").agg(F.count(F.lit(1)).alias("ne"))
    cur = current.join(edges, mcols).withColumn("bin", bin_of(F.col(score), F.col("edges")))
    a = cur.groupBy(*mcols, *pcols, "bin").agg(F.count(F.lit(1)).alias("na"))
    periods = current.select(*mcols, *pcols).distinct()
    grid = periods.join(edges.select(*mcols, "bins"), mcols).select(
        *mcols, *pcols, "bins", F.explode(F.sequence(F.lit(0), F.col("bins") - 1)).alias("bin")
    )
    full = grid.join(e, [*mcols, "bin"], "left").join(a, [*mcols, *pcols, "bin"], "left").fillna(0, ["ne", "na"])
    we = Window.partitionBy(*mcols, *pcols)
    shares = full.withColumns({
        "_e": F.greatest(F.col("ne") / F.sum("ne").over(we), F.lit(EPS)),
        "_a": F.greatest(F.col("na") / F.sum("na").over(we), F.lit(EPS)),
    })
    return shares.groupBy(*mcols, *pcols).agg(
        F.first("bins").alias("bins"),
        F.sum((F.col("_a") - F.col("_e")) * F.log(F.col("_a") / F.col("_e"))).alias("psi"),
    )
