"""Feature scoring against a binary target, and reproducible stratified assignment.

Scores come from one aggregation of per-class moments (chi-squared, ANOVA)
or from binned joint counts (mutual information); only a feature-sized table
leaves the aggregation.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators import order_stats


def zero_filled(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Features as doubles with null and NaN as 0."""
    return df.select(*[
        F.coalesce(F.when(~F.isnan(F.col(f).cast("double")), F.col(f).cast("double")), F.lit(0.0)).alias(f)
        for f in features
    ], *[c for c in df.columns if c not in features])


def _ranked_selection(scores: DataFrame, score_col: str, k: int, n_features: int) -> DataFrame:
    # One row per feature: the ranking window spans the feature list only.
    order = Window.orderBy(F.col(score_col).desc_nulls_last(), F.col("position"))
    keep = min(k, n_features)
    return scores.withColumn("selected", F.row_number().over(order) <= keep).orderBy("position")


def chi2_scores(df: DataFrame, features: Sequence[str], target: str, k: int = 50) -> DataFrame:
    """Chi-squared of per-class sums of each feature shifted to x - min + 1.

    O_c = sum of the shifted feature over class c, E_c = share of c times the
    sum over all rows; score = sum over classes of (O_c - E_c)^2 / E_c.
    """
    features = list(features)
    y = F.col(target)
    aggs = [F.count_if(y == 0).alias("_n0"), F.count_if(y == 1).alias("_n1")]
    for f in features:
        x = F.col(f)
        aggs += [F.min(x).alias(f"mn__{f}"), F.sum(F.when(y == 0, x)).alias(f"s0__{f}"),
                 F.sum(F.when(y == 1, x)).alias(f"s1__{f}")]
    wide = df.agg(*aggs)
    n0, n1 = F.col("_n0"), F.col("_n1")
    total_n = n0 + n1
    rows = []
    for i, f in enumerate(features):
        shift = F.col(f"mn__{f}") - 1
        o0 = F.coalesce(F.col(f"s0__{f}"), F.lit(0.0)) - n0 * shift
        o1 = F.coalesce(F.col(f"s1__{f}"), F.lit(0.0)) - n1 * shift
        tot = o0 + o1
        e0, e1 = n0 / total_n * tot, n1 / total_n * tot
        term0 = F.when(e0 != 0, F.pow(o0 - e0, 2) / e0).otherwise(F.lit(0.0))
        term1 = F.when(e1 != 0, F.pow(o1 - e1, 2) / e1).otherwise(F.lit(0.0))
        rows.append(F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"),
                             F.when(total_n > 0, term0 + term1).alias("score")))
    scores = wide.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return _ranked_selection(scores, "score", k, len(features)).select("feature", "score", "selected")


def anova_scores(df: DataFrame, features: Sequence[str], target: str, k: int = 50) -> DataFrame:
    """One-way ANOVA F of each feature across the target's classes (null when within-class variation is 0)."""
    features = list(features)
    per_class = df.groupBy(target).agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(f).alias(f"m__{f}") for f in features],
        *[F.var_pop(f).alias(f"v__{f}") for f in features],
    )
    # per_class has one row per class, so this second aggregation is tiny.
    g = per_class.agg(
        F.count(F.lit(1)).alias("_C"), F.sum("n").alias("_N"),
        *[F.sum(F.col("n") * F.col(f"m__{f}")).alias(f"t__{f}") for f in features],
        *[F.sum(F.col("n") * F.pow(F.col(f"m__{f}"), 2)).alias(f"q__{f}") for f in features],
        *[F.sum(F.col("n") * F.col(f"v__{f}")).alias(f"w__{f}") for f in features],
    )
    rows = []
    for i, f in enumerate(features):
        # Between-class sum of squares from per-class means: sum n m^2 - (sum n m)^2 / N.
        ssb = F.col(f"q__{f}") - F.pow(F.col(f"t__{f}"), 2) / F.col("_N")
        ssw = F.col(f"w__{f}")
        c, n = F.col("_C"), F.col("_N")
        fstat = F.when((ssw > 0) & (c > 1) & (n > c), (ssb / (c - 1)) / (ssw / (n - c)))
        rows.append(F.struct(F.lit(f).alias("feature"), F.lit(i).alias("position"), fstat.alias("f_score")))
    scores = g.select(F.explode(F.array(*rows)).alias("r")).select("r.*")
    return _ranked_selection(scores, "f_score", k, len(features)).select("feature", "f_score", "selected")


def mutual_information(df: DataFrame, features: Sequence[str], target: str, bins: int = 10, k: int = 50) -> DataFrame:
    """Mutual information (nats) of each feature, cut into quantile bins, with the target.

    Bin edges come from a quantile sketch per feature; equal edges merge.
    """
    features = list(features)
    long = df.select(F.col(target).alias("_y"), *features).unpivot(["_y"], features, "feature", "value")
    fractions = [i / bins for i in range(1, bins)]
    edges = long.groupBy("feature").agg(F.array_distinct(F.percentile_approx("value", fractions, 10_000)).alias("_e"))
    # One row per feature in the edge table.
    binned = long.join(F.broadcast(edges), "feature").withColumn(
        "bin", F.size(F.filter("_e", lambda e: e < F.col("value")))
    )
    joint = binned.groupBy("feature", "bin", "_y").agg(F.count(F.lit(1)).alias("nxy"))
    w_f = Window.partitionBy("feature")
    w_x = Window.partitionBy("feature", "bin")
    w_y = Window.partitionBy("feature", "_y")
    # The joint table has at most bins x classes rows per feature.
    terms = joint.withColumns({
        "n": F.sum("nxy").over(w_f), "nx": F.sum("nxy").over(w_x), "ny": F.sum("nxy").over(w_y),
    }).withColumn("term", (F.col("nxy") / F.col("n")) * F.log(F.col("nxy").cast("double") * F.col("n") / (F.col("nx").cast("double") * F.col("ny"))))
    mi = terms.groupBy("feature").agg(F.sum("term").alias("mutual_info"))
    listing = df.sparkSession.createDataFrame([(f, i) for i, f in enumerate(features)], "feature string, position int")
    scores = listing.join(mi, "feature", "left")
    ranked = _ranked_selection(scores, "mutual_info", k, len(features))
    rank = F.row_number().over(Window.orderBy(F.col("mutual_info").desc_nulls_last(), F.col("position")))
    return ranked.withColumn("rank", rank.cast("int")).select("feature", "mutual_info", "rank", "selected").orderBy("rank")


def seeded_hash(key: str | Column, seed: int) -> Column:
    k = F.col(key) if isinstance(key, str) else key
    return F.xxhash64(k.cast("string"), F.lit(seed))


def rank_within(df: DataFrame, group_cols: Sequence[str], key: str, seed: int) -> DataFrame:
    """Add ``_rank`` (0-based position by seeded hash of ``key``) and ``_n`` (group size).

    The order is a function of the key and the seed only; ranks come from the
    distributed running totals, so no group is gathered in one task.
    """
    gcols = list(group_cols)
    hashed = df.withColumn("_h", seeded_hash(key, seed))
    counts = order_stats.value_weights(hashed, gcols, "_h")
    totals = order_stats.running_totals(counts, gcols, ["n"]).select(
        *gcols, F.col("value").alias("_h"), (F.col("cum_n") - F.col("n")).alias("_rank")
    )
    sizes = counts.groupBy(*gcols).agg(F.sum("n").alias("_n"))
    # Both sides have a row per key.  Spark would judge them by their compressed files and send the rows to every executor.
    return hashed.join(totals.hint("merge"), [*gcols, "_h"]).join(F.broadcast(sizes), gcols).drop("_h")


def split_label(rank: Column, n: Column, train: float = 0.70, validation: float = 0.15) -> Column:
    """train / validation / test by position, so each count is within one of its share of n."""
    cut1 = F.round(n * train)
    cut2 = F.round(n * (train + validation))
    return F.when(rank < cut1, "train").when(rank < cut2, "validation").otherwise("test")
