"""Exact order statistics and running totals over a value order, distributed.

Quantiles, AUC, KS and positional quartiles all need the rank of every value
within a group.  A window ordered over a whole group, or Spark's exact
``percentile`` aggregate, puts the group in one task.  Here instead:

1. rows are reduced to one row per (group, value) with weights (pre-aggregated
   per task, so heavily repeated values cost nothing);
2. each group's distinct values are cut into ``buckets`` ranges at approximate
   quantile edges (a bounded-memory sketch);
3. per-bucket totals (groups x buckets rows) give each bucket's offset;
4. running totals inside a bucket use a window partitioned by (group, bucket),
   so the work spreads over all buckets, then the offset is added.

The result is exact: the approximate edges only decide how work is split.

The small tables here (edges, bucket offsets, requested ranks) have one row
per group or per (group, bucket).  They are joined without a hint: adaptive
execution measures their materialised size and turns the join into a
broadcast at run time, so no size is assumed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

GROUP_ALL = "_group_all"
DEFAULT_BUCKETS = 64


def _groups(df: DataFrame, group_cols: Sequence[str]) -> tuple[DataFrame, list[str]]:
    group_cols = list(group_cols)
    if not group_cols:
        return df.withColumn(GROUP_ALL, F.lit(0)), [GROUP_ALL]
    return df, group_cols


# Largest number of distinct values one bucket should hold, and the most buckets used.
VALUES_PER_BUCKET = 1_000_000
MAX_BUCKETS = 10_000


def _bucket_edges(counts: DataFrame, gcols: list[str], buckets: int) -> DataFrame:
    fractions = [i / buckets for i in range(1, buckets)]
    return counts.groupBy(*gcols).agg(
        F.percentile_approx("value", fractions, 10_000).alias("_edges"),
        F.count(F.lit(1)).alias("_values"),
    )


def bucket_edges(counts: DataFrame, gcols: list[str], minimum: int = DEFAULT_BUCKETS) -> DataFrame:
    """Per group, approximate value edges cutting its distinct values into buckets.

    Starts with ``minimum`` buckets; when a group has so many distinct values
    that a bucket would hold more than VALUES_PER_BUCKET, the edges are cut
    again with enough buckets (up to MAX_BUCKETS), so the bucket windows stay
    task-sized as the data grows.  The edge table has one row per group and is
    cached, so the size check and the later join read it once.
    """
    edges = _bucket_edges(counts, gcols, minimum).cache()
    largest = edges.agg(F.max("_values")).first()[0] or 0
    needed = int(min(MAX_BUCKETS, max(minimum, -(-largest // VALUES_PER_BUCKET))))
    if needed > minimum:
        edges.unpersist()
        edges = _bucket_edges(counts, gcols, needed).cache()
    return edges.drop("_values")


def value_weights(df: DataFrame, group_cols: Sequence[str], value_col: str,
                  weights: dict[str, object] | None = None) -> DataFrame:
    """One row per (group, non-null value) with ``n`` and any extra weight sums."""
    aggs = [F.count(F.lit(1)).alias("n")]
    for name, expr in (weights or {}).items():
        aggs.append(F.sum(expr).alias(name))
    return (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*group_cols, F.col(value_col).alias("value"))
        .agg(*aggs)
    )


def running_totals(counts: DataFrame, group_cols: Sequence[str], weight_cols: Sequence[str],
                   buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Add ``cum_<w>`` (inclusive running total in ascending ``value`` order per group).

    ``counts`` has one row per (group, value).  Also adds ``bucket``.
    """
    counts, gcols = _groups(counts, group_cols)
    edges = bucket_edges(counts, gcols, buckets)
    with_bucket = counts.join(edges, gcols).withColumn(
        "bucket", F.size(F.filter("_edges", lambda e: e < F.col("value")))
    ).drop("_edges")
    totals = with_bucket.groupBy(*gcols, "bucket").agg(
        *[F.sum(w).alias(f"_bt_{w}") for w in weight_cols]
    )
    before = Window.partitionBy(*gcols).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *gcols, "bucket",
        *[F.coalesce(F.sum(f"_bt_{w}").over(before), F.lit(0)).alias(f"_off_{w}") for w in weight_cols],
    )
    inside = Window.partitionBy(*gcols, "bucket").orderBy("value").rowsBetween(Window.unboundedPreceding, 0)
    result = with_bucket.join(offsets, [*gcols, "bucket"]).select(
        *with_bucket.columns,
        *[(F.col(f"_off_{w}") + F.sum(w).over(inside)).alias(f"cum_{w}") for w in weight_cols],
    )
    if not list(group_cols):
        result = result.drop(GROUP_ALL)
    return result


def values_at_ranks(df: DataFrame, group_cols: Sequence[str], value_col: str,
                    targets: DataFrame, buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """The value at given 0-based ranks of each group's ascending non-null values.

    ``targets`` has the (non-null) group columns plus ``key`` and ``rank``
    (bigint).  Returns the targets whose rank exists, with ``value`` attached.
    """
    if not list(group_cols):
        return values_at_ranks(
            df.withColumn(GROUP_ALL, F.lit(0)), [GROUP_ALL], value_col,
            targets.withColumn(GROUP_ALL, F.lit(0)), buckets,
        ).drop(GROUP_ALL)
    gcols = list(group_cols)
    counts = value_weights(df, gcols, value_col)
    ranges = running_totals(counts, gcols, ["n"], buckets).select(
        *gcols, "value", (F.col("cum_n") - F.col("n")).alias("_lo"), F.col("cum_n").alias("_hi")
    )
    t = targets.alias("t")
    r = ranges.alias("r")
    cond = [F.col(f"r.{c}") == F.col(f"t.{c}") for c in gcols]
    cond += [F.col("t.rank") >= F.col("r._lo"), F.col("t.rank") < F.col("r._hi")]
    return r.join(t, cond, "inner").select(
        *[F.col(f"t.{c}").alias(c) for c in gcols], F.col("t.key"), F.col("t.rank"), F.col("r.value")
    )


def group_sizes(df: DataFrame, group_cols: Sequence[str], value_col: str) -> DataFrame:
    """Non-null value count per group."""
    return df.groupBy(*group_cols).agg(F.count(value_col).alias("n"))


def interpolated_quantiles(df: DataFrame, group_cols: Sequence[str], value_col: str,
                           fractions: dict[str, float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles (position p*(n-1)) of non-null values per group.

    Returns one row per (group, key) with ``quantile``; groups without values are absent.
    """
    if not list(group_cols):
        return interpolated_quantiles(
            df.withColumn(GROUP_ALL, F.lit(0)), [GROUP_ALL], value_col, fractions, buckets
        ).drop(GROUP_ALL)
    gcols = list(group_cols)
    sizes = group_sizes(df, gcols, value_col).filter(F.col("n") > 0)
    spec = F.array(*[F.struct(F.lit(k).alias("key"), F.lit(float(p)).alias("p")) for k, p in fractions.items()])
    pos = sizes.select(*gcols, "n", F.explode(spec).alias("q")).select(
        *gcols, F.col("q.key").alias("key"), (F.col("q.p") * (F.col("n") - 1)).alias("h")
    )
    # Each requested quantile needs the values at floor(h) and ceil(h).
    targets = pos.select(*gcols, "key", "h", F.explode(F.array(
        F.struct(F.lit("lo").alias("side"), F.floor("h").cast("bigint").alias("rank")),
        F.struct(F.lit("hi").alias("side"), F.ceil("h").cast("bigint").alias("rank")),
    )).alias("t")).select(*gcols, F.concat_ws("|", "key", "t.side").alias("key"), "t.rank", "h")
    vals = values_at_ranks(df, gcols, value_col, targets.drop("h"), buckets)
    picked = vals.withColumn("side", F.substring_index("key", "|", -1)).withColumn(
        "key", F.expr("substring(key, 1, length(key) - length(side) - 1)")
    ).groupBy(*gcols, "key").agg(
        F.max(F.when(F.col("side") == "lo", F.col("value"))).alias("v_lo"),
        F.max(F.when(F.col("side") == "hi", F.col("value"))).alias("v_hi"),
    )
    return pos.join(picked, [*gcols, "key"], "left").select(
        *gcols, "key",
        (F.col("v_lo") + (F.col("h") - F.floor("h")) * (F.col("v_hi") - F.col("v_lo"))).alias("quantile"),
    )


def quantiles_wide(df: DataFrame, group_cols: Sequence[str], value_col: str,
                   fractions: dict[str, float], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """``interpolated_quantiles`` pivoted to one column per key."""
    gcols = list(group_cols)
    long = interpolated_quantiles(df, gcols, value_col, fractions, buckets)
    keyed = long.groupBy(*gcols) if gcols else long.groupBy()
    return keyed.agg(*[F.max(F.when(F.col("key") == k, F.col("quantile"))).alias(k) for k in fractions])
