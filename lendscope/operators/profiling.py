"""Per-column statistics computed in one pass and returned in long format."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators import order_stats


def long_rows(wide: DataFrame, columns: Sequence[str], fields: dict[str, tuple[str, str]]) -> DataFrame:
    """Turn a one-row table of ``<metric>__<column>`` cells into one row per column.

    ``fields`` maps an output field to (metric prefix, Spark type).
    """
    structs = [
        F.struct(
            F.lit(col).alias("column_name"),
            *[F.col(f"`{prefix}__{col}`").cast(dtype).alias(name) for name, (prefix, dtype) in fields.items()],
        )
        for col in columns
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_r")).select("_r.*")


def unpivot_values(df: DataFrame, columns: Sequence[str], value_type: str = "double",
                   ids: Sequence[str] = ()) -> DataFrame:
    """(ids..., column_name, value) with every listed column cast to one type."""
    return df.select(*ids, *[F.col(c).cast(value_type).alias(c) for c in columns]).unpivot(
        list(ids), list(columns), "column_name", "value"
    )


def ranked_share(counts: DataFrame, group_col: str, count_col: str = "count",
                 order: Sequence[Column] = ()) -> DataFrame:
    """Add share of the group's total and a 1-based rank within the group.

    ``counts`` is already aggregated (one row per value), so the window holds
    one row per distinct value of each group.
    """
    total = Window.partitionBy(group_col)
    ranking = Window.partitionBy(group_col).orderBy(*order)
    return counts.withColumn("share", F.col(count_col) / F.sum(count_col).over(total)).withColumn(
        "rank", F.row_number().over(ranking)
    )


def descriptive(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count, mean, median, sample std, min, max and positional quartiles per column.

    Quartiles are the ascending values at 0-based positions floor(n/4) and
    floor(3n/4) (min and max when n <= 4); the median averages the two middle
    values.  Null cells are skipped.
    """
    long = unpivot_values(df, columns).filter(F.col("value").isNotNull())
    basic = long.groupBy("column_name").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("_std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )
    spec = [
        ("q25", F.floor(F.col("count") / 4)),
        ("q75", F.floor(F.col("count") * 3 / 4)),
        ("m_lo", F.floor((F.col("count") - 1) / 2)),
        ("m_hi", F.ceil((F.col("count") - 1) / 2)),
    ]
    targets = basic.select(
        "column_name",
        F.explode(F.array(*[F.struct(F.lit(k).alias("key"), r.cast("bigint").alias("rank")) for k, r in spec])).alias("t"),
    ).select("column_name", "t.key", "t.rank")
    vals = order_stats.values_at_ranks(long, ["column_name"], "value", targets)
    picked = vals.groupBy("column_name").agg(
        *[F.max(F.when(F.col("key") == k, F.col("value"))).alias(f"_{k}") for k, _ in spec]
    )
    small = F.col("count") <= 4
    out = basic.join(picked, "column_name", "left").select(
        "column_name",
        "count",
        "mean",
        ((F.col("_m_lo") + F.col("_m_hi")) / 2).alias("median"),
        F.when(F.col("count") == 1, F.lit(0.0)).otherwise(F.col("_std")).alias("std"),
        "min",
        "max",
        F.when(small, F.col("min")).otherwise(F.col("_q25")).alias("q25"),
        F.when(small, F.col("max")).otherwise(F.col("_q75")).alias("q75"),
    )
    return out


def pearson_long(df: DataFrame, columns: Sequence[str], pairs: Sequence[tuple[str, str]] | None = None,
                 zero_fill: bool = False) -> DataFrame:
    """Pearson r for pairs of columns in one aggregation, as rows (var_a, var_b, pos_a, pos_b, r).

    By default every unordered pair in ``columns`` order is computed over rows
    where both values are present (an undefined r is null).  ``zero_fill``
    first replaces null cells with 0.
    """
    columns = list(columns)
    if pairs is None:
        pairs = [(a, b) for i, a in enumerate(columns) for b in columns[i + 1:]]
    pos = {c: i for i, c in enumerate(columns)}

    def val(c: str) -> Column:
        v = F.col(c).cast("double")
        return F.coalesce(v, F.lit(0.0)) if zero_fill else v

    wide = df.agg(*[F.corr(val(a), val(b)).alias(f"r{i}") for i, (a, b) in enumerate(pairs)])
    structs = [
        F.struct(F.lit(a).alias("var_a"), F.lit(b).alias("var_b"), F.lit(pos[a]).alias("pos_a"),
                 F.lit(pos[b]).alias("pos_b"), F.col(f"r{i}").alias("r"))
        for i, (a, b) in enumerate(pairs)
    ]
    return wide.select(F.explode(F.array(*structs)).alias("_p")).select("_p.*")


def collinearity(df: DataFrame, features: Sequence[str], threshold: float) -> DataFrame:
    """Flag features with |r| above ``threshold`` against any earlier feature.

    A feature is dropped when an earlier one (kept or not) exceeds the
    threshold, so the decision needs only the pairwise matrix.  Returns
    (feature, position, kept, correlated_with = first such earlier feature).
    """
    features = list(features)
    pairs = pearson_long(df, features)
    hits = pairs.filter(F.abs(F.col("r")) > threshold).groupBy(F.col("var_b").alias("feature")).agg(
        F.min_by("var_a", "pos_a").alias("correlated_with")
    )
    listing = df.sparkSession.createDataFrame(
        [(f, i) for i, f in enumerate(features)], "feature string, position int"
    )
    return listing.join(hits, "feature", "left").select(
        "feature", "position", F.col("correlated_with").isNull().alias("kept"), "correlated_with"
    )
