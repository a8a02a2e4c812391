"""Distribution of a sum of independent losses, each of a fixed amount with its own probability."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Steps of the loss scale in one standard deviation of the total loss.
STEPS = 512
# Probability that may be lost at either end of the scale, and in comparisons with a quantile.
NEGLIGIBLE = 1e-13
TOLERANCE = 1e-9


def _trimmed(chances: np.ndarray, start: int) -> tuple[np.ndarray, int]:
    """Drop both ends as far as they hold no probability worth keeping."""
    low = int(np.searchsorted(np.cumsum(chances), NEGLIGIBLE))
    high = len(chances) - int(np.searchsorted(np.cumsum(chances[::-1]), NEGLIGIBLE))
    return chances[low:high], start + low


def _repeated(chances: np.ndarray, start: int, times: int) -> tuple[np.ndarray, int]:
    """Distribution of the sum of ``times`` independent draws, by repeated doubling."""
    found = None
    while True:
        if times & 1:
            found = (chances, start) if found is None else _trimmed(np.convolve(found[0], chances), found[1] + start)
        times >>= 1
        if not times:
            return found
        chances, start = _trimmed(np.convolve(chances, chances), 2 * start)


def total_loss(bands: Iterable[tuple[float, int, float, int]]) -> tuple[np.ndarray, int]:
    """Chances of the total loss, in steps from ``start`` on, by adding one band of equal loans after another.

    A band is the chance of a loss, its size in whole steps, the part of a step above that,
    and the number of loans.  The part of a step becomes the chance of one step more, which
    keeps the mean.
    """
    chances, start = np.ones(1), 0
    for chance, size, part, loans in bands:
        if loans > 1:
            one = np.zeros(size + 2)
            one[0] = 1 - chance
            one[size] += chance * (1 - part)
            one[size + 1] += chance * part
            band, low = _repeated(one, 0, loans)
            chances, start = _trimmed(np.convolve(chances, band), start + low)
            continue
        longer = np.zeros(len(chances) + size + 1)
        longer[:len(chances)] = (1 - chance) * chances
        longer[size:size + len(chances)] += chance * (1 - part) * chances
        longer[size + 1:] += chance * part * chances
        chances, start = _trimmed(longer, start)
    return chances, start


def loss_quantiles(bands: Iterable[tuple[float, int, float, int]], mean: float, deviation: float, levels: list[float]) -> list[float]:
    """Quantiles of the total loss, whose exact mean and deviation are known.

    The scale's steps widen the distribution a little; the known deviation takes that back.
    """
    chances, start = total_loss(bands)
    steps = start + np.arange(len(chances))
    chances = chances / chances.sum()
    centre = float(chances @ steps)
    spread = float(np.sqrt(chances @ (steps - centre) ** 2))
    reached = np.cumsum(chances)
    found = [steps[min(int(np.searchsorted(reached, level - TOLERANCE)), len(steps) - 1)] for level in levels]
    return [max(0.0, mean + float(step - centre) * deviation / spread) for step in found]


def loss_distribution(losses: DataFrame, key: str, levels: dict[str, float]) -> DataFrame:
    """Mean, deviation and quantiles of the total loss per ``key``.

    ``losses`` has ``chance`` (0 to 1) and ``amount`` (0 or more) per loan; null counts as no
    loss.  Loans of equal chance and nearly equal amount are counted together by Spark, so
    what one task gets for a key is bounded by the chances and amounts that can be told
    apart, not by the number of loans.
    """
    chance, amount = F.coalesce("chance", F.lit(0.0)), F.coalesce("amount", F.lit(0.0))
    losses = losses.select(key, F.greatest(F.lit(0.0), F.least(F.lit(1.0), chance)).alias("chance"), amount.alias("amount"))
    spread = F.col("chance") * (1 - F.col("chance")) * F.col("amount") ** 2
    moments = losses.groupBy(key).agg(
        F.count(F.lit(1)).alias("loans"), F.sum(F.col("chance") * F.col("amount")).alias("expected_loss"), F.sqrt(F.sum(spread)).alias("loss_std"),
        F.coalesce(F.sum(F.when(F.col("chance") == 1, F.col("amount"))), F.lit(0.0)).alias("certain"))
    steps = F.col("amount") / F.col("loss_std") * STEPS
    uncertain = losses.filter("chance > 0 and chance < 1 and amount > 0").join(moments.select(key, "loss_std", (F.col("expected_loss") - F.col("certain")).alias("mean")), key)
    bands = uncertain.withColumn("steps", steps).groupBy(key, "chance", F.floor("steps").cast("int").alias("size")).agg(
        F.avg(F.col("steps") - F.floor("steps")).alias("part"), F.count(F.lit(1)).alias("loans"), F.first("mean").alias("mean"), F.first("loss_std").alias("loss_std"))

    def quantiles(month: pd.DataFrame) -> pd.DataFrame:
        # In a fixed order, as sums depend on it in their last digits.
        month = month.sort_values(["size", "chance"])
        found = loss_quantiles(month[["chance", "size", "part", "loans"]].itertuples(index=False), month["mean"].iloc[0], month["loss_std"].iloc[0], list(levels.values()))
        return pd.DataFrame([[month[key].iloc[0], *found]], columns=[key, *levels])

    kind = losses.schema[key].dataType.simpleString()
    tails = bands.groupBy(key).applyInPandas(quantiles, f"{key} {kind}, " + ", ".join(f"{name} double" for name in levels))
    return moments.join(tails, key, "left").select(
        key, "loans", "expected_loss", "loss_std",
        *[F.when(F.col(name).isNull(), F.col("expected_loss")).otherwise(F.col("certain") + F.col(name)).alias(name) for name in levels])
