"""Shards assigned by a weighted hash tree of regions, racks and shards."""

from __future__ import annotations

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.numbering import number_within

SHARDS = 40
ROW_OVERHEAD = 16


class Shard(NamedTuple):
    """A shard with its place in the tree and its weight."""

    number: int
    rack: int
    region: int
    weight: float = 1.0


def storage_tree(shards: int, per_rack: int = 4, racks_per_region: int = 4, laid_out: int | None = None) -> list[Shard]:
    """Equal shards: the first ``laid_out`` (default: all) filled rack by rack and region by region, each later one in a region of its own.

    A shard that is added so changes no weight that older shards are chosen by.
    """
    laid_out = min(shards, laid_out or shards)
    regions = -(-laid_out // (per_rack * racks_per_region))
    return [Shard(n, n // per_rack, n // (per_rack * racks_per_region)) if n < laid_out else Shard(n, n, regions + n - laid_out) for n in range(shards)]


def _chosen(key: Column, level: str, weights: dict[int, float]) -> Column:
    """The child with the least exponential draw; a child's chance is its share of the weights."""

    def draw(child: int, weight: float) -> Column:
        uniform = (F.shiftrightunsigned(F.xxhash64(key, F.lit(level), F.lit(child)), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        return F.struct((-F.ln(uniform) / F.lit(weight)).alias("draw"), F.lit(child).alias("child"))

    draws = [draw(child, weight) for child, weight in weights.items() if weight > 0]
    return (F.least(*draws) if len(draws) > 1 else draws[0])["child"]


def descend(key: Column, tree: list[Shard]) -> Column:
    """The shard reached from the root by choosing a region, a rack in it and a shard in that.

    A node weighs as much as the shards below it.  Draws depend on the key and the child
    alone, so a changed weight moves rows into or out of the nodes above the changed shard,
    and among the shards of such a node only, where weights changed.
    """
    levels: dict[str, dict[int | None, dict[int, float]]] = {"region": {}, "rack": {}, "shard": {}}
    for shard in tree:
        for level, parent, child in (("region", None, shard.region), ("rack", shard.region, shard.rack), ("shard", shard.rack, shard.number)):
            weights = levels[level].setdefault(parent, {})
            weights[child] = weights.get(child, 0.0) + shard.weight
    place = _chosen(key, "region", levels["region"][None])
    for level in ("rack", "shard"):
        # Only the children of the chosen node are drawn.
        inside = [(parent, _chosen(key, level, weights)) for parent, weights in levels[level].items() if sum(weights.values()) > 0]
        place = reduce(lambda found, branch: found.when(place == branch[0], branch[1]), inside[1:], F.when(place == inside[0][0], inside[0][1]))
    return place


def assign_shards(docs: DataFrame, shards: int = SHARDS, laid_out: int | None = None) -> DataFrame:
    """Place every row by its ``doc_id`` and the number of shards alone.

    ``grown_shard`` is the place with one more shard.  After growing, pass the number of
    shards that the tree was ``laid_out`` for, and every row keeps that place.
    ``slot`` numbers the rows of a
    shard without gaps.  A null text has no bytes; null ids are placed like any other
    value, and repeated ids share a shard but not a slot.  Other columns are ignored.
    """
    key = F.col("doc_id")
    placed = docs.select(
        "doc_id",
        (F.coalesce(F.octet_length("text"), F.lit(0)) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        descend(key, storage_tree(shards, laid_out=laid_out)).alias("shard"),
        descend(key, storage_tree(shards + 1, laid_out=laid_out or shards)).alias("grown_shard"),
    )
    return number_within(placed, "shard", ["doc_id"], docs.count(), "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long").alias("slot"), "grown_shard")


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """The shard and slot of every document."""
    return assign_shards(spark.read.parquet(f"{base_dir}/documents.parquet"))
