from __future__ import annotations

import zlib
from collections import Counter

from pyspark.sql import functions as F

from lendscope.llm.shard_tree import Shard, assign_shards, descend, storage_tree


def test_slots_are_gapless_and_a_new_shard_only_receives(spark, odd_docs, odd_rows, no_docs):
    docs = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("é").alias("text"))
    found = assign_shards(docs, 10).collect()
    sizes = Counter(row["shard"] for row in found)
    assert set(sizes) == set(range(10)) and max(sizes.values()) < 1.3 * min(sizes.values())
    for shard in sizes:
        assert sorted(row["slot"] for row in found if row["shard"] == shard) == list(range(sizes[shard]))
    moved = [row for row in found if row["grown_shard"] != row["shard"]]
    assert {row["grown_shard"] for row in moved} == {10} and 300 < len(moved) < 600
    assert all(row["size"] == 18 and row["text_crc32"] == zlib.crc32("é".encode()) for row in found)
    assert assign_shards(odd_docs).count() == len(odd_rows) and assign_shards(no_docs).count() == 0


def test_growing_step_by_step_gives_the_announced_places(spark):
    docs = spark.range(3000).select(F.col("id").alias("doc_id"), F.lit("x").alias("text"))
    before = {r.doc_id: r.grown_shard for r in assign_shards(docs, 40).collect()}
    after = assign_shards(docs, 41, laid_out=40).collect()
    assert before == {r.doc_id: r.shard for r in after}
    assert {r.grown_shard for r in after if r.grown_shard != r.shard} == {41}


def test_changed_weight_moves_rows_only_within_or_into_its_subtree(spark):
    """Each level is chosen in turn, so a row that moves ends in the region whose weight grew, and there in the rack or the shard that grew."""
    tree = storage_tree(12, per_rack=2, racks_per_region=3)
    heavier = [shard._replace(weight=3.0) if shard.number == 5 else shard for shard in tree]
    rows = spark.range(6000).select(descend(F.col("id"), tree).alias("a"), descend(F.col("id"), heavier).alias("b")).collect()
    region, rack = ({s.number: getattr(s, level) for s in tree} for level in ("region", "rack"))
    moved = [row for row in rows if row.a != row.b]
    assert all(region[row.b] == region[5] for row in moved)
    assert all(rack[row.b] == rack[5] for row in moved if region[row.a] == region[5])
    assert all(row.b == 5 for row in moved if rack[row.a] == rack[5])
    assert abs(sum(row.b == 5 for row in rows) / 6000 - 3 / 14) < 0.03


def test_a_shard_without_weight_gets_nothing(spark):
    tree = [Shard(0, 0, 0), Shard(1, 0, 0, 0.0), Shard(2, 1, 0)]
    assert {row[0] for row in spark.range(500).select(descend(F.col("id"), tree)).collect()} == {0, 2}
