"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendscope.session import work_path


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``group``.

    ``links`` has columns ``a`` and ``b``.  Each round takes the least label among a
    node's neighbours and then the label of that label, so labels travel twice as far
    every round.  Rounds are stored in the shared work folder and end when none changes.
    """
    spark = links.sparkSession
    folder = work_path(spark, "connected_groups")
    links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b"))).distinct().write.parquet(f"{folder}/links")
    edges = spark.read.parquet(f"{folder}/links")
    edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("b")).select(
        "node", F.least("node", "b").alias("group"), F.lit(True).alias("changed")).write.parquet(f"{folder}/0")
    number = 0
    while True:
        labels = spark.read.parquet(f"{folder}/{number}").select("node", "group")
        if not number % 2 and spark.read.parquet(f"{folder}/{number}").filter("changed").isEmpty():
            return labels
        if number % 2:
            # The label of a node's label.
            target = labels.select(F.col("node").alias("group"), F.col("group").alias("next"))
            moved = labels.join(target, "group").select("node", F.col("next").alias("group"))
            before = spark.read.parquet(f"{folder}/{number - 1}").select("node", F.col("group").alias("old"))
            step = moved.join(before, "node").select("node", "group", (F.col("group") < F.col("old")).alias("changed"))
        else:
            near = edges.join(labels.select(F.col("node").alias("b"), "group"), "b").groupBy(F.col("a").alias("node")).agg(F.min("group").alias("near"))
            step = labels.join(near, "node").select("node", F.least("group", "near").alias("group"), F.lit(True).alias("changed"))
        number += 1
        step.write.parquet(f"{folder}/{number}")
