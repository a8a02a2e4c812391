"""Merkle manifest of a dataset: a digest for every document, language and the whole, with an inclusion path per document.

Every node of the hash trees carries the interval of leaf ranks that it covers.  The
levels are built in bands, so a tree of any size takes a few joins: the nodes of a band
are dealt into buckets of aligned intervals, each bucket is hashed up to one node, and
those nodes are the leaves of the next band.  On the way back a containment join gives
each bucket the path of the node above that covers it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.session import work_path

# Levels in a band; a bucket holds up to 2 ** BAND_LEVELS nodes.
BAND_LEVELS = 9
FIELDS = ["doc_id", "source", "lang", "n_chars", "text"]


def digest(text: Column) -> Column:
    """SHA-256 in lower-case hexadecimal."""
    return F.sha2(text, 256)


def record_digest(record: str | None = None) -> Column:
    """Digest of a document's fields, each as its UTF-8 byte count, a colon and the value, or ``-`` for null."""
    values = [F.col(f"{record}.{field}" if record else field).cast("string") for field in FIELDS]
    return digest(F.concat(*[F.coalesce(F.concat(F.octet_length(v), F.lit(":"), v), F.lit("-")) for v in values]))


def _ranked(leaves: DataFrame, folder: str) -> DataFrame:
    """Add each leaf's rank (``low`` and ``high``) within its ``tree`` by ``place``, and the ``width`` of the tree.

    Leaves are sorted across all tasks by range, and counted per task and tree; no task
    sorts a whole tree.  Leaves that tie in ``place`` are ordered by digest.
    """
    spark = leaves.sparkSession
    order = ["tree", "place", "digest"]
    # The row number at the end lets many equal leaves spread over several tasks.
    spread = leaves.withColumn("_row", F.monotonically_increasing_id())
    (spread.repartitionByRange(*order, "_row").sortWithinPartitions(*order, "_row").drop("_row")
     .withColumn("_at", F.monotonically_increasing_id()).write.parquet(f"{folder}/sorted"))
    leaves = spark.read.parquet(f"{folder}/sorted").withColumn("_task", F.shiftright("_at", 33))
    runs = leaves.groupBy("tree", "_task").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_rows"))
    of_tree = Window.partitionBy("tree")
    before = of_tree.orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    runs.select("tree", "_task", (F.coalesce(F.sum("_rows").over(before), F.lit(0)) - F.col("_first")).alias("_shift"),
                F.sum("_rows").over(of_tree).alias("width")).write.parquet(f"{folder}/runs")
    rank = F.col("_at") + F.col("_shift")
    return leaves.join(spark.read.parquet(f"{folder}/runs"), ["tree", "_task"]).withColumns({"low": rank, "high": rank}).drop(
        "_at", "_task", "_shift", "place")


def _parents(nodes: Column) -> Column:
    """The parents of consecutive pairs of nodes; the last node may have a parent of its own."""

    def parent(first: Column) -> Column:
        left, right = F.get(nodes, first), F.get(nodes, first + 1)
        return F.struct(left["low"].alias("low"), F.coalesce(right["high"], left["high"]).alias("high"),
                        digest(F.concat(left["digest"], F.coalesce(right["digest"], F.lit("")))).alias("digest"))

    return F.transform(F.sequence(F.lit(0), F.size(nodes) - 1, F.lit(2)), parent)


def _buckets(nodes: DataFrame, carried: list[str]) -> DataFrame:
    """Group the nodes of one band by aligned intervals and hash each bucket up to one node.

    ``levels`` holds the nodes of every level in a bucket, from the given ones to the
    top.  A tree that is down to one node keeps it as it is.
    """
    at = F.floor(F.col("number") / F.lit(1 << BAND_LEVELS)).cast("long")
    members = F.struct("low", "high", "digest", F.struct(*carried, F.lit(0).alias("_")).alias("carried"))
    grouped = nodes.groupBy("tree", at.alias("bucket")).agg(F.sort_array(F.collect_list(members)).alias("members"), F.max("width").alias("width"))
    climbed = F.filter(F.sequence(F.lit(0), F.lit(BAND_LEVELS - 1)), lambda level: F.call_function("shiftright", F.col("width") - 1, level) > 0)
    start = F.array(F.transform("members", lambda m: F.struct(m["low"].alias("low"), m["high"].alias("high"), m["digest"].alias("digest"))))
    return grouped.withColumn("levels", F.aggregate(climbed, start, lambda levels, _: F.concat(levels, F.array(_parents(F.element_at(levels, -1))))))


def _bands(leaves: DataFrame, carried: list[str], folder: str) -> list[DataFrame]:
    """Stored buckets of every band, up to the band in which each tree is one bucket."""
    spark = leaves.sparkSession
    nodes, bands = leaves.withColumn("number", F.col("low")), []
    while True:
        path = f"{folder}/band{len(bands)}"
        _buckets(nodes, [] if bands else carried).write.parquet(path)
        bands.append(spark.read.parquet(path))
        widest = bands[-1].agg(F.max("width")).first()[0]
        if widest is None or widest <= 1 << BAND_LEVELS:
            return bands
        top = F.element_at("levels", -1)[0]
        width = F.ceil(F.col("width") / F.lit(1 << BAND_LEVELS)).cast("long")
        nodes = bands[-1].select("tree", F.col("bucket").alias("number"), width.alias("width"), top["low"].alias("low"), top["high"].alias("high"),
                                 top["digest"].alias("digest"))


def _path_in_bucket(member: Column, index: Column) -> Column:
    """What stands before and after a member's ancestor at each level of its bucket.

    The parent's interval less the ancestor's own is the interval of its siblings: a
    parent that begins earlier has one before the ancestor, one that ends later has one
    after it.
    """
    levels = F.col("levels")

    def step(level: Column) -> Column:
        at = F.call_function("shiftright", index, level)
        own, parent = levels[level][at], levels[level + 1][F.call_function("shiftright", at, F.lit(1))]
        return F.struct(F.when(parent["low"] < own["low"], F.get(levels[level], at - 1)["digest"]).otherwise("").alias("before"),
                        F.when(parent["high"] > own["high"], F.get(levels[level], at + 1)["digest"]).otherwise("").alias("after"))

    return F.transform(F.filter(F.sequence(F.lit(0), F.size(levels) - 1), lambda level: level < F.size(levels) - 1), step)


def _members(buckets: DataFrame) -> DataFrame:
    """One row per member of the buckets, its path in the bucket followed by the bucket's own path ``above``."""
    found = F.transform("members", lambda m, i: F.struct(m["low"].alias("low"), m["high"].alias("high"), m["digest"].alias("digest"),
                                                         m["carried"].alias("carried"), _path_in_bucket(m, i).alias("path")))
    return buckets.select("tree", "top", "above", F.explode(found).alias("m")).select(
        "tree", "top", "m.low", "m.high", "m.digest", "m.carried", F.concat("m.path", "above").alias("path"))


def _paths(bands: list[DataFrame]) -> DataFrame:
    """The leaves of all trees with the ``top`` of their tree and the path up to it."""
    no_steps = F.array().cast("array<struct<before:string,after:string>>")
    found = _members(bands[-1].withColumns({"top": F.element_at("levels", -1)[0]["digest"], "above": no_steps}))
    for band in reversed(bands[:-1]):
        above = found.select(F.col("tree").alias("_tree"), "top", F.col("path").alias("above"), F.col("low").alias("_low"), F.col("high").alias("_high"))
        top = F.element_at("levels", -1)[0]
        # Nodes handed up cover whole buckets, so the interval's start finds the one node that contains the bucket.
        inside = (band["tree"] == above["_tree"]) & (top["low"] == above["_low"]) & (top["high"] <= above["_high"])
        found = _members(band.join(above, inside).drop("_tree", "_low", "_high"))
    return found


def inclusion_paths(leaves: DataFrame) -> DataFrame:
    """Place leaves in one hash tree per ``tree`` and these trees in one whole.

    ``leaves`` has the columns ``tree`` (string), ``place`` (the order within a tree) and
    ``digest``; further columns are carried along.  The result adds ``subroot`` (the root of the
    leaf's tree), ``root`` and ``path``: for each level from the leaf to the root, the
    digests that stand before and after the node.
    """
    spark = leaves.sparkSession
    folder = work_path(spark, "merkle_manifest")
    carried = [c for c in leaves.columns if c not in ("tree", "place", "digest")]
    bands = _bands(_ranked(leaves, f"{folder}/leaves"), carried, f"{folder}/leaves")
    tops = bands[-1].select(F.lit("").alias("tree"), F.col("tree").alias("place"), F.element_at("levels", -1)[0]["digest"].alias("digest"),
                            F.col("tree").alias("of_tree"))
    whole = _bands(_ranked(tops, f"{folder}/trees"), ["of_tree"], f"{folder}/trees")
    _paths(whole).select(F.col("carried.of_tree").alias("tree"), F.col("top").alias("root"), F.col("path").alias("to_root")).write.parquet(f"{folder}/roots")
    return _paths(bands).join(spark.read.parquet(f"{folder}/roots"), "tree").select(
        *[F.col(f"carried.{c}").alias(c) for c in carried], "digest", F.col("top").alias("subroot"), "root", F.concat("path", "to_root").alias("path"))


def folded(leaf: Column, path: Column) -> Column:
    """The root that follows from a leaf and its path."""
    return F.aggregate(path, leaf, lambda node, step: digest(F.concat(step["before"], node, step["after"])))


def build_manifest(docs: DataFrame, *carried: Column) -> DataFrame:
    """The manifest of all documents: ``leaf``, ``subroot``, ``root`` and ``path`` per row, and the ``carried`` columns.

    Documents form one tree per language, ordered by ``doc_id``, nulls first.  Every row
    is a leaf: repeated rows are neighbours with equal digests.  A null field differs from
    an empty one.  Columns other than the hashed ones are ignored, whatever their names.
    An empty table has an empty manifest.
    """
    # The prefix tells a null language from an empty one and keeps it first.
    tree = F.coalesce(F.concat(F.lit("="), F.col("lang")), F.lit(""))
    leaves = docs.select(tree.alias("tree"), F.col("doc_id").alias("place"), record_digest().alias("digest"), "doc_id", *carried)
    return inclusion_paths(leaves).withColumnRenamed("digest", "leaf")


def verify_received(docs: DataFrame) -> DataFrame:
    """Check documents as they arrived against the manifest of the documents as recorded.

    ``docs`` has the recorded fields and a struct ``received`` of the same fields.  The
    received record is hashed and folded with the recorded siblings; it is ``verified`` if
    that gives the recorded root.
    """
    manifest = build_manifest(docs, record_digest("received").alias("received_leaf"))
    siblings = F.array_join(F.transform("path", lambda step: F.concat(step["before"], step["after"])), "")
    return manifest.select("doc_id", "leaf", "subroot", "root", digest(siblings).alias("proof_sha256"),
                           folded(F.col("received_leaf"), F.col("path")).alias("folded_root")).withColumn("verified", F.col("folded_root") == F.col("root"))


def document_manifest(spark: SparkSession, base_dir: str) -> DataFrame:
    """The manifest of the documents table, with each document's path."""
    return build_manifest(spark.read.parquet(f"{base_dir}/documents.parquet"))
