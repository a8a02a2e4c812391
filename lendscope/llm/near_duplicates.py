"""Near duplicates by weighted Jaccard similarity of word shingles, found with BagMinHash signatures."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.components import connected_groups
from lendscope.llm.text_arrays import SpanHashes, bounded_slices, find_words, mix, text_bytes
from lendscope.session import work_path

SHINGLE_WORDS = 5
LEAST_SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 4
REGISTERS = BANDS * BAND_ROWS
# Pairs whose signatures agree on fewer registers are over four standard errors below the least similarity.
LEAST_AGREEMENT = 48
# About so many members of a bucket are compared with each other at once.
BLOCK = 2_000
# Partners that each member of a block is paired with, besides the block's most typical member.
NEAREST = 4
# The pairs of blocks that a member is compared in.
MEETS = """concat(
    transform(sequence(0L, least(block, others - 1)), k -> struct(k AS low, block AS high)),
    if(block < others AND block + 1 < others + mains, transform(sequence(block + 1, others + mains - 1), k -> struct(block AS low, k AS high)), array()))"""
_ODD = np.uint64(0x9E3779B97F4A7C15)


def shingles(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Row and hash of every run of five words; a text of one to four words is one shingle."""
    data, offsets = text_bytes(column)
    words = find_words(data, offsets)
    if not len(words.doc):
        return words.doc, np.zeros(0, dtype=np.uint64)
    hashes = SpanHashes(data).of(words.start, words.end)
    counts = np.bincount(words.doc, minlength=len(column))
    last = SHINGLE_WORDS - 1
    whole = np.flatnonzero(words.doc[last:] == words.doc[:-last]) if len(hashes) > last else np.zeros(0, dtype=np.int64)
    joined = np.zeros(len(whole), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        joined = joined * _ODD + hashes[whole + k]
    short = np.flatnonzero(counts[words.doc] < SHINGLE_WORDS)
    brief = np.zeros(len(column), dtype=np.uint64)
    place = short - np.searchsorted(words.doc, words.doc[short])
    np.add.at(brief, words.doc[short], mix(hashes[short] + place.astype(np.uint64)))
    rows = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    return np.concatenate([words.doc[whole], rows]), np.concatenate([mix(joined), mix(brief[rows])])


def _weights(rows: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingles of each row: row, hash and number of occurrences."""
    _, first, counts = np.unique(mix(hashes + rows.astype(np.uint64) * _ODD), return_index=True, return_counts=True)
    return rows[first], hashes[first], counts


def _uniform(values: np.ndarray) -> np.ndarray:
    return ((values >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def signatures(rows: np.ndarray, hashes: np.ndarray, n_rows: int) -> np.ndarray:
    """BagMinHash signatures: 80 registers a row, equal with the chance of the weighted Jaccard similarity.

    The weight axis of a shingle is cut into the levels (0, 1], (1, 2], (2, 4], (4, 8]
    and so on.  Each level has a Poisson process of its own, seeded by shingle and
    level, whose points fall at a random weight and into a random register.  Points
    above the shingle's weight are left out, so texts share exactly the points up to
    the smaller of their weights.  A register keeps its earliest point.  Processes run
    up to a time by which all registers are likely filled, and further where they are not.
    """
    out = np.zeros((n_rows, REGISTERS), dtype=np.uint32)
    row, seed, weight = _weights(rows, hashes)
    totals = np.bincount(row, weights=weight, minlength=n_rows)
    until = REGISTERS / np.maximum(totals, 1) * (np.log(REGISTERS) + 3)
    levels = np.ceil(np.log2(weight)).astype(np.int64) + 1
    row, seed, weight = (np.repeat(column, levels) for column in (row, seed, weight))
    level = np.arange(len(row)) - np.repeat(np.cumsum(levels) - levels, levels)
    seed = mix(seed + level.astype(np.uint64) * _ODD)
    width = np.where(level == 0, 1.0, 2.0 ** (level - 1))
    floor = np.where(level == 0, 0.0, width)
    pending = totals > 0
    while pending.any():
        active = np.flatnonzero(pending[row])
        time = np.zeros(len(active))
        points: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        step = 0
        while len(active):
            step += 1
            draw = mix(seed[active] + np.uint64(step))
            time = time - np.log(_uniform(draw)) / width[active]
            early = time <= until[row[active]]
            active, time, draw = active[early], time[early], draw[early]
            spot = mix(draw)
            reached = np.ceil(floor[active] + _uniform(spot) * width[active]) <= weight[active]
            register = (mix(spot) % np.uint64(REGISTERS)).astype(np.int64)
            points.append((row[active[reached]] * REGISTERS + register[reached], time[reached], (draw[reached] >> np.uint64(16)).astype(np.uint32)))
        cell, time, value = (np.concatenate(column) for column in zip(*points))
        earliest = np.full(n_rows * REGISTERS, np.inf)
        np.minimum.at(earliest, cell, time)
        wins = time == earliest[cell]
        full = np.isfinite(earliest.reshape(n_rows, REGISTERS)).all(axis=1) & pending
        wins &= full[cell // REGISTERS]
        out.reshape(-1)[cell[wins]] = value[wins]
        pending &= ~full
        until *= 2
    return out


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Content digest, band keys and short signature of each text; empty texts have no band."""
    for part in bounded_slices(batches, "text"):
        column = part.column("text")
        rows, hashes = shingles(column)
        found = signatures(rows, hashes, len(column))
        # Keys and short signatures hold the same bits, so that two signatures tell which buckets their texts share.
        found &= 0xFF
        keys = np.zeros((len(column), BANDS), dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)
        for k in range(BAND_ROWS):
            keys = mix(keys * _ODD + found[:, k::BAND_ROWS])
        has_words = np.bincount(rows, minlength=len(column)) > 0
        data, offsets = text_bytes(column)
        raw = memoryview(data)
        digests = [hashlib.blake2b(raw[low:high], digest_size=16).digest() for low, high in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id"), pa.array(digests, pa.binary()),
             pa.array([k if ok else [] for k, ok in zip(keys.view(np.int64), has_words)], pa.list_(pa.int64())),
             pa.array([s.tobytes() for s in found.astype(np.uint8)], pa.binary())],
            names=["doc_id", "digest", "bands", "signature"])


def _compare(nodes: np.ndarray, marks: np.ndarray) -> Iterator[tuple[int, int]]:
    """For each member of a block its most similar members, and the block's most typical one."""
    typical = marks[:, 0]
    if len(nodes) > 2:
        votes = np.apply_along_axis(lambda column: np.bincount(column, minlength=256).argmax(), 0, marks)
        typical = (marks == votes).sum(axis=1)
    centre = int(np.argmax(typical))
    for low in range(0, len(nodes), 64):
        agree = (marks[low:low + 64, None, :] == marks[None]).sum(axis=2)
        own = np.arange(len(agree))
        agree[own, low + own] = -1
        nearest = np.argpartition(-agree, min(NEAREST, len(nodes)) - 1, axis=1)[:, :NEAREST]
        for k, partners in zip(own.tolist(), nearest.tolist()):
            for other in {*partners, centre} - {low + k}:
                if agree[k, other] >= LEAST_AGREEMENT:
                    yield int(nodes[low + k]), int(nodes[other])


def _candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Candidate pairs of buckets; the rows of a bucket follow each other, maybe across batches."""

    def pairs(keys: np.ndarray, nodes: np.ndarray, marks: np.ndarray) -> pa.RecordBatch:
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        found = {(max(pair), min(pair)) for low, high in zip(edges, edges[1:]) if high > low + 1 for pair in _compare(nodes[low:high], marks[low:high])}
        a, b = zip(*found) if found else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], names=["a", "b"])

    held = None
    for batch in batches:
        if not batch.num_rows:
            continue
        part = [np.stack([batch.column("key").to_numpy(), batch.column("block").to_numpy()], axis=1), batch.column("node").to_numpy(),
                np.frombuffer(b"".join(batch.column("signature").to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)]
        held = part if held is None else [np.concatenate(both) for both in zip(held, part)]
        last = int(np.flatnonzero((held[0] != held[0][-1]).any(axis=1)).max(initial=-1)) + 1
        if last:
            yield pairs(*(column[:last] for column in held))
            held = [column[last:] for column in held]
    if held is not None:
        yield pairs(*held)


def _elements(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """One element for every occurrence of a shingle in a row: the row and a hash of the shingle and its earlier occurrences."""
    rows, hashes = shingles(column)
    keys = mix(hashes + rows.astype(np.uint64) * _ODD)
    order = np.argsort(keys, kind="stable")
    keys, rows, hashes = keys[order], rows[order], hashes[order]
    fresh = np.concatenate([[True], keys[1:] != keys[:-1]]) if len(keys) else np.zeros(0, dtype=bool)
    first = np.flatnonzero(fresh)
    nth = np.arange(len(keys)) - first[np.cumsum(fresh) - 1]
    return rows, mix(hashes + nth.astype(np.uint64) * _ODD)


def similarities(left: pa.Array, right: pa.Array) -> np.ndarray:
    """Exact weighted Jaccard similarity of the shingles of two text columns, row by row."""
    (rows_a, a), (rows_b, b) = _elements(left), _elements(right)
    order = np.concatenate([rows_a, rows_b])
    both = mix(np.concatenate([a, b]) + order.astype(np.uint64) * _ODD)
    by = np.argsort(both)
    shared = by[1:][both[by[1:]] == both[by[:-1]]]
    overlap = np.bincount(order[shared], minlength=len(left))
    union = np.bincount(rows_a, minlength=len(left)) + np.bincount(rows_b, minlength=len(left)) - overlap
    return overlap / np.maximum(union, 1)


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in bounded_slices(batches, "text_a"):
        near = pa.array(similarities(part.column("text_a"), part.column("text_b")) >= LEAST_SIMILARITY)
        yield part.select(["a", "b"]).filter(near)


def _open_pairs(part: pa.Table, groups: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Members of two blocks of a bucket, each with the members of other groups that may be near it.

    A pair is left to the first bucket that it shares.  ``groups`` may change on the way.
    """
    marks = np.frombuffer(b"".join(part.column("signature").to_pylist()), dtype=np.uint8).reshape(-1, REGISTERS)
    bands = np.ascontiguousarray(marks).view(np.uint32)
    band, low, high = (part.column(name)[0].as_py() for name in ("band", "low", "high"))
    block = part.column("block").to_numpy()
    right = np.flatnonzero(block == high)
    for k in np.flatnonzero(block == low).tolist():
        others = right[groups[right] != groups[k]]
        if low == high:
            others = others[others > k]
        others = others[np.count_nonzero(marks[others] == marks[k], axis=1) >= LEAST_AGREEMENT]
        others = others[(bands[others] == bands[k]).argmax(axis=1) == band]
        if len(others):
            yield k, others


def _block_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """The rows of each pair of blocks; they follow each other, maybe across batches."""
    held: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        if not batch.num_rows:
            continue
        keys = np.stack([batch.column(name).to_numpy() for name in ("key", "low", "high")], axis=1)
        edges = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, end in zip(edges, edges[1:]):
            if held and (keys[start] != last).any():
                yield pa.Table.from_batches(held)
                held = []
            held.append(batch.slice(start, end - start))
            last = keys[start]
    if held:
        yield pa.Table.from_batches(held)


def _with_open_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members that have a partner in another group."""
    for part in _block_pairs(batches):
        wanted = np.zeros(part.num_rows, dtype=bool)
        for k, others in _open_pairs(part, part.column("group").to_numpy()):
            wanted[k] = True
            wanted[others] = True
        yield from part.filter(pa.array(wanted)).to_batches()


def _join_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between the groups of members whose texts are near; pairs that earlier links have joined are not compared."""
    for part in _block_pairs(batches):
        found, base = [], 0
        for chunk in part.column("text").chunks:
            rows, elements = _elements(chunk)
            order = np.argsort(rows, kind="stable")
            found.append((rows[order] + base, elements[order]))
            base += len(chunk)
        rows, elements = (np.concatenate(column) for column in zip(*found))
        names, elements = np.unique(elements, return_inverse=True)
        sizes = np.bincount(rows, minlength=part.num_rows)
        starts = np.cumsum(sizes) - sizes
        groups, own = part.column("group").to_numpy().copy(), np.zeros(len(names), dtype=bool)
        links: list[tuple[int, int]] = []
        for k, others in _open_pairs(part, groups):
            mine = elements[starts[k]:starts[k] + sizes[k]]
            own[mine] = True
            firsts = np.cumsum(sizes[others]) - sizes[others]
            places = np.arange(sizes[others].sum()) + np.repeat(starts[others] - firsts, sizes[others])
            overlap = np.add.reduceat(own[elements[places]], firsts, dtype=np.int64)
            own[mine] = False
            near = overlap / (sizes[k] + sizes[others] - overlap) >= LEAST_SIMILARITY
            for group in np.unique(groups[others[near]]).tolist():
                links.append((int(groups[k]), group))
                groups[groups == group] = groups[k]
        if links:
            yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*links)], names=["a", "b"])


def _links_between_groups(members: DataFrame, groups: DataFrame, source: DataFrame, folder: str) -> DataFrame:
    """All links between different ``groups`` that share a bucket, as pairs of group labels.

    ``members`` are those of buckets in which not every pair has been compared.  Pairs
    within a group need no comparison, so a bucket's largest group has blocks of its
    own that meet only the blocks of the rest.
    """
    spark = members.sparkSession
    members.join(groups, "node", "left").select("key", "band", "node", "signature", F.coalesce("group", "node").alias("group")).write.parquet(f"{folder}/members")
    members = spark.read.parquet(f"{folder}/members")
    sizes = members.groupBy("key", "group").count().groupBy("key").agg(
        F.count("*").alias("groups"), F.sum("count").alias("total"), F.max(F.struct("count", "group")).alias("main")).filter("groups > 1")
    small = F.col("total") <= BLOCK
    plan = sizes.select(
        "key", F.when(~small, F.col("main.group")).alias("main"),
        F.when(small, 1).otherwise(F.ceil((F.col("total") - F.col("main.count")) / BLOCK)).alias("others"),
        F.when(small, 0).otherwise(F.ceil(F.col("main.count") / BLOCK)).alias("mains"))
    deal = F.xxhash64("key", "node")
    block = F.when(F.col("group") == F.col("main"), F.col("others") + F.pmod(deal, F.greatest("mains", F.lit(1)))).otherwise(F.pmod(deal, "others"))
    meets = F.expr(MEETS)
    dealt = members.join(plan, "key").withColumn("block", block.cast("long")).withColumn("meets", F.explode(meets)).select(
        "key", "band", "meets.low", "meets.high", "block", "node", "group", "signature")
    columns = "key long, band int, low long, high long, block long, node long, group long, signature binary"
    order = ("key", "low", "high")
    dealt.repartition(*order).sortWithinPartitions(*order, "node").mapInArrow(_with_open_pairs, columns).write.parquet(f"{folder}/open")
    wanted = spark.read.parquet(f"{folder}/open")
    texts = source.join(wanted.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi").toDF("node", "text")
    return wanted.join(texts, "node").repartition(*order).sortWithinPartitions(*order, "node").mapInArrow(_join_groups, "a long, b long")


def bounded_blocks(members: DataFrame, shared: DataFrame) -> DataFrame:
    """The ``members`` of the ``shared`` buckets, dealt into blocks of about ``BLOCK`` whatever their texts are.

    A bucket's first member is in all of its blocks, finds partners in each and so links them.
    """
    blocks = F.ceil(F.col("count") / BLOCK)
    own = F.array(F.pmod(F.xxhash64("key", "node"), blocks))
    block = F.explode(F.when(F.col("node") == F.col("first"), F.sequence(F.lit(0).cast("long"), blocks - 1)).otherwise(own))
    return members.join(shared, "key").select("key", block.alias("block"), "node", "signature")


def near_groups(docs: DataFrame) -> DataFrame:
    """For every row the smallest ``doc_id`` of its group of equal and nearly equal texts, as ``group_id``.

    Two texts are linked if the weighted Jaccard similarity of their five-word
    shingles is 0.8 or more, and groups are connected by links.  Equal texts are one
    node.  Texts that agree on a band of their signatures share a bucket.  In it each
    is first paired with its most similar members and a typical one, which joins most
    groups.  Then all pairs of a bucket whose texts are still in different groups are
    compared.  Every link is verified on the full texts.
    Pairs at 0.8 share a bucket with a chance of over 99.99%.  Null and empty texts
    form one group; a null ``doc_id`` gets a null group unless another row shares its text.
    """
    spark = docs.sparkSession
    folder = work_path(spark, "near_duplicates")
    source = docs.selectExpr("cast(doc_id as long) doc_id", "text")
    source.mapInArrow(_sketch, "doc_id long, digest binary, bands array<long>, signature binary").write.parquet(f"{folder}/sketches")
    sketches = spark.read.parquet(f"{folder}/sketches")
    # Stored, so that a join with it can split a text that many rows share.
    sketches.groupBy("digest").agg(F.min("doc_id").alias("node")).write.parquet(f"{folder}/nodes")
    nodes = spark.read.parquet(f"{folder}/nodes")
    members = sketches.select("doc_id", "digest").join(nodes, "digest")
    distinct = sketches.withColumnRenamed("doc_id", "node").join(nodes, ["digest", "node"], "left_semi")

    rows = distinct.select("node", F.explode("bands").alias("key"))
    shared = rows.groupBy("key").agg(F.count("*").alias("count"), F.min("node").alias("first")).filter("count > 1")
    buckets = bounded_blocks(distinct.select("node", "signature", F.explode("bands").alias("key")), shared)
    buckets.repartition("key", "block").sortWithinPartitions("key", "block", "node").mapInArrow(_candidates, "a long, b long").distinct().write.parquet(f"{folder}/pairs")
    pairs = spark.read.parquet(f"{folder}/pairs")

    # Joined by shuffle at any size, so that what is moved stays in proportion to the corpus.
    needed = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct().hint("merge")
    texts = source.join(needed, "doc_id", "left_semi")
    with_texts = pairs.join(texts.toDF("a", "text_a"), "a").join(texts.toDF("b", "text_b"), "b")
    groups = connected_groups(with_texts.mapInArrow(_verify, "a long, b long"))

    # In a smaller bucket every member has met all others.
    wide = distinct.select("node", "signature", F.posexplode("bands").alias("band", "key")).join(shared.filter(F.col("count") > NEAREST + 1).select("key"), "key")
    joined = connected_groups(_links_between_groups(wide, groups, source, folder)).toDF("first_group", "joined")
    found = members.join(groups, "node", "left").withColumn("first_group", F.coalesce("group", "node")).join(joined, "first_group", "left")
    return found.select("doc_id", F.coalesce("joined", "first_group").alias("group_id"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of near duplicates, the one with the smallest ``doc_id``.

    Rows without a ``doc_id`` stay.
    """
    leaving = near_groups(docs).filter("doc_id <> group_id").select(F.col("doc_id").alias("_leaving")).distinct()
    return docs.join(leaving, docs["doc_id"] == leaving["_leaving"], "left_anti")


def document_near_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    found = near_groups(spark.read.parquet(f"{base_dir}/documents.parquet"))
    return found.select("doc_id", "group_id", F.col("doc_id").eqNullSafe(F.col("group_id")).alias("kept"))
