"""Exact duplicates by content digest, found with a cuckoo-filter index of the live digests."""

from __future__ import annotations

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import work_path

SLOTS = 4
MOST_KICKS = 200
# A task hands on what it has gathered once its index holds so many digests; equal ones meet in the next step.
MOST_LIVE = 250_000
GROUPS = "digest binary, keep_id long, group_size long, n_kept long"


class LiveDigests:
    """Live digests of 32 bytes with a value each, behind a cuckoo filter.

    The filter keeps a 16-bit fingerprint of every live digest in one of two
    buckets of four slots.  A miss in both proves a digest new.  A hit is verified
    against the digests stored for the bucket.  When an insertion finds no free
    slot, the filter doubles and is refilled from the stored digests.
    """

    def __init__(self, buckets: int = 1024):
        self.size = 0
        self._random = random.Random(7)
        self._clear(buckets)

    def _clear(self, buckets: int) -> None:
        self._mask = buckets - 1
        self._slots: list[list[int]] = [[] for _ in range(buckets)]
        self._stored: dict[int, dict[bytes, tuple]] = {}

    def _place(self, digest: bytes) -> tuple[int, int]:
        return int.from_bytes(digest[:2], "little") or 1, int.from_bytes(digest[2:10], "little") & self._mask

    def _other(self, bucket: int, fingerprint: int) -> int:
        return (bucket ^ (fingerprint * 0x5BD1E995)) & self._mask

    def get(self, digest: bytes) -> tuple | None:
        """The value of a live digest, or None."""
        fingerprint, home = self._place(digest)
        if fingerprint in self._slots[home] or fingerprint in self._slots[self._other(home, fingerprint)]:
            return self._stored.get(home, {}).get(digest)
        return None

    def put(self, digest: bytes, value: tuple) -> None:
        """Insert a digest, or replace the value of a live one."""
        known = self.get(digest) is not None
        fingerprint, home = self._place(digest)
        self._stored.setdefault(home, {})[digest] = value
        if not known:
            self.size += 1
            if not self._insert(fingerprint, home):
                self._grow()

    def remove(self, digest: bytes) -> bool:
        """Take a digest out; False if it was not live."""
        if self.get(digest) is None:
            return False
        fingerprint, home = self._place(digest)
        del self._stored[home][digest]
        slots = self._slots[home]
        if fingerprint not in slots:
            slots = self._slots[self._other(home, fingerprint)]
        slots.remove(fingerprint)
        self.size -= 1
        return True

    def _insert(self, fingerprint: int, bucket: int) -> bool:
        for at in (bucket, self._other(bucket, fingerprint)):
            if len(self._slots[at]) < SLOTS:
                self._slots[at].append(fingerprint)
                return True
        for _ in range(MOST_KICKS):
            slots = self._slots[at]
            out = self._random.randrange(SLOTS)
            fingerprint, slots[out] = slots[out], fingerprint
            at = self._other(at, fingerprint)
            if len(self._slots[at]) < SLOTS:
                self._slots[at].append(fingerprint)
                return True
        return False

    def _grow(self) -> None:
        stored = list(self.items())
        buckets = self._mask + 1
        full = True
        while full:
            buckets *= 2
            self._clear(buckets)
            full = False
            for digest, value in stored:
                fingerprint, home = self._place(digest)
                self._stored.setdefault(home, {})[digest] = value
                full = full or not self._insert(fingerprint, home)

    def items(self) -> Iterator[tuple[bytes, tuple]]:
        """All live digests with their values."""
        for stored in self._stored.values():
            yield from stored.items()


def _larger(a: int | None, b: int | None) -> int | None:
    return b if a is None else a if b is None else max(a, b)


def _gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Merge rows of equal digests: largest id, number of rows, and rows that carry the largest id."""
    schema = pa.schema([("digest", pa.binary()), ("keep_id", pa.int64()), ("group_size", pa.int64()), ("n_kept", pa.int64())])

    def rows(index: LiveDigests) -> Iterator[pa.RecordBatch]:
        if index.size:
            found = list(index.items())
            yield pa.RecordBatch.from_arrays(
                [pa.array([d for d, _ in found], pa.binary()), *(pa.array([v[k] for _, v in found], pa.int64()) for k in range(3))],
                schema=schema)

    index = LiveDigests()
    for batch in batches:
        for digest, keep, size, kept in zip(*(column.to_pylist() for column in batch.columns)):
            live = index.get(digest)
            if live is not None:
                top = _larger(live[0], keep)
                kept = live[2] * (live[0] == top) + kept * (keep == top)
                keep, size = top, live[1] + size
            index.put(digest, (keep, size, kept))
        if index.size > MOST_LIVE:
            yield from rows(index)
            index = LiveDigests()
    yield from rows(index)


def _digest(text: str = "text"):
    return F.unhex(F.sha2(F.coalesce(F.col(text), F.lit("")), 256))


def live_groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: its digest, the id that stays, and the number of rows.

    Every task first merges the equal texts among its own rows, so a text that a
    third of the corpus repeats sends one row per task, not one per document.
    """
    single = docs.select(_digest().alias("digest"), F.col("doc_id").cast("long").alias("keep_id"), F.lit(1).cast("long").alias("group_size"), F.lit(1).cast("long").alias("n_kept"))
    partial = single.mapInArrow(_gather, GROUPS)
    merged = partial.repartition("digest").mapInArrow(_gather, GROUPS)
    # A task that had to hand on early may leave a digest in two rows.
    return merged.groupBy("digest").agg(
        F.max("keep_id").alias("keep_id"), F.sum("group_size").alias("group_size"), F.sum("n_kept").alias("n_kept"))


def _stored_groups(docs: DataFrame) -> DataFrame:
    """The live groups as a stored table, so that a join with them can split a text that many rows share."""
    path = work_path(docs.sparkSession, "live_groups")
    live_groups(docs).write.parquet(path)
    return docs.sparkSession.read.parquet(path)


def without_digests(groups: DataFrame, removed: DataFrame) -> DataFrame:
    """The live groups after taking out the texts whose ``digest`` is in ``removed``."""

    def take_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        index, gone = LiveDigests(), []
        schema = None
        for batch in batches:
            schema = batch.schema
            for digest, live, *value in zip(*(column.to_pylist() for column in batch.columns)):
                if live:
                    index.put(digest, tuple(value))
                else:
                    gone.append(digest)
        for digest in gone:
            index.remove(digest)
        if index.size:
            found = [(digest, True, *value) for digest, value in index.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), schema.types)], schema=schema)

    none = F.lit(None).cast("long")
    changes = groups.select("digest", F.lit(True).alias("live"), "keep_id", "group_size", "n_kept").unionByName(
        removed.select("digest", F.lit(False).alias("live"), none.alias("keep_id"), none.alias("group_size"), none.alias("n_kept")))
    return changes.repartition("digest").mapInArrow(take_out, "digest binary, live boolean, keep_id long, group_size long, n_kept long").drop("live")


def mark_duplicates(docs: DataFrame) -> DataFrame:
    """For every row: the document that stays for its text, the group's size and whether this row stays.

    Texts are equal when they are identical; null counts as empty.  Of equal texts
    the largest ``doc_id`` stays.  Rows that repeat both text and ``doc_id`` are all
    marked as staying.  Where every id of a group is null, all its rows stay.
    """
    groups = _stored_groups(docs).select(F.col("digest").alias("group_digest"), "keep_id", "group_size")
    rows = docs.select("doc_id", _digest().alias("digest"))
    return rows.join(groups, rows["digest"] == groups["group_digest"]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))


def drop_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with one row for each distinct text, all columns kept.

    Rows that repeat both text and ``doc_id`` are reduced to one as well.
    """
    groups = _stored_groups(docs)

    def staying(found: DataFrame) -> DataFrame:
        found = found.select(F.struct("digest", "keep_id").alias("stays"))
        own = F.struct(_digest().alias("digest"), docs["doc_id"].cast("long").alias("keep_id"))
        return docs.join(found, own.eqNullSafe(found["stays"]), "left_semi")

    once = staying(groups.filter("n_kept = 1"))
    repeated = groups.filter("n_kept <> 1")
    if repeated.isEmpty():
        return once
    return once.unionByName(staying(repeated).dropDuplicates(["doc_id", "text"]))


def document_duplicates(spark: SparkSession, base_dir: str) -> DataFrame:
    """Exact duplicates among all documents."""
    return mark_duplicates(spark.read.parquet(f"{base_dir}/documents.parquet"))
