"""The manifest against trees built with plain lists, and documents that arrive changed."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from lendscope.llm import merkle_manifest


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([_hash("".join(levels[-1][k:k + 2])) for k in range(0, len(levels[-1]), 2)])
    return levels


def _siblings(levels: list[list[str]], at: int) -> str:
    found = ""
    for level in levels[:-1]:
        found += "".join(level[k] for k in (at ^ 1,) if k < len(level))
        at //= 2
    return found


def _leaf(row) -> str:
    values = [row[name] for name in merkle_manifest.FIELDS]
    return _hash("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in values))


def _expected(rows) -> list[tuple]:
    languages: dict = {}
    for row in sorted(rows, key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0, _leaf(r))):
        languages.setdefault(row["lang"], []).append(row)
    names = sorted(languages, key=lambda n: (n is not None, (n or "").encode()))
    trees = [_levels([_leaf(r) for r in languages[n]]) for n in names]
    whole = _levels([t[-1][0] for t in trees])
    return sorted((row["doc_id"] or -1, t[0][k], t[-1][0], whole[-1][0], _hash(_siblings(t, k) + _siblings(whole, n)), True)
                  for n, (name, t) in enumerate(zip(names, trees)) for k, row in enumerate(languages[name]))


def _verified(docs) -> list[tuple]:
    received = F.struct(*merkle_manifest.FIELDS)
    rows = merkle_manifest.verify_received(docs.withColumn("received", received)).collect()
    return sorted((r.doc_id or -1, r.leaf, r.subroot, r.root, r.proof_sha256, r.verified) for r in rows)


@pytest.mark.parametrize("band_levels", [2, 9])
def test_trees_equal_plain_ones_whatever_the_bands(spark, monkeypatch, band_levels):
    monkeypatch.setattr(merkle_manifest, "BAND_LEVELS", band_levels)
    languages = ["en"] * 37 + ["de"] * 16 + [None] * 5 + ["é"] + [""] * 2
    docs = spark.createDataFrame([(7 * k % 61, "web", lang, k, f"text {k}") for k, lang in enumerate(languages)],
                                 "doc_id long, source string, lang string, n_chars int, text string").repartition(5)
    assert _verified(docs) == _expected(docs.collect())


def test_odd_documents(spark, odd_docs, no_docs):
    docs = odd_docs.withColumn("source", F.lit(None).cast("string"))
    assert _verified(docs) == _expected(docs.collect())
    assert merkle_manifest.build_manifest(no_docs.withColumn("source", F.lit(""))).count() == 0


def test_a_change_in_any_field_is_found(spark):
    # Made-up records; each arrives with one field changed.
    docs = spark.createDataFrame([(k, "web", "en", 4, "text") for k in range(5)], "doc_id long, source string, lang string, n_chars int, text string")
    changed = F.struct(F.when(F.col("doc_id") == 0, 9).otherwise(F.col("doc_id")).alias("doc_id"), F.when(F.col("doc_id") == 1, "").otherwise(F.col("source")).alias("source"),
                       F.when(F.col("doc_id") != 2, F.col("lang")).alias("lang"), "n_chars", F.when(F.col("doc_id") == 3, "text ").otherwise(F.col("text")).alias("text"))
    found = merkle_manifest.verify_received(docs.withColumn("received", changed))
    assert {r.doc_id: r.verified for r in found.collect()} == {0: False, 1: False, 2: False, 3: False, 4: True}
