from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa

from lendscope.llm import near_duplicates
from lendscope.llm.components import connected_groups
from lendscope.llm.near_duplicates import bounded_blocks, drop_near_duplicates, near_groups, shingles, signatures, similarities


def bag(text: str) -> Counter:
    words = text.split()
    return Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter()


def jaccard(a: str, b: str) -> float:
    return (bag(a) & bag(b)).total() / max((bag(a) | bag(b)).total(), 1)


def edited(draw: random.Random, words: list[str], share: float) -> str:
    return " ".join(f"new{draw.random()}" if draw.random() < share else word for word in words)


def test_registers_agree_as_often_as_bags_overlap():
    """Estimated over many pairs, with repeated shingles so that weights matter."""
    draw = random.Random(2)
    pairs = []
    for n in range(120):
        words = [f"w{n}-{k}" for k in range(60)]
        pairs.append((" ".join(words * 3), " ".join(words) + " " + edited(draw, words * 2, 0.03)))
    texts = pa.array([text for pair in pairs for text in pair])
    found = signatures(*shingles(texts), len(texts))
    agree = (found[::2] == found[1::2]).mean()
    true = np.mean([jaccard(a, b) for a, b in pairs])
    assert 0.3 < true < 0.95 and abs(agree - true) < 0.02


def test_exact_similarity_matches_counters():
    draw = random.Random(3)
    texts = [[" ".join(draw.choice("ab") for _ in range(draw.randrange(30))) for _ in range(300)] for _ in range(2)]
    found = similarities(pa.array(texts[0]), pa.array(texts[1]))
    assert np.allclose(found, [jaccard(a, b) for a, b in zip(*texts)])


def test_groups_match_brute_force(spark):
    draw, texts = random.Random(5), []
    for group in range(40):
        words = [f"g{group}w{k}" for k in range(draw.randrange(5, 150))]
        texts += [edited(draw, words, draw.choice([0, 0.005, 0.01, 0.03, 0.1])) for _ in range(draw.randrange(1, 9))]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    parent = list(range(len(texts)))
    for b in range(len(texts)):
        for a in range(b):
            if parent[a] != parent[b] and (texts[a] == texts[b] or jaccard(texts[a], texts[b]) >= 0.8):
                low, high = sorted((parent[a], parent[b]))
                parent = [low if p == high else p for p in parent]
    found = {row.doc_id: row.group_id for row in near_groups(docs).collect()}
    assert found == dict(enumerate(parent))


def two_families(name: str) -> list[str]:
    """Two texts with 24 close revisions each; only the last revisions of both are near each other."""
    words = [f"{name}-{k}" for k in range(500)]

    def changed(*places: int) -> str:
        return " ".join(f"{word}x" if k in places else word for k, word in enumerate(words))

    apart = range(10, 114, 8)
    left = [changed(), *(changed(k) for k in range(120, 304, 8)), changed(apart[0])]
    right = [changed(*apart), *(changed(*apart, k) for k in range(310, 494, 8)), changed(*apart[:-1])]
    near = [(a, b) for a, one in enumerate(left) for b, other in enumerate(right) if jaccard(one, other) >= 0.8]
    assert near == [(24, 24)]
    return left + right


def test_one_link_joins_two_families(spark):
    texts = [text for n in range(12) for text in two_families(f"f{n}")]
    found = near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.group_id for row in found} == {k: k - k % 50 for k in range(len(texts))}


def test_blocks_of_a_large_bucket_meet(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 4)
    texts = [text for n in range(12) for text in two_families(f"f{n}")]
    found = near_groups(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {row.doc_id: row.group_id for row in found} == {k: k - k % 50 for k in range(len(texts))}


def test_members_with_equal_signatures_are_spread_over_blocks(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "BLOCK", 50)
    members = spark.range(1000).selectExpr("id node", "7L key", "cast(repeat('s', 80) as binary) signature")
    shared = spark.createDataFrame([(7, 1000, 0)], "key long, count long, first long")
    blocks = Counter((row.block, row.node) for row in bounded_blocks(members, shared).collect())
    sizes = Counter(block for block, _ in blocks)
    assert {node for _, node in blocks} == set(range(1000)) and len(sizes) == 20
    assert max(sizes.values()) < 100 and all((block, 0) in blocks for block in sizes)


def test_a_chain_is_one_group(spark):
    links = spark.createDataFrame([(k + 1, k) for k in range(40)] + [(90, 80)], "a long, b long")
    assert {row.node: row.group for row in connected_groups(links).collect()} == {**{k: 0 for k in range(41)}, 80: 80, 90: 80}


def test_odd_rows_and_empty_table(odd_docs, odd_rows, no_docs):
    found = Counter((row.doc_id, row.group_id) for row in near_groups(odd_docs).collect())
    same = {None: 1, "": 1}
    expected = []
    for doc_id, text, *_ in odd_rows:
        equal = [row[0] for row in odd_rows if (row[1] or "") == (text or "") and row[0] is not None]
        expected.append((doc_id, same.get(text, min(equal, default=None))))
    assert found == Counter(expected)
    kept = drop_near_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    assert {row.doc_id for row in kept.collect()} == {1, 3, 4, 5, 7, 8, 9, 10, None}
    assert near_groups(no_docs).count() == 0 and drop_near_duplicates(no_docs).count() == 0
