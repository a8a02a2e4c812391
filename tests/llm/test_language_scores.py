"""Language-model scores against plain counting, and the model's weights as probabilities."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from lendscope.llm import language_scores


def _tokens(text: str | None) -> list[str | None]:
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    return [*re.findall("[^\x20\x09-\x0d]+", lowered), None]


def _expected(rows: list[tuple[int, str | None, bool]], prior: float) -> dict[int, tuple]:
    learned = [_tokens(text) for _, text, held_out in rows if not held_out]
    words = Counter(t for tokens in learned for t in tokens)
    pairs = Counter(p for tokens in learned for p in zip([None, *tokens], tokens))
    total = sum(words.values())
    root = lambda t: (words[t] + 0.1) / (total + 0.1 * (len(words) + 1))
    found = {}
    for doc_id, text, _ in rows:
        tokens = _tokens(text)
        score = sum(math.log10((pairs[a, b] + prior * root(b)) / (words[a] + prior)) for a, b in zip([None, *tokens], tokens))
        found[doc_id] = (len(tokens), sum(t in words for t in tokens), total, sum(math.log10(root(t)) for t in tokens), score)
    return found


def _found(docs, held_out, prior: float) -> dict[int, tuple]:
    rows = language_scores.score_texts(docs, held_out, prior).collect()
    return {r.doc_id: (r.n_tokens, r.n_known, r.train_tokens, r.base_score, r.score) for r in rows}


@pytest.mark.parametrize("block_bytes", [40, 1 << 20])
def test_scores_equal_plain_counting_whatever_the_blocks(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(language_scores, "BLOCK_BYTES", block_bytes)
    texts = ["The cat sat on the mat", "the CAT\tsat", "a dog\nsat on the cat", None, "", " \x0b ", "Ünder the É mat", "new words only", "the the the the", "nul \x00 𝄞"]
    rows = [(k, text, k % 4 == 2) for k, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, held boolean").repartition(3)
    found, expected = _found(docs, F.col("held"), 5.0), _expected(rows, 5.0)
    assert found.keys() == expected.keys()
    for k in found:
        assert found[k] == pytest.approx(expected[k], rel=1e-9)


def test_weights_that_leave_a_state_sum_to_one():
    """Every token of a vocabulary, and an unknown one, after a word seen six times."""
    seen, pairs = np.array([6, 3, 1, 0]), np.array([2, 3, 1, 0])
    total = 0.0
    for count, pair in zip(seen, pairs):
        single = np.array([8, 12, 4], dtype=np.uint64)
        tokens = language_scores.Tokens(single, single | np.uint64(2), np.array([0]))
        single[0] = language_scores.END & ~np.uint64(3)
        _, weights = language_scores.traverse(tokens, np.array([1, 6, count]), np.array([0, 0, pair]), 10, 3, 4.0)
        total += 10 ** weights[2]
    assert total == pytest.approx(1.0)


def test_odd_documents(spark, odd_docs, no_docs):
    scores = language_scores.score_texts(odd_docs, language_scores.is_tenth()).collect()
    assert len(scores) == odd_docs.count() and all(r.score <= 0 and r.n_tokens >= r.n_known for r in scores)
    assert language_scores.score_texts(no_docs, language_scores.is_tenth()).count() == 0
    nothing_learned = language_scores.score_texts(odd_docs, F.lit(True)).collect()
    assert all(r.score == 0 and r.train_tokens == 0 for r in nothing_learned)


def test_held_out_texts_are_likelier_than_by_single_words(spark, sf01_dir):
    sums = language_scores.document_scores(spark, sf01_dir).filter("held_out").agg(F.sum("score"), F.sum("base_score")).first()
    assert sums[0] > sums[1]


def test_a_block_is_scored_in_slices(monkeypatch):
    """Scoring needs many numbers for each token, so it never takes a whole block at once."""
    docs = pa.table({"doc_id": range(6), "text": ["a b " * 50_000] * 6, "held_out": [False] * 6, "block": pa.array([0] * 6, pa.int32())})
    totals = language_scores._total_bucket(language_scores._count_block(1)(docs))
    sizes, traverse = [], language_scores.traverse
    monkeypatch.setattr(language_scores, "traverse", lambda tokens, *rest: sizes.append(len(tokens.single)) or traverse(tokens, *rest))
    scores = language_scores._score_block(600_006, 3, 5.0)(docs, totals)
    assert sum(sizes) == 600_006 and max(sizes) < 400_000
    assert scores.column("n_known").to_pylist() == [100_001] * 6 and len(set(scores.column("score").to_pylist())) == 1
