"""Spelling variants against a comparison of all pairs of words."""

from __future__ import annotations

import random
from itertools import combinations

from pyspark.sql import functions as F

from lendscope.llm import spelling_variants


def _is_near(a: str, b: str) -> bool:
    """Whether one edit of a single code point turns ``a`` into ``b``."""
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    short, long = sorted((a, b), key=len)
    return len(long) == len(short) + 1 and any(long[:k] + long[k + 1:] == short for k in range(len(long)))


def _expected(counts: dict[str, int]) -> dict[str, tuple]:
    near = {w: [] for w in counts}
    for a, b in combinations(counts, 2):
        if _is_near(a, b):
            near[a].append(b)
            near[b].append(a)
    forms = {}
    for word, others in near.items():
        best = min(others, key=lambda o: (-counts[o], o), default=None)
        forms[word] = best if best and counts[best] >= 2 * counts[word] else None
    found = {}
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        found[word] = (forms[word], root, counts[word], len(near[word]), counts.get(forms[word]))
    return found


def _found(words) -> dict[str, tuple]:
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants.variant_forms(words).collect()}


def _words(spark, counts: dict[str, int]):
    return spark.createDataFrame(list(counts.items()), "word string, times int").select("word", F.explode(F.sequence(F.lit(1), F.col("times"))).alias("n"))


def test_variants_equal_a_comparison_of_all_pairs(spark, monkeypatch):
    """Words of two letters make crowded tiles, which are cut into blocks of eight."""
    monkeypatch.setattr(spelling_variants, "BLOCK", 8)
    chance = random.Random(5)
    counts = {"".join(chance.choices("aé", k=chance.randint(5, 9))): chance.choice([3, 4, 6, 9, 12, 30, 70]) for _ in range(350)}
    assert _found(_words(spark, counts)) == _expected(counts)


def test_long_words_and_edits_at_either_end(spark):
    long = "ab" * 3000
    counts = {"letter": 40, "etter": 5, "lettera": 20, "xletter": 10, "letterab": 9, long: 8, long + "a": 3, "x" + long: 3, "aaaaa": 9, "aaaaaa": 4, "alone": 3}
    assert _found(_words(spark, counts)) == _expected(counts)


def test_short_rare_and_null_words_are_left_out(spark):
    rows = [("four",)] * 9 + [("twice",)] * 2 + [(None,)] * 5 + [("thrice",)] * 3
    assert _found(spark.createDataFrame(rows, "word string")) == {"thrice": (None, "thrice", 3, 0, None)}


def test_runs_of_odd_documents(spark, odd_docs, no_docs):
    docs = spark.createDataFrame([(1, "It's ÀB, été×2 ÉTÉ-straße naïve_ŁX"), (2, None), (3, "")], "doc_id long, text string")
    assert [r.word for r in spelling_variants.letter_runs(docs).collect()] == ["it", "s", "Àb", "été×", "ÉtÉ", "straße", "naïve", "x"]
    assert _found(spelling_variants.letter_runs(odd_docs)) == {"words": (None, "words", 3, 0, None)}
    assert _found(spelling_variants.letter_runs(no_docs)) == {}
