from __future__ import annotations

import random

import pytest

from lendscope.llm.toxicity import best_segments, document_toxicity, learn_toxicity, score_toxicity


def maximal_segments(scores: list[float]) -> list[tuple[int, int]]:
    """All maximal scoring segments by their recursive definition."""
    best = max(((sum(scores[a:b]), a - b, -a, a, b) for a in range(len(scores)) for b in range(a + 1, len(scores) + 1)), default=(0,))
    if best[0] <= 1e-9:
        return []
    a, b = best[3:]
    return maximal_segments(scores[:a]) + [(a, b - 1)] + [(b + x, b + y) for x, y in maximal_segments(scores[b:])]


def test_one_pass_finds_every_maximal_segment():
    draw = random.Random(4)
    for _ in range(300):
        scores = [draw.choice([-1.0, -1.0, -1.0, draw.uniform(0.1, 5)]) for _ in range(draw.randrange(14))]
        places = [k for k, score in enumerate(scores) if score > 0]
        found = best_segments(places, [scores[k] for k in places], -1.0)
        assert [(first, last) for first, last, _ in found] == maximal_segments(scores)


def test_held_out_labels_are_predicted(spark, data_root):
    folder = str(data_root / "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").filter("quality = 1")
    rows = document_toxicity(spark, folder).filter("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    toxic = [row.predicted for row in rows if row.toxic == 1]
    clean = [row.predicted for row in rows if row.toxic == 0]
    assert sum(toxic) >= 0.9 * len(toxic) > 50 and sum(clean) <= 0.01 * len(clean)


@pytest.fixture(scope="module")
def lexicon(spark):
    """Learned from invented texts in which one word marks the toxic ones."""
    draw = random.Random(6)
    words = [f"{a}{b}word" for a in "abcdefghij" for b in "klmnopqrst"]
    rows = [(" ".join([*draw.choices(words, k=40), *(["vileness"] * 3 if n % 4 == 0 else [])]), int(n % 4 == 0)) for n in range(400)]
    return learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))


def test_passages_and_odd_rows(spark, lexicon, odd_docs, odd_rows, no_docs):
    docs = spark.createDataFrame([(1, "akword blword vileness Vileness! vileness crword"), (2, "akword blword crword")], "doc_id long, text string")
    toxic, clean = score_toxicity(docs, lexicon).orderBy("doc_id").collect()
    assert toxic.score > 0.7 > 0.3 > clean.score and not clean.passages
    assert [tuple(passage) for passage in toxic.passages] == [(2, 4)]
    found = score_toxicity(odd_docs, lexicon).collect()
    assert len(found) == len(odd_rows) and all(0 <= row.score < 0.5 for row in found)
    assert score_toxicity(no_docs, lexicon).count() == 0


def test_labels_of_one_class_or_none(spark, odd_docs, no_docs):
    for rows in ([], [("fine words", 0)], [("bad words", 1)]):
        lexicon = learn_toxicity(spark.createDataFrame(rows, "text string, toxic int"))
        assert all(0 <= row.score <= 1 for row in score_toxicity(odd_docs, lexicon).collect())
