from __future__ import annotations

import random
import re
from collections import Counter

from lendscope.llm.quality_rules import Rule, rate_quality

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def expected(text: str | None) -> tuple:
    words = WORD.findall(text or "")
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for k in range(8)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_measures_match_a_plain_count(spark, odd_docs, odd_rows):
    draw = random.Random(4)
    made = [(n, "".join(draw.choice(["a ", "b ", "c ", "\n", "é# ", "<x> ", "\t", "  "]) for _ in range(draw.randrange(90)))) for n in range(150)]
    texts = Counter((row[0], *expected(row[1])) for row in [*odd_rows, *made])
    rated = rate_quality(odd_docs).unionByName(rate_quality(spark.createDataFrame(made, "doc_id long, text string")))
    found = Counter(tuple(row) for row in rated.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed").collect())
    assert found == texts


def test_table_of_thresholds_decides(spark):
    plain = "the report of the bank is in the file and it was sent to all of the people with the list of new loans"
    docs = spark.createDataFrame([(1, plain), (2, plain.replace(" ", " ### "))], "doc_id long, text string")
    assert {row.doc_id: row.kept for row in rate_quality(docs).collect()} == {1: True, 2: False}
    strict = (Rule("mean_word_length", 9.0, None),)
    assert not any(row.kept for row in rate_quality(docs.filter("doc_id = 1"), strict).collect())


def test_empty_table(no_docs):
    assert rate_quality(no_docs).count() == 0
