"""Documents that every text operator must cope with; all of them are made up for the tests."""

from __future__ import annotations

import pytest

# Extra columns with names that the operators use themselves.
SCHEMA = ("doc_id long, text string, lang string, source string, n_chars int, digest string, keep_id string, kept string, "
          "group_id string, stays string, size int, length int, number int, score string, key string, node string, toxic string")


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    long_text = " ".join(f"word{n % 977} of" for n in range(60_000))
    texts = [
        (1, None, None), (2, "", "en"), (3, " \n\t ", "en"), (4, long_text, "en"), (5, "The same words in one line.", "en"),
        (6, "The same words in one line.", None), (6, "The same words in one line.", None), (7, "…—!?", "fr"), (8, "a", None),
        (9, "nul \x00 and 𝄞 and é", "fr"), (None, "a row without an id", "en"), (None, None, None), (10, "x " * 500, "en"),
    ]
    return [(doc_id, text, lang, None, None if text is None else len(text), *["clash"] * 5, 1, 2, 3, *["clash"] * 4) for doc_id, text, lang in texts]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
