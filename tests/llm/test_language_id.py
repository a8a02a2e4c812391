from __future__ import annotations

import pytest

from lendscope.llm.language_id import codewords, drop_unknown_languages, identify_languages, learn_from_documents, learn_languages


@pytest.fixture(scope="module")
def model(spark, sf01_dir):
    return learn_from_documents(spark.read.parquet(f"{sf01_dir}/documents.parquet"))


def test_held_out_documents_get_their_language(spark, sf01_dir, model):
    docs = spark.read.parquet(f"{sf01_dir}/documents.parquet").filter("crc32(cast(cast(doc_id as string) as binary)) % 3 = 1 and n_chars > 20")
    found = identify_languages(docs, model).join(docs.select("doc_id", "lang"), "doc_id")
    assert found.filter("lang = lang_pred").count() >= 0.98 * found.count() > 200


def test_codewords_are_far_apart():
    for n in (2, 4, 7, 8, 30):
        code = codewords(n).astype(int)
        distances = [(code[a] != code[b]).sum() for a in range(n) for b in range(a)]
        assert min(distances) >= 0.25 * code.shape[1]


def test_odd_rows(odd_docs, odd_rows, no_docs, model):
    found = {row.doc_id: row for row in identify_languages(odd_docs, model).collect()}
    assert [found[n].lang_pred == "und" for n in (1, 2, 3, 7, 4, 8)] == [True] * 4 + [False] * 2
    assert all(0 <= row.score <= 1 for row in found.values())
    kept = drop_unknown_languages(odd_docs, model)
    assert kept.schema == odd_docs.schema and {4, 5, 6, 9, None} <= {row.doc_id for row in kept.collect()} <= {4, 5, 6, 8, 9, 10, None}
    assert identify_languages(no_docs, model).count() == 0 and drop_unknown_languages(no_docs, model).count() == 0


def test_without_or_with_one_known_language(odd_docs, no_docs):
    assert learn_languages(no_docs) is None
    assert {row.lang_pred for row in identify_languages(odd_docs, None).collect()} == {"und"}
    assert {row.doc_id for row in drop_unknown_languages(odd_docs, None).collect()} == {4, 5, 6, 8, 9, 10, None}
    one = learn_languages(odd_docs.filter("lang = 'en' and text is not null"))
    assert {row.lang_pred for row in identify_languages(odd_docs, one).collect()} == {"en", "und"}
