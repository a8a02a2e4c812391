"""All credentials in these tests are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from lendscope.llm.secret_scan import ASSIGNED, find_secrets, learn_from_documents, redact_secrets, scan_secrets
from lendscope.llm.tag_model import TagModel, best_tags, fit_tags


@pytest.fixture(scope="module")
def model(spark, sf01_dir):
    return learn_from_documents(spark.read.parquet(f"{sf01_dir}/documents.parquet"))


def fixed_spans(text: str) -> str:
    found = [(m.start(), 0, "assign", m.end()) for m in ASSIGNED.finditer(text) if len(m[2]) >= 12]
    found += [(m.start(), 1, "access", m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 18]
    found += [(m.start(), 2, "hex", m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 16]
    return ",".join(f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found))


def test_fixed_patterns_match_a_plain_search(spark, model, odd_docs, odd_rows, no_docs):
    draw = random.Random(8)
    parts = ["é ", "token", "Secret", "=", ": ", '"', "0123456789abcdef", "abcdef12", "AKIA", "ABCDEFGH12345678", " ", "𝄞", "\n", "password = "]
    made = [(n, "".join(draw.choice(parts) for _ in range(draw.randrange(20)))) for n in range(400)]
    found = {row.doc_id: row for row in scan_secrets(spark.createDataFrame(made, "doc_id long, text string"), model).collect()}
    for n, text in made:
        spans = fixed_spans(text)
        assert found[n].base_sha256 == hashlib.sha256(spans.encode()).hexdigest(), text
        assert set(filter(None, spans.split(","))) <= set(found[n].spans.split(","))
        assert (found[n].n_assign, found[n].n_access, found[n].n_hex) == tuple(spans.count(kind) for kind in ("assign", "access", "hex"))
    assert scan_secrets(odd_docs, model).count() == len(odd_rows) and scan_secrets(no_docs, model).count() == 0


def test_tagger_finds_other_forms_and_leaves_plain_text(model):
    hidden = ['the key is "ghp_16C7e42F292c6912E7710c838347Ae178B4a" here', 'pass = "A9F3C2B1D4E5F60718293A4B5C6D7E8F" of']
    plain = ["see mail2.example.com and 192.168.100.200 now", "the order of 2024-10-01T00:00:00 came", "internationalisation42 was"]
    found = list(find_secrets(pa.array(hidden + plain), model))
    assert [[span.kind for span in spans] for _, spans in found] == [["tagged"]] * 2 + [[]] * 3
    text, spans = found[0]
    assert text[spans[0].start:spans[0].end] == "ghp_16C7e42F292c6912E7710c838347Ae178B4a"


def made_up_key(draw: random.Random) -> str:
    """A password-like or key-like value that no fixed pattern knows."""
    if draw.random() < 0.5:
        return draw.choice(["hunter", "sunshine", "Dragon", "winter", "blue"]) + str(draw.randrange(10, 1000)) + draw.choice("xyz")
    return "".join(draw.choices("ghijklmnopqrstuvwxyzGHIJKLMNOPQRSTUVWXYZ", k=draw.randrange(14, 30)))


def test_short_and_all_letter_secrets_are_found(spark, model, sf01_dir):
    """Over nine tenths of made-up secrets are found in real texts, and next to nothing else is tagged."""
    draw = random.Random(4)
    rows = spark.read.parquet(f"{sf01_dir}/documents.parquet").filter("length(text) > 400").orderBy("doc_id").collect()
    texts, keys = [], []
    for row in rows:
        at, key = row.text.find(" ", 200), made_up_key(draw)
        texts.append(f"{row.text[:at]} {draw.choice(['pwd: ', 'db_password: ', 'pass=', 'auth_key = '])}{key} {row.text[at:]}")
        keys.append(key)
    found = [[text[span.start:span.end] for span in spans if span.kind == "tagged"] for text, spans in find_secrets(pa.array(texts), model)]
    known = [key in text for key, text in zip(keys, found)]
    fixed = [len(ASSIGNED.findall(text)) > 0 for text in texts]
    assert sum(hit or base for hit, base in zip(known, fixed)) > 0.9 * len(keys)
    assert sum(len(set(text) - {key}) for key, text in zip(keys, found)) < 0.01 * len(keys)


def test_long_texts_are_decoded_whole(model):
    """A secret is found wherever it stands in a text of many stretches, and exactly once."""
    words = ["plain words of a long report"] * 60
    for place in range(0, 60, 7):
        text = " ".join([*words[:place], "pwd: hunter42x", *words[place:]])
        (_, spans), = find_secrets(pa.array([text]), model)
        assert [text[span.start:span.end] for span in spans] == ["hunter42x"]


def test_redaction_keeps_rows_and_columns(odd_docs, no_docs, spark, model):
    assert redact_secrets(odd_docs, model).schema.names == odd_docs.columns
    assert redact_secrets(odd_docs, model).count() == odd_docs.count() and redact_secrets(no_docs, model).count() == 0
    docs = spark.createDataFrame([(1, "token = 'abcDEF123456', ok", 26), (2, None, None)], "doc_id long, text string, n_chars int")
    assert [tuple(row) for row in redact_secrets(docs, model).orderBy("doc_id").collect()] == [(1, "token = '[secret]', ok", 22), (2, None, None)]


def test_decoding_finds_the_best_of_all_tag_sequences():
    random_numbers = np.random.default_rng(2)
    model = TagModel(random_numbers.normal(size=(20, 3)), random_numbers.normal(size=(3, 3)))
    inputs = random_numbers.integers(0, 20, size=(30, 4, 2))
    for window, tags in zip(inputs, best_tags(model, inputs)):
        def total(path):
            if path[0] == 2 or any(a == 0 and b == 2 for a, b in zip(path, path[1:])):
                return -np.inf
            return sum(model.features[window[k], tag].sum() for k, tag in enumerate(path)) + sum(model.moves[a, b] for a, b in zip(path, path[1:]))
        assert tuple(tags) == max(product(range(3), repeat=4), key=total)


def test_training_learns_features_and_moves():
    inputs = np.array([[[1], [2], [2]], [[3], [1], [2]]] * 20)
    tags = np.array([[0, 1, 2], [0, 0, 1]] * 20)
    assert (best_tags(fit_tags(inputs, tags, 5), inputs) == tags).all()
