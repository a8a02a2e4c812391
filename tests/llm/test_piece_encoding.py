from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import sentencepiece

from lendscope.llm.piece_encoding import PieceCodec, encode_texts, model_path


def expected(model: sentencepiece.SentencePieceProcessor, text: str) -> tuple[bytes, str]:
    ids = model.encode(text, add_bos=True, add_eos=True)
    return np.array(ids, dtype="<u4").tobytes(), model.decode(ids)


def test_words_joined_by_position_equal_whole_texts():
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    draw, codec = random.Random(1), PieceCodec(model_path())
    texts = ["".join(draw.choice(" ab é\n\t▁日𝄞\x00\r​.e the") for _ in range(draw.randrange(14))) for _ in range(5000)]
    assert list(codec.encode(texts)) == [expected(model, text) for text in texts]


def test_odd_rows_and_empty_table(odd_docs, odd_rows, no_docs):
    model = sentencepiece.SentencePieceProcessor(model_file=model_path())
    rows = []
    for doc_id, text, *_ in odd_rows:
        ids, decoded = expected(model, text or "")
        rows.append((doc_id, len(ids) // 4, hashlib.sha256(ids).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest()))
    assert Counter(map(tuple, encode_texts(odd_docs).collect())) == Counter(rows)
    assert encode_texts(no_docs).count() == 0
