"""SentencePiece encoding and decoding through a table of distinct marked words."""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.chunk_table import ChunkTable
from lendscope.llm.text_arrays import bounded_slices

MARK = "▁"
_MARKED_WORD = re.compile(r" +[^ ]*")
ENCODED = "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string"


def model_path(folder: str | None = None) -> str:
    """The piece model in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


class PieceCodec:
    """Encodes and decodes texts exactly as the model does on whole texts.

    The model turns every space into a marker and puts one before the text.  If no
    piece has a marker after another character, no piece crosses from one marked
    word to the next.  Each distinct marked word is then segmented once, and a text's
    ids are the ids of its words joined by position.  Texts that hold the marker
    itself, and models without that property, are encoded as a whole.
    """

    def __init__(self, path: str):
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = (self._model.id_to_piece(i) for i in range(self._model.get_piece_size()))
        self._by_word = not any(MARK in piece.lstrip(MARK) for piece in pieces) and self._model.encode("a  b ") == [
            *self._model.encode("a"), *self._model.encode(" b"), self._model.piece_to_id(MARK)]
        self._table = ChunkTable(self._segment)

    def _ids(self, ids: list[int]) -> bytes:
        return np.array(ids, dtype="<u4").tobytes()

    def _segment(self, words: list[str]) -> Iterator[tuple[bytes, str]]:
        """Ids and decoded text of marked words, given without their first marker."""
        for word, ids in zip(words, self._model.encode(words, num_threads=1)):
            if not word:
                ids = [self._model.piece_to_id(MARK)]
            yield self._ids(ids), self._model.decode(ids)

    def _whole(self, text: str) -> tuple[bytes, str]:
        ids = self._model.encode(text)
        return self._ids(ids), self._model.decode(ids)

    def encode(self, texts: list[str]) -> Iterator[tuple[bytes, str]]:
        """For each text its ids as little-endian 32-bit integers, begin and end included, and the decoded text."""
        begin, end = self._ids([self._model.bos_id()]), self._ids([self._model.eos_id()])
        words = [self._words(text) for text in texts]
        self._table.cover([w for w in words if w is not None])
        for text, parts in zip(texts, words):
            if parts is None:
                ids, decoded = self._whole(text)
            else:
                found = [self._table[part] for part in parts]
                ids, decoded = b"".join([f[0] for f in found]), " ".join([f[1] for f in found])
            yield begin + ids + end, decoded

    def _words(self, text: str) -> list[str] | None:
        if not text or not self._by_word or MARK in text:
            return None
        if "  " in text or text[0] == " " or text[-1] == " ":
            return [word[1:] for word in _MARKED_WORD.findall(" " + text)]
        return text.split(" ")


@lru_cache(maxsize=1)
def _codec(path: str) -> PieceCodec:
    return PieceCodec(path)


def encode_texts(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode every text with begin and end ids, decode the ids again, and return digests of both.

    A null or empty text has only the begin and end ids and decodes to an empty text.
    """
    path = path or model_path()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codec = _codec(path)
        for rows in bounded_slices(batches, "text"):
            counts, ids_digests, text_digests = [], [], []
            for ids, decoded in codec.encode([text or "" for text in rows.column("text").to_pylist()]):
                counts.append(len(ids) // 4)
                ids_digests.append(hashlib.sha256(ids).hexdigest())
                text_digests.append(hashlib.sha256(decoded.encode()).hexdigest())
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(counts, pa.int64()), pa.array(ids_digests), pa.array(text_digests)],
                names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(encode, ENCODED)


def encoded_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token counts and digests of every document's ids and decoded text."""
    return encode_texts(spark.read.parquet(f"{base_dir}/documents.parquet"))
