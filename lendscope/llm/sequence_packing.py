"""Documents tokenised, cut where too long, and packed into few training sequences."""

from __future__ import annotations

import os
import re
import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from lendscope.llm.bin_completion import complete_bins
from lendscope.llm.numbering import number_within
from lendscope.llm.text_arrays import bounded_slices
from lendscope.session import work_path

CAPACITY = 2048
END_ID = 0
PIECES = "doc_id long, piece int, start long, length long, ids_crc32 long"
# How byte-level vocabularies of this kind cut a text before merging.
TOKEN_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@lru_cache(maxsize=1)
def _written_bytes() -> dict[str, int]:
    """The byte behind each character of the vocabulary.

    Visible Latin-1 characters stand for themselves; the other bytes, in order, are
    written as the characters from 256 on.
    """
    visible = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = [byte for byte in range(256) if byte not in visible]
    return {**{chr(byte): byte for byte in visible}, **{chr(256 + n): byte for n, byte in enumerate(hidden)}}


def _token_bytes(token: str) -> bytes:
    return bytes(map(_written_bytes().__getitem__, token))


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level tokenizer in ``folder``, by default the folder that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


class ByteTokens:
    """Token ids of texts, exactly as the tokenizer file gives them.

    The file's vocabulary is a byte-level one whose ids rank the merges, so the
    faster of the two public encoders for such vocabularies can apply it.  Texts with
    very long white space, where that one gives up, and texts that spell out a special
    token go to the file's own library.
    """

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        import tiktoken
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_file(path)
        special = {token.content for token in self._tokenizer.get_added_tokens_decoder().values()}
        self._own_library = re.compile("|".join([r"\s{1000}", *map(re.escape, special)]))
        ranks = {_token_bytes(token): rank for token, rank in self._tokenizer.get_vocab().items() if token not in special}
        self._fast = tiktoken.Encoding("packing", pat_str=TOKEN_PATTERN, mergeable_ranks=ranks, special_tokens={})

    def encode(self, text: str) -> bytes:
        """The text's ids as little-endian 32-bit integers."""
        if self._own_library.search(text):
            ids = self._tokenizer.encode(text, add_special_tokens=False).ids
        else:
            ids = self._fast.encode_ordinary(text)
        return np.array(ids, dtype="<u4").tobytes()


@lru_cache(maxsize=1)
def _tokens(path: str) -> ByteTokens:
    return ByteTokens(path)


def cut_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise every text, end it with id 0, and cut documents longer than a sequence.

    All pieces of a cut document but the first have the full length.  A null or empty
    text is the end id alone.
    """
    path = path or tokenizer_path()
    end = np.array([END_ID], dtype="<u4").tobytes()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = _tokens(path)
        for rows in bounded_slices(batches, "text"):
            found = []
            for doc_id, text in zip(rows.column("doc_id").to_pylist(), rows.column("text").to_pylist()):
                ids = tokens.encode(text or "") + end
                n = len(ids) // 4
                edges = [0, *range((n - 1) % capacity + 1, n + 1, capacity)]
                found += [(doc_id, k, low, high - low, zlib.crc32(ids[4 * low:4 * high])) for k, (low, high) in enumerate(zip(edges, edges[1:]))]
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found), types)], names=["doc_id", "piece", "start", "length", "ids_crc32"])

    return docs.selectExpr("cast(doc_id as long) doc_id", "text").mapInArrow(cut, PIECES)


def _places(plan: list[tuple[tuple[int, ...], int]]) -> tuple[np.ndarray, ...]:
    """Where items go, by length and number within the length: first item, first sequence, offset."""
    rows, taken, sequence = [], {}, 0
    for filling, times in plan:
        offset = 0
        for length in filling:
            first = taken.get(length, 0)
            rows.append((length, first, sequence, offset))
            taken[length] = first + times
            offset += length
        sequence += times
    return tuple(np.array(column, dtype=np.int64) for column in zip(*sorted(rows))) if rows else (np.zeros(0, np.int64),) * 4


def pack_pieces(pieces: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Place pieces into as few sequences as the bin completion finds.

    ``pieces`` must be stored, as it is read three times.  Only the number of pieces
    of each length reaches the driver, at most ``capacity`` rows for any corpus.  The
    packing decides how many sequences use each combination of lengths; the pieces of
    one length are interchangeable and take its places by their number.
    """
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    lengths, firsts, sequences, offsets = _places(complete_bins(counts, capacity))
    n_rows = sum(counts.values())

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # One ascending key for (length, number) finds a piece's place by binary search.
        keys = lengths * (n_rows + 1) + firsts
        for batch in batches:
            length = batch.column("length").to_numpy()
            number = batch.column("number").to_numpy()
            at = np.searchsorted(keys, length * (n_rows + 1) + number, side="right") - 1
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequences[at] + number - firsts[at]), pa.array(offsets[at])],
                names=[*batch.schema.names[:5], "sequence_id", "offset"])

    numbered = number_within(pieces, "length", ["doc_id", "piece"], n_rows, "number")
    return numbered.selectExpr("doc_id", "piece", "start", "length", "ids_crc32", "cast(number as long) number").mapInArrow(
        place, PIECES + ", sequence_id long, offset long")


def pack_documents(docs: DataFrame, path: str | None = None, capacity: int = CAPACITY) -> DataFrame:
    """Tokenise, cut and pack documents; one row per piece with its sequence and offset.

    Rows with equal ``doc_id`` are packed as separate documents.  Columns other than
    ``doc_id`` and ``text`` are ignored.
    """
    spark = docs.sparkSession
    stored = work_path(spark, "token_pieces")
    cut_documents(docs, path, capacity).write.parquet(stored)
    return pack_pieces(spark.read.parquet(stored), capacity)


def packed_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """All documents packed into sequences of 2,048 tokens."""
    return pack_documents(spark.read.parquet(f"{base_dir}/documents.parquet"))
