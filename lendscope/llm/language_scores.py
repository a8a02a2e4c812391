"""Log-probabilities of texts under a language model learned from the corpus itself.

The model is a weighted automaton.  Its states are the words seen in training and one
root.  A seen pair of words is an arc from the state of the first; for any other word a
failure arc leads to the root, which has an arc for every word, unknown ones included.
The weights are Dirichlet-smoothed pair frequencies, so those leaving a state sum to one.

The automaton of a large corpus fits no single machine.  Documents are dealt into blocks
of bounded size.  Each block names the words and pairs that it needs, these are counted over
all blocks, and a block is scored with just its part of the automaton.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.text_arrays import SpanHashes, bounded_slices, find_words, mix, text_bytes
from lendscope.session import work_path

# Text in one block, which a task holds in memory together with its part of the automaton.
BLOCK_BYTES = 16 << 20
# Tokens scored at a time, as scoring needs many numbers for each.
SLICE_TOKENS = 1 << 18
# What each word is counted more than it was seen, at the root.
ROOT_PRIOR = 0.1
# Weight of the root's opinion in every other state, as a number of words seen.
BACKOFF_PRIOR = 200.0
# The end of a text is a token of its own; it also stands before the first word.
END = np.uint64(0x5851F42D4C957F2D)

COUNTED = "bucket int, block int, keys binary, counts binary"
TOTALS = "block int, bucket int, totals binary, n_tokens long, n_types long"
SCORED = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"


class Tokens(NamedTuple):
    """Keys of the tokens of some texts and of the pairs that end in them, and where each text starts.

    The last bit of a key is free, the one before tells pairs from single tokens.
    """

    single: np.ndarray
    pair: np.ndarray
    starts: np.ndarray


def tokenize(texts: pa.ChunkedArray) -> Tokens:
    """Lower-case A to Z and split at ASCII white space; every text ends in one end token, and a null text has no other."""
    singles, pairs, sizes = [np.zeros(0, np.uint64)], [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for rows in bounded_slices(pa.table({"text": texts}).to_batches(), "text"):
        data, offsets = text_bytes(rows.column("text"))
        data = data + ((data >= 65) & (data <= 90)) * np.uint8(32)
        words = find_words(data, offsets)
        size = np.bincount(words.doc, minlength=rows.num_rows) + 1
        tokens = np.full(len(words.doc) + rows.num_rows, END)
        tokens[np.arange(len(words.doc)) + words.doc] = SpanHashes(data).of(words.start, words.end) if len(data) else END
        before = np.concatenate([[END], tokens[:-1]])
        singles.append(tokens & ~np.uint64(3))
        pairs.append((mix(before * np.uint64(3) + tokens) & ~np.uint64(3)) | np.uint64(2))
        sizes.append(size)
    size = np.concatenate(sizes)
    return Tokens(np.concatenate(singles), np.concatenate(pairs), np.cumsum(size) - size)


def token_slices(tokens: Tokens, most: int = SLICE_TOKENS) -> Iterator[Tokens]:
    """Cut into runs of whole texts of about ``most`` tokens; a longer text is a slice of its own."""
    piece = tokens.starts // most
    cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), len(tokens.starts)]
    ends = [*tokens.starts[cuts[1:-1]].tolist(), len(tokens.single)]
    for low, high, end in zip(cuts, cuts[1:], ends):
        start = tokens.starts[low]
        yield Tokens(tokens.single[start:end], tokens.pair[start:end], tokens.starts[low:high] - start)


def _count_block(n_buckets: int):
    """Distinct keys of a block and how often training texts have them, cut into buckets by key range."""
    bounds = np.array([(k << 64) // n_buckets for k in range(1, n_buckets)], dtype=np.uint64)

    def count(docs: pa.Table) -> pa.Table:
        tokens = tokenize(docs.column("text"))
        learns = np.repeat(~docs.column("held_out").to_numpy(), np.diff(tokens.starts, append=len(tokens.single)))
        keys = np.concatenate([tokens.single, tokens.pair])
        del tokens
        keys |= np.tile(learns, 2)
        keys.sort()
        first = np.flatnonzero(np.concatenate([[True], (keys[1:] ^ keys[:-1]) > 1]))
        counts = np.add.reduceat(keys & np.uint64(1), first).astype("<u4")
        keys = keys[first] & ~np.uint64(1)
        cuts = [0, *np.searchsorted(keys, bounds).tolist(), len(keys)]
        block = docs.column("block")[0].as_py()
        pieces = [(k, block, keys[low:high].tobytes(), counts[low:high].tobytes()) for k, (low, high) in enumerate(zip(cuts, cuts[1:])) if high > low]
        return pa.table(dict(zip(("bucket", "block", "keys", "counts"), map(pa.array, zip(*pieces)))),
                        schema=pa.schema([("bucket", pa.int32()), ("block", pa.int32()), ("keys", pa.binary()), ("counts", pa.binary())]))

    return count


def _total_bucket(pieces: pa.Table) -> pa.Table:
    """Give every block the totals of its keys in one bucket, in the order of the keys."""
    keys = [np.frombuffer(k, np.uint64) for k in pieces.column("keys").to_pylist()]
    counts = np.concatenate([np.frombuffer(c, "<u4") for c in pieces.column("counts").to_pylist()])
    distinct, at = np.unique(np.concatenate(keys), return_inverse=True)
    totals = np.bincount(at, weights=counts).astype(np.int64)
    of_words = totals[(distinct & np.uint64(2)) == 0]
    ends = np.cumsum([len(k) for k in keys]).tolist()
    once = [0] * (len(keys) - 1)
    return pa.table({
        "block": pieces.column("block"), "bucket": pieces.column("bucket"),
        "totals": pa.array([totals[at[low:high]].tobytes() for low, high in zip([0, *ends], ends)], pa.binary()),
        "n_tokens": pa.array([int(of_words.sum()), *once], pa.int64()), "n_types": pa.array([int((of_words > 0).sum()), *once], pa.int64())})


def traverse(tokens: Tokens, seen: np.ndarray, seen_pairs: np.ndarray, n_tokens: int, n_types: int,
             backoff_prior: float = BACKOFF_PRIOR) -> tuple[np.ndarray, np.ndarray]:
    """Log10 weight of every token at the root, and on the way that the automaton takes from left to right.

    ``seen`` and ``seen_pairs`` count each token and pair in training.  After a token the
    automaton is in that token's state, or at the root if the token is unknown.
    """
    root = (seen + ROOT_PRIOR) / (n_tokens + ROOT_PRIOR * (n_types + 1))
    state = np.concatenate([[0], seen[:-1]])
    # A text starts in the state of an end, which training has met once per text.
    state[tokens.starts] = seen[np.flatnonzero(tokens.single == END & ~np.uint64(3))[:1]]
    arc = np.log10((seen_pairs + backoff_prior * root) / (state + backoff_prior))
    failure = np.log10(backoff_prior / (state + backoff_prior))
    return np.log10(root), np.where(seen_pairs > 0, arc, failure + np.log10(root))


def _score_block(n_tokens: int, n_types: int, backoff_prior: float):
    def score(docs: pa.Table, totals: pa.Table) -> pa.Table:
        tokens = tokenize(docs.column("text"))
        keys = np.concatenate([tokens.single, tokens.pair])
        keys.sort()
        keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])]
        by_bucket = np.argsort(totals.column("bucket").to_numpy())
        totals = np.concatenate([np.frombuffer(totals.column("totals")[k].as_buffer(), np.int64) for k in by_bucket.tolist()])
        size = np.diff(tokens.starts, append=len(tokens.single))
        n_known, base_score, scores = [], [], []
        for part in token_slices(tokens):
            distinct, at = np.unique(np.concatenate([part.single, part.pair]), return_inverse=True)
            seen, seen_pairs = np.split(totals[np.searchsorted(keys, distinct)][at], 2)
            base, weights = traverse(part, seen, seen_pairs, n_tokens, n_types, backoff_prior)
            for sums, values in ((n_known, (seen > 0).astype(np.int64)), (base_score, base), (scores, weights)):
                sums.append(np.add.reduceat(values, part.starts))
        return pa.table({
            "doc_id": docs.column("doc_id"), "held_out": docs.column("held_out"), "n_tokens": size, "n_known": np.concatenate(n_known),
            "train_tokens": np.full(len(size), n_tokens), "base_score": np.concatenate(base_score), "score": np.concatenate(scores)})

    return score


def score_texts(docs: DataFrame, held_out: Column, backoff_prior: float = BACKOFF_PRIOR) -> DataFrame:
    """Score every whole text with a model learned from the rows that are not ``held_out``.

    ``score`` is the model's log10 probability of the text, ``base_score`` that of its
    tokens at the root alone.  A null or empty text is a single end token.  Repeated rows
    each count and are each scored; other columns are ignored, whatever their names.
    Words are told apart by 64-bit hashes.
    """
    spark = docs.sparkSession
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = 1 + n_bytes // BLOCK_BYTES
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", F.coalesce(held_out, F.lit(False)).alias("held_out"),
                        F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_blocks)).cast("int").alias("block"))
    path = work_path(spark, "language_scores")
    dealt.groupBy("block").applyInArrow(_count_block(n_blocks), COUNTED).groupBy("bucket").applyInArrow(_total_bucket, TOTALS).write.parquet(path)
    totals = spark.read.parquet(path)
    n_tokens, n_types = totals.agg(F.coalesce(F.sum("n_tokens"), F.lit(0)), F.coalesce(F.sum("n_types"), F.lit(0))).first()
    return dealt.groupBy("block").cogroup(totals.select("block", "bucket", "totals").groupBy("block")).applyInArrow(
        _score_block(n_tokens, n_types, backoff_prior), SCORED)


def is_tenth(key: str = "doc_id") -> Column:
    """True for the tenth of all ids that the model does not learn from."""
    return F.crc32(F.coalesce(F.col(key).cast("string"), F.lit("")).cast("binary")) % 10 == 0


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Log-probabilities of all documents."""
    return score_texts(spark.read.parquet(f"{base_dir}/documents.parquet"), is_tenth())
