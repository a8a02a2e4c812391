"""Language identification with an error-correcting output code over byte n-gram classifiers."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.labelled_rows import bounded_sample, is_held_out
from lendscope.llm.text_arrays import bounded_slices, text_bytes

UNKNOWN = "und"
BINS = 1 << 15
# About so many labelled documents are used for training.
TRAINING_ROWS = 20_000
# Evidence of a text counts as that of so many n-grams at most, which keeps scores of long texts apart.
FULL_EVIDENCE = 60
AMBIGUOUS = 0.5


class LanguageModel(NamedTuple):
    """Languages, their codewords of +1 and -1, and per bit a loss weight and a score of each n-gram."""

    languages: list[str]
    codewords: np.ndarray
    bit_weights: np.ndarray
    scores: np.ndarray


def codewords(n: int) -> np.ndarray:
    """One codeword of +1 and -1 per language, as far apart as the code allows.

    Up to seven languages use every split into two groups once.  More languages use
    the best of several random codes, with a length that follows their logarithm.
    """
    if n <= 7:
        splits = range(1, max(2, 1 << (n - 1)))
        return np.array([[1 if (split >> k) & 1 else -1 for split in splits] for k in range(n)], dtype=np.int8).reshape(n, -1)
    bits = int(np.ceil(10 * np.log2(n)))
    random = np.random.default_rng(11)
    codes = (random.choice(np.array([-1, 1], dtype=np.int8), (n, bits)) for _ in range(50))
    return max(codes, key=lambda code: -(code.astype(int) @ code.T - 2 * bits * np.eye(n, dtype=int)).max())


def _ngrams(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bin of the three bytes at each position of the lower-cased texts, and the offsets of the texts.

    All ASCII characters but letters count as one separator.  Bin 0 holds what tells
    nothing: n-grams without a letter or across two texts.
    """
    data, offsets = text_bytes(pc.utf8_lower(column))
    codes = np.arange(256, dtype=np.uint32)
    codes[:97] = codes[123:128] = 0
    codes = codes[data]
    bins = np.zeros(len(data), dtype=np.uint32)
    if len(data) > 2:
        joined = (codes[:-2] << 16) | (codes[1:-1] << 8) | codes[2:]
        bins[:-2] = np.where(joined, 1 + ((joined * np.uint32(2654435761)) >> np.uint32(7)) % np.uint32(BINS - 1), 0)
        ends = offsets[1:]
        bins[np.maximum(ends - 1, 0)] = 0
        bins[np.maximum(ends - 2, 0)] = 0
    return bins, offsets


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[str, np.ndarray] = {}
    for rows in bounded_slices(batches, "text"):
        languages = rows.column("lang").to_numpy(zero_copy_only=False)
        bins, offsets = _ngrams(rows.column("text"))
        for language in set(languages):
            of_language = np.repeat(languages == language, np.diff(offsets))
            counts[language] = counts.get(language, 0) + np.bincount(bins[of_language], minlength=BINS)
    for language, found in counts.items():
        used = np.flatnonzero(found)
        yield pa.RecordBatch.from_arrays(
            [pa.array([language] * len(used), pa.string()), pa.array(used, pa.int32()), pa.array(found[used], pa.int64())], names=["lang", "bin", "n"])


def learn_languages(rows: DataFrame) -> LanguageModel | None:
    """Fit one n-gram classifier per bit of the code on texts with a known ``lang``; None without any.

    A classifier scores an n-gram by the log-odds of the languages with bit 1 against
    those with bit 0, every language weighing the same.  A bit's weight in decoding is
    the evidence that an average n-gram gives for it.
    """
    counted = rows.select("text", "lang").mapInArrow(_count_ngrams, "lang string, bin int, n long").groupBy("lang", "bin").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(counted["lang"].unique())
    if not languages:
        return None
    shares = np.full((len(languages), BINS), 0.5)
    np.add.at(shares, (np.searchsorted(languages, counted["lang"]), counted["bin"]), counted["n"])
    shares[:, 0] = 0
    shares /= shares.sum(axis=1, keepdims=True)
    codes = codewords(len(languages))
    scores = np.zeros((codes.shape[1], BINS), dtype=np.float32)
    for bit, code in enumerate(codes.T):
        if (code == 1).any() and (code == -1).any():
            scores[bit, 1:] = np.log(shares[code == 1].mean(axis=0)[1:] / shares[code == -1].mean(axis=0)[1:])
    evidence = ((shares @ scores.T) * codes).min(axis=0).clip(min=1e-3)
    return LanguageModel(languages, codes, evidence / evidence.sum(), scores)


def _decode(column: pa.Array, model: LanguageModel) -> tuple[np.ndarray, np.ndarray]:
    """For each text the nearest codeword and its probability."""
    bins, offsets = _ngrams(column)
    counts = np.add.reduceat(np.append(bins > 0, False), offsets[:-1], dtype=np.int64) * (np.diff(offsets) > 0)
    margins = np.zeros((len(column), model.codewords.shape[1]))
    for bit, scores in enumerate(model.scores):
        margins[:, bit] = np.add.reduceat(np.append(scores[bins], np.float32(0)), offsets[:-1], dtype=np.float64)
    margins *= (np.minimum(counts, FULL_EVIDENCE) / np.maximum(counts, 1))[:, None]
    losses = np.logaddexp(0, -margins[:, None, :] * model.codewords[None]) @ model.bit_weights
    chances = np.exp(losses.min(axis=1, keepdims=True) - losses)
    chances /= chances.sum(axis=1, keepdims=True)
    return losses.argmin(axis=1), chances.max(axis=1)


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The language of every text, with the probability of its codeword.

    A bit votes by a logistic loss, and the codeword with the least weighted loss
    wins.  ``ambiguous`` marks texts whose winner is under 50% likely.  A text that is
    null or has no letter is ``und`` with score 0.  All columns of ``docs`` but
    ``doc_id`` and ``text`` are ignored; repeated rows get equal results.
    """

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            best, score = _decode(rows.column("text"), model)
            known = rows.column("has_letter").to_numpy(zero_copy_only=False)
            names = np.where(known, np.array(model.languages, dtype=object)[best], UNKNOWN)
            score = np.where(known, score, 0.0)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(names, pa.string()), pa.array(score), pa.array(known & (score < AMBIGUOUS))],
                names=["doc_id", "lang_pred", "score", "ambiguous"])

    known = docs.select("doc_id", "text", F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("has_letter"))
    if model is None:
        return known.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"), F.col("has_letter").alias("ambiguous"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return known.mapInArrow(identify, f"doc_id {kind}, lang_pred string, score double, ambiguous boolean")


def drop_unknown_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """The documents without those that have no letter or an ambiguous language.

    Without a model only documents that have no letter go.  Texts are judged where
    they are, so nothing is shuffled.
    """
    lettered = docs.filter(F.col("text").rlike(r"\p{L}"))
    if model is None:
        return lettered

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            yield rows.filter(pa.array(_decode(rows.column("text"), model)[1] >= AMBIGUOUS))

    return lettered.mapInArrow(keep, docs.schema)


def learn_from_documents(docs: DataFrame) -> LanguageModel | None:
    """Fit a model on a bounded sample of the documents that are not held out."""
    labelled = docs.select("doc_id", "text", "lang").filter(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~is_held_out())
    return learn_languages(bounded_sample(labelled, docs.filter(F.col("lang").isNotNull()).count() * 2 // 3, TRAINING_ROWS))


def document_languages(spark: SparkSession, base_dir: str) -> DataFrame:
    """The predicted language of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    found = identify_languages(docs, learn_from_documents(docs))
    return found.select("doc_id", is_held_out().alias("held_out"), "lang_pred", "score", "ambiguous")
