"""Toxic passages as maximum-scoring segments of word log-odds, calibrated by extreme-value statistics."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.labelled_rows import bounded_sample, is_held_out
from lendscope.llm.text_arrays import SpanHashes, Words, bounded_slices, find_words, mix, text_bytes
from lendscope.session import work_path

# About so many labelled documents are used for training.
TRAINING_ROWS = 20_000
TOXIC_FROM = 0.7
# A word's prefixes of these lengths in bytes give the prior for its own log-odds.
STEMS = (4, 6)
PRIOR_ROWS = 2.0
# A word is telling if its log-odds exceed this by 2.5 standard deviations of its share.
LEAST_LOG_ODDS = 0.7
SIGNIFICANT = 0.05


class Lexicon(NamedTuple):
    """Telling words and stems by hash, the score of all other words, and the calibration."""

    keys: np.ndarray
    scores: np.ndarray
    stems: np.ndarray
    other: float
    decay: float
    scale: float
    intercept: float
    slope: float


def _keys(column: pa.Array) -> tuple[Words, list[np.ndarray], int]:
    """Words of the lower-cased texts with a hash for each stem and for the whole word."""
    data, offsets = text_bytes(pc.utf8_lower(column))
    words = find_words(data, offsets, "letters")
    hashes = SpanHashes(data)
    ends = [*(np.minimum(words.start + n, words.end) for n in STEMS), words.end]
    return words, [mix(hashes.of(words.start, end) + np.uint64(level)) for level, end in enumerate(ends)], len(offsets) - 1


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number of documents with each word, and of toxic ones among them."""
    for rows in bounded_slices(batches, "text"):
        words, keys, _ = _keys(rows.column("text"))
        _, once = np.unique(mix(keys[-1] + words.doc.astype(np.uint64)), return_index=True)
        toxic = rows.column("toxic").to_numpy(zero_copy_only=False)[words.doc[once]] == 1
        _, first, same = np.unique(keys[-1][once], return_index=True, return_inverse=True)
        columns = [key[once][first].view(np.int64) for key in keys]
        counts = [np.bincount(same, minlength=len(first)), np.bincount(same, weights=toxic, minlength=len(first)).astype(np.int64)]
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*columns, *counts)], names=["stem", "long_stem", "word", "n", "toxic"])


def _posterior(n: str, toxic: str, prior: Column) -> Column:
    """Share of toxic documents under a Dirichlet prior of two classes centred on ``prior``."""
    return (F.col(toxic) + PRIOR_ROWS * prior) / (F.col(n) + PRIOR_ROWS)


def _log_odds(share: Column, overall: float) -> Column:
    return F.ln(share / (1 - share)) - F.lit(float(np.log(overall / (1 - overall))))


def _telling(share: Column, n: str, overall: float) -> Column:
    low = share - 2.5 * F.sqrt(share * (1 - share) / (F.col(n) + PRIOR_ROWS + 1))
    return (low > 0) & (_log_odds(F.greatest(low, F.lit(1e-6)), overall) > LEAST_LOG_ODDS)


def _learn_words(rows: DataFrame) -> tuple[dict[str, np.ndarray], float, float]:
    """Telling words and stems of the labelled texts, and what all other words say."""
    path = work_path(rows.sparkSession, "toxic_words")
    rows.mapInArrow(_count_words, "stem long, long_stem long, word long, n long, toxic long").groupBy("stem", "long_stem", "word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).write.parquet(path)
    words = rows.sparkSession.read.parquet(path)
    total = words.agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).first()
    if not total["toxic"] or total["toxic"] == total["n"]:
        return {"key": np.zeros(0, np.int64), "stem": np.zeros(0, np.int64), "score": np.zeros(0), "clean": np.zeros(0)}, -0.01, 1.0
    overall = total["toxic"] / total["n"]
    stems = words.groupBy("stem").agg(F.sum("n").alias("stem_n"), F.sum("toxic").alias("stem_toxic")).withColumn(
        "stem_share", _posterior("stem_n", "stem_toxic", F.lit(overall)))
    longer = words.groupBy("stem", "long_stem").agg(F.sum("n").alias("long_n"), F.sum("toxic").alias("long_toxic")).join(stems, "stem").withColumn(
        "long_share", _posterior("long_n", "long_toxic", F.col("stem_share")))
    full = words.join(longer.drop("stem"), "long_stem").withColumn("share", _posterior("n", "toxic", F.col("long_share")))
    tells = {"stem": _telling(F.col("stem_share"), "stem_n", overall), "long": _telling(F.col("long_share"), "long_n", overall), "word": _telling(F.col("share"), "n", overall)}

    def entries(table: DataFrame, key: str, share: str, n: str, toxic: str, wanted: Column, tells_itself: Column) -> DataFrame:
        return table.filter(wanted).select(
            F.col(key).alias("key"), "stem", F.when(tells_itself, _log_odds(F.col(share), overall)).otherwise(0.0).alias("score"),
            (F.col(n) - F.col(toxic)).alias("clean"), F.col(toxic).alias("toxic"))

    # An entry that tells nothing itself is kept where it overrules a stem that does.
    found = entries(stems, "stem", "stem_share", "stem_n", "stem_toxic", tells["stem"], tells["stem"]).unionByName(
        entries(longer, "long_stem", "long_share", "long_n", "long_toxic", tells["long"] | (tells["stem"] & (F.col("long_n") >= 5)), tells["long"])).unionByName(
        entries(full, "word", "share", "n", "toxic", tells["word"] | ((tells["stem"] | tells["long"]) & (F.col("n") >= 5)), tells["word"])).toPandas()
    table = {name: found[name].to_numpy() for name in found.columns}
    by_word = full.filter(tells["word"] | tells["long"] | tells["stem"]).agg(F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).first()
    in_toxic = (by_word["toxic"] or 0) / total["toxic"]
    in_clean = ((by_word["n"] or 0) - (by_word["toxic"] or 0)) / (total["n"] - total["toxic"])
    other = min(float(np.log((1 - min(in_toxic, 0.999)) / (1 - min(in_clean, 0.999)))), -1e-3)
    return table, other, float(total["n"] - total["toxic"])


def _decay(scores: np.ndarray, clean: np.ndarray, n_clean: float, other: float) -> float:
    """The positive root of the mean of exp(root * score) = 1 over the words of clean texts."""
    shares = (clean + 0.5) / n_clean
    low, high = 1e-3, 20.0
    for _ in range(60):
        middle = (low + high) / 2
        mean = (shares * np.exp(np.minimum(middle * scores, 500))).sum() + max(1 - shares.sum(), 0) * np.exp(middle * other)
        low, high = (middle, high) if mean < 1 else (low, middle)
    return low


def best_segments(places: list[int], scores: list[float], other: float) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a text in one pass: first word, last word, score.

    ``places`` are the positions of words with positive scores; each other word adds
    ``other``, which is negative.  No segment can be extended or cut to score more.
    """
    found: list[list[float]] = []  # first word, last word, total before the segment, total at its end
    total, after = 0.0, 0
    for place, score in zip(places, scores):
        total += (place - after) * other
        after = place + 1
        segment = [place, place, total, total + score]
        total += score
        while True:
            k = len(found) - 1
            while k >= 0 and found[k][2] >= segment[2]:
                k -= 1
            if k < 0 or found[k][3] >= segment[3]:
                break
            segment = [found[k][0], segment[1], found[k][2], segment[3]]
            del found[k:]
        found.append(segment)
    return [(int(first), int(last), end - start) for first, last, start, end in found]


def _segments(column: pa.Array, lexicon: Lexicon) -> tuple[np.ndarray, dict[int, list[tuple[int, int, float]]]]:
    """Number of words of each text, and the segments of the texts that have telling words."""
    words, keys, n_texts = _keys(column)
    counts = np.bincount(words.doc, minlength=n_texts)
    if not len(lexicon.keys):
        return counts, {}
    near = np.flatnonzero(lexicon.stems[(keys[0] & np.uint64(0xFFFF)).astype(np.int64)])
    scores = np.full(len(near), np.nan)
    for level in reversed(keys):
        key = level[near].view(np.int64)
        at = np.minimum(np.searchsorted(lexicon.keys, key), len(lexicon.keys) - 1)
        scores = np.where(np.isnan(scores) & (lexicon.keys[at] == key), lexicon.scores[at], scores)
    telling = np.nan_to_num(scores) > 0
    places, scores, docs = near[telling], scores[telling], words.doc[near[telling]]
    places = places - np.searchsorted(words.doc, docs)
    edges = [0, *(np.flatnonzero(np.diff(docs)) + 1).tolist(), len(docs)] if len(docs) else [0]
    return counts, {int(docs[low]): best_segments(places[low:high].tolist(), scores[low:high].tolist(), lexicon.other) for low, high in zip(edges, edges[1:])}


def _evidence(n_words: int, segments: list[tuple[int, int, float]], lexicon: Lexicon) -> float:
    """Summed evidence of a text's segments beyond what chance gives in a text of its length."""
    by_chance = np.log(lexicon.scale * max(n_words, 1))
    return sum(max(0.0, lexicon.decay * score - by_chance) for _, _, score in segments)


def _logistic(evidence: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Intercept and slope of a logistic regression with a weak ridge, by Newton steps."""
    inputs = np.stack([np.ones(len(evidence)), evidence], axis=1)
    weights = np.zeros(2)
    for _ in range(50):
        chance = 1 / (1 + np.exp(-inputs @ weights))
        slope = inputs.T @ (labels - chance) - 1e-2 * weights
        curve = (inputs * (chance * (1 - chance))[:, None]).T @ inputs + 1e-2 * np.eye(2)
        weights = weights + np.clip(np.linalg.solve(curve, slope), -2, 2)
    return float(weights[0]), float(max(weights[1], 0.0))


def learn_toxicity(rows: DataFrame) -> Lexicon:
    """Fit word log-odds and the calibration on texts with ``toxic`` 0 or 1.

    Equal texts count once.  The chance level of segment scores follows an
    extreme-value law, whose decay comes from the word scores and whose scale from
    the best segments of the clean texts.
    """
    path = work_path(rows.sparkSession, "toxic_training")
    rows.groupBy("text").agg(F.max("toxic").alias("toxic")).write.parquet(path)
    rows = rows.sparkSession.read.parquet(path)
    table, other, n_clean = _learn_words(rows)
    order = np.argsort(table["key"])
    stems = np.zeros(1 << 16, dtype=bool)
    stems[table["stem"] & 0xFFFF] = True
    decay = _decay(table["score"][table["score"] > 0], table["clean"][table["score"] > 0], n_clean, other) if len(order) else 1.0
    draft = Lexicon(table["key"][order], table["score"][order], stems, other, decay, 1.0, 0.0, 1.0)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in bounded_slices(batches, "text"):
            counts, segments = _segments(part.column("text"), draft)
            found = [[score for _, _, score in segments.get(k, [])] for k in range(len(counts))]
            yield pa.RecordBatch.from_arrays([part.column("toxic").cast(pa.int32()), pa.array(counts, pa.int64()), pa.array(found, pa.list_(pa.float64()))], names=["toxic", "n", "scores"])

    measured = rows.mapInArrow(measure, "toxic int, n long, scores array<double>").toPandas()
    if not len(measured):
        return draft._replace(intercept=-4.0)
    best = np.array([max(scores, default=0.0) for scores in measured["scores"]])
    clean = (measured["toxic"] == 0).to_numpy()
    scale = max(clean.sum(), 1) / max((measured["n"].to_numpy()[clean] * np.exp(-decay * best[clean])).sum(), 1.0)
    draft = draft._replace(scale=float(scale))
    evidence = np.array([_evidence(n, [(0, 0, s) for s in scores], draft) for n, scores in zip(measured["n"], measured["scores"])])
    intercept, slope = _logistic(np.log1p(evidence), measured["toxic"].to_numpy(dtype=float))
    return draft._replace(intercept=intercept, slope=slope)


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """Chance that each text is toxic, and its significant passages as first and last word.

    Words are runs of letters.  A null or empty text has no passage and gets the score
    of a text without evidence.  Repeated rows get equal results; columns other than
    ``doc_id`` and ``text`` are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.struct([("first_word", pa.int64()), ("last_word", pa.int64())])
        for rows in bounded_slices(batches, "text"):
            counts, segments = _segments(rows.column("text"), lexicon)
            evidence = np.zeros(len(counts))
            passages: list[list[dict[str, int]]] = [[] for _ in counts]
            for k, found in segments.items():
                evidence[k] = _evidence(counts[k], found, lexicon)
                expected = [lexicon.scale * counts[k] * np.exp(-lexicon.decay * s) for _, _, s in found]
                passages[k] = [{"first_word": first, "last_word": last} for (first, last, _), e in zip(found, expected) if e < SIGNIFICANT]
            chance = 1 / (1 + np.exp(-lexicon.intercept - lexicon.slope * np.log1p(evidence)))
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), pa.array(chance), pa.array(passages, pa.list_(span))], names=["doc_id", "score", "passages"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(score, f"doc_id {kind}, score double, passages array<struct<first_word: long, last_word: long>>")


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document, learned from the labelled documents that are not held out."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    labels = spark.read.parquet(f"{base_dir}/labels.parquet").filter(F.col("toxic").isNotNull() & ~is_held_out())
    chosen = bounded_sample(labels, labels.count(), TRAINING_ROWS)
    lexicon = learn_toxicity(docs.join(chosen.select("doc_id", "toxic"), "doc_id").select("text", "toxic"))
    return score_toxicity(docs, lexicon).select(
        "doc_id", is_held_out().alias("held_out"), "score", (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"), "passages")
