"""Spelling variants: words of a corpus that differ by one inserted, deleted or replaced letter, grouped under the commonest.

Two such words share all but one letter: their common prefix and suffix together reach
the longer length less one.  So a word is laid on a few tiles, each of which holds the
words that agree before and after one stretch of letters.  Only words on one tile are
compared, all at once, as padded matrices of code points.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import work_path

LETTER_RUN = "[a-zÀ-ÿ]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
LEAST_LENGTH = 5
LEAST_COUNT = 3
# A form is so many times as common as its variant, at least.
FORM_RATIO = 2
# Stretches into which a word is cut, one of which may hold the difference.
STRETCHES = 4
# Words of one tile that are compared as one block.
BLOCK = 512

PAIRS = "a string, a_n long, b string, b_n long"


def letter_runs(docs: DataFrame) -> DataFrame:
    """Every run of Latin letters in the texts as a row of ``doc_id`` and ``word``; only A to Z are lower-cased.  Null texts have none."""
    runs = F.regexp_extract_all(F.translate("text", UPPER, LOWER), F.lit(LETTER_RUN), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def count_words(words: DataFrame) -> DataFrame:
    """The distinct words that are long and common enough, with their number ``n``."""
    return words.filter(F.char_length("word") >= LEAST_LENGTH).groupBy("word").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= LEAST_COUNT)


def _tiles(vocabulary: DataFrame) -> DataFrame:
    """A row for each tile that a word lies on.

    ``longer`` is the length of the longer word of a pair, so a word is there once as the
    longer and once as the shorter one.  ``low`` and ``high`` bound the stretch that may
    differ, counted in the longer word.
    """
    length = F.char_length("word")
    spots = F.array(*[F.struct((length + more).alias("longer"), F.lit(k).alias("k")) for more in (0, 1) for k in range(STRETCHES)])
    cut = lambda k: F.floor((k * F.col("longer")) / F.lit(STRETCHES)).cast("int")
    placed = vocabulary.select("word", "n", F.inline(spots)).withColumns({"low": cut(F.col("k")), "high": cut(F.col("k") + 1)})
    return placed.select(F.struct("longer", "low", "high", F.substring("word", F.lit(1), F.col("low")).alias("prefix"),
                                  F.right("word", F.col("longer") - F.col("high")).alias("suffix")).alias("tile"), "word", "n")


def _block_pairs(tiles: DataFrame) -> DataFrame:
    """The words of each tile, a crowded tile as pairs of blocks of bounded size."""
    blocks = tiles.groupBy("tile").agg(F.count(F.lit(1)).alias("_words")).filter("_words > 1").select(
        "tile", F.ceil(F.col("_words") / F.lit(BLOCK)).cast("int").alias("_blocks"))
    own = F.pmod(F.xxhash64("word"), F.col("_blocks")).cast("int")
    other = F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1))
    dealt = tiles.join(blocks, "tile").select("tile", "word", "n", own.alias("block"), other.alias("_other"))
    return dealt.groupBy("tile", F.least("block", "_other").alias("first"), F.greatest("block", "_other").alias("second")).agg(
        F.collect_list(F.struct("word", "n", "block")).alias("words")).filter(F.size("words") > 1).select(
        "tile.longer", "tile.low", "tile.high", (F.col("first") == F.col("second")).alias("alone"), "words")


def _padded(words: list[str], width: int) -> np.ndarray:
    """Code points of the words, one row each, padded with zeros on the right."""
    return np.array(words, dtype=f"<U{width}").view(np.uint32).reshape(len(words), width)


def _shared(matrix: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the common prefix of the given pairs of different rows."""
    return (matrix[a] != matrix[b]).argmax(axis=1)


def near_pairs(words: list[str], tile: np.ndarray, low: np.ndarray, high: np.ndarray, longer: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of words on one tile that differ by one edit, the longer word having ``longer`` code points.

    ``tile`` numbers the tiles, each one's words being neighbours.  A pair can lie on
    several tiles; it counts on the one whose stretch holds the place before its common
    suffix.
    """
    forward, backward = _padded(words, longer), _padded([w[::-1] for w in words], longer)
    lengths = np.array([len(w) for w in words])
    found: list[tuple[np.ndarray, np.ndarray]] = []
    for step in range(1, int(np.bincount(tile).max())):
        a = np.flatnonzero(tile[step:] == tile[:-step])
        a = a[np.maximum(lengths[a], lengths[a + step]) == longer]
        for part in np.array_split(a, 1 + len(a) * longer // (1 << 22)):
            suffix = _shared(backward, part, part + step)
            near = _shared(forward, part, part + step) + suffix >= longer - 1
            edit = longer - 1 - suffix
            part = part[near & (low[part] <= edit) & (edit < high[part])]
            found.append((part, part + step))
    if not found:
        return np.zeros(0, dtype=int), np.zeros(0, dtype=int)
    return np.concatenate([a for a, _ in found]), np.concatenate([b for _, b in found])


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = np.diff(batch.column("words").offsets.to_numpy())
        members = batch.column("words").flatten()
        words, counts, block = (members.field(k) for k in range(3))
        row = np.repeat(np.arange(batch.num_rows), sizes)
        low, high, longer, alone = (batch.column(c).to_numpy(zero_copy_only=False)[row] for c in ("low", "high", "longer", "alone"))
        block = block.to_numpy(zero_copy_only=False)
        for length in np.unique(longer):
            at = np.flatnonzero(longer == length)
            a, b = near_pairs(words.take(pa.array(at)).to_pylist(), np.unique(row[at], return_inverse=True)[1], low[at], high[at], int(length))
            a, b = at[a], at[b]
            # Pairs within a block are compared where the block stands alone.
            new = alone[a] | (block[a] != block[b])
            a, b = pa.array(a[new]), pa.array(b[new])
            yield pa.RecordBatch.from_arrays([words.take(a), counts.take(a), words.take(b), counts.take(b)], names=["a", "a_n", "b", "b_n"])


def near_words(vocabulary: DataFrame) -> DataFrame:
    """All pairs ``a``, ``b`` of words in the vocabulary that differ by exactly one code point, each pair once, with their counts."""
    return _block_pairs(_tiles(vocabulary)).mapInArrow(_compare, PAIRS)


def _roots(forms: DataFrame, folder: str) -> DataFrame:
    """The last word that each word's forms lead to.

    ``forms`` has ``word`` and ``root``, at first the next form or the word itself.  Each
    round replaces a root by that root's root, so the steps taken double.  Forms grow
    commoner at each step, hence there are no circles.
    """
    spark = forms.sparkSession
    forms.write.parquet(f"{folder}/0")
    number = 0
    while True:
        roots = spark.read.parquet(f"{folder}/{number}").select("word", "root")
        following = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        number += 1
        roots.join(following, "root").select("word", F.col("next").alias("root"), (F.col("next") != F.col("root")).alias("moved")).write.parquet(f"{folder}/{number}")
        if spark.read.parquet(f"{folder}/{number}").filter("moved").isEmpty():
            return roots


def variant_forms(words: DataFrame) -> DataFrame:
    """Group the words of a corpus by spelling.

    ``words`` has one row per occurrence, as ``letter_runs`` gives them; null words and other
    columns are ignored.  A word's ``form`` is the commonest of its near words (ties: the
    smallest in code-point order) if that is common enough, and ``root`` is where the forms
    lead.  An empty corpus has no rows.
    """
    spark = words.sparkSession
    folder = work_path(spark, "spelling_variants")
    count_words(words).write.parquet(f"{folder}/vocabulary")
    vocabulary = spark.read.parquet(f"{folder}/vocabulary")
    pairs = near_words(vocabulary)
    sides = F.array(F.struct(F.col("a").alias("word"), F.col("b").alias("near"), F.col("b_n").alias("near_n")),
                    F.struct(F.col("b").alias("word"), F.col("a").alias("near"), F.col("a_n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("rank"), F.col("near").alias("near")))
    nearest = pairs.select(F.inline(sides)).groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    common: Column = -F.col("best.rank") >= FORM_RATIO * F.col("n")
    vocabulary.join(nearest, "word", "left").select(
        "word", F.when(common, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"),
        F.when(common, -F.col("best.rank")).alias("form_n")).write.parquet(f"{folder}/forms")
    forms = spark.read.parquet(f"{folder}/forms")
    roots = _roots(forms.select("word", F.coalesce("form", "word").alias("root")), f"{folder}/roots")
    return forms.join(roots, "word").select("word", "form", "root", "n", "n_near", "form_n")


def document_variants(spark: SparkSession, base_dir: str) -> DataFrame:
    """Spelling variants among the words of all documents."""
    return variant_forms(letter_runs(spark.read.parquet(f"{base_dir}/documents.parquet")))
