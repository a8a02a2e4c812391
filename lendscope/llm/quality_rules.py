"""Rule-based text quality: a table of thresholds compiled into one projection of built-in functions."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = r"[^#*$%&|<>]+"
WINDOW = 8

# Frequent function words of the four languages of the corpus.
STOP_WORDS = [
    "the", "of", "and", "to", "in", "is", "that", "it", "for", "was", "with", "be", "by", "on", "as", "are", "this",
    "der", "die", "das", "und", "ist", "von", "den", "mit", "zu", "ein", "eine", "nicht", "für", "auf", "dem",
    "le", "la", "les", "de", "des", "et", "est", "un", "une", "du", "en", "que", "qui", "dans", "pour", "par",
    "el", "los", "las", "y", "es", "se", "del", "con", "por", "una", "su", "al", "lo",
]


class Rule(NamedTuple):
    """Bounds of one measure; a document whose measure lies outside them fails the rule."""

    measure: str
    at_least: float | None
    at_most: float | None


RULES = (
    Rule("mean_word_length", 2.0, 15.0),
    Rule("symbols_per_word", None, 0.5),
    Rule("stop_word_share", 0.02, None),
    Rule("repeated_line_share", None, 0.5),
    Rule("symbol_line_share", None, 0.5),
)


def _bind(value: Column, body) -> Column:
    """Evaluate ``value`` once per row and use it several times in ``body``, lambdas included."""
    return F.transform(F.array(value), body)[0]


def _repeated_window_words(words: Column) -> Column:
    """Number of words inside windows of eight words that occur at least twice in the text."""

    def covered(starts: Column) -> Column:
        steps = F.transform(starts, lambda at, i: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, i + 1) - at, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0).cast("long"), lambda total, step: total + step)

    def repeated(ordered: Column) -> Column:
        starts = F.transform(
            ordered,
            lambda x, i: F.when((F.get(ordered, i - 1)["window"] == x["window"]) | (F.get(ordered, i + 1)["window"] == x["window"]), x["at"]),
        )
        return _bind(F.array_sort(F.filter(starts, lambda at: at.isNotNull())), covered)

    def count(windows: Column) -> Column:
        located = F.transform(windows, lambda x, i: F.struct(x.alias("window"), i.alias("at")))
        return F.when(F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0).cast("long")).otherwise(
            _bind(F.sort_array(located), repeated))

    def windows(hashes: Column) -> Column:
        first = F.slice(hashes, F.lit(1), F.greatest(F.size(hashes) - F.lit(WINDOW - 1), F.lit(0)))
        return F.transform(first, lambda x, i: F.xxhash64(x, *(F.get(hashes, i + k) for k in range(1, WINDOW))))

    return _bind(F.transform(words, lambda w: F.xxhash64(w)), lambda hashes: _bind(windows(hashes), count))


def _measures(text: Column) -> Column:
    """Counts of one text as a struct, from a single split into words and a single split into lines."""
    stop_words = [F.lit(w) for w in STOP_WORDS]
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    by_line = _bind(lines, lambda found: F.struct(
        F.size(found).cast("long").alias("n_lines"),
        (F.size(found) - F.size(F.array_distinct(found))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(found, lambda line: line.rlike(r"^[^\p{L}\p{N}]*$"))).cast("long").alias("n_symbol_lines"),
    ))
    by_word = _bind(F.array_remove(F.split(text, SPACE), ""), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.size(F.filter(words, lambda w: F.lower(w).isin(*stop_words))).cast("long").alias("n_stop_words"),
        _repeated_window_words(words).alias("n_repeat_words"),
    ))
    return F.struct(
        by_line.alias("lines"),
        by_word.alias("words"),
        F.length(F.regexp_replace(text, SPACE, "")).cast("long").alias("word_chars"),
        F.length(F.regexp_replace(text, SYMBOLS, "")).cast("long").alias("n_symbols"),
    )


def _verdict(rules: tuple[Rule, ...]) -> Column:
    """The threshold table as one boolean expression over the measures."""
    passed = F.lit(True)
    for rule in rules:
        value = F.col(rule.measure)
        if rule.at_least is not None:
            passed = passed & (value >= rule.at_least)
        if rule.at_most is not None:
            passed = passed & (value <= rule.at_most)
    return passed


def rate_quality(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Measure every document and say whether it passes the threshold table.

    Words are runs of characters other than ASCII white space.  A null or empty
    text has no words and fails.  Documents under 20 words, or with over 30% of
    their words in eight-word windows that repeat within the text, fail before the
    table is consulted.  Windows are compared by 64-bit hashes.  Repeated rows each
    get their own result; columns other than ``doc_id`` and ``text`` are ignored.
    """
    counted = docs.select("doc_id", _measures(F.coalesce(F.col("text"), F.lit(""))).alias("m")).select(
        "doc_id", "m.words.n_words", "m.word_chars", "m.n_symbols", "m.lines.n_dup_lines", "m.words.n_repeat_words",
        "m.words.n_stop_words", "m.lines.n_lines", "m.lines.n_symbol_lines")
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    rated = counted.select(
        "*",
        (F.col("word_chars") / words).alias("mean_word_length"),
        (F.col("n_symbols") / words).alias("symbols_per_word"),
        (F.col("n_stop_words") / words).alias("stop_word_share"),
        (F.col("n_dup_lines") / lines).alias("repeated_line_share"),
        (F.col("n_symbol_lines") / lines).alias("symbol_line_share"),
        ((F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))).alias("base_failed"),
    )
    return rated.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & _verdict(rules)).alias("kept"),
        *(rule.measure for rule in rules),
    )


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality measures and verdict of every document."""
    return rate_quality(spark.read.parquet(f"{base_dir}/documents.parquet"))
