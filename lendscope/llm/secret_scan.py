"""Secrets in texts: fixed patterns, and tokens that a conditional random field tags by shape and context."""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.llm.labelled_rows import bounded_sample
from lendscope.llm.secret_examples import training_texts
from lendscope.llm.secret_features import N_FEATURES, N_SLOTS, Tokens, token_features
from lendscope.llm.tag_model import BEGIN, INSIDE, OUTSIDE, TagModel, decode, fit_tags
from lendscope.llm.text_arrays import bounded_slices, text_bytes

ASSIGNED = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE | re.ASCII)
ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]+")
KINDS = ["assign", "access", "hex", "tagged"]
LEAST_ASSIGNED, LEAST_ACCESS, LEAST_HEX = 12, 18, 16
PLACEHOLDER = "[secret]"
# Marks that end a sentence or a quotation, not a secret.
_CLOSING = ".,;:!?\"'`)]}>"

# About so many documents are used for training; each gives at most eight windows of WINDOW tokens.
TRAINING_ROWS = 2_000
WINDOW = 16
# Long texts are decoded in stretches of CORE tokens, each with MARGIN more on both sides.
CORE, MARGIN = 96, 16


class Span(NamedTuple):
    """A found secret: kind, whole match, and the secret value within it, in code points."""

    kind: str
    start: int
    end: int
    value_start: int


def _byte_table(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


_HEX = _byte_table("0123456789abcdef")


def _runs(inside: np.ndarray, offsets: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of the maximal runs of at least ``least`` bytes that do not cross texts."""
    change = np.diff(np.concatenate([[False], inside, [False]]).astype(np.int8))
    start, end = np.flatnonzero(change == 1), np.flatnonzero(change == -1)
    long = end - start >= least
    start, end = start[long], end[long]
    # A run across a border between texts is cut there.
    first, last = np.searchsorted(offsets, start, side="right"), np.searchsorted(offsets, end, side="left")
    if (first < last).any():
        cuts = [np.concatenate([[a], offsets[i:j], [b]]) for a, b, i, j in zip(start, end, first, last)]
        start, end = np.concatenate([c[:-1] for c in cuts]), np.concatenate([c[1:] for c in cuts])
        long = end - start >= least
        start, end = start[long], end[long]
    return start, end


def fixed_spans(text: str, hex_runs: list[tuple[int, int]]) -> list[Span]:
    """Spans of the fixed patterns, by start and then by kind; ``hex_runs`` are those of the text."""
    found = [Span("hex", start, end, start) for start, end in hex_runs]
    if "=" in text or ":" in text:
        found += [Span("assign", m.start(), m.end(), m.start(2)) for m in ASSIGNED.finditer(text) if m.end(2) - m.start(2) >= LEAST_ASSIGNED]
    if "AKIA" in text:
        found += [Span("access", m.start(), m.end(), m.start()) for m in ACCESS_KEY.finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    return sorted(found, key=lambda span: (span.start, KINDS.index(span.kind)))


def _hex_runs(data: np.ndarray, offsets: np.ndarray, characters: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    return _by_text(*_runs(_HEX[data], offsets, LEAST_HEX), offsets, characters)


def _by_text(start: np.ndarray, end: np.ndarray, offsets: np.ndarray, characters: np.ndarray) -> dict[int, list[tuple[int, int]]]:
    """Byte spans as spans of code points, listed by text; ``characters`` counts those before each byte."""
    docs = np.searchsorted(offsets, start, side="right") - 1
    base = characters[offsets[docs]]
    found: dict[int, list[tuple[int, int]]] = {}
    for doc, a, b in zip(docs.tolist(), (characters[start] - base).tolist(), (characters[end] - base).tolist()):
        found.setdefault(doc, []).append((a, b))
    return found


def _characters(data: np.ndarray) -> np.ndarray:
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def learn_secrets(docs: DataFrame) -> TagModel:
    """Fit the tagger on stretches of the texts, with secrets of the fixed patterns and drawn ones in them.

    The fixed patterns know few forms.  So each text also gives stretches into which a
    drawn secret, and an ordinary value in like surroundings, have been written.
    """

    def examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            made = [example for text in rows.column("text").to_pylist() if text for example in training_texts(text)]
            texts = pa.array([text for text, _, _ in made], pa.string())
            data, offsets = text_bytes(texts)
            tokens, characters = token_features(data, offsets), _characters(data)
            hexes = _hex_runs(data, offsets, characters)
            inputs, tags = [], []
            edges = np.searchsorted(tokens.doc, np.arange(len(made) + 1))
            for number, (text, value, centre) in enumerate(made):
                low, high = edges[number:number + 2]
                base = characters[offsets[number]]
                places = list(zip((characters[tokens.start[low:high]] - base).tolist(), (characters[tokens.end[low:high]] - base).tolist()))
                secrets = [(span.value_start, span.end) for span in fixed_spans(text, hexes.get(number, []))] + ([value] if value else [])
                first = max(0, min(sum(end <= centre for _, end in places) - WINDOW // 2, len(places) - WINDOW))
                if len(places) >= WINDOW:
                    inputs.append(tokens.features[low + first:low + first + WINDOW].reshape(-1).tolist())
                    tags.append(_known_tags(places, secrets)[first:first + WINDOW])
            yield pa.RecordBatch.from_arrays([pa.array(inputs, pa.list_(pa.int32())), pa.array(tags, pa.list_(pa.int32()))], names=["inputs", "tags"])

    found = docs.select("text").mapInArrow(examples, "inputs array<int>, tags array<int>").toPandas()
    inputs = np.array(found["inputs"].tolist(), dtype=np.int64).reshape(-1, WINDOW, N_SLOTS)
    return fit_tags(inputs, np.array(found["tags"].tolist(), dtype=np.int64).reshape(-1, WINDOW), N_FEATURES, steps=70)


def _known_tags(places: list[tuple[int, int]], secrets: list[tuple[int, int]]) -> list[int]:
    tags: list[int] = []
    for start, end in places:
        inside = next((low for low, high in secrets if low < end and start < high), None)
        tags.append(OUTSIDE if inside is None else BEGIN if start <= inside or not tags or tags[-1] == OUTSIDE else INSIDE)
    return tags


def _tag_tokens(tokens: Tokens, model: TagModel) -> np.ndarray:
    """The most likely tag of every token, decoded over whole texts or overlapping stretches of long ones."""
    count = len(tokens.doc)
    if not count:
        return np.zeros(0, dtype=np.int64)
    # One more row stands for places outside a text.
    scores = np.zeros((count + 1, 3))
    for slot in range(N_SLOTS):
        scores[:-1] += model.features[tokens.features[:, slot]]
    scores[-1, [BEGIN, INSIDE]] = -1e4
    first = np.searchsorted(tokens.doc, tokens.doc)
    cores = np.flatnonzero((np.arange(count) - first) % CORE == 0)
    places = cores[:, None] + np.arange(-MARGIN, CORE + MARGIN)
    within = (places >= 0) & (places < count)
    places = np.where(within, places, count)
    owner = np.append(tokens.doc, -1)
    places[owner[places] != tokens.doc[cores][:, None]] = count
    tags = np.zeros(count + 1, dtype=np.int64)
    middle = slice(MARGIN, MARGIN + CORE)
    for low in range(0, len(cores), 4_096):
        part = places[low:low + 4_096]
        tags[part[:, middle]] = decode(model, scores[part])[:, middle]
    return tags[:-1]


def find_secrets(column: pa.Array, model: TagModel) -> Iterator[tuple[str, list[Span]]]:
    """Each text with the spans of the fixed patterns and the tagged spans that overlap none of them."""
    data, offsets = text_bytes(column)
    characters = _characters(data)
    hexes = _hex_runs(data, offsets, characters)
    tokens = token_features(data, offsets)
    tags = _tag_tokens(tokens, model)
    marked = np.flatnonzero(tags != OUTSIDE)
    start, end = tokens.start[marked], tokens.end[marked]
    # Tokens of one secret follow each other without a gap.
    joins = np.zeros(len(marked), dtype=bool)
    joins[1:] = (tags[marked[1:]] == INSIDE) & (start[1:] == end[:-1]) & (tokens.doc[marked[1:]] == tokens.doc[marked[:-1]])
    firsts = np.flatnonzero(~joins)
    start, end = start[firsts], end[np.append(firsts[1:], len(marked)) - 1] if len(firsts) else end
    tagged = _by_text(start, end, offsets, characters)
    for number, text in enumerate(column.to_pylist()):
        text = text or ""
        spans = fixed_spans(text, hexes.get(number, []))
        added = []
        for low, high in tagged.get(number, []):
            value = text[low:high].rstrip(_CLOSING)
            if any(c.isalnum() for c in value) and not any(span.start < low + len(value) and low < span.end for span in spans):
                added.append(Span("tagged", low, low + len(value), low))
        yield text, sorted([*spans, *added], key=lambda span: (span.start, KINDS.index(span.kind)))


def _written(spans: list[Span]) -> str:
    return ",".join(f"{span.kind}:{span.start}:{span.end}" for span in spans)


def scan_secrets(docs: DataFrame, model: TagModel) -> DataFrame:
    """Secrets of every text: counts per fixed pattern and all spans in code points.

    A null or empty text has none.  Repeated rows get equal results; columns other than
    ``doc_id`` and ``text`` are ignored.
    """

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            counts, digests, written = [], [], []
            for _, spans in find_secrets(rows.column("text"), model):
                fixed = [span for span in spans if span.kind != "tagged"]
                counts.append([sum(span.kind == kind for span in fixed) for kind in KINDS[:3]])
                digests.append(hashlib.sha256(_written(fixed).encode()).hexdigest())
                written.append(_written(spans))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), *(pa.array(c, pa.int64()) for c in zip(*counts)), pa.array(digests), pa.array(written)],
                names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInArrow(scan, f"doc_id {kind}, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def redact(text: str, spans: list[Span]) -> str:
    """The text with every secret value replaced; overlapping values become one placeholder."""
    parts, done = [], 0
    for start, end in sorted((span.value_start, span.end) for span in spans):
        if start >= done:
            parts += [text[done:start], PLACEHOLDER]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def redact_secrets(docs: DataFrame, model: TagModel) -> DataFrame:
    """The documents with secret values replaced by a placeholder; all rows and columns stay.

    A null text stays null.  ``n_chars``, where present, follows the new text.
    """

    def replace(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in bounded_slices(batches, "text"):
            at = rows.schema.get_field_index("text")
            column = rows.column(at)
            texts = [redact(text, spans) if spans else text for text, spans in find_secrets(column, model)]
            texts = [text if known else None for text, known in zip(texts, column.is_valid().to_pylist())]
            yield rows.set_column(at, rows.schema.field(at), pa.array(texts, column.type))

    redacted = docs.mapInArrow(replace, docs.schema)
    if "n_chars" not in docs.columns:
        return redacted
    return redacted.withColumn("n_chars", F.when(F.col("text").isNull(), F.col("n_chars")).otherwise(F.length("text").cast(docs.schema["n_chars"].dataType)))


def learn_from_documents(docs: DataFrame) -> TagModel:
    """Fit the tagger on a bounded sample of the documents."""
    return learn_secrets(bounded_sample(docs, docs.count(), TRAINING_ROWS))


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """The secrets of every document."""
    docs = spark.read.parquet(f"{base_dir}/documents.parquet")
    return scan_secrets(docs, learn_from_documents(docs))
