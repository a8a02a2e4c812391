"""Vectorised views of Arrow text columns: word boundaries, word hashes and bounded slices.

The functions work on the UTF-8 bytes of a whole Arrow array at once, so a task
handles millions of words without a Python object for each of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 20
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


class Words(NamedTuple):
    """Words of a text column: document index, first byte and the byte after the last."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


def bounded_slices(batches: Iterator[pa.RecordBatch], column: str, most_bytes: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of rows of about ``most_bytes`` of text; a longer text is a slice of its own."""
    for batch in batches:
        if not batch.num_rows:
            continue
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        piece = np.cumsum(sizes, dtype=np.int64) // most_bytes
        cuts = [0, *(np.flatnonzero(np.diff(piece)) + 1).tolist(), batch.num_rows]
        for low, high in zip(cuts, cuts[1:]):
            yield batch.slice(low, high - low)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of a string column and the offset of each row in them; null counts as empty."""
    filled = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = filled.buffers()
    ends = np.frombuffer(offsets, dtype=np.int64)[filled.offset:filled.offset + len(filled) + 1]
    if data is None or ends[-1] == ends[0]:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(filled) + 1, dtype=np.int64)
    return np.frombuffer(data, dtype=np.uint8)[ends[0]:ends[-1]], ends - ends[0]


def mix(values: np.ndarray) -> np.ndarray:
    """Scatter 64-bit values (the finaliser of splitmix64)."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


@lru_cache(maxsize=1)
def _powers(length: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the hash multiplier and of its inverse modulo 2**64."""
    inverse = np.uint64(pow(int(_MULTIPLIER), -1, 1 << 64))
    ones = np.ones(length, dtype=np.uint64)
    up, down = ones * _MULTIPLIER, ones * inverse
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down)


@lru_cache(maxsize=4)
def byte_class(kind: str) -> np.ndarray:
    """Which bytes belong to words: ``dark`` all but ASCII white space, ``letters`` ASCII letters and non-ASCII bytes."""
    table = np.ones(256, dtype=bool)
    if kind == "dark":
        table[[32, 9, 10, 11, 12, 13]] = False
    else:
        table[:128] = False
        table[65:91] = table[97:123] = True
    return table


def find_words(data: np.ndarray, offsets: np.ndarray, kind: str = "dark") -> Words:
    """Words: maximal runs of one byte class within a document."""
    if not len(data):
        return Words(*(np.zeros(0, dtype=np.int64) for _ in range(3)))
    inside = byte_class(kind)[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    opens = inside & edge[:-1]
    opens[1:] |= inside[1:] & ~inside[:-1]
    closes = inside & edge[1:]
    closes[:-1] |= inside[:-1] & ~inside[1:]
    start, end = np.flatnonzero(opens), np.flatnonzero(closes) + 1
    return Words(np.searchsorted(offsets, start, side="right") - 1, start, end)


class SpanHashes:
    """64-bit hashes of any byte spans of one text array, from running sums of its bytes."""

    def __init__(self, data: np.ndarray):
        codes = mix(np.arange(1, 257, dtype=np.uint64) * _MULTIPLIER)
        up, self._down = _powers(1 << int(len(data)).bit_length())
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(codes[data] * up[:len(data)], out=self._sums[1:])

    def of(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Hashes of the spans; equal bytes have equal hashes wherever they stand."""
        return mix((self._sums[end] - self._sums[start]) * self._down[start])
