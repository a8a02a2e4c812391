"""Tokens of a text column with the features that tell secrets from other tokens, computed on whole arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

from lendscope.llm.text_arrays import SpanHashes, text_bytes

# Last parts of names that announce a secret.
CREDENTIAL_NAMES = ["password", "passwd", "pwd", "pass", "passphrase", "secret", "token", "key", "apikey", "credential", "credentials", "auth"]
# Names may stand up to so many tokens before the value.
REACH = 4

_LOWER, _UPPER, _DIGIT, _JOINT, _FOREIGN, _SYMBOL, _SPACE = range(7)
_LENGTHS = np.digitize(np.arange(65), [3, 6, 8, 12, 16, 24, 40])
_WORDS = 1 << 12
_SHAPES = 32 * 8
# Number of values of each feature, in the order in which ``token_features`` lists them.
_SIZES = [_SHAPES * 4, _SHAPES * 8, _WORDS, _WORDS, _WORDS, _WORDS, _SHAPES * 2 * (REACH + 1), _SHAPES * 4, 4]
N_SLOTS, N_FEATURES = len(_SIZES), sum(_SIZES)


def _classes() -> np.ndarray:
    table = np.full(256, _SYMBOL, dtype=np.uint8)
    for kind, characters in [(_LOWER, "abcdefghijklmnopqrstuvwxyz"), (_UPPER, "ABCDEFGHIJKLMNOPQRSTUVWXYZ"), (_DIGIT, "0123456789"), (_JOINT, "+/_.-"), (_SPACE, " \t\n\v\f\r")]:
        table[list(characters.encode())] = kind
    table[128:] = _FOREIGN
    return table


_CLASS = _classes()
_IN_LOWER_CASE = np.arange(256, dtype=np.uint8)
_IN_LOWER_CASE[65:91] += 32


class Tokens(NamedTuple):
    """Tokens of a text column: row, first byte, byte after the last, and feature numbers."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray
    features: np.ndarray


def _name_hashes() -> np.ndarray:
    data, offsets = text_bytes(pa.array(CREDENTIAL_NAMES))
    return SpanHashes(data).of(offsets[:-1], offsets[1:])


def token_features(data: np.ndarray, offsets: np.ndarray) -> Tokens:
    """Runs of letters, digits and ``+/_.-``, and runs of other marks, each with its features.

    Features are the mix of characters, length, share of digits and changes between kinds
    of characters; the token and its neighbours in lower case; whether a name such as
    "password" stands shortly before; and how much of the text assigns values.
    """
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Tokens(none, none, none, np.zeros((0, N_SLOTS), dtype=np.int32))
    kind = _CLASS[data]
    group = np.where(kind < _SYMBOL, 0, kind)
    edge = np.ones(len(data) + 1, dtype=bool)
    edge[1:-1] = group[1:] != group[:-1]
    edge[offsets] = True
    cuts = np.flatnonzero(edge)
    solid = group[cuts[:-1]] != _SPACE
    start, end = cuts[:-1][solid], cuts[1:][solid]
    if not len(start):
        return Tokens(start, start, start, np.zeros((0, N_SLOTS), dtype=np.int32))
    doc = np.searchsorted(offsets, start, side="right") - 1

    def count(chosen: np.ndarray) -> np.ndarray:
        # Only white space stands between tokens, so nothing else is counted.
        return np.add.reduceat(chosen, start, dtype=np.int32)

    def earlier(values: np.ndarray, steps: int) -> np.ndarray:
        """The value of the token so many steps before, or after if negative; 0 outside the text."""
        moved = np.roll(values, steps)
        moved[np.roll(doc, steps) != doc] = 0
        edge_rows = slice(0, steps) if steps > 0 else slice(steps, None)
        moved[edge_rows] = 0
        return moved

    length = end - start
    counts = [count(kind == k) for k in range(_SYMBOL)]
    mixed = sum((c > 0).astype(np.int64) << k for k, c in enumerate(counts))
    shape = mixed * 8 + _LENGTHS[np.minimum(length, 64)]
    digits = np.minimum(4 * counts[_DIGIT] // length, 3)
    change = np.zeros(len(data), dtype=bool)
    change[1:] = (kind[1:] != kind[:-1]) & (kind[1:] != _SPACE)
    change[start] = False
    changes = np.minimum(10 * count(change) // length, 7)

    hashes = SpanHashes(_IN_LOWER_CASE[data])
    word = (hashes.of(start, end) % np.uint64(_WORDS - 1)).astype(np.int64) + 1
    joint = np.maximum.accumulate(np.where(kind == _JOINT, np.arange(1, len(data) + 1), 0))[end - 1]
    tail = np.where((joint > start) & (joint < end), joint, start)
    named = np.isin(hashes.of(tail, end), _name_hashes())
    gives = count((data == ord("=")) | (data == ord(":"))) > 0
    symbol = group[start] == _SYMBOL
    assigned = earlier(gives, 1) | (earlier(gives, 2) & earlier(symbol, 1))
    distance = np.zeros(len(start), dtype=np.int64)
    for steps in range(REACH, 0, -1):
        distance[earlier(named, steps)] = steps

    texts = np.maximum(np.bincount(doc, minlength=len(offsets) - 1), 1)
    share = np.digitize(np.bincount(doc, weights=gives, minlength=len(offsets) - 1) / texts, [0.01, 0.05, 0.15])[doc]
    values = [
        shape * 4 + digits, shape * 8 + changes, word, earlier(word, 1), earlier(word, 2), earlier(word, -1),
        (shape * 2 + assigned) * (REACH + 1) + distance, shape * 4 + share, 2 * assigned + (distance > 0),
    ]
    bases = np.cumsum([0, *_SIZES[:-1]])
    return Tokens(doc, start, end, np.stack([base + value for base, value in zip(bases, values)], axis=1).astype(np.int32))
