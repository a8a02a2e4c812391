"""A table of distinct text chunks with their token ids, filled as a task meets new chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from itertools import chain

# Chunks kept at once; the table starts anew beyond it, which costs time but changes no result.
MOST_CHUNKS = 400_000
LONGEST_KEPT = 64


class ChunkTable(dict):
    """Maps each chunk to what ``encode`` gives for it; every distinct chunk is encoded once."""

    def __init__(self, encode: Callable[[list[str]], Iterable]):
        super().__init__()
        self._encode = encode
        self._long: list[str] = []

    def cover(self, texts: list[list[str]]) -> None:
        """Encode the chunks of these texts that the table lacks, and forget long ones of earlier texts."""
        for chunk in self._long:
            self.pop(chunk, None)
        found = set(chain.from_iterable(texts))
        missing = list(found - self.keys())
        if len(self) + len(missing) > MOST_CHUNKS:
            self.clear()
            missing = list(found)
        self.update(zip(missing, self._encode(missing)))
        self._long = [chunk for chunk in missing if len(chunk) > LONGEST_KEPT]
