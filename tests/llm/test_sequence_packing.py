from __future__ import annotations

import random
import zlib
from collections import Counter

import numpy as np
import pytest
from tokenizers import Tokenizer

from lendscope.llm.bin_completion import complete_bins
from lendscope.llm.sequence_packing import ByteTokens, pack_documents, tokenizer_path


def fewest_bins(items: list[int], capacity: int) -> int:
    """The optimum, by trying every assignment."""
    best = len(items)

    def place(at: int, bins: list[int]) -> None:
        nonlocal best
        if len(bins) >= best:
            return
        if at == len(items):
            best = len(bins)
            return
        for k in {size: k for k, size in enumerate(bins) if size + items[at] <= capacity}.values():
            bins[k] += items[at]
            place(at + 1, bins)
            bins[k] -= items[at]
        place(at + 1, [*bins, items[at]])

    place(0, [])
    return best


def test_bins_hold_every_item_once_and_are_nearly_always_fewest():
    draw, extra = random.Random(3), 0
    for _ in range(200):
        items = sorted((draw.randrange(5, 60) for _ in range(draw.randrange(12))), reverse=True)
        plan = complete_bins(Counter(items), 100)
        packed = Counter()
        for filling, times in plan:
            assert sum(filling) <= 100
            packed.update({length: times * count for length, count in Counter(filling).items()})
        assert packed == Counter(items)
        extra += sum(times for _, times in plan) - fewest_bins(items, 100)
    assert extra <= 2


def test_large_histogram_comes_within_a_thousandth_of_the_bound():
    lengths = np.minimum(np.random.default_rng(1).lognormal(6.3, 0.9, 50_000).astype(int) + 1, 2048)
    plan = complete_bins(Counter(lengths.tolist()), 2048)
    assert sum(times for _, times in plan) <= 1.001 * lengths.sum() / 2048 + 1


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(tokenizer_path())


def test_ids_equal_those_of_the_tokenizer_file(tokenizer):
    draw, tokens = random.Random(5), ByteTokens(tokenizer_path())
    parts = [" ", " ", "a", "b't", "'s", "é", "\n", "\t", "日", "𝄞", "\x00", "​", ".", "1", "the", "\x85", "<|endoftext|>", "Ġ"]
    texts = ["".join(draw.choice(parts) for _ in range(draw.randrange(14))) for _ in range(3000)] + ["x" + " " * 5000 + "y", "ab" * 20_000]
    for text in texts:
        assert tokens.encode(text) == np.array(tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()


def test_pieces_fill_sequences_without_gaps(tokenizer, odd_docs, odd_rows, no_docs):
    found = pack_documents(odd_docs, capacity=64).collect()
    sequences: dict[int, list] = {}
    for row in found:
        sequences.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for places in sequences.values():
        places.sort()
        ends = np.cumsum([length for _, length in places])
        assert [offset for offset, _ in places] == [0, *ends[:-1].tolist()] and ends[-1] <= 64
    expected = []
    for doc_id, text, *_ in odd_rows:
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], dtype="<u4")
        first = (len(ids) - 1) % 64 + 1
        edges = [0, *range(first, len(ids) + 1, 64)]
        expected += [(doc_id, k, low, high - low, zlib.crc32(ids[low:high].tobytes())) for k, (low, high) in enumerate(zip(edges, edges[1:]))]
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in found) == Counter(expected)
    assert pack_documents(no_docs).count() == 0
