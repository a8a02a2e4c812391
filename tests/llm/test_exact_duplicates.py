from __future__ import annotations

import hashlib
import random

from lendscope.llm.exact_duplicates import LiveDigests, drop_duplicates, live_groups, mark_duplicates, without_digests


def test_index_follows_a_plain_dictionary():
    """Random insertions and deletions from a small start, so that the filter overflows and grows."""
    draw, index, plain = random.Random(3), LiveDigests(buckets=2), {}
    digests = [hashlib.sha256(str(n).encode()).digest() for n in range(3000)]
    for step in range(12_000):
        digest = draw.choice(digests)
        if draw.random() < 0.6:
            index.put(digest, (step,))
            plain[digest] = (step,)
        else:
            assert index.remove(digest) == (plain.pop(digest, None) is not None)
    assert dict(index.items()) == plain and index.size == len(plain)
    assert all(index.get(digest) == plain.get(digest) for digest in digests)


def test_largest_id_of_equal_texts_stays(odd_docs, odd_rows):
    groups: dict[str, list] = {}
    for row in odd_rows:
        groups.setdefault(row[1] or "", []).append(row[0])
    found = mark_duplicates(odd_docs).collect()
    assert len(found) == len(odd_rows)
    by_digest = {hashlib.sha256(text.encode()).hexdigest(): ids for text, ids in groups.items()}
    for row in found:
        ids = by_digest[row.text_sha256]
        keep = max((i for i in ids if i is not None), default=None)
        assert (row.keep_id, row.group_size, row.kept) == (keep, len(ids), row.doc_id == keep)


def test_one_row_per_text_stays_with_all_columns(odd_docs, odd_rows, no_docs):
    kept = drop_duplicates(odd_docs)
    assert kept.schema == odd_docs.schema
    texts = [row.text or "" for row in kept.collect()]
    assert sorted(texts) == sorted({row[1] or "" for row in odd_rows})
    assert drop_duplicates(no_docs).count() == 0 and mark_duplicates(no_docs).count() == 0


def test_removed_digests_leave_the_index(spark):
    docs = spark.createDataFrame([(1, "a"), (2, "b"), (3, "a")], "doc_id long, text string")
    groups = live_groups(docs)
    gone = groups.filter("keep_id = 3").select("digest")
    assert [(row.keep_id, row.group_size) for row in without_digests(groups, gone).collect()] == [(2, 1)]
