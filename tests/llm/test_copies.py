"""Exact copies against brute force on small texts made up for the test."""

import hashlib
from collections import defaultdict

import pytest

from retailstar.llm.copies import directory, find_copies

TEXTS = [None, "", " \t", "a b", "ab", "a\nb ", "A b", "a b", "ab ", "long " * 5000, "long" * 5000, *["same text"] * 30, *(f"t {i}" for i in range(40)), *(f"t{i} " for i in range(0, 40, 3))]


@pytest.mark.parametrize("key_bits,capacity", [(64, 1_000_000), (64, 5), (3, 2)])
def test_copies(spark, key_bits, capacity):
    rows = [(i, t, i, "x") for i, t in enumerate(TEXTS)] + [(None, "ab", 0, "x")]
    groups = defaultdict(list)
    for i, text, *_ in rows:
        text = text or ""
        groups["".join(c for c in text if c not in " \t\n\x0b\x0c\r")].append((-len(text), i is not None, i or 0, i))
    want = [(i, min(group)[3], len(group), hashlib.sha256(text.encode()).hexdigest()) for text, group in groups.items() for *_, i in group]
    docs = spark.createDataFrame(rows, "doc_id long, text string, key long, plain string")
    found = find_copies(docs, capacity=capacity, key_bits=key_bits)
    assert sorted(map(tuple, found.collect()), key=repr) == sorted(want, key=repr)
    assert find_copies(docs.limit(0)).count() == 0


def test_overfull_buckets_split(spark):
    crowded = [i << 50 for i in range(64)]  # all begin with the same bits
    entries = spark.createDataFrame([(k,) for k in [*crowded, -1, 1 << 62]], "key long")
    slots, depth = directory(entries, 10)
    rows = {r.slot: r.bucket for r in slots.collect()}
    sizes = defaultdict(int)
    for (key,) in entries.collect():
        sizes[rows[(key % (1 << 64)) >> (64 - depth)]] += 1
    assert depth > 3 and max(sizes.values()) <= 10 and sum(sizes.values()) == 66
    assert len(set(rows.values())) < len(rows)  # a bucket that didn't split has several slots
