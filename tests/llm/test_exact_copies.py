"""Exact copies against plain grouping, also where keys collide and buckets overflow."""

import hashlib

import pytest
from pyspark.sql import functions as F

from skyfence.llm.exact_copies import bucket_directory, exact_copies, write_index

from .corpus import documents, lower, texts


@pytest.mark.parametrize("key_of", [F.xxhash64, lambda text: F.length(text) % 3])
@pytest.mark.parametrize("bucket_entries", [1 << 20, 4])
def test_copies_match_plain_grouping(spark, key_of, bucket_entries):
    rows = texts() + ["Copy é"] * 40 + ["copy É", "COPY é"]
    groups = {}
    for doc_id, text in enumerate(rows, 3):
        groups.setdefault(lower(text), []).append(doc_id)
    found = exact_copies(documents(spark, rows), bucket_entries, key_of).collect()
    expected = {
        (doc_id, max(ids), len(ids), doc_id == max(ids), hashlib.sha256(text.encode()).hexdigest()) for text, ids in groups.items() for doc_id in ids
    }
    assert {tuple(r) for r in found} == expected and len(found) == len(rows)


def test_no_documents(spark):
    assert exact_copies(documents(spark, [])).count() == 0


def test_repeated_and_missing_ids(spark):
    rows = spark.createDataFrame([(1, "a"), (1, "a"), (None, "A"), (None, "b")], "doc_id long, text string")
    found = [(r.doc_id, r.keep_id, r.group_size, r.kept) for r in exact_copies(rows).collect()]
    assert sorted(found, key=str) == [(1, 1, 3, True), (1, 1, 3, True), (None, 1, 3, False), (None, None, 1, False)]


def test_directory_splits_overfull_buckets_only(spark):
    # Keys that start with a 1 bit are few; the others differ in their next bits.
    keys = [(-1 - i,) for i in range(3)] + [((i % 16) << 59,) for i in range(64)]
    slots = bucket_directory(spark.createDataFrame(keys, "key long"), 8).collect()
    held = {}
    for key, in keys:
        slot = next(s for s in slots if s.slot == (key % (1 << 64)) >> (64 - s.slot_bits))
        assert slot.bucket == (key % (1 << 64)) >> (64 - slot.depth)
        held[slot.depth, slot.bucket] = held.get((slot.depth, slot.bucket), 0) + 1
    assert held[1, 1] == 3 and set(held.values()) == {3, 8} and {depth for depth, _ in held} == {1, 4}


def test_index_holds_one_entry_per_text(spark, tmp_path):
    index = write_index(documents(spark, ["a", "A", "b"]), str(tmp_path / "index"))
    assert sorted((r.keep_id, r.group_size, r.chained) for r in index.collect()) == [(4, 2, 1), (5, 1, 1)]
