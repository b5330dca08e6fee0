"""Periodic runs and the transform behind them, each against a plain version."""

import random

import numpy as np

from skyfence.llm.number_transform import PRIME, squared_differences
from skyfence.llm.periodic_runs import LEAST_LENGTH, collapse_runs, find_runs

from .corpus import documents, texts, words


def plain_runs(items):
    found = {}
    for period in range(1, len(items) // 2 + 1):
        start = 0
        while start < len(items) - period:
            stop = start
            while stop < len(items) - period and items[stop] == items[stop + period]:
                stop += 1
            length = stop - start + period
            if length >= max(LEAST_LENGTH, 2 * period):
                found.setdefault((start, length), period)
            start = stop + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def test_squared_differences_are_exact():
    rng = np.random.default_rng(0)
    blocks, windows = (rng.integers(0, PRIME, (3, n)).astype(np.uint64) for n in (4, 16))
    found = squared_differences(blocks, windows)
    for row in range(3):
        for offset in range(13):
            plain = sum((int(a) - int(b)) ** 2 for a, b in zip(blocks[row], windows[row, offset : offset + 4], strict=True))
            assert found[row, offset] == plain % PRIME


def test_every_repeat_of_a_block_gives_zero():
    rng = np.random.default_rng(1)
    windows = rng.integers(0, PRIME, (385, 512)).astype(np.uint64)
    blocks = np.stack([windows[offset, offset : offset + 128] for offset in range(385)])
    row, offset = np.nonzero(squared_differences(blocks, windows) == 0)
    assert np.array_equal(row, np.arange(385)) and np.array_equal(offset, row)


def test_long_periods():
    rng = random.Random(3)
    for period in (100, 167, 334, 900):
        items = [rng.randrange(500) for _ in range(385 + period)]
        items += [items[385 + i % period] for i in range(4 * period)]
        assert [tuple(r) for r in find_runs(np.array(items))] == plain_runs(items)


def test_runs_match_plain_search():
    rng = random.Random(1)
    for _ in range(600):
        size, kinds = rng.choice([0, 1, 13, 40, 90, 200]), rng.choice([1, 2, 3, 30])
        items = [rng.randrange(kinds) for _ in range(size)]
        for _ in range(rng.randrange(4) if size > 14 else 0):
            start = rng.randrange(size - 12)
            period = rng.randrange(1, max(2, (size - start) // 2))
            for i in range(start + period, rng.randrange(start, size + 1)):
                items[i] = items[i - period]
        assert [tuple(r) for r in find_runs(np.array(items, int))] == plain_runs(items), items


def test_sequence_without_cubes():
    # Each half of this sequence is the other one's opposite; it is full of short squares but has no cube.
    items = [bin(i).count("1") % 2 for i in range(2048)]
    assert [tuple(r) for r in find_runs(np.array(items))] == plain_runs(items)


def test_texts_keep_one_round_of_each_run(spark):
    rows = texts() + ["a b c " * 9 + "d", "x y\n" * 6, "one two three four five six " * 2 + "one", "é  " * 20, "a b " * 3000]
    found = {r.doc_id: r for r in collapse_runs(documents(spark, rows)).collect()}
    assert len(found) == len(rows)
    for doc_id, text in enumerate(rows, 3):
        items = words(text)
        runs = plain_runs(items) if len(items) < 8000 else []
        assert [tuple(r) for r in found[doc_id].runs] == runs
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert found[doc_id].text == " ".join(w for i, w in enumerate(items) if i not in dropped)


def test_no_documents(spark):
    assert collapse_runs(documents(spark, [])).count() == 0
