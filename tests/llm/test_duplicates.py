"""Near-duplicate components, repeated text and components, each against a plain version."""

import hashlib
import random
import re

import pytest

from skyfence.llm.components import connected_components
from skyfence.llm.near_duplicates import near_duplicate_components
from skyfence.llm.repeated_text import LENGTH, remove_repeated_text

from .corpus import documents, lower, texts, words


def roots(nodes, links):
    parent = {n: n for n in nodes}

    def find(n):
        while parent[n] != n:
            n = parent[n]
        return n

    for a, b in links:
        a, b = find(a), find(b)
        parent[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_components_match_union_find(spark):
    rng = random.Random(3)
    links = [(rng.randrange(60), rng.randrange(60)) for _ in range(45)] + [(7, k) for k in range(100, 160)] + [(k, k + 1) for k in range(200, 230)]
    found = connected_components(spark.createDataFrame([*links, (5, None), (9, 9)], "a long, b long")).collect()
    expected = roots({n for link in links for n in link}, links)
    assert {r.node: r.component for r in found} == {n: c for n, c in expected.items() if n != c}


@pytest.mark.parametrize("length", [2, 5])
def test_near_duplicates_match_all_pairs(spark, length):
    rows = texts()
    found = {r.doc_id: r for r in near_duplicate_components(documents(spark), shingle_words=length).collect()}
    sets = {}
    for i, text in enumerate(rows):
        own = words(lower(text))
        size = min(length, len(own))
        sets[i + 3] = {tuple(own[k : k + size]) for k in range(len(own) - size + 1)} if own else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    assert {d: r.component_id for d, r in found.items()} == roots(sets, links)
    assert {d: r.n_shingles for d, r in found.items()} == {d: len(s) for d, s in sets.items()}


def test_repeated_text_matches_every_string(spark):
    found = {r.doc_id: r for r in remove_repeated_text(documents(spark)).collect()}
    first: dict[bytes, int] = {}
    for i, text in enumerate(texts()):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for k in range(len(data) - LENGTH + 1):
            if first.setdefault(data[k : k + LENGTH], i) < i:
                gone[k : k + LENGTH] = b"\1" * LENGTH
        row = found[i + 3]
        assert [(r.start, r.end) for r in row.removed] == [m.span() for m in re.finditer(b"\1+", bytes(gone))]
        left = bytes(b for b, g in zip(data, gone, strict=True) if not g)
        assert hashlib.sha256(row.kept).digest() == hashlib.sha256(left).digest() and row.n_bytes == len(data)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert near_duplicate_components(none).count() == remove_repeated_text(none).count() == 0
