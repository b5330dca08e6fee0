"""Hard negatives against a plain search over all pairs."""

import random

import pytest

from skyfence.llm import hard_negatives
from skyfence.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, label int, vector array<double>, score double, rank int"


def vectors(seed=4, count=400, size=10):
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        center = rng.choice([-6, 2, 9])
        rows.append((i * 3, rng.randrange(4), [float(rng.randint(-9, 9) + center) for _ in range(size)]))
    rows += [(5000 + i, rng.randrange(4), rows[7][2]) for i in range(60)]
    rows += [(9000, None, rows[0][2]), (9001, 1, None), (9002, 1, [float("nan")] * size), (9003, 1, [float("inf")] * size), (9004, 1, [None] * size)]
    rows += [(9005, 1, [0.0] * size)]
    return [(*r, 0.5, 1) for r in rows]


def plain(rows, anchors):
    rows = [r for r in rows if r[1] is not None and r[2] and all(x is not None and abs(x) < 1e9 for x in r[2])]
    found = set()
    for a in (r for r in rows if r[0] in anchors):
        scored = sorted((-int(sum(x * y for x, y in zip(a[2], r[2], strict=True))), r[0], r[1]) for r in rows if r[0] != a[0])
        for p, positive, _ in [s for s in scored if s[2] == a[1]][:5]:
            negatives = [s for s in scored if s[2] != a[1] and 30 * -p <= 100 * -s[0] <= 90 * -p][:10]
            found |= {(a[0], positive, rank, n[1], -p, -n[0]) for rank, n in enumerate(negatives, 1)}
    return found


@pytest.mark.parametrize("block_values", [1 << 21, 70])
def test_negatives_match_plain_search(spark, monkeypatch, block_values):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", block_values)
    rows = vectors()
    frame = spark.createDataFrame(rows, SCHEMA).repartition(3)
    anchors = {*range(0, 1200, 60), 5007, 9000, 9001, 9005}
    found = mine_hard_negatives(frame, frame.where(frame.vec_id.isin(*anchors))).collect()
    assert {tuple(r) for r in found} == plain(rows, anchors) and len(found) == len(plain(rows, anchors)) > 500


def test_no_vectors(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert mine_hard_negatives(empty, empty).count() == 0
