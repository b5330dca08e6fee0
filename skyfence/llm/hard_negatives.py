"""Hard negatives: rows of another label that score close below an anchor's best matches.

Each vector is summarised by the mean and the deviation of its segments. The
score of two vectors lies within their means' product plus or minus their
deviations' product, summed over segments and times the segment length. Anchors
meet the other vectors in tiles; longer segments are split into shorter ones as
long as a tile has a pair that could still be wanted, and only then are scores
computed. What is wanted tightens as tasks find good matches.

Anchors are taken in blocks of a fixed size, each sent whole to every task, and
all vectors are read once for each block. A task returns at most the wanted
number of rows for each anchor or positive.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skyfence.llm.staging import staged
from skyfence.operators.ranking import global_row_number

SEGMENTS = (1, 4, 16)
BLOCK_VALUES = 1 << 21
_TILE_ANCHORS, _TILE_ROWS = 256, 2048
_FOUND = "anchor_id long, positive_id long, positive_score long, other_id long, score long"


@dataclass(frozen=True)
class Vectors:
    """Vectors of whole numbers with their ids and labels; ``summaries`` has means and deviations for each number of segments."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray
    summaries: tuple[tuple[np.ndarray, np.ndarray], ...]

    @classmethod
    def of(cls, ids: pa.Array, labels: pa.Array, vectors: pa.Array) -> Vectors:
        flat = np.asarray(vectors.flatten(), np.float64)
        values = flat.reshape(len(ids), -1) if len(ids) else np.empty((0, 0))
        return cls(np.asarray(ids), np.asarray(labels), values, tuple(_summary(values, n) for n in SEGMENTS))

    def part(self, rows: slice) -> Vectors:
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows], tuple((m[rows], d[rows]) for m, d in self.summaries))


def _summary(values: np.ndarray, segments: int) -> tuple[np.ndarray, np.ndarray]:
    """Mean and deviation of each segment, both times the root of its length, so that products of two add up to scores."""
    parts = [p for p in np.array_split(values, segments, axis=1) if p.shape[1]]
    if not parts:
        return np.zeros((len(values), 1)), np.zeros((len(values), 1))
    root = np.sqrt([p.shape[1] for p in parts])
    return np.column_stack([p.mean(axis=1) for p in parts]) * root, np.column_stack([p.std(axis=1) for p in parts]) * root


@dataclass(frozen=True)
class Wanted:
    """For each request: its anchor's place in the block, the positive it is for, and the range its scores lie in."""

    anchor: np.ndarray
    positive_id: np.ndarray
    positive_score: np.ndarray
    low: np.ndarray
    high: np.ndarray


def _best(request: np.ndarray, score: np.ndarray, other: np.ndarray, count: int) -> np.ndarray:
    """Places of the ``count`` best rows of each request: highest score, then smallest id."""
    order = np.lexsort((other, -score, request))
    first = np.searchsorted(request[order], request[order])
    return order[np.arange(len(order)) - first < count]


def _search(block: Vectors, wanted: Wanted, same_label: bool, count: int) -> Callable:
    """A function over Arrow batches of vectors that finds each request's best ``count`` rows among them."""

    def tile(found: list, lows: np.ndarray, anchors: slice, requests: np.ndarray, rows: Vectors) -> list:
        own = block.part(anchors)
        open_ = (own.labels[:, None] == rows.labels) == same_label
        if same_label:
            open_ &= own.ids[:, None] != rows.ids
        place = wanted.anchor[requests] - anchors.start
        low, high = np.full(len(own.ids), np.inf), np.full(len(own.ids), -np.inf)
        np.minimum.at(low, place, lows[requests])
        np.maximum.at(high, place, wanted.high[requests])
        for (mean, spread), (means, spreads) in zip(own.summaries, rows.summaries, strict=True):
            middle, reach = mean @ means.T, spread @ spreads.T
            reach += 1e-9 * (np.abs(middle) + reach) + 1e-6  # rounding
            open_ &= (middle + reach >= low[:, None]) & (middle - reach <= high[:, None])
            if not open_.any():
                return found
        scores = np.where(open_, own.values @ rows.values.T, np.nan)[place]
        scores[~((scores >= lows[requests][:, None]) & (scores <= wanted.high[requests][:, None]))] = -np.inf
        if scores.shape[1] > count:
            enough = np.partition(scores, -count, axis=1)[:, -count]
            lows[requests] = np.maximum(lows[requests], enough)
            scores[scores < lows[requests][:, None]] = -np.inf
        request, row = np.nonzero(scores > -np.inf)
        new = requests[request], scores[request, row], rows.ids[row]
        merged = [np.concatenate(x) for x in zip(found, new, strict=True)]
        kept = _best(*merged, count)
        return [x[kept] for x in merged]

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tiles = [slice(i, min(i + _TILE_ANCHORS, len(block.ids))) for i in range(0, len(block.ids), _TILE_ANCHORS)]
        members = [np.flatnonzero((wanted.anchor >= t.start) & (wanted.anchor < t.stop)) for t in tiles]
        found = [[np.empty(0, int), np.empty(0), np.empty(0, int)] for _ in tiles]
        lows = wanted.low.astype(np.float64).copy()
        for batch in batches:
            rows = Vectors.of(*batch.columns)
            for at in range(0, len(rows.ids), _TILE_ROWS):
                part = rows.part(slice(at, at + _TILE_ROWS))
                for i, anchors in enumerate(tiles):
                    if len(members[i]):
                        found[i] = tile(found[i], lows, anchors, members[i], part)
        for request, score, other in found:
            columns = [block.ids[wanted.anchor[request]], wanted.positive_id[request], wanted.positive_score[request], other, score.astype(np.int64)]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["anchor_id", "positive_id", "positive_score", "other_id", "score"])

    return run


def _ranked(found: DataFrame, keys: list[str], count: int) -> DataFrame:
    best_first = Window.partitionBy(*keys).orderBy(F.col("score").desc(), "other_id")
    return found.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= count)


def usable_vectors(vectors: DataFrame) -> DataFrame:
    """Rows with an id, a label and a vector without null, NaN or infinite components, their vectors as doubles."""
    vector = F.col("vector").cast("array<double>")
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"), vector.alias("vector")
    )


def mine_hard_negatives(
    vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10, least_percent: int = 30, most_percent: int = 90
) -> DataFrame:
    """For each anchor and each of its best ``positives``, the best ``negatives`` within a share of the positive's score.

    ``vectors`` has ``vec_id``, ``label`` and ``vector``: as many whole numbers
    in every row, small enough for scores below 2**53. Scores are inner products;
    ties go to the smaller id. ``anchors`` has the ``vec_id`` of the rows to
    search for. Positives are other rows of the anchor's label, negatives rows of
    other labels whose score is ``least_percent`` to ``most_percent`` of the
    positive's. Rows with a null, NaN or infinity anywhere take no part. Ids must
    be unique. Returns ``anchor_id``, ``positive_id``, ``rank`` from 1,
    ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    rows = staged(usable_vectors(vectors), "vectors")
    context = vectors.sparkSession.sparkContext
    size = rows.select(F.size("vector")).first()
    block_rows = max(1, BLOCK_VALUES // max(1, size[0] if size else 1))
    chosen = rows.join(anchors.select("vec_id").distinct(), "vec_id", "left_semi")
    numbered = global_row_number(chosen, ["vec_id"]).withColumn("block", F.floor((F.col("row_number") - 1) / block_rows))
    numbered = staged(numbered.select("vec_id", "label", "vector", "block"), "anchors")
    results = []
    for number in range(-(-numbered.count() // block_rows)):
        table = numbered.where(F.col("block") == number).drop("block").toArrow().combine_chunks()
        block = Vectors.of(*(c.chunk(0) for c in table.columns))
        count = len(block.ids)
        every = Wanted(np.arange(count), np.full(count, -1), np.zeros(count, int), np.full(count, -np.inf), np.full(count, np.inf))
        shared = context.broadcast((block, every))
        found = rows.mapInArrow(_with(shared, True, positives), _FOUND)
        best = staged(_ranked(found, ["anchor_id"], positives).select("anchor_id", "other_id", "score"), "positives").toArrow()
        score = best["score"].to_numpy()
        order = np.argsort(block.ids)
        place = order[np.searchsorted(block.ids[order], best["anchor_id"].to_numpy())]
        limits = (-(-score * least_percent // 100), score * most_percent // 100)
        shared = context.broadcast((block, Wanted(place, best["other_id"].to_numpy(), score, *limits)))
        found = rows.mapInArrow(_with(shared, False, negatives), _FOUND)
        results.append(staged(_ranked(found, ["anchor_id", "positive_id"], negatives), "negatives"))
    empty = vectors.sparkSession.createDataFrame([], f"{_FOUND}, rank int")
    return reduce(DataFrame.unionByName, results, empty).select(
        "anchor_id", "positive_id", "rank", F.col("other_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def _with(shared, same_label: bool, count: int) -> Callable:
    """The search of a task, which unpacks the anchors sent to it."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from _search(*shared.value, same_label, count)(batches)

    return run
