"""Stretches of a text in which the same words come round again and again, and texts with one round of each.

A run is a stretch with a smallest period q, at least two periods and
``LEAST_LENGTH`` words long, that no neighbouring word extends. For each power
of two L, words are cut into blocks of L, and an exact convolution finds the
distances, up to 4L, at which a block comes again without a mismatch. A run with
such a period holds a whole block and its next round, so none is missed. The
distances found are the periods tried, and each is followed word by word to
where it ends. Blocks with a word that does not come again soon enough are
passed over.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skyfence.llm.number_transform import PRIME, squared_differences
from skyfence.llm.text_arrays import Texts, byte_codes, text_slices, words

LEAST_LENGTH = 12
SCHEMA = "doc_id long, runs array<struct<start:long,length:long,period:long>>, text string"
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_CODES = byte_codes(b" \t\n\x0b\x0c\r", fold_case=False)
_CHUNK = 1 << 20


def _repeated_blocks(codes: np.ndarray, gap: np.ndarray, size: int, least: int, most: int) -> tuple[np.ndarray, np.ndarray]:
    """Starts of aligned blocks of ``size`` words, and the distances from ``least`` to ``most`` at which each comes again."""
    whole = len(codes) // size
    hopeful = np.flatnonzero(gap[: whole * size].reshape(-1, size).max(axis=1) <= most) * size
    padded = np.concatenate([codes, np.zeros(5 * size + least, np.uint64)])
    starts, distances = [], []
    for part in np.array_split(hopeful, len(hopeful) * 4 * size // _CHUNK + 1):
        if len(part):
            blocks = padded[part[:, None] + np.arange(size)]
            windows = padded[part[:, None] + np.arange(least, least + 4 * size)]
            row, offset = np.nonzero(squared_differences(blocks, windows)[:, : most - least + 1] == 0)
            starts.append(part[row])
            distances.append(offset + least)
    return (np.concatenate(starts), np.concatenate(distances)) if starts else (np.empty(0, int), np.empty(0, int))


def _chains(starts: np.ndarray, distances: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Neighbouring blocks that come again at one distance, joined: first word, end, distance."""
    order = np.lexsort((starts, distances))
    starts, distances = starts[order], distances[order]
    new = np.ones(len(starts), bool)
    new[1:] = (np.diff(distances) != 0) | (np.diff(starts) != size)
    first = np.flatnonzero(new)
    last = np.flatnonzero(np.append(new, True)[1:])
    return starts[first], starts[last] + size, distances[first]


def _followed(ids: np.ndarray, begins: np.ndarray, ends: np.ndarray, periods: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) within stretches: the words between two that differ from the word one period on."""
    found = [np.empty((0, 3), int)]
    begins = begins - 1  # a place of its own before each stretch, where nothing is equal
    sizes = ends - begins
    for part in np.array_split(np.arange(len(begins)), int(sizes.sum()) // _CHUNK + 1):
        if len(part):
            before = np.cumsum(sizes[part]) - sizes[part]
            owner = np.repeat(np.arange(len(part)), sizes[part])
            at, period = np.arange(len(owner)) - before[owner] + begins[part][owner], periods[part][owner]
            equal = np.zeros(len(owner) + 2, bool)
            equal[1:-1] = (at + period < len(ids)) & (ids[at] == ids[np.minimum(at + period, len(ids) - 1)])
            equal[before + 1] = False
            edges = np.flatnonzero(np.diff(equal))
            first, stop = edges[::2], edges[1::2]
            start, period = at[first], period[first]
            found.append(np.column_stack([start, start + stop - first + period, period])[stop - first >= period])
    return np.concatenate(found)


def find_runs(ids: np.ndarray, least_length: int = LEAST_LENGTH) -> np.ndarray:
    """All runs of a sequence of numbered words, as rows of start, length and period, by start, then period."""
    count = len(ids)
    runs = np.empty((0, 3), int)
    order = np.argsort(ids, kind="stable")
    gap = np.full(count, count, int)
    again = ids[order[1:]] == ids[order[:-1]]
    gap[order[:-1][again]] = np.diff(order)[again]
    codes = (ids.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(PRIME - 1) + np.uint64(1)  # 0 follows the last
    size = 2
    while size == 2 or 4 * size <= count:
        least, most = (1, 7) if size == 2 else (2 * size, 4 * size - 1)
        begins, ends, periods = _chains(*_repeated_blocks(codes, gap, size, least, most), size)
        if len(begins):
            # Within a run of a period up to the block's size, a longer period is a multiple and gives the same run.
            reach = np.zeros(count + 1, int)
            short = runs[runs[:, 2] <= size]
            np.maximum.at(reach, short[:, 0], short[:, 1])
            open_ = np.maximum.accumulate(reach)[begins] < ends + periods
            begins, ends, periods = begins[open_], ends[open_], periods[open_]
            runs = np.concatenate([runs, _followed(ids, np.maximum(begins - size, 0), np.minimum(ends + size, count), periods)])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            runs = runs[np.append(True, np.any(np.diff(runs[:, :2], axis=0) != 0, axis=1))] if len(runs) else runs
        size *= 2
    runs = np.column_stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]])
    runs = runs[runs[:, 1] >= least_length]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _collapsed(texts: Texts) -> tuple[pa.Array, pa.Array]:
    """The runs of each text, and what is left of it when each run keeps one round, its words joined by single spaces."""
    found = words(texts, _CODES)
    count, documents = np.diff(found.offsets), len(texts.offsets) - 1
    # Between two texts stands a word of its own, so that no run crosses.
    place = np.arange(len(found.hashes)) + np.repeat(np.arange(documents), count)
    ids = np.arange(len(found.hashes), len(found.hashes) * 2 + documents)
    ids[place] = np.unique(found.hashes, return_inverse=True)[1]
    runs = find_runs(ids)
    owner = np.searchsorted(found.offsets[1:] + np.arange(1, documents + 1), runs[:, 0], "right")
    offsets = np.searchsorted(owner, np.arange(documents + 1))
    fields = [pa.array(column) for column in (runs[:, 0] - found.offsets[owner] - owner, runs[:, 1], runs[:, 2])]

    covered = np.zeros(len(ids) + 1, int)
    np.add.at(covered, runs[:, 0] + runs[:, 2], 1)
    np.add.at(covered, runs[:, 0] + runs[:, 1], -1)
    kept = np.flatnonzero(np.cumsum(covered)[place] == 0)
    # A kept word stays with the byte after it, as a space, unless it is the last of its text.
    of = np.searchsorted(found.offsets, kept, "right") - 1
    inner = np.append(of, -1)[1:] == of
    inside = np.zeros(len(texts.data) + 1, np.int8)
    inside[found.starts[kept]] = 1
    ends = found.stops[kept] + inner
    data = texts.data.copy()
    data[found.stops[kept][inner]] = ord(" ")
    np.subtract.at(inside, ends, 1)
    inside = np.cumsum(inside[:-1], dtype=np.int8).astype(bool)
    sizes = np.bincount(of, ends - found.starts[kept], documents).astype(np.int64)
    text = pa.LargeStringArray.from_buffers(documents, pa.py_buffer(np.append(0, np.cumsum(sizes))), pa.py_buffer(data[inside]))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN))), text.cast(pa.string())


def _collapse(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch.column(1)):
            ids = batch.column(0).slice(part.first_row, len(part.offsets) - 1)
            yield pa.RecordBatch.from_arrays([ids, *_collapsed(part)], ["doc_id", "runs", "text"])


def collapse_runs(documents: DataFrame) -> DataFrame:
    """The periodic runs of each text, and the text with one round of each.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` in
    words, by start, then period. In ``text`` every word is left out that a run
    holds after its first round, and the others are joined by single spaces. Null
    and empty texts have no runs and give an empty text. One row per row of
    ``documents`` (``doc_id``, ``text``; others are ignored).
    """
    return documents.select(documents["doc_id"].cast("long"), "text").mapInArrow(_collapse, SCHEMA)
