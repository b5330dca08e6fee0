"""Remove stretches of text that an earlier document has too, by sorting sampled suffixes and inducing the rest.

Sorting every suffix of a corpus takes many times its size on disk. Here only
anchors are sorted: of every ``SPREAD`` neighbouring positions the one whose next
``GRAM`` bytes hash lowest. Every string of ``LENGTH`` bytes has one anchor, which
depends on the string alone, so equal strings have equal anchors at equal places.
Spark's external sort, which merges sorted runs from disk, brings equal anchors
together, each with a digest of all that its strings cover (their common stretch)
and where they start.

What is known of the anchors is then carried over to the strings. Where the whole
stretch occurs in an earlier document, so do all its strings. Only where anchors
agree but stretches differ, which is at the ends of repeated passages, are the
single strings compared.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfence.llm.staging import staged
from skyfence.llm.text_arrays import byte_codes, mix, prefix_hashes, text_slices

LENGTH = 50
GRAM = 24
SPREAD = LENGTH - GRAM + 1
_BYTES = byte_codes(b"", fold_case=False)
_PLACE = np.uint64(0xFFFFFFFF)
_RANGES = "array<struct<start:int,count:int>>"


def _lowest(values: np.ndarray, width: int) -> np.ndarray:
    """The lowest of every ``width`` neighbours, from running minima of blocks in both directions."""
    size = -(-len(values) // width) * width
    blocks = np.full(size, np.iinfo(values.dtype).max, values.dtype)
    blocks[: len(values)] = values
    blocks = blocks.reshape(-1, width)
    onward = np.minimum.accumulate(blocks, axis=1).ravel()
    back = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    count = len(values) - width + 1
    return np.minimum(back[:count], onward[width - 1 : width - 1 + count])


def _anchors(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each run of string starts with one anchor: hashes of anchor and stretch, document, first start, count."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for part in text_slices(batch.column(1)):
            if len(part.data) < LENGTH:
                continue
            sums, scales = prefix_hashes(_BYTES[part.data])
            grams = mix((sums[GRAM:] - sums[:-GRAM]) * scales[: len(sums) - GRAM])
            ranked = (grams & ~_PLACE) | np.arange(len(grams), dtype=np.uint64)
            anchor = (_lowest(ranked, SPREAD) & _PLACE).astype(np.int64)
            text = np.repeat(np.arange(len(part.offsets) - 1), np.diff(part.offsets))[: len(anchor)]
            whole = part.offsets[text + 1] - np.arange(len(anchor)) >= LENGTH
            begins = whole.copy()
            begins[1:] &= ~whole[:-1] | (anchor[1:] != anchor[:-1])
            ends = whole.copy()
            ends[:-1] &= ~whole[1:] | begins[1:]
            first, last = np.flatnonzero(begins), np.flatnonzero(ends)
            shape = ((anchor[first] - first) * 64 + last - first).astype(np.uint64)
            stretch = mix((sums[last + LENGTH] - sums[first]) * scales[first] + mix(shape + np.uint64(1)))
            columns = [
                grams[anchor[first]].view(np.int64),
                stretch.view(np.int64),
                ids[part.first_row + text[first]],
                (first - part.offsets[text[first]]) * 64 + last - first + 1,
            ]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["gram", "stretch", "doc_id", "place"])


def _compare_neighbours(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Go through sorted anchors; tell stretches an earlier document has (``repeated``) from those to look into.

    The latter belong to the first document with their stretch, while other
    documents have the same anchor with other stretches. Between batches only a
    few rows or those of one document are held, whatever the number of equal anchors.
    """
    held = np.empty((5, 0), np.int64)
    for batch in batches:
        rows = np.stack([c.to_numpy() for c in batch.columns] + [np.zeros(batch.num_rows, np.int64)])
        rows = np.concatenate((held, rows), axis=1)
        gram, stretch, doc, place, told = rows
        if not len(gram):
            continue
        new_gram = np.concatenate(([True], gram[1:] != gram[:-1]))
        new_stretch = new_gram | np.concatenate(([True], stretch[1:] != stretch[:-1]))
        first = np.flatnonzero(new_stretch)
        repeated = doc > doc[first][np.cumsum(new_stretch) - 1]
        group = np.cumsum(new_gram) - 1
        begin = np.flatnonzero(new_gram)
        several = np.maximum.reduceat(doc, begin) > np.minimum.reduceat(doc, begin)
        several = (several & (np.bincount(group[first]) > 1)) | (np.bincount(group, told) > 0)
        tell = (told == 0) & (repeated | several[group])
        columns = [pa.array(doc[tell]), pa.array(place[tell] // 64, pa.int32()), pa.array(place[tell] % 64, pa.int32()), pa.array(repeated[tell])]
        yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "count", "repeated"])
        if several[-1]:
            held = rows[:, np.unique([begin[-1], first[-1]])]
            held[4] = 1
        else:
            held = rows[:, (group == group[-1]) & ~repeated]


def _starts(ranges: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Offsets, starts and counts of a column of ranges."""
    flat = ranges.flatten()
    sizes = np.array([0 if n is None else n for n in pc.list_value_length(ranges).to_pylist()], np.int64)
    return np.concatenate(([0], np.cumsum(sizes))), flat.field("start").to_numpy().astype(np.int64), flat.field("count").to_numpy().astype(np.int64)


def _strings(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A hash of each single string that starts in the given ranges."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        offsets, starts, counts = _starts(batch.column(2))
        for part in text_slices(batch.column(1)):
            rows = slice(offsets[part.first_row], offsets[part.first_row + len(part.offsets) - 1])
            own = np.repeat(np.arange(len(part.offsets) - 1), np.diff(offsets[part.first_row : part.first_row + len(part.offsets)]))
            count = counts[rows]
            start = np.repeat(starts[rows] - np.cumsum(count) + count, count) + np.arange(count.sum())
            text = np.repeat(own, count)
            sums, scales = prefix_hashes(_BYTES[part.data])
            at = start + part.offsets[text]
            hashes = mix((sums[at + LENGTH] - sums[at]) * scales[at])
            columns = [pa.array(hashes.view(np.int64)), pa.array(ids[part.first_row + text], pa.int64()), pa.array(start, pa.int32())]
            yield pa.RecordBatch.from_arrays(columns, ["string", "doc_id", "start"])


def _cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each text's bytes without those that the strings in its ranges cover, and the removed runs."""
    for batch in batches:
        offsets, starts, counts = _starts(batch.column(2))
        ids = batch.column(0)
        for part in text_slices(batch.column(1)):
            kept, removed, sizes = [], [], [0]
            for i in range(len(part.offsets) - 1):
                data = part.data[part.offsets[i] : part.offsets[i + 1]]
                own = slice(offsets[part.first_row + i], offsets[part.first_row + i + 1])
                if own.start < own.stop:
                    edges = np.bincount(starts[own], minlength=len(data) + 1) - np.bincount(starts[own] + counts[own] - 1 + LENGTH, minlength=len(data) + 1)
                    gone = np.cumsum(edges) > 0
                    turns = np.flatnonzero(np.diff(gone, prepend=False)).reshape(-1, 2)
                    data = data[~gone[:-1]]
                    removed.append(turns)
                    sizes.append(sizes[-1] + len(turns))
                else:
                    sizes.append(sizes[-1])
                kept.append(data.tobytes())
            runs = np.concatenate([np.empty((0, 2), np.int64), *removed])
            runs = pa.StructArray.from_arrays([pa.array(runs[:, i], pa.int32()) for i in (0, 1)], ["start", "end"])
            columns = [
                ids.slice(part.first_row, len(kept)),
                pa.array(np.diff(part.offsets), pa.int64()),
                pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), runs),
                pa.array(kept, pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_bytes", "removed", "kept"])


def remove_repeated_text(documents: DataFrame) -> DataFrame:
    """Each document's UTF-8 bytes without those covered by a string of ``LENGTH`` bytes that starts in a document of smaller id.

    Strings are judged on the texts as given and never cross documents. Returns
    ``doc_id``, ``n_bytes``, ``removed`` (byte ranges, end excluded) and
    ``kept`` (the remaining bytes, joined). Null and empty texts have no bytes;
    texts shorter than ``LENGTH`` stay whole. ``documents`` needs ``doc_id``,
    unique and not null, and ``text``; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    found = _compared_stretches(texts)
    ranges = found.where("repeated").select("doc_id", "start", "count").unionByName(_repeated_strings(texts, found.where("not repeated")))
    marked = texts.join(_by_document(ranges), "doc_id", "left").select("doc_id", "text", F.coalesce("ranges", F.array().cast(_RANGES)).alias("ranges"))
    return marked.mapInArrow(_cut, "doc_id long, n_bytes long, removed array<struct<start:int,end:int>>, kept binary")


def _by_document(ranges: DataFrame) -> DataFrame:
    return ranges.groupBy("doc_id").agg(F.collect_list(F.struct("start", "count")).alias("ranges"))


def _compared_stretches(texts: DataFrame) -> DataFrame:
    """Stretches of strings that are repeated as a whole, and those of which some string may be."""
    anchors = texts.mapInArrow(_anchors, "gram long, stretch long, doc_id long, place long")
    ordered = anchors.repartition("gram").sortWithinPartitions("gram", "stretch", "doc_id", "place")
    return staged(ordered.mapInArrow(_compare_neighbours, "doc_id long, start int, count int, repeated boolean"), "stretches")


def _repeated_strings(texts: DataFrame, unsure: DataFrame) -> DataFrame:
    """The single strings within ``unsure`` ranges that an earlier document has too."""
    held = texts.join(_by_document(unsure), "doc_id").select("doc_id", "text", "ranges")
    strings = held.mapInArrow(_strings, "string long, doc_id long, start int")
    first = F.min("doc_id").over(Window.partitionBy("string"))
    again = strings.withColumn("first", first).where("doc_id > first").select("doc_id", "start", F.lit(1).alias("count"))
    return staged(again, "strings")


def documents_without_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much of each document repeats earlier ones, with a digest of what is left."""
    cut = remove_repeated_text(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    removed = F.aggregate("removed", F.lit(0).cast("long"), lambda n, r: n + r["end"] - r["start"])
    return cut.select(
        "doc_id", "n_bytes", removed.alias("n_removed"), F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")
    )
