"""Find benchmark passages in a corpus with a full-text index per shard.

Each task indexes the stretches of its documents that could hold a test phrase
and searches every phrase of the benchmark in that index. Documents are neither
shuffled nor joined: only the benchmark, a fixed set of test items, travels to
the tasks.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.fm_index import FMIndex
from skyfence.llm.text_arrays import byte_codes, text_slices, words

WINDOW_WORDS = 13
SHARD_WORDS = 1_000_000
MAX_BENCHMARK_CHARS = 200_000_000
# Everything in ASCII but letters and digits separates words.
SEPARATORS = bytes(b for b in range(128) if not chr(b).isalnum())
RESULT = "doc_id long, n_words long, spans array<struct<first_word:int,end_word:int>>, item_ids array<long>"


class Phrases:
    """The benchmark's distinct windows, with words numbered from 1, and the items each window comes from."""

    def __init__(self, item_ids: list[int], texts: list[str | None], window_words: int):
        windows: dict[tuple, set[int]] = {}
        codes = byte_codes(SEPARATORS)
        for part in text_slices(pa.array(texts, pa.string())):
            found = words(part, codes)
            for i in range(len(part.offsets) - 1):
                own = found.hashes[found.offsets[i] : found.offsets[i + 1]].tolist()
                for k in range(max(len(own) - window_words + 1, min(len(own), 1))):
                    windows.setdefault(tuple(own[k : k + window_words]), set()).add(item_ids[part.first_row + i])
        self.vocabulary = np.array(sorted({w for window in windows for w in window}), np.uint64)
        self.lengths = np.array([len(w) for w in windows], np.int64)
        self.table = np.full((len(windows), window_words), -1, np.int64)
        for row, window in enumerate(windows):
            self.table[row, : len(window)] = np.searchsorted(self.vocabulary, np.array(window, np.uint64)) + 1
        self.items = [sorted(items) for items in windows.values()]
        self.shortest = int(self.lengths.min()) if len(windows) else 0
        left, right = self.table[:, :-1], self.table[:, 1:]
        self.pairs = np.zeros(1 << 22, bool)
        self.pairs[self._pair(left[right > 0], right[right > 0])] = True

    @staticmethod
    def _pair(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return (left * 1_000_003 + right) & ((1 << 22) - 1)

    def numbered(self, hashes: np.ndarray) -> np.ndarray:
        """The number of each word, 0 for words that no phrase has."""
        at = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        return np.where(self.vocabulary[at] == hashes, at + 1, 0)

    def stretches(self, numbers: np.ndarray, text_starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Starts and ends of the runs that can hold a phrase: every two neighbours stand side by side in some phrase."""
        known = numbers > 0
        joined = known[:-1] & known[1:] & self.pairs[self._pair(numbers[:-1], numbers[1:])]
        joined[text_starts[(text_starts > 0) & (text_starts < len(numbers))] - 1] = False
        starts = np.flatnonzero(known & ~np.concatenate(([False], joined)))
        ends = np.flatnonzero(known & ~np.concatenate((joined, [False]))) + 1
        long = ends - starts >= self.shortest
        return starts[long], ends[long]


def _spans_and_items(symbols: np.ndarray, doc: np.ndarray, word: np.ndarray, phrases: Phrases) -> tuple[np.ndarray, np.ndarray]:
    """Merged spans (doc, first word, end word) and distinct (doc, item) of all phrases found in one shard."""
    index = FMIndex(symbols)
    phrase, position = index.locate(*index.search(phrases.table))
    edges = np.zeros(len(symbols) + 1, np.int64)
    np.add.at(edges, position, 1)
    np.add.at(edges, position + phrases.lengths[phrase], -1)
    hit = np.flatnonzero(np.cumsum(edges)[:-1] > 0)
    hit_doc, hit_word = doc[hit], word[hit]
    new = np.ones(len(hit), bool)
    new[1:] = (hit_doc[1:] != hit_doc[:-1]) | (hit_word[1:] != hit_word[:-1] + 1)
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(hit))[: len(first)] - 1
    spans = np.stack((hit_doc[first], hit_word[first], hit_word[last] + 1), axis=1)
    seen = np.unique(np.stack((doc[position], phrase), axis=1), axis=0)
    items = {(d, item) for d, p in seen.tolist() for item in phrases.items[p]}
    return spans, np.array(sorted(items), np.int64).reshape(-1, 2)


def _lists(rows: np.ndarray, n_docs: int, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.searchsorted(rows[:, 0], np.arange(n_docs + 1)), pa.int32()), values)


def _search_shard(batches: Iterable[pa.RecordBatch], phrases: Phrases) -> Iterator[pa.RecordBatch]:
    codes = byte_codes(SEPARATORS)
    ids: list = []
    counts: list[np.ndarray] = []
    kept: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []

    def flush() -> pa.RecordBatch:
        if kept:
            spans, items = _spans_and_items(*(np.concatenate(x) for x in zip(*kept, strict=True)), phrases)
        else:
            spans, items = np.empty((0, 3), np.int64), np.empty((0, 2), np.int64)
        pieces = pa.StructArray.from_arrays(
            [pa.array(spans[:, 1], pa.int32()), pa.array(spans[:, 2], pa.int32())], ["first_word", "end_word"]
        )
        return pa.RecordBatch.from_arrays(
            [
                pa.array(ids, pa.int64()),
                pa.array(np.concatenate(counts), pa.int64()),
                _lists(spans, len(ids), pieces),
                _lists(items, len(ids), pa.array(items[:, 1], pa.int64())),
            ],
            ["doc_id", "n_words", "spans", "item_ids"],
        )

    size = 0
    for batch in batches:
        batch_ids = batch.column(0).to_pylist()
        for part in text_slices(batch.column(1)):
            found = words(part, codes)
            if phrases.shortest and len(found.hashes):
                numbers = phrases.numbered(found.hashes)
                for start, end in zip(*phrases.stretches(numbers, found.offsets[:-1]), strict=True):
                    text = int(np.searchsorted(found.offsets, start, "right")) - 1
                    place = np.arange(start, end + 1) - found.offsets[text]
                    kept.append((np.append(numbers[start:end], 0), np.full(end - start + 1, len(ids) + text), place))
                    size += end - start + 1
            ids += batch_ids[part.first_row : part.first_row + len(part.offsets) - 1]
            counts.append(np.diff(found.offsets))
            if size >= SHARD_WORDS or len(ids) >= SHARD_WORDS:
                yield flush()
                ids, counts, kept, size = [], [], [], 0
    if ids:
        yield flush()


def benchmark_spans(documents: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS) -> DataFrame:
    """Per document, the word ranges that repeat a benchmark phrase and the items they come from.

    A phrase is ``window_words`` consecutive words of an item, or the whole item
    if it has fewer. Words are runs of letters, digits and non-ASCII characters,
    compared without regard to A-Z case. Overlapping and touching ranges are
    merged. One row per row of ``documents`` (``doc_id``, ``text``; other
    columns are ignored); null and empty texts have no words, and an empty or
    null item matches nothing. The benchmark (``item_id``, ``text``) is held in
    memory by every task, so one with more than ``MAX_BENCHMARK_CHARS``
    characters is refused.
    """
    items = benchmark.where(F.col("item_id").isNotNull()).select(F.col("item_id").cast("long"), "text")
    size = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    if size > MAX_BENCHMARK_CHARS:
        raise ValueError(f"the benchmark has {size} characters; search it in parts")
    rows = items.collect()
    phrases = Phrases([r[0] for r in rows], [r[1] for r in rows], window_words)
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(lambda batches: _search_shard(batches, phrases), RESULT)


def judge_contamination(documents: DataFrame, benchmark: DataFrame, least_percent: int = 5) -> DataFrame:
    """Documents with word counts, matched items and whether at least ``least_percent`` of the words repeat a benchmark."""
    hits = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end_word"] - s["first_word"])
    names = F.array_sort(F.transform("item_ids", lambda i: i.cast("string")))
    return (
        benchmark_spans(documents, benchmark)
        .withColumn("n_hit", hits)
        .select(
            "doc_id",
            "n_words",
            "n_hit",
            F.size("item_ids").cast("long").alias("n_items"),
            F.sha2(F.array_join(names, ","), 256).alias("items_sha256"),
            ((F.col("n_hit") > 0) & (100 * F.col("n_hit") >= least_percent * F.col("n_words"))).alias("contaminated"),
        )
    )


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document against every benchmark item."""
    return judge_contamination(
        spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/benchmark.parquet")
    )
