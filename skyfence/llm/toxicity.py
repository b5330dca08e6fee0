"""Toxicity scores from two Kneser-Ney character models, one of toxic and one of ordinary texts.

Each model predicts a character from the four before it. What a class has not
seen after them is predicted from its continuation counts after three, two, one
and none, and at last from counts that both classes share: after how many
different characters each one comes in all documents. So each letter of an
expression that one class alone uses counts as evidence. A text's log
likelihoods are compared per character over the whole text, and within its most
telling word; a logistic curve fitted on other labelled texts turns both into a
probability.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.folds import fold_of
from skyfence.llm.staging import staged
from skyfence.llm.text_arrays import Texts, mix, text_slices

ORDER = 5
DISCOUNT = 0.75
CALIBRATION_FOLD = 1
_SPACE = ord(" ")
_CONTEXT_MARK = 1 << 60
_LABELS = ("toxic", "ordinary")
_CODES = np.array([ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else _SPACE for b in range(256)], np.uint64)
_CODES[128:] = np.arange(128, 256)


def _character_runs(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Codes of all bytes, and for each the run of ``ORDER`` codes that ends there, packed; a text follows spaces."""
    codes, before = _CODES[texts.data], ORDER - 1
    place = np.arange(len(codes)) + before * np.repeat(np.arange(1, len(texts.offsets)), np.diff(texts.offsets))
    padded = np.full(len(codes) + before * len(texts.offsets), _SPACE, np.uint64)
    padded[place] = codes
    runs = np.zeros(len(padded) - before, np.uint64)
    for i in range(ORDER):
        runs = (runs << np.uint64(8)) | padded[i : i + len(runs)]
    return codes, runs[place - before]


def _count_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        toxic = np.array(batch.column(1).to_pylist(), np.uint64)
        for part in text_slices(batch.column(0)):
            _, runs = _character_runs(part)
            own = toxic[part.first_row : part.first_row + len(part.offsets) - 1]
            found, counts = np.unique((runs << np.uint64(1)) | np.repeat(own, np.diff(part.offsets)), return_counts=True)
            columns = [(found >> np.uint64(1)).astype(np.int64), (found & np.uint64(1)).astype(np.int64), counts]
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], ["run", "toxic", "n"])


def _count_pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every pair of neighbouring characters that a task's texts have."""
    seen = np.zeros(1 << 16, bool)
    for batch in batches:
        for part in text_slices(batch.column(0)):
            codes = _CODES[part.data].astype(np.int64)
            before = np.append(_SPACE, codes[:-1])
            before[part.offsets[:-1][part.offsets[:-1] < len(codes)]] = _SPACE
            seen[before << 8 | codes] = True
    yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(seen))], ["pair"])


def shared_chances(texts: DataFrame) -> DataFrame:
    """The chance of each character as ``run`` and ``chance``, by how many different ones it follows in ``text``, one more for all."""
    pairs = texts.select("text").mapInArrow(_count_pairs, "pair long").distinct()
    every = texts.sparkSession.createDataFrame([(int(code),) for code in np.unique(_CODES)], "run long")
    kinds = every.join(pairs.groupBy(F.col("pair").bitwiseAND(_last(1)).alias("run")).agg(F.count(F.lit(1)).alias("n")), "run", "left")
    kinds = staged(kinds.select("run", (F.coalesce("n", F.lit(0)) + 1).alias("n")), "characters")
    return kinds.select("run", (F.col("n") / kinds.agg(F.sum("n")).first()[0]).alias("chance"))


def _last(length: int) -> int:
    """Bits of the last ``length`` characters of a run."""
    return (1 << (8 * length)) - 1


def _length_mark(length: int) -> int:
    """Tells keys of runs of different lengths apart."""
    return length << (8 * ORDER)


def log_ratios(counts: DataFrame, shared: DataFrame) -> DataFrame:
    """Log likelihood ratio of each character run seen, and of anything new after each context, as ``key`` and ``ratio``.

    ``counts`` has a row per run with its ``toxic`` and ``ordinary`` count. Runs
    of every length down to one character have keys; a shorter one counts, in
    each class, by the number of different characters before it. ``shared`` has
    the ``chance`` of each single character where a class knows nothing.
    """
    levels = [staged(counts, "runs")]
    for length in range(ORDER - 1, 0, -1):
        shorter = levels[-1].groupBy(F.col("run").bitwiseAND(_last(length)).alias("run"))
        levels.append(staged(shorter.agg(*(F.sum((F.col(label) > 0).cast("long")).alias(label) for label in _LABELS)), "shorter-runs"))

    def weight(label: str) -> F.Column:
        total, kinds = F.sum(label), F.sum((F.col(label) > 0).cast("long"))
        return F.when(total > 0, DISCOUNT * kinds / total).otherwise(1.0)

    def likelihood(label: str) -> F.Column:
        seen = F.greatest(F.col(label) - DISCOUNT, F.lit(0.0)) / F.greatest(F.col(f"{label}_total"), F.lit(1))
        return seen + F.col(f"{label}_new") * F.col(f"{label}_below")

    below = shared.select(F.col("run").alias("shorter"), *(F.col("chance").alias(f"{label}_below") for label in _LABELS))
    ratios = []
    for length, runs in enumerate(reversed(levels), 1):
        runs = runs.withColumn("context", F.shiftright("run", 8)).withColumn("shorter", F.col("run").bitwiseAND(_last(max(1, length - 1))))
        contexts = runs.groupBy("context").agg(
            *(F.sum(label).alias(f"{label}_total") for label in _LABELS), *(weight(label).alias(f"{label}_new") for label in _LABELS)
        )
        chances = runs.join(contexts, "context").join(below, "shorter").select("run", *(likelihood(label).alias(f"{label}_below") for label in _LABELS))
        below = staged(chances, "chances").withColumnRenamed("run", "shorter")
        mark = _length_mark(length)
        ratios.append(below.select(F.col("shorter").bitwiseOR(F.lit(mark)).alias("key"), F.log(F.col("toxic_below") / F.col("ordinary_below")).alias("ratio")))
        new = F.log(F.col("toxic_new") / F.col("ordinary_new")).alias("ratio")
        ratios.append(contexts.select(F.col("context").bitwiseOR(F.lit(mark | _CONTEXT_MARK)).alias("key"), new))
    return reduce(DataFrame.unionByName, ratios)


@dataclass
class RatioTable:
    """Log ratios of all keys, sorted by a hash of the key; ``starts`` has where each hash begins.

    There are about as many hashes as keys, so the table takes 16 to 20 bytes a key.
    """

    keys: np.ndarray
    ratios: np.ndarray
    starts: np.ndarray

    @classmethod
    def collect(cls, ratios: DataFrame) -> RatioTable:
        rows = ratios.select("key", F.col("ratio").cast("float")).toArrow()
        keys, values = rows["key"].to_numpy().astype(np.uint64), rows["ratio"].to_numpy()
        places = 1 << len(keys).bit_length()
        place = mix(keys) & np.uint64(places - 1)
        order = np.argsort(place)
        starts = np.zeros(places + 1, np.int32 if len(keys) < 1 << 31 else np.int64)
        np.cumsum(np.bincount(place.astype(np.int64), minlength=places), out=starts[1:])
        return cls(keys[order], values[order], starts)

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ratio of each key, 0 if it has none, and whether it has one."""
        ratio, seen = np.zeros(len(keys), np.float32), np.zeros(len(keys), bool)
        place = (mix(keys) & np.uint64(len(self.starts) - 2)).astype(np.int64)
        at, stop, left = self.starts[place], self.starts[place + 1], np.arange(len(keys))
        while len(left):
            within = at < stop
            at, stop, left = at[within], stop[within], left[within]
            hit = self.keys[at] == keys[left]
            ratio[left[hit]], seen[left[hit]] = self.ratios[at[hit]], True
            at, stop, left = at[~hit] + 1, stop[~hit], left[~hit]
        return ratio, seen

    def ratio_of(self, runs: np.ndarray) -> np.ndarray:
        """The ratio of each run: that of its longest end seen, with those of something new after each longer context."""
        total, left = np.zeros(len(runs), np.float32), np.arange(len(runs))
        for length in range(ORDER, 0, -1):
            run, mark = runs[left] & np.uint64(_last(length)), np.uint64(_length_mark(length))
            ratio, seen = self.find(run | mark)
            new, _ = self.find((run[~seen] >> np.uint64(8)) | mark | np.uint64(_CONTEXT_MARK))
            ratio[~seen] = new
            total[left] += ratio
            left = left[~seen]
        return total

    def evidence(self, texts: Texts) -> tuple[np.ndarray, np.ndarray]:
        """Mean ratio per character, and the highest sum within a word, of each text; 0 for empty ones."""
        codes, runs = _character_runs(texts)
        mean, peak = np.zeros(len(texts.offsets) - 1), np.zeros(len(texts.offsets) - 1)
        if len(codes):
            ratio = self.ratio_of(runs)
            filled = np.flatnonzero(np.diff(texts.offsets))
            starts = texts.offsets[filled]
            mean[filled] = np.add.reduceat(ratio, starts) / np.diff(texts.offsets)[filled]
            begins = codes == _SPACE
            begins[starts] = True
            words = np.flatnonzero(begins)
            peak[filled] = np.maximum.reduceat(np.add.reduceat(ratio, words), np.searchsorted(words, starts))
        return mean, peak


def _evidence(documents: DataFrame, table) -> DataFrame:
    """Add both measures to rows of ``doc_id`` and ``text``, without the text."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [table.value.evidence(part) for part in text_slices(batch.column(1))]
            if found:
                columns = [batch.column(0), *(pa.array(np.concatenate(c), pa.float64()) for c in zip(*found, strict=True))]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "mean", "peak"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, mean double, peak double")


def toxicity_scores(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Probability that each text is toxic, learnt from ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    All labels of folds 2 to 4 are used for the character counts of both classes,
    all those of fold 1 for the curve, none of fold 0. The shared counts come from all texts. Null labels are ignored. With no
    toxic or no ordinary text to fit the curve on, every text scores the share
    of toxic ones, 0 if there are none. Null and empty texts have no evidence
    either way. One row per row of ``documents``: ``doc_id``, ``score``.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    known = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").cast("long"), F.col("toxic").cast("long"))
    # There are as many labels as texts, so they are dealt over the tasks, never sent whole to each.
    fold = fold_of(F.col("doc_id"))
    training = texts.join(known.where(fold > CALIBRATION_FOLD).hint("shuffle_hash"), "doc_id").select("text", "toxic")
    counts = training.mapInArrow(_count_runs, "run long, toxic long, n long").groupBy("run").agg(
        F.sum(F.col("n") * F.col("toxic")).alias("toxic"), F.sum(F.col("n") * (1 - F.col("toxic"))).alias("ordinary")
    )
    table = documents.sparkSession.sparkContext.broadcast(RatioTable.collect(log_ratios(counts, shared_chances(texts))))

    features = VectorAssembler(inputCols=["mean", "peak"], outputCol="features")
    judged = known.where(fold == CALIBRATION_FOLD).hint("shuffle_hash")
    samples = staged(_evidence(texts.join(judged, "doc_id", "left_semi"), table).join(judged, "doc_id"), "calibration")
    share = samples.agg(F.coalesce(F.avg("toxic"), F.lit(0.0))).first()[0]
    evidence = _evidence(texts, table)
    if share in (0, 1):
        return evidence.select("doc_id", F.lit(float(share)).alias("score"))
    fitted = LogisticRegression(featuresCol="features", labelCol="toxic").fit(features.transform(samples))
    slopes = fitted.coefficients
    margin = F.col("mean") * float(slopes[0]) + F.col("peak") * float(slopes[1]) + float(fitted.intercept)
    return evidence.select("doc_id", (1 / (1 + F.exp(-margin))).alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; 1 is predicted from a probability of one half."""
    scores = toxicity_scores(spark.read.parquet(f"{tables_dir}/documents.parquet"), spark.read.parquet(f"{tables_dir}/labels.parquet"))
    held_out = (fold_of(F.col("doc_id")) == 0).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
