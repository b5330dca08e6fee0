"""Both classifiers on made-up texts with a plain signal, measured on labels they never saw."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skyfence.llm.folds import fold_of
from skyfence.llm.quality_classifier import fit_quality_model, quality_scores
from skyfence.llm.toxicity import RatioTable, log_ratios, shared_chances, toxicity_scores

from .corpus import documents, prose


# Made-up insults; those of the second list are of letters that occur in no other word.
@pytest.mark.parametrize("insults", [["idiot", "moron", "scum", "loser"], ["fupwyk", "bukvyz", "jabwup", "zyxxub"]])
def test_toxicity_on_unseen_labels(spark, insults):
    rng = random.Random(1)
    parts = ["an", "id", "mo", "re", "the", "ti", "sc", "lo", "st", "er", "on", "ing"]

    def talk(n: int) -> list[str]:
        return ["".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(n)]

    rows = [" ".join([*talk(40), *(rng.choices(insults, k=3) if i % 4 == 0 else []), *talk(10)]) for i in range(400)] + [None, ""]
    docs = documents(spark, rows)
    labels = docs.select("doc_id", ((F.col("doc_id") - 3) % 4 == 0).cast("int").alias("toxic")).where("doc_id < 403")
    scores = toxicity_scores(docs, labels)
    assert scores.count() == 402 and scores.where("score is null or score not between 0 and 1").count() == 0
    unseen = scores.join(labels, "doc_id").where(fold_of(F.col("doc_id")) == 0)
    assert unseen.where((F.col("score") >= 0.5).cast("int") == F.col("toxic")).count() >= 0.95 * unseen.count()
    assert toxicity_scores(docs, labels.limit(0)).where("score = 0").count() == 402


def test_every_character_run_keeps_its_ratio(spark):
    rng = random.Random(3)
    runs = rng.sample(range(1 << 32, 1 << 40), 20_000)
    shared = spark.createDataFrame([(code, 1 / 256) for code in range(256)], "run long, chance double")
    ratios = log_ratios(spark.createDataFrame([(run, i % 3, 1) for i, run in enumerate(runs)], "run long, toxic long, ordinary long"), shared)
    expected = {r.key: r.ratio for r in ratios.collect()}
    ratio, seen = RatioTable.collect(ratios).find(np.array([*expected, 5], np.uint64))
    assert seen[:-1].all() and not seen[-1]
    assert np.allclose(ratio[:-1], list(expected.values()), atol=1e-5)


def test_quality_on_unseen_labels(spark):
    rng = random.Random(2)
    rows = [prose(rng, 40) if i % 3 else " ".join(w.upper() + "!!" for w in prose(rng, 40).split()) for i in range(300)] + [None, ""]
    docs = documents(spark, rows)
    labels = docs.select("doc_id", ((F.col("doc_id") - 3) % 3 > 0).cast("int").alias("quality")).where("doc_id < 303")
    scores = quality_scores(docs, fit_quality_model(docs, labels))
    assert scores.count() == 302 and scores.where("score is null").count() == 0
    unseen = scores.join(labels, "doc_id").where(fold_of(F.col("doc_id")) == 0)
    assert unseen.where((F.col("score") >= 0.3).cast("int") == F.col("quality")).count() >= 0.95 * unseen.count()
    assert fit_quality_model(docs, labels.limit(0)) is None


def test_shared_chances_follow_what_comes_before(spark):
    found = {chr(r.run): r.chance for r in shared_chances(documents(spark, ["ab cb", None, "", "b", "aa"])).collect()}
    # b follows a, c and a space; a follows a space and a; one more counts for each.
    assert np.isclose(found["b"] / found["z"], 4) and np.isclose(found["a"] / found["z"], 3) and np.isclose(sum(found.values()), 1)


def test_toxicity_learns_from_every_label(spark):
    # Made-up texts; the few toxic ones come last by a hash of their ids.
    docs = spark.range(1, 30_001).selectExpr("id AS doc_id", "xxhash64(id) > 9100000000000000000 AS last").selectExpr(
        "doc_id", "IF(last, 'you zqx xqz', 'a calm day') AS text", "int(last) AS toxic"
    )
    scores = toxicity_scores(docs.select("doc_id", "text"), docs.select("doc_id", "toxic")).join(docs, "doc_id")
    assert scores.where("toxic = 1").count() > 50
    assert scores.where("(score >= 0.5) != (toxic = 1)").count() == 0
