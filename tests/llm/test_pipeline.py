"""The corpus pipeline from its tables to the training order."""

import random

import pytest

import corpus_pipeline
from skyfence.llm.mixing import training_order
from skyfence.llm.personal_data import redact

from .corpus import documents, prose


def test_pipeline_keeps_good_texts_and_removes_the_rest(spark, tmp_path):
    rng = random.Random(8)
    item = prose(rng, 30)
    good = [prose(rng, 60) for _ in range(150)]
    good[10] += " write to ann@example.org"  # made up for the test
    poor = [" ".join(w.upper() + "!!" for w in prose(rng, 60).split()) for _ in range(75)]
    rows = good + poor + [good[3], good[4] + " more", f"{prose(rng, 20)} {item}", None]
    docs = documents(spark, rows)
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i + 3, int(i < 150), 0) for i in range(225)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.columns == [*docs.columns, "position"]
    used = {r.doc_id: r.text for r in result.collect()}
    kept = {i + 3 for i in range(150)}
    # A fifth of the texts, the books, are used three times; sources of less weight give 40 of 90 and 20 of 30.
    assert set(used) <= kept and abs(len(used) - 90) <= 3
    assert all(text == good[i - 3] for i, text in used.items() if i != 13)
    masked = [r.text for r in redact(docs.where("doc_id = 13")).collect()]
    assert masked == [good[10].replace("ann@example.org", "[email]")] and used.get(13, masked[0]) == masked[0]


@pytest.mark.parametrize("name", ["spans", "position", "doc_id.x", "found"])
def test_further_columns_may_have_any_name(spark, name):
    rows = spark.createDataFrame([(1, "mail ann@example.org now", "a", 7), (1, "mail ann@example.org now", "a", 7), (2, None, "a", 8)], ["doc_id", "text", "source", name])
    assert sorted(redact(rows).collect()) == [(1, "mail [email] now", "a", 7)] * 2 + [(2, None, "a", 8)]
    order = training_order(rows)
    assert order.columns == [c for c in rows.columns if c != "position"] + ["position"] and {r.doc_id for r in order.collect()} == {1}
