"""A factorisation machine that tells good texts from poor ones.

Inputs are hashed words and measures of the text's structure. Each input has a
short vector of factors, and the product of two inputs' vectors says how they
act together. The sum over all pairs is half the square of the summed factors
less the sum of their squares, so scoring a text takes time linear in its words.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import FMClassifier
from pyspark.ml.feature import HashingTF, Normalizer, StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.pipeline import Pipeline
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.folds import fold_of
from skyfence.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
HASHED_WORDS = 1 << 11
FACTORS = 4
TRAINING_ROWS = 3_000
LEAST_SCORE = 0.3
_TRAINING_TASKS = 4
STRUCTURE = ["length", "word_length", "distinct_words", "distinct_lines", "line_length", "capitals", "symbols", "marks", "digits"]


def _inputs(documents: DataFrame) -> DataFrame:
    """Words and structure of each text; shares are per word, so long texts compare with short ones."""
    body = documents.withColumn("body", F.coalesce("text", F.lit("")))
    split = body.withColumn("words", F.regexp_extract_all(F.lower("body"), F.lit(WORD), F.lit(0))).withColumn("lines", F.split("body", "\n", -1))
    n, lines = F.greatest(F.size("words"), F.lit(1)), F.size("lines")

    def per_word(pattern: str) -> F.Column:
        return F.log1p(F.regexp_count("body", F.lit(pattern)) / n)

    return split.select(
        "doc_id",
        "words",
        F.log1p(F.size("words").cast("double")).alias("length"),
        F.log1p(F.length("body") / n).alias("word_length"),
        (F.size(F.array_distinct("words")) / n).alias("distinct_words"),
        (F.size(F.array_distinct("lines")) / lines).alias("distinct_lines"),
        F.log1p(n / lines).alias("line_length"),
        per_word(r"\p{Lu}").alias("capitals"),
        per_word(r"[#*$%&|<>]").alias("symbols"),
        per_word(r"[!?]").alias("marks"),
        per_word(r"[0-9]").alias("digits"),
    )


def fit_quality_model(documents: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> PipelineModel | None:
    """Fit on up to ``training_rows`` labelled texts, drawn by a hash of their ids; None unless both labels occur.

    Labels of fold 0 are never used, so that they can measure the model. Only
    ``doc_id`` and ``text`` of the documents are read; rows that repeat an id count
    each.
    """
    known = labels.where(F.col("quality").isNotNull() & (fold_of(F.col("doc_id")) != 0)).select("doc_id", F.col("quality").cast("double"))
    drawn = known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    rows = staged(_inputs(documents.select("doc_id", "text").join(F.broadcast(drawn), "doc_id")).join(F.broadcast(drawn), "doc_id"), "training")
    if rows.select("quality").distinct().count() < 2:
        return None
    rows = rows.coalesce(_TRAINING_TASKS)  # every step of the training runs this many tasks over the few rows
    stages = [
        HashingTF(inputCol="words", outputCol="counts", numFeatures=HASHED_WORDS),
        Normalizer(inputCol="counts", outputCol="word_shares"),
        VectorAssembler(inputCols=STRUCTURE, outputCol="structure"),
        StandardScaler(inputCol="structure", outputCol="scaled", withMean=True),
        VectorAssembler(inputCols=["word_shares", "scaled"], outputCol="features"),
        FMClassifier(labelCol="quality", factorSize=FACTORS, maxIter=150, stepSize=0.1, regParam=0.001, seed=7),
    ]
    return Pipeline(stages=stages).fit(rows)


def quality_scores(documents: DataFrame, model: PipelineModel | None) -> DataFrame:
    """``doc_id`` and the probability that its text is good; 1 for all without a model. Null and empty texts are scored too."""
    if model is None:
        return documents.select("doc_id", F.lit(1.0).alias("score"))
    return model.transform(_inputs(documents.select("doc_id", "text"))).select("doc_id", vector_to_array("probability")[1].alias("score"))


def scored_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score every document; those from ``LEAST_SCORE`` up are predicted good."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    scores = quality_scores(documents, fit_quality_model(documents, spark.read.parquet(f"{tables_dir}/labels.parquet")))
    held_out = (fold_of(F.col("doc_id")) == 0).alias("held_out")
    return scores.select("doc_id", held_out, "score", (F.col("score") >= LEAST_SCORE).cast("int").alias("predicted"))
