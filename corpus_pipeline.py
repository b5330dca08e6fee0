"""A corpus made ready for training: five stages, each keeping what the next one reads.

Texts of poor quality, near copies and benchmark passages go; personal data is
masked; what is left is put in training order. Each stage takes the session,
the documents its predecessor left and the folder of the other tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.decontamination import judge_contamination
from skyfence.llm.mixing import training_order
from skyfence.llm.near_duplicates import near_duplicate_components
from skyfence.llm.personal_data import redact
from skyfence.llm.quality_classifier import LEAST_SCORE, fit_quality_model, quality_scores
from skyfence.llm.staging import staged


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the documents that the quality classifier scores from ``LEAST_SCORE`` up."""
    model = fit_quality_model(docs, spark.read.parquet(f"{tables_dir}/labels.parquet"))
    poor = quality_scores(docs, model).where(F.col("score") < LEAST_SCORE)
    return docs.join(poor.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep the document of smallest id of each group of near copies."""
    copies = near_duplicate_components(docs).where("doc_id != component_id")
    return docs.join(copies.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents of which a notable part repeats benchmark items."""
    found = judge_contamination(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet")).where("contaminated")
    return docs.join(found.select("doc_id"), "doc_id", "left_anti").select(*docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Replace personal data by its kind."""
    return redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Repeat and order the documents as they are trained on."""
    return training_order(docs)


STAGES = [
    ("quality classifier", drop_poor_texts),
    ("near-duplicates", drop_near_copies),
    ("benchmark decontamination", drop_benchmark_texts),
    ("personal data", mask_personal_data),
    ("source mix", mix_sources),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents; each one's result is written and read again by the next."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
