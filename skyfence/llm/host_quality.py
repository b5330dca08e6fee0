"""Quality rules for documents, and for the hosts they come from.

Every document is measured and judged by rules. A host whose documents often
fail is dropped as a whole; its failure rate is first shrunk towards the usual
rate of all hosts, so a host with few documents is not condemned by chance.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.staging import staged

WORD = r"[^\x20\x09-\x0D]+"
SYMBOL = r"[#*$%&|<>]"
WINDOW_WORDS = 5
LEAST_WORDS = 10
MOST_REPEATED_PERCENT = 20
MOST_SYMBOL_PERCENT = 10
MOST_REPEATED_LINE_PERCENT = 30
MOST_HOST_FAILURES = 0.5


def _repeated_words(df: DataFrame) -> DataFrame:
    """Add ``n_repeat_words``: words inside a run of ``WINDOW_WORDS`` words that the text has twice or more.

    Only texts with a repeated run pay for sorting their runs.
    """
    at = F.col("word_hashes")
    runs = F.transform(
        F.sequence(F.lit(0), F.col("n_words").cast("int") - WINDOW_WORDS),
        lambda i: F.xxhash64(*(F.get(at, i + k) for k in range(WINDOW_WORDS))),
    )
    df = df.withColumn("runs", F.when(F.col("n_words") >= WINDOW_WORDS, runs))
    some = F.size("runs") > F.size(F.array_distinct("runs"))
    ordered = F.sort_array(F.transform("runs", lambda run, i: F.struct(run.alias("run"), i.alias("at"))))
    df = df.withColumn("ordered", F.when(some, ordered))

    def repeated(x: Column, i: Column) -> Column:
        return F.get("ordered", i - 1)["run"].eqNullSafe(x["run"]) | F.get("ordered", i + 1)["run"].eqNullSafe(x["run"])

    places = F.sort_array(F.transform(F.filter("ordered", repeated), lambda x: x["at"]))
    covered = F.aggregate(
        places,
        F.struct(F.lit(-WINDOW_WORDS).alias("last"), F.lit(0).cast("long").alias("words")),
        lambda seen, p: F.struct(p.alias("last"), (seen["words"] + F.least(F.lit(WINDOW_WORDS), p - seen["last"])).alias("words")),
        lambda seen: seen["words"],
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0)).cast("long")).drop("runs", "ordered", "word_hashes")


def measure(documents: DataFrame, host_column: str = "source") -> DataFrame:
    """Word, symbol and repetition counts of every whole text; a null text has none.

    ``word_chars`` counts the code points in words, ``n_dup_lines`` the lines
    with a word that equal an earlier line.
    """
    split = documents.select("doc_id", F.col(host_column).alias("host"), F.coalesce("text", F.lit("")).alias("body")).withColumn(
        "words", F.regexp_extract_all("body", F.lit(WORD), F.lit(0))
    )
    lines = F.filter(F.split("body", "\n", -1), lambda line: line.rlike(WORD))
    counted = split.withColumn("lines", lines).select(
        "doc_id",
        "host",
        F.size("words").cast("long").alias("n_words"),
        F.length(F.array_join("words", "")).cast("long").alias("word_chars"),
        F.regexp_count("body", F.lit(SYMBOL)).cast("long").alias("n_symbols"),
        F.size("lines").cast("long").alias("n_lines"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("words", lambda w: F.xxhash64(w)).alias("word_hashes"),
    )
    return _repeated_words(counted)


def host_verdicts(judged: DataFrame, most_failures: float = MOST_HOST_FAILURES) -> DataFrame:
    """Whether to keep each host, from rows of ``host`` and ``failed``.

    The beta prior is fitted to the hosts' failure rates by their mean and
    variance and weighs at least as much as one document. Hosts are kept up to
    a shrunk failure rate of ``most_failures``.
    """
    hosts = judged.groupBy("host").agg(F.count(F.lit(1)).alias("n"), F.sum(F.col("failed").cast("double")).alias("failures"))
    rate = F.col("failures") / F.col("n")
    prior = hosts.agg((F.sum("failures") / F.sum("n")).alias("mean"), F.var_pop(rate).alias("variance"))
    strength = F.coalesce(F.greatest(F.lit(1.0), F.try_divide(F.col("mean") * (1 - F.col("mean")), "variance") - 1), F.lit(1.0))
    shrunk = (F.col("failures") + F.col("mean") * strength) / (F.col("n") + strength)
    return hosts.join(F.broadcast(prior)).select("host", shrunk.alias("host_failure_rate"), (shrunk <= most_failures).alias("host_kept"))


def judge_documents(documents: DataFrame, host_column: str = "source") -> DataFrame:
    """Measures, rule results and verdict of every document.

    ``base_failed`` marks texts under ``LEAST_WORDS`` words or with more than
    ``MOST_REPEATED_PERCENT`` percent of repeated words; those are never kept.
    Others are kept if their host is. A host's failures also count texts with
    many symbols or repeated lines. A null host is a host of its own. One row
    per row of ``documents``, which needs ``doc_id``, ``text`` and the host column.
    """
    words = F.col("n_words")
    base = (words < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED_PERCENT * words)
    failed = (
        base
        | (100 * F.col("n_symbols") > MOST_SYMBOL_PERCENT * F.col("word_chars"))
        | (100 * F.col("n_dup_lines") > MOST_REPEATED_LINE_PERCENT * F.col("n_lines"))
    )
    judged = staged(measure(documents, host_column).withColumn("base_failed", base).withColumn("failed", failed), "measures")
    verdicts = host_verdicts(judged).withColumnRenamed("host", "of")
    return judged.join(verdicts, F.col("host").eqNullSafe(F.col("of"))).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (~F.col("base_failed") & F.col("host_kept")).alias("kept"),
        "host_failure_rate",
    )


def judged_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Judge every document, with its source as its host."""
    return judge_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
