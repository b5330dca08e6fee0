"""Exact copies of texts, found through an extendible-hash index kept in shared files.

An index entry stands for one text: the hash of the text is its key, and it
names the document to keep. Copies are counted within each task before anything
is sent, comparing whole texts, so a text that a third of all documents share
costs one row a task. A directory points from the first bits of a key to a
bucket; it is doubled until no bucket holds more than ``bucket_entries``
entries. Each owner task takes a range of keys, chains the entries whose keys
collide, and writes its buckets. A document finds its entry by key; where
several texts are chained under one key, their bytes decide.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfence.config import new_work_path
from skyfence.llm.staging import staged

BUCKET_ENTRIES = 1 << 20
_MOST_BITS = 30
_UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"


def normalised(text: Column) -> Column:
    """The text with A-Z in lower case and nothing else changed; null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), _UPPER, _UPPER.lower())


def bucket_directory(keys: DataFrame, bucket_entries: int = BUCKET_ENTRIES) -> DataFrame:
    """The bucket of each directory slot: ``slot``, ``depth`` and ``bucket``, the first ``depth`` bits of its keys.

    ``keys`` has one ``key`` (64 bits) per index entry. Buckets split, and the
    directory doubles, while one holds more than ``bucket_entries`` entries; a
    key with more entries than that keeps a bucket of its own that is overfull.
    Every slot has the same number of leading bits, enough to tell all buckets
    apart; slots without keys have no row.
    """
    bits = min(_MOST_BITS, (keys.count() // bucket_entries).bit_length() + 3)
    slots = keys.groupBy(F.shiftrightunsigned("key", 64 - bits).alias("slot")).agg(F.count(F.lit(1)).alias("n"))
    depths = staged(slots, "slots").select("slot", "n", F.explode(F.sequence(F.lit(0), F.lit(bits))).alias("depth"))
    depths = depths.withColumn("bucket", F.expr(f"shiftright(slot, {bits} - depth)"))
    fits = depths.groupBy("depth", "bucket").agg(F.sum("n").alias("held")).where((F.col("held") <= bucket_entries) | (F.col("depth") == bits))
    first = depths.join(fits, ["depth", "bucket"]).groupBy("slot").agg(F.min(F.struct("depth", "bucket")).alias("at"))
    return first.select("slot", "at.depth", "at.bucket", F.lit(bits).alias("slot_bits"))


def _keyed(documents: DataFrame, key_of: Callable[[Column], Column]) -> DataFrame:
    texts = documents.select("doc_id", normalised(F.col("text")).alias("text"))
    return texts.withColumn("key", key_of(F.col("text")).cast("long"))


def _entries(keyed: DataFrame) -> DataFrame:
    """One row per different text, which is compared whole."""
    return keyed.groupBy("key", "text").agg(F.max("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))


def write_index(
    documents: DataFrame, folder: str, bucket_entries: int = BUCKET_ENTRIES, key_of: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """Write an index of all texts of ``documents`` to ``folder``, a sub-folder per bucket, and read it back.

    One row per different text: ``key``, ``keep_id`` (its largest ``doc_id``),
    ``group_size`` and ``chained`` (how many texts share the key).
    """
    entries = staged(_entries(_keyed(documents, key_of)).drop("text"), "entries")
    directory = staged(bucket_directory(entries.select("key"), bucket_entries), "directory")
    bits = directory.agg(F.coalesce(F.max("slot_bits"), F.lit(0))).first()[0]
    placed = entries.withColumn("slot", F.shiftrightunsigned("key", 64 - bits)).join(directory, "slot")
    owned = placed.repartitionByRange("key").withColumn("chained", F.count(F.lit(1)).over(Window.partitionBy("key")))
    name = F.concat_ws("-", "depth", F.hex("bucket"))
    rows = owned.select("key", "keep_id", "group_size", "chained", name.alias("bucket_name")).sortWithinPartitions("bucket_name", "key")
    rows.write.partitionBy("bucket_name").parquet(folder)
    return documents.sparkSession.read.schema("key long, keep_id long, group_size long, chained long, bucket_name string").parquet(folder)


def exact_copies(
    documents: DataFrame, bucket_entries: int = BUCKET_ENTRIES, key_of: Callable[[Column], Column] = F.xxhash64
) -> DataFrame:
    """The document to keep for each row of ``documents`` (``doc_id``, ``text``; others are ignored).

    Texts are copies if they are equal but for the case of A-Z; a null text
    counts as empty, and all empty texts are copies. The largest ``doc_id`` of a
    group is kept; rows that repeat it are all marked kept. Returns ``doc_id``,
    ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` of the compared text.
    """
    index = write_index(documents, new_work_path(documents.sparkSession, "text-index"), bucket_entries, key_of)
    keyed = _keyed(documents, key_of).withColumn("text_sha256", F.sha2("text", 256))
    found = keyed.drop("text").join(index.where("chained = 1"), "key")
    columns = ["doc_id", "keep_id", "group_size", F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False)).alias("kept"), "text_sha256"]
    collided = index.where("chained > 1").select("key").distinct()
    if collided.isEmpty():
        return found.select(*columns)
    chained = keyed.join(staged(collided, "collided-keys"), "key", "left_semi")
    return found.select(*columns).unionByName(chained.join(staged(_entries(chained), "chains"), ["key", "text"]).select(*columns))


def documents_with_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the copies of every document."""
    return exact_copies(spark.read.parquet(f"{tables_dir}/documents.parquet"))
