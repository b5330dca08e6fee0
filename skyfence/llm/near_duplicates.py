"""Near-duplicate documents: a multi-index Hamming join over b-bit MinHash signatures.

A document's signature has ``CHUNKS * CHUNK_SLOTS`` MinHash slots of 8 bits.
Two signatures that differ in fewer than ``2 * CHUNKS`` slots must, by the
pigeonhole principle, have a chunk in which at most one slot differs. So each
chunk is looked up with every choice of one slot left out, and every such pair
of documents meets under some key. Documents at similarity 0.8 share a key with
probability above 0.99999, whatever their signature distance. Links are then
confirmed on the full shingle sets.

Large groups are never expanded into all pairs. Equal sets are one class. Under
each key, members are first compared with two leaders only, one of which differs
from key to key. Classes that keys connect form a cluster, outside of which no
link of theirs can lie. Those that the leaders left outside their cluster's main
component are then compared with the whole cluster, block by block, which
completes the links that decide the components.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skyfence.llm.components import connected_components
from skyfence.llm.staging import staged
from skyfence.llm.text_arrays import byte_codes, mix, shingles, text_slices, words

CHUNKS = 12
CHUNK_SLOTS = 6
SHINGLE_WORDS = 5
LEAST_PERCENT = 80
BLOCK_SHINGLES = 1 << 19
SEPARATORS = b" \t\n\x0b\x0c\r"
_BLOCK = 1 << 14


def _signature(found: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """8 bits of the smallest hash of the set under each seed; long sets go block by block."""
    blocks = (found[i : i + _BLOCK, None] * seeds for i in range(0, len(found), _BLOCK))
    return mix(reduce(np.minimum, (block.min(axis=0) for block in blocks))).astype(np.uint8)


def _keys(signature: np.ndarray) -> np.ndarray:
    """One key for each chunk and each slot left out of it."""
    slots = signature.astype(np.uint64).reshape(CHUNKS, 1, CHUNK_SLOTS)
    keep = ~np.eye(CHUNK_SLOTS, dtype=bool)
    packed = (np.where(keep, slots, np.uint64(0)) << (np.arange(CHUNK_SLOTS, dtype=np.uint64) * np.uint64(8))).sum(axis=2, dtype=np.uint64)
    place = np.arange(CHUNKS * CHUNK_SLOTS, dtype=np.uint64).reshape(CHUNKS, CHUNK_SLOTS)
    return mix(packed + (place << np.uint64(48))).ravel()


def _distinct_shingles(batches: Iterable[pa.RecordBatch], length: int) -> Iterator[tuple[list, list[np.ndarray]]]:
    codes = byte_codes(SEPARATORS)
    for batch in batches:
        ids = batch.column(0).to_pylist()
        for part in text_slices(batch.column(1)):
            found = words(part, codes)
            texts = range(len(part.offsets) - 1)
            sets = [np.unique(shingles(found.hashes[found.offsets[i] : found.offsets[i + 1]], length)) for i in texts]
            yield ids[part.first_row : part.first_row + len(sets)], sets


def _long_lists(arrays: list[np.ndarray]) -> pa.Array:
    ends = np.cumsum([0, *map(len, arrays)])
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(np.concatenate(arrays).view(np.int64)))


def _fingerprints(documents: DataFrame, length: int) -> DataFrame:
    """Set size, a 128-bit digest of the set and the keys of its signature."""
    count = CHUNKS * CHUNK_SLOTS

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seeds = mix(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)
        none = np.empty(0, np.uint8)
        for ids, sets in _distinct_shingles(batches, length):
            digests = [np.array([s.sum(dtype=np.uint64), mix(s).sum(dtype=np.uint64)]) for s in sets]
            signatures = [_signature(s, seeds) if len(s) else none for s in sets]
            columns = [
                pa.array(ids, pa.int64()),
                pa.array([len(s) for s in sets], pa.int64()),
                *(pa.array(np.array([d[i] for d in digests], np.uint64).view(np.int64)) for i in (0, 1)),
                _long_lists([_keys(s) if len(s) else s.view(np.uint64) for s in signatures]),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_shingles", "digest_a", "digest_b", "keys"])

    return documents.mapInArrow(run, "doc_id long, n_shingles long, digest_a long, digest_b long, keys array<long>")


def _shingle_sets(documents: DataFrame, length: int) -> DataFrame:
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, sets in _distinct_shingles(batches, length):
            yield pa.RecordBatch.from_arrays([pa.array(ids, pa.int64()), _long_lists(sets)], ["class_id", "shingles"])

    return documents.mapInArrow(run, "class_id long, shingles array<long>")


def _confirmed(pairs: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose full sets are similar enough."""
    left = sets.select(F.col("class_id").alias("a"), F.col("shingles").alias("set_a"))
    right = sets.select(F.col("class_id").alias("b"), F.col("shingles").alias("set_b"))
    shared = F.size(F.array_intersect("set_a", "set_b"))
    both = F.size("set_a") + F.size("set_b") - shared
    return pairs.join(left, "a").join(right, "b").where(100 * shared >= least_percent * both).select("a", "b")


def _nearest(shared: DataFrame, column: str) -> DataFrame:
    """Each class with that leader it shares most keys with, the likeliest to be linked with it."""
    stars = shared.where(F.col("class_id") != F.col(column)).groupBy(F.col("class_id").alias("a"), F.col(column).alias("b")).count()
    return stars.groupBy("a").agg(F.max_by("b", "count").alias("b"))


def _flat(sets: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """All values of a list column end to end, and the length of each list."""
    lists = sets.combine_chunks()
    return lists.flatten().to_numpy(), lists.value_lengths().to_numpy().astype(np.int64)


def _block_links(apart: pa.Table, members: pa.Table, least_percent: int) -> pa.Table:
    """Links of each class of one block into each other component of another block, counted on full sets."""
    values, sizes = _flat(members["shingles"])
    ids, groups = members["class_id"].to_numpy(), members["group"].to_numpy()
    order = np.argsort(values)
    values, owners = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    ours, our_sizes = _flat(apart["shingles"])
    found_a, found_b = [], []
    our_sets = np.split(ours, np.cumsum(our_sizes))[:-1]
    for class_id, group, own in zip(apart["class_id"].to_pylist(), apart["group"].to_pylist(), our_sets, strict=True):
        starts = np.searchsorted(values, own)
        counts = np.searchsorted(values, own, "right") - starts
        places = np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)
        shared = np.bincount(owners[places], minlength=len(sizes))
        linked = (100 * shared >= least_percent * (len(own) + sizes - shared)) & (groups != group)
        partners = ids[linked][np.unique(groups[linked], return_index=True)[1]]
        found_a += [class_id] * len(partners)
        found_b += partners.tolist()
    return pa.table({"a": pa.array(found_a, pa.int64()), "b": pa.array(found_b, pa.int64())})


def _links_apart(shared: DataFrame, links: DataFrame, sets: DataFrame, least_percent: int) -> DataFrame:
    """The links between components of ``links`` that leaders did not show, one for each class and component at least.

    A cluster's classes are dealt into blocks of about ``BLOCK_SHINGLES`` shingles, and small clusters share a
    block, so a task's memory depends neither on the largest cluster nor on the number of clusters.
    """
    classes = shared.select("class_id", "n_shingles").distinct()
    for name, edges in (("group", links), ("cluster", shared.select("class_id", "elder"))):
        found = connected_components(edges).select(F.col("node").alias("class_id"), F.col("component").alias(name))
        classes = classes.join(found, "class_id", "left").withColumn(name, F.coalesce(name, "class_id"))
    classes = staged(classes, "clusters")

    weight = F.sum("n_shingles")
    groups = classes.groupBy("cluster", "group").agg(weight.alias("weight"))
    clusters = groups.groupBy("cluster").agg(
        F.max_by("group", "weight").alias("main"), F.sum("weight").alias("all"), (F.sum("weight") - F.max("weight")).alias("rest")
    )
    blocks = {name: F.ceil(F.col(name) / BLOCK_SHINGLES).cast("int") for name in ("all", "rest")}
    split = staged(clusters.where("rest > 0").select("cluster", "main", "all", *(c.alias(f"{n}_blocks") for n, c in blocks.items())), "split")
    small = F.col("all_blocks") == 1
    total = split.where(small).agg(F.sum("all")).first()[0] or 0
    cell = F.when(small, F.pmod(F.xxhash64("cluster"), F.lit(total // BLOCK_SHINGLES + 1))).otherwise(F.col("cluster"))
    dealt = classes.join(split, "cluster").join(sets, "class_id").withColumn("cell", cell).withColumn("small", small)

    def block(name: str) -> Column:
        return F.pmod(F.xxhash64("class_id"), F.col(name)).cast("int")

    def every(name: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(name) - 1))

    place = ["small", "cell", "rest_block", "all_block"]
    apart = dealt.where(F.col("group") != F.col("main")).withColumn("apart", F.lit(True))
    apart = apart.withColumn("rest_block", block("rest_blocks")).withColumn("all_block", every("all_blocks"))
    members = dealt.withColumn("apart", F.lit(False))
    members = members.withColumn("all_block", block("all_blocks")).withColumn("rest_block", every("rest_blocks"))
    columns = [*place, "apart", "class_id", "group", "shingles"]

    def compare(rows: pa.Table) -> pa.Table:
        return _block_links(rows.filter(rows["apart"]), rows.filter(pc.invert(rows["apart"])), least_percent)

    return apart.select(*columns).unionByName(members.select(*columns)).groupBy(*place).applyInArrow(compare, "a long, b long")


def near_duplicate_components(
    documents: DataFrame, shingle_words: int = SHINGLE_WORDS, least_percent: int = LEAST_PERCENT
) -> DataFrame:
    """Per document, its shingle count, class and component.

    Words are runs of characters other than ASCII white space, compared without
    regard to A-Z case; a document's set holds its distinct runs of
    ``shingle_words`` words, or the whole text if it has fewer. Two documents
    are linked if their sets share at least ``least_percent`` percent of their
    union. ``class_id`` is the smallest ``doc_id`` with an equal set,
    ``component_id`` the smallest that links can reach. Null, empty and blank
    texts have no shingles and are alone. ``documents`` needs ``doc_id``, unique
    and not null, and ``text``; other columns are ignored.
    """
    texts = documents.select(F.col("doc_id").cast("long"), "text")
    prints = staged(_fingerprints(texts, shingle_words), "fingerprints")
    digest = ["digest_a", "digest_b"]
    classes = prints.where("n_shingles > 0").groupBy(*digest).agg(F.min("doc_id").alias("class_id"))
    classes = staged(classes, "classes")
    singles = prints.join(classes.select(F.col("class_id").alias("doc_id")), "doc_id", "left_semi")
    postings = singles.select(F.col("doc_id").alias("class_id"), "n_shingles", F.explode("keys").alias("key"))

    # Exclusive or with the key orders members differently under every key, so each key gets a leader of its own
    # beside its elder, which many keys have in common.
    leaders = postings.groupBy("key").agg(
        F.min("class_id").alias("elder"),
        F.min(F.col("class_id").bitwiseXOR(F.col("key"))).bitwiseXOR(F.col("key")).alias("leader"),
        F.count(F.lit(1)).alias("n"),
    )
    shared = staged(postings.join(leaders.where("n > 1").drop("n"), "key"), "postings")
    met = shared.select("class_id").distinct().withColumnRenamed("class_id", "doc_id")
    sets = staged(_shingle_sets(texts.join(met, "doc_id", "left_semi"), shingle_words), "shingles")

    nearest = _nearest(shared, "leader").unionByName(_nearest(shared, "elder")).distinct()
    links = staged(_confirmed(nearest, sets, least_percent), "confirmed")
    more = staged(_links_apart(shared, links, sets, least_percent), "links-apart")
    final = connected_components(links.unionByName(more))

    roots = classes.join(final.withColumnRenamed("node", "class_id"), "class_id", "left").select(
        *digest, "class_id", F.coalesce("component", "class_id").alias("component_id")
    )
    return prints.select("doc_id", "n_shingles", *digest).join(roots, digest, "left").select(
        "doc_id",
        "n_shingles",
        F.coalesce("class_id", "doc_id").alias("class_id"),
        F.coalesce("component_id", "doc_id").alias("component_id"),
    )


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Components of documents that share 80 % of their word pairs, and the one document kept of each."""
    found = near_duplicate_components(spark.read.parquet(f"{tables_dir}/documents.parquet"), shingle_words=2)
    return found.withColumn("kept", F.col("doc_id") == F.col("component_id"))
