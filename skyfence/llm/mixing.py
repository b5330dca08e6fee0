"""Mix sources to target weights along a training run, in the manner of a curriculum.

Every source has a weight that moves in a straight line from the start of the
run to its end. Its documents form a stream of words in a fixed random order.
The integral of the weight says how much of that stream is due by any moment,
so its inverse gives each document its position in the run. Sorting all
documents by position gives the training order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skyfence.llm.staging import staged

SOURCE_WEIGHTS = (5, 2, 1)
# First and last weight of each source over the run; repeats like SOURCE_WEIGHTS.
SOURCE_RAMPS = ((2.0, 1.0), (1.0, 1.0), (1.0, 2.0))
MOST_PASSES = 3
WORD = r"[^\x20\x09-\x0D]+"
_STREAM_PARTS = 1024


def source_targets(sizes: DataFrame, weights: tuple = SOURCE_WEIGHTS, ramps: tuple = SOURCE_RAMPS, most_passes: int = MOST_PASSES) -> DataFrame:
    """Words due from each source, from rows of ``source`` and ``size``.

    Sources take ``weights`` in turn, by code point with null last, and share as
    many words as there are. None gets more than ``most_passes`` times its size;
    what is over goes to the others by weight. The common level at which that
    settles is the highest of those found when sources fill up one by one.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last()))

    def in_turn(values: tuple) -> F.Column:
        return F.element_at(F.array(*map(F.lit, values)), (turn - 1) % len(values) + 1)

    weighed = totals.select(
        "source",
        "source_size",
        in_turn(tuple(map(float, weights))).alias("weight"),
        in_turn(tuple(r[0] for r in ramps)).alias("first"),
        in_turn(tuple(r[1] for r in ramps)).alias("last"),
    )
    fills = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    full = F.coalesce(F.sum(F.col("source_size") * most_passes).over(fills.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    still = F.sum("weight").over(fills.rowsBetween(0, Window.unboundedFollowing))
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    level = (F.sum("source_size").over(everything) - full) / still
    return (
        weighed.withColumn("level", level)
        .withColumn("target", F.least(F.col("source_size") * F.lit(float(most_passes)), F.col("weight") * F.max("level").over(everything)))
        .drop("level", "weight")
    )


def plan_mix(
    documents: DataFrame, weights: tuple = SOURCE_WEIGHTS, ramps: tuple = SOURCE_RAMPS, most_passes: int = MOST_PASSES
) -> DataFrame:
    """How often each document is used, and where in the run.

    ``size`` is the number of words in the text. A source's stream repeats its
    documents in an order drawn from their ids until its target is met, to the
    nearest document; ``taken`` is the words used, ``positions`` the places
    (0 to 1) of each use. Texts that are null or without words have size 0 and
    are never used; a null source is a source of its own. One row per row of
    ``documents`` (``doc_id``, ``source``, ``text``; others are ignored); the
    same input always gives the same plan.
    """
    counted = documents.select(
        F.col("doc_id"), F.col("source"), F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")
    )
    draw = F.xxhash64("doc_id")
    sizes = staged(counted.withColumn("part", F.pmod(draw, F.lit(_STREAM_PARTS))), "sizes")
    targets = source_targets(sizes, weights, ramps, most_passes)

    # A large source is summed in parts, each of which only needs the total of those before it.
    parts = sizes.groupBy("source", "part").agg(F.sum("size").alias("part_size"))
    earlier = Window.partitionBy("source").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.withColumn("start", F.coalesce(F.sum("part_size").over(earlier), F.lit(0)))
    starts = starts.join(targets.withColumnRenamed("source", "of"), F.col("source").eqNullSafe(F.col("of")))
    starts = starts.select(F.col("source").alias("of"), F.col("part").alias("of_part"), "start", "source_size", "target", "first", "last")
    within = Window.partitionBy("source", "part").orderBy(draw, "doc_id", "size").rowsBetween(Window.unboundedPreceding, 0)
    placed = sizes.withColumn("through", F.sum("size").over(within)).join(
        starts, F.col("source").eqNullSafe(F.col("of")) & (F.col("part") == F.col("of_part"))
    )

    middle = F.col("start") + F.col("through") - F.col("size") / 2
    passes = F.when(F.col("size") > 0, F.ceil((F.col("target") - F.col("middle")) / F.col("source_size"))).otherwise(0)

    def position(turn: F.Column) -> F.Column:
        share = (F.col("middle") + turn * F.col("source_size")) / F.col("target")
        first, last = F.col("first"), F.col("last")
        return (first + last) * share / (first + F.sqrt(first * first + (last * last - first * first) * share))

    turns = F.when(F.col("passes") > 0, F.sequence(F.lit(0).cast("long"), F.col("passes") - 1)).otherwise(F.array().cast("array<long>"))
    return (
        placed.withColumn("middle", middle)
        .withColumn("passes", F.greatest(passes, F.lit(0)).cast("long"))
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            (F.col("passes") * F.col("size")).alias("taken"),
            F.transform(turns, position).alias("positions"),
        )
    )


def training_order(documents: DataFrame) -> DataFrame:
    """The documents as they are trained on: repeated as planned, range-sorted by ``position``.

    That column is added last, in place of one of the documents with its name. Rows
    that repeat an id are used alike; rows without one are not used.
    """
    uses = plan_mix(documents).dropDuplicates(["doc_id"]).select(F.col("doc_id").alias("used_id"), F.explode("positions").alias("position"))
    kept = documents.drop("position")
    placed = kept.alias("whole").join(uses.alias("uses"), F.col("whole.doc_id") == F.col("uses.used_id"))
    return placed.select(*(F.col(f"whole.`{c}`") for c in kept.columns), "uses.position").orderBy("position", "doc_id")


def mixed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The mix of all sources: each document's share of it, in the order of first use, unused ones last."""
    plan = plan_mix(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    first = F.try_element_at("positions", F.lit(1))
    return plan.withColumn("first_position", first).orderBy(F.col("first_position").asc_nulls_last(), "doc_id")
