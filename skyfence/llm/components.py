"""Connected components of a link table, by alternating star steps over joins.

Each round points every node's larger neighbours, then its smaller ones, at the
smallest neighbour known, until every component is a star around its smallest
node. A node with very many links costs no more than its rows: minima are
pre-aggregated and skewed joins can be split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skyfence.llm.staging import staged


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("node").alias("other"), F.col("other").alias("node")))
    smallest = both.groupBy("node").agg(F.min("other").alias("low")).select("node", F.least("node", "low").alias("low"))
    return both.join(smallest, "node").where("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def _smaller_to_smallest(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("node").agg(F.min("other").alias("low"))
    moved = links.join(smallest, "node").where("other > low").select(F.col("other").alias("node"), F.col("low").alias("other"))
    return moved.unionByName(smallest.select("node", F.col("low").alias("other")))


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node can reach, as ``node`` and ``component``.

    ``links`` has two columns of one orderable type; direction, repeats, null
    ends and self-links do not matter. Nodes without links, and the smallest
    node of each component, have no row.
    """
    a, b = (F.col(c) for c in links.columns)
    current = staged(links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("other")).distinct(), "links")
    before = None
    while True:
        state = current.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        if state == before:
            return current.select("node", F.col("other").alias("component"))
        before = state
        current = staged(_smaller_to_smallest(_larger_to_smallest(current)).distinct(), "links")
