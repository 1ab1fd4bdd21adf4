"""Connected components of a graph that only exists as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from staylens.workspace import materialize

def components(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (columns a, b); root is the smallest node that can be reached.

    Links are rewritten until every node hangs on its root: each node
    first hands its larger neighbours to its smallest neighbour, then its
    smaller ones. No node's neighbours are ever gathered in one row, every
    round is a checkpointed table, and the number of rounds grows with the
    logarithm of the longest chain.
    """
    links = materialize(oriented(links))
    before = None
    while (now := signature(links)) != before:
        before = now
        both = links.union(links.select("low", "high")).toDF("node", "other")
        least = both.groupBy("node").agg(F.least(F.min("other"), "node").alias("root"))
        larger = oriented(both.where("other > node").join(least, "node").select("other", "root"))
        least = larger.groupBy("high").agg(F.min("low").alias("root"))
        smaller = larger.join(least, "high").select(F.when(F.col("low") == F.col("root"), F.col("high")).otherwise(F.col("low")), "root")
        links = materialize(oriented(smaller.union(least)))
    return links.toDF("node", "root").union(links.select("low", "low").distinct())


def oriented(links: DataFrame) -> DataFrame:
    """Distinct links as (high, low), without those from a node to itself."""
    a, b = (F.col(c) for c in links.toDF("a", "b").columns)
    return links.toDF("a", "b").where(a != b).select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).distinct()


def signature(links: DataFrame) -> tuple[int, int]:
    """Number of links and a checksum of them, to see whether a round changed anything."""
    row = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
    return row[0], row[1]
