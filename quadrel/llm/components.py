"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quadrel.llm.stored import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node``, ``component`` for every node of the links ``(a, b)`` of type long.

    ``component`` is one of the component's nodes.  In each round every node joins
    the neighbour (or itself) that comes first in an order drawn anew by hashing,
    and the links are drawn between what remains.  Each round takes away a fixed
    share of the nodes on average, for chains as well as for stars, so the number
    of rounds grows with the logarithm of the largest component.  A node's
    neighbours are only ever reduced to their first, never gathered.
    """
    links = stored(links.select("a", "b").where("a <> b").distinct())
    members = None
    turn = 0
    while not links.isEmpty():
        turn += 1
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        order = F.struct(F.xxhash64("b", F.lit(turn)), "b")
        own = F.struct(F.xxhash64("a", F.lit(turn)), F.col("a").alias("b"))
        joined = stored(
            both.groupBy("a")
            .agg(F.min(order).alias("first"))
            .select("a", F.least("first", own)["b"].alias("into"))
        )
        moved = joined.select(F.col("a").alias("component"), "into")
        if members is None:
            members = joined.select(F.col("a").alias("node"), F.col("into").alias("component"))
        else:
            members = stored(
                members.join(moved, "component", "left").select(
                    "node", F.coalesce("into", "component").alias("component")
                )
            )
        links = stored(
            links.join(joined, "a")
            .select(F.col("b").alias("a"), F.col("into").alias("x"))
            .join(joined, "a")
            .select(F.least("x", "into").alias("a"), F.greatest("x", "into").alias("b"))
            .where("a <> b")
            .distinct()
        )
    if members is None:
        return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return members
