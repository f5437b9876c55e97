"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from visitflow.llm.storage import saved


def connected_components(links: DataFrame) -> DataFrame:
    """The component of every node in `links` (columns `a`, `b`): columns `node`, `root`, its smallest node.

    Alternates two rewritings of the link table until it stands still: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones. Both keep components intact and end in one
    star per component. All work is joins and grouped minima, so no component ever has to fit on one machine.
    A link of a node to itself, or with a null end, is ignored.
    """
    links = links.select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low"))
    links = saved(links.where("high > low").distinct())
    seen = None
    while True:
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if now == seen:
            return links.select(F.col("high").alias("node"), F.col("low").alias("root")).unionByName(
                links.select(F.col("low").alias("node"), F.col("low").alias("root")).distinct()
            )
        seen = now
        links = saved(_joined_to_smallest_below(_joined_to_smallest(links)))


def _joined_to_smallest(links: DataFrame) -> DataFrame:
    both = links.select(F.col("low").alias("node"), F.col("high").alias("other")).unionByName(
        links.select(F.col("high").alias("node"), F.col("low").alias("other"))
    )
    smallest = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(smallest, "node")
        .select(F.col("other").alias("high"), F.least("node", "least").alias("low"))
        .distinct()
    )


def _joined_to_smallest_below(links: DataFrame) -> DataFrame:
    smallest = links.groupBy("high").agg(F.min("low").alias("least"))
    moved = links.join(smallest, "high").select(F.col("low").alias("high"), F.col("least").alias("low"))
    return moved.where("high > low").unionByName(smallest.select("high", F.col("least").alias("low"))).distinct()
