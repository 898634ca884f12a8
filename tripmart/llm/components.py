"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.shared import saved


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each node and its neighbours linked to the smallest of them instead.

    links has (a, b) with a > b. The neighbours above a node and those below it are treated in
    turn, which halves the distance to the component's smallest node without ever adding links.
    """
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    smallest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    upper = (
        links.select(F.col("b").alias("a"), F.col("a").alias("b")).join(smallest, "a")
        .select(F.col("b").alias("a"), F.col("low").alias("b"))
    ).distinct()
    lowest = upper.groupBy("a").agg(F.min("b").alias("low"))
    lower = upper.join(lowest, "a")
    return (
        lower.select("a", F.col("low").alias("b"))
        .unionAll(lower.select(F.col("b").alias("a"), F.col("low").alias("b")))
        .where("a > b").distinct()
    )


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, smallest) for every node of the links (a, b), except the smallest ones themselves.

    Each round is written to the shared folder; the rounds grow with the logarithm of the
    longest chain. Links of a node to itself are ignored.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        links = saved(links, "links")
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("smallest"))
        before = state
        links = _to_smallest(links)
