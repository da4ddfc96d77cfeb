"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from isobar.llm.common import stored


def _oriented(links: DataFrame) -> DataFrame:
    return links.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _mark(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def connected_components(links: DataFrame) -> DataFrame:
    """`node` and `component`, its smallest reachable node, for every node with a link.

    `links` has two long columns, a and b; nulls, loops and repeats are ignored.  Each round
    first links every node's larger neighbours to its smallest one, then its smaller
    neighbours; the graph turns into stars around the components' smallest nodes after a
    number of rounds that grows with the logarithm of its size.  Links never gather in one
    place: each step is a minimum per node and a join.
    """
    now = stored(_oriented(links.where("a IS NOT NULL AND b IS NOT NULL")), "links")
    mark = _mark(now)
    while mark[0]:
        both = now.union(now.select("b", "a"))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).withColumn("low", F.least("a", "low"))
        larger = _oriented(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a")
        after = stored(_oriented(smaller.select("a", F.col("low").alias("b")).union(smaller.select("b", "low"))), "links")
        before, mark = mark, _mark(after)
        now = after
        if mark == before:
            break
    stars = now.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.union(stars.select("component", "component").distinct())
