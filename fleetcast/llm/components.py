"""Connected components of links, kept in tables on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetcast.llm.tables import stored


def smallest_reachable(links: DataFrame) -> DataFrame:
    """(node, root) for every node of ``links`` (a, b: long): ``root`` is the
    smallest node of its component; roots have a row too.

    Rounds of two steps turn the links into one star per component. First each
    node ties its larger neighbours to its smallest one, then its smaller ones.
    Both keep the components and need few rounds even for long chains. Each step
    is a minimum per node, summed up before the shuffle, and a join on the node.
    """
    links = stored(_downwards(links.select(F.col("a").alias("u"), F.col("b").alias("v"))), "links")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        larger = _tie(both, F.col("v") > F.col("u"))
        links = stored(_tie(stored(larger, "links"), F.lit(True), own=True), "links")
    nodes = links.select(F.col("u").alias("node"), F.col("v").alias("root"))
    return nodes.unionByName(nodes.select(F.col("root").alias("node"), "root").distinct())


def _tie(links: DataFrame, chosen, own: bool = False) -> DataFrame:
    """Tie the chosen neighbours v of each u, and u itself if ``own``, to u's smallest neighbour."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    tied = links.where(chosen).join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
    return _downwards(tied.unionByName(least.select("u", F.col("m").alias("v"))) if own else tied)


def _downwards(links: DataFrame) -> DataFrame:
    """Distinct links from the larger to the smaller node."""
    return links.where("u != v").select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v")), F.bit_xor(F.xxhash64("v", "u"))).first())
