"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from barflow.llm.corpus import stored


def _pulled(links: DataFrame) -> DataFrame:
    """One round: each node links its larger neighbours, then its smaller ones, to the least it knows."""
    both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("low"))
    links = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
             .union(least.where("low < a").select("a", F.col("low").alias("b"))).where("a > b"))
    least = links.groupBy("a").agg(F.min("b").alias("low"))
    return (links.join(least, "a").where("b > low").select(F.col("b").alias("a"), F.col("low").alias("b"))
            .union(least.select("a", F.col("low").alias("b"))).distinct())


def _settled(links: DataFrame) -> bool:
    """Whether every node has one link and points at a node that has none."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up")).union(links.select("b", F.lit(0)))
    open_nodes = ends.groupBy("node").agg(F.sum("up").alias("up"), F.min("up").alias("low")).where("up > 1 or up > low")
    return open_nodes.agg(F.count("*")).first()[0] == 0


def connected_components(links: DataFrame) -> DataFrame:
    """Columns node and component, its smallest reachable node, for every node of links (a, b) but roots.

    Links may repeat and point either way; a link of a node to itself says nothing. Rounds go on
    until each node points straight at its root, a number that grows with the logarithm of the
    longest path. No group is gathered: nodes with very many links are only aggregated and joined.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    links = stored(links, "components")
    while not _settled(links):
        links = stored(_pulled(links), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("component"))
