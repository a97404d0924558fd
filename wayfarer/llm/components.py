"""Connected components of a large link table, by alternating star contractions.

Each round links every node to the smallest node it knows, first through its larger and then through
its smaller neighbours, until every component is one star around its smallest node. A node's links
are aggregated, never gathered, so a node with very many links is no burden on one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wayfarer.session import materialize


def _large_star(links: DataFrame) -> DataFrame:
    """Connect the larger neighbours of every node to the smallest node next to it."""
    both = links.select("a", "b").unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    return both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(links: DataFrame) -> DataFrame:
    """Connect every node and its smaller neighbours to the smallest of them (a > b in all links).

    The link to the smallest neighbour itself stays; every other one moves there.
    """
    least = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(least, "a").select(F.when(F.col("b") != F.col("m"), F.col("b")).otherwise(F.col("a")).alias("a"), F.col("m").alias("b"))


def _are_stars(links: DataFrame) -> bool:
    """Whether every node either has larger neighbours only or exactly one smaller neighbour and no other."""
    ends = links.select("a", F.lit(1).alias("down"), F.lit(0).alias("up")).unionAll(
        links.select(F.col("b").alias("a"), F.lit(0), F.lit(1)))
    nodes = ends.groupBy("a").agg(F.sum("down").alias("down"), F.max("up").alias("up"))
    return nodes.agg(F.count_if(F.expr("down > 1 or (down = 1 and up = 1)"))).first()[0] == 0


def component_links(links: DataFrame) -> DataFrame:
    """(node, component) of every linked node except the smallest of its component, as a stored table.

    The links (a, b) are undirected; repeated links, links of a node with itself and nulls are ignored.
    They are read several times, so pass a stored table.
    """
    links = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    while True:
        links = materialize(_small_star(_large_star(links)).distinct())
        if _are_stars(links):
            return links.select(F.col("a").alias("node"), F.col("b").alias("component"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component): every linked node with the smallest node that it reaches, itself included.

    Links are those of :func:`component_links`. An empty link table gives an empty result.
    """
    found = component_links(links)
    return found.unionAll(found.select(F.col("component").alias("node"), "component").distinct())
