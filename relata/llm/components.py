"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relata.llm.tables import stored


def components(edges: DataFrame) -> DataFrame:
    """The smallest node reachable from every node of an edge table (``a``, ``b``).

    Returns ``node`` and ``root`` for each node that has an edge to another one.  Edges
    are rewritten in turns: every node links its larger neighbours, then its smaller
    ones, to the smallest node it knows.  Stars remain, after a number of turns that
    grows with the logarithm of the graph's size.  Null nodes are left out.
    """
    links = stored(edges.where("a != b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := _digest(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        links = _relink(both, "b > a").where("a != b").distinct()
        links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")),
                       "components")
        links = stored(_relink(links, "true").union(_smallest(links).select("a", "low"))
                       .where("a != b").distinct(), "components")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _smallest(links: DataFrame) -> DataFrame:
    return links.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("low"))


def _relink(links: DataFrame, which: str) -> DataFrame:
    """Link the neighbours b of each node a to the smallest node among a and them.

    The smallest nodes are written first, so that Spark can split a node with very many links.
    """
    return links.join(stored(_smallest(links), "components"), "a").where(which).select(
        F.col("b").alias("a"), F.col("low").alias("b"))


def _digest(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first())
