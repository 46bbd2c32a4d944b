"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ordermart.llm.storage import stored


def _to_least(links: DataFrame) -> DataFrame:
    """Each ``a`` with the least of its ``b`` in every row."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return links.join(least, "a")


def _are_stars(links: DataFrame) -> bool:
    """Whether each node is linked to one smaller node at most, and to none if a larger one is linked to it."""
    ends = links.select(F.explode(F.array(
        F.struct(F.col("a").alias("node"), F.lit(1).alias("smaller"), F.lit(0).alias("larger")),
        F.struct(F.col("b").alias("node"), F.lit(0).alias("smaller"), F.lit(1).alias("larger")),
    )).alias("end")).select("end.*")
    nodes = ends.groupBy("node").agg(F.sum("smaller").alias("smaller"), F.max("larger").alias("larger"))
    return nodes.where("smaller > 1 or smaller = 1 and larger = 1").count() == 0


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the least node it is linked to by any path.

    ``links`` has ``a`` and ``b``.  Each round ties all neighbours of a node to
    the least among them, first its larger ones and then its smaller ones, until every component is a
    star.  The rounds grow with the logarithm of the longest path, and rows never exceed twice the links.
    Nodes without links to others have no row.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links"
    )
    while not _are_stars(links):
        both = links.union(links.select("b", "a"))
        larger = _to_least(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        tied = _to_least(larger)
        smaller = tied.select("a", F.col("least").alias("b")).union(tied.where("b <> least").select("b", "least"))
        links = stored(smaller.distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
