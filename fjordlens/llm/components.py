"""Connected components of a large set of links, computed by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fjordlens.operators.materialize import materialize, release


def connected_components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node that it can reach.

    ``links`` has two columns of node numbers; direction, repeats and order don't
    matter, and links with a null end or to the node itself are ignored.  Returns
    ``node`` and ``component``, one row per node that has a link.

    Each step points every node's larger neighbours at its smallest neighbour and
    then every node's smaller neighbours at the smallest of them, until only stars
    remain.  The number of steps grows with the logarithm of the longest chain, and
    no node's neighbours are ever gathered in one place.
    """
    a, b = (F.col(name) for name in links.columns[:2])
    links = (links.where(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("to")).distinct())
    stars, before = materialize(links), None
    while True:
        count = _fingerprint(stars)
        if count == before:
            return stars.select("node", F.col("to").alias("component")).union(
                stars.select("to", "to").distinct())
        both = stars.union(stars.select("to", "node"))
        smallest = _smallest(both)
        larger = materialize(_repoint(both, smallest).where("node > to").distinct())
        release(stars, smallest)
        smallest = _smallest(larger)
        closer = materialize(_repoint(larger, smallest).union(smallest).where("node > to").distinct())
        release(larger, smallest)
        stars, before = closer, count


def _smallest(links: DataFrame) -> DataFrame:
    """The smallest of each node and its neighbours, stored so that a join with it can split a node of many links."""
    return materialize(links.groupBy("node").agg(F.least("node", F.min("to")).alias("to")))


def _repoint(links: DataFrame, smallest: DataFrame) -> DataFrame:
    """Replace each link (node, neighbour) by (neighbour, smallest of node and its neighbours)."""
    return links.join(smallest.withColumnRenamed("to", "smallest"), "node").select(
        F.col("to").alias("node"), F.col("smallest").alias("to"))


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first())
