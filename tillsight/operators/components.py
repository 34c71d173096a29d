"""Connected components of a graph that is as large as the data."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _lowest(links: DataFrame) -> DataFrame:
    return links.groupBy("node").agg(F.min("other").alias("low"))


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Nodes of ``edges`` (columns ``a`` and ``b``) with the smallest node of their component.

    Returns ``node`` and ``root`` for every node but the roots themselves.  Each
    pass hooks a node's neighbours to its smallest one (first the larger
    neighbours, then the smaller), so the number of passes grows with the
    logarithm of the longest chain, and no node's neighbours are ever gathered.
    Edges with a null end are ignored.  ``keep`` writes the links of a pass to a
    table and returns the written one, which cuts the lineage.
    """
    links = keep(edges.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other"))
                 .filter("a is not null and b is not null and a <> b").distinct())
    before = None
    while True:
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if state == before:
            return links.withColumnRenamed("other", "root")
        before = state
        both = links.union(links.select("other", "node"))
        larger = (both.join(_lowest(both), "node").filter("other > node")
                  .select(F.col("other").alias("node"), F.least("node", "low").alias("other")).distinct())
        smaller = larger.join(_lowest(larger), "node")
        links = keep(smaller.select("node", F.col("low").alias("other"))
                     .union(smaller.select("other", "low").filter("other <> low")).distinct())
