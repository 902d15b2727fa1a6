"""Connected components of a graph given by its links, by alternating large and small stars.

Each round joins every node's links to the least node next to it (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014).  All steps are aggregates and joins over the links; nothing is gathered.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerlens.session import materialize


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("hi", "lo"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """For every node that has a link to another: node and component, the least node it can reach.

    Links may repeat, run either way, or join a node to itself; those with a null end count for nothing.
    """
    links = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("hi"), F.least(a, b).alias("lo")).distinct()
    links = materialize(links, "links")
    before, now = None, _state(links)
    while now != before:
        # Minima are stored before they are joined, so that the join can split a node with very many links.
        ends = links.select(F.col("lo").alias("node"), F.lit(None).cast(links.schema["lo"].dataType).alias("low")).union(links.select("hi", "lo"))
        least = materialize(ends.groupBy("node").agg(F.coalesce(F.min("low"), "node").alias("least")), "least")
        links = links.join(least, links.lo == least.node).select("hi", F.col("least").alias("lo")).distinct()
        links = materialize(links, "links")
        least = materialize(links.groupBy("hi").agg(F.min("lo").alias("least")), "least")
        links = links.join(least, "hi").where("lo != least").select(F.col("lo").alias("hi"), F.col("least").alias("lo")).union(least).distinct()
        links = materialize(links, "links")
        before, now = now, _state(links)
    roots = links.select(F.col("lo").alias("node"), F.col("lo").alias("component")).distinct()
    return links.select(F.col("hi").alias("node"), F.col("lo").alias("component")).union(roots)
