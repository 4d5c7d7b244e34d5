"""Connected components of a distributed graph, in DataFrame operations.

Every round hangs each node's neighbours on the smallest node it knows, first
for larger and then for smaller neighbours, until all components are stars.
The number of rounds grows with the logarithm of the graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F

from ledgerkit.session import cut_lineage


def connected_components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of an edge.

    Edges with a NULL end are ignored, as are loops; an empty table gives an
    empty result.
    """
    joined = joined_nodes(edges, a, b)
    return joined.union(joined.select("component", "component").distinct())


def joined_nodes(edges: DataFrame, a: str, b: str) -> DataFrame:
    """Like ``connected_components``, without the smallest node of each component."""
    least = F.min("v").over(Window.partitionBy("u"))
    known, now = _stored(edges.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v"))
    before = None
    while now["n"] and now != before:
        before = now
        both = _by_node(known.select(F.inline(F.array(F.struct("u", "v"), F.struct(F.col("v").alias("u"), F.col("u").alias("v"))))))
        large = _by_node(both.withColumn("m", F.least("u", least)).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        # A node hangs on its smallest neighbour, and so do its other neighbours.
        known, now = _stored(large.withColumn("m", least).select(
            F.when(F.col("v") == F.col("m"), F.col("u")).otherwise(F.col("v")).alias("u"), F.col("m").alias("v")))
    return known.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _stored(edges: DataFrame) -> tuple[DataFrame, dict]:
    """``edges`` with their lineage cut, and a count and checksum of them, taken while they are stored."""
    seen = Observation()
    checksum = F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))
    return cut_lineage(edges.observe(seen, F.count("*").alias("n"), checksum.alias("checksum"))), seen.get


def _by_node(edges: DataFrame) -> DataFrame:
    """Each edge once, with all edges of a ``u`` in one partition, so that what is asked of ``u`` next moves no rows."""
    return edges.repartition("u").dropDuplicates(["u", "v"])
