"""Connected components of a graph of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedlens.llm.storage import delete_saved, saved


def _with_least(edges: DataFrame) -> DataFrame:
    """``edges`` with the smallest neighbour ``m`` of each ``u``.

    The minimum is aggregated before the shuffle and joined back, so that adaptive execution can
    split the links of a node that has very many.
    """
    return edges.join(edges.groupBy("u").agg(F.min("v").alias("m")), "u")


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every end of a link.

    ``links`` has the ends ``a`` and ``b``, of any type that can be ordered and hashed. Alternating star
    contraction: links move to the smallest neighbour until each component is a star. The number
    of rounds grows with the logarithm of the number of nodes.
    """
    edges = saved(links.where("a != b").select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct(), "stars")
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
        large = (_with_least(edges.union(edges.select("v", "u"))).where("v > u")
                 .select(F.col("v").alias("u"), F.least("u", "m").alias("v")).distinct())
        small = _with_least(large)
        shorter = saved(small.select(F.col("v").alias("u"), F.col("m").alias("v")).where("u != v")
                        .union(small.select("u", F.col("m").alias("v"))).distinct(), "stars")
        delete_saved(edges)
        edges = shorter
    return edges.select(F.col("u").alias("node"), F.col("v").alias("root")).union(
        edges.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct())
