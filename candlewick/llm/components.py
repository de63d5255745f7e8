"""Connected components of a link table, by joins and groupings alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from candlewick.session import materialize


def _digest(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first())


def connected_components(links: DataFrame, first: str = "a", second: str = "b") -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every linked node.

    Links have no direction and may repeat; a link from a node to itself is
    ignored, and so is one with a null end. Nodes may be of any type that has
    an order. Each round hangs every node's neighbours on its smallest one,
    first the larger neighbours, then the smaller, so long chains shrink fast.
    Only minima are taken per node, never its list of neighbours, and the
    joins run on stored tables, which lets Spark split a node with very many
    links over several tasks.
    """
    a, b = F.col(first), F.col(second)
    edges = materialize(links.where(a != b).select(F.greatest(a, b).alias("high"),
                                                   F.least(a, b).alias("low")).distinct())
    before, now = None, _digest(edges)
    while now != before:
        ends = edges.select(F.col("low").alias("node"), F.col("high").alias("other")).union(
            edges.select("high", "low"))
        least = materialize(ends.groupBy("node").agg(F.min("other").alias("other"))
                                .select(F.col("node").alias("low"),
                                        F.least("node", "other").alias("least")))
        hung = materialize(edges.join(least, "low").select("high", F.col("least").alias("low"))
                                .distinct())
        least = materialize(hung.groupBy("high").agg(F.min("low").alias("least")))
        rest = (hung.join(least, "high").where("low != least")
                    .select(F.col("low").alias("high"), F.col("least").alias("low")))
        edges = materialize(least.select("high", F.col("least").alias("low")).union(rest)
                                 .distinct())
        before, now = now, _digest(edges)
    return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        edges.select("low", "low").distinct())
