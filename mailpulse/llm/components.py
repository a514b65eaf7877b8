"""Connected components of a large graph, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailpulse.session import reliable_checkpoint


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Each edge ``(a, b)`` with ``low``, the smallest of ``a`` and its neighbours."""
    low = edges.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return edges.join(low, "a")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node is connected with.

    ``edges`` has columns ``a`` and ``b``. In turn, every node links its larger neighbours
    and then its smaller ones to the smallest node it knows, until only stars are left. A
    node with very many neighbours never gathers them in one row.

    Returns ``node, root`` for every node but the roots themselves.
    """
    edges = reliable_checkpoint(edges.where("a != b").select("a", "b").distinct())
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        down = large.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
        small = _to_smallest(down)
        edges = reliable_checkpoint(
            small.select("a", F.col("low").alias("b"))
            .unionByName(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a != b")
            .distinct()
        )
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20)"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
