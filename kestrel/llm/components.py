"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node: ``node`` and ``component``.

    ``links`` has columns ``a`` and ``b``. Each step hangs the larger neighbours of a node, then
    the smaller ones, on the smallest of them, and writes the links. When nothing changes, every
    node hangs on the smallest node of its component; that takes a logarithmic number of steps.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("high"), F.least("a", "b").alias("low")).distinct()
    before = None
    by_node, by_high = Window.partitionBy("node"), Window.partitionBy("high")
    while True:
        edges = stored(edges, "links")
        state = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("high", "low"))).first()
        if state == before:
            return edges.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
                edges.select("low", "low").distinct()
            )
        before = state
        both = edges.select(F.col("high").alias("node"), F.col("low").alias("other")).union(edges.select("low", "high"))
        larger = both.withColumn("least", F.least("node", F.min("other").over(by_node))).where("other > node")
        edges = larger.select(F.col("other").alias("high"), F.col("least").alias("low")).distinct()
        smaller = edges.withColumn("least", F.min("low").over(by_high))
        edges = (
            smaller.select("high", F.col("least").alias("low"))
            .union(smaller.where("low <> least").select("low", "least"))
            .distinct()
        )
