"""Connected components of an undirected edge list, as iterated DataFrame joins.

Two steps alternate until the edges stop changing. The large step links every larger
neighbour of a node to the smallest node it knows; the small step does so for the node
itself and its smaller neighbours. Both keep components apart and whole, and each round
shortens the way to a component's smallest node by about half, so a chain of n nodes needs
about log n rounds, not n. At the end every node is linked to its smallest node alone.

Each round is cut off with a reliable checkpoint (the session's checkpoint folder), so a
lost executor recomputes one round, not the whole loop.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(links: DataFrame) -> DataFrame:
    """``links`` (node, other) with the smallest of each node and its others as ``least``."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least.select("node", F.least("least", "node").alias("least")), "node")


def connected_components(edges: DataFrame, src: str, dst: str, order_key) -> DataFrame:
    """(node, label) where label is the smallest node of its component under
    ``order_key`` (a function Column -> Column giving a sortable struct or value).

    ``order_key`` must tell different nodes apart. Repeated edges count once; a node with
    an edge to itself alone is its own component; no edges give no rows."""
    keyed = edges.select(
        order_key(F.col(src)).alias("a"), order_key(F.col(dst)).alias("b"), F.col(src).alias("_a"), F.col(dst).alias("_b")
    ).checkpoint()
    names = keyed.select(F.col("a").alias("node"), F.col("_a").alias("name")).unionByName(
        keyed.select(F.col("b").alias("node"), F.col("_b").alias("name"))
    ).groupBy("node").agg(F.min("name").alias("name"))
    links = keyed.where(F.col("a") != F.col("b")).select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")
    ).distinct()

    def fingerprint(df):
        row = df.agg(F.count("*"), F.sum(F.xxhash64("node", "other").cast("decimal(38,0)"))).first()
        return tuple(row)

    seen = None
    while True:
        both = links.unionByName(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _star(both).where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))
        small = _star(large.distinct())
        links = (
            small.select("node", F.col("least").alias("other"))
            .unionByName(small.select(F.col("other").alias("node"), F.col("least").alias("other")))
            .where(F.col("node") != F.col("other"))
            .distinct()
            .checkpoint()
        )
        now = fingerprint(links)
        if now == seen:
            break
        seen = now
    return names.join(links.withColumnRenamed("other", "least"), "node", "left").select(
        F.col("name").alias("node"), F.coalesce("least", "node").alias("label")
    )
