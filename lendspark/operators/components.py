"""Connected components of an edge list, by alternating star contraction.

Edges always point from a larger node id to a smaller one.  A round takes two
steps.  First every node links its larger neighbours to the smallest node among
itself and its neighbours; then every node links its smaller neighbours, and
itself, to the smallest of them.  Both steps keep the components and pull the
edges towards the smallest id of each component, until every component is a
star around it.  Long chains fold up too, so the number of rounds grows with
the logarithm of the component size.

A step is an aggregate and a join, never a list of neighbours, so a node with
very many edges is split between tasks like any other skewed join key.  Edges
are written to the shared work folder after every round: lineage stays short
and a lost executor costs one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lendspark.sources import storage


def _link_larger(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return both.where(F.col("b") > F.col("a")).join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()


def _link_smaller(edges: DataFrame) -> DataFrame:
    least = edges.groupBy("a").agg(F.min("b").alias("m"))
    moved = edges.join(least, "a").where(F.col("b") != F.col("m")).select(F.col("b").alias("a"), F.col("m").alias("b"))
    return moved.unionByName(least.withColumnRenamed("m", "b")).distinct()


def _fingerprint(edges: DataFrame) -> tuple:
    return tuple(edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """``(node, component)`` for every node that has an edge to another node.

    ``component`` is the smallest node id of the node's component.
    """
    pairs = edges.select(F.col(src).alias("x"), F.col(dst).alias("y")).where("x != y")
    now = storage.stage(pairs.select(F.greatest("x", "y").alias("a"), F.least("x", "y").alias("b")).distinct(), "edges")
    before, after = None, _fingerprint(now)
    while before != after:
        now = storage.stage(_link_smaller(_link_larger(now)), "edges")
        before, after = after, _fingerprint(now)
    roots = now.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return now.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
