"""Connected components of a graph given as a table of edges.

Alternates two steps that each shorten paths: every node's larger neighbours
are linked to the smallest node it sees, then its smaller ones are. The edges
end as stars around each component's smallest node, after a number of rounds
that grows with the logarithm of the longest path. Only edges are kept between
rounds; no node's neighbours are ever gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmart.session import ensure_checkpoint_dir


def _smallest(edges: DataFrame) -> DataFrame:
    """Each edge (a, b) with `least`, the smallest node among a and its neighbours b."""
    least = edges.groupBy("a").agg(F.min("b").alias("least"))
    return edges.join(least, "a").withColumn("least", F.least("a", "least"))


def connected_components(edges: DataFrame) -> DataFrame:
    """`node` and `component`, the smallest node of its component, for all nodes of `edges`.

    `edges` has two columns of one orderable type; direction, repeated edges
    and edges from a node to itself don't matter. Edges with a null are left
    out. Every round is written to the session's checkpoint folder.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    first, second = edges.columns
    edges = edges.select(F.col(first).alias("a"), F.col(second).alias("b")).where("a is not null and b is not null")
    nodes = edges.where("a = b").select("a")
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    before = None
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        seen = _smallest(larger)
        links = (
            seen.select("a", F.col("least").alias("b"))
            .union(seen.where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b")))
            .distinct()
            .checkpoint()
        )
        state = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if state == before:
            break
        before = state
    stars = links.select(F.col("a").alias("node"), F.col("b").alias("component"))
    roots = links.select(F.col("b").alias("node")).union(nodes.select(F.col("a").alias("node"))).distinct()
    alone = roots.join(links.select(F.col("a").alias("node")), "node", "left_anti")
    return stars.union(alone.select("node", F.col("node").alias("component")))
