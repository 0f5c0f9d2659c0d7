"""Connected components of very large graphs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import checkpoint_root


def components(edges: DataFrame) -> DataFrame:
    """Connected components of an undirected graph: ``(node, component)``, the least node of each.

    ``edges`` has the columns ``a`` and ``b``, numbers or text.  Alternates the
    two star contractions until nothing changes: every node first points its
    larger neighbours at the least node it knows, then its smaller ones.  The
    number of edges never grows, and a hub's neighbours are joined by key, so a
    large component is spread over tasks.  Nodes without an edge to another
    node have no row.
    """
    checkpoint_root(edges.sparkSession)
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    edges = edges.distinct().checkpoint()
    before = None
    while True:
        both = edges.select("a", "b").union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = (both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        edges = (large.join(least, "a").select(F.greatest("b", "m").alias("a"), F.least("b", "m").alias("b"))
                 .union(least.select("a", F.col("m").alias("b")))
                 .where("a <> b").distinct().checkpoint())
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    nodes = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return nodes.union(edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
