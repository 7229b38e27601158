"""Connected components of a link table, computed with joins and groupings only."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stumpline.session import shared_root


def connected_components(links: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """``node, component`` for every node with a link; ``component`` is its smallest reachable node.

    Alternates two steps until the links stop changing: every node hangs its
    larger neighbours on its smallest one, then its smaller ones.  Paths
    shorten by about half each time, so the number of rounds follows the
    logarithm of the longest chain.  Rows never meet by component, only by
    node, and a node with very many links is split by skew-join handling.
    Each round is checkpointed: a lost executor costs one round, not all.
    Links with a null end and links of a node to itself are ignored.
    """
    shared_root(links.sparkSession)
    first = links.select(F.col(a).alias("u"), F.col(b).alias("v"))
    edges = (first.where(F.col("u") != F.col("v"))
             .select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct().checkpoint())
    before = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before or now[0] == 0:
            return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(
                edges.select("v", "v").distinct())
        before = now
        both = edges.union(edges.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        # Larger neighbours move to the smallest neighbour (or the node itself).
        up = (both.where(F.col("v") > F.col("u")).join(lowest, "u")
              .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        # Then smaller neighbours, and the node, move to the smallest of them.
        lowest = up.groupBy("u").agg(F.min("v").alias("m"))
        moved = up.join(lowest, "u").select(
            F.explode(F.array(F.struct(F.col("u"), F.col("m").alias("v")),
                              F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("e"))
        edges = moved.select("e.u", "e.v").where(F.col("u") != F.col("v")).distinct().checkpoint()
