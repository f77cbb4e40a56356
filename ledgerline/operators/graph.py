"""Connected components of a table of links, as joins and aggregates."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import shared_root


def saved(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder and read back, which cuts
    its lineage and outlives lost executors."""
    root = shared_root(df.sparkSession)
    if not df.sparkSession.sparkContext.getCheckpointDir():
        df.sparkSession.sparkContext.setCheckpointDir(root)
    return df.checkpoint()


def connected_components(links: DataFrame) -> DataFrame:
    """For links (a, b) between comparable ids, one row (node, component) for
    every id that is not the smallest of its component; ``component`` is that
    smallest id. Ids without such a row are their own component.

    Every pass hangs the neighbours of each node on the smallest of them, first
    the larger neighbours and then the smaller ones, until all links lead to a
    smallest id. Nodes are aggregated, never collected, so a hub with very many
    links needs no more memory than others.
    """
    edges = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                  .distinct())
    state = None
    while True:
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state or not now[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = now
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select("b", "m").union(least.select("a", "m"))
        edges = saved(small.toDF("a", "b").distinct())
