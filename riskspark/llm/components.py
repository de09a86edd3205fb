"""Connected components of a link table, as joins and groupings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskspark.llm.scratch import stored


def _least_neighbour(edges: DataFrame) -> DataFrame:
    """``(u, least)``: the smallest neighbour of each ``u``.

    Dealt anew before the join that follows, so both sides of that join are
    plain exchanges and a node with very many links can be split over tasks.
    """
    parts = int(edges.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return edges.groupBy("u").agg(F.min("v").alias("least")).repartition(parts)


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    least = F.least("least", "u")
    return (
        both.join(_least_neighbour(both), "u")
        .where(F.col("v") > F.col("u"))
        .select(F.col("v").alias("u"), least.alias("v"))
    )


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    near = down.join(_least_neighbour(down), "u")
    links = F.array(F.struct(F.col("v").alias("u"), F.col("least").alias("v")), F.struct("u", F.col("least").alias("v")))
    return near.select(F.inline(links)).where("u != v")


def connected_components(links: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``links (u, v)``; the component is its smallest node.

    Alternates the two star operations of Kiveris et al. (2014), which end in a
    logarithmic number of rounds. Each round is written to shared storage.
    Nodes without links, and links from a node to itself, are left out.
    """
    edges = stored(links.where("u != v").select("u", "v").distinct(), "links")
    before = None
    while True:
        edges = stored(_small_star(_large_star(edges)).distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            nodes = edges.select(F.col("u").alias("node"), F.col("v").alias("component"))
            roots = edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
            return nodes.unionByName(roots)
        before = state
