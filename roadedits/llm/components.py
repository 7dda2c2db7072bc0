"""Connected components of a large graph by alternating star operations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.session import written


def _to_smallest(edges: DataFrame, keep: str) -> DataFrame:
    """Join each node's neighbours to the smallest node around it.

    ``edges`` (a, b) lists the neighbours b of a.  Only a minimum per node is
    aggregated, so a node with very many neighbours is no burden to one task.
    """
    least = edges.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
    return edges.join(least, "a").where(keep).select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(edges: DataFrame) -> DataFrame:
    """Give every node of ``edges`` (a, b) the smallest node of its component.

    Returns (node, root), with a row for each node that has an edge to another
    one.  Nodes are integers; edges may repeat and point either way, and edges
    with a NULL end or from a node to itself are ignored.  Large-star and
    small-star steps (Kiveris et al., 2014) alternate until nothing changes,
    which takes about log(n) rounds; each round is written to the shared folder.
    """
    edges = written(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                    .distinct(), "edges")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        large = _to_smallest(both, "b > a").where("a <> b").distinct()
        small = _to_smallest(large, "b <> m").union(
            large.groupBy("a").agg(F.min("b").alias("b"))).where("a <> b").distinct()
        edges = written(small, "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = now
