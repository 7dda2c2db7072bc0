"""The map as it stands: line and point features made from the edit history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadedits.functions.geo import mercator_point


def current_elements(history: DataFrame) -> DataFrame:
    """The newest version of every element; of copies, the one from the first diff file.  Deleted ones are included."""
    newest = Window.partitionBy("n_name", "id").orderBy(F.desc("version"), "file_seq")
    return history.withColumn("_n", F.row_number().over(newest)).where(F.col("_n") == 1).drop("_n")


def current_nodes(elements: DataFrame, dump: DataFrame) -> DataFrame:
    """The place (node, pt) of every node that has one; the dump only counts for nodes without any edit."""
    nodes = elements.where("n_name = 'node'")
    edited = nodes.where("mode <> 'delete'").select(F.col("id").alias("node"), mercator_point("lon", "lat").alias("pt"))
    others = dump.join(nodes.select("id"), "id", "left_anti").select(F.col("id").alias("node"), mercator_point("lon", "lat").alias("pt"))
    return edited.unionByName(others).where("pt is not null")


def _features(elements: DataFrame, kind: str) -> DataFrame:
    tags = F.map_filter("tags", lambda key, _: key != "highway")
    return (elements.where((F.col("n_name") == kind) & (F.col("mode") != "delete") & F.map_contains_key("tags", "highway"))
            .select("id", F.col("tags")["highway"].alias("highway"), tags.alias("rest"), "nodes"))


def current_points(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Nodes with a ``highway`` tag as (osm_id, highway, tags, way), where way is one point."""
    return _features(elements, "node").join(nodes, F.col("id") == F.col("node")).select(
        F.col("id").alias("osm_id"), "highway", F.col("rest").alias("tags"), F.col("pt").alias("way"))


def current_lines(elements: DataFrame, nodes: DataFrame) -> DataFrame:
    """Ways with a ``highway`` tag as (osm_id, highway, tags, way); nodes without a place are skipped.

    Only (way, position, node) goes through the join with the nodes; the tags
    meet the finished line.  Ways left with fewer than two points aren't lines.
    """
    ways = _features(elements, "way")
    refs = ways.select("id", F.posexplode("nodes").alias("at", "node")).join(nodes, "node")
    lines = refs.groupBy("id").agg(F.transform(F.array_sort(F.collect_list(F.struct("at", "pt"))), lambda r: r["pt"]).alias("way"))
    return ways.join(lines.where(F.size("way") > 1), "id").select(F.col("id").alias("osm_id"), "highway", F.col("rest").alias("tags"), "way")
