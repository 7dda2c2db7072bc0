"""Areas merged from overlapping or neighbouring polygons.

All borders are cut where they meet.  A piece belongs to the border of the merged
area if just one of its two sides is covered; those pieces are joined to rings.
Borders are cut and tested over the whole table by grid cell and band; only the
final rings of one area are joined in one place.
"""

from __future__ import annotations

import math
from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.operators.areas import RINGS, nest_rings, simple_rings
from roadedits.session import written

# Corners this near to an edge lie on it, in map units.
NEAR = 1e-6
# How far from a border its two sides are tested.
ASIDE = 1e-4


def _edge(a: Column, b: Column) -> Column:
    """A segment that starts at its lesser end, so that both directions are equal."""
    low, high = F.least(a, b), F.greatest(a, b)
    return F.struct(low["x"].alias("ax"), low["y"].alias("ay"), high["x"].alias("bx"), high["y"].alias("by"))


def _point(x: Column, y: Column) -> Column:
    return F.struct(x.alias("x"), y.alias("y"))


def _starts(e: Column) -> Column:
    return _point(e["ax"], e["ay"])


def _ends(e: Column) -> Column:
    return _point(e["bx"], e["by"])


def cut_edges(edges: DataFrame) -> DataFrame:
    """Cut the distinct edges (osm_id, e) of each area where others touch or cross them: distinct (osm_id, e).

    Edges are compared within grid cells about as large as the area's mean edge.
    """
    extent = F.greatest(F.col("e.bx") - F.col("e.ax"), F.abs(F.col("e.by") - F.col("e.ay")))
    sizes = edges.groupBy("osm_id").agg(F.greatest(F.avg(extent), F.max(extent) / 64).alias("cell"))
    span = lambda a, b: F.sequence(F.floor((F.least(a, b) - NEAR) / F.col("cell")), F.floor((F.greatest(a, b) + NEAR) / F.col("cell")))
    cells = (edges.join(sizes, "osm_id").select("osm_id", "e", "cell", F.explode(span(F.col("e.ax"), F.col("e.bx"))).alias("cx"))
             .select("osm_id", "e", "cx", F.explode(span(F.col("e.ay"), F.col("e.by"))).alias("cy")))
    e, f = F.col("e"), F.col("f")

    def near(p: Column) -> Column:
        return (p != _starts(e)) & (p != _ends(e)) & (geo.segment_distance_sq(p["x"], p["y"], e) <= NEAR ** 2)

    def side(edge: Column, p: Column) -> Column:
        return F.signum((edge["bx"] - edge["ax"]) * (p["y"] - edge["ay"]) - (edge["by"] - edge["ay"]) * (p["x"] - edge["ax"]))

    cross = (side(e, _starts(f)) * side(e, _ends(f)) < 0) & (side(f, _starts(e)) * side(f, _ends(e)) < 0)
    # either edge of a pair gets the same point
    one, two = F.least(e, f), F.greatest(e, f)
    dx, dy, gx, gy = (edge[to] - edge[at] for edge in (one, two) for to, at in (("bx", "ax"), ("by", "ay")))
    along = ((two["ax"] - one["ax"]) * gy - (two["ay"] - one["ay"]) * gx) / (dx * gy - dy * gx)
    touching = F.array(*(F.when(near(p), p) for p in (_starts(f), _ends(f))))
    end_near = F.exists(F.array(_starts(e), _ends(e)), lambda p: geo.segment_distance_sq(p["x"], p["y"], f) <= NEAR ** 2)
    crossing = F.when(cross & ~end_near & ~near(_starts(f)) & ~near(_ends(f)), _point(one["ax"] + along * dx, one["ay"] + along * dy))
    met = (cells.join(cells.withColumnRenamed("e", "f").drop("cell"), ["osm_id", "cx", "cy"])
           .where((e != f) & (cross | near(_starts(f)) | near(_ends(f))))
           .select("osm_id", "e", F.explode(F.array_compact(F.array_append(touching, crossing))).alias("p")))
    cuts = met.groupBy("osm_id", "e").agg(F.collect_set("p").alias("cuts"))
    way = lambda p: (p["x"] - e["ax"]) * (e["bx"] - e["ax"]) + (p["y"] - e["ay"]) * (e["by"] - e["ay"])
    inner = F.transform(F.array_sort(F.transform("cuts", lambda p: F.struct(way(p).alias("way"), p.alias("p")))), lambda c: c["p"])
    line = F.concat(F.array(_starts(e)), F.coalesce(inner, F.array().cast("array<struct<x: double, y: double>>")), F.array(_ends(e)))
    pieces = edges.join(cuts, ["osm_id", "e"], "left").select("osm_id", F.explode(geo.segments(line)).alias("s"))
    return pieces.select("osm_id", _edge(_starts(F.col("s")), _ends(F.col("s"))).alias("e")).distinct()


def covered_sides(pieces: DataFrame, rings: DataFrame) -> DataFrame:
    """The sides (osm_id, e, side) of border pieces that a polygon covers; side 1 is left of the edge, -1 right of it.

    ``rings`` has the edges (osm_id, part, ring, s) of all rings; ring 0 is a
    polygon's outer one.  A ray from each side is compared only with edges in
    its band of heights.
    """
    tall = F.abs(F.col("s.by") - F.col("s.ay"))
    bands = rings.groupBy("osm_id").agg(F.greatest(F.avg(tall), F.max(tall) / 64, F.lit(NEAR)).alias("band"))
    crossed = rings.join(bands, "osm_id").select("osm_id", "part", "ring", "s", F.explode(F.sequence(
        F.floor(F.least("s.ay", "s.by") / F.col("band")), F.floor(F.greatest("s.ay", "s.by") / F.col("band")))).alias("at"))
    e, side = F.col("e"), F.col("side")
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    step = side * ASIDE / F.sqrt(dx * dx + dy * dy)
    tested = (pieces.withColumn("side", F.explode(F.array(F.lit(1), F.lit(-1)))).join(bands, "osm_id")
              .select("osm_id", "e", "side", "band", ((e["ax"] + e["bx"]) / 2 - dy * step).alias("x"), ((e["ay"] + e["by"]) / 2 + dx * step).alias("y"))
              .withColumn("at", F.floor(F.col("y") / F.col("band"))))
    hits = tested.join(crossed, ["osm_id", "at"]).where(geo.ray_crosses(F.col("x"), F.col("y"), F.col("s")))
    inside = hits.groupBy("osm_id", "e", "side", "part", "ring").count().where("count % 2 = 1")
    return inside.groupBy("osm_id", "e", "side", "part").agg(F.max("ring").alias("last")).where("last = 0").select("osm_id", "e", "side").distinct()


def trace_rings(starts: np.ndarray, ends: np.ndarray) -> list[np.ndarray]:
    """Join edges with the area on their left to rings that may touch in points but never cross."""
    turn = np.arctan2(*(ends - starts).T[::-1])
    starts, ends = [tuple(p) for p in starts.tolist()], [tuple(p) for p in ends.tolist()]
    leaving, rings = defaultdict(set), []
    for k, point in enumerate(starts):
        leaving[point].add(k)
    for first, point in enumerate(starts):
        if first not in leaving[point]:
            continue
        walk, k = [point], first
        while True:
            leaving[starts[k]].discard(k)
            walk.append(ends[k])
            ahead = leaving[ends[k]]
            if ends[k] == point or not ahead:
                break
            # the edge that bounds the same corner of the area
            k = min(ahead, key=lambda j: (turn[k] + math.pi - turn[j]) % (2 * math.pi))
        rings += simple_rings(walk)
    return rings


def merge_areas(areas: DataFrame) -> DataFrame:
    """Merge all polygons of each osm_id into one area: (osm_id, way, way_area).

    ``areas`` has osm_id and way, polygons of closed rings.  A polygon is what lies
    inside its first ring and in none of the others, by the even-odd rule also where
    a ring crosses itself.  In the result no two polygons overlap, holes remain only
    where nothing covers them, and ``way_area`` counts every place once.  Repeated
    rows change nothing.  Areas without any extent have an empty ``way``.
    """
    parts = areas.select("osm_id", F.explode("way").alias("polygon")).distinct().withColumn("part", F.monotonically_increasing_id())
    rings = (written(parts, "area-parts").select("osm_id", "part", F.posexplode("polygon").alias("ring", "line"))
             .select("osm_id", "part", "ring", F.explode(geo.segments("line")).alias("s")).where("s.ax <> s.bx or s.ay <> s.by"))
    edges = rings.select("osm_id", _edge(_starts(F.col("s")), _ends(F.col("s"))).alias("e")).distinct()
    pieces = written(cut_edges(edges), "area-borders")
    sides = covered_sides(pieces, rings).groupBy("osm_id", "e").agg(F.sum("side").alias("side")).where("side <> 0")

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        a, b, left = rows[["ax", "ay"]].to_numpy(), rows[["bx", "by"]].to_numpy(), rows[["side"]].to_numpy() > 0
        polygons, size = nest_rings(trace_rings(np.where(left, a, b), np.where(left, b, a)))
        way = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in polygon] for polygon in polygons]
        return pd.DataFrame({"osm_id": [rows["osm_id"].iloc[0]], "way": [way], "way_area": [size]})

    merged = sides.select("osm_id", "e.*", "side").groupBy("osm_id").applyInPandas(build, f"osm_id bigint, {RINGS}")
    nothing = F.array().cast(merged.schema["way"].dataType)
    return areas.select("osm_id").distinct().join(merged, "osm_id", "left").select(
        "osm_id", F.coalesce("way", nothing).alias("way"), F.coalesce("way_area", F.lit(0.0)).alias("way_area"))
