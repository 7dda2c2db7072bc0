"""Areas from boundary ways that come in any order and direction, and the zoom boxes of areas.

Each area's ways are joined end to end into closed rings, and holes are given to
the ring around them.  Boundaries that can't close are reported with the places
where a way is missing, and those whose edges cross with a flag.  Edges are
compared over the whole table by grid cell; only the joining of one area's ways
happens in one place.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadedits.functions import geo

RINGS = "way array<array<array<struct<x: double, y: double>>>>, way_area double"


def boundary_gaps(ways: DataFrame) -> DataFrame:
    """(osm_id, gaps): the points where an odd number of an area's ways end, sorted by x and y."""
    ends = ways.select("osm_id", F.explode(F.array(F.element_at("way", 1), F.element_at("way", -1))).alias("end"))
    odd = ends.groupBy("osm_id", "end").agg((F.count("*") % 2).alias("odd")).groupBy("osm_id")
    return odd.agg(F.array_sort(F.collect_list(F.when(F.col("odd") == 1, F.col("end")))).alias("gaps"))


def edges_meet(e: Column, f: Column) -> Column:
    """Whether two edges share a point that isn't an end of both."""
    def side(edge: Column, x: Column, y: Column) -> Column:
        return F.signum((edge["bx"] - edge["ax"]) * (y - edge["ay"]) - (edge["by"] - edge["ay"]) * (x - edge["ax"]))

    def within(edge: Column, x: Column, y: Column) -> Column:
        is_end = ((x == edge["ax"]) & (y == edge["ay"])) | ((x == edge["bx"]) & (y == edge["by"]))
        return geo.on_segment(x, y, edge) & ~is_end

    ends = lambda edge: F.array_sort(F.array(*(F.struct(edge[x].alias("x"), edge[y].alias("y")) for x, y in (("ax", "ay"), ("bx", "by")))))
    cross = ((side(e, f["ax"], f["ay"]) * side(e, f["bx"], f["by"]) < 0) & (side(f, e["ax"], e["ay"]) * side(f, e["bx"], e["by"]) < 0))
    touch = within(e, f["ax"], f["ay"]) | within(e, f["bx"], f["by"]) | within(f, e["ax"], e["ay"]) | within(f, e["bx"], e["by"])
    return cross | touch | (ends(e) == ends(f))


def crossed_boundaries(ways: DataFrame) -> DataFrame:
    """The osm_ids of areas with two edges that meet elsewhere than at their ends.

    Edges are compared within grid cells about as large as the area's mean
    edge, so the work follows the number of edges, not its square.
    """
    edges = ways.select("osm_id", F.explode(geo.segments("way")).alias("e")).where("e.ax <> e.bx or e.ay <> e.by")
    extent = F.greatest(F.abs(F.col("e.bx") - F.col("e.ax")), F.abs(F.col("e.by") - F.col("e.ay")))
    sizes = edges.groupBy("osm_id").agg(F.greatest(F.avg(extent), F.max(extent) / 64).alias("cell"))
    span = lambda a, b: F.sequence(F.floor(F.least(a, b) / F.col("cell")), F.floor(F.greatest(a, b) / F.col("cell")))
    cells = (edges.join(sizes, "osm_id").select("osm_id", "e", "cell", F.explode(span(F.col("e.ax"), F.col("e.bx"))).alias("cx"))
             .select("osm_id", "e", "cx", F.explode(span(F.col("e.ay"), F.col("e.by"))).alias("cy")))
    cells = cells.groupBy("osm_id", "cx", "cy").agg(F.collect_list("e").alias("edges")).where(F.size("edges") > 1)
    meets = F.exists(F.sequence(F.lit(2), F.size("edges")), lambda i: F.exists(
        F.slice("edges", 1, i - 1), lambda f: edges_meet(F.element_at("edges", i), f)))
    return cells.where(meets).select("osm_id").distinct()


def simple_rings(walk: list[tuple]) -> list[np.ndarray]:
    """Cut a closed walk in two wherever it comes back to one of its points."""
    rings, path, place = [], [], {}
    for point in walk:
        if point in place:
            start = place[point]
            if len(path) - start > 2:
                rings.append(np.array(path[start:] + [point]))
            for passed in path[start + 1:]:
                del place[passed]
            del path[start + 1:]
        else:
            place[point] = len(path)
            path.append(point)
    return rings


def join_ways(ways: list[np.ndarray]) -> list[np.ndarray]:
    """Closed rings from ways whose ends all meet; a ring that comes back to one of its points is cut in two there."""
    at_end = defaultdict(list)
    for k, way in enumerate(ways):
        at_end[tuple(way[0])].append(k)
        at_end[tuple(way[-1])].append(k)
    unused, rings = set(range(len(ways))), []
    for first in range(len(ways)):
        if first not in unused:
            continue
        unused.discard(first)
        walk = [tuple(p) for p in ways[first]]
        while walk[-1] != walk[0]:
            k = at_end[walk[-1]].pop()
            if k not in unused:
                continue
            unused.discard(k)
            way = ways[k]
            points = [tuple(p) for p in way]
            walk += (points if points[0] == walk[-1] else points[::-1])[1:]
        rings += simple_rings(walk)
    return rings


def _inside(point: np.ndarray, ring: np.ndarray) -> bool:
    (x, y), a, b = point, ring[:-1], ring[1:]
    cross = (a[:, 1] > y) != (b[:, 1] > y)
    a, b = a[cross], b[cross]
    return bool(np.count_nonzero(x < (b[:, 0] - a[:, 0]) * (y - a[:, 1]) / (b[:, 1] - a[:, 1]) + a[:, 0]) % 2)


def _size(ring: np.ndarray) -> float:
    x, y = (ring - ring[0]).T
    return abs(float(x[:-1] @ y[1:] - x[1:] @ y[:-1])) / 2


def nest_rings(rings: list[np.ndarray]) -> tuple[list[list[np.ndarray]], float]:
    """Polygons (outer ring, then holes) of rings that don't cross, and their area without the holes.

    A ring inside an odd number of others is a hole, and belongs to the
    smallest ring around it.
    """
    sizes = [_size(ring) for ring in rings]
    around = [[k for k, other in enumerate(rings) if k != i and _inside((ring[0] + ring[1]) / 2, other)] for i, ring in enumerate(rings)]
    polygons = {i: [rings[i]] for i in range(len(rings)) if len(around[i]) % 2 == 0}
    for i, outer in enumerate(around):
        if len(outer) % 2:
            polygons[min(outer, key=sizes.__getitem__)].append(rings[i])
    return list(polygons.values()), sum(size * (1 - 2 * (len(outer) % 2)) for size, outer in zip(sizes, around))


def assemble_areas(ways: DataFrame) -> DataFrame:
    """Build each area from its boundary ``ways`` (osm_id, way): (osm_id, gaps, crossed, way, way_area).

    ``gaps`` lists the points where the boundary is open, and ``crossed``
    tells whether it meets itself elsewhere than at the ends of its edges; way and
    way_area are NULL then.  Ways join where their end points are equal.  An
    area is what lies inside an odd number of its rings.  Ways with fewer than two
    points are left out.
    """
    ways = ways.where(F.size("way") > 1)
    state = (boundary_gaps(ways).join(crossed_boundaries(ways).withColumn("crossed", F.lit(True)), "osm_id", "left")
             .withColumn("crossed", F.coalesce("crossed", F.lit(False))))

    def build(rows: pd.DataFrame) -> pd.DataFrame:
        polygons, size = nest_rings(join_ways([np.column_stack([x, y]) for x, y in zip(rows["x"], rows["y"])]))
        way = [[[{"x": x, "y": y} for x, y in ring.tolist()] for ring in polygon] for polygon in polygons]
        return pd.DataFrame({"osm_id": [rows["osm_id"].iloc[0]], "way": [way], "way_area": [size]})

    sound = ways.join(state.where((F.size("gaps") == 0) & ~F.col("crossed")).select("osm_id"), "osm_id")
    areas = sound.select("osm_id", F.col("way.x").alias("x"), F.col("way.y").alias("y")).groupBy("osm_id").applyInPandas(build, f"osm_id bigint, {RINGS}")
    return state.join(areas, "osm_id", "left").select("osm_id", "gaps", "crossed", "way", "way_area")


def area_boxes(areas: DataFrame) -> DataFrame:
    """The zoom box (osm_id, west, south, east, north) of areas in degrees, also across the 180th meridian.

    ``areas`` has osm_id and way, polygons of rings of ``struct<lon, lat>``; all
    rows of an osm_id count.  West and east are the ends of the shortest arc
    that holds all longitudes: it leaves out the widest gap between two
    neighbours on the circle.  West lies from 0 to 360, and east is never below it.
    """
    corners = areas.select("osm_id", F.explode(F.flatten(F.flatten("way"))).alias("p"))
    heights = corners.groupBy("osm_id").agg(F.min("p.lat").alias("south"), F.max("p.lat").alias("north"))
    circle = Window.partitionBy("osm_id").orderBy("lon")
    after, first = F.lead("lon").over(circle), F.min("lon").over(circle)
    # the arc that starts after the gap east of a longitude, and ends there
    arcs = (corners.select("osm_id", F.col("p.lon").alias("lon")).distinct()
            .select("osm_id", F.coalesce(after, first).alias("west"), F.when(after.isNull(), F.col("lon") - first)
                    .otherwise(F.col("lon") + 360 - after).alias("length"))
            .withColumn("west", F.when(F.col("west") < 0, F.col("west") + 360).otherwise(F.col("west"))))
    best = arcs.groupBy("osm_id").agg(F.min(F.struct("length", "west")).alias("a"))
    return best.join(heights, "osm_id").select("osm_id", F.col("a.west").alias("west"), "south", (F.col("a.west") + F.col("a.length")).alias("east"), "north")
