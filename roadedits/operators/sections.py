"""Sections of road segments: the parts that lie in an area, and the parts that street lamps light.

A section is a range ``struct<lo, hi>`` of a segment, as shares of its length
from 0 to 1.  A segment is cut wherever it meets an edge of the area, and each
piece is in or out as a whole, so holes, several polygons and overlaps need no
polygon overlay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.operators.spatial import MAX_BROADCAST_VERTICES, _town_cell_size, _vertex_count

# How far past its end an edge still cuts a segment, as a share of the edge; a needless cut does no harm.
HAIR = 1e-9


def _cuts(e: Column, edge: Column) -> Column:
    """Where a segment meets an edge; for a parallel one, where its ends lie along the segment."""
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    ex, ey = edge["bx"] - edge["ax"], edge["by"] - edge["ay"]
    ox, oy = edge["ax"] - e["ax"], edge["ay"] - e["ay"]
    cross, length2 = dx * ey - dy * ex, dx * dx + dy * dy
    along = F.array((ox * dx + oy * dy) / length2, ((ox + ex) * dx + (oy + ey) * dy) / length2)
    return (F.when(cross == 0, along)
            .when(((ox * dy - oy * dx) / cross).between(-HAIR, 1 + HAIR), F.array((ox * ey - oy * ex) / cross))
            .otherwise(F.array().cast("array<double>")))


def sections_in_area(e: Column, index: Column) -> Column:
    """The sections of segment ``e`` inside an indexed area or on its border (see :func:`geo.area_index`)."""
    def near(part: Column) -> Column:
        band = lambda y: F.greatest(F.lit(0), F.least(F.floor((y - part["ymin"]) / part["h"]).cast("int"), part["nb"] - 1))
        first, last = band(F.least(e["ay"], e["by"])), band(F.greatest(e["ay"], e["by"]))
        return F.flatten(F.slice(part["bands"], first + 1, last - first + 1))

    cuts = F.flatten(F.transform(F.flatten(F.transform(index, near)), lambda edge: _cuts(e, edge)))
    ends = F.array_sort(F.array_distinct(F.concat(F.array(F.lit(0.0), F.lit(1.0)), F.filter(cuts, lambda t: (t > 0) & (t < 1)))))

    def inside(s: Column) -> Column:
        middle = (s["lo"] + s["hi"]) / 2
        point = F.struct((e["ax"] + middle * (e["bx"] - e["ax"])).alias("x"), (e["ay"] + middle * (e["by"] - e["ay"])).alias("y"))
        return geo.bind(point, lambda p: geo.classify_in_area(p, index)) >= 1

    return geo.bind(ends, lambda t: F.filter(
        F.zip_with(F.slice(t, 1, F.size(t) - 1), F.slice(t, 2, F.size(t) - 1), lambda a, b: F.struct(a.alias("lo"), b.alias("hi"))), inside))


def segment_length(e: Column) -> Column:
    return F.sqrt((e["bx"] - e["ax"]) ** 2 + (e["by"] - e["ay"]) ** 2)


def covered(sections: Column, others: Column) -> Column:
    """How much of ``sections``, which don't overlap, the sorted ``others`` cover together; overlaps count once."""
    def one(s: Column) -> Column:
        start = F.struct(s["lo"].alias("end"), F.lit(0.0).alias("sum"))
        return F.aggregate(others, start, lambda a, o: F.struct(
            F.greatest(a["end"], F.least(o["hi"], s["hi"])).alias("end"),
            (a["sum"] + F.greatest(F.lit(0.0), F.least(o["hi"], s["hi"]) - F.greatest(o["lo"], a["end"]))).alias("sum")), lambda a: a["sum"])

    return F.aggregate(sections, F.lit(0.0), lambda total, s: total + one(s))


def sections_in_towns(segments: DataFrame, towns: DataFrame, cell: float | None = None) -> DataFrame:
    """Pair segments (column ``e``) with the towns they run through: adds town_id and ``inside``, their sections there.

    All rows of ``towns`` with one osm_id are one area.  A town is listed in
    the grid cells of its box, and a pair is taken in the first cell that both
    have.  Grid and boundaries are broadcast up to a checked size; the
    segments, which grow with the map, stay where they are.
    """
    size = _town_cell_size(towns, cell)
    floor = lambda value: F.floor(value / F.lit(size))
    areas = towns.groupBy(F.col("osm_id").alias("town_id")).agg(F.flatten(F.collect_list("way")).alias("way"))
    boxed = areas.select("town_id", *geo.area_bbox("way"))
    grid = boxed.select("town_id", floor(F.col("xmin")).alias("tx"), floor(F.col("ymin")).alias("ty"),
                        F.explode(geo.grid_cells("xmin", "ymin", "xmax", "ymax", size)).alias("c")).select("town_id", "tx", "ty", "c.cx", "c.cy")
    index = areas.select("town_id", geo.area_index("way").alias("index"))
    if _vertex_count(towns) <= MAX_BROADCAST_VERTICES:
        index = F.broadcast(index)
    low_x, low_y = F.least("e.ax", "e.bx"), F.least("e.ay", "e.by")
    cells = segments.withColumn("c", F.explode(geo.grid_cells(low_x, low_y, F.greatest("e.ax", "e.bx"), F.greatest("e.ay", "e.by"), size)))
    pairs = (cells.withColumns({"cx": F.col("c.cx"), "cy": F.col("c.cy")}).join(F.broadcast(grid), ["cx", "cy"])
             .where((F.col("cx") == F.greatest("tx", floor(low_x))) & (F.col("cy") == F.greatest("ty", floor(low_y)))))
    return (pairs.join(index, "town_id").withColumn("inside", sections_in_area(F.col("e"), F.col("index")))
            .where(F.size("inside") > 0).select("town_id", *segments.columns, "inside"))


def lit_sections(segments: DataFrame, lamps: DataFrame, radius: float, cell: float = 250.0) -> DataFrame:
    """The lit sections of each segment (e, lit), sorted: what lies within ``radius`` of a lamp; dark segments are left out.

    Segments are keyed by the grid cells that their box, widened by the
    radius, covers, and lamps by their own cell.
    """
    r, e, p = float(radius), F.col("e"), F.col("way")
    box = [F.least("e.ax", "e.bx") - r, F.least("e.ay", "e.by") - r, F.greatest("e.ax", "e.bx") + r, F.greatest("e.ay", "e.by") + r]
    cells = segments.select("e").distinct().select("e", F.explode(geo.grid_cells(*box, cell)).alias("c"))
    near = cells.join(lamps.select("way").distinct().withColumn("c", geo.point_cell("way", cell)), "c")
    dx, dy, px, py = e["bx"] - e["ax"], e["by"] - e["ay"], p["x"] - e["ax"], p["y"] - e["ay"]
    length2 = dx * dx + dy * dy
    middle, rest = (px * dx + py * dy) / length2, r * r - (dx * py - dy * px) ** 2 / length2
    half = F.sqrt(F.greatest(rest, F.lit(0.0)) / length2)
    section = F.struct(F.greatest(F.lit(0.0), middle - half).alias("lo"), F.least(F.lit(1.0), middle + half).alias("hi"))
    return (near.where(rest > 0).select("e", section.alias("s")).where("s.lo < s.hi")
            .groupBy("e").agg(F.sort_array(F.collect_list("s")).alias("lit")))
