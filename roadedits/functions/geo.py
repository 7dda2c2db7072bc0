"""Geometry as plain columns.

Points are ``struct<x DOUBLE, y DOUBLE>`` in EPSG:3857 metres, lines are
ordered arrays of points and areas are ``array<polygon>`` where a polygon is
an array of closed rings, the first ring outer and later rings holes.  All
functions here return Column expressions built from Spark built-ins and
higher-order functions, so they run inside the JVM next to the scan.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# WGS84 sphere radius used by web-Mercator (EPSG:3857).
EARTH_RADIUS = 6378137.0
# Longitude / latitude clamp applied before projecting, in degrees.
MAX_LON = 179.999999
MAX_LAT = 89.999999


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def bind(value: Column, fn) -> Column:
    """Evaluate ``value`` once and pass it to ``fn`` (a let-binding through a one-element array)."""
    return F.transform(F.array(value), fn)[0]


def clamp(c, bound: float) -> Column:
    """Clamp to [-bound, bound]; NULL stays NULL (greatest/least skip NULLs)."""
    c = _col(c)
    return F.when(c.isNotNull(), F.greatest(F.least(c, F.lit(bound)), F.lit(-bound)))


def mercator_x(lon) -> Column:
    return F.lit(EARTH_RADIUS) * F.radians(clamp(lon, MAX_LON))


def mercator_y(lat) -> Column:
    lat_r = F.radians(clamp(lat, MAX_LAT))
    return F.lit(EARTH_RADIUS) * F.log(F.tan(F.lit(math.pi / 4) + lat_r / 2))


def mercator_point(lon, lat) -> Column:
    """Degrees to a web-Mercator point; NULL when either coordinate is NULL."""
    lon, lat = _col(lon), _col(lat)
    return F.when(lon.isNotNull() & lat.isNotNull(),
                  F.struct(mercator_x(lon).alias("x"), mercator_y(lat).alias("y")))


def inverse_lon(x) -> Column:
    return F.degrees(_col(x) / F.lit(EARTH_RADIUS))


def inverse_lat(y) -> Column:
    return F.degrees(F.lit(2.0) * F.atan(F.exp(_col(y) / F.lit(EARTH_RADIUS))) - F.lit(math.pi / 2))


def shift_longitude(lon) -> Column:
    """Move longitudes into 0..360 the way the map expects: <0 gets +360, >180 gets -360."""
    lon = _col(lon)
    return (F.when(lon < 0, lon + 360.0)
            .when(lon > 180, lon - 360.0)
            .otherwise(lon))


def to_lonlat(p, shift: bool = True, digits: int | None = None) -> Column:
    """Point to ``struct<lon, lat>`` in degrees, optionally shifted and rounded."""
    p = _col(p)
    lon = inverse_lon(p["x"])
    lat = inverse_lat(p["y"])
    if shift:
        lon = shift_longitude(lon)
    if digits is not None:
        lon, lat = F.round(lon, digits), F.round(lat, digits)
    return F.when(p.isNotNull(), F.struct(lon.alias("lon"), lat.alias("lat")))


def line_to_lonlat(line, shift: bool = True, digits: int | None = None) -> Column:
    return F.transform(_col(line), lambda p: to_lonlat(p, shift, digits))


def point_set(points) -> Column:
    """Distinct points sorted by (x, y); NULL for an empty or NULL set."""
    arr = F.array_sort(F.array_distinct(F.filter(_col(points), lambda p: p.isNotNull())))
    return F.when(F.size(arr) > 0, arr)


# ---------------------------------------------------------------- segments

def segments(line) -> Column:
    """Consecutive vertex pairs of a line as ``struct<ax, ay, bx, by>``."""
    line = _col(line)
    return F.when(
        F.size(line) >= 2,
        F.transform(F.sequence(F.lit(1), F.size(line) - 1),
                    lambda i: F.struct(line[i - 1]["x"].alias("ax"), line[i - 1]["y"].alias("ay"),
                                       line[i]["x"].alias("bx"), line[i]["y"].alias("by"))),
    ).otherwise(F.array())


def polygon_edges(polygon) -> Column:
    """All ring edges of one polygon (outer ring and holes)."""
    return F.flatten(F.transform(_col(polygon), segments))


def on_segment(px: Column, py: Column, e: Column) -> Column:
    """Point lies on the closed segment (exact collinearity and inside its box)."""
    cross = (e["bx"] - e["ax"]) * (py - e["ay"]) - (e["by"] - e["ay"]) * (px - e["ax"])
    return ((cross == 0)
            & (px >= F.least(e["ax"], e["bx"])) & (px <= F.greatest(e["ax"], e["bx"]))
            & (py >= F.least(e["ay"], e["by"])) & (py <= F.greatest(e["ay"], e["by"])))


def ray_crosses(px: Column, py: Column, e: Column) -> Column:
    """Edge crosses the horizontal ray from the point towards +x (even-odd rule)."""
    straddles = (e["ay"] > py) != (e["by"] > py)
    x_at = (e["bx"] - e["ax"]) * (py - e["ay"]) / (e["by"] - e["ay"]) + e["ax"]
    return straddles & (px < x_at)


# ------------------------------------------------------------ polygon index

def polygon_index(polygon, max_bands: int = 256) -> Column:
    """Index one polygon for fast point tests.

    The polygon's y-range is cut into horizontal bands; each band keeps the
    edges whose y-range meets it.  A point test then scans only the edges of
    its own band, so large boundaries cost little per point.
    """
    def with_edges(edges):
        ys = F.flatten(F.transform(edges, lambda e: F.array(e["ay"], e["by"])))
        xs = F.flatten(F.transform(edges, lambda e: F.array(e["ax"], e["bx"])))
        frame = F.struct(F.array_min(xs).alias("xmin"), F.array_max(xs).alias("xmax"),
                         F.array_min(ys).alias("ymin"), F.array_max(ys).alias("ymax"),
                         F.greatest(F.lit(1), F.least(F.lit(max_bands), (F.size(edges) / 4).cast("int"))).alias("nb"))

        def with_frame(fr):
            h = F.when(fr["ymax"] > fr["ymin"], (fr["ymax"] - fr["ymin"]) / fr["nb"]).otherwise(F.lit(1.0))

            def with_h(hh):
                def band_of(y):
                    return F.least(F.floor((y - fr["ymin"]) / hh).cast("int"), fr["nb"] - 1)

                bands = F.transform(
                    F.sequence(F.lit(0), fr["nb"] - 1),
                    lambda b: F.filter(edges, lambda e: (band_of(F.least(e["ay"], e["by"])) <= b)
                                       & (band_of(F.greatest(e["ay"], e["by"])) >= b)))
                return F.struct(fr["xmin"].alias("xmin"), fr["xmax"].alias("xmax"),
                                fr["ymin"].alias("ymin"), fr["ymax"].alias("ymax"), hh.alias("h"),
                                fr["nb"].alias("nb"), bands.alias("bands"))

            return bind(h, with_h)

        return bind(frame, with_frame)

    return bind(polygon_edges(polygon), with_edges)


def area_index(area) -> Column:
    """Index every polygon of a multipolygon column."""
    return F.transform(_col(area), lambda poly: polygon_index(poly))


def classify_in_polygon(p: Column, idx: Column) -> Column:
    """0 outside, 1 on the boundary, 2 strictly inside one indexed polygon."""
    px, py = p["x"], p["y"]
    b = F.least(F.floor((py - idx["ymin"]) / idx["h"]).cast("int"), idx["nb"] - 1)
    outside_box = (px < idx["xmin"]) | (px > idx["xmax"]) | (py < idx["ymin"]) | (py > idx["ymax"])

    def in_band(edges):
        crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(ray_crosses(px, py, e), 1).otherwise(0))
        return (F.when(F.exists(edges, lambda e: on_segment(px, py, e)), F.lit(1))
                .when(crossings % 2 == 1, F.lit(2))
                .otherwise(F.lit(0)))

    return F.when(outside_box, F.lit(0)).otherwise(bind(F.element_at(idx["bands"], b + 1), in_band))


def classify_in_area(p: Column, index: Column) -> Column:
    """Best class of a point over the polygons of an indexed area (union)."""
    return F.coalesce(F.array_max(F.transform(index, lambda idx: classify_in_polygon(p, idx))), F.lit(0))


# Class of a grid cell that some edge of the area touches: its points need the exact test.
BORDER_CELL = 3


def classify_with_grid(p: Column, index: Column, grid: Column) -> Column:
    """Class of a point (0 outside, 1 boundary, 2 inside) using a cell-class grid first.

    ``grid`` is ``struct<x0, y0, s, nx, ny, cls array<int>>``: a dense grid
    over the area's box whose cells no edge touches carry the class of all
    their points.  Only points in border cells (or, without a grid cell,
    outside the box: class 0) reach the banded exact test.
    """
    cx = F.floor((p["x"] - grid["x0"]) / grid["s"])
    cy = F.floor((p["y"] - grid["y0"]) / grid["s"])
    on_grid = (cx >= 0) & (cx < grid["nx"]) & (cy >= 0) & (cy < grid["ny"])
    cell = F.element_at(grid["cls"], (cy * grid["nx"] + cx + 1).cast("int"))
    return (F.when(~on_grid, F.lit(0))
            .otherwise(bind(cell, lambda c: F.when(c == BORDER_CELL, classify_in_area(p, index)).otherwise(c))))


def _classifier(index: Column, grid: Column | None):
    if grid is None:
        return lambda p: classify_in_area(p, index)
    return lambda p: classify_with_grid(p, index, grid)


def points_intersect(points, index: Column, grid: Column | None = None) -> Column:
    """Some point lies inside the area or on its boundary; NULL points give NULL."""
    cls = _classifier(index, grid)
    return F.exists(_col(points), lambda p: cls(p) >= 1)


def points_within(points, index: Column, grid: Column | None = None) -> Column:
    """Every point inside or on the boundary, and at least one strictly inside."""
    classes = F.transform(_col(points), _classifier(index, grid))
    return bind(classes, lambda cs: F.forall(cs, lambda c: c >= 1) & F.exists(cs, lambda c: c == 2))


# ------------------------------------------------------------- lines & boxes

def projected_box(ne_lat: float, ne_lng: float, sw_lat: float, sw_lng: float) -> tuple[float, float, float, float]:
    """Closed map rectangle (xmin, ymin, xmax, ymax) from two degree corners in any order."""
    vals = [ne_lat, ne_lng, sw_lat, sw_lng]
    if len(vals) != 4 or any(v is None or not math.isfinite(float(v)) for v in vals):
        raise ValueError("a map box needs four finite numbers: ne_lat, ne_lng, sw_lat, sw_lng")

    def px(lng):
        return EARTH_RADIUS * math.radians(float(lng))

    def py(lat):
        return EARTH_RADIUS * math.log(math.tan(math.pi / 4 + math.radians(float(lat)) / 2))

    x1, x2 = px(ne_lng), px(sw_lng)
    y1, y2 = py(ne_lat), py(sw_lat)
    return min(x1, x2), min(y1, y2), max(x1, x2), max(y1, y2)


def parse_bounds(bounds: str) -> tuple[float, float, float, float]:
    """Parse ``ne_lat|ne_lng|sw_lat|sw_lng`` as sent by the map page."""
    parts = bounds.split("|")
    if len(parts) != 4:
        raise ValueError("bounds must hold four numbers separated by '|'")
    try:
        vals = [float(v) for v in parts]
    except ValueError as exc:
        raise ValueError("bounds must hold four numbers separated by '|'") from exc
    if not all(math.isfinite(v) for v in vals):
        raise ValueError("bounds must be finite")
    return vals[0], vals[1], vals[2], vals[3]


def segment_touches_box(e: Column, box: tuple[float, float, float, float]) -> Column:
    """Closed segment meets the closed rectangle (parametric slab clipping)."""
    xmin, ymin, xmax, ymax = (F.lit(v) for v in box)
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]

    def slab(p, d, lo, hi):
        t1, t2 = (lo - p) / d, (hi - p) / d
        inside = (p >= lo) & (p <= hi)
        return (F.when(d == 0, F.when(inside, F.lit(0.0)).otherwise(F.lit(2.0))).otherwise(F.least(t1, t2)),
                F.when(d == 0, F.when(inside, F.lit(1.0)).otherwise(F.lit(-1.0))).otherwise(F.greatest(t1, t2)))

    xlo, xhi = slab(e["ax"], dx, xmin, xmax)
    ylo, yhi = slab(e["ay"], dy, ymin, ymax)
    tlo = F.greatest(F.lit(0.0), xlo, ylo)
    thi = F.least(F.lit(1.0), xhi, yhi)
    return tlo <= thi


def line_touches_box(line, box: tuple[float, float, float, float]) -> Column:
    line = _col(line)
    xmin, ymin, xmax, ymax = box
    single = F.exists(line, lambda p: (p["x"] >= xmin) & (p["x"] <= xmax) & (p["y"] >= ymin) & (p["y"] <= ymax))
    return F.when(F.size(line) < 2, single).otherwise(F.exists(segments(line), lambda e: segment_touches_box(e, box)))


def point_in_box(p, box: tuple[float, float, float, float]) -> Column:
    p = _col(p)
    xmin, ymin, xmax, ymax = box
    return (p["x"] >= xmin) & (p["x"] <= xmax) & (p["y"] >= ymin) & (p["y"] <= ymax)


def line_bbox_columns(line) -> list[Column]:
    """Bounding box of a line as four columns: xmin, ymin, xmax, ymax."""
    line = _col(line)
    xs = F.transform(line, lambda p: p["x"])
    ys = F.transform(line, lambda p: p["y"])
    return [F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")]


def segment_distance_sq(px: Column, py: Column, e: Column) -> Column:
    """Squared distance from a point to a closed segment."""
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
    len2 = dx * dx + dy * dy
    t = F.when(len2 == 0, F.lit(0.0)).otherwise(
        F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((px - e["ax"]) * dx + (py - e["ay"]) * dy) / len2)))
    qx, qy = e["ax"] + t * dx, e["ay"] + t * dy
    return (px - qx) * (px - qx) + (py - qy) * (py - qy)


def label_point(line) -> Column:
    """Point of the line nearest its centroid, ties to the earliest segment.

    The centroid is the length-weighted mean of segment midpoints; a line of
    zero length is labelled at its first vertex.  Segments and centroid are
    each computed once per row.
    """
    line = _col(line)

    def with_segments(segs):
        totals = F.aggregate(
            segs, F.struct(F.lit(0.0).alias("t"), F.lit(0.0).alias("wx"), F.lit(0.0).alias("wy")),
            lambda a, e: bind(F.sqrt((e["bx"] - e["ax"]) ** 2 + (e["by"] - e["ay"]) ** 2), lambda ln: F.struct(
                (a["t"] + ln).alias("t"),
                (a["wx"] + ln * (e["ax"] + e["bx"]) / 2).alias("wx"),
                (a["wy"] + ln * (e["ay"] + e["by"]) / 2).alias("wy"))))

        def with_totals(tot):
            cx, cy = tot["wx"] / tot["t"], tot["wy"] / tot["t"]

            def nearest(i):
                e = segs[i]
                dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]
                len2 = dx * dx + dy * dy
                t = F.when(len2 == 0, F.lit(0.0)).otherwise(
                    F.greatest(F.lit(0.0), F.least(F.lit(1.0), ((cx - e["ax"]) * dx + (cy - e["ay"]) * dy) / len2)))
                return bind(F.struct((e["ax"] + t * dx).alias("x"), (e["ay"] + t * dy).alias("y")), lambda q: F.struct(
                    ((cx - q["x"]) * (cx - q["x"]) + (cy - q["y"]) * (cy - q["y"])).alias("d2"), i.alias("i"),
                    q["x"].alias("x"), q["y"].alias("y")))

            best = F.array_min(F.transform(F.sequence(F.lit(0), F.size(segs) - 1), nearest))
            first = line[0]
            return (F.when((F.size(line) < 2) | (tot["t"] == 0), F.struct(first["x"].alias("x"), first["y"].alias("y")))
                    .otherwise(F.struct(best["x"].alias("x"), best["y"].alias("y"))))

        return bind(totals, with_totals)

    return bind(segments(line), with_segments)


def area_bbox(area) -> list[Column]:
    """Vertex bounding box of a multipolygon as xmin, ymin, xmax, ymax columns."""
    pts = F.flatten(F.flatten(_col(area)))
    xs = F.transform(pts, lambda p: p["x"])
    ys = F.transform(pts, lambda p: p["y"])
    return [F.array_min(xs).alias("xmin"), F.array_min(ys).alias("ymin"),
            F.array_max(xs).alias("xmax"), F.array_max(ys).alias("ymax")]


def grid_cells(xmin, ymin, xmax, ymax, cell: float) -> Column:
    """Every grid cell ``struct<cx, cy>`` a box overlaps, for cell-keyed equi joins."""
    c = F.lit(float(cell))
    x0, x1 = F.floor(_col(xmin) / c), F.floor(_col(xmax) / c)
    y0, y1 = F.floor(_col(ymin) / c), F.floor(_col(ymax) / c)
    return F.flatten(F.transform(F.sequence(x0, x1),
                                 lambda cx: F.transform(F.sequence(y0, y1),
                                                        lambda cy: F.struct(cx.alias("cx"), cy.alias("cy")))))


def point_cell(p, cell: float) -> Column:
    p = _col(p)
    c = F.lit(float(cell))
    return F.struct(F.floor(p["x"] / c).alias("cx"), F.floor(p["y"] / c).alias("cy"))
