"""Spatial joins without a geometry library.

* Country tests join every row with a one-row table holding the country's
  banded polygon index (broadcast; its size is checked first).
* Town membership explodes points, keys them by grid cell and equi-joins
  them with the grid cells each town's bounding box covers, then runs the
  exact point-in-polygon test on the few candidates.
* Road/lamp proximity keys lamps by cell and road segments by every cell
  their radius-widened box covers, then checks the exact distance.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.functions.tags import MAP_ROAD_CLASSES

# Largest polygon index, in vertices, that is shipped to every task as a broadcast.
MAX_BROADCAST_VERTICES = 2_000_000
# Largest number of (cell, town) rows a broadcast town grid may have.
MAX_TOWN_CELLS = 2_000_000
# Cells of the country's class grid at most (one small integer each, broadcast with the index),
# and the boundary size in vertices from which a grid is built.
GRID_CELLS = 1_048_576
GRID_MIN_VERTICES = 4_096
GRID_TYPE = "struct<x0:double,y0:double,s:double,nx:int,ny:int,cls:array<int>>"


def _vertex_count(areas: DataFrame) -> int:
    n = areas.agg(F.sum(F.size(F.flatten(F.flatten("way")))).alias("n")).first()["n"]
    return int(n or 0)


def country_areas(polygons: DataFrame) -> DataFrame:
    """Rows of the country: admin_level exactly '2' and the smallest such osm_id."""
    level2 = polygons.filter(F.col("admin_level") == "2")
    first = level2.agg(F.min("osm_id").alias("_cid"))
    return level2.join(F.broadcast(first), F.col("osm_id") == F.col("_cid")).drop("_cid")


def class_grid(areas: DataFrame, index: DataFrame, cells: int = GRID_CELLS) -> DataFrame:
    """One row, ``grid``: a dense grid of about ``cells`` cells over the areas' box with each cell's class.

    A cell that some edge touches (its closed square, widened by a hair
    against rounding) is a border cell; every other cell lies wholly inside
    or outside, and takes the exact class of its centre.  ``index`` is the
    one-row ``country_idx`` of the same areas.  Work is one row per edge and
    cell it may touch, plus one per cell; the result is one array of
    ``cells`` small integers (NULL grid for no areas).
    """
    bb = areas.select(*geo.area_bbox("way")).agg(F.min("xmin"), F.min("ymin"), F.max("xmax"), F.max("ymax")).first()
    if bb is None or bb[0] is None:
        return index.select(F.lit(None).cast(GRID_TYPE).alias("country_grid"))
    x0, y0, x1, y1 = (float(v) for v in bb)
    span = max(x1 - x0, y1 - y0, 1.0)
    if cells <= 1:
        # one border cell over the box: a box pre-filter, every point inside it takes the exact test
        grid = F.struct(F.lit(x0).alias("x0"), F.lit(y0).alias("y0"), F.lit(span * 2).alias("s"),
                        F.lit(1).alias("nx"), F.lit(1).alias("ny"),
                        F.array(F.lit(geo.BORDER_CELL)).alias("cls"))
        return index.select(grid.alias("country_grid"))
    s = max(math.sqrt(max(x1 - x0, 1.0) * max(y1 - y0, 1.0) / cells), span / cells)
    nx, ny = int((x1 - x0) // s) + 1, int((y1 - y0) // s) + 1
    eps = s * 1e-6

    edges = areas.select(F.explode(F.flatten(F.transform("way", geo.polygon_edges))).alias("e"))
    lo_x = F.greatest(F.floor((F.least("e.ax", "e.bx") - x0) / s) - 1, F.lit(0))
    hi_x = F.least(F.floor((F.greatest("e.ax", "e.bx") - x0) / s) + 1, F.lit(nx - 1))
    lo_y = F.greatest(F.floor((F.least("e.ay", "e.by") - y0) / s) - 1, F.lit(0))
    hi_y = F.least(F.floor((F.greatest("e.ay", "e.by") - y0) / s) + 1, F.lit(ny - 1))
    cand = (edges.select("e", F.explode(F.sequence(lo_x, hi_x)).alias("cx"), lo_y.alias("lo_y"), hi_y.alias("hi_y"))
            .select("e", "cx", F.explode(F.sequence("lo_y", "hi_y")).alias("cy")))
    rect = [F.lit(x0) + F.col("cx") * s - eps, F.lit(y0) + F.col("cy") * s - eps,
            F.lit(x0) + (F.col("cx") + 1) * s + eps, F.lit(y0) + (F.col("cy") + 1) * s + eps]
    border = (cand.filter(geo.segment_touches_box(F.col("e"), tuple(rect)))
              .select((F.col("cy") * nx + F.col("cx")).alias("k")).distinct()
              .withColumn("border", F.lit(True)))

    spark = areas.sparkSession
    centre = F.struct((F.lit(x0) + ((F.col("k") % nx) + 0.5) * s).alias("x"),
                      (F.lit(y0) + (F.floor(F.col("k") / nx) + 0.5) * s).alias("y"))
    all_cells = spark.range(nx * ny).select(F.col("id").alias("k"))
    classes = (all_cells.join(F.broadcast(border), "k", "left").crossJoin(F.broadcast(index))
               .select("k", F.when(F.col("border"), F.lit(geo.BORDER_CELL))
                       .otherwise(geo.classify_in_area(centre, F.col("country_idx"))).alias("c")))
    return classes.agg(F.array_sort(F.collect_list(F.struct("k", "c"))).alias("kc")).select(F.struct(
        F.lit(x0).alias("x0"), F.lit(y0).alias("y0"), F.lit(s).alias("s"), F.lit(nx).alias("nx"),
        F.lit(ny).alias("ny"), F.transform("kc", lambda e: e["c"]).alias("cls")).alias("country_grid"))


def country_index(polygons: DataFrame, cells: int | None = None) -> DataFrame:
    """One row: ``country_idx`` (banded index of every polygon of the country) and ``country_grid``.

    The country table is small and does not grow with the edit data, but a
    detailed boundary can be large, so its vertex count is checked before it
    is broadcast.  The cell grid pays off for detailed boundaries, whose
    bands hold many edges: by default it is built with 16 cells per vertex
    (at most GRID_CELLS) from GRID_MIN_VERTICES vertices on; below that (or
    with ``cells=0``) there is no ``country_grid`` column and points go
    straight to the banded test.
    """
    rows = country_areas(polygons)
    n = _vertex_count(rows)
    if n > MAX_BROADCAST_VERTICES:
        raise ValueError("country boundary too large to broadcast; simplify it or raise MAX_BROADCAST_VERTICES")
    if cells is None:
        cells = 0 if n < GRID_MIN_VERTICES else min(GRID_CELLS, 16 * n)
    index = rows.agg(F.flatten(F.collect_list(geo.area_index("way"))).alias("country_idx"))
    if cells <= 0:
        return index
    return index.crossJoin(class_grid(rows, index, cells))


def country_columns(df: DataFrame) -> tuple:
    """The index column and the grid column (None when no grid was built) of a row with the country attached."""
    return F.col("country_idx"), (F.col("country_grid") if "country_grid" in df.columns else None)


def with_country(df: DataFrame, polygons: DataFrame, cells: int | None = None) -> DataFrame:
    """Attach the country index and cell grid columns to every row (broadcast one-row join)."""
    return df.crossJoin(F.broadcast(country_index(polygons, cells)))


def country_filter(hist_pts: DataFrame, polygons: DataFrame, predicate: str, cells: int | None = None) -> DataFrame:
    """Rows whose points intersect / lie within the country; rows without points drop."""
    joined = with_country(hist_pts.filter(F.col("points").isNotNull()), polygons, cells)
    idx, grid = country_columns(joined)
    if predicate == "within":
        cond = geo.points_within("points", idx, grid)
    elif predicate == "intersects":
        cond = geo.points_intersect("points", idx, grid)
    else:
        raise ValueError("predicate must be 'within' or 'intersects'")
    return joined.filter(cond).drop("country_idx", "country_grid")


# ------------------------------------------------------------------ towns

def town_areas(polygons: DataFrame, min_area: float | None = None) -> DataFrame:
    towns = polygons.filter(F.col("place").isin("city", "town"))
    if min_area is not None:
        towns = towns.filter(F.col("way_area") >= F.lit(float(min_area)))
    return towns


def _area_key():
    """Tells apart the rows of one area."""
    return F.xxhash64("osm_id", "name", "way").alias("area")


def town_grid(towns: DataFrame, cell: float) -> DataFrame:
    """(cx, cy, area): every grid cell each town row's box covers."""
    boxed = towns.select(_area_key(), *geo.area_bbox("way"))
    return (boxed.select("area", F.explode(geo.grid_cells("xmin", "ymin", "xmax", "ymax", cell)).alias("c"))
            .select(F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"), "area"))


def _town_cell_size(towns: DataFrame, cell: float | None) -> float:
    """Cell edge for the town grid: the median town extent, widened until the grid is small."""
    stats = towns.select(*geo.area_bbox("way")).select(
        F.greatest(F.col("xmax") - F.col("xmin"), F.col("ymax") - F.col("ymin")).alias("ext"),
        "xmin", "ymin", "xmax", "ymax")
    if cell is None:
        med = stats.agg(F.percentile_approx("ext", 0.5).alias("m")).first()["m"]
        cell = float(med) if med and med > 0 else 10_000.0
    while True:
        n = stats.agg(F.sum((F.floor(F.col("xmax") / cell) - F.floor(F.col("xmin") / cell) + 1)
                            * (F.floor(F.col("ymax") / cell) - F.floor(F.col("ymin") / cell) + 1))).first()[0]
        if n is None or n <= MAX_TOWN_CELLS:
            return cell
        cell *= 2


def points_in_towns(rows: DataFrame, keys: list[str], towns: DataFrame, cell: float | None = None,
                    town_cols: tuple[str, ...] = ("town_id", "town")) -> DataFrame:
    """Distinct (keys, town columns) for every town row containing a point of the row.

    Boundaries count as inside, holes as outside.  ``town_cols`` picks what
    identifies a match: the area row (``town_id``) and/or its name
    (``town``).  The grid has three numbers a row and at most MAX_TOWN_CELLS
    rows, so it is broadcast.  The boundaries are too, once each, up to
    MAX_BROADCAST_VERTICES; larger ones join by shuffle.
    """
    size = _town_cell_size(towns, cell)
    grid = town_grid(towns, size)
    pts = rows.select(*keys, F.explode("points").alias("pt")) \
              .withColumn("_c", geo.point_cell("pt", size)) \
              .select(*keys, "pt", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))
    areas = towns.select(_area_key(), F.col("osm_id").alias("town_id"), F.col("name").alias("town"),
                         geo.area_index("way").alias("idx"))
    if _vertex_count(towns) <= MAX_BROADCAST_VERTICES:
        areas = F.broadcast(areas)
    hits = (pts.join(F.broadcast(grid), ["cx", "cy"]).join(areas, "area")
            .filter(geo.classify_in_area(F.col("pt"), F.col("idx")) >= 1))
    return hits.select(*keys, *town_cols).distinct()


# ------------------------------------------------------------ roads / lamps

def main_roads(lines: DataFrame) -> DataFrame:
    return lines.filter(F.col("highway").isin(*MAP_ROAD_CLASSES))


def street_lamps(points: DataFrame) -> DataFrame:
    return points.filter(F.col("highway") == "street_lamp")


def lamps_near_lines(roads: DataFrame, key: str, lamps: DataFrame, radius: float = 10.0,
                     cell: float = 250.0) -> DataFrame:
    """Distinct (key, lamp_id) with the lamp within ``radius`` of a segment of the line (inclusive).

    Segments are widened by the radius and keyed by every grid cell they
    cover; lamps by their own cell.  Both sides are shuffled on the cell, so
    the work grows with the data and never pairs a road with far lamps.
    """
    r = float(radius)
    segs = (roads.select(key, F.explode(geo.segments("way")).alias("e"))
            .select(key, "e",
                    (F.least("e.ax", "e.bx") - r).alias("xmin"), (F.least("e.ay", "e.by") - r).alias("ymin"),
                    (F.greatest("e.ax", "e.bx") + r).alias("xmax"), (F.greatest("e.ay", "e.by") + r).alias("ymax")))
    seg_cells = segs.select(key, "e", F.explode(geo.grid_cells("xmin", "ymin", "xmax", "ymax", cell)).alias("c")) \
                    .select(key, "e", F.col("c.cx").alias("cx"), F.col("c.cy").alias("cy"))
    lamp_cells = lamps.select(F.col("osm_id").alias("lamp_id"), F.col("way").alias("lp")) \
                      .withColumn("_c", geo.point_cell("lp", cell)) \
                      .select("lamp_id", "lp", F.col("_c.cx").alias("cx"), F.col("_c.cy").alias("cy"))
    near = (seg_cells.join(lamp_cells, ["cx", "cy"])
            .filter(geo.segment_distance_sq(F.col("lp.x"), F.col("lp.y"), F.col("e")) <= r * r))
    return near.select(key, "lamp_id").distinct()


def lamp_pairs(lines: DataFrame, points: DataFrame, radius: float = 10.0, cell: float = 250.0) -> DataFrame:
    """Every (road_id, lamp_id) of a main road and a street lamp within ``radius``."""
    roads = main_roads(lines).select(F.col("osm_id").alias("road_id"), "way")
    return lamps_near_lines(roads, "road_id", street_lamps(points), radius, cell)
