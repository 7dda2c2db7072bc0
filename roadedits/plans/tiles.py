"""The map's answers prepared for every tile, so that serving a part of the map takes no scan.

The square world map is cut into equal tiles.  Each feature is rendered once
and listed in the tiles that its line goes through, which are found by walking
along its segments.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.plans.roads import whole_map

ZOOM = 14
MODES = (0, 1, 3, 4)
# Half the side of the square world map, in EPSG:3857 units.
HALF = math.pi * geo.EARTH_RADIUS
# By how much of a tile the walk looks past its borders, against rounding; an exact test follows.
HAIR = 1e-6


def tile_box(tx, ty, zoom: int = ZOOM) -> tuple:
    """Map rectangle (xmin, ymin, xmax, ymax) of a tile; tiles count from 0 in the west and the north."""
    side = 2 * HALF / 2 ** zoom
    return tx * side - HALF, HALF - (ty + 1) * side, (tx + 1) * side - HALF, HALF - ty * side


def _span(low: Column, high: Column, zoom: int) -> Column:
    """The numbers of the tiles between two distances from the map's edge, in tiles."""
    clamp = lambda value: F.greatest(F.lit(0), F.least(F.lit(2 ** zoom - 1), F.floor(value).cast("int")))
    apart = (high + HAIR < 0) | (low - HAIR > 2 ** zoom)
    return F.when(apart, F.array().cast("array<int>")).otherwise(F.sequence(clamp(low - HAIR), clamp(high + HAIR)))


def segment_tiles(e: Column, zoom: int = ZOOM) -> Column:
    """The tiles ``struct<tx, ty>`` that a closed segment touches, column by column."""
    side = 2 * HALF / 2 ** zoom
    across, down = (lambda x: (x + HALF) / side), (lambda y: (HALF - y) / side)
    dx, dy = e["bx"] - e["ax"], e["by"] - e["ay"]

    def in_column(tx: Column) -> Column:
        west, _, east, _ = tile_box(tx, F.lit(0), zoom)
        height = lambda x: e["ay"] + dy * F.greatest(F.lit(0.0), F.least(F.lit(1.0), (x - e["ax"]) / dx))
        hair = HAIR * side
        enters, leaves = (F.when(dx == 0, y).otherwise(height(x)) for x, y in ((west - hair, e["ay"]), (east + hair, e["by"])))
        rows = _span(down(F.greatest(enters, leaves)), down(F.least(enters, leaves)), zoom)
        return F.transform(rows, lambda ty: F.struct(tx.alias("tx"), ty.alias("ty")))

    columns = _span(across(F.least(e["ax"], e["bx"])), across(F.greatest(e["ax"], e["bx"])), zoom)
    return F.filter(F.flatten(F.transform(columns, in_column)),
                    lambda t: geo.segment_touches_box(e, tile_box(t["tx"], t["ty"], zoom)))


def line_tiles(line, zoom: int = ZOOM) -> Column:
    """The distinct tiles that a line touches; a single point is a segment without length."""
    point = lambda p: F.struct(p["x"].alias("ax"), p["y"].alias("ay"), p["x"].alias("bx"), p["y"].alias("by"))
    parts = F.when(F.size(line) == 1, F.transform(line, point)).otherwise(geo.segments(line))
    return F.array_distinct(F.flatten(F.transform(parts, lambda e: segment_tiles(e, zoom))))


def map_tiles(lines: DataFrame, points: DataFrame, modes: tuple[int, ...] = MODES, zoom: int = ZOOM) -> DataFrame:
    """One GeoJSON document for each mode and tile with a feature: (mode, tx, ty, features, dict1, doc).

    A feature is in every tile that it touches, borders included.  ``features``
    is their number, and dict1 their distinct values, NULL last.
    """
    every = reduce(DataFrame.unionByName, (whole_map(lines, points, mode).withColumn("mode", F.lit(mode)) for mode in modes))
    tiled = every.select("mode", "l", "feature", F.explode(line_tiles("way", zoom)).alias("t"))
    missing = F.when(F.bool_or(F.col("l").isNull()), F.array(F.lit(None).cast("string"))).otherwise(F.array().cast("array<string>"))
    found = tiled.groupBy("mode", "t.tx", "t.ty").agg(
        F.count("*").alias("features"), F.concat(F.array_sort(F.collect_set("l")), missing).alias("dict1"),
        F.array_join(F.collect_list("feature"), ",").alias("text"))
    doc = F.concat(F.lit('{"mode":'), F.col("mode").cast("string"), F.lit(',"dicts":{"dict1":'), F.to_json("dict1"),
                   F.lit('},"geoms":{"type":"FeatureCollection","features":['), F.col("text"), F.lit("]}}"))
    return found.select("mode", "tx", "ty", "features", "dict1", doc.alias("doc"))
