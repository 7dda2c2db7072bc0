"""Road length in every town: how much of it is lit, and how much lacks a tag that the map shows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.operators.sections import covered, lit_sections, sections_in_towns, segment_length
from roadedits.operators.spatial import main_roads, street_lamps, town_areas
from roadedits.plans.roads import LAMP_RADIUS
from roadedits.session import stored

# The tags whose lack town_tag_gaps measures, with the name of the result column.
GAP_COLUMNS = {"maxspeed": "no_speed_len", "lanes": "no_lanes_len", "lit": "no_lit_len"}


def _segments(lines: DataFrame, *columns: str) -> DataFrame:
    """The segments ``e`` of all main roads; roads with equal line, tags and ``columns`` count once."""
    tags = F.array_sort(F.map_entries("tags"))
    roads = main_roads(lines).groupBy("way", tags.alias("entries"), *columns).agg(F.first("tags").alias("tags"))
    return roads.select("tags", *columns, F.explode(geo.segments("way")).alias("e")).where(segment_length(F.col("e")) > 0)


def town_lamp_coverage(lines: DataFrame, points: DataFrame, polygons: DataFrame, radius: float = LAMP_RADIUS) -> DataFrame:
    """Length of the main roads in each town, and how much of it lies within ``radius`` of a street lamp.

    Returns (town_id, town, road_len, lit_len, share); towns without roads
    have lengths of 0 and no share.  A road in two towns counts in both.
    """
    towns = town_areas(polygons)
    inside = stored(sections_in_towns(_segments(lines).select("e"), towns), "road-sections")
    length = segment_length(F.col("e"))
    share = F.aggregate("inside", F.lit(0.0), lambda total, s: total + s["hi"] - s["lo"])
    found = (inside.join(lit_sections(inside, street_lamps(points), radius), "e", "left").groupBy("town_id").agg(
        F.sum(length * share).alias("road_len"), F.sum(length * F.when(F.col("lit").isNotNull(), covered(F.col("inside"), F.col("lit"))).otherwise(0.0)).alias("lit_len")))
    names = towns.groupBy(F.col("osm_id").alias("town_id")).agg(F.min("name").alias("town"))
    road, lit = F.coalesce("road_len", F.lit(0.0)), F.coalesce("lit_len", F.lit(0.0))
    lit = F.least(lit, road)  # sums of rounded parts may differ by a hair
    return names.join(found, "town_id", "left").select(
        "town_id", "town", road.alias("road_len"), lit.alias("lit_len"), F.when(road > 0, lit / road).alias("share"))


def town_tag_gaps(lines: DataFrame, polygons: DataFrame) -> DataFrame:
    """Length of the main roads of each class in each town, and of those without speed limit, lane count or lighting tag."""
    inside = sections_in_towns(_segments(lines, "highway"), town_areas(polygons))
    length = segment_length(F.col("e")) * F.aggregate("inside", F.lit(0.0), lambda total, s: total + s["hi"] - s["lo"])
    lacks = [F.sum(F.when(~F.map_contains_key("tags", key), F.col("len")).otherwise(0.0)).alias(name) for key, name in GAP_COLUMNS.items()]
    return inside.withColumn("len", length).groupBy("town_id", "highway").agg(F.sum("len").alias("road_len"), *lacks)
