"""Every tile holds what a box query for the tile returns."""

import json
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.plans import roads
from roadedits.plans.tiles import HALF, MODES, line_tiles, map_tiles, tile_box

POINT = "struct<x: double, y: double>"
SIDE = 2 * HALF / 2 ** 14


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(3)
    place = lambda: ((8000 + r.uniform(0, 3)) * SIDE - HALF, HALF - (5000 + r.uniform(0, 3)) * SIDE)
    tags = lambda: {k: r.choice(["60", "zebra", "yes", ""]) for k in ("maxspeed", "lanes", "lit", "crossing") if r.random() < 0.7}
    lines = [(k, r.choice(["primary", "residential", "crossing", "service"]), tags(), [place() for _ in range(r.randint(1, 4))]) for k in range(40)]
    lines += [(90, *lines[0][1:]), (91, *lines[1][1:])]
    points = [(k, r.choice(["street_lamp", "crossing", None]), tags(), place()) for k in range(60)]
    points += [(100 + k, "street_lamp", {}, lines[k][3][0]) for k in range(0, 40, 2)]
    return (spark.createDataFrame(lines, f"osm_id long, highway string, tags map<string, string>, way array<{POINT}>"),
            spark.createDataFrame(points, f"osm_id long, highway string, tags map<string, string>, way {POINT}"))


def corners(tx, ty):
    """The tile's corners in degrees, as a map request sends them."""
    from math import atan, degrees, exp, pi
    west, south, east, north = tile_box(tx, ty)
    lat = lambda y: degrees(2 * atan(exp(y / geo.EARTH_RADIUS)) - pi / 2)
    return lat(north), degrees(east / geo.EARTH_RADIUS), lat(south), degrees(west / geo.EARTH_RADIUS)


def test_tiles_equal_box_queries(tables):
    found = {(r.mode, r.tx, r.ty): r for r in map_tiles(*tables).collect()}
    assert {key[0] for key in found} == set(MODES)
    assert {key[1:] for key in found} <= {(8000 + i, 5000 + k) for i in range(3) for k in range(3)}
    for mode in MODES:
        for tx, ty in ((8000, 5000), (8001, 5001), (8002, 5000)):
            want = roads.map_features(*tables, mode, corners(tx, ty))
            features = [json.loads(r.feature) for r in roads.feature_json(want, mode).collect()]
            row = found[mode, tx, ty]
            doc = json.loads(row.doc)
            text = lambda items: Counter(json.dumps(f, sort_keys=True) for f in items)
            assert doc["mode"] == mode and row.features == len(features) and text(doc["geoms"]["features"]) == text(features)
            values = {f["properties"]["l"] for f in features}
            assert row.dict1 == doc["dicts"]["dict1"] == sorted(values - {None}) + [None] * (None in values)


def test_walk_finds_borders_and_long_lines(spark):
    at = lambda tx, ty: (tx * SIDE - HALF, HALF - ty * SIDE)
    lines = [(1, [at(3, 5)]), (2, [at(3.5, 5.5), at(3.5, 8.5)]), (3, [at(0.5, 0.5), at(200.5, 100.5)]), (4, []), (5, [at(-3, 1), at(-2, 1)]),
             (6, [at(16383.5, 16383.5), at(16390, 16383.5)])]
    df = spark.createDataFrame(lines, f"id int, way array<{POINT}>").select("id", line_tiles("way").alias("t"))
    found = {r.id: {(t.tx, t.ty) for t in r.t} for r in df.collect()}
    assert found[1] == {(2, 4), (3, 4), (2, 5), (3, 5)} and found[2] == {(3, k) for k in range(5, 9)}
    assert 300 <= len(found[3]) < 420 and {(0, 0), (100, 50), (200, 100)} <= found[3]
    assert (found[4], found[5], found[6]) == (set(), set(), {(16383, 16383)})
    assert map_tiles(df.limit(0).select(F.lit(1).alias("osm_id"), F.lit("x").alias("highway"), F.create_map().cast("map<string,string>").alias("tags"),
                                        F.lit(None).cast(f"array<{POINT}>").alias("way")),
                     df.limit(0).select(F.lit(1).alias("osm_id"), F.lit("x").alias("highway"), F.create_map().cast("map<string,string>").alias("tags"),
                                        F.lit(None).cast(POINT).alias("way"))).count() == 0
