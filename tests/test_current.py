"""Map features and areas made from the edit history and from boundary ways."""

import datetime as dt
import random

import numpy as np
import pytest
from helpers import history_df
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.operators import current
from roadedits.operators.areas import area_boxes, assemble_areas

POINT = "struct<x: double, y: double>"


def test_features_follow_the_newest_versions(spark):
    time = dt.datetime(2021, 9, 1)
    node = lambda i, v, lat, **rest: {"n_name": "node", "id": i, "version": v, "ts": time, "lat": lat, "lon": 1.0, **rest}
    way = lambda i, v, nodes, **rest: {"n_name": "way", "id": i, "version": v, "ts": time, "nodes": nodes, "tags": {"highway": "primary", "lit": "yes"}, **rest}
    rows = [node(1, 1, 1.0), node(1, 2, 5.0), node(1, 2, 6.0, file_seq=2), node(2, 1, 2.0, tags={"highway": "crossing", "crossing": ""}),
            node(3, 1, 3.0), node(3, 2, None, lon=None, mode="delete"), way(1, 1, [2, 1]), way(1, 3, [1, 2, 3, 9, 8, 1]), way(2, 1, [1, 3]),
            way(3, 1, [1, 2]), way(3, 2, [], mode="delete", tags={}), way(4, 1, [1, 2], tags={"railway": "rail"})]
    elements = current.current_elements(history_df(spark, rows))
    nodes = current.current_nodes(elements, spark.createDataFrame([(9, 1.0, 9.0), (3, 1.0, 3.0)], "id long, lon double, lat double"))
    lines = current.current_lines(elements, nodes).collect()
    latitude = {round(geo_y, 3): lat for lat, geo_y in ((r.lat, r.y) for r in spark.createDataFrame([(float(k),) for k in range(1, 10)], "lat double")
                                                         .select("lat", geo.mercator_y("lat").alias("y")).collect())}
    assert [(r.osm_id, r.highway, r.tags, [latitude[round(p.y, 3)] for p in r.way]) for r in lines] == [(1, "primary", {"lit": "yes"}, [5, 2, 9, 5])]
    assert [(r.osm_id, r.highway, r.tags) for r in current.current_points(elements, nodes).collect()] == [(2, "crossing", {"crossing": ""})]


def ring(x, y, size, corners, seed):
    """A closed ring around (x, y), uneven but without crossings."""
    r, turn = random.Random(seed), np.linspace(0, 2 * np.pi, corners, endpoint=False)
    return [(float(x + np.cos(t) * s), float(y + np.sin(t) * s)) for t, s in ((t, size * r.uniform(0.8, 1)) for t in turn)]


@pytest.fixture(scope="module")
def ways(spark):
    r, rows = random.Random(4), []
    shapes = {1: [ring(0, 0, 100, 40, 1), ring(20, 0, 30, 9, 2), ring(20, 0, 10, 5, 3), ring(300, 0, 50, 12, 4)],
              2: [[(0, 0), (10, 0), (10, 10), (0, 10)], [(10, 10), (20, 10), (20, 20), (10, 20)]],
              3: [[(0, 0), (10, 10), (10, 0), (0, 10)]], 4: [[(0, 0), (9, 0), (9, 9), (0, 9)]], 5: [[(0, 0), (10, 0), (10, 10)], [(5, 0), (8, -5), (2, -5)]]}
    for i, rings in shapes.items():
        for corners in rings:
            closed, at = [(float(x), float(y)) for x, y in corners + corners[:1]], 0
            while at < len(closed) - 1:
                end = min(len(closed) - 1, at + r.randint(1, 4))
                rows.append((i, closed[at:end + 1][::r.choice([1, -1])]))
                at = end
    r.shuffle(rows)
    rows.remove(next(row for row in rows if row[0] == 4))
    return shapes, rows, spark.createDataFrame(rows + [(6, [(1.0, 1.0)])], f"osm_id long, way array<{POINT}>")


def inside(x, y, rings):
    return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for ring in rings for a, b in zip(ring, ring[1:] + ring[:1])) % 2


def test_areas_from_shuffled_ways(ways):
    shapes, rows, df = ways
    found = {r.osm_id: r for r in assemble_areas(df).collect()}
    assert {i: (r.crossed, bool(r.gaps), r.way is None) for i, r in found.items()} == {
        1: (False, False, False), 2: (False, False, False), 3: (True, False, True), 4: (False, True, True), 5: (True, False, True)}
    ends = sorted(tuple(end) for i, way in rows if i == 4 for end in (way[0], way[-1]))
    assert [tuple(p) for p in found[4].gaps] == [p for p in sorted(set(ends)) if ends.count(p) % 2]
    assert sorted(len(polygon) for polygon in found[1].way) == [1, 1, 2] and found[2].way_area == 200
    r = random.Random(8)
    for i in (1, 2):
        for _ in range(2000):
            x, y = r.uniform(-110, 360) if i == 1 else r.uniform(0, 20), r.uniform(-110, 110) if i == 1 else r.uniform(0, 20)
            covering = [polygon for polygon in found[i].way if inside(x, y, [[tuple(p) for p in part[:-1]] for part in polygon])]
            assert len(covering) == inside(x, y, shapes[i])


def test_no_ways_give_no_areas(ways):
    assert assemble_areas(ways[2].where(F.col("osm_id") == 6)).count() == 0


def test_boxes_across_the_date_line(spark):
    def boxes(shift):
        turned = lambda lon: (lon + shift + 180) % 360 - 180
        shapes = [(1, [10.0, 30.0, 25.0]), (1, [50.0]), (2, [-100.0, 100.0, 170.0]), (3, [7.0]), (4, [-170.0, 0.0, 100.0])]
        rows = [(i, [[[(turned(lon), float(k)) for k, lon in enumerate(lons)]]]) for i, lons in shapes]
        df = spark.createDataFrame(rows + [(5, [])], "osm_id long, way array<array<array<struct<lon: double, lat: double>>>>")
        return {r.osm_id: (r.west, r.south, r.east, r.north) for r in area_boxes(df).collect()}

    assert boxes(0) == {1: (10, 0, 50, 2), 2: (100, 0, 260, 2), 3: (7, 0, 7, 0), 4: (0, 0, 190, 2)}
    for shift in (140, -77):
        for i, (west, south, east, north) in boxes(shift).items():
            before = boxes(0)[i]
            assert (west - before[0] - shift) % 360 == 0 and east - west == before[2] - before[0] and (south, north) == before[1::2]
