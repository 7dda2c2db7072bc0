"""Merged areas against a point test on the polygons that they are made from."""

import random

import numpy as np
import pytest

from roadedits.operators.overlay import merge_areas
from test_current import inside, ring

WAY = "osm_id long, way array<array<array<struct<x: double, y: double>>>>"


def box(x, y, w, h):
    return [(x, y), (x + w, y), (x + w, y + h), (x, y + h)]


# each area's polygons as open rings
SHAPES = {
    1: [[box(0, 0, 10, 10)], [box(10, 0, 10, 10)], [box(4, 10, 9, 5)]],  # neighbours, one with a border of its own length
    2: [[box(0, 0, 20, 20), box(5, 5, 10, 10)], [box(8, 8, 4, 4)], [box(12, 3, 6, 6)]],  # an island and a part over the hole's corner
    3: [[[(0, 0), (10, 10), (10, 0), (0, 10)]]],  # crosses itself
    4: [[box(0, 0, 5, 5)], [box(5, 5, 5, 5)], [box(0, 5, 5, 5), box(0, 5, 5, 5)]],  # touch in a point; a part that its hole fills
    5: [[ring(0, 0, 100, 40, 1), ring(10, 0, 40, 9, 2)], [ring(60, 30, 70, 25, 3)], [ring(-50, 20, 45, 30, 4), ring(-50, 20, 60, 5, 5)]],
    6: [[[(0.1, 0.3), (9.7, 3.1), (3.3, 8.9)]], [[(0.1, 0.3), ((0.1 + 9.7) / 2, (0.3 + 3.1) / 2), (5.0, -6.0)]]],  # shares half a sloping border
    7: [[box(0, 0, 9, 9), box(0, 3, 3, 3), box(3, 0, 3, 3), box(6, 3, 3, 3), box(3, 6, 3, 3)]],  # holes that touch in points
}


@pytest.fixture(scope="module")
def merged(spark):
    closed = lambda polygons: [[[(float(x), float(y)) for x, y in line + line[:1]] for line in polygon] for polygon in polygons]
    rows = [(i, closed([polygon])) for i, polygons in SHAPES.items() for polygon in polygons]
    rows += [(1, closed(SHAPES[1])), (8, [[[(1.0, 1.0), (2.0, 2.0), (1.0, 1.0)]]]), (9, None), (10, [])]
    return {r.osm_id: r for r in merge_areas(spark.createDataFrame(rows, WAY)).collect()}


def test_each_place_is_covered_once(merged):
    r = random.Random(3)
    for i, polygons in SHAPES.items():
        corners = np.array([p for polygon in polygons for line in polygon for p in line])
        (west, south), (east, north) = corners.min(axis=0) - 1, corners.max(axis=0) + 1
        found = [[[tuple(p) for p in line[:-1]] for line in polygon] for polygon in merged[i].way]
        hits = 0
        for _ in range(3000):
            x, y = r.uniform(west, east), r.uniform(south, north)
            wanted = any(inside(x, y, polygon[:1]) and not any(inside(x, y, [hole]) for hole in polygon[1:]) for polygon in polygons)
            assert sum(bool(inside(x, y, polygon[:1])) and not any(inside(x, y, [hole]) for hole in polygon[1:]) for polygon in found) == wanted, (i, x, y)
            hits += wanted
        assert merged[i].way_area == pytest.approx(hits / 3000 * (east - west) * (north - south), rel=0.12)


def test_sizes_and_parts(merged):
    assert {i: (merged[i].way_area, [len(p) for p in merged[i].way]) for i in (1, 3, 8, 9, 10)} == {
        1: (245, [1]), 3: (50, [1, 1]), 8: (0, []), 9: (0, []), 10: (0, [])}
    assert merged[7].way_area == 45 and all(len(set(map(tuple, line[:-1]))) == len(line) - 1 for r in merged.values() for p in r.way for line in p)
