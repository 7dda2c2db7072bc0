"""Road length in towns, compared with points taken at short steps along the roads."""

import math
import random

import pytest

from roadedits.functions.tags import MAP_ROAD_CLASSES
from roadedits.plans.towns import town_lamp_coverage, town_tag_gaps

POINT = "struct<x: double, y: double>"
AREA = f"osm_id long, name string, place string, way_area double, way array<array<array<{POINT}>>>"
LINE = f"osm_id long, highway string, tags map<string, string>, way array<{POINT}>"


def ring(*corners):
    return [*map(tuple, map(lambda c: (float(c[0]), float(c[1])), corners)), tuple(map(float, corners[0]))]


def square(x, y, size):
    return ring((x, y), (x + size, y), (x + size, y + size), (x, y + size))


def in_ring(x, y, points):
    return sum((a[1] > y) != (b[1] > y) and x < (b[0] - a[0]) * (y - a[1]) / (b[1] - a[1]) + a[0] for a, b in zip(points, points[1:])) % 2 == 1


@pytest.fixture(scope="module")
def tables(spark):
    r = random.Random(5)
    towns = [(1, "Hole", "town", [[square(0, 0, 400), square(100, 100, 150)]]), (1, "Hole", "town", [[square(350, 50, 200)], [square(900, 900, 80)]]),
             (2, None, "city", [[ring((300, 300), (800, 350), (500, 420), (700, 800), (320, 700))]]), (3, "Empty", "town", [[square(5000, 5000, 10)]]),
             (4, "Village", "village", [[square(0, 0, 1000)]])]
    tag = lambda k: {name: "1" for name, step in (("maxspeed", 2), ("lanes", 3), ("lit", 5)) if k % step == 0}
    lines = [(k, r.choice(["primary", "residential", "service"]), tag(k), [(r.uniform(-100, 1000), r.uniform(-100, 1000)) for _ in range(r.randint(2, 5))])
             for k in range(60)]
    lines += [(100, *lines[0][1:]), (101, "primary", {}, [(0.0, 50.0), (400.0, 50.0)]), (102, "primary", {}, [(5.0, 5.0), (5.0, 5.0)])]
    lamps = [(k, "street_lamp" if k % 9 else "crossing", {}, (r.uniform(0, 900), r.uniform(0, 900))) for k in range(900)]
    lamps += [(1000 + k, "street_lamp", {}, (k * 7.0, 50.0)) for k in range(30)]
    return (towns, lines, lamps, spark.createDataFrame([(i, n, p, 1.0, w) for i, n, p, w in towns], AREA), spark.createDataFrame(lines, LINE),
            spark.createDataFrame(lamps, f"osm_id long, highway string, tags map<string, string>, way {POINT}"))


def sampled(towns, lines, lamps, step=0.25):
    """(town, road class, tags) -> length and lit length, from the middles of short steps."""
    out = {}
    lit = [way for _, kind, _, way in lamps if kind == "street_lamp"]
    for kind, tags, way in {(kind, tuple(sorted(tags.items())), tuple(way)) for _, kind, tags, way in lines if kind in MAP_ROAD_CLASSES}:
        for a, b in zip(way, way[1:]):
            length = math.dist(a, b)
            close = [p for p in lit if min(a[0], b[0]) - 10 <= p[0] <= max(a[0], b[0]) + 10 and min(a[1], b[1]) - 10 <= p[1] <= max(a[1], b[1]) + 10]
            count = math.ceil(length / step)
            for k in range(count):
                x, y = (a[i] + (b[i] - a[i]) * (k + 0.5) / count for i in (0, 1))
                here = {i for i, _, place, area in towns if place in ("town", "city")
                        for polygon in area if in_ring(x, y, polygon[0]) and not any(in_ring(x, y, hole) for hole in polygon[1:])}
                bright = bool(here) and any(math.dist(p, (x, y)) <= 10 for p in close)
                for i in here:
                    entry = out.setdefault((i, kind, tags), [0.0, 0.0])
                    entry[0] += length / count
                    entry[1] += bright * length / count
    return out


def test_lamp_coverage_and_gaps_equal_sampled_roads(tables):
    *rows, areas, lines, points = tables
    want = sampled(*rows)
    got = {r.town_id: r for r in town_lamp_coverage(lines, points, areas).collect()}
    assert set(got) == {1, 2, 3} and (got[3].road_len, got[3].lit_len, got[3].share) == (0, 0, None)
    for i in (1, 2):
        road, lit = (sum(v[k] for key, v in want.items() if key[0] == i) for k in (0, 1))
        assert got[i].road_len == pytest.approx(road, rel=2e-3) and got[i].lit_len == pytest.approx(lit, rel=1e-2)
        assert got[i].share == got[i].lit_len / got[i].road_len and 0.05 < got[i].share < 0.95
    gaps = {(r.town_id, r.highway): r for r in town_tag_gaps(lines, areas).collect()}
    assert set(gaps) == {key[:2] for key in want}
    for (i, kind), r in gaps.items():
        part = [(dict(key[2]), v[0]) for key, v in want.items() if key[:2] == (i, kind)]
        for value, tag in ((r.road_len, None), (r.no_speed_len, "maxspeed"), (r.no_lanes_len, "lanes"), (r.no_lit_len, "lit")):
            assert value == pytest.approx(sum(length for tags, length in part if tag not in tags), rel=5e-3, abs=1)


def test_towns_without_roads_or_lamps(tables):
    *_, areas, lines, points = tables
    assert {r.share for r in town_lamp_coverage(lines, points.limit(0), areas).collect()} == {0, None}
    assert {r.road_len for r in town_lamp_coverage(lines.limit(0), points, areas).collect()} == {0}
    assert town_lamp_coverage(lines, points, areas.limit(0)).count() == 0
