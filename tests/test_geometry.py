"""Geometry expressions: projection, containment with boundaries and holes, boxes, distances."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadedits.functions import geo
from roadedits.operators import spatial
from roadedits.schemas import MULTIPOLYGON, POINTS


def _ring(x0, y0, x1, y1):
    x0, y0, x1, y1 = map(float, (x0, y0, x1, y1))
    return [(x0, y0), (x1, y0), (x1, y1), (x0, y1), (x0, y0)]


POLY_SCHEMA = T.StructType([
    T.StructField("osm_id", T.LongType()), T.StructField("name", T.StringType()),
    T.StructField("boundary", T.StringType()), T.StructField("admin_level", T.StringType()),
    T.StructField("place", T.StringType()), T.StructField("way_area", T.DoubleType()),
    T.StructField("way", MULTIPOLYGON),
])


def _country(spark):
    # a 10 x 10 square with a 2 x 2 hole in the middle
    square = [_ring(0, 0, 10, 10), _ring(4, 4, 6, 6)]
    return spark.createDataFrame([(-1, "Land", "administrative", "2", None, 100.0, [square])], POLY_SCHEMA)


def _rows(spark, pts):
    schema = T.StructType([T.StructField("n_name", T.StringType()), T.StructField("id", T.LongType()),
                           T.StructField("version", T.IntegerType()), T.StructField("points", POINTS)])
    return spark.createDataFrame([("node", i, 1, p) for i, p in enumerate(pts)], schema)


CASES = [
    ([(10.0, 5.0)], True, False),            # on the outer edge
    ([(0.0, 0.0)], True, False),             # on a vertex
    ([(5.0, 5.0)], False, False),            # inside the hole
    ([(4.0, 5.0)], True, False),             # on the hole's edge
    ([(1.0, 1.0)], True, True),              # strictly inside
    ([(20.0, 20.0)], False, False),          # outside
    ([(5.0, 1.0), (20.0, 20.0)], True, False),  # one inside, one outside
    ([(1.0, 1.0), (10.0, 5.0)], True, True),    # one inside, one on the edge
]


@pytest.mark.parametrize("cells", [None, 1, 64, 4096])
@pytest.mark.parametrize("predicate", ["intersects", "within"])
def test_country_predicates_on_boundaries_and_holes(spark, predicate, cells):
    rows = _rows(spark, [c[0] for c in CASES])
    kept = {r.id for r in spatial.country_filter(rows, _country(spark), predicate, cells).collect()}
    want = {i for i, c in enumerate(CASES) if c[1 if predicate == "intersects" else 2]}
    assert kept == want


def test_rows_without_points_drop(spark):
    rows = _rows(spark, [None])
    assert spatial.country_filter(rows, _country(spark), "intersects").count() == 0


def test_mercator_round_trip_and_known_value(spark):
    rng = np.random.default_rng(7)
    pts = [(float(a), float(b)) for a, b in zip(rng.uniform(-179, 179, 300), rng.uniform(-85, 85, 300))]
    pts.append((37.5, 55.5))
    df = spark.createDataFrame(pts, "lon double, lat double").select(
        "lon", "lat", geo.mercator_point("lon", "lat").alias("p"))
    out = df.select("lon", "lat", "p", geo.inverse_lon(F.col("p.x")).alias("lon2"),
                    geo.inverse_lat(F.col("p.y")).alias("lat2")).collect()
    for r in out:
        assert math.isclose(r.lon, r.lon2, abs_tol=1e-9) and math.isclose(r.lat, r.lat2, abs_tol=1e-9)
    known = [r.p for r in out if r.lon == 37.5 and r.lat == 55.5][0]
    assert math.isclose(known.x, 4174480.904747759, rel_tol=1e-12)
    assert math.isclose(known.y, 7459516.941379664, rel_tol=1e-12)


def test_clamp_at_the_poles_and_the_date_line(spark):
    df = spark.createDataFrame([(180.0, 90.0), (-180.0, -90.0), (None, 10.0)], "lon double, lat double")
    out = df.select(geo.mercator_point("lon", "lat").alias("p")).collect()
    r = 6378137.0
    assert math.isclose(out[0].p.x, r * math.radians(179.999999))
    assert math.isclose(out[1].p.x, -r * math.radians(179.999999))
    assert math.isclose(out[0].p.y, r * math.log(math.tan(math.pi / 4 + math.radians(89.999999) / 2)))
    assert out[2].p is None


def test_shift_longitude(spark):
    df = spark.createDataFrame([(-170.0,), (10.0,), (190.0,)], "lon double")
    assert [r.s for r in df.select(geo.shift_longitude(F.col("lon")).alias("s")).collect()] == [190.0, 10.0, -170.0]


def test_bounds_need_four_finite_numbers():
    assert geo.parse_bounds("55.9|38.1|55.7|37.7") == (55.9, 38.1, 55.7, 37.7)
    for bad in ("55.9|38.1|55.7", "a|b|c|d", "55.9|38.1|55.7|inf"):
        with pytest.raises(ValueError):
            geo.parse_bounds(bad)


def test_corner_order_does_not_matter():
    assert geo.projected_box(55.9, 38.1, 55.7, 37.7) == geo.projected_box(55.7, 37.7, 55.9, 38.1)


def test_line_touches_box_through_a_segment_without_vertices_inside(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("way", POINTS)])
    lines = spark.createDataFrame([
        (1, [(-5.0, 5.0), (15.0, 5.0)]),     # crosses the box, no vertex inside
        (2, [(10.0, 10.0), (20.0, 20.0)]),   # touches a corner
        (3, [(11.0, 0.0), (20.0, 0.0)]),     # beside the box
    ], schema)
    got = {r.id for r in lines.filter(geo.line_touches_box("way", (0.0, 0.0, 10.0, 10.0))).collect()}
    assert got == {1, 2}


def test_label_point_lies_on_the_line_nearest_its_centroid(spark):
    schema = T.StructType([T.StructField("id", T.LongType()), T.StructField("way", POINTS)])
    lines = spark.createDataFrame([
        (1, [(0.0, 0.0), (10.0, 0.0), (10.0, 10.0)]),  # centroid (7.5, 2.5), equally near both segments
        (2, [(3.0, 3.0), (3.0, 3.0)]),                 # zero length -> first vertex
    ], schema)
    out = {r.id: r.p for r in lines.select("id", geo.label_point("way").alias("p")).collect()}
    assert (round(out[1].x, 9), round(out[1].y, 9)) == (7.5, 0.0)  # tie goes to the earlier segment
    assert (out[2].x, out[2].y) == (3.0, 3.0)


@pytest.mark.parametrize("predicate", ["intersects", "within"])
def test_cell_grid_gives_the_exact_answer_on_real_boundaries(spark, data_dir, predicate):
    from roadedits.operators import history, points
    folder = f"{data_dir}/sf0.01"
    hist = history.dedupe_history(spark.read.parquet(f"{folder}/edit_history.parquet"))
    hp = points.hist_points(hist, spark.read.parquet(f"{folder}/node_dump.parquet"))
    polys = spark.read.parquet(f"{folder}/area_polygons.parquet")
    plain = spatial.country_filter(hp, polys, predicate, cells=0).select("n_name", "id", "version")
    grid = spatial.country_filter(hp, polys, predicate, cells=20000).select("n_name", "id", "version")
    assert sorted(map(tuple, grid.collect())) == sorted(map(tuple, plain.collect()))
