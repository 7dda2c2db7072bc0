"""Map answers: dictionaries, classes, colours, lamp proximity, duplicates and GeoJSON."""

import json
import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from roadedits.functions import geo, tags
from roadedits.operators import spatial
from roadedits.plans import roads
from roadedits.schemas import POINT, POINTS

LINE_SCHEMA = T.StructType([
    T.StructField("osm_id", T.LongType()), T.StructField("highway", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())), T.StructField("way", POINTS),
])
POINT_SCHEMA = T.StructType([
    T.StructField("osm_id", T.LongType()), T.StructField("highway", T.StringType()),
    T.StructField("tags", T.MapType(T.StringType(), T.StringType())), T.StructField("way", POINT),
])
# a box in the default map area, as projected metres
BOX = geo.projected_box(*roads.DEFAULT_BOX)
X0, Y0 = (BOX[0] + BOX[2]) / 2, (BOX[1] + BOX[3]) / 2


def test_value_dict_sorts_by_text_with_null_last(spark):
    feats = spark.createDataFrame([("60",), ("40",), (None,), ("60",), ("100",)], "l string")
    assert [(r.pos, r.l) for r in roads.value_dict(feats).collect()] == [(1, "100"), (2, "40"), (3, "60"), (4, None)]


def test_speed_classes(spark):
    vals = ["RU:urban", "40;60", "ru:living_street", "walk", "RU:rural", "70", None]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.c for r in df.select(tags.speed_class("v").alias("c")).collect()]
    assert got == ["60", "40", "5", "WALK", "90", "70", None]


def test_crossing_classes(spark):
    vals = ["traffic_signals", "zebra", "uncontrolled", "no", "", None, "island", "Zebra"]
    df = spark.createDataFrame([(v,) for v in vals], "v string")
    got = [r.c for r in df.select(tags.crossing_class("v").alias("c")).collect()]
    assert got == ["signals", "marked", "marked", "unmarked", "unmarked", "unmarked", "other", "other"]


def test_style_uppercases_but_legend_looks_up_raw_values(spark):
    feats = spark.createDataFrame([(1, "yes"), (2, None)], "osm_id bigint, l string")
    style = {r.osm_id: r.colour for r in roads.style_lookup(feats, 3).collect()}
    assert style == {1: "#07FF00", 2: "#0F0F0F"}
    legend = {r.l: r.colour for r in roads.legend(roads.value_dict(feats), 3).collect()}
    assert legend == {"yes": None, None: None}
    legend0 = {r.l: r.colour for r in roads.legend(roads.value_dict(feats), 0).collect()}
    assert legend0[None] == "#0F0F0F"
    fixed = {r.l: r.colour for r in roads.legend(roads.value_dict(feats), 3, normalise=True).collect()}
    assert fixed == {"yes": "#07FF00", None: "#0F0F0F"}


def test_unknown_mode_is_an_error(spark):
    lines = spark.createDataFrame([], LINE_SCHEMA)
    points = spark.createDataFrame([], POINT_SCHEMA)
    with pytest.raises(ValueError):
        roads.map_features(lines, points, 2)


def _road(osm_id, pts, t=None, highway="residential"):
    return (osm_id, highway, t or {"lit": "yes"}, [(float(x), float(y)) for x, y in pts])


def test_lamp_radius_is_inclusive_and_unlit_roads_stay(spark):
    lines = spark.createDataFrame([
        _road(1, [(X0, Y0), (X0 + 100, Y0)]),
        _road(2, [(X0, Y0 + 500), (X0 + 100, Y0 + 500)], {"lit": "no"}),
    ], LINE_SCHEMA)
    lamps = spark.createDataFrame([
        (10, "street_lamp", {}, (X0 + 50, Y0 + 10.0)),
        (11, "street_lamp", {}, (X0 + 50, Y0 - 10.001)),
        (12, "crossing", {}, (X0 + 50, Y0)),
    ], POINT_SCHEMA)
    pairs = {(r.road_id, r.lamp_id) for r in spatial.lamp_pairs(lines, lamps).collect()}
    assert pairs == {(1, 10)}
    lit = {r.l: r.lamps for r in roads.lit_roads(lines, lamps).collect()}
    assert lit["no"] is None and len(lit["yes"]) == 1


def test_duplicate_roads_merge_only_in_lighting_mode(spark):
    way = [(X0, Y0), (X0 + 100, Y0)]
    lines = spark.createDataFrame([
        _road(1, way, {"lit": "yes", "maxspeed": "60"}),
        _road(2, way, {"maxspeed": "60", "lit": "yes"}),
    ], LINE_SCHEMA)
    lamps = spark.createDataFrame([], POINT_SCHEMA)
    assert roads.roads_speed(lines).count() == 2
    assert roads.lit_roads(lines, lamps).count() == 1


def test_lamp_pairs_equal_brute_force(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    lines = spark.read.parquet(f"{folder}/road_lines.parquet")
    pts = spark.read.parquet(f"{folder}/road_points.parquet")
    got = {(r.road_id, r.lamp_id) for r in spatial.lamp_pairs(lines, pts).collect()}
    road_rows = lines.filter(F.col("highway").isin(*tags.MAP_ROAD_CLASSES)).collect()
    lamp_rows = pts.filter(F.col("highway") == "street_lamp").collect()

    def dist2(p, a, b):
        dx, dy = b.x - a.x, b.y - a.y
        L = dx * dx + dy * dy
        t = 0.0 if L == 0 else max(0.0, min(1.0, ((p.x - a.x) * dx + (p.y - a.y) * dy) / L))
        qx, qy = a.x + t * dx, a.y + t * dy
        return (p.x - qx) ** 2 + (p.y - qy) ** 2

    want = set()
    for r in road_rows:
        for lamp in lamp_rows:
            if any(dist2(lamp.way, a, b) <= 100.0 for a, b in zip(r.way, r.way[1:])):
                want.add((r.osm_id, lamp.osm_id))
    assert got == want


def test_feature_collection_is_one_geojson_document(spark, data_dir):
    folder = f"{data_dir}/sf0.01"
    lines = spark.read.parquet(f"{folder}/road_lines.parquet")
    pts = spark.read.parquet(f"{folder}/road_points.parquet")
    parts = roads.feature_collection(lines, pts, 0)
    doc = json.loads(roads.document_text(parts))
    assert doc["mode"] == 0
    assert doc["geoms"]["type"] == "FeatureCollection"
    n = roads.roads_speed(lines).count()
    assert len(doc["geoms"]["features"]) == n
    values = {f["properties"]["l"] for f in doc["geoms"]["features"]}
    assert set(doc["dicts"]["dict1"]) == values
    for f in doc["geoms"]["features"][:20]:
        assert f["geometry"]["type"] == "LineString"
        assert all(0 <= c[0] <= 360 and -90 <= c[1] <= 90 for c in f["geometry"]["coordinates"])


def test_feature_collection_of_an_empty_box_is_valid(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.001/road_lines.parquet")
    pts = spark.read.parquet(f"{data_dir}/sf0.001/road_points.parquet")
    far = (10.1, 10.1, 10.0, 10.0)
    doc = json.loads(roads.document_text(roads.feature_collection(lines, pts, 4, far)))
    assert doc["geoms"]["features"] == [] and doc["dicts"]["dict1"] == [] and doc["mode"] == 4


def test_town_extent_by_id_and_by_name(spark, data_dir):
    polys = spark.read.parquet(f"{data_dir}/sf0.001/area_polygons.parquet")
    town = polys.filter(F.col("place").isin("city", "town") & F.col("name").isNotNull()).orderBy("osm_id").first()
    by_name = roads.town_extent(polys, town=town.name.lower()).first()
    assert by_name.min_lon is not None and by_name.min_lon <= by_name.max_lon
    missing = roads.town_extent(polys, town="no such town").first()
    assert missing.min_lon is None and missing.max_lat is None


def test_indexed_lines_answer_like_raw_lines_and_push_the_box(spark, data_dir, tmp_folder):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/road_lines.parquet")
    path = f"{tmp_folder}/lines_index"
    roads.write_line_index(lines, path)
    indexed = spark.read.parquet(path)
    assert rows_of_box(roads.roads_in_box(indexed)) == rows_of_box(roads.roads_in_box(lines))
    assert rows_of_box(roads.roads_speed(indexed)) == rows_of_box(roads.roads_speed(lines))
    df = roads.roads_in_box(indexed)
    plan = spark._jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")
    pushed = [line for line in plan.splitlines() if line.startswith("PushedFilters")]
    assert pushed and "GreaterThanOrEqual(xmax" in pushed[0] and "LessThanOrEqual(ymin" in pushed[0]


def rows_of_box(df):
    return sorted(map(repr, df.collect()))


def _py_label(way):
    segs = list(zip(way, way[1:]))
    tot = wx = wy = 0.0
    for a, b in segs:
        ln = math.hypot(b.x - a.x, b.y - a.y)
        tot += ln
        wx += ln * (a.x + b.x) / 2
        wy += ln * (a.y + b.y) / 2
    if len(way) < 2 or tot == 0:
        return way[0].x, way[0].y
    cx, cy = wx / tot, wy / tot
    best = None
    for i, (a, b) in enumerate(segs):
        dx, dy = b.x - a.x, b.y - a.y
        l2 = dx * dx + dy * dy
        t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((cx - a.x) * dx + (cy - a.y) * dy) / l2))
        qx, qy = a.x + t * dx, a.y + t * dy
        cand = ((cx - qx) ** 2 + (cy - qy) ** 2, i, qx, qy)
        best = cand if best is None or cand[:2] < best[:2] else best
    return best[2], best[3]


def _py_touches(way, box):
    x0, y0, x1, y1 = box
    if len(way) < 2:
        return any(x0 <= p.x <= x1 and y0 <= p.y <= y1 for p in way)
    for a, b in zip(way, way[1:]):
        lo, hi = 0.0, 1.0
        ok = True
        for p, d, mn, mx in ((a.x, b.x - a.x, x0, x1), (a.y, b.y - a.y, y0, y1)):
            if d == 0:
                ok = ok and mn <= p <= mx
            else:
                t1, t2 = (mn - p) / d, (mx - p) / d
                lo, hi = max(lo, min(t1, t2)), min(hi, max(t1, t2))
        if ok and lo <= hi:
            return True
    return False


def _to_deg(x, y):
    lon = math.degrees(x / 6378137.0)
    lon = lon + 360 if lon < 0 else (lon - 360 if lon > 180 else lon)
    return lon, math.degrees(2 * math.atan(math.exp(y / 6378137.0)) - math.pi / 2)


def test_roads_speed_equals_a_plain_computation(spark, data_dir):
    lines = spark.read.parquet(f"{data_dir}/sf0.01/road_lines.parquet")
    want = []
    for r in lines.collect():
        if r.highway in tags.MAP_ROAD_CLASSES and _py_touches(r.way, BOX):
            lng, lat = _to_deg(*_py_label(r.way))
            coords = tuple((round(_to_deg(p.x, p.y)[0], 6), round(_to_deg(p.x, p.y)[1], 6)) for p in r.way)
            want.append((r.osm_id, r.tags.get("maxspeed"), lng, lat, coords))
    got = [(r.osm_id, r.l, r.p_lng, r.p_lat, tuple((c.lon, c.lat) for c in r.coords))
           for r in roads.roads_speed(lines).collect()]
    assert len(got) == len(want) > 0
    for g, w in zip(sorted(got, key=lambda t: (t[0], t[4])), sorted(want, key=lambda t: (t[0], t[4]))):
        assert g[0] == w[0] and g[1] == w[1]
        assert math.isclose(g[2], w[2], abs_tol=1e-7) and math.isclose(g[3], w[3], abs_tol=1e-7)
        assert all(math.isclose(a, b, abs_tol=2e-6) for ga, wa in zip(g[4], w[4]) for a, b in zip(ga, wa))


def _seg_d2(p, a, b):
    dx, dy = b.x - a.x, b.y - a.y
    l2 = dx * dx + dy * dy
    t = 0.0 if l2 == 0 else max(0.0, min(1.0, ((p.x - a.x) * dx + (p.y - a.y) * dy) / l2))
    return (p.x - (a.x + t * dx)) ** 2 + (p.y - (a.y + t * dy)) ** 2


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_lit_roads_equal_a_plain_computation(spark, data_dir, sf):
    lines = spark.read.parquet(f"{data_dir}/{sf}/road_lines.parquet")
    pts = spark.read.parquet(f"{data_dir}/{sf}/road_points.parquet")
    lamps = [p.way for p in pts.filter(F.col("highway") == "street_lamp").collect()]
    feats = {}
    for r in lines.collect():
        if r.highway in tags.MAP_ROAD_CLASSES and _py_touches(r.way, BOX):
            key = (tuple((p.x, p.y) for p in r.way), tuple(sorted(r.tags.items())))
            feats.setdefault(key, r)
    want = []
    for (_, _), r in feats.items():
        near = sorted({tuple(round(v, 6) for v in _to_deg(p.x, p.y)) for p in lamps
                       if any(_seg_d2(p, a, b) <= 100.0 for a, b in zip(r.way, r.way[1:]))})
        want.append((r.tags.get("lit"), round(_to_deg(*_py_label(r.way))[0], 5), tuple(near) or None))
    got = [(r.l, round(r.p_lng, 5), None if r.lamps is None else tuple((c.lon, c.lat) for c in r.lamps))
           for r in roads.lit_roads(lines, pts).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_crossings_equal_a_plain_computation(spark, data_dir, sf):
    lines = spark.read.parquet(f"{data_dir}/{sf}/road_lines.parquet")
    pts = spark.read.parquet(f"{data_dir}/{sf}/road_points.parquet")
    want = [("line", r.osm_id, r.tags.get("crossing"), round(_to_deg(*_py_label(r.way))[0], 6))
            for r in lines.collect() if r.highway == "crossing" and _py_touches(r.way, BOX)]
    want += [("point", r.osm_id, r.tags.get("crossing"), round(_to_deg(r.way.x, r.way.y)[0], 6))
             for r in pts.collect()
             if r.highway == "crossing" and BOX[0] <= r.way.x <= BOX[2] and BOX[1] <= r.way.y <= BOX[3]]
    got = [(r.kind, r.osm_id, r.l, round(r.p_lng, 6)) for r in roads.crossings(lines, pts).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def test_build_places_equals_a_plain_computation(spark, data_dir):
    polys = spark.read.parquet(f"{data_dir}/odd/area_polygons.parquet")
    rows = polys.filter(F.col("boundary") == "administrative").collect()
    parts, levels, names = {}, {}, {}
    for r in rows:
        parts[r.osm_id] = parts.get(r.osm_id, 0) + len(r.way)
        text = (r.admin_level or "").strip()
        lvl = int(text) if text.lstrip("-").isdigit() else None
        levels.setdefault(r.osm_id, set()).add(lvl)
        names.setdefault(r.osm_id, set()).add(r.name)
    got = {r.osm_id: r for r in roads.build_places(polys).collect()}
    assert got.keys() == parts.keys()
    for k, r in got.items():
        assert r.parts == parts[k]
        assert r.admin_level in levels[k] and r.name in names[k]
