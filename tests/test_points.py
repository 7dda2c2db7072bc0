"""Placement of ways and relations, promotion and deduplication on hand-made histories."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.operators import history, points
from roadedits.plans import jobs

from helpers import history_df

T0 = dt.datetime(2021, 9, 1)
T1 = dt.datetime(2021, 9, 2)
T2 = dt.datetime(2021, 9, 3)


def _dump(spark, rows):
    return spark.createDataFrame(rows, "id bigint, lon double, lat double")


def _merc(spark, lon, lat):
    p = spark.createDataFrame([(lon, lat)], "lon double, lat double").select(
        geo.mercator_point("lon", "lat").alias("p")).first().p
    return (p.x, p.y)


def _pts(df):
    return {(r.id, r.version): None if r.points is None else [(p.x, p.y) for p in r.points] for r in df.collect()}


def test_nodes_sharing_a_version_number(spark):
    hist = history_df(spark, [
        dict(n_name="way", id=100, version=1, ts=T0, nodes=[1, 2]),
        dict(n_name="node", id=1, version=1, ts=T1, lon=30.0, lat=50.0),
        dict(n_name="node", id=2, version=1, ts=T1, lon=31.0, lat=51.0),
    ])
    dump = _dump(spark, [])
    intent = _pts(points.way_points(hist, dump))[(100, 1)]
    literal = _pts(points.way_points_literal(hist, dump))[(100, 1)]
    assert sorted(intent) == sorted([_merc(spark, 30.0, 50.0), _merc(spark, 31.0, 51.0)])
    assert literal == [_merc(spark, 31.0, 51.0)]  # one point per version number: the greater id


def test_node_moved_twice_after_the_way_edit(spark):
    hist = history_df(spark, [
        dict(n_name="way", id=100, version=1, ts=T0, nodes=[3]),
        dict(n_name="node", id=3, version=1, ts=dt.datetime(2021, 8, 1), lon=29.0, lat=49.0),
        dict(n_name="node", id=3, version=2, ts=T1, lon=30.0, lat=50.0),
        dict(n_name="node", id=3, version=3, ts=T2, lon=32.0, lat=52.0),
    ])
    dump = _dump(spark, [])
    assert _pts(points.way_points(hist, dump))[(100, 1)] == [_merc(spark, 32.0, 52.0)]
    literal = _pts(points.way_points_literal(hist, dump))[(100, 1)]
    assert sorted(literal) == sorted([_merc(spark, 30.0, 50.0), _merc(spark, 32.0, 52.0)])


def test_dump_fallback_and_unknown_refs(spark):
    hist = history_df(spark, [
        dict(n_name="way", id=100, version=1, ts=T0, nodes=[7, 8, 7]),
        dict(n_name="way", id=101, version=1, ts=T0, nodes=[8]),
        dict(n_name="relation", id=200, version=1, ts=T0,
             members=[dict(type="node", ref=8, role=""), dict(type="way", ref=999, role="")]),
    ])
    dump = _dump(spark, [(7, 33.0, 53.0)])
    placed = _pts(points.hist_points(hist, dump).select("id", "version", "points"))
    assert placed[(100, 1)] == [_merc(spark, 33.0, 53.0)]
    assert placed[(101, 1)] is None
    assert placed[(200, 1)] is None
    is_set = {(r.n_name, r.id): r.point_is_set for r in points.hist_points(hist, dump).collect()}
    assert is_set[("way", 101)] is True and is_set[("relation", 200)] is False
    unresolved = {(r.id, r.ref) for r in points.unresolved_refs(hist, dump).collect()}
    assert unresolved == {(100, 8), (101, 8)}


def test_relation_takes_the_newest_way_version_at_or_after_it(spark):
    hist = history_df(spark, [
        dict(n_name="relation", id=200, version=1, ts=T0, members=[dict(type="way", ref=100, role="outer")]),
        dict(n_name="way", id=100, version=1, ts=dt.datetime(2021, 8, 1), nodes=[1]),
        dict(n_name="way", id=100, version=2, ts=T1, nodes=[1]),
        dict(n_name="way", id=100, version=3, ts=T2, nodes=[2]),
        dict(n_name="node", id=1, version=1, ts=T2, lon=30.0, lat=50.0),
        dict(n_name="node", id=2, version=1, ts=T2, lon=31.0, lat=51.0),
    ])
    got = _pts(points.relation_points(hist, _dump(spark, [])))[(200, 1)]
    assert got == [_merc(spark, 31.0, 51.0)]


def test_relation_stays_unplaced_by_a_newest_way_version_without_points(spark):
    outer, inner = dict(type="way", ref=100, role="outer"), dict(type="way", ref=100, role="inner")
    hist = history_df(spark, [
        dict(n_name="relation", id=200, version=1, ts=T0, members=[outer, inner, dict(type="way", ref=None, role="")]),
        dict(n_name="relation", id=201, version=1, ts=T2, members=[outer]),
        dict(n_name="relation", id=202, version=1, ts=T0, members=[outer, dict(type="node", ref=1, role="")]),
        dict(n_name="relation", id=203, version=1, ts=None, members=[outer]),
        dict(n_name="way", id=100, version=1, ts=T0, nodes=[1]),
        dict(n_name="way", id=100, version=2, ts=T1, nodes=None),
        dict(n_name="node", id=1, version=1, ts=T2, lon=30.0, lat=50.0),
    ])
    placed = _pts(points.relation_points(hist, _dump(spark, [])))
    assert placed == {(200, 1): None, (201, 1): None, (202, 1): [_merc(spark, 30.0, 50.0)], (203, 1): None}


def test_relation_placement_picks_way_versions_without_their_points(spark):
    hist = history_df(spark, [dict(n_name="way", id=1, version=1, ts=T0, nodes=[1])])
    plan = points.relation_points(hist, _dump(spark, []))._jdf.queryExecution().optimizedPlan().toString()
    assert "max_by(points" not in plan and "max(version" in plan


def test_town_edits_store_only_the_columns_that_placement_reads(spark, data_dir):
    plan = jobs.edit_towns(spark, f"{data_dir}/sf0.001")._jdf.queryExecution().optimizedPlan().toString()
    assert "members#" in plan and not [c for c in ("tags#", "osm_user#", "changeset#") if c in plan]


def test_first_writer_wins_in_dedupe(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=1, version=1, ts=T0, file_seq=5, osm_user="late"),
        dict(n_name="node", id=1, version=1, ts=T0, file_seq=3, osm_user="first"),
        dict(n_name="node", id=1, version=1, ts=T0, file_seq=3, osm_user="first"),
        dict(n_name="way", id=1, version=1, ts=T0, file_seq=9, osm_user="other kind"),
    ])
    out = {(r.n_name, r.id, r.version): (r.osm_user, r.file_seq) for r in history.dedupe_history(hist).collect()}
    assert out == {("node", 1, 1): ("first", 3), ("way", 1, 1): ("other kind", 9)}


def _calc(spark, rows):
    return history_df(spark, rows).withColumn("point_is_set", F.lit(True))


def test_promotion_drops_late_rows_and_merge_keeps_them(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=1, version=1, ts=T1),
        dict(n_name="node", id=2, version=1, ts=T1),   # same ts as the mark, new key: not copied
        dict(n_name="node", id=3, version=1, ts=T0),   # late: older than the mark
        dict(n_name="node", id=4, version=1, ts=T2),   # new
    ])
    calc = _calc(spark, [dict(n_name="node", id=1, version=1, ts=T1)])
    drop = {r.id for r in history.promote(hist, calc, late="drop").collect()}
    merge = {r.id for r in history.promote(hist, calc, late="merge").collect()}
    assert drop == {4}
    assert merge == {2, 3, 4}
    empty = calc.limit(0)
    assert {r.id for r in history.promote(hist, empty, late="drop").collect()} == {1, 2, 3, 4}
    with pytest.raises(ValueError):
        history.promote(hist, calc, late="keep")


def test_promotion_append_is_idempotent(spark, tmp_folder):
    hist = history_df(spark, [dict(n_name="node", id=i, version=1, ts=T1 if i < 3 else T2) for i in range(1, 6)])
    calc_path = f"{tmp_folder}/calc"
    start = hist.filter(F.col("id") < 3).withColumn("points", F.lit(None).cast("array<struct<x:double,y:double>>")) \
                .withColumn("point_is_set", F.lit(False))
    start.write.parquet(calc_path)
    assert history.append_promoted(spark, hist, calc_path) == 3
    assert history.append_promoted(spark, hist, calc_path) == 0
    assert spark.read.parquet(calc_path).count() == 5
    apart = f"{tmp_folder}/added"  # the rows of the table so far stay where they are
    start.limit(0).write.parquet(apart)
    assert [history.append_promoted(spark, hist, apart, late, start) for late in ("drop", "merge")] == [3, 0]


def _merc_py(lon, lat):
    import math
    lon = max(-179.999999, min(179.999999, lon))
    lat = max(-89.999999, min(89.999999, lat))
    r = 6378137.0
    return (r * math.radians(lon), r * math.log(math.tan(math.pi / 4 + math.radians(lat) / 2)))


@pytest.mark.parametrize("sf", ["sf0.001", "odd"])
def test_literal_way_placement_equals_a_plain_computation(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    hist_df = history.dedupe_history(spark.read.parquet(f"{folder}/edit_history.parquet"))
    dump_df = spark.read.parquet(f"{folder}/node_dump.parquet")
    rows = hist_df.select("n_name", "id", "version", "ts", "lat", "lon", "nodes").collect()
    dump = {r.id: _merc_py(r.lon, r.lat) for r in dump_df.collect()}
    placed = {}
    for r in rows:
        if r.lat is not None and r.lon is not None:
            placed.setdefault(r.id, []).append(r)
    want = {}
    for w in rows:
        if w.n_name != "way":
            continue
        pts, by_version = set(), {}
        for n in set(w.nodes or []):
            matches = [h for h in placed.get(n, []) if h.ts >= w.ts]
            if not matches and n in dump:
                pts.add(dump[n])
            # matches of the whole way sharing a version number collapse to one point
            for h in matches:
                held = by_version.get(h.version)
                if held is None or (h.id, h.n_name) > (held.id, held.n_name):
                    by_version[h.version] = h
        pts |= {_merc_py(h.lon, h.lat) for h in by_version.values()}
        want[(w.id, w.version)] = sorted(pts) or None
    got = {(r.id, r.version): None if r.points is None else [(p.x, p.y) for p in r.points]
           for r in points.way_points_literal(hist_df, dump_df).collect()}
    assert got.keys() == want.keys()
    for k in want:
        if want[k] is None:
            assert got[k] is None, k
        else:
            assert len(got[k]) == len(want[k]), k
            assert all(abs(a - c) < 1e-6 and abs(b - d) < 1e-6 for (a, b), (c, d) in zip(got[k], want[k])), k
