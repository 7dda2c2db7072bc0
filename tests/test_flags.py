"""Change-flag rules on small hand-made histories."""

import datetime as dt

from roadedits.operators import changes
from roadedits.plans import reports

from helpers import history_df

T0 = dt.datetime(2021, 9, 12, 10, 0)


def _flags(df, col):
    return [(r.n_name, r.version, r[col]) for r in df.orderBy("id", "version", "n_name").collect()]


def test_flag_on_set_changed_and_reappearing_values(spark):
    tags = [{"lit": "yes"}, {"lit": "yes"}, {"lit": "no"}, {"maxspeed": "60"}, {"lit": "no"}]
    hist = history_df(spark, [dict(n_name="node", id=1, version=v + 1, ts=T0, tags=t) for v, t in enumerate(tags)])
    got = _flags(changes.change_flags(hist), "lit_chng")
    # after a version without the value, lag is NULL, so the value counts as new again
    assert [f for _, _, f in got] == [1, 0, 1, 0, 1]


def test_version_without_watched_tag_is_invisible(spark):
    hist = history_df(spark, [
        dict(n_name="way", id=7, version=1, ts=T0, tags={"lit": "yes"}),
        dict(n_name="way", id=7, version=2, ts=T0, tags={"name": "Main"}),
        dict(n_name="way", id=7, version=3, ts=T0, tags={"lit": "yes"}),
    ])
    assert _flags(changes.change_flags(hist), "lit_chng") == [("way", 1, 1), ("way", 3, 0)]


def test_ids_shared_by_kinds_interleave_unless_typed(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=5, version=1, ts=T0, tags={"lit": "yes"}),
        dict(n_name="way", id=5, version=2, ts=T0, tags={"lit": "yes"}),
    ])
    assert [f for *_, f in _flags(changes.change_flags(hist), "lit_chng")] == [1, 0]
    assert [f for *_, f in _flags(changes.change_flags(hist, typed=True), "lit_chng")] == [1, 1]


def test_bus_stop_columns(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=1, version=1, ts=T0, tags={"crossing": "bus_stop", "highway": "primary"}),
        dict(n_name="node", id=2, version=1, ts=T0, tags={"highway": "bus_stop"}),
        dict(n_name="node", id=3, version=1, ts=T0, tags={"highway": "service"}),
        dict(n_name="node", id=4, version=1, ts=T0, tags={"highway": "footway"}),
    ])
    rows = {r.id: r for r in changes.tag_columns(hist).collect()}
    assert rows[1].hw_bus_stop == "primary" and rows[1].roads == "primary"
    assert rows[2].bus_stop == "bus_stop" and rows[2].roads is None
    assert rows[3].roads == "service"
    assert rows[4].roads is None and rows[4].bus_stop is None


def test_participant_filter_comes_after_the_comparison(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=1, version=1, ts=T0, osm_user="outsider", tags={"lit": "yes"}),
        dict(n_name="node", id=1, version=2, ts=T0, osm_user="member", tags={"lit": "yes"}),
    ])
    participants = spark.createDataFrame([("member", "contest")], "osm_user string, list_name string")
    out = reports.report_user_days(changes.change_flags(hist), participants).collect()
    assert [(r.osm_user, r.lit_chng) for r in out] == [("member", 0)]


def test_participant_names_match_exactly(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=1, version=1, ts=T0, osm_user="Member", tags={"lit": "yes"}),
        dict(n_name="node", id=2, version=1, ts=T0, osm_user="member ", tags={"lit": "yes"}),
    ])
    participants = spark.createDataFrame([("member", "contest"), ("member", "contest")],
                                         "osm_user string, list_name string")
    assert reports.report_user_days(changes.change_flags(hist), participants).count() == 0


def test_flags_do_not_depend_on_partitioning(spark, data_dir):
    hist = spark.read.parquet(f"{data_dir}/odd/edit_history.parquet")
    one = changes.change_flags(hist.repartition(1))
    many = changes.change_flags(hist.repartition(7, "osm_user"))
    assert sorted(map(tuple, one.collect())) == sorted(map(tuple, many.collect()))


def test_day_label_drops_the_year(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=1, version=1, ts=dt.datetime(2021, 9, 12), tags={"lit": "yes"}),
        dict(n_name="node", id=2, version=1, ts=dt.datetime(2022, 9, 12), tags={"lit": "yes"}),
    ])
    out = reports.report_days(changes.change_flags(hist)).collect()
    assert [(r.day, r.lit_chng) for r in out] == [("12.09", 2)]


def test_day_format_can_keep_years_apart(spark):
    hist = history_df(spark, [
        dict(n_name="node", id=1, version=1, ts=dt.datetime(2021, 9, 12), tags={"lit": "yes"}),
        dict(n_name="node", id=2, version=1, ts=dt.datetime(2022, 9, 12), tags={"lit": "yes"}),
    ])
    out = reports.report_days(changes.change_flags(hist), day_format="yyyy-MM-dd").collect()
    assert sorted((r.day, r.lit_chng) for r in out) == [("2021-09-12", 1), ("2022-09-12", 1)]
