"""Nightly refresh: the five reports from one flag table equal the reports built one by one."""

import pytest
from pyspark.sql import functions as F

from roadedits.operators.history import dedupe_history
from roadedits.plans import jobs, refresh
from roadedits.sources.tables import Tables

from helpers import rows_of


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_combined_reports_equal_single_reports(spark, data_dir, sf):
    folder = f"{data_dir}/{sf}"
    combined = jobs.report_refresh(spark, folder)
    assert combined.columns == refresh.REFRESH_COLUMNS
    for name in refresh.REPORT_NAMES:
        single = getattr(jobs, name)(spark, folder)
        part = combined.filter(F.col("report") == name).select(*single.columns)
        assert rows_of(part) == rows_of(single), name


def test_split_flag_table_equals_window(spark, data_dir):
    t = Tables(spark, f"{data_dir}/odd")
    calc = refresh.place_pending(dedupe_history(t.edit_history), t.node_dump, None)
    plain = refresh.flag_table(calc, t.area_polygons, split=False).drop("points")
    split = refresh.flag_table(calc, t.area_polygons, split=True).drop("points")
    assert rows_of(split) == rows_of(plain)


@pytest.mark.parametrize("late", ["merge", "drop"])
def test_incremental_refresh_matches_a_fresh_build(spark, data_dir, tmp_folder, late):
    t = Tables(spark, f"{data_dir}/sf0.01")
    keys = ["n_name", "id", "version"]
    # every seventh element lands late: the first run doesn't see it
    on_time = (F.col("ts") < F.lit("2021-10-01").cast("timestamp_ntz")) & (F.col("id") % 7 != 0)
    hist = dedupe_history(t.edit_history)
    calc_path = f"{tmp_folder}/calc"

    def run(history):
        return refresh.nightly_refresh(spark, history, t.node_dump, t.area_polygons, t.participants,
                                       calc_path=calc_path, late=late)

    run(t.edit_history.filter(on_time))
    later = run(t.edit_history)
    calc = spark.read.parquet(calc_path)
    mark = hist.filter(on_time).agg(F.max("ts").alias("mark"))
    want = hist if late == "merge" else hist.crossJoin(mark).filter(on_time | (F.col("ts") > F.col("mark")))
    assert rows_of(calc.select(*keys)) == rows_of(want.select(*keys))
    # rows added in the second run have the points of a fresh build
    new_rows = calc.join(hist.filter(on_time), keys, "left_anti").select(*keys, "points", "point_is_set")
    fresh = refresh.place_pending(hist, t.node_dump, None).join(new_rows.select(*keys), keys, "left_semi")
    assert rows_of(new_rows) == rows_of(fresh.select(*new_rows.columns))
    assert later["report_days"].count() > 0
    moves = spark.read.parquet(f"{calc_path}-moves")
    moved = moves.count()
    if late == "merge":
        # rows placed in the first run follow the nodes that landed in the second
        build = refresh.place_pending(hist, t.node_dump, None)
        assert rows_of(refresh.read_placed(spark, calc_path).select(build.columns)) == rows_of(build)
        # and only those whose points changed are listed
        first = calc.select(*keys, F.col("points").alias("first"))
        assert moves.join(first, keys).filter(~F.col("points").eqNullSafe(F.col("first"))).count() == moved > 0
    run(t.edit_history)
    assert spark.read.parquet(calc_path).count() == calc.count()
    assert spark.read.parquet(f"{calc_path}-moves").count() == moved


def test_only_older_ways_of_a_node_move(spark):
    refs = spark.createDataFrame([(1, 10, 1, 5), (1, 10, 2, 9), (2, 11, 1, 5)], "ref long, id long, version int, ts int")
    nodes = spark.createDataFrame([(1, 3), (1, 7), (3, 9)], "id long, ts int")
    assert [tuple(r) for r in refresh.moved_ways(refs, nodes).collect()] == [("way", 10, 1)]
