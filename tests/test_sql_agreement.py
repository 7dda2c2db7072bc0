"""Every query with reference SQL returns the same rows as DuckDB running that SQL."""

import duckdb
import pytest

from roadedits.operators import changes, history, points
from roadedits.plans import contributions, jobs, reports, roads
from roadedits.sources.tables import TABLES

from helpers import rows_of, norm

CASES = {
    "history_dedupe": (jobs.history_dedupe, history.HISTORY_DEDUPE_SQL),
    "hist_points": (jobs.hist_points, points.HIST_POINTS_SQL),
    "town_extent": (jobs.town_extent, roads.TOWN_EXTENT_SQL),
    "roads_in_box": (jobs.roads_in_box, roads.ROADS_IN_BOX_SQL),
    "value_dict": (jobs.value_dict, roads.VALUE_DICT_SQL),
    "promotion_misses": (jobs.promotion_misses, history.PROMOTION_MISSES_SQL),
    "last_edit": (jobs.last_edit, history.LAST_EDIT_SQL),
    "tag_columns": (jobs.tag_columns, changes.TAG_COLUMNS_SQL),
    "change_flags": (jobs.change_flags, changes.CHANGE_FLAGS_SQL),
    "change_flags_typed": (jobs.change_flags_typed, changes.CHANGE_FLAGS_TYPED_SQL),
    "node_points": (jobs.node_points, points.NODE_POINTS_SQL),
    "way_points_intent": (jobs.way_points_intent, points.WAY_POINTS_INTENT_SQL),
    "relation_points": (jobs.relation_points, points.RELATION_POINTS_SQL),
    "point_kinds": (jobs.point_kinds, points.POINT_KINDS_SQL),
    "unresolved_refs": (jobs.unresolved_refs, points.UNRESOLVED_REFS_SQL),
    "country_within": (jobs.country_within, reports.COUNTRY_WITHIN_SQL),
    "country_intersects": (jobs.country_intersects, reports.COUNTRY_INTERSECTS_SQL),
    "edit_flags": (jobs.edit_flags, reports.EDIT_FLAGS_SQL),
    "report_users": (jobs.report_users, reports.REPORT_USERS_SQL),
    "report_user_days": (jobs.report_user_days, reports.REPORT_USER_DAYS_SQL),
    "report_days": (jobs.report_days, reports.REPORT_DAYS_SQL),
    "report_town_days": (jobs.report_town_days, reports.REPORT_TOWN_DAYS_SQL),
    "report_big_town_days": (jobs.report_big_town_days, reports.REPORT_BIG_TOWN_DAYS_SQL),
    "report_tag_users": (jobs.report_tag_users, reports.REPORT_TAG_USERS_SQL),
    "changeset_summary": (jobs.changeset_summary, contributions.CHANGESET_SUMMARY_SQL),
    "lasting_changes": (jobs.lasting_changes, contributions.LASTING_CHANGES_SQL),
    "way_lines": (jobs.way_lines, reports.WAY_LINES_SQL),
    "editor_names": (jobs.editor_names, reports.EDITOR_NAMES_SQL),
    "edit_towns": (jobs.edit_towns, reports.EDIT_TOWNS_SQL),
    "mercator_project": (jobs.mercator_project, roads.MERCATOR_PROJECT_SQL),
    "mercator_inverse": (jobs.mercator_inverse, roads.MERCATOR_INVERSE_SQL),
    "speed_class": (jobs.speed_class, roads.SPEED_CLASS_SQL),
    "road_speed_classes": (jobs.road_speed_classes, roads.ROAD_SPEED_CLASSES_SQL),
    "crossing_class": (jobs.crossing_class, roads.CROSSING_CLASS_SQL),
    "crossing_inventory": (jobs.crossing_inventory, roads.CROSSING_INVENTORY_SQL),
    "town_extents_all": (jobs.town_extents_all, roads.TOWN_EXTENTS_ALL_SQL),
    "pending_sequences": (jobs.pending_sequences, roads.PENDING_SEQUENCES_SQL),
    "lamp_pairs": (jobs.lamp_pairs, roads.LAMP_PAIRS_SQL),
    "road_lamp_counts": (jobs.road_lamp_counts, roads.ROAD_LAMP_COUNTS_SQL),
}


def _duck(folder):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_query_matches_sql(spark, data_dir, name, sf):
    folder = f"{data_dir}/{sf}"
    job, sql = CASES[name]
    df = job(spark, folder)
    con = _duck(folder)
    rel = con.execute(sql)
    assert df.columns == [d[0] for d in rel.description]
    expected = sorted((norm(tuple(r)) for r in rel.fetchall()), key=repr)
    assert rows_of(df) == expected


def test_pending_sequences_order(spark, data_dir):
    df = jobs.pending_sequences(spark, f"{data_dir}/sf0.01")
    rows = [(r.n1, r.n2) for r in df.collect()]
    assert rows == sorted(rows)
