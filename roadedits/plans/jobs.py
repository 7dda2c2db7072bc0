"""Ready-made jobs over a folder of tables: each takes (spark, folder) and returns a DataFrame.

These are the entry points a scheduler or notebook calls; they read the
Parquet tables of ``folder`` (see :mod:`roadedits.sources.tables`) and run
one plan with its default parameters.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadedits.functions.tags import has_watched_tag
from roadedits.operators import changes, current, history, ledger, overlay, points, spatial
from roadedits.plans import contributions, refresh, reports, roads, tiles, towns
from roadedits.schemas import HISTORY, HISTORY_COLUMNS, HISTORY_KEY
from roadedits.sources.osc import parse_osc
from roadedits.operators.sequence import has_hot_key
from roadedits.session import scratch_dir, stored, written
from roadedits.sources.tables import Tables
from roadedits.plans.ingest import ingest_files, resume

HIST_POINT_COLUMNS = ["n_name", "id", "version", "ts", "osm_user", "mode", "tags", "points", "point_is_set"]


def _hist(t: Tables) -> DataFrame:
    return history.dedupe_history(t.edit_history)


def _split(t: Tables) -> bool:
    """Whether some element id is long enough to cut its sequence over several tasks (raw id counts)."""
    return has_hot_key(t.edit_history.select("id"), ["id"])


def _hist_points(t: Tables, columns: list[str] | None = None) -> DataFrame:
    """Every version with its points; ``columns`` are the other history columns to keep (default: the calculation table's)."""
    # placement reads the history in many branches (nodes, way refs, relation members, ...):
    # deduplicate it once and let every branch read the stored rows
    hist = _hist(t)
    if columns:
        hist = hist.select(*dict.fromkeys([*columns, *points.PLACEMENT_COLUMNS]))
    return points.hist_points(stored(hist, "hist"), t.node_dump, columns)


def _watched_points(t: Tables, since=None) -> DataFrame:
    """Placed versions that can count in a change report: only those are placed, by the whole history."""
    hist = stored(_hist(t), "hist")
    rows = hist.filter(has_watched_tag())
    if since is not None:
        rows = rows.filter(F.col("ts") >= reports.wall_clock(since))
    return points.hist_points(hist, t.node_dump, targets=rows)


# ------------------------------------------------------------- history

def history_dedupe(spark: SparkSession, folder: str) -> DataFrame:
    return history.history_rows(Tables(spark, folder).edit_history)


def last_edit(spark: SparkSession, folder: str) -> DataFrame:
    return history.last_edit(Tables(spark, folder).edit_history)


def promotion_misses(spark: SparkSession, folder: str) -> DataFrame:
    return history.promotion_misses(_hist(Tables(spark, folder)))


def tag_columns(spark: SparkSession, folder: str) -> DataFrame:
    return changes.tag_columns(_hist(Tables(spark, folder)))


def change_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return changes.change_flags(_hist(t), split=_split(t))


def change_flags_typed(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return changes.change_flags(_hist(t), typed=True, split=_split(t))


# ------------------------------------------------------------- points

def node_points(spark: SparkSession, folder: str) -> DataFrame:
    return points.node_points(_hist(Tables(spark, folder)))


def way_points_intent(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return points.way_points(_hist(t), t.node_dump)


def way_points_literal(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return points.way_points_literal(_hist(t), t.node_dump)


def relation_points(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return points.relation_points(_hist(t), t.node_dump)


def hist_points(spark: SparkSession, folder: str) -> DataFrame:
    """The calculation table (history with points), written for this session; see write_calc_table to keep it."""
    return written(_hist_points(Tables(spark, folder)).select(*HIST_POINT_COLUMNS), "calc-table")


def write_calc_table(spark: SparkSession, folder: str, out_path: str) -> None:
    """Write the calculation table (history with points) as Parquet."""
    _hist_points(Tables(spark, folder)).select(*HIST_POINT_COLUMNS).write.mode("overwrite").parquet(out_path)


def point_kinds(spark: SparkSession, folder: str) -> DataFrame:
    return points.point_kinds(_hist_points(Tables(spark, folder)))


def unresolved_refs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return points.unresolved_refs(_hist(t), t.node_dump)


def mercator_project(spark: SparkSession, folder: str) -> DataFrame:
    return roads.mercator_project(Tables(spark, folder).node_dump)


def mercator_inverse(spark: SparkSession, folder: str) -> DataFrame:
    return roads.mercator_inverse(Tables(spark, folder).road_points)


# ------------------------------------------------------------- areas

def build_places(spark: SparkSession, folder: str) -> DataFrame:
    return roads.build_places(Tables(spark, folder).area_polygons)


def merged_places(spark: SparkSession, folder: str) -> DataFrame:
    """The parts of every administrative area as one shape, and its true size."""
    merged = overlay.merge_areas(Tables(spark, folder).area_polygons.where("boundary = 'administrative'"))
    return merged.select("osm_id", F.col("way_area").alias("area"), "way")


def country_within(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return spatial.country_filter(_hist_points(t), t.area_polygons, "within").select("n_name", "id", "version")


def country_intersects(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return spatial.country_filter(_hist_points(t), t.area_polygons, "intersects").select("n_name", "id", "version")


def edit_towns(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.edit_towns(_hist_points(t, HISTORY_KEY), t.area_polygons)


def town_extent(spark: SparkSession, folder: str) -> DataFrame:
    return roads.town_extent(Tables(spark, folder).area_polygons)


def town_extents_all(spark: SparkSession, folder: str) -> DataFrame:
    return roads.town_extents_all(Tables(spark, folder).area_polygons)


# ------------------------------------------------------------- reports

def edit_flags(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.edit_flags(_watched_points(t, reports.CONTEST_START), t.area_polygons, split=_split(t))


def report_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    flags = reports.edit_flags(_watched_points(t, reports.CONTEST_START), t.area_polygons, split=_split(t))
    return reports.report_users(flags, t.participants)


def report_user_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    flags = reports.touching_flags(_watched_points(t), t.area_polygons, split=_split(t))
    return reports.report_user_days(flags, t.participants)


def report_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.report_days(reports.touching_flags(_watched_points(t), t.area_polygons, split=_split(t)))


def report_town_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    flags = reports.touching_flags(_watched_points(t), t.area_polygons, keep_points=True, split=_split(t))
    return reports.report_town_days(flags, t.area_polygons, t.participants)


def report_big_town_days(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    flags = reports.touching_flags(_watched_points(t), t.area_polygons, keep_points=True, split=_split(t))
    return reports.report_big_town_days(flags, t.area_polygons)


def report_tag_users(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.report_tag_users(_hist(t), t.participants)


def report_refresh(spark: SparkSession, folder: str) -> DataFrame:
    """Nightly refresh from scratch: all five change reports from one stored flag table, in one table."""
    t = Tables(spark, folder)
    parts = refresh.nightly_refresh(spark, t.edit_history, t.node_dump, t.area_polygons, t.participants)
    return refresh.combine_reports(parts)


def editor_names(spark: SparkSession, folder: str) -> DataFrame:
    return reports.editor_names(_hist(Tables(spark, folder)))


def changeset_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    hist = stored(_hist(t), "hist")
    placed = points.hist_points(hist, t.node_dump, ["changeset", "osm_user", "ts", "mode", "id", "version"])
    return contributions.changeset_summary(hist, placed, split=_split(t))


def lasting_changes(spark: SparkSession, folder: str) -> DataFrame:
    """How many of the changes that report_users counts still stand."""
    t = Tables(spark, folder)
    flags = reports.edit_flags(_watched_points(t, reports.CONTEST_START), t.area_polygons, split=_split(t))
    return contributions.lasting_changes(_hist(t), flags, t.participants, split=_split(t))


def way_lines(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return reports.way_lines(_hist_points(t), t.area_polygons)


# ------------------------------------------------------------- map answers

def roads_in_box(spark: SparkSession, folder: str) -> DataFrame:
    return roads.roads_in_box(Tables(spark, folder).road_lines)


def roads_speed(spark: SparkSession, folder: str) -> DataFrame:
    return roads.roads_speed(Tables(spark, folder).road_lines)


def roads_lanes(spark: SparkSession, folder: str) -> DataFrame:
    return roads.roads_lanes(Tables(spark, folder).road_lines)


def lit_roads(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return roads.lit_roads(t.road_lines, t.road_points)


def crossings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return roads.crossings(t.road_lines, t.road_points)


def value_dict(spark: SparkSession, folder: str) -> DataFrame:
    return roads.value_dict(roads.roads_speed(Tables(spark, folder).road_lines))


def feature_collection(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return roads.feature_collection(t.road_lines, t.road_points, 0)


def speed_class(spark: SparkSession, folder: str) -> DataFrame:
    return roads.speed_classes(Tables(spark, folder).road_lines)


def crossing_class(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return roads.crossing_classes(t.road_lines, t.road_points)


def style_lookup(spark: SparkSession, folder: str) -> DataFrame:
    feats = roads.roads_speed(Tables(spark, folder).road_lines)
    return roads.style_lookup(feats, 0).select("osm_id", "l", "colour")


def legend(spark: SparkSession, folder: str) -> DataFrame:
    feats = roads.roads_speed(Tables(spark, folder).road_lines)
    return roads.legend(roads.value_dict(feats), 0)


def lamp_pairs(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return spatial.lamp_pairs(t.road_lines, t.road_points)


def label_point(spark: SparkSession, folder: str) -> DataFrame:
    return roads.label_points(Tables(spark, folder).road_lines)


def road_lamp_counts(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return roads.road_lamp_counts(t.road_lines, t.road_points)


def road_speed_classes(spark: SparkSession, folder: str) -> DataFrame:
    return roads.road_speed_classes(Tables(spark, folder).road_lines)


def crossing_inventory(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return roads.crossing_inventory(t.road_lines, t.road_points)


def map_tiles(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return tiles.map_tiles(t.road_lines, t.road_points)


def write_current_map(spark: SparkSession, folder: str, lines_path: str, points_path: str) -> None:
    """Write the line and point tables that the map answers read, as the edit history has them now."""
    t = Tables(spark, folder)
    elements = stored(current.current_elements(t.edit_history), "elements")
    nodes = current.current_nodes(elements, t.node_dump)
    current.current_lines(elements, nodes).write.parquet(lines_path)
    current.current_points(elements, nodes).write.parquet(points_path)


def current_map(spark: SparkSession, folder: str) -> DataFrame:
    """The features of both tables that write_current_map makes, with the kind of element that each comes from."""
    paths = scratch_dir(spark, "current-lines"), scratch_dir(spark, "current-points")
    write_current_map(spark, folder, *paths)
    lines, places = (spark.read.parquet(path) for path in paths)
    columns = ["n_name", "osm_id", "highway", "tags", "way"]
    return (lines.withColumn("n_name", F.lit("way")).select(columns)
            .unionByName(places.withColumns({"n_name": F.lit("node"), "way": F.array("way")}).select(columns)))


def town_lamp_coverage(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return towns.town_lamp_coverage(t.road_lines, t.road_points, t.area_polygons)


def town_tag_gaps(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return towns.town_tag_gaps(t.road_lines, t.area_polygons)


# ------------------------------------------------------------- ingest

def osc_parse(spark: SparkSession, folder: str) -> DataFrame:
    return parse_osc(Tables(spark, folder).osc_files).select(*HISTORY_COLUMNS)


def osc_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest the landed files; returns the rows that were appended to the history.

    History and ledger in ``folder`` stay as they are: what is appended goes
    to parts of their own below ``spark.checkpoint.dir``.
    """
    t, added = Tables(spark, folder), scratch_dir(spark, "history-added")
    ingest_files(t.osc_files, added, scratch_dir(spark, "ledger-marks"), t.edit_history, t.diff_ledger)
    return spark.read.schema(HISTORY).parquet(added)


def ledger_update(spark: SparkSession, folder: str) -> DataFrame:
    """The ledger with every landed file marked read, written as the next ledger table."""
    t = Tables(spark, folder)
    return written(ledger.mark_done(t.diff_ledger, t.osc_files.select("file_seq")), "ledger")


def pending_sequences(spark: SparkSession, folder: str) -> DataFrame:
    return ledger.pending_sequences(Tables(spark, folder).diff_ledger)


def ingest_resume(spark: SparkSession, folder: str) -> DataFrame:
    """Read the diff files still open in the ledger; what each of them held and added."""
    t = Tables(spark, folder)
    return resume(t.osc_files, t.edit_history, t.diff_ledger, scratch_dir(spark, "history-added"), scratch_dir(spark, "ledger"))
