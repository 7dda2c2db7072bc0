"""Change reports: who changed which watched road tags, where and when.

All reports start from the calculation table (history versions with their
map points), keep the versions carrying a watched tag, restrict them to the
country and compute change flags on what is left.  The editor filter comes
after the flags, so a participant's edit is compared with the previous
version by anybody.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.functions.tags import FLAG_COLUMNS
from roadedits.operators.changes import (FLAG_OUTPUT, TAG_VALUES_SQL, WATCHED_SQL_PREDICATE, flag_changes, flag_sql,
                                         watched_rows)
from roadedits.operators.history import HIST_SQL_CTE
from roadedits.operators.points import POINTS_SQL_CTE
from roadedits.operators.sizing import bounded_broadcast
from roadedits.operators.spatial import country_filter, points_in_towns, town_areas

# Start of the editing contest the reports measure.
CONTEST_START = dt.datetime(2021, 9, 10)
# Towns at least this large (EPSG:3857 units squared) make the big-town report.
BIG_TOWN_AREA = 34434850.9309865
# Day label: two-digit day, dot, two-digit month (years merge).
DAY_FORMAT = "dd.MM"


def wall_clock(time: dt.datetime) -> F.Column:
    """A zone-less timestamp; a plain datetime literal would shift with the time zone of the driver's machine."""
    return F.lit(str(time)).cast("timestamp_ntz")


def participant_names(participants: DataFrame, list_name: str) -> DataFrame:
    """Distinct names of one editor list, matched as exact text."""
    return participants.filter(F.col("list_name") == list_name).select("osm_user").distinct()


def only_participants(rows: DataFrame, participants: DataFrame, list_name: str = "contest") -> DataFrame:
    names = bounded_broadcast(participant_names(participants, list_name))
    return rows.join(names, "osm_user", "left_semi")


def _sums(cols=FLAG_COLUMNS):
    return [F.sum(c).cast("bigint").alias(c) for c in cols]


def day_label(ts="ts", fmt: str = DAY_FORMAT) -> F.Column:
    """Day of an edit as text; the default ``dd.MM`` merges years, ``yyyy-MM-dd`` keeps them apart."""
    return F.date_format(F.col(ts), fmt)


def edit_flags(hist_pts: DataFrame, polygons: DataFrame, since=CONTEST_START, split: bool = False) -> DataFrame:
    """Row-level flags of watched edits within the country since ``since``."""
    rows = watched_rows(hist_pts)
    if since is not None:
        rows = rows.filter(F.col("ts") >= wall_clock(since))
    rows = country_filter(rows, polygons, "within")
    return flag_changes(rows, split=split).select(*FLAG_OUTPUT)


def touching_flags(hist_pts: DataFrame, polygons: DataFrame, keep_points: bool = False,
                   split: bool = False) -> DataFrame:
    """Flags of watched edits of any date with a point in the country or on its border."""
    rows = country_filter(watched_rows(hist_pts), polygons, "intersects")
    cols = FLAG_OUTPUT + (["points"] if keep_points else [])
    return flag_changes(rows, split=split).select(*cols)


def report_users(flags_within: DataFrame, participants: DataFrame) -> DataFrame:
    """Flag sums per (osm_user, mode) of contest participants, from :func:`edit_flags` rows."""
    rows = only_participants(flags_within, participants)
    return rows.groupBy("osm_user", "mode").agg(*_sums())


def report_user_days(flags_touching: DataFrame, participants: DataFrame, day_format: str = DAY_FORMAT) -> DataFrame:
    rows = only_participants(flags_touching, participants).withColumn("day", day_label(fmt=day_format))
    return rows.groupBy("day", "osm_user", "mode").agg(*_sums())


def report_days(flags_touching: DataFrame, day_format: str = DAY_FORMAT) -> DataFrame:
    return flags_touching.withColumn("day", day_label(fmt=day_format)).groupBy("day", "mode").agg(*_sums())


def town_day_report(flags_touching: DataFrame, polygons: DataFrame, min_area: float | None = None,
                    cell: float | None = None, day_format: str = DAY_FORMAT) -> DataFrame:
    """Flag sums per (town, day, mode) with the sorted distinct editors.

    Edits are first summed per (element, day, editor, mode) with the union of
    their points; such a group counts once in every town (by name) that
    contains one of its points.  ``flags_touching`` must keep ``points``.
    """
    keys = ["n_name", "id", "day", "osm_user", "mode"]
    groups = (flags_touching.withColumn("day", day_label(fmt=day_format))
              .groupBy(*keys)
              .agg(*_sums(), geo.point_set(F.flatten(F.collect_list("points"))).alias("points")))
    towns = town_areas(polygons, min_area)
    per_town = points_in_towns(groups, keys + list(FLAG_COLUMNS), towns, cell, town_cols=("town",))
    return (per_town.groupBy("town", "day", "mode")
            .agg(F.array_sort(F.collect_set("osm_user")).alias("users"), *_sums()))


def report_town_days(flags_touching: DataFrame, polygons: DataFrame, participants: DataFrame,
                     cell: float | None = None, day_format: str = DAY_FORMAT) -> DataFrame:
    rows = only_participants(flags_touching, participants)
    return town_day_report(rows, polygons, None, cell, day_format)


def report_big_town_days(flags_touching: DataFrame, polygons: DataFrame, min_area: float = BIG_TOWN_AREA,
                         cell: float | None = None, day_format: str = DAY_FORMAT) -> DataFrame:
    return town_day_report(flags_touching, polygons, min_area, cell, day_format)


def report_tag_users(hist: DataFrame, participants: DataFrame, key: str = "maxspeed:type",
                     since=CONTEST_START, list_name: str = "speed_type") -> DataFrame:
    """Versions carrying ``key`` per listed editor since ``since``; no area filter."""
    rows = hist.filter(F.map_contains_key("tags", F.lit(key)))
    if since is not None:
        rows = rows.filter(F.col("ts") >= wall_clock(since))
    rows = only_participants(rows, participants, list_name)
    return rows.groupBy("osm_user").agg(F.count(F.lit(1)).alias("n"))


def way_lines(hist_pts: DataFrame, polygons: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` way versions within the country, by (id, version), as lines in degrees.

    The line runs through the placed points in (x, y) order; a top-k sort,
    so only ``n`` rows per task reach the final merge.
    """
    ways = hist_pts.filter((F.col("n_name") == "way") & (F.size("points") >= 2))
    inside = country_filter(ways, polygons, "within")
    top = inside.orderBy("id", "version").limit(n)
    return top.select("id", "version", "tags", geo.line_to_lonlat("points", shift=False).alias("line"))


def edit_towns(hist_pts: DataFrame, polygons: DataFrame, cell: float | None = None) -> DataFrame:
    """Every (version, town area) pair where a point of the version lies in the area.

    An area whose rows have different names goes by the first in sort order.
    """
    rows = hist_pts.filter(F.col("points").isNotNull())
    keys = ["n_name", "id", "version"]
    found = points_in_towns(rows, keys, town_areas(polygons), cell)
    return found.groupBy(*keys, "town_id").agg(F.min("town").alias("town"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
# Point classes against polygon edges: 1 on an edge, 2 inside by the even-odd rule, else 0.
_ON_EDGE_SQL = ("((e.bx - e.ax) * (h.p.y - e.ay) - (e.by - e.ay) * (h.p.x - e.ax) = 0 "
                "AND h.p.x BETWEEN least(e.ax, e.bx) AND greatest(e.ax, e.bx) "
                "AND h.p.y BETWEEN least(e.ay, e.by) AND greatest(e.ay, e.by))")
_CROSS_SQL = ("CASE WHEN (e.ay > h.p.y) <> (e.by > h.p.y) "
              "AND h.p.x < (e.bx - e.ax) * (h.p.y - e.ay) / (e.by - e.ay) + e.ax THEN 1 ELSE 0 END")


def area_edges_sql(name: str, source: str, key_cols: str) -> str:
    """CTEs ``{name}_edge``: every ring edge of every polygon of ``source`` rows, tagged with a polygon id."""
    return f"""
{name}_poly AS (SELECT {key_cols}, row_number() OVER () AS pid, poly FROM (SELECT {key_cols}, unnest(way) AS poly FROM {source})),
{name}_ring AS (SELECT {key_cols}, pid, unnest(poly) AS ring FROM {name}_poly),
{name}_ri AS (SELECT {key_cols}, pid, ring, unnest(range(1, len(ring))) AS i FROM {name}_ring),
{name}_edge AS (SELECT {key_cols}, pid, ring[i].x AS ax, ring[i].y AS ay, ring[i + 1].x AS bx, ring[i + 1].y AS by
                FROM {name}_ri)
"""


COUNTRY_SQL_CTE = f"""
country AS (SELECT osm_id AS cid, way FROM area_polygons WHERE admin_level = '2'
            AND osm_id = (SELECT min(osm_id) FROM area_polygons WHERE admin_level = '2')),
{area_edges_sql('c', 'country', 'cid')},
hpts AS (SELECT DISTINCT n_name, id, version, unnest(points) AS p FROM hp WHERE points IS NOT NULL),
pcls AS (SELECT h.n_name, h.id, h.version, h.p, e.pid,
           bool_or({_ON_EDGE_SQL}) AS on_edge, sum({_CROSS_SQL}) AS crossings
         FROM hpts h CROSS JOIN c_edge e GROUP BY h.n_name, h.id, h.version, h.p, e.pid),
rcls AS (SELECT n_name, id, version, p,
           max(CASE WHEN on_edge THEN 1 WHEN crossings % 2 = 1 THEN 2 ELSE 0 END) AS c
         FROM pcls GROUP BY n_name, id, version, p),
rin AS (SELECT n_name, id, version, max(c) >= 1 AS touches, min(c) >= 1 AND max(c) = 2 AS inside
        FROM rcls GROUP BY n_name, id, version)
"""

_BASE_SQL = f"WITH {HIST_SQL_CTE}, {POINTS_SQL_CTE}, {COUNTRY_SQL_CTE}"

COUNTRY_WITHIN_SQL = f"{_BASE_SQL} SELECT n_name, id, version FROM rin WHERE inside"
COUNTRY_INTERSECTS_SQL = f"{_BASE_SQL} SELECT n_name, id, version FROM rin WHERE touches"

_FLAG_COLS_SQL = ", ".join(FLAG_COLUMNS)
_SUMS_SQL = ", ".join(f"CAST(sum({c}) AS BIGINT) AS {c}" for c in FLAG_COLUMNS)

_WITHIN_FLAGS_SQL = f"""
wrows AS (SELECT hp.n_name, hp.id, hp.version, hp.ts, hp.osm_user, hp.mode, {TAG_VALUES_SQL}
          FROM hp JOIN rin USING (n_name, id, version)
          WHERE rin.inside AND hp.ts >= TIMESTAMP '2021-09-10 00:00:00' AND ({WATCHED_SQL_PREDICATE})),
wflags AS (SELECT n_name, id, version, ts, osm_user, mode, {flag_sql('id')} FROM wrows)
"""

_TOUCH_FLAGS_SQL = f"""
trows AS (SELECT hp.n_name, hp.id, hp.version, hp.ts, hp.osm_user, hp.mode, hp.points, {TAG_VALUES_SQL}
          FROM hp JOIN rin USING (n_name, id, version)
          WHERE rin.touches AND ({WATCHED_SQL_PREDICATE})),
tflags AS (SELECT n_name, id, version, ts, osm_user, mode, points, {flag_sql('id')} FROM trows)
"""

_CONTEST_SQL = "(SELECT DISTINCT osm_user FROM participants WHERE list_name = 'contest')"

EDIT_FLAGS_SQL = f"{_BASE_SQL}, {_WITHIN_FLAGS_SQL} SELECT n_name, id, version, ts, osm_user, mode, {_FLAG_COLS_SQL} FROM wflags"

REPORT_USERS_SQL = f"""{_BASE_SQL}, {_WITHIN_FLAGS_SQL}
SELECT osm_user, mode, {_SUMS_SQL} FROM wflags WHERE osm_user IN {_CONTEST_SQL} GROUP BY osm_user, mode"""

REPORT_USER_DAYS_SQL = f"""{_BASE_SQL}, {_TOUCH_FLAGS_SQL}
SELECT strftime(ts, '%d.%m') AS day, osm_user, mode, {_SUMS_SQL}
FROM tflags WHERE osm_user IN {_CONTEST_SQL} GROUP BY 1, 2, 3"""

REPORT_DAYS_SQL = f"""{_BASE_SQL}, {_TOUCH_FLAGS_SQL}
SELECT strftime(ts, '%d.%m') AS day, mode, {_SUMS_SQL} FROM tflags GROUP BY 1, 2"""


def _town_days_sql(user_filter: str, area_filter: str) -> str:
    return f"""{_BASE_SQL}, {_TOUCH_FLAGS_SQL},
grp AS (SELECT n_name, id, strftime(ts, '%d.%m') AS day, osm_user, mode, {_SUMS_SQL},
          list_distinct(flatten(list(points))) AS pts
        FROM tflags WHERE {user_filter} GROUP BY 1, 2, 3, 4, 5),
town_rows AS (SELECT osm_id AS tid, name AS town, way FROM area_polygons
              WHERE place IN ('city', 'town') AND {area_filter}),
{area_edges_sql('t', 'town_rows', 'tid, town')},
gpts AS (SELECT n_name, id, day, osm_user, mode, unnest(pts) AS p FROM grp),
tcls AS (SELECT h.n_name, h.id, h.day, h.osm_user, h.mode, h.p, e.tid, e.town, e.pid,
           bool_or({_ON_EDGE_SQL}) AS on_edge, sum({_CROSS_SQL}) AS crossings
         FROM gpts h JOIN t_edge e ON true GROUP BY ALL),
hits AS (SELECT DISTINCT n_name, id, day, osm_user, mode, town FROM tcls WHERE on_edge OR crossings % 2 = 1)
SELECT h.town, h.day, h.mode, list_sort(list_distinct(list(h.osm_user))) AS users,
  {", ".join(f"CAST(sum(g.{c}) AS BIGINT) AS {c}" for c in FLAG_COLUMNS)}
FROM hits h JOIN grp g USING (n_name, id, day, osm_user, mode)
GROUP BY h.town, h.day, h.mode"""


REPORT_TOWN_DAYS_SQL = _town_days_sql(f"osm_user IN {_CONTEST_SQL}", "true")
REPORT_BIG_TOWN_DAYS_SQL = _town_days_sql("true", f"way_area >= {BIG_TOWN_AREA}")

REPORT_TAG_USERS_SQL = f"""WITH {HIST_SQL_CTE}
SELECT osm_user, count(*) AS n FROM hist
WHERE map_contains(tags, 'maxspeed:type') AND ts >= TIMESTAMP '2021-09-10 00:00:00'
  AND osm_user IN (SELECT osm_user FROM participants WHERE list_name = 'speed_type')
GROUP BY osm_user"""

WAY_LINES_SQL = f"""{_BASE_SQL}
SELECT hp.id, hp.version, hp.tags,
  [{{'lon': degrees(q.x / 6378137.0), 'lat': degrees(2 * atan(exp(q.y / 6378137.0)) - pi() / 2)}}
   FOR q IN hp.points] AS line
FROM hp JOIN rin USING (n_name, id, version)
WHERE hp.n_name = 'way' AND len(hp.points) >= 2 AND rin.inside
ORDER BY hp.id, hp.version LIMIT 100"""

EDIT_TOWNS_SQL = f"""WITH {HIST_SQL_CTE}, {POINTS_SQL_CTE},
town_rows AS (SELECT osm_id AS tid, name AS town, way FROM area_polygons WHERE place IN ('city', 'town')),
{area_edges_sql('t', 'town_rows', 'tid, town')},
tbox AS (SELECT tid, min(least(ax, bx)) AS x0, max(greatest(ax, bx)) AS x1,
                min(least(ay, "by")) AS y0, max(greatest(ay, "by")) AS y1 FROM t_edge GROUP BY tid),
hpts AS (SELECT DISTINCT n_name, id, version, unnest(points) AS p FROM hp WHERE points IS NOT NULL),
cand AS (SELECT h.*, b.tid FROM hpts h JOIN tbox b
         ON h.p.x BETWEEN b.x0 AND b.x1 AND h.p.y BETWEEN b.y0 AND b.y1),
tcls AS (SELECT h.n_name, h.id, h.version, h.p, e.tid, e.town, e.pid,
           bool_or({_ON_EDGE_SQL}) AS on_edge, sum({_CROSS_SQL}) AS crossings
         FROM cand h JOIN t_edge e ON e.tid = h.tid GROUP BY ALL)
SELECT n_name, id, version, tid AS town_id, min(town) AS town FROM tcls WHERE on_edge OR crossings % 2 = 1
GROUP BY n_name, id, version, tid"""


def editor_names(hist: DataFrame) -> DataFrame:
    """Every editor account (uid) with the names it edited under, its version count and edit span.

    Reports count by name, so a renamed account splits across rows; this
    table shows which names belong together.  Rows without a uid are left
    out.  The aggregate is partial on the map side, so a bulk account
    holding a large share of the rows costs one small buffer per task.
    """
    rows = hist.filter(F.col("uid").isNotNull())
    return (rows.groupBy("uid")
            .agg(F.array_sort(F.collect_set("osm_user")).alias("names"),
                 F.count(F.lit(1)).alias("versions"),
                 F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"))
            .select("uid", "names", F.size("names").cast("int").alias("n_names"),
                    "versions", "first_ts", "last_ts"))


EDITOR_NAMES_SQL = f"""
WITH {HIST_SQL_CTE}
SELECT uid, list_sort(list_distinct(list(osm_user))) AS names,
  CAST(len(list_distinct(list(osm_user))) AS INTEGER) AS n_names,
  CAST(count(*) AS BIGINT) AS versions, min(ts) AS first_ts, max(ts) AS last_ts
FROM hist WHERE uid IS NOT NULL GROUP BY uid
"""
