"""Place every history version on the map.

Nodes carry their own coordinates.  A way version is placed by the
positions of the nodes it references, taken from node versions edited at or
after the way edit (the newest such version), else from the planet node
dump.  A relation version is placed by its node members (resolved the same
way) and by the points of its way members.  References join a table with one
row per node, which has only the versions that some edit time can still pick:
those later than every higher version, so nearly always one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadedits.functions.geo import mercator_point, point_set
from roadedits.operators.history import HIST_SQL_CTE

POINT_ARRAY = "array<struct<x:double,y:double>>"
# The history columns that placing a version reads.
PLACEMENT_COLUMNS = ["n_name", "id", "version", "ts", "lat", "lon", "nodes", "members"]


def node_positions(hist: DataFrame, any_kind: bool = False) -> DataFrame:
    """Placed rows of hist: (pid, pkind, pver, pts, pt) for rows with lat and lon.

    Only node rows carry coordinates; ``any_kind`` keeps rows of every kind
    that do, which is what the literal way placement matches against.
    """
    rows = hist if any_kind else hist.filter(F.col("n_name") == "node")
    return (rows.filter(F.col("lat").isNotNull() & F.col("lon").isNotNull())
            .select(F.col("id").alias("pid"), F.col("n_name").alias("pkind"),
                    F.col("version").alias("pver"), F.col("ts").alias("pts"),
                    mercator_point("lon", "lat").alias("pt")))


def node_points(hist: DataFrame) -> DataFrame:
    """(id, version, x, y) for every node version with both coordinates."""
    pos = node_positions(hist)
    return pos.select(F.col("pid").alias("id"), F.col("pver").alias("version"),
                      F.col("pt.x").alias("x"), F.col("pt.y").alias("y"))


def dump_positions(dump: DataFrame) -> DataFrame:
    return dump.select(F.col("id").alias("did"), mercator_point("lon", "lat").alias("dpt"))


def eligible_versions(rows: DataFrame, key: str, version: str, time: str) -> DataFrame:
    """The versions that are the highest one at or after some time: those later than every higher version."""
    higher = Window.partitionBy(key).orderBy(F.desc(version)).rowsBetween(Window.unboundedPreceding, -1)
    return (rows.withColumn("_later", F.max(time).over(higher))
            .filter(F.col("_later").isNull() | (F.col(time) > F.col("_later"))).drop("_later"))


def known_positions(hist: DataFrame, dump: DataFrame) -> DataFrame:
    """One row per node: ``seen``, its eligible versions with the highest first, and ``dpt``, its dump position."""
    seen = (eligible_versions(node_positions(hist), "pid", "pver", "pts").groupBy("pid")
            .agg(F.sort_array(F.collect_list(F.struct("pver", "pts", "pt")), asc=False).alias("seen")))
    return (seen.join(dump_positions(dump), F.col("pid") == F.col("did"), "full_outer")
            .select(F.coalesce("pid", "did").alias("n"), "seen", "dpt"))


def resolve_refs(refs: DataFrame, keys: list[str], positions: DataFrame) -> DataFrame:
    """(keys, pt) of each (keys, n) ref at time ``at``: newest node version with ts >= at, else the dump.

    ``positions`` comes from :func:`known_positions`; refs found nowhere give no row.
    """
    newest = F.get(F.filter("seen", lambda v: v["pts"] >= F.col("at")), F.lit(0))
    return refs.join(positions, "n").select(*keys, F.coalesce(newest["pt"], "dpt").alias("pt"))


def _way_refs(ways: DataFrame) -> DataFrame:
    return ways.select(F.col("id").alias("wid"), F.col("version").alias("wver"), F.col("ts").alias("at"),
                       F.explode(F.array_distinct("nodes")).alias("n"))


def _without_points(rows: DataFrame, id_name: str, version_name: str) -> DataFrame:
    """A row without a point for each version, which keeps versions that nothing places."""
    return rows.select(F.col("id").alias(id_name), F.col("version").alias(version_name),
                       F.lit(None).cast("struct<x:double,y:double>").alias("pt"))


def way_points(hist: DataFrame, dump: DataFrame, targets: DataFrame | None = None) -> DataFrame:
    """(id, version, points) of every way version, by the newest node positions at or after it.

    ``targets`` restricts the ways placed (default: every way of ``hist``);
    node positions always come from the whole of ``hist``.
    """
    ways = (hist if targets is None else targets).filter(F.col("n_name") == "way")
    pts = resolve_refs(_way_refs(ways), ["wid", "wver"], known_positions(hist, dump))
    return (pts.unionByName(_without_points(ways, "wid", "wver")).groupBy("wid", "wver")
            .agg(point_set(F.collect_list("pt")).alias("points"))
            .select(F.col("wid").alias("id"), F.col("wver").alias("version"), "points"))


def way_points_literal(hist: DataFrame, dump: DataFrame) -> DataFrame:
    """Way placement as a per-version running lookup sees it.

    Every placed row with the referenced id and ts >= the way's ts matches;
    matches sharing a version number collapse to the point of the row with
    the greatest (id, n_name).  Refs with no match fall back to the dump.
    """
    ways = hist.filter(F.col("n_name") == "way")
    refs = _way_refs(ways)
    pos = node_positions(hist, any_kind=True)
    joined = refs.join(pos, (F.col("n") == F.col("pid")) & (F.col("pts") >= F.col("at")), "left")
    by_version = (joined.filter(F.col("pver").isNotNull())
                  .groupBy("wid", "wver", "pver")
                  .agg(F.max_by("pt", F.struct("pid", "pkind")).alias("pt"))
                  .select("wid", "wver", "pt"))
    unmatched = (joined.filter(F.col("pver").isNull())
                 .join(dump_positions(dump), F.col("n") == F.col("did"), "left")
                 .select("wid", "wver", F.col("dpt").alias("pt")))
    return (by_version.unionByName(unmatched).unionByName(_without_points(ways, "wid", "wver"))
            .groupBy("wid", "wver")
            .agg(point_set(F.collect_list("pt")).alias("points"))
            .select(F.col("wid").alias("id"), F.col("wver").alias("version"), "points"))


def relation_points(hist: DataFrame, dump: DataFrame, ways: DataFrame | None = None,
                    targets: DataFrame | None = None) -> DataFrame:
    """(id, version, points) of every relation version from its node and way members.

    ``targets`` restricts the relations placed (default: every relation of
    ``hist``).  Without ``ways`` (the way point sets), only the ways the
    relations name are placed.
    """
    rels = (hist if targets is None else targets).filter(F.col("n_name") == "relation")
    members = rels.select(F.col("id").alias("rid"), F.col("version").alias("rver"), F.col("ts").alias("at"),
                          F.explode(F.array_distinct("members")).alias("m"))
    node_refs = (members.filter(F.col("m.type") == "node")
                 .select("rid", "rver", "at", F.col("m.ref").alias("n")))
    node_pts = resolve_refs(node_refs, ["rid", "rver"], known_positions(hist, dump))

    way_versions = eligible_versions(hist.filter(F.col("n_name") == "way"), "id", "version", "ts")
    if ways is None:
        named = members.filter(F.col("m.type") == "way").select(F.col("m.ref").alias("id")).distinct()
        ways = way_points(hist, dump, way_versions.join(named, "id", "left_semi"))
    way_refs = (members.filter(F.col("m.type") == "way")
                .select("rid", "rver", "at", F.col("m.ref").alias("wref")))
    # the version is picked by its number alone, so that the points are only joined to the one that counts
    picked = (way_refs.join(way_versions.select(F.col("id").alias("wid"), "version", "ts"),
                            (F.col("wref") == F.col("wid")) & (F.col("ts") >= F.col("at")))
              .groupBy("rid", "rver", "wref").agg(F.max("version").alias("version")))
    way_pts = (picked.join(ways.select(F.col("id").alias("wref"), "version", "points"), ["wref", "version"])
               .select("rid", "rver", F.explode("points").alias("pt")))

    return (node_pts.unionByName(way_pts).unionByName(_without_points(rels, "rid", "rver"))
            .groupBy("rid", "rver")
            .agg(point_set(F.collect_list("pt")).alias("points"))
            .select(F.col("rid").alias("id"), F.col("rver").alias("version"), "points"))


def hist_points(hist: DataFrame, dump: DataFrame, columns: list[str] | None = None,
                targets: DataFrame | None = None) -> DataFrame:
    """The calculation table: every hist row with ``points`` and ``point_is_set``.

    Nodes are final once placed; ways are final even with no points; relations
    stay unset so that a later run retries them.  ``targets`` (rows with the
    hist columns) restricts the rows placed, as an incremental run does;
    positions always come from the whole of ``hist``.
    """
    columns = columns or ["n_name", "id", "version", "ts", "osm_user", "mode", "tags"]
    base = [c for c in columns if c not in ("points", "point_is_set")]
    rows = hist if targets is None else targets
    nodes = (rows.filter(F.col("n_name") == "node")
             .withColumn("_pt", mercator_point("lon", "lat"))
             .select(*base,
                     F.when(F.col("_pt").isNotNull(), F.array("_pt")).cast(POINT_ARRAY).alias("points"),
                     F.col("_pt").isNotNull().alias("point_is_set")))
    ways_pts = way_points(hist, dump, targets)
    ways = (rows.filter(F.col("n_name") == "way")
            .join(ways_pts, ["id", "version"], "left")
            .select(*base, "points", F.lit(True).alias("point_is_set")))
    rel_ways = ways_pts if targets is None else None
    rels = (rows.filter(F.col("n_name") == "relation")
            .join(relation_points(hist, dump, rel_ways, targets), ["id", "version"], "left")
            .select(*base, "points", F.lit(False).alias("point_is_set")))
    return nodes.unionByName(ways).unionByName(rels)


def point_kinds(hist_pts: DataFrame) -> DataFrame:
    """Shape of each placed version's point set: Point, MultiPoint or none."""
    n = F.coalesce(F.size(F.array_distinct("points")), F.lit(0))
    n = F.when(F.col("points").isNull(), F.lit(0)).otherwise(n)
    return hist_pts.select("n_name", "id", "version", n.cast("int").alias("n_points"),
                           F.when(n == 1, F.lit("Point")).when(n >= 2, F.lit("MultiPoint")).alias("kind"))


def unresolved_refs(hist: DataFrame, dump: DataFrame) -> DataFrame:
    """Way refs that neither a placed node row of hist nor the dump can place."""
    refs = (hist.filter(F.col("n_name") == "way")
            .select("id", "version", F.explode(F.array_distinct("nodes")).alias("ref")))
    placed = (hist.filter((F.col("n_name") == "node") & F.col("lat").isNotNull() & F.col("lon").isNotNull())
              .select(F.col("id").alias("ref")))
    known = placed.unionByName(dump.select(F.col("id").alias("ref")))
    return refs.join(known, "ref", "left_anti").select("id", "version", "ref")


# Reference SQL (DuckDB).  Projection of degrees to web-Mercator metres.
def mercator_sql(lon: str, lat: str) -> tuple[str, str]:
    x = f"6378137.0 * radians(greatest(least({lon}, 179.999999), -179.999999))"
    y = (f"6378137.0 * ln(tan(pi() / 4 + radians(greatest(least({lat}, 89.999999), -89.999999)) / 2))")
    return x, y


_NX, _NY = mercator_sql("lon", "lat")

# Placed node rows and dump positions, then way and relation point sets.
POINTS_SQL_CTE = f"""
npos AS (SELECT id AS pid, version AS pver, ts AS pts, {{'x': {_NX}, 'y': {_NY}}} AS pt
         FROM hist WHERE n_name = 'node' AND lat IS NOT NULL AND lon IS NOT NULL),
dpos AS (SELECT id AS did, {{'x': {_NX}, 'y': {_NY}}} AS dpt FROM node_dump),
wrefs AS (SELECT DISTINCT id AS wid, version AS wver, ts AS at, unnest(nodes) AS n
          FROM hist WHERE n_name = 'way'),
wres AS (SELECT r.wid, r.wver, r.n, arg_max(p.pt, p.pver) AS hpt
         FROM wrefs r LEFT JOIN npos p ON p.pid = r.n AND p.pts >= r.at
         GROUP BY r.wid, r.wver, r.n),
wpts AS (SELECT w.id, w.version,
           (SELECT CASE WHEN count(*) > 0 THEN list_sort(list_distinct(list(q))) END
              FROM (SELECT coalesce(x.hpt, d.dpt) AS q FROM wres x LEFT JOIN dpos d ON d.did = x.n
                    WHERE x.wid = w.id AND x.wver = w.version) WHERE q IS NOT NULL) AS points
         FROM hist w WHERE w.n_name = 'way'),
rmem AS (SELECT DISTINCT id AS rid, version AS rver, ts AS at, unnest(members) AS m
         FROM hist WHERE n_name = 'relation'),
rnode AS (SELECT r.rid, r.rver, r.m.ref AS n, arg_max(p.pt, p.pver) AS hpt
          FROM rmem r LEFT JOIN npos p ON p.pid = r.m.ref AND p.pts >= r.at
          WHERE r.m.type = 'node' GROUP BY r.rid, r.rver, r.m.ref),
rnode_pts AS (SELECT x.rid, x.rver, coalesce(x.hpt, d.dpt) AS q FROM rnode x LEFT JOIN dpos d ON d.did = x.n),
wtimes AS (SELECT w.id, w.version, w.ts, p.points FROM hist w JOIN wpts p ON p.id = w.id AND p.version = w.version
           WHERE w.n_name = 'way'),
rway AS (SELECT r.rid, r.rver, r.m.ref AS wref, arg_max_null(w.points, w.version) AS points
         FROM rmem r JOIN wtimes w ON w.id = r.m.ref AND w.ts >= r.at
         WHERE r.m.type = 'way' GROUP BY r.rid, r.rver, r.m.ref),
rway_pts AS (SELECT rid, rver, unnest(points) AS q FROM rway),
rall AS (SELECT * FROM rnode_pts UNION ALL SELECT * FROM rway_pts),
rpts AS (SELECT h.id, h.version,
           (SELECT CASE WHEN count(*) > 0 THEN list_sort(list_distinct(list(q))) END
              FROM rall a WHERE a.rid = h.id AND a.rver = h.version AND a.q IS NOT NULL) AS points
         FROM hist h WHERE h.n_name = 'relation'),
hp AS (
  SELECT n_name, id, version, ts, osm_user, mode, tags,
         CASE WHEN lat IS NOT NULL AND lon IS NOT NULL THEN [{{'x': {_NX}, 'y': {_NY}}}] END AS points,
         (lat IS NOT NULL AND lon IS NOT NULL) AS point_is_set
  FROM hist WHERE n_name = 'node'
  UNION ALL
  SELECT h.n_name, h.id, h.version, h.ts, h.osm_user, h.mode, h.tags, p.points, true
  FROM hist h JOIN wpts p ON p.id = h.id AND p.version = h.version WHERE h.n_name = 'way'
  UNION ALL
  SELECT h.n_name, h.id, h.version, h.ts, h.osm_user, h.mode, h.tags, p.points, false
  FROM hist h JOIN rpts p ON p.id = h.id AND p.version = h.version WHERE h.n_name = 'relation')
"""

NODE_POINTS_SQL = f"""
WITH {HIST_SQL_CTE}
SELECT id, version, {_NX} AS x, {_NY} AS y
FROM hist WHERE n_name = 'node' AND lat IS NOT NULL AND lon IS NOT NULL
"""

WAY_POINTS_INTENT_SQL = f"WITH {HIST_SQL_CTE}, {POINTS_SQL_CTE} SELECT id, version, points FROM wpts"

RELATION_POINTS_SQL = f"WITH {HIST_SQL_CTE}, {POINTS_SQL_CTE} SELECT id, version, points FROM rpts"

POINT_KINDS_SQL = f"""
WITH {HIST_SQL_CTE}, {POINTS_SQL_CTE}
SELECT n_name, id, version, CAST(coalesce(len(list_distinct(points)), 0) AS INTEGER) AS n_points,
  CASE WHEN len(list_distinct(points)) = 1 THEN 'Point' WHEN len(list_distinct(points)) >= 2 THEN 'MultiPoint' END AS kind
FROM hp
"""

UNRESOLVED_REFS_SQL = f"""
WITH {HIST_SQL_CTE}
SELECT DISTINCT id, version, ref FROM (SELECT id, version, unnest(nodes) AS ref FROM hist WHERE n_name = 'way') r
WHERE ref NOT IN (SELECT id FROM hist WHERE n_name = 'node' AND lat IS NOT NULL AND lon IS NOT NULL)
  AND ref NOT IN (SELECT id FROM node_dump)
"""

HIST_POINTS_SQL = f"WITH {HIST_SQL_CTE}, {POINTS_SQL_CTE} SELECT * FROM hp"
