"""Map answers over current road features.

A map request names a mode (speed limit, lanes, lighting, crossings) and a
box; the answer is a table of features (value ``l``, label point, line in
degrees) plus the dictionary of values for the legend.  Whole-map variants
(lamp coverage, speed classes, crossing inventory) run the same expressions
without a box.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadedits.functions import geo
from roadedits.functions.tags import (MODE_KEYS, colour_table, crossing_class,
                                      legend_key, speed_class, style_key)
from roadedits.operators.sizing import bounded_broadcast
from roadedits.operators.spatial import lamps_near_lines, main_roads, street_lamps

# Default map box: ne_lat, ne_lng, sw_lat, sw_lng in degrees.
DEFAULT_BOX = (55.9, 38.1, 55.7, 37.7)
# Street lamps within this many EPSG:3857 units light a road.
LAMP_RADIUS = 10.0
# Decimal places of coordinates sent to the map.
COORD_DIGITS = 6


def _box(box) -> tuple[float, float, float, float]:
    if isinstance(box, str):
        box = geo.parse_bounds(box)
    if box is None or len(box) != 4:
        raise ValueError("a map box needs four numbers: ne_lat, ne_lng, sw_lat, sw_lng")
    return geo.projected_box(*box)


BBOX_COLUMNS = ("xmin", "ymin", "xmax", "ymax")
# Edge of the grid cells an indexed line table is clustered by (EPSG:3857 units).
INDEX_CELL = 2000.0


def with_bbox(lines: DataFrame) -> DataFrame:
    """Lines with their bounding box as four flat columns (xmin, ymin, xmax, ymax)."""
    return lines.select(*[c for c in lines.columns if c not in BBOX_COLUMNS], *geo.line_bbox_columns("way"))


def write_line_index(lines: DataFrame, path: str, cell: float = INDEX_CELL) -> None:
    """Write lines with flat bbox columns, clustered by grid cell of their lower-left corner.

    Box queries over the written table filter on the flat columns first;
    Parquet keeps min/max statistics per row group, and clustering by cell
    keeps them tight, so a box query reads only the row groups near it.
    """
    idx = with_bbox(lines)
    key = [F.floor(F.col("ymin") / cell).alias("_cy"), F.floor(F.col("xmin") / cell).alias("_cx")]
    (idx.select("*", *key).repartitionByRange("_cy", "_cx").sortWithinPartitions("_cy", "_cx")
     .drop("_cy", "_cx").write.parquet(path))


def lines_in_box(lines: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """Line features with a segment or vertex touching the closed box.

    When the table carries flat bbox columns (see :func:`write_line_index`),
    their overlap with the box is tested first: an exact necessary
    condition that reaches the Parquet scan as pushed filters.
    """
    b = _box(box)
    if set(BBOX_COLUMNS) <= set(lines.columns):
        lines = lines.filter((F.col("xmax") >= b[0]) & (F.col("xmin") <= b[2])
                             & (F.col("ymax") >= b[1]) & (F.col("ymin") <= b[3]))
    return lines.filter(geo.line_touches_box("way", b))


def roads_in_box(lines: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    return lines_in_box(lines, box).select("osm_id", "highway")


def _label_cols(way="way") -> list:
    lp = geo.label_point(way)
    return [geo.shift_longitude(geo.inverse_lon(lp["x"])).alias("p_lng"),
            geo.inverse_lat(lp["y"]).alias("p_lat")]


def _coords(way="way"):
    return geo.line_to_lonlat(way, shift=True, digits=COORD_DIGITS).alias("coords")


def mode_key(mode: int) -> str:
    if mode not in MODE_KEYS:
        raise ValueError(f"unknown map mode {mode}; known modes are {sorted(MODE_KEYS)}")
    return MODE_KEYS[mode]


def road_features(lines: DataFrame, mode: int, box=DEFAULT_BOX) -> DataFrame:
    """Main roads in the box with the mode's value, label point and line (modes 0 and 1)."""
    roads = lines_in_box(main_roads(lines), box)
    return roads.select("osm_id", F.col("tags")[mode_key(mode)].alias("l"), *_label_cols(), _coords())


def roads_speed(lines: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    return road_features(lines, 0, box)


def roads_lanes(lines: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    return road_features(lines, 1, box)


def _tag_entries(tags="tags"):
    """Order-free, groupable form of a tag map."""
    return F.array_sort(F.map_entries(F.col(tags)))


def _near_box_lamps(lamps: DataFrame, features: DataFrame, radius: float) -> DataFrame:
    """Lamps inside the features' joint bounding box widened by the radius.

    A lamp farther than the radius from that box cannot be near any feature,
    so this filter is exact; it lets the lamp scan skip most of the map.
    """
    bb = features.select(*geo.line_bbox_columns("way")).agg(
        F.min("xmin").alias("xmin"), F.min("ymin").alias("ymin"),
        F.max("xmax").alias("xmax"), F.max("ymax").alias("ymax")).first()
    if bb is None or bb["xmin"] is None:
        return lamps.filter(F.lit(False))
    return lamps.filter((F.col("way.x") >= bb["xmin"] - radius) & (F.col("way.x") <= bb["xmax"] + radius)
                        & (F.col("way.y") >= bb["ymin"] - radius) & (F.col("way.y") <= bb["ymax"] + radius))


def distinct_lines(roads: DataFrame, extra=()) -> DataFrame:
    """One row per distinct (line, tags) among ``roads``, with ``road_id`` = smallest osm_id and an exact ``fkey``.

    Split roads share an osm_id, so the id alone does not identify a line;
    ``fkey`` adds the rank of the line among the groups of that id.
    """
    groups = (roads.groupBy("way", _tag_entries().alias("_entries"))
              .agg(F.min("osm_id").alias("road_id"), F.first("tags").alias("tags"), *extra))
    rank = F.dense_rank().over(Window.partitionBy("road_id").orderBy("way", "_entries"))
    return groups.withColumn("fkey", F.struct(F.col("road_id"), rank.alias("k")))


def _with_lamps(feats: DataFrame, lamps: DataFrame, radius: float) -> DataFrame:
    """Distinct lines with ``lamps``, the places in degrees of the lamps near each; NULL if there are none."""
    near = lamps_near_lines(feats.select("fkey", "way"), "fkey", lamps, radius)
    lamp_pts = (near.join(lamps.select(F.col("osm_id").alias("lamp_id"), F.col("way").alias("lp")), "lamp_id")
                .groupBy("fkey")
                .agg(F.array_sort(F.array_distinct(F.collect_list(
                    geo.to_lonlat("lp", shift=True, digits=COORD_DIGITS)))).alias("lamps")))
    return feats.join(lamp_pts, "fkey", "left")


def lit_roads(lines: DataFrame, points: DataFrame, box=DEFAULT_BOX, radius: float = LAMP_RADIUS) -> DataFrame:
    """Lighting mode: main roads in the box, one feature per distinct (line, tags), with nearby lamps."""
    feats = distinct_lines(lines_in_box(main_roads(lines), box))
    lamps = _near_box_lamps(street_lamps(points), feats, radius)
    return _with_lamps(feats, lamps, radius).select(F.col("tags")["lit"].alias("l"), *_label_cols(), _coords(), "lamps")


def crossings(lines: DataFrame, points: DataFrame, box=DEFAULT_BOX) -> DataFrame:
    """Crossing mode: crossing lines in the box (label point) and crossing points in the box."""
    b = _box(box)
    line_part = (lines.filter(F.col("highway") == "crossing").filter(geo.line_touches_box("way", b))
                 .select(F.lit("line").alias("kind"), "osm_id", F.col("tags")["crossing"].alias("l"), *_label_cols()))
    point_part = (points.filter(F.col("highway") == "crossing").filter(geo.point_in_box("way", b))
                  .select(F.lit("point").alias("kind"), "osm_id", F.col("tags")["crossing"].alias("l"),
                          geo.shift_longitude(geo.inverse_lon(F.col("way.x"))).alias("p_lng"),
                          geo.inverse_lat(F.col("way.y")).alias("p_lat")))
    return line_part.unionByName(point_part)


def map_features(lines: DataFrame, points: DataFrame, mode: int, box=DEFAULT_BOX) -> DataFrame:
    """Features of any map mode; mode 2 (barriers) and unknown modes are errors."""
    if mode in (0, 1):
        return road_features(lines, mode, box)
    if mode == 3:
        return lit_roads(lines, points, box)
    if mode == 4:
        return crossings(lines, points, box)
    raise ValueError(f"unknown map mode {mode}; known modes are {sorted(MODE_KEYS)}")


def value_dict(features: DataFrame) -> DataFrame:
    """Distinct ``l`` values of a map answer in code-point order, NULL last, with 1-based ``pos``.

    The dictionary of one map box is small (a few distinct tag values), so
    numbering it in one ordered window is cheap.
    """
    vals = features.select("l").distinct()
    w = Window.orderBy(F.col("l").asc_nulls_last())
    return vals.select(F.row_number().over(w).cast("int").alias("pos"), "l")


def style_lookup(features: DataFrame, mode: int) -> DataFrame:
    """Each feature with the colour the map draws it in (upper-cased value; miss gives NULL)."""
    colours = bounded_broadcast(colour_table(features.sparkSession).filter(F.col("mode") == mode))
    return (features.withColumn("key", style_key("l"))
            .join(colours.select("key", "colour"), "key", "left")
            .drop("key"))


def legend(dictionary: DataFrame, mode: int, normalise: bool = False) -> DataFrame:
    """Legend rows (pos, value, colour).

    Values are looked up raw, as the map legend does, so 'yes' misses the 'YES'
    colour; ``normalise`` looks them up upper-cased like the line style.
    """
    colours = bounded_broadcast(colour_table(dictionary.sparkSession).filter(F.col("mode") == mode))
    key = style_key("l") if normalise else legend_key("l")
    return (dictionary.withColumn("key", key)
            .join(colours.select("key", "colour"), "key", "left")
            .select("pos", "l", "colour"))


def feature_column(mode: int) -> F.Column:
    """The row of a map answer as a GeoJSON Feature in JSON text."""
    if mode == 4:
        geometry = F.struct(F.lit("Point").alias("type"),
                            F.array(F.round("p_lng", COORD_DIGITS), F.round("p_lat", COORD_DIGITS)).alias("coordinates"))
    else:
        geometry = F.struct(F.lit("LineString").alias("type"),
                            F.transform("coords", lambda c: F.array(c["lon"], c["lat"])).alias("coordinates"))
    props = [F.col("l"), F.col("p_lat"), F.col("p_lng")]
    if mode == 3:
        pp = F.when(F.col("lamps").isNotNull(), F.to_json(F.struct(
            F.lit("MultiPoint").alias("type"),
            F.transform("lamps", lambda c: F.array(c["lon"], c["lat"])).alias("coordinates"))))
        props.append(pp.alias("pp"))
    feature = F.struct(F.lit("Feature").alias("type"), geometry.alias("geometry"),
                       F.struct(*props).alias("properties"))
    return F.to_json(feature, {"ignoreNullFields": "false"})


def feature_json(features: DataFrame, mode: int) -> DataFrame:
    """One GeoJSON Feature per row as JSON text (distributed; writable with ``write.text``)."""
    return features.select(feature_column(mode).alias("feature"))


def feature_collection(lines: DataFrame, points: DataFrame, mode: int, box=DEFAULT_BOX) -> DataFrame:
    """The map answer as one GeoJSON document, in ordered parts: ``(seq, part)``.

    Concatenating ``part`` in ``seq`` order gives the document ``{"mode": ..,
    "dicts": {"dict1": [..]}, "geoms": {"type": "FeatureCollection",
    "features": [..]}}``: row 0 is the head with the value dictionary, then
    one row per feature, then the closing row.  Features stay spread over
    tasks (each is rendered where it lies); ``orderBy("seq").write.text``
    writes the document as ordered files without any task holding all of it.
    The dictionary is the one gathered piece: a box's distinct values.
    """
    feats = map_features(lines, points, mode, box)
    dict1 = value_dict(feats).agg(F.sort_array(F.collect_list(F.struct("pos", "l"))).alias("d")) \
        .select(F.transform(F.coalesce("d", F.array()), lambda e: e["l"]).alias("dict1"))
    head = dict1.select(F.lit(0).cast("long").alias("seq"), F.concat(
        F.lit('{"mode":'), F.lit(str(mode)), F.lit(',"dicts":{"dict1":'), F.to_json(F.col("dict1")),
        F.lit('},"geoms":{"type":"FeatureCollection","features":[')).alias("part"))
    body = feature_json(feats, mode).withColumn("seq", F.monotonically_increasing_id() + 1)
    first = body.agg(F.min("seq").alias("_first"))
    body = (body.crossJoin(F.broadcast(first))
            .select("seq", F.concat(F.when(F.col("seq") == F.col("_first"), F.lit("")).otherwise(F.lit(",")),
                                    F.col("feature")).alias("part")))
    tail = dict1.select(F.lit(2 ** 62).cast("long").alias("seq"), F.lit("]}}").alias("part"))
    return head.unionByName(body).unionByName(tail)


def document_text(parts: DataFrame) -> str:
    """Join the parts of a small answer into the document text on the driver (for serving one request)."""
    return "".join(r.part for r in parts.orderBy("seq").toLocalIterator())


# --------------------------------------------------------------- whole map

def whole_map(lines: DataFrame, points: DataFrame, mode: int, radius: float = LAMP_RADIUS) -> DataFrame:
    """The features of a map mode without a box: (way, l, feature), the line or its one point, value and GeoJSON text."""
    if mode == 4:
        kept = [part.filter(F.col("highway") == "crossing") for part in (lines, points)]
        both = kept[0].select("way", "tags").unionByName(kept[1].select(F.array("way").alias("way"), "tags"))
    elif mode == 3:
        both = _with_lamps(distinct_lines(main_roads(lines)), street_lamps(points), radius)
    else:
        both = main_roads(lines)
    shown = both.select("way", F.col("tags")[mode_key(mode)].alias("l"), *_label_cols(), _coords(), *["lamps"] * (mode == 3))
    return shown.select("way", "l", feature_column(mode).alias("feature"))


def label_points(lines: DataFrame) -> DataFrame:
    lp = geo.label_point("way")
    return lines.select("osm_id", lp["x"].alias("x"), lp["y"].alias("y"))


def road_speed_classes(lines: DataFrame) -> DataFrame:
    roads = main_roads(lines)
    ms = F.col("tags")["maxspeed"]
    return roads.select("osm_id", "highway", ms.alias("maxspeed"), speed_class(ms).alias("cls"))


def speed_classes(lines: DataFrame) -> DataFrame:
    vals = lines.select(F.col("tags")["maxspeed"].alias("v")).filter(F.col("v").isNotNull()).distinct()
    return vals.select("v", speed_class("v").alias("cls"))


def crossing_classes(lines: DataFrame, points: DataFrame) -> DataFrame:
    """Every distinct crossing value with its class; NULL once if a crossing feature lacks the tag."""
    both = lines.select("highway", "tags").unionByName(points.select("highway", "tags"))
    vals = both.select(F.col("tags")["crossing"].alias("v")).filter(F.col("v").isNotNull())
    missing = both.filter((F.col("highway") == "crossing") & F.col("tags")["crossing"].isNull()) \
                  .select(F.lit(None).cast("string").alias("v"))
    return vals.unionByName(missing).distinct().select("v", crossing_class("v").alias("cls"))


def crossing_inventory(lines: DataFrame, points: DataFrame) -> DataFrame:
    rows = (lines.filter(F.col("highway") == "crossing").select(F.lit("line").alias("kind"), "tags")
            .unionByName(points.filter(F.col("highway") == "crossing").select(F.lit("point").alias("kind"), "tags")))
    return (rows.select("kind", crossing_class(F.col("tags")["crossing"]).alias("cls"))
            .groupBy("kind", "cls").agg(F.count(F.lit(1)).alias("n")))


def road_lamp_counts(lines: DataFrame, points: DataFrame, radius: float = LAMP_RADIUS) -> DataFrame:
    """Lamps within ``radius`` of each distinct main road (equal line and tags form one road)."""
    roads = distinct_lines(main_roads(lines))
    near = lamps_near_lines(roads.select("fkey", "way"), "fkey", street_lamps(points), radius)
    counts = near.groupBy("fkey").agg(F.count(F.lit(1)).alias("lamps"))
    return (roads.join(counts, "fkey", "left")
            .select("road_id", F.col("tags")["lit"].alias("lit"),
                    F.coalesce("lamps", F.lit(0)).cast("bigint").alias("lamps")))


def mercator_project(dump: DataFrame) -> DataFrame:
    p = geo.mercator_point("lon", "lat")
    return dump.select("id", p["x"].alias("x"), p["y"].alias("y"))


def mercator_inverse(points: DataFrame) -> DataFrame:
    return points.select("osm_id",
                         geo.shift_longitude(geo.inverse_lon(F.col("way.x"))).alias("lon"),
                         geo.inverse_lat(F.col("way.y")).alias("lat"))


# ----------------------------------------------------------------- towns

def _extent(rows: DataFrame, group: list) -> DataFrame:
    pts = rows.select(*group, F.explode(F.flatten(F.flatten("way"))).alias("p"))
    agg = pts.groupBy(*group).agg(F.min("p.x").alias("xmin"), F.min("p.y").alias("ymin"),
                                  F.max("p.x").alias("xmax"), F.max("p.y").alias("ymax"))
    return agg.select(*group,
                      geo.shift_longitude(geo.inverse_lon("xmin")).alias("min_lon"),
                      geo.inverse_lat("ymin").alias("min_lat"),
                      geo.shift_longitude(geo.inverse_lon("xmax")).alias("max_lon"),
                      geo.inverse_lat("ymax").alias("max_lat"))


def settlements(polygons: DataFrame) -> DataFrame:
    return polygons.filter(F.col("place").isin("city", "town"))


def largest_town(polygons: DataFrame) -> str | None:
    """Upper-cased name of the largest city or town (ties to the smaller osm_id)."""
    row = (settlements(polygons)
           .agg(F.max_by(F.upper("name"), F.struct(F.col("way_area"), -F.col("osm_id"))).alias("t")).first())
    return row["t"] if row else None


def town_extent(polygons: DataFrame, osm_id: int | None = None, town: str | None = None) -> DataFrame:
    """Zoom box of one area id or one town name (upper-cased match); one row, NULLs when nothing matches."""
    if osm_id is not None:
        rows = polygons.filter(F.col("osm_id") == F.lit(osm_id))
    else:
        if town is None:
            town = largest_town(polygons)
        rows = settlements(polygons).filter(F.upper("name") == F.upper(F.lit(town)))
    pts = rows.select(F.explode(F.flatten(F.flatten("way"))).alias("p"))
    agg = pts.agg(F.min("p.x").alias("xmin"), F.min("p.y").alias("ymin"),
                  F.max("p.x").alias("xmax"), F.max("p.y").alias("ymax"))
    return agg.select(geo.shift_longitude(geo.inverse_lon("xmin")).alias("min_lon"),
                      geo.inverse_lat("ymin").alias("min_lat"),
                      geo.shift_longitude(geo.inverse_lon("xmax")).alias("max_lon"),
                      geo.inverse_lat("ymax").alias("max_lat"))


def town_extents_all(polygons: DataFrame) -> DataFrame:
    rows = settlements(polygons).filter(F.col("name").isNotNull()).withColumn("town", F.upper("name"))
    return _extent(rows, ["town"])


def build_places(polygons: DataFrame) -> DataFrame:
    """One row per administrative area id: a name, a numeric admin level and its polygon count.

    When parts disagree, name and level come from the part with the most
    polygons, then the smallest name, so the choice is deterministic.
    """
    admin = polygons.filter(F.col("boundary") == "administrative")
    level = F.expr("try_cast(trim(admin_level) AS SMALLINT)")
    pick = F.struct(F.size("way").alias("n"), F.col("name"), level.alias("lvl"))
    return (admin.groupBy("osm_id")
            .agg(F.max_by(pick, F.struct(F.size("way"), F.col("name"))).alias("_p"),
                 F.sum(F.size("way")).cast("int").alias("parts"))
            .select("osm_id", F.col("_p.name").alias("name"), F.col("_p.lvl").alias("admin_level"), "parts"))


# ---------------------------------------------------------------- reference SQL (DuckDB)
_MAIN_SQL = ("highway IN ('motorway', 'trunk', 'primary', 'secondary', 'tertiary', 'tertiary_link', 'unclassified', "
             "'living_street', 'residential', 'motorway_link', 'trunk_link', 'primary_link', 'secondary_link')")
_LON_SQL = "degrees({x} / 6378137.0)"
_LAT_SQL = "degrees(2 * atan(exp({y} / 6378137.0)) - pi() / 2)"


def _shift_sql(lon: str) -> str:
    return f"(CASE WHEN {lon} < 0 THEN {lon} + 360 WHEN {lon} > 180 THEN {lon} - 360 ELSE {lon} END)"


MERCATOR_PROJECT_SQL = """
SELECT id, 6378137.0 * radians(greatest(least(lon, 179.999999), -179.999999)) AS x,
  6378137.0 * ln(tan(pi() / 4 + radians(greatest(least(lat, 89.999999), -89.999999)) / 2)) AS y
FROM node_dump"""

MERCATOR_INVERSE_SQL = f"""
SELECT osm_id, {_shift_sql(_LON_SQL.format(x='way.x'))} AS lon, {_LAT_SQL.format(y='way.y')} AS lat FROM road_points"""

_SPEED_CLASS_SQL = """CASE
  WHEN split_part(upper(v), ';', 1) IN ('5', 'LIVING_STREET', 'RU:LIVING_STREET') THEN '5'
  WHEN split_part(upper(v), ';', 1) IN ('60', 'RU:URBAN') THEN '60'
  WHEN split_part(upper(v), ';', 1) IN ('90', 'RU:RURAL') THEN '90'
  WHEN split_part(upper(v), ';', 1) IN ('110', 'RU:MOTORWAY') THEN '110'
  WHEN split_part(upper(v), ';', 1) = '' THEN NULL
  ELSE split_part(upper(v), ';', 1) END"""

SPEED_CLASS_SQL = f"SELECT v, {_SPEED_CLASS_SQL} AS cls FROM (SELECT DISTINCT tags['maxspeed'] AS v FROM road_lines) WHERE v IS NOT NULL"

ROAD_SPEED_CLASSES_SQL = f"""
SELECT osm_id, highway, v AS maxspeed, CASE WHEN v IS NOT NULL THEN {_SPEED_CLASS_SQL} END AS cls
FROM (SELECT osm_id, highway, tags['maxspeed'] AS v FROM road_lines WHERE {_MAIN_SQL})"""

_CROSSING_CLASS_SQL = """CASE WHEN v IS NULL THEN 'unmarked' WHEN v = 'traffic_signals' THEN 'signals'
  WHEN v IN ('uncontrolled', 'marked', 'zebra') THEN 'marked' WHEN v IN ('no', '', 'unmarked') THEN 'unmarked'
  ELSE 'other' END"""

CROSSING_CLASS_SQL = f"""
WITH allrows AS (SELECT highway, tags FROM road_lines UNION ALL SELECT highway, tags FROM road_points),
vals AS (SELECT DISTINCT tags['crossing'] AS v FROM allrows WHERE tags['crossing'] IS NOT NULL
         UNION SELECT NULL FROM allrows WHERE highway = 'crossing' AND tags['crossing'] IS NULL)
SELECT v, {_CROSSING_CLASS_SQL} AS cls FROM vals"""

CROSSING_INVENTORY_SQL = f"""
WITH c AS (SELECT 'line' AS kind, tags['crossing'] AS v FROM road_lines WHERE highway = 'crossing'
           UNION ALL SELECT 'point', tags['crossing'] FROM road_points WHERE highway = 'crossing')
SELECT kind, {_CROSSING_CLASS_SQL} AS cls, count(*) AS n FROM c GROUP BY 1, 2"""

TOWN_EXTENTS_ALL_SQL = f"""
WITH v AS (SELECT upper(name) AS town, unnest(flatten(flatten(way))) AS p FROM area_polygons
           WHERE place IN ('city', 'town') AND name IS NOT NULL),
b AS (SELECT town, min(p.x) AS x0, min(p.y) AS y0, max(p.x) AS x1, max(p.y) AS y1 FROM v GROUP BY town)
SELECT town, {_shift_sql(_LON_SQL.format(x='x0'))} AS min_lon, {_LAT_SQL.format(y='y0')} AS min_lat,
  {_shift_sql(_LON_SQL.format(x='x1'))} AS max_lon, {_LAT_SQL.format(y='y1')} AS max_lat FROM b"""

PENDING_SEQUENCES_SQL = """
SELECT n1, n2, CAST(n1 AS BIGINT) * 1000 + n2 AS seq FROM diff_ledger
WHERE NOT coalesce(state, false) ORDER BY n1, n2"""

# Road segments, one row per consecutive vertex pair.
_SEGMENTS_SQL = """
seg_src AS (SELECT row_number() OVER () AS rid, osm_id, highway, tags, way FROM road_lines),
segs AS (SELECT rid, osm_id, highway, tags, i, way[i].x AS ax, way[i].y AS ay, way[i + 1].x AS bx, way[i + 1].y AS "by"
         FROM (SELECT *, unnest(range(1, len(way))) AS i FROM seg_src))
"""

_DIST2_SQL = """(
  (l.px - (s.ax + t * (s.bx - s.ax))) * (l.px - (s.ax + t * (s.bx - s.ax)))
  + (l.py - (s.ay + t * (s."by" - s.ay))) * (l.py - (s.ay + t * (s."by" - s.ay))))"""

LAMP_PAIRS_SQL = f"""
WITH {_SEGMENTS_SQL},
lamps AS (SELECT osm_id AS lamp_id, way.x AS px, way.y AS py FROM road_points WHERE highway = 'street_lamp'),
pairs AS (SELECT s.osm_id AS road_id, l.lamp_id,
            CASE WHEN (s.bx - s.ax) * (s.bx - s.ax) + (s."by" - s.ay) * (s."by" - s.ay) = 0 THEN 0.0
                 ELSE greatest(0.0, least(1.0, ((l.px - s.ax) * (s.bx - s.ax) + (l.py - s.ay) * (s."by" - s.ay))
                      / ((s.bx - s.ax) * (s.bx - s.ax) + (s."by" - s.ay) * (s."by" - s.ay)))) END AS t,
            s.ax, s.ay, s.bx, s."by", l.px, l.py
          FROM segs s JOIN lamps l
            ON l.px BETWEEN least(s.ax, s.bx) - 10 AND greatest(s.ax, s.bx) + 10
           AND l.py BETWEEN least(s.ay, s."by") - 10 AND greatest(s.ay, s."by") + 10
          WHERE s.{_MAIN_SQL})
SELECT DISTINCT road_id, lamp_id FROM pairs s
WHERE (s.px - (s.ax + t * (s.bx - s.ax))) * (s.px - (s.ax + t * (s.bx - s.ax)))
    + (s.py - (s.ay + t * (s."by" - s.ay))) * (s.py - (s.ay + t * (s."by" - s.ay))) <= 100.0"""

ROAD_LAMP_COUNTS_SQL = f"""
WITH roads AS (SELECT row_number() OVER () AS gid, way, min(osm_id) AS road_id, any_value(tags['lit']) AS lit
               FROM road_lines WHERE {_MAIN_SQL} GROUP BY way, list_sort(map_entries(tags))),
lamps AS (SELECT osm_id AS lamp_id, way.x AS px, way.y AS py FROM road_points WHERE highway = 'street_lamp'),
rsegs AS (SELECT gid, way[i].x AS ax, way[i].y AS ay, way[i + 1].x AS bx, way[i + 1].y AS "by"
          FROM (SELECT gid, way, unnest(range(1, len(way))) AS i FROM roads)),
pairs AS (SELECT s.gid, l.lamp_id,
            CASE WHEN (s.bx - s.ax) * (s.bx - s.ax) + (s."by" - s.ay) * (s."by" - s.ay) = 0 THEN 0.0
                 ELSE greatest(0.0, least(1.0, ((l.px - s.ax) * (s.bx - s.ax) + (l.py - s.ay) * (s."by" - s.ay))
                      / ((s.bx - s.ax) * (s.bx - s.ax) + (s."by" - s.ay) * (s."by" - s.ay)))) END AS t,
            s.ax, s.ay, s.bx, s."by", l.px, l.py
          FROM rsegs s JOIN lamps l
            ON l.px BETWEEN least(s.ax, s.bx) - 10 AND greatest(s.ax, s.bx) + 10
           AND l.py BETWEEN least(s.ay, s."by") - 10 AND greatest(s.ay, s."by") + 10),
near AS (SELECT DISTINCT gid, lamp_id FROM pairs s
         WHERE (s.px - (s.ax + t * (s.bx - s.ax))) * (s.px - (s.ax + t * (s.bx - s.ax)))
             + (s.py - (s.ay + t * (s."by" - s.ay))) * (s.py - (s.ay + t * (s."by" - s.ay))) <= 100.0)
SELECT r.road_id, r.lit, CAST(count(n.lamp_id) AS BIGINT) AS lamps
FROM roads r LEFT JOIN near n USING (gid) GROUP BY r.gid, r.road_id, r.lit"""

# The default town: upper-cased name of the largest city or town, ties to the smaller osm_id.
TOWN_EXTENT_SQL = f"""
WITH pick AS (SELECT upper(name) AS town FROM area_polygons WHERE place IN ('city', 'town')
              ORDER BY way_area DESC, osm_id ASC LIMIT 1),
v AS (SELECT unnest(flatten(flatten(way))) AS p FROM area_polygons
      WHERE place IN ('city', 'town') AND upper(name) = (SELECT town FROM pick)),
b AS (SELECT min(p.x) AS x0, min(p.y) AS y0, max(p.x) AS x1, max(p.y) AS y1 FROM v)
SELECT {_shift_sql(_LON_SQL.format(x='x0'))} AS min_lon, {_LAT_SQL.format(y='y0')} AS min_lat,
  {_shift_sql(_LON_SQL.format(x='x1'))} AS max_lon, {_LAT_SQL.format(y='y1')} AS max_lat FROM b"""

# Default map box in metres (corners NE 55.9, 38.1 and SW 55.7, 37.7 degrees).
_BOX_SQL = """box AS (SELECT least(x1, x2) AS bx0, greatest(x1, x2) AS bx1, least(y1, y2) AS by0, greatest(y1, y2) AS by1
  FROM (SELECT 6378137.0 * radians(38.1) AS x1, 6378137.0 * radians(37.7) AS x2,
               6378137.0 * ln(tan(pi() / 4 + radians(55.9) / 2)) AS y1,
               6378137.0 * ln(tan(pi() / 4 + radians(55.7) / 2)) AS y2))"""


def _corner_side_sql(cx: str, cy: str) -> str:
    return f'sign((s.bx - s.ax) * ({cy} - s.ay) - (s."by" - s.ay) * ({cx} - s.ax))'


# A segment meets the closed rectangle when their boxes overlap and the segment's line does not
# leave all four corners strictly on one side (separating-axis test).
_BOX_HIT_SQL = f"""
{_BOX_SQL},
src AS (SELECT row_number() OVER () AS rid, osm_id, highway, tags, way FROM road_lines),
s AS (SELECT rid, way[i].x AS ax, way[i].y AS ay, way[i + 1].x AS bx, way[i + 1].y AS "by"
      FROM (SELECT rid, way, unnest(range(1, len(way))) AS i FROM src)),
hit AS (SELECT DISTINCT s.rid FROM s, box
        WHERE greatest(s.ax, s.bx) >= bx0 AND least(s.ax, s.bx) <= bx1
          AND greatest(s.ay, s."by") >= by0 AND least(s.ay, s."by") <= by1
          AND NOT (({_corner_side_sql('bx0', 'by0')} > 0 AND {_corner_side_sql('bx1', 'by0')} > 0
                    AND {_corner_side_sql('bx0', 'by1')} > 0 AND {_corner_side_sql('bx1', 'by1')} > 0)
                OR ({_corner_side_sql('bx0', 'by0')} < 0 AND {_corner_side_sql('bx1', 'by0')} < 0
                    AND {_corner_side_sql('bx0', 'by1')} < 0 AND {_corner_side_sql('bx1', 'by1')} < 0)))"""

ROADS_IN_BOX_SQL = f"""
WITH {_BOX_HIT_SQL}
SELECT osm_id, highway FROM src WHERE rid IN (SELECT rid FROM hit)"""

# Distinct speed values of the main roads in the default box, in code-point order with NULL last.
VALUE_DICT_SQL = f"""
WITH {_BOX_HIT_SQL}
SELECT CAST(row_number() OVER (ORDER BY l ASC NULLS LAST) AS INTEGER) AS pos, l
FROM (SELECT DISTINCT tags['maxspeed'] AS l FROM src WHERE rid IN (SELECT rid FROM hit) AND {_MAIN_SQL})"""
