"""Watched road tags, their flat projection and the map's value classes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Tag keys whose presence makes a version part of the change reports.
WATCHED_KEYS = ("highway", "lines", "lit", "maxspeed", "crossing:island", "traffic_calming", "crossing")

# highway values counted as roads in the change reports (includes service).
REPORT_ROAD_CLASSES = (
    "motorway", "trunk", "primary", "secondary", "tertiary", "tertiary_link", "unclassified",
    "living_street", "residential", "motorway_link", "trunk_link", "primary_link", "secondary_link", "service",
)

# highway values drawn as main roads on the map (no service).
MAP_ROAD_CLASSES = (
    "motorway", "trunk", "primary", "secondary", "tertiary", "tertiary_link", "unclassified",
    "living_street", "residential", "motorway_link", "trunk_link", "primary_link", "secondary_link",
)

# Flat value columns of a version, in report order, and the flag column of each.
VALUE_COLUMNS = ("roads", "bus_stop", "hw_bus_stop", "lines", "lit", "maxspeed", "island", "calming", "crossing")
FLAG_COLUMNS = tuple({"roads": "road_chng"}.get(c, f"{c}_chng") for c in VALUE_COLUMNS)


def has_watched_tag(tags="tags") -> Column:
    tags = F.col(tags) if isinstance(tags, str) else tags
    cond = None
    for key in WATCHED_KEYS:
        c = F.map_contains_key(tags, F.lit(key))
        cond = c if cond is None else (cond | c)
    return cond


def tag_value_columns(tags="tags") -> list[Column]:
    """The nine watched values of a version as flat string columns.

    ``hw_bus_stop`` carries the highway value of a version whose crossing
    tag is ``bus_stop``, which is how the reports have always counted it.
    """
    tags = F.col(tags) if isinstance(tags, str) else tags
    highway = tags["highway"]
    return [
        F.when(highway.isin(*REPORT_ROAD_CLASSES), highway).alias("roads"),
        F.when(highway == "bus_stop", highway).alias("bus_stop"),
        F.when(tags["crossing"] == "bus_stop", highway).alias("hw_bus_stop"),
        tags["lines"].alias("lines"),
        tags["lit"].alias("lit"),
        tags["maxspeed"].alias("maxspeed"),
        tags["crossing:island"].alias("island"),
        tags["traffic_calming"].alias("calming"),
        tags["crossing"].alias("crossing"),
    ]


# Speed-limit sign classes drawn by the map: label text -> sign.
SPEED_ALIASES = {
    "5": "5", "LIVING_STREET": "5", "RU:LIVING_STREET": "5",
    "60": "60", "RU:URBAN": "60",
    "90": "90", "RU:RURAL": "90",
    "110": "110", "RU:MOTORWAY": "110",
}
# Numeric limits that have a sign of their own.
SPEED_SIGNS = ("10", "15", "20", "25", "30", "35", "40", "45", "50", "55", "70", "80", "100", "105", "120", "130", "150")


def speed_label(v) -> Column:
    """Upper-cased value cut before its first ';' (the label the map shows)."""
    v = F.col(v) if isinstance(v, str) else v
    return F.split_part(F.upper(v), F.lit(";"), F.lit(1))


def speed_class(v) -> Column:
    """Sign class of a raw maxspeed value; free text stays as its label, '' gives NULL."""
    u = speed_label(v)
    expr = None
    for label, cls in SPEED_ALIASES.items():
        expr = (F.when(u == label, F.lit(cls)) if expr is None else expr.when(u == label, F.lit(cls)))
    expr = expr.when(u.isin(*SPEED_SIGNS), u).when(u == "", F.lit(None).cast("string")).otherwise(u)
    v = F.col(v) if isinstance(v, str) else v
    return F.when(v.isNotNull(), expr)


def crossing_class(v) -> Column:
    """Crossing sign class of a raw crossing value (case-sensitive)."""
    v = F.col(v) if isinstance(v, str) else v
    return (F.when(v.isNull(), F.lit("unmarked"))
            .when(v == "traffic_signals", F.lit("signals"))
            .when(v.isin("uncontrolled", "marked", "zebra"), F.lit("marked"))
            .when(v.isin("no", "", "unmarked"), F.lit("unmarked"))
            .otherwise(F.lit("other")))


# Map modes and the tag each one shows as the feature value ``l``.
MODE_KEYS = {0: "maxspeed", 1: "lanes", 3: "lit", 4: "crossing"}

# Line colours of the map per mode, keyed by the upper-cased value ('' for none).
MODE_COLOURS = {
    0: {"5": "#07FF00", "10": "#55FF00", "15": "#AAFF00", "20": "#99FF00", "25": "#C8FF00",
        "30": "#C8FF00", "35": "#FFFB00", "40": "#FFEA00", "45": "#FFB700", "50": "#FF9100",
        "55": "#FF8800", "60": "#FF9100", "RU:URBAN": "#FF9100", "65": "#FF6200", "70": "#B34913",
        "75": "#C7481A", "80": "#D45027", "90": "#FF6200", "RU:RURAL": "#FF6200", "100": "#FF5900",
        "105": "#FF4400", "110": "#FF1E00", "120": "#FF0000", "150": "#FF0000", "": "#0F0F0F",
        "null": "#0F0F0F"},
    1: {"1": "#07FF00", "2": "#07FF00", "3": "#07FF00", "4": "#07FF00", "5": "#07FF00",
        "6": "#07FF00", "7": "#07FF00", "8": "#07FF00", "9": "#07FF00", "10": "#07FF00",
        "": "#0F0F0F"},
    3: {"YES": "#07FF00", "NO": "#FF5900", "": "#0F0F0F"},
    4: {"YES": "#07FF00", "": "#0F0F0F"},
}

COLOUR_SCHEMA = T.StructType([
    T.StructField("mode", T.IntegerType(), False),
    T.StructField("key", T.StringType(), False),
    T.StructField("colour", T.StringType(), False),
])


def colour_table(spark: SparkSession) -> DataFrame:
    """The fixed colour table as a small DataFrame (a few dozen rows, safe to broadcast)."""
    rows = [(mode, key, colour) for mode, table in MODE_COLOURS.items() for key, colour in table.items()]
    return spark.createDataFrame(rows, COLOUR_SCHEMA)


def style_key(l) -> Column:
    """Colour-table key of a feature value: upper-cased, NULL as ''."""
    l = F.col(l) if isinstance(l, str) else l
    return F.upper(F.coalesce(l, F.lit("")))


def legend_key(l) -> Column:
    """Key the legend uses: the raw value, NULL written as 'null'."""
    l = F.col(l) if isinstance(l, str) else l
    return F.coalesce(l, F.lit("null"))
