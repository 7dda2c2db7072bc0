"""Change flags: on which versions did a watched road tag take a new value."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.functions.tags import FLAG_COLUMNS, VALUE_COLUMNS, has_watched_tag, tag_value_columns
from roadedits.operators.history import HIST_SQL_CTE
from roadedits.operators.sequence import previous_values

FLAG_OUTPUT = ["n_name", "id", "version", "ts", "osm_user", "mode", *FLAG_COLUMNS]


def watched_rows(rows: DataFrame) -> DataFrame:
    """Rows whose tags hold a watched key, with the nine watched values as columns."""
    return rows.filter(has_watched_tag("tags")).select("*", *tag_value_columns("tags"))


def tag_columns(hist: DataFrame) -> DataFrame:
    return watched_rows(hist).select("n_name", "id", "version", *VALUE_COLUMNS)


def flag_changes(rows: DataFrame, typed: bool = False, split: bool = False) -> DataFrame:
    """Add one 0/1 flag per watched value against the previous row of the element.

    The sequence is the rows of one ``id`` ordered by (version, n_name) —
    node, way and relation ids share it unless ``typed``, which keeps each
    kind apart.  A flag is 1 when the value is set and the previous row is
    missing, unset or different.  ``rows`` must carry the value columns
    (see :func:`watched_rows`); all nine comparisons share one previous-row
    lookup, which splits very long sequences over several tasks (``split``).
    """
    part = ["n_name", "id"] if typed else ["id"]
    with_prev = previous_values(rows, part, ["version", "n_name"], list(VALUE_COLUMNS), split=split)
    flags = []
    for value, flag in zip(VALUE_COLUMNS, FLAG_COLUMNS):
        prev = F.col("_prev")[value]
        cur = F.col(value)
        flags.append(F.when(cur.isNotNull() & (prev.isNull() | (cur != prev)), F.lit(1))
                     .otherwise(F.lit(0)).alias(flag))
    return with_prev.select(*rows.columns, *flags)


def change_flags(hist: DataFrame, typed: bool = False, split: bool = False) -> DataFrame:
    """Change flags of every watched history version."""
    return flag_changes(watched_rows(hist), typed=typed, split=split).select(*FLAG_OUTPUT)


# Reference SQL (DuckDB) for the watched-tag projection and the change flags.
WATCHED_SQL_PREDICATE = " OR ".join(f"map_contains(tags, '{k}')" for k in (
    "highway", "lines", "lit", "maxspeed", "crossing:island", "traffic_calming", "crossing"))

TAG_VALUES_SQL = """
  CASE WHEN tags['highway'] IN ('motorway', 'trunk', 'primary', 'secondary', 'tertiary', 'tertiary_link',
    'unclassified', 'living_street', 'residential', 'motorway_link', 'trunk_link', 'primary_link',
    'secondary_link', 'service') THEN tags['highway'] END AS roads,
  CASE WHEN tags['highway'] = 'bus_stop' THEN tags['highway'] END AS bus_stop,
  CASE WHEN tags['crossing'] = 'bus_stop' THEN tags['highway'] END AS hw_bus_stop,
  tags['lines'] AS lines, tags['lit'] AS lit, tags['maxspeed'] AS maxspeed,
  tags['crossing:island'] AS island, tags['traffic_calming'] AS calming, tags['crossing'] AS crossing
"""


def flag_sql(partition: str) -> str:
    """The nine flag expressions over a window partitioned by ``partition``."""
    w = f"OVER (PARTITION BY {partition} ORDER BY version, n_name)"
    out = []
    for v, f in (("roads", "road_chng"), ("bus_stop", "bus_stop_chng"), ("hw_bus_stop", "hw_bus_stop_chng"),
                 ("lines", "lines_chng"), ("lit", "lit_chng"), ("maxspeed", "maxspeed_chng"),
                 ("island", "island_chng"), ("calming", "calming_chng"), ("crossing", "crossing_chng")):
        out.append(f"CAST(CASE WHEN {v} IS NOT NULL AND (lag({v}) {w} IS NULL OR {v} <> lag({v}) {w}) "
                   f"THEN 1 ELSE 0 END AS INTEGER) AS {f}")
    return ",\n  ".join(out)


TAG_COLUMNS_SQL = f"""
WITH {HIST_SQL_CTE}
SELECT n_name, id, version, {TAG_VALUES_SQL}
FROM hist WHERE {WATCHED_SQL_PREDICATE}
"""

CHANGE_FLAGS_SQL = f"""
WITH {HIST_SQL_CTE},
w AS (SELECT n_name, id, version, ts, osm_user, mode, {TAG_VALUES_SQL} FROM hist WHERE {WATCHED_SQL_PREDICATE})
SELECT n_name, id, version, ts, osm_user, mode,
  {flag_sql('id')}
FROM w
"""

CHANGE_FLAGS_TYPED_SQL = CHANGE_FLAGS_SQL.replace("PARTITION BY id ORDER BY", "PARTITION BY n_name, id ORDER BY")
