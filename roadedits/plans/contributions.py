"""What edits leave behind: summaries of changesets, and which changes still stand."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.functions.tags import FLAG_COLUMNS, VALUE_COLUMNS, tag_value_columns
from roadedits.operators.changes import TAG_VALUES_SQL, WATCHED_SQL_PREDICATE, flag_changes, flag_sql, watched_rows
from roadedits.operators.history import HIST_SQL_CTE
from roadedits.operators.points import POINTS_SQL_CTE
from roadedits.operators.sequence import previous_values
from roadedits.plans import reports


def changeset_summary(hist: DataFrame, placed: DataFrame, split: bool = False) -> DataFrame:
    """Editors, time span, edits, watched-tag changes and map extent of every changeset.

    Bulk imports show as many creates over a wide area in a short time.
    ``placed`` has the rows of ``hist`` with changeset and points.
    """
    def corner(pick, of_points, axis):
        return pick(of_points(F.transform("points", lambda p: p[axis]))).alias(f"{pick.__name__}_{axis}")

    whole = placed.groupBy("changeset").agg(
        F.array_sort(F.collect_set("osm_user")).alias("users"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts"),
        F.count(F.lit(1)).alias("edits"),
        *[F.count(F.when(F.col("mode") == mode, 1)).alias(name)
          for mode, name in (("create", "creates"), ("modify", "modifies"), ("delete", "deletes"))],
        corner(F.min, F.array_min, "x"), corner(F.min, F.array_min, "y"),
        corner(F.max, F.array_max, "x"), corner(F.max, F.array_max, "y"))
    flags = flag_changes(watched_rows(hist), split=split)
    changed = flags.groupBy("changeset").agg(F.sum(sum(map(F.col, FLAG_COLUMNS))).cast("bigint").alias("changes"))
    return whole.join(changed, "changeset", "left").select(
        "changeset", "users", "first_ts", "last_ts", "edits", "creates", "modifies", "deletes",
        F.coalesce("changes", F.lit(0)).alias("changes"), "min_x", "min_y", "max_x", "max_y")


def lasting_changes(hist: DataFrame, flags: DataFrame, participants: DataFrame, split: bool = False) -> DataFrame:
    """How many watched-tag changes each contest participant made, and how many still stand.

    ``flags`` are rows of :func:`roadedits.plans.reports.edit_flags`.  A change
    stands while all later versions of the element keep its value; a delete
    ends it, and so does another value even if the old one returns.
    """
    values = hist.select("n_name", "id", "version", "mode", *tag_value_columns("tags"))
    values = values.select("n_name", "id", "version",
                           *[F.when(F.col("mode") != "delete", F.col(v)).alias(v) for v in VALUE_COLUMNS])
    # the last version at which each value became another one: changes before it are gone
    turns = previous_values(values, ["n_name", "id"], ["version"], VALUE_COLUMNS, split=split).groupBy("n_name", "id").agg(
        *[F.max(F.when(~F.col(v).eqNullSafe(F.col("_prev")[v]), F.col("version"))).alias(f"last_{f}")
          for v, f in zip(VALUE_COLUMNS, FLAG_COLUMNS)])
    made = reports.only_participants(flags, participants).join(turns, ["n_name", "id"])
    each = F.array(*[F.when(F.col(f) == 1, F.struct(F.lit(f).alias("change"), (F.col("version") >= F.col(f"last_{f}")).alias("stands")))
                     for f in FLAG_COLUMNS])
    return (made.select("osm_user", F.explode(F.array_compact(each)).alias("c")).groupBy("osm_user", "c.change")
            .agg(F.count(F.lit(1)).alias("made"), F.count(F.when(F.col("c.stands"), 1)).alias("kept")))


# Reference SQL (DuckDB, tables registered as views under their names).
CHANGESET_SUMMARY_SQL = f"""
WITH {HIST_SQL_CTE}, {POINTS_SQL_CTE},
watched AS (SELECT changeset, n_name, id, version, {TAG_VALUES_SQL} FROM hist WHERE {WATCHED_SQL_PREDICATE}),
flags AS (SELECT changeset, {flag_sql('id')} FROM watched),
changed AS (SELECT changeset, sum({' + '.join(FLAG_COLUMNS)}) AS n FROM flags GROUP BY changeset),
box AS (SELECT changeset, min(p.x) AS min_x, min(p.y) AS min_y, max(p.x) AS max_x, max(p.y) AS max_y
        FROM (SELECT changeset, unnest(points) AS p FROM hp JOIN hist USING (n_name, id, version)) GROUP BY changeset)
SELECT changeset, coalesce(list_sort(list_distinct(list(osm_user))), []) AS users, min(ts) AS first_ts, max(ts) AS last_ts,
  count(*) AS edits, count(*) FILTER (mode = 'create') AS creates, count(*) FILTER (mode = 'modify') AS modifies,
  count(*) FILTER (mode = 'delete') AS deletes, CAST(coalesce(any_value(n), 0) AS BIGINT) AS changes,
  any_value(min_x) AS min_x, any_value(min_y) AS min_y, any_value(max_x) AS max_x, any_value(max_y) AS max_y
FROM hist LEFT JOIN changed USING (changeset) LEFT JOIN box USING (changeset) GROUP BY changeset
"""

_STANDS_SQL = " UNION ALL ".join(f"""
SELECT osm_user, '{flag}' AS change, NOT EXISTS (
  SELECT 1 FROM later l WHERE l.n_name = w.n_name AND l.id = w.id AND l.version > w.version
  AND (l.mode = 'delete' OR l.{value} IS DISTINCT FROM w.{value})) AS stands
FROM made w WHERE {flag} = 1""" for value, flag in zip(VALUE_COLUMNS, FLAG_COLUMNS))

LASTING_CHANGES_SQL = f"""
WITH flags AS ({reports.EDIT_FLAGS_SQL}), {HIST_SQL_CTE},
later AS (SELECT n_name, id, version, mode, {TAG_VALUES_SQL} FROM hist),
made AS (SELECT f.*, {', '.join(f'l.{v}' for v in VALUE_COLUMNS)} FROM flags f JOIN later l USING (n_name, id, version)
         WHERE osm_user IN (SELECT osm_user FROM participants WHERE list_name = 'contest'))
SELECT osm_user, change, count(*) AS made, count(*) FILTER (stands) AS kept FROM ({_STANDS_SQL}) GROUP BY ALL
"""
