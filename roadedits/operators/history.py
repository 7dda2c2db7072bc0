"""History reduction: first writer wins, incremental promotion, high-water mark."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadedits.schemas import HISTORY_COLUMNS, HISTORY_KEY


def dedupe_history(history: DataFrame, order_col: str = "file_seq") -> DataFrame:
    """One row per (n_name, id, version): the row landed in the smallest file_seq.

    Rows with the same key and file_seq are copies, so the first row by
    file_seq is the answer whichever copy is taken.  Written as
    ``row_number() == 1`` over the key: Catalyst prunes the columns a
    consumer never reads through the window and pushes filters on the key
    columns below it into the scan, and the group limit runs once on the
    map side too, so repeats mostly collapse before the shuffle on the key.
    """
    w = Window.partitionBy(*HISTORY_KEY).orderBy(F.col(order_col))
    return (history.withColumn("_first", F.row_number().over(w))
            .filter(F.col("_first") == 1).drop("_first"))


def history_rows(history: DataFrame) -> DataFrame:
    """The deduplicated history in the table's column order."""
    out = dedupe_history(history)
    return out.select(*[c for c in HISTORY_COLUMNS if c in out.columns])


def last_edit(history: DataFrame) -> DataFrame:
    """One row with the newest edit time, the high-water mark for promotion."""
    return history.agg(F.max("ts").alias("last_ts"))


def promote(hist: DataFrame, calc: DataFrame, late: str = "drop") -> DataFrame:
    """Rows of ``hist`` that the calculation table ``calc`` should receive.

    ``late="drop"`` copies rows strictly newer than calc's newest ts (an
    empty calc takes everything); rows at or below it stay out even with a
    new key.  ``late="merge"`` copies every row whose key calc lacks.
    New rows carry no points and ``point_is_set`` false.
    """
    if late not in ("drop", "merge"):
        raise ValueError("late must be 'drop' or 'merge'")
    keys = calc.select(*HISTORY_KEY)
    rows = hist
    if late == "drop":
        mark = calc.agg(F.max("ts").alias("_mark"))
        rows = (rows.crossJoin(F.broadcast(mark))
                .filter(F.col("_mark").isNull() | (F.col("ts") > F.col("_mark")))
                .drop("_mark"))
    rows = rows.join(keys, HISTORY_KEY, "left_anti")
    return rows.withColumn("points", F.lit(None).cast("array<struct<x:double,y:double>>")) \
               .withColumn("point_is_set", F.lit(False))


def append_promoted(spark, hist: DataFrame, calc_path: str, late: str = "drop", base: DataFrame | None = None) -> int:
    """Append the promoted rows to the calculation table at ``calc_path``; returns rows added.

    ``base`` has rows that belong to the table but are kept elsewhere.

    The table's file listing is fixed when it is read, so the rows are
    computed against the table as it was before the write; a rerun finds
    them present and adds nothing.
    """
    calc = spark.read.parquet(calc_path)
    known = calc.select(*HISTORY_KEY, "ts")
    if base is not None:
        known = known.unionByName(base.select(*known.columns))
    new_rows = promote(hist, known, late=late).select(*calc.columns)
    count = new_rows.count()
    if count:
        new_rows.write.mode("append").parquet(calc_path)
    return count


def promotion_misses(hist: DataFrame) -> DataFrame:
    """Versions that a strict high-water-mark promotion leaves out, counted per file and editor.

    Promotion after every file copies only rows newer than all rows copied
    before, so a row is missed if a file with a smaller number holds an equal
    or newer time.  The running maximum goes over one row per file, first
    within each thousand of files, then over the thousands.
    """
    newest = hist.groupBy("file_seq").agg(F.max("ts").alias("newest")).withColumn("part", F.floor(F.col("file_seq") / 1000))
    before = (Window.unboundedPreceding, -1)
    parts = (newest.groupBy("part").agg(F.max("newest").alias("whole"))
             .withColumn("ahead", F.max("whole").over(Window.orderBy("part").rowsBetween(*before))).drop("whole"))
    marks = (newest.join(parts, "part").withColumn("mark", F.greatest(
        "ahead", F.max("newest").over(Window.partitionBy("part").orderBy("file_seq").rowsBetween(*before))))
        .select("file_seq", "mark"))
    return (hist.select("file_seq", "osm_user", "ts").join(marks, "file_seq").filter(F.col("ts") <= F.col("mark"))
            .groupBy("file_seq", "osm_user").agg(F.count(F.lit(1)).alias("missed")))


# Reference SQL (DuckDB, tables registered as views under their names).
# The deduplicated history: the row of each key with the smallest file_seq.
HIST_SQL_CTE = """
hist AS (
  SELECT * EXCLUDE (_rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY n_name, id, version ORDER BY file_seq) AS _rn
    FROM edit_history) WHERE _rn = 1)
"""

LAST_EDIT_SQL = "SELECT max(ts) AS last_ts FROM edit_history"

HISTORY_DEDUPE_SQL = f"""
WITH {HIST_SQL_CTE}
SELECT id, version, n_name, mode, ts, uid, osm_user, changeset, lat, lon, tags, nodes, members, file_seq FROM hist
"""

PROMOTION_MISSES_SQL = f"""
WITH {HIST_SQL_CTE},
marks AS (SELECT file_seq, max(max(ts)) OVER (ORDER BY file_seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS mark
          FROM hist GROUP BY file_seq)
SELECT file_seq, osm_user, count(*) AS missed FROM hist JOIN marks USING (file_seq) WHERE ts <= mark GROUP BY ALL
"""
