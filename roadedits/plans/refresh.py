"""Nightly refresh: promote new history, place points, rebuild the five change reports.

The run keeps a calculation table (history versions with map points and
whether their placement is final).  History rows that the table lacks are
placed and appended to it.  Rows not yet final and ways that new node versions
move are placed again, so the table always equals one built afresh.  One flag
table is built for all five reports:

* every watched version with a point in the country or on its border,
* the nine "touch" flags, each version against the element's previous
  version in that set (day, user-day, town-day and big-town-day reports),
* the nine "contest" flags, each version within the country since the
  contest start against the previous such version (the per-user report).

Both flag sets come from one sort of each element's versions: the touch
flags use ``lag``; the contest flags take the last earlier contest row of
the same window with a running ``last(..., ignorenulls)`` (see
:func:`roadedits.operators.sequence.previous_values`, which also splits very
long sequences over several tasks).  The flag table
is stored once (a written table below ``spark.checkpoint.dir`` when the
session names one, else persisted to memory and disk) and the five reports
read it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from roadedits.functions import geo
from roadedits.functions.tags import FLAG_COLUMNS, VALUE_COLUMNS
from roadedits.operators.changes import watched_rows
from roadedits.operators.history import dedupe_history, promote
from roadedits.operators.points import hist_points
from roadedits.operators.sequence import has_hot_key, previous_values
from roadedits.operators.spatial import country_columns, with_country
from roadedits.plans import reports
from roadedits.schemas import HISTORY_KEY
from roadedits.session import stored

CALC_COLUMNS = ["n_name", "id", "version", "ts", "osm_user", "mode", "tags", "points", "point_is_set"]
CONTEST_FLAGS = tuple(f"contest_{c}" for c in FLAG_COLUMNS)
REPORT_NAMES = ("report_users", "report_user_days", "report_days", "report_town_days", "report_big_town_days")
# Columns of the combined output: the report name, its keys (NULL where a report lacks one) and the sums.
REFRESH_COLUMNS = ["report", "town", "day", "osm_user", "mode", "users", *FLAG_COLUMNS]


def read_calc_table(spark: SparkSession, path: str | None) -> DataFrame | None:
    """The calculation table at ``path``, or None when there is none yet."""
    if not path:
        return None
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def _part(calc_path: str, name: str) -> str:
    """A table that belongs to the calculation table and lies beside it."""
    return f"{calc_path.rstrip('/')}-{name}"


def read_placed(spark: SparkSession, calc_path: str) -> DataFrame | None:
    """The calculation table as of the last run: every row with its newest points."""
    calc, moves = read_calc_table(spark, calc_path), read_calc_table(spark, _part(calc_path, "moves"))
    if calc is None or moves is None:
        return calc
    newest = moves.groupBy(*HISTORY_KEY).agg(F.max_by(F.struct("points", "point_is_set"), "run").alias("_m"))
    replaced = [F.when(F.col("_m").isNotNull(), F.col("_m")[c]).otherwise(F.col(c)).alias(c) for c in ("points", "point_is_set")]
    return calc.join(newest, HISTORY_KEY, "left").select(*CALC_COLUMNS[:-2], *replaced)


def way_refs(hist: DataFrame) -> DataFrame:
    """The way versions (id, version, ts) that each node (ref) can move."""
    return hist.filter(F.col("n_name") == "way").select(F.explode(F.array_distinct("nodes")).alias("ref"), "id", "version", "ts")


def moved_ways(refs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Keys of the way versions that newly landed node versions (id, ts) can move: those not younger than the node."""
    newest = nodes.groupBy(F.col("id").alias("ref")).agg(F.max("ts").alias("_newest"))
    return (refs.join(newest, "ref").filter(F.col("_newest") >= F.col("ts"))
            .select(F.lit("way").alias("n_name"), "id", "version").distinct())


def place_pending(hist: DataFrame, dump: DataFrame, calc: DataFrame | None, late: str = "merge",
                  refs: DataFrame | None = None) -> DataFrame:
    """Place the history rows that the calculation table lacks, and those whose placement can change.

    Without a table yet, every hist row is placed.  ``late="merge"`` takes
    every row the table lacks; ``"drop"`` only rows newer than all of its own.
    Placed again are rows that aren't final and, with ``refs`` (see
    :func:`way_refs`), the ways that the rows taken move.
    """
    if calc is None:
        return hist_points(hist, dump, CALC_COLUMNS)
    promoted = promote(hist, calc, late)
    pending = calc.filter(~F.col("point_is_set")).select(*HISTORY_KEY).unionByName(promoted.select(*HISTORY_KEY))
    if refs is not None:
        pending = pending.unionByName(moved_ways(refs, promoted.filter(F.col("n_name") == "node")))
    return hist_points(hist, dump, CALC_COLUMNS, targets=hist.join(pending, HISTORY_KEY, "left_semi"))


def keep_placed(placed: DataFrame, hist: DataFrame, calc_path: str) -> DataFrame:
    """Store the rows of one run in the calculation table and return the whole table.

    All tables are only appended to.  The new rows come last: until they are
    there, a repeated run finds the same ways to move.
    """
    spark, known = placed.sparkSession, read_placed(placed.sparkSession, calc_path)
    added = placed
    if known is not None:
        before = known.select(*HISTORY_KEY, F.col("points").alias("_before"))
        moves = read_calc_table(spark, _part(calc_path, "moves"))
        last = (moves.agg(F.max("run")).first()[0] or 0) if moves is not None else 0
        changed = placed.join(before, HISTORY_KEY).filter(~F.col("points").eqNullSafe(F.col("_before")))
        changed = stored(changed.select(*HISTORY_KEY, "points", "point_is_set", F.lit(last + 1).alias("run")), "moves")
        if not changed.isEmpty():
            changed.write.mode("append").parquet(_part(calc_path, "moves"))
        added = placed.join(known.select(*HISTORY_KEY), HISTORY_KEY, "left_anti")
    way_refs(hist.join(added.select(*HISTORY_KEY), HISTORY_KEY, "left_semi")).write.mode("append").parquet(_part(calc_path, "refs"))
    added.select(*CALC_COLUMNS).write.mode("append").parquet(calc_path)
    return read_placed(spark, calc_path)


def flag_table(calc: DataFrame, polygons: DataFrame, since=reports.CONTEST_START,
               split: bool = False) -> DataFrame:
    """Watched versions touching the country with touch flags, a contest mark and contest flags."""
    rows = with_country(watched_rows(calc.filter(F.col("points").isNotNull())), polygons)
    idx, grid = country_columns(rows)
    rows = (rows.filter(geo.points_intersect("points", idx, grid))
            .withColumn("contest", geo.points_within("points", idx, grid)
                        & (F.lit(True) if since is None else (F.col("ts") >= reports.wall_clock(since))))
            .drop("country_idx", "country_grid"))
    rows = previous_values(rows, ["id"], ["version", "n_name"], list(VALUE_COLUMNS), mark=F.col("contest"),
                           split=split)
    cols = []
    for value, flag in zip(VALUE_COLUMNS, FLAG_COLUMNS):
        cur = F.col(value)
        touch_prev = F.col("_prev")[value]
        contest_prev = F.col("_prev_marked")[value]
        cols.append(F.when(cur.isNotNull() & (touch_prev.isNull() | (cur != touch_prev)), 1).otherwise(0)
                    .alias(flag))
        cols.append(F.when(F.col("contest") & cur.isNotNull() & (contest_prev.isNull() | (cur != contest_prev)), 1)
                    .otherwise(0).alias(f"contest_{flag}"))
    return rows.select("n_name", "id", "version", "ts", "osm_user", "mode", "points", "contest", *cols)


def reports_from_flags(flags: DataFrame, polygons: DataFrame, participants: DataFrame,
                       min_area: float = reports.BIG_TOWN_AREA) -> dict[str, DataFrame]:
    """The five change reports from one flag table."""
    base = ["n_name", "id", "version", "ts", "osm_user", "mode"]
    touch = flags.select(*base, "points", *FLAG_COLUMNS)
    contest = flags.filter(F.col("contest")).select(
        *base, *[F.col(f"contest_{c}").alias(c) for c in FLAG_COLUMNS])
    return {
        "report_users": reports.report_users(contest, participants),
        "report_user_days": reports.report_user_days(touch.drop("points"), participants),
        "report_days": reports.report_days(touch.drop("points")),
        "report_town_days": reports.report_town_days(touch, polygons, participants),
        "report_big_town_days": reports.report_big_town_days(touch, polygons, min_area),
    }


def combine_reports(parts: dict[str, DataFrame]) -> DataFrame:
    """All reports in one table under ``report``; keys a report lacks are NULL."""
    out = None
    for name in REPORT_NAMES:
        df = parts[name]
        cols = [F.lit(name).alias("report")]
        for c in REFRESH_COLUMNS[1:]:
            if c in df.columns:
                cols.append(F.col(c))
            elif c == "users":
                cols.append(F.lit(None).cast("array<string>").alias(c))
            else:
                cols.append(F.lit(None).cast("string").alias(c))
        part = df.select(*cols)
        out = part if out is None else out.unionByName(part)
    return out


def nightly_refresh(spark: SparkSession, history: DataFrame, dump: DataFrame, polygons: DataFrame,
                    participants: DataFrame, calc_path: str | None = None,
                    since=reports.CONTEST_START, split: bool | None = None, late: str = "merge") -> dict[str, DataFrame]:
    """Run the nightly refresh and return the five reports by name.

    ``history`` is the landed change log, deduplicated once here and stored,
    since placement reads it in many branches.  With ``calc_path`` only rows
    that the calculation table there lacks (see ``late`` of
    :func:`place_pending`) are appended to it.  Rows that got other points,
    because a node moved or a member landed late, go to a table beside it
    (:func:`read_placed` reads both).  Nothing is rewritten, so a run that breaks
    off can simply be repeated.  Without ``calc_path`` all
    rows are placed, for this run only.  ``split`` (default: decided from the
    history's id column) cuts very long element sequences over several tasks.
    """
    if split is None:
        split = has_hot_key(history.select("id"), ["id"])
    hist = stored(dedupe_history(history), "hist")
    known = read_placed(spark, calc_path) if calc_path else None
    refs = read_calc_table(spark, _part(calc_path, "refs")) if calc_path else None
    calc = stored(place_pending(hist, dump, known, late, refs), "placed")
    if calc_path:
        calc = keep_placed(calc, hist, calc_path)
    flags = stored(flag_table(calc, polygons, since, split), "flags")
    return reports_from_flags(flags, polygons, participants)
