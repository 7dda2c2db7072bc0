"""The previous row of each element's ordered sequence, safe for very long sequences.

Change flags compare every version with the element's previous version (and,
in the nightly refresh, with the last earlier version of a marked subset).
A window partitioned by element id does this in one shuffle, but all rows of
one id then sit in one task: an id holding a large share of the rows would
make one task sort and buffer all of them.

``previous_values`` uses the plain window unless asked to split; callers
decide with :func:`has_hot_key` on the source table's id column (a
one-column scan and a partial aggregate; raw counts bound the counts of any
rows derived from it).  The split plan range-partitions the rows on (key, order), so a long sequence is cut into
contiguous pieces over many tasks, runs the window per (key, piece), and
repairs the first row of each piece from a boundary table holding one row
per range partition (its last row, and the last marked row of its last key,
carried over earlier pieces).  That table is bounded by the partition count,
so it is broadcast.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadedits.session import stored

# Rows one id may hold before its sequence is split over several tasks.
HOT_ROWS = 2_000_000


def has_hot_key(rows: DataFrame, key: list[str], hot_rows: int = HOT_ROWS) -> bool:
    """Whether some key holds more than ``hot_rows`` rows; pass only the key columns of a source table."""
    top = rows.groupBy(*key).count().agg(F.max("count").alias("m")).first()["m"]
    return top is not None and top > hot_rows


def previous_values(rows: DataFrame, key: list[str], order: list[str], values: list[str],
                    mark: Column | None = None, parts: int | None = None, split: bool = False) -> DataFrame:
    """Add ``_prev`` (struct of ``values`` of the previous row of the same key, NULL for the first)
    and, with ``mark``, ``_prev_marked`` (the same struct of the last earlier row where ``mark`` holds).

    ``split`` chooses the plan that cuts long sequences over ``parts`` tasks
    (default: the shuffle partition count); see :func:`has_hot_key`.
    """
    if mark is not None:
        rows = rows.withColumn("_mark", mark)
    vals = F.struct(*[F.col(v) for v in values])
    if not split:
        w = Window.partitionBy(*key).orderBy(*order)
        out = rows.withColumn("_prev", F.lag(vals).over(w))
        if mark is not None:
            earlier = w.rowsBetween(Window.unboundedPreceding, -1)
            out = out.withColumn("_prev_marked", F.last(F.when(F.col("_mark"), vals), ignorenulls=True).over(earlier))
        return out.drop("_mark") if mark is not None else out

    spark = rows.sparkSession
    n = parts or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [c for c in order if c not in key]
    # the piece number is stored with the rows, so every branch below sees the same cut
    ranged = stored(rows.repartitionByRange(n, *key, *order).withColumn("_piece", F.spark_partition_id()),
                    "pieces")
    w = Window.partitionBy(*key, "_piece").orderBy(*order)
    seg = ranged.withColumn("_prev", F.lag(vals).over(w))
    if mark is not None:
        earlier = w.rowsBetween(Window.unboundedPreceding, -1)
        seg = seg.withColumn("_prev_marked", F.last(F.when(F.col("_mark"), vals), ignorenulls=True).over(earlier))

    # last row of each piece; the key it ends with
    pos = F.struct(*[F.col(c) for c in key + order])
    ends = ranged.groupBy("_piece").agg(F.max_by(F.struct(F.struct(*key).alias("k"), vals.alias("v")), pos)
                                        .alias("_end"))
    ends = ends.select("_piece", F.col("_end.k").alias("_end_key"), F.col("_end.v").alias("_end_vals"))
    cols = ["_piece", "_end_key", "_end_vals"]
    if mark is not None:
        # last marked row of the end key within the piece, carried forward over the key's earlier pieces
        end_rows = (ranged.join(F.broadcast(ends.select("_piece", "_end_key")), "_piece")
                    .filter(F.col("_mark") & (F.struct(*key) == F.col("_end_key"))))
        marked = end_rows.groupBy("_piece").agg(F.max_by(vals, pos).alias("_end_marked"))
        ends = ends.join(marked, "_piece", "left")
        carry = Window.partitionBy("_end_key").orderBy("_piece").rowsBetween(Window.unboundedPreceding, 0)
        ends = ends.withColumn("_carry", F.last("_end_marked", ignorenulls=True).over(carry))
        cols.append("_carry")
    # for each piece, the previous non-empty piece's end (one row per range partition)
    by_piece = Window.orderBy("_piece")
    bound = ends.select(F.lead("_piece").over(by_piece).alias("_piece"),
                        *[F.col(c).alias(f"_b{c}") for c in cols[1:]]).filter(F.col("_piece").isNotNull())

    out = seg.join(F.broadcast(bound), "_piece", "left")
    same = F.coalesce(F.col("_b_end_key") == F.struct(*key), F.lit(False))
    out = out.withColumn("_prev", F.when(F.col("_prev").isNull() & same, F.col("_b_end_vals"))
                         .otherwise(F.col("_prev")))
    if mark is not None:
        out = out.withColumn("_prev_marked", F.coalesce(F.col("_prev_marked"), F.when(same, F.col("_b_carry"))))
    drop = ["_piece", *[f"_b{c}" for c in cols[1:]]] + (["_mark"] if mark is not None else [])
    return out.drop(*drop)
