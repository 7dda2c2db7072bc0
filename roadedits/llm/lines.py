"""Lines that many documents share, found by sorting digests; what stays of a document is a bitmap.

Every line becomes a row (digest, document, position) without its text.  The
rows are dealt out by ranges of digests, and sorted by document and position
within each digest, so the first occurrence in a document and in the table comes
first and all others stream past.  The verdict on a document's lines is a keep
bitmap, compressed to the runs of lines that stay.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from roadedits.session import written

DOCUMENTS = 10
LENGTH = 1
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
SPACE = " \t\n\v\f\r"
# Slices of a digest's documents: the lines of a very common digest are sorted by up to this many tasks.
SLICES = 4096


def text_lines(text: str = "text") -> Column:
    """The lines of a text; NULL and empty texts have one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _keys(text: str) -> Column:
    """The lines of a text as they are compared: A-Z in lower case and without white space at the ends."""
    plain = F.coalesce(text, F.lit(""))
    lower = F.when(F.octet_length(plain) == F.length(plain), F.lower(plain)).otherwise(F.translate(plain, UPPER, LOWER))
    return F.transform(F.split(lower, "\n"), lambda line: F.btrim(line, F.lit(SPACE)))


def _document(docs: DataFrame) -> DataFrame:
    """Rows are one document if their doc_id and text are equal."""
    return docs.withColumns({"_id": F.col("doc_id"), "_text": F.xxhash64("text")})


def line_bitmaps(docs: DataFrame, documents: int = DOCUMENTS, length: int = LENGTH, keep_first: bool = False) -> DataFrame:
    """Say which lines stay in each document that loses some: (doc_id, text_hash, n_lines, n_dropped, keep).

    A line goes if ``documents`` documents or more have it, at any place and
    in any case, and it has ``length`` characters or more without the white
    space around it.  With ``keep_first`` its first occurrence, by doc_id and
    position, stays.  ``keep`` lists the runs of lines that stay, as (first,
    last) from 0.  Documents that are not listed stay whole.

    Rows with equal doc_id and text are one document; a NULL doc_id is an id
    like any other, and sorts first.  ``text_hash`` is xxhash64 of the text.
    """
    lines = (_document(docs.select("doc_id", "text"))
             .select("_id", "_text", F.size(text_lines()).alias("n_lines"), F.posexplode(_keys("text")).alias("at", "line"))
             .where(F.length("line") >= length)
             .select(F.xxhash64("line").alias("h1"), F.xxhash64(F.lit(1), "line").alias("h2"),
                     F.pmod(F.xxhash64("_id", "_text"), F.lit(SLICES)).cast("int").alias("slice"), "_id", "_text", "n_lines", "at"))
    lines = written(lines, "lines")
    order = Window.partitionBy("h1", "h2", "slice").orderBy("_id", "_text", "at")
    before = F.lag(F.struct("_id", "_text")).over(order)
    opening = (lines.repartitionByRange("h1", "h2", "slice").withColumn("opens", ~before.eqNullSafe(F.struct("_id", "_text")))
               .where("opens"))
    common = (opening.groupBy("h1", "h2").agg(F.count("*").alias("n"), F.min(F.struct("_id", "_text", "at")).alias("first"))
              .where(F.col("n") >= documents).select("h1", "h2", "first"))
    dropped = lines.join(written(common, "common-lines"), ["h1", "h2"])
    if keep_first:
        dropped = dropped.where(~F.struct("_id", "_text", "at").eqNullSafe(F.col("first")))
    gone = dropped.groupBy("_id", "_text").agg(F.array_sort(F.collect_set("at")).alias("gone"), F.first("n_lines").alias("n_lines"))
    # a run of kept lines lies between two dropped ones that are not neighbours
    keep = F.expr("""filter(zip_with(concat(array(-1), gone), concat(gone, array(n_lines)),
                     (before, after) -> struct(before + 1 as first, after - 1 as last)), r -> r.first <= r.last)""")
    return gone.select(F.col("_id").alias("doc_id"), F.col("_text").alias("text_hash"), F.col("n_lines").cast("long").alias("n_lines"),
                       F.size("gone").cast("long").alias("n_dropped"), keep.alias("keep"))


def keep_lines(docs: DataFrame, bitmaps: DataFrame) -> DataFrame:
    """Apply the bitmaps: ``docs`` with the lines that stay as its text, and the further columns n_lines and n_dropped."""
    marks = bitmaps.select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_text"), F.col("n_dropped").alias("_dropped"), F.col("keep").alias("_keep"))
    same = F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_text"))
    kept = F.array_join(F.flatten(F.transform("_keep", lambda r: F.slice(text_lines(), r["first"] + 1, r["last"] - r["first"] + 1))), "\n")
    columns = [c for c in docs.columns if c not in ("text", "n_lines", "n_dropped")]
    return docs.join(marks, same, "left").select(
        *columns, F.when(F.col("_keep").isNull(), F.col("text")).otherwise(kept).alias("text"),
        F.size(text_lines()).cast("long").alias("n_lines"), F.coalesce("_dropped", F.lit(0)).cast("long").alias("n_dropped"))
