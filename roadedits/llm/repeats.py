"""Passages that repeat across documents: the earliest one stays, the others are cut out.

A unit starts with a clause or line and takes whole clauses until it has 20
words, so the same passage gives the same units wherever it was pasted in.
Every line, paragraph and whole text is a unit too, so that short ones are found
whatever stands around them.  Digests of the normalised units are grouped over
all documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadedits.llm.textblocks import BASE, SPACE_BYTES, WORD_BYTES, blocks, byte_class, lower_ascii, mix, runs, span_hashes
from roadedits.session import written

# Characters that end a clause or line.
ENDS = byte_class(b"\n.!?,;:")
LEAST_WORDS = 20
# Lines, paragraphs and texts with fewer words, such as headings, may repeat.
LEAST_LINE_WORDS = 5


def units(data: np.ndarray, offsets: np.ndarray, least: int, least_line: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """First byte, end, text number and digest (two 64-bit values) of every unit.

    A text's last clauses, if they have too few words, are the end of the
    units before them and start none.  Lines, paragraphs (which end at an empty
    line) and whole texts of ``least_line`` words or more are units as well.
    """
    starts, ends, owner = runs(data, offsets, WORD_BYTES)
    if not len(starts):
        return starts, ends, owner, np.zeros((0, 2), np.uint64)

    def parts(ends_part: np.ndarray) -> np.ndarray:
        """First word of each part of a text, and the number of words."""
        closed = np.concatenate([[0], np.cumsum(ends_part)])
        new = np.ones(len(starts) + 1, bool)
        new[1:-1] = (owner[1:] != owner[:-1]) | (closed[starts[1:]] != closed[ends[:-1]])
        return np.flatnonzero(new)

    clause = parts(ENDS[data])
    first = clause[:-1]
    after = clause[np.minimum(np.searchsorted(clause, first + least), len(clause) - 1)]
    whole = (after >= first + least) & (owner[first] == owner[after - 1])
    found = [(first[whole], after[whole])]
    feeds = data == 10
    at = np.flatnonzero(feeds)
    filled = np.cumsum(~SPACE_BYTES[data])
    empty = np.zeros(len(data), bool)
    empty[at[1:][filled[at[1:]] == filled[at[:-1]]]] = True
    for part in (parts(feeds), parts(empty), parts(np.zeros(len(data), bool))):
        whole = np.diff(part) >= least_line
        found.append((part[:-1][whole], part[1:][whole]))
    first, after = np.divmod(np.unique(np.concatenate([f * (len(starts) + 1) + a for f, a in found])), len(starts) + 1)
    # words weighed by their place; dividing by the place of the first word makes the sum the same anywhere
    words = span_hashes(lower_ascii(data), starts, ends)
    digest = np.empty((len(first), 2), np.uint64)
    for k, factor in enumerate((BASE, 0xD1342543DE82EF95)):
        weight = np.full(len(words), factor, np.uint64)
        weight[0] = 1
        back = np.full(len(words), pow(factor, -1, 1 << 64), np.uint64)
        back[0] = 1
        sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(words + np.uint64(k)) * np.multiply.accumulate(weight))])
        digest[:, k] = mix((sums[after] - sums[first]) * np.multiply.accumulate(back)[first])
    return starts[first], ends[after - 1], owner[first], digest


def repeated_passages(docs: DataFrame, least: int = LEAST_WORDS, least_line: int = LEAST_LINE_WORDS) -> DataFrame:
    """List the passages to remove: (doc_id, at, until, first_id).

    ``at`` and ``until`` are positions in characters of the original text, end
    exclusive.  Of equal units the one with the smallest doc_id, then position,
    stays; first_id is the smallest doc_id that a passage's units stay in.
    Units that overlap or touch are one passage.  NULL texts have none, rows
    with a NULL doc_id are left out, and equal rows count once.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, _, data, offsets in blocks(batch["text"]):
                at, until, owner, digest = units(data, offsets, least, least_line)
                before = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])  # characters, not bytes
                yield pa.RecordBatch.from_arrays(
                    [batch["doc_id"].take(pa.array(owner + first)), pa.array(before[at] - before[offsets[owner]]),
                     pa.array(before[until] - before[offsets[owner]]),
                     *(pa.array(column) for column in np.ascontiguousarray(digest.T).view(np.int64))],
                    ["doc_id", "at", "until", "d1", "d2"])

    every = written(docs.select(F.col("doc_id").cast("long"), "text").where("doc_id is not null")
                    .mapInArrow(run, "doc_id bigint, at bigint, until bigint, d1 bigint, d2 bigint"), "units")
    # written, so that the join deals out its rows anew and can split the digest of a very common passage
    first = written(every.groupBy("d1", "d2").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("n"))
                    .where("n > 1").select("d1", "d2", "first"), "first")
    found = (every.join(first, ["d1", "d2"]).where("doc_id <> first.doc_id or at <> first.at")
             .select("doc_id", "at", "until", F.col("first.doc_id").alias("first_id")))
    order = Window.partitionBy("doc_id").orderBy("at", "until")
    apart = F.coalesce(F.col("at") > F.max("until").over(order.rowsBetween(Window.unboundedPreceding, -1)) + 1, F.lit(True))
    return (found.withColumn("new", apart.cast("int")).withColumn("passage", F.sum("new").over(order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("doc_id", "passage").agg(F.min("at").alias("at"), F.max("until").alias("until"), F.min("first_id").alias("first_id"))
            .drop("passage"))


def cut_passages(docs: DataFrame, passages: DataFrame) -> DataFrame:
    """Remove the listed passages (doc_id, at, until) from the column text of ``docs``."""
    listed = passages.groupBy(F.col("doc_id").alias("_id")).agg(F.array_sort(F.collect_set(F.struct("at", "until"))).alias("_cut"))
    kept = F.expr("""aggregate(_cut, named_struct('at', 0L, 'out', ''), (a, s) -> named_struct(
        'at', s.until, 'out', a.out || substring(text, int(a.at + 1), int(s.at - a.at))), a -> a.out || substring(text, int(a.at + 1)))""")
    return (docs.join(listed, F.col("doc_id") == F.col("_id"), "left")
            .withColumn("text", F.when(F.col("_id").isNull(), F.col("text")).otherwise(kept)).select(docs.columns))
