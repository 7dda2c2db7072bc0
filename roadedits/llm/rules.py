"""Quality rules whose limits follow from the corpus.

Each document is measured over its whole text.  Mergeable quantile sketches of
the measures are kept for every language and source; a document fails where a
measure lies far outside what its own language and source usually show.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.llm.textblocks import SPACE_BYTES, blocks, byte_class, runs, span_hashes, windows
from roadedits.session import written

SYMBOLS = byte_class(b"#*$%&|<>")
CAPITALS = byte_class(bytes(range(0x41, 0x5B)))
MARKS = byte_class(b"!?=_~^@+;:")
WINDOW = 8
COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals", "n_marks", "n_stutters"]
# Measures that may be high only so far: (name, expression, distance from the median that is always allowed).
MEASURES = [
    ("symbols", "n_symbols / word_chars", 0.05),
    ("capitals", "n_capitals / word_chars", 0.15),
    ("marks", "n_marks / word_chars", 0.05),
    ("stutters", "n_stutters / n_words", 0.1),
    ("dup_lines", "n_dup_lines / n_words", 0.05),
    ("word_length", "word_chars / n_words", 3.0),
]
# A limit is the median plus so many times the distance from the median to the upper quartile.
SPREADS = 6.0
# A group with so many documents weighs as much as its language; a larger one weighs more.
GROUP_ROWS = 50


def measure(data: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """The columns COUNTS for each text."""
    texts = len(offsets) - 1

    def within(flags: np.ndarray) -> np.ndarray:
        total = np.concatenate([[0], np.cumsum(flags)])
        return total[offsets[1:]] - total[offsets[:-1]]

    def repeated(values: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flags of values found twice or more in their text, and of all but the first of equal ones."""
        order = np.lexsort((values, owner))
        same = (values[order][1:] == values[order][:-1]) & (owner[order][1:] == owner[order][:-1])
        twice, later = np.zeros(len(values), bool), np.zeros(len(values), bool)
        twice[order[1:][same]] = twice[order[:-1][same]] = later[order[1:][same]] = True
        return twice, later

    starts, ends, owner = runs(data, offsets, ~SPACE_BYTES)
    words = span_hashes(data, starts, ends)
    again = owner[1:][(words[1:] == words[:-1]) & (owner[1:] == owner[:-1])]
    found, first = windows(words, owner, WINDOW)
    hit = first[repeated(found, owner[first])[0]]
    cover = np.zeros(len(starts) + 1, np.int64)
    np.add.at(cover, hit, 1)
    np.add.at(cover, hit + WINDOW, -1)
    covered = owner[np.cumsum(cover[:-1]) > 0]

    breaks = np.flatnonzero(data == 10)
    line_start = np.unique(np.concatenate([offsets[:-1], breaks + 1]))
    line_start = line_start[line_start < len(data)]
    line_owner = np.searchsorted(offsets, line_start, "right") - 1
    # a line ends at the next line feed or with its text
    line_end = np.minimum(np.append(breaks, len(data))[np.searchsorted(breaks, line_start)], offsets[line_owner + 1])
    filled = np.concatenate([[0], np.cumsum(~SPACE_BYTES[data])])
    some = filled[line_end] > filled[line_start]
    line_start, line_end, line_owner = line_start[some], line_end[some], line_owner[some]
    later = repeated(span_hashes(data, line_start, line_end), line_owner)[1]

    letters = (data & 0xC0) != 0x80  # the first byte of each character
    return [np.bincount(owner, minlength=texts), within(letters & ~SPACE_BYTES[data]), within(SYMBOLS[data]),
            np.bincount(line_owner[later], minlength=texts), np.bincount(covered, minlength=texts),
            within(CAPITALS[data]), within(MARKS[data]), np.bincount(again, minlength=texts)]


def _measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in blocks(batch["text"]):
            yield pa.RecordBatch.from_arrays(
                [batch[name][first:last] for name in ("doc_id", "lang", "source")]
                + [pa.array(column.astype(np.int64)) for column in measure(data, offsets)],
                ["doc_id", "lang", "source", *COUNTS])


def limits(measured: DataFrame, spreads: float = SPREADS, group_rows: int = GROUP_ROWS) -> DataFrame:
    """Upper limits (lang, source, max_<measure>) from quantile sketches of the documents that pass the base rules.

    The sketch of a language is merged from those of its sources.  Quantiles of
    a source are blended with those of its language, less so the more documents
    it has, so that limits don't jump when a source grows.
    """
    sketches = measured.where("not base_failed").groupBy("lang", "source").agg(
        F.count("*").alias("n"), *[F.kll_sketch_agg_double(F.expr(f"double({value})")).alias(name)
                                   for name, value, _ in MEASURES])
    whole = sketches.groupBy("lang").agg(*[F.kll_merge_agg_double(name).alias(f"all_{name}") for name, _, _ in MEASURES])
    both = sketches.join(whole, sketches["lang"].eqNullSafe(whole["lang"])).drop(whole["lang"])

    def limit(name: str, least: float):
        own = F.col("n") / (F.col("n") + group_rows)
        middle, upper = (own * F.kll_sketch_get_quantile_double(name, F.lit(rank))
                         + (1 - own) * F.kll_sketch_get_quantile_double(f"all_{name}", F.lit(rank)) for rank in (0.5, 0.75))
        return (middle + F.greatest(F.lit(least), spreads * (upper - middle))).alias(f"max_{name}")

    return both.select("lang", "source", *[limit(name, least) for name, _, least in MEASURES])


def judge(docs: DataFrame) -> DataFrame:
    """Measure every document and decide whether to keep it.

    ``docs`` has doc_id, text, lang and source.  Returns doc_id, the COUNTS,
    base_failed (fewer than 20 words, or over 30 % of them in repeated
    eight-word windows), kept and failed, the names of the measures over their
    limit.  NULL and empty texts have no words and fail.  NULL languages or
    sources form groups of their own.  Every row gives a row.
    """
    measured = written(
        docs.select(F.col("doc_id").cast("long"), "text", "lang", "source")
        .mapInArrow(_measured, "doc_id bigint, lang string, source string, " + ", ".join(f"{c} bigint" for c in COUNTS))
        .withColumn("base_failed", F.expr("n_words < 20 or 100 * n_repeat_words > 30 * n_words")), "measures")
    bound = limits(measured).withColumnsRenamed({"lang": "of_lang", "source": "of_source"})
    over = F.array_compact(F.array(*[F.when(F.expr(f"{value} > max_{name}"), F.lit(name)) for name, value, _ in MEASURES]))
    failed = F.when(F.col("n_words") > 0, over).otherwise(F.array().cast("array<string>"))
    return (measured.join(bound, F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source")), "left")
            .withColumn("failed", failed)
            .select("doc_id", *COUNTS[:5], "base_failed", (~F.col("base_failed") & (F.size("failed") == 0)).alias("kept"), "failed"))
