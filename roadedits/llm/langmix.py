"""Language mixture of each document by expectation maximisation.

Every language is a distribution over hashed byte n-grams.  A document is a
mixture of languages: each of its words comes from one of them.  Expectation
maximisation finds the shares, and a penalised likelihood decides how many
languages a document needs.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.llm.textblocks import BASE, blocks, byte_class, mix, runs

BUCKETS = 1 << 14
SIZE = 4
LETTERS = byte_class(bytes(range(0x61, 0x7B)) + bytes(range(0x80, 0x100)))
BLOCK = 1 << 18
# Cost of a further language, in units of log(words) of a document.
PENALTY = 4.0
STEPS, CLOSE = 30, 1e-3
UNKNOWN = "und"


def grams(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Buckets of all n-grams, the first n-gram of each word, and the text number of each word.

    Words are runs of letters in lower case (all non-ASCII characters count as
    letters here), seen with a blank on either side.
    """
    starts, ends, owner = runs(data, offsets, LETTERS)
    if not len(starts):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), owner
    # words laid out anew, each with a blank ahead and enough blanks behind for one n-gram
    length = np.maximum(ends - starts + 2, SIZE)
    first = np.concatenate([[0], np.cumsum(length)])
    laid = np.full(first[-1] + SIZE, 32, np.uint64)
    at = np.repeat(first[:-1] + 1 - starts, ends - starts)
    places = np.flatnonzero(_within(starts, ends, len(data)))
    laid[places + at] = data[places]
    key = np.zeros(first[-1], np.uint64)
    for k in range(SIZE):
        key = key * np.uint64(257) + laid[k:k + first[-1]]
    count = length - SIZE + 1
    begin = np.concatenate([[0], np.cumsum(count)])[:-1]
    index = np.arange(count.sum()) + np.repeat(first[:-1] - begin, count)
    return (mix(key[index] * np.uint64(BASE)) & np.uint64(BUCKETS - 1)).astype(np.int64), begin, owner


def _within(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Flags of the bytes in the spans, which don't overlap but may touch."""
    step = np.zeros(size + 1, np.int8)
    step[starts] += 1
    step[ends] -= 1
    return np.cumsum(step[:-1], dtype=np.int8) > 0


@dataclass
class Languages:
    """Names, and the log probability of each bucket (buckets, languages)."""

    names: list[str]
    logs: np.ndarray

    def mixture(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Shares (texts, languages); zeros for a text without words, or where no language is known."""
        texts, known = len(offsets) - 1, len(self.names)
        shares = np.zeros((texts, known))
        found, begin, owner = grams(data, offsets)
        if not len(begin) or not known:
            return shares
        likelihood = np.add.reduceat(self.logs[found], begin, axis=0)
        some, first, words = np.unique(owner, return_index=True, return_counts=True)
        single = np.add.reduceat(likelihood, first, axis=0)
        active = np.ones((len(some), known), bool)
        best = self._fit(likelihood, first, words, active)
        penalty = PENALTY * np.log(words + 1)
        # all languages together bound the likelihood of any set: one language that comes close enough is enough
        alone = single.max(1) >= best[1] - penalty
        part = best[0]
        part[alone] = np.eye(known)[single[alone].argmax(1)]
        rest = np.flatnonzero(~alone)
        value, size = best[1] - penalty * known, np.full(len(some), known)
        while len(rest):
            active[rest, np.where(active[rest], part[rest], np.inf).argmin(1)] = False
            size[rest] -= 1
            rows = np.repeat(first[rest] - np.concatenate([[0], np.cumsum(words[rest])])[:-1], words[rest])
            rows += np.arange(len(rows))
            begins = np.concatenate([[0], np.cumsum(words[rest])])[:-1]
            less, total = self._fit(likelihood[rows], begins, words[rest], active[rest])
            now = total - penalty[rest] * size[rest]
            better = now >= value[rest]
            part[rest[better]], value[rest[better]] = less[better], now[better]
            rest = rest[better & (size[rest] > 1)]
        shares[some] = part
        return shares

    @staticmethod
    def _fit(likelihood: np.ndarray, first: np.ndarray, words: np.ndarray, active: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Shares and log likelihood of each text's active languages, by expectation maximisation."""
        holder = np.repeat(np.arange(len(first)), words)
        masked = np.where(active[holder], likelihood, -np.inf)
        top = masked.max(1)
        odds = np.exp(masked - top[:, None])
        part = active / active.sum(1, keepdims=True)
        for _ in range(STEPS):
            each = odds * part[holder]
            total = each.sum(1)
            new = np.add.reduceat(each / total[:, None], first, axis=0) / words[:, None]
            moved, part = np.abs(new - part).max(), new
            if moved < CLOSE:
                break
        return part, np.add.reduceat(top + np.log((odds * part[holder]).sum(1)), first)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total: dict[str, np.ndarray] = {}
    for batch in batches:
        langs = np.array(batch["lang"].to_pylist(), object)
        for first, last, data, offsets in blocks(batch["text"], BLOCK):
            found, begin, owner = grams(data, offsets)
            text = np.repeat(owner, np.diff(np.append(begin, len(found))))
            names, code = np.unique(langs[first:last].astype(str), return_inverse=True)
            table = np.bincount(code[text] * BUCKETS + found, minlength=len(names) * BUCKETS).reshape(-1, BUCKETS)
            for name, row in zip(names, table):
                total[name] = total.get(name, 0) + row
    for name, row in total.items():
        some = np.flatnonzero(row)
        yield pa.RecordBatch.from_pydict({"lang": pa.array([name] * len(some), pa.string()),
                                          "bucket": pa.array(some.astype(np.int32)), "n": pa.array(row[some])})


def learn(docs: DataFrame) -> Languages:
    """Count the n-grams of every language over all rows of ``docs`` (text, lang); rows with a NULL are left out.

    The model has a row of 16,384 numbers for each distinct lang, whatever the
    size of the corpus.
    """
    counts = (docs.select(F.lower("text").alias("text"), "lang").where("text is not null and lang is not null")
              .mapInArrow(_counts, "lang string, bucket int, n bigint")
              .groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toArrow())
    names, code = np.unique(np.array(counts["lang"].to_pylist(), str), return_inverse=True)
    table = np.full((BUCKETS, len(names)), 0.5)
    table[counts["bucket"].to_numpy(), code] += counts["n"].to_numpy()
    return Languages([str(name) for name in names], np.log(table / table.sum(0)))


def predict(docs: DataFrame, languages: Languages) -> DataFrame:
    """Estimate the language mixture of every text.

    Returns doc_id, lang_pred (the language with the largest share), score
    (that share) and mixture (all languages of the chosen set with their
    shares, largest first).  A text that is NULL or has no letter is ``und``
    with score 0 and an empty mixture.  Every row gives a row.
    """
    sent = docs.sparkSession.sparkContext.broadcast(languages)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = sent.value.names
        for batch in batches:
            for first, last, data, offsets in blocks(batch["text"], BLOCK):
                found = [sorted(((float(share), names[k]) for k, share in enumerate(row) if share > 0), reverse=True)
                         for row in sent.value.mixture(data, offsets)]
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch["doc_id"][first:last],
                    "lang_pred": pa.array([row[0][1] if row else UNKNOWN for row in found], pa.string()),
                    "score": pa.array([min(1.0, row[0][0]) if row else 0.0 for row in found]),
                    "mixture": pa.array([[{"lang": name, "share": share} for share, name in row] for row in found],
                                        pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))})

    texts = docs.select(F.col("doc_id").cast("long"), F.when(F.col("text").rlike(r"\p{L}"), F.lower("text")).alias("text"))
    return texts.mapInArrow(run, "doc_id bigint, lang_pred string, score double, "
                                 "mixture array<struct<lang: string, share: double>>")
