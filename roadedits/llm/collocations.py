"""Phrases whose words keep standing together, mined by growing relations of occurrences.

This is SETM (Houtsma and Swami, 1995) on word order: the occurrences of all
phrases of one length are a relation sorted by place.  It is merge-joined with
itself at adjacent places of one piece of text, which gives the occurrences of
longer phrases; these are counted by group, and only occurrences of frequent
groups are extended further.

A relation is a table with a row for each block of texts: its distinct phrases
with their counts, and for every occurrence its place and its phrase.  The semi-join with
frequent phrases goes through a bitmap of fixed size.

Most longer phrases are rare, and their texts would take several times the room
of the input.  Their occurrences are therefore counted by a short hash first
(Park, Chen and Yu, 1995), and only phrases whose hash is frequent become part of
the next relation.  Phrases that a bitmap or a hash lets pass by mistake are
counted as text like all others and fall out then, so results are exact at any
size.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roadedits.llm.textblocks import BASE, blocks, byte_class, lower_ascii, mix, runs, span_hashes
from roadedits.session import written

LEAST = 100
LONGEST = 5
BEST = 2000
# Characters that end a piece of text; no phrase goes across them.
ENDS = byte_class(b".,;:!?\n\v\f\r")
BETWEEN = ENDS | byte_class(b" \t")
# Bits of the bitmap of frequent phrases, of which Spark aggregates 32,768 at a time.
BITS = 1 << 26
BLOCK = 1 << 19
RELATION = "lang array<string>, phrase array<string>, n array<int>, place binary, entry binary"
# Hashes of 32 bits are counted in so many ranges, each by one task.
RANGES = 512
RANGE = (1 << 32) // RANGES
TALLY = "range int, size int, hash binary, n binary"
# Occurrences that a task collects before it counts their hashes.
HELD = 1 << 23
# Rows of a relation that a task reads at once; they are large.
ROWS = 4
# The writer looks after every row whether a page or row group is full, not only after 100.
SMALL_PAGES = {"parquet.page.size.row.check.min": "1", "parquet.page.size.row.check.max": "1", "parquet.block.size": str(16 << 20)}


def _texts(data: np.ndarray, member: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The spans as strings; ``member`` marks the bytes that belong to one."""
    offsets = np.concatenate([[0], np.cumsum(ends - starts)]).astype(np.int32)
    return pa.StringArray.from_buffers(len(starts), pa.py_buffer(offsets), pa.py_buffer(np.ascontiguousarray(data[member])))


def _relation(lang: pa.Array, phrase: pa.Array, place: np.ndarray, groups: np.ndarray) -> pa.RecordBatch:
    """One row of a relation; ``groups`` numbers the phrase of each occurrence.  Places are packed as steps from one to the next."""
    columns = [lang, phrase, pa.array(np.bincount(groups, minlength=len(phrase)), pa.int32())]
    lists = [pa.ListArray.from_arrays(pa.array([0, len(phrase)], pa.int32()), column) for column in columns]
    packed = [pa.array([pa.compress(np.asarray(x, "<i4").tobytes(), "zstd", asbytes=True)], pa.binary())
              for x in (np.diff(place, prepend=0), groups)]
    return pa.RecordBatch.from_arrays(lists + packed, ["lang", "phrase", "n", "place", "entry"])


@contextmanager
def _few_rows(spark: SparkSession) -> Iterator[None]:
    """What runs inside reads a few rows of a relation at a time."""
    before = {key: spark.conf.get(key) for key in ("spark.sql.parquet.columnarReaderBatchSize", "spark.sql.execution.arrow.maxRecordsPerBatch")}
    try:
        for key in before:
            spark.conf.set(key, ROWS)
        yield
    finally:
        for key, value in before.items():
            spark.conf.set(key, value)


def words(texts: pa.Array, langs: pa.Array) -> Iterator[pa.RecordBatch]:
    """The relation of single words.  Places count words, and skip one where a new piece or text begins."""
    for first, last, data, offsets in blocks(texts, BLOCK):
        data = lower_ascii(data)
        starts, ends, owner = runs(data, offsets, ~BETWEEN)
        if not len(starts):
            continue
        word = _texts(data, ~BETWEEN[data], starts, ends).dictionary_encode()
        lang = langs.slice(first, last - first).dictionary_encode()
        code = lang.indices.to_numpy()[owner].astype(np.int64) * len(word.dictionary) + word.indices.to_numpy()
        group, groups = np.unique(code, return_inverse=True)
        closed = np.concatenate([[0], np.cumsum(ENDS[data])])
        new = (owner[1:] != owner[:-1]) | (closed[starts[1:]] != closed[ends[:-1]])
        place = np.arange(len(starts)) + np.concatenate([[0], np.cumsum(new)])
        of_lang, of_word = np.divmod(group, len(word.dictionary))
        yield _relation(lang.dictionary.take(pa.array(of_lang)), word.dictionary.take(pa.array(of_word)), place, groups)


def _hashes(lang: pa.Array, phrase: pa.Array) -> np.ndarray:
    """A 64-bit hash of each phrase in its language."""
    joined = pc.binary_join_element_wise(lang, phrase, " ")
    out = [span_hashes(data, offsets[:-1], offsets[1:]) for _, _, data, offsets in blocks(joined)]
    return np.concatenate(out) if out else np.zeros(0, np.uint64)


def _marked(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Whether the bits of the hashes are set in a packed bitmap."""
    bit = hashes & hashes.dtype.type(BITS - 1)
    return (bitmap[bit >> 3] >> (bit & 7).astype(np.uint8) & 1).astype(bool)


def _adjacent(row: dict[str, pa.Scalar], frequent: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join a row of a relation with itself at adjacent places: phrases with one word more.

    Both the phrase without its last word and that without its first have to
    be frequent, which ``frequent``, a packed bitmap, tells.  Returns for each
    occurrence its place, those two phrases, and a 32-bit hash.
    """
    size = 4 * pc.sum(row["n"].values).as_py()
    steps, entry = (np.frombuffer(pa.decompress(row[name].as_buffer(), size, "zstd"), "<i4") for name in ("place", "entry"))
    place, hashes = np.cumsum(steps), _hashes(row["lang"].values, row["phrase"].values)
    passes = _marked(frequent, hashes)[entry]
    place, entry = place[passes], entry[passes]
    left = np.flatnonzero(place[1:] == place[:-1] + 1)
    before, after = entry[left], entry[left + 1]
    return place[left], before, after, (mix(hashes[before] * np.uint64(BASE) + hashes[after]) >> np.uint64(32)).astype(np.uint32)


def longer(row: dict[str, pa.Scalar], frequent: np.ndarray, likely: np.ndarray) -> Iterator[pa.RecordBatch]:
    """The phrases with one word more than those of a row, if the bitmap ``likely`` has their hashes."""
    place, before, after, hashes = _adjacent(row, frequent)
    passes = _marked(likely, hashes)
    if not passes.any():
        return
    lang, phrase = row["lang"].values, row["phrase"].values
    group, groups = np.unique(before[passes].astype(np.int64) * len(phrase) + after[passes], return_inverse=True)
    before, after = (pa.array(x) for x in np.divmod(group, len(phrase)))
    last_word = pc.replace_substring_regex(phrase.take(after), "^.* ", "")
    yield _relation(lang.take(before), pc.binary_join_element_wise(phrase.take(before), last_word, " "), place[passes], groups)


def _packed(values: np.ndarray) -> bytes:
    """Small 32-bit numbers, compressed with their equal upper bytes side by side."""
    return pa.compress(values.astype("<u4").view(np.uint8).reshape(-1, 4).T.tobytes(), "zstd", asbytes=True)


def _unpacked(packed: pa.Scalar, size: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(packed.as_buffer(), 4 * size, "zstd"), np.uint8).reshape(4, -1)
    return np.ascontiguousarray(planes.T).view("<u4").ravel()


def _tally(hashes: list[np.ndarray], least: int) -> pa.RecordBatch:
    """Count equal hashes, up to ``least``; one row for each range of hashes."""
    every = np.sort(np.concatenate(hashes))
    first = np.flatnonzero(np.concatenate([[True], every[1:] != every[:-1]]))
    n = np.minimum(np.diff(first, append=len(every)), least)
    every = every[first].astype(np.int64)
    cuts = np.searchsorted(every, np.arange(RANGES + 1) * RANGE)
    rows = [(k, b - a, _packed(np.diff(every[a:b], prepend=k * RANGE)), _packed(n[a:b]))
            for k, (a, b) in enumerate(zip(cuts[:-1].tolist(), cuts[1:].tolist())) if a < b]
    kinds = (pa.int32(), pa.int32(), pa.binary(), pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(zip(*rows), kinds)], ["range", "size", "hash", "n"])


def _bitmap(bits: DataFrame) -> np.ndarray:
    """A packed bitmap of BITS bits with those of the column ``bit`` set, built by Spark in parts."""
    parts = (bits.groupBy(F.expr("bitmap_bucket_number(bit + 1)").alias("part"))
             .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(bit + 1))").alias("bits")))
    out = np.zeros((BITS // 32768, 4096), np.uint8)
    for row in parts.collect():
        out[row.part - 1] = np.frombuffer(row.bits, np.uint8)
    return out.ravel()


def _frequent(phrases: DataFrame) -> np.ndarray:
    """Mark frequent phrases in a bitmap."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            bits = _hashes(batch["lang"], batch["phrase"]) % np.uint64(BITS)
            yield pa.RecordBatch.from_arrays([pa.array(bits.astype(np.int64))], ["bit"])

    return _bitmap(phrases.select("lang", "phrase").mapInArrow(run, "bit bigint"))


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Scalar]]:
    for batch in batches:
        for i in range(len(batch)):
            yield {name: batch[name][i] for name in batch.schema.names}


def _likely(relation: DataFrame, frequent: Broadcast, least: int) -> np.ndarray:
    """Mark the hashes that phrases with one word more have ``least`` times or more, in a bitmap."""
    def tally(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for row in _rows(batches):
            held.append(_adjacent(row, frequent.value)[-1])
            size += len(held[-1])
            if size >= HELD:
                yield _tally(held, least)
                held, size = [], 0
        if size:
            yield _tally(held, least)

    def add(tallies: pa.Table) -> pa.Table:
        # hash and count in one number, to sort both at once
        every = np.sort(np.concatenate([np.cumsum(_unpacked(steps, size), dtype=np.uint64) << np.uint64(32) | _unpacked(n, size)
                                        for size, steps, n in zip(tallies["size"].to_pylist(), tallies["hash"], tallies["n"])]))
        hashes, n = every >> np.uint64(32), (every & np.uint64(0xFFFFFFFF)).astype(np.int64)
        first = np.flatnonzero(np.concatenate([[True], hashes[1:] != hashes[:-1]]))
        bits = hashes[first][np.add.reduceat(n, first) >= least].astype(np.int64) + tallies["range"][0].as_py() * RANGE
        return pa.table({"bit": pa.array(bits % BITS, pa.int64())})

    return _bitmap(relation.mapInArrow(tally, TALLY).groupBy("range").applyInArrow(add, "bit bigint"))


def _count(relation: DataFrame) -> DataFrame:
    """Count the occurrences of every phrase (lang, phrase, n) over all blocks."""
    each = relation.select(F.explode(F.arrays_zip("lang", "phrase", "n")).alias("e"))
    return each.groupBy("e.lang", "e.phrase").agg(F.sum("e.n").alias("n"))


def frequent_phrases(docs: DataFrame, least: int = LEAST, longest: int = LONGEST) -> tuple[DataFrame, DataFrame]:
    """Phrases of up to ``longest`` words that occur ``least`` times or more in the texts of a language.

    Returns (lang, phrase, n, size) and the number of all words (lang, total).
    """
    spark = docs.sparkSession

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from words(batch["text"], batch["lang"])

    texts = docs.select("text", F.coalesce(F.col("lang").cast("string"), F.lit("und")).alias("lang"))
    relation = written(texts.mapInArrow(split, RELATION), "words", SMALL_PAGES)
    with _few_rows(spark):
        counts = written(_count(relation), "word-counts")
    total = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    found = [counts.where(F.col("n") >= least)]
    for size in range(2, longest + 1):
        frequent = spark.sparkContext.broadcast(_frequent(found[-1]))
        with _few_rows(spark):
            likely = spark.sparkContext.broadcast(_likely(relation, frequent, least))

            def extend(batches: Iterator[pa.RecordBatch], frequent=frequent, likely=likely) -> Iterator[pa.RecordBatch]:
                for row in _rows(batches):
                    yield from longer(row, frequent.value, likely.value)

            relation = relation.mapInArrow(extend, RELATION)
            if size < longest:
                relation = written(relation, f"phrases-{size}", SMALL_PAGES)
            found.append(written(_count(relation).where(F.col("n") >= least), f"frequent-{size}"))
    every = found[0].withColumn("size", F.lit(1))
    for size, phrases in enumerate(found[1:], 2):
        every = every.union(phrases.withColumn("size", F.lit(size)))
    return every, total


def collocations(docs: DataFrame, least: int = LEAST, longest: int = LONGEST, best: int = BEST) -> DataFrame:
    """The phrases of each language that stand out most from what their parts would give by chance.

    Returns lang, rank, phrase, a, l, r, n and score.  ``a`` counts the phrase,
    ``l`` and ``r`` its two parts where it is cut, and ``n`` all words of the
    language; score is 1000 * a * n / (l * r), rounded down, at the cut where
    that is smallest.  A phrase that never occurs outside a longer frequent one
    is left out.  Ties go to the more frequent phrase, then by byte order.

    A NULL ``lang`` counts as ``und``; NULL and empty texts have no words, and
    rows that repeat count each time.
    """
    phrases, total = frequent_phrases(docs, least, longest)
    phrases = written(phrases, "phrases")
    long = phrases.where("size > 1").withColumn("words", F.split("phrase", " "))
    part = lambda start, length: F.array_join(F.slice("words", start, length), " ")
    inner = long.where("size > 2").select("lang", F.col("n").alias("a"), "words", "size", F.explode(F.expr(
        "flatten(transform(sequence(2, size - 1), k -> transform(sequence(1, size - k + 1), s -> struct(s, k))))")).alias("at"))
    hidden = inner.select("lang", part(F.col("at.s"), F.col("at.k")).alias("phrase"), "a").distinct()
    rows = long.withColumnRenamed("n", "a").join(hidden, ["lang", "phrase", "a"], "left_anti")
    cut = F.col("cut")
    count = lambda name: phrases.select("lang", F.col("phrase").alias(f"{name}_part"), F.col("n").alias(name))
    cuts = (rows.withColumn("cut", F.explode(F.expr("sequence(1, size - 1)")))
            .select("lang", "phrase", "a", "cut", part(F.lit(1), cut).alias("l_part"), part(cut + 1, F.col("size") - cut).alias("r_part"))
            .join(count("l"), ["lang", "l_part"]).join(count("r"), ["lang", "r_part"])
            .join(total.withColumnRenamed("total", "n"), "lang"))
    # the products may need more than 64 bits
    exact = F.expr("(cast(a as decimal(18, 0)) * cast(1000 * n as decimal(19, 0))) div (cast(l as decimal(18, 0)) * cast(r as decimal(18, 0)))")
    lowest = (cuts.withColumn("score", exact).groupBy("lang", "phrase", "a")
              .agg(F.min(F.struct("score", "cut", "l", "r", "n")).alias("m")).select("lang", "phrase", "a", "m.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (lowest.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
