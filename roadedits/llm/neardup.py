"""Near-duplicate documents by ProbMinHash, banding and exact verification.

A document is the weighted set of its five-word shingles.  ProbMinHash (Ertl,
2020) lets every shingle send arrivals of a Poisson process, faster for heavier
shingles, to random registers; a register keeps the shingle that came first.
Two documents agree in a register with the probability that is their
probability Jaccard similarity.  Arrivals later than a document's slowest
register can't matter, so the process ends early.

Registers are grouped into bands.  Documents that agree in a whole band share a
bucket and are compared there, by their exact shingle sets.  Only pairs whose
documents are known to be in one class already are left out.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadedits.llm.components import components
from roadedits.llm.textblocks import BASE, WORD_BYTES, blocks, lower_ascii, mix, runs, span_hashes, windows
from roadedits.session import written

WORDS = 5
SIMILARITY = 0.8
BANDS, ROWS = 32, 6
# A bucket of at most so many different texts is compared by a join where pivots leave it open, a larger one in blocks.
SMALL_BUCKET = 32
# Texts and shingles of a block, about; a task holds two blocks.
BLOCK_TEXTS, BLOCK_SHINGLES = 4096, 1 << 20
# Texts whose counts with all others are held at once; it has no influence on the result.
TILE = 512
# Arrivals drawn at once; it has no influence on the result.
DRAWS = 1 << 16
# Bits of the bitmap that tells which rows a join can need, and of each part of it, as Spark aggregates them.
BITS, PART_BITS = 1 << 26, 1 << 15


def shingles(data: np.ndarray, offsets: np.ndarray, words: int = WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct shingle hashes of each text: (hash, text number, count), ordered by text.

    Words are runs of letters, digits and non-ASCII characters, A-Z in lower
    case.  A text with fewer words than a shingle has one shingle of them all.
    """
    starts, ends, owner = runs(data, offsets, WORD_BYTES)
    values = span_hashes(lower_ascii(data), starts, ends)
    found, first = windows(values, owner, words)
    text = owner[first]
    counts = np.bincount(owner, minlength=len(offsets) - 1)
    for width in range(1, words):
        few, at = windows(values, owner, width)
        short = counts[owner[at]] == width
        found, text = np.concatenate([found, few[short]]), np.concatenate([text, owner[at[short]]])
    order = np.lexsort((found, text))
    found, text = found[order], text[order]
    new = np.ones(len(found), bool)
    new[1:] = (found[1:] != found[:-1]) | (text[1:] != text[:-1])
    at = np.flatnonzero(new)
    return found[at], text[at], np.diff(np.append(at, len(found)))


def probability_minhash(element: np.ndarray, owner: np.ndarray, weight: np.ndarray, texts: int,
                        registers: int) -> np.ndarray:
    """The element that reaches each register first, as an array (texts, registers).

    Arrival k of an element depends on nothing but the element, its weight and
    k.  An element stops when its last arrival is later than every register of
    its text.  Texts without elements keep zeros.
    """
    earliest = np.full(texts * registers, np.inf)
    winner = np.zeros(texts * registers, np.uint64)
    clock = np.zeros(len(element))
    live, drawn = np.arange(len(element)), 0
    while len(live):
        step = int(np.clip(DRAWS // len(live), 1, 2 * registers))
        turn = mix(np.arange(drawn + 1, drawn + step + 1, dtype=np.uint64) * np.uint64(BASE))
        random = mix(element[live, None] ^ turn)
        wait = -np.log1p((random >> np.uint64(11)) * -(2.0 ** -53)) / weight[live, None]
        wait[:, 0] += clock[live]
        time = np.cumsum(wait, axis=1)
        slot = owner[live, None] * registers + (mix(random + np.uint64(BASE)) % np.uint64(registers)).astype(np.int64)
        np.minimum.at(earliest, slot.ravel(), time.ravel())
        first = earliest[slot] == time
        winner[slot[first]] = np.broadcast_to(element[live, None], slot.shape)[first]
        clock[live] = time[:, -1]
        drawn += step
        live = live[clock[live] < earliest.reshape(texts, registers).max(1)[owner[live]]]
    return winner.reshape(texts, registers)


def band_keys(element: np.ndarray, owner: np.ndarray, count: np.ndarray, texts: int, bands: int = BANDS,
              rows: int = ROWS) -> np.ndarray:
    """Bucket keys (texts, bands).  A shingle weighs 1 + ln(count), so that repeats add little."""
    winner = probability_minhash(element, owner, 1 + np.log(count), texts, bands * rows).reshape(texts, bands, rows)
    key = np.broadcast_to(np.arange(bands, dtype=np.uint64), (texts, bands)).copy()
    for k in range(rows):
        key = mix(key * np.uint64(BASE) + winner[:, :, k])
    return key.view(np.int64)


def _lists(values: np.ndarray, lengths: np.ndarray, kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([[0], np.cumsum(lengths)]).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(values, kind))


def _sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in blocks(batch["text"]):
            element, owner, count = shingles(data, offsets)
            n = last - first
            some = np.bincount(owner, minlength=n) > 0
            keys = band_keys(element, owner, count, n)[some]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:last], batch["digest"][first:last],
                 _lists(keys.ravel(), some * BANDS, pa.int64())], ["doc_id", "digest", "bands"])


def _shingle_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, last, data, offsets in blocks(batch["text"]):
            element, owner, _ = shingles(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"][first:last],
                 _lists(element.view(np.int64), np.bincount(owner, minlength=last - first), pa.int64())],
                ["doc_id", "shingles"])


def _narrowed(rows: DataFrame, column: str, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose ``column`` has a value of ``wanted``, and a few others, so that a join with it shuffles less.

    Every task gets the hashes of the wanted values as a bitmap of fixed size.
    """
    place = F.pmod(F.xxhash64(F.col(column).cast("bigint")), F.lit(BITS))
    part, bit = F.floor(place / PART_BITS).alias("_part"), (place % PART_BITS).alias("_bit")
    # dealt out first, so that a part of the bitmap is made once and not by every task
    bitmap = (wanted.select(part, bit).repartition("_part").groupBy("_part")
              .agg(F.bitmap_construct_agg("_bit").alias("_bits")))
    byte = "int(conv(hex(substring(_bits, int(_bit div 8) + 1, 1)), 16, 10))"
    return (rows.select("*", part, bit).join(F.broadcast(bitmap), "_part")
            .where(f"getbit({byte}, int(_bit % 8)) = 1").select(rows.columns))


def _verified(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least the Jaccard similarity."""
    common = F.size(F.array_intersect("sa", "sb"))
    return (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("shingles").alias("sa")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("shingles").alias("sb")), "b")
            .where(common >= F.lit(similarity) * (F.size("sa") + F.size("sb") - common)).select("a", "b"))


def _shared(keys: DataFrame) -> DataFrame:
    """The rows (key, ...) of buckets with more than one text."""
    # written, so that the join deals out its rows anew and can split a bucket that very many texts share
    several = written(keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key"), "shared")
    return _narrowed(keys, "key", several).join(several, "key")


def _pivot_pairs(keys: DataFrame) -> DataFrame:
    """Pair every text with one pivot of each of its buckets: the text with most copies, then the smallest id."""
    pivots = (keys.groupBy("key").agg(F.max(F.struct("copies", (-F.col("doc_id")).alias("id"))).alias("p"))
              .select("key", (-F.col("p.id")).alias("pivot")))
    return (keys.join(pivots, "key").where("doc_id <> pivot")
            .select(F.col("doc_id").alias("a"), F.col("pivot").alias("b")).distinct())


def _open_buckets(keys: DataFrame, roots: DataFrame) -> DataFrame:
    """The rows (key, doc_id, root, n) of buckets whose ``n`` texts are still in several classes."""
    rooted = (keys.join(roots.withColumnRenamed("node", "doc_id"), "doc_id", "left")
              .select("key", "doc_id", F.coalesce("root", "doc_id").alias("root")))
    sizes = rooted.groupBy("key").agg(F.count("*").alias("n"), F.min("root").alias("x"), F.max("root").alias("y"))
    return rooted.join(sizes.where("x < y").select("key", "n"), "key")


def _all_pairs(rows: DataFrame) -> DataFrame:
    """Pair the texts of each bucket with each other where their classes differ."""
    other = rows.select("key", F.col("doc_id").alias("other"), F.col("root").alias("other_root"))
    return (rows.join(other, "key").where("root < other_root")
            .select(F.col("doc_id").alias("a"), F.col("other").alias("b")).distinct())


def similar_texts(element: np.ndarray, owner: np.ndarray, texts: int, similarity: float) -> np.ndarray:
    """Which texts have at least the Jaccard similarity, as an array (texts, texts) of flags.

    ``element`` and ``owner`` list the distinct shingles of each text.  All
    pairs are counted: common shingles by a matrix product, others through the
    list of texts that have them.
    """
    size = np.bincount(owner, minlength=texts)
    _, column, spread = np.unique(element, return_inverse=True, return_counts=True)
    common = spread > max(1, texts // 16)
    dense = np.zeros((texts, int(common.sum())), np.float32)
    here = common[column]
    dense[owner[here], (np.cumsum(common) - 1)[column[here]]] = 1
    rare = np.flatnonzero(~here & (spread[column] > 1))
    listed = rare[np.argsort(column[rare], kind="stable")]
    start = np.searchsorted(column[listed], column[rare])
    rare, length, holders = owner[rare], spread[column[rare]], owner[listed]

    similar = np.zeros((texts, texts), bool)
    for first in range(0, texts, TILE):
        last = min(first + TILE, texts)
        both = (dense[first:last] @ dense.T).astype(np.int64)
        mine = np.flatnonzero((rare >= first) & (rare < last))
        for part in np.split(mine, np.flatnonzero(np.diff(np.cumsum(length[mine]) // (1 << 22))) + 1):
            n = length[part]
            at = np.arange(n.sum()) + np.repeat(start[part] - np.cumsum(n) + n, n)
            np.add.at(both.reshape(-1), np.repeat(rare[part] - first, n) * texts + holders[at], 1)
        similar[first:last] = both >= similarity * (size[first:last, None] + size - both)
    return similar


def _linked(similar: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links (text, text) that join the same texts as all flags of ``similar`` do, one for each text at most."""
    np.fill_diagonal(similar, False)
    waiting = similar.any(1)
    left, right = [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for text in np.flatnonzero(waiting):
        reached = np.array([text]) if waiting[text] else np.zeros(0, np.int64)
        waiting[text] = False
        while len(reached):
            reached = np.flatnonzero(similar[reached].any(0) & waiting)
            waiting[reached] = False
            left.append(np.full(len(reached), text))
            right.append(reached)
    return np.concatenate(left), np.concatenate(right)


def _block_links(rows: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """Links (a, b) that join all similar texts of each bucket, however large it is.

    The texts of a bucket are dealt into blocks, and each two blocks are
    compared in a group of their own, so no task holds a whole large bucket.
    """
    def compare(group: pa.Table) -> pa.Table:
        ids, lists = group["doc_id"].to_numpy(), group["shingles"].combine_chunks()
        owner = np.repeat(np.arange(len(ids)), lists.value_lengths().to_numpy())
        a, b = _linked(similar_texts(lists.flatten().to_numpy(), owner, len(ids), similarity))
        return pa.table({"a": ids[a], "b": ids[b]})

    sizes = sets.select("doc_id", F.size("shingles").alias("size"))
    counts = written(rows.join(sizes, "doc_id").groupBy("key").agg(F.ceil(F.greatest(
        F.count("*") / BLOCK_TEXTS, F.sum("size") / BLOCK_SHINGLES)).cast("int").alias("blocks")), "blocks")
    dealt = (rows.select("key", "doc_id").join(_narrowed(sets, "doc_id", rows), "doc_id").join(counts, "key")
             .withColumn("own", F.expr("int(pmod(xxhash64(doc_id), blocks))"))
             .withColumn("other", F.explode(F.expr("if(blocks = 1, array(0), array_remove(sequence(0, blocks - 1), own))"))))
    return (dealt.select("key", F.least("own", "other").alias("x"), F.greatest("own", "other").alias("y"), "doc_id", "shingles")
            .groupBy("key", "x", "y").applyInArrow(compare, "a bigint, b bigint"))


def near_duplicate_classes(docs: DataFrame, similarity: float = SIMILARITY) -> DataFrame:
    """Group documents whose five-word shingle sets have a Jaccard similarity of 0.8 or more.

    ``docs`` has doc_id (an integer) and text; other columns are ignored.
    Returns a row for each distinct doc_id with class_id, the smallest doc_id
    that links of such pairs lead to.  Documents without a word (NULL and empty
    texts too) are alone in their class, rows with a NULL doc_id are left out,
    and a doc_id that several rows share gets the smallest class of its texts.
    """
    docs = docs.select("doc_id", "text").where("doc_id is not null")
    sketches = written(docs.withColumn("digest", F.md5(F.encode("text", "UTF-8")))
                       .mapInArrow(_sketch, "doc_id bigint, digest string, bands array<bigint>"), "sketches")
    texts = written(sketches.where(F.size("bands") > 0).groupBy("digest")
                    .agg(F.min("doc_id").alias("doc_id"), F.count("*").alias("copies"), F.first("bands").alias("bands")), "texts")
    keys = written(_shared(texts.select("doc_id", "copies", F.explode("bands").alias("key"))), "buckets")

    stars = written(_pivot_pairs(keys), "pairs")
    wanted = stars.select("a").union(stars.select("b")).distinct().withColumnRenamed("a", "doc_id")
    # always by shuffle: the candidates grow with the documents; no semi-join, which Spark would put before the narrowing
    sets = written(_narrowed(docs, "doc_id", wanted).join(wanted.hint("merge"), "doc_id")
                   .mapInArrow(_shingle_sets, "doc_id bigint, shingles array<bigint>"), "shingles")
    links = written(_verified(stars, sets, similarity), "links")
    still_open = written(_open_buckets(keys, components(links)), "buckets")
    few = still_open.where(F.col("n") <= SMALL_BUCKET)
    small = _verified(_all_pairs(few), _narrowed(sets, "doc_id", few), similarity)
    large = _block_links(still_open.where(F.col("n") > SMALL_BUCKET), sets, similarity)
    roots = components(links.union(written(small, "links")).union(written(large, "links")))

    first = (sketches.select("doc_id", "digest").join(texts.select("digest", F.col("doc_id").alias("first")), "digest", "left")
             .withColumn("first", F.coalesce("first", "doc_id")))
    return (first.join(roots, F.col("first") == F.col("node"), "left")
            .groupBy("doc_id").agg(F.min(F.coalesce("root", "first")).alias("class_id")))
