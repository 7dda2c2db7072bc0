"""Benchmark passages in documents, found with a positional inverted index.

The index holds a posting (document, position) for every occurrence of a term.
A phrase occurs where the postings of its terms, each moved back by the term's
place in the phrase, meet.  Only the rarest terms of a phrase are looked up;
where their lists meet, the whole phrase is compared.  All of it is DataFrame
work, and all documents are indexed and searched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadedits.session import written

WINDOW = 10
# Rarest terms of each window that are looked up.
TERMS = 2
# Words by which the terms of a proximity match may be out of place.
SLACK = 5
# What lies between words: ASCII characters other than digits and lower-case letters.
BETWEEN = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
# Characters of benchmark terms that are sent to every task; a larger benchmark is joined by shuffle.
SENT_CHARACTERS = 64_000_000


def exact_words(text: str) -> Column:
    """Words of a text, A-Z in lower case; the first and the last entry may be empty."""
    return F.split(F.translate(text, UPPER, LOWER), BETWEEN)


def loose_words(text: str) -> Column:
    """As :func:`exact_words`, but with all letters in lower case, which is faster and keeps equal words equal.

    A capital sigma becomes one of two letters, depending on what follows the word; both are made one.
    """
    return F.split(F.replace(F.lower(text), F.lit("ς"), F.lit("σ")), BETWEEN)


def count_words(words: str) -> Column:
    """Entries of a word array without the empty ones at its ends."""
    return F.greatest(F.lit(0), F.expr(f"size({words}) - int({words}[0] = '') - int({words}[size({words}) - 1] = '')"))


def _filled(words: Column) -> Column:
    return F.filter(words, lambda w: w != "")


def benchmark_items(benchmark: DataFrame) -> DataFrame:
    """Distinct items (item, item_id, words, loose) that have a word; ``item`` is a key for id and text."""
    return (benchmark.where("item_id is not null").select(F.col("item_id").cast("string").alias("item_id"), "text").distinct()
            .select(F.xxhash64("item_id", "text").alias("item"), "item_id", _filled(exact_words("text")).alias("words"),
                    _filled(loose_words("text")).alias("loose")).where(F.size("words") > 0))


def _sent(small: DataFrame, characters: int) -> DataFrame:
    return F.broadcast(small) if characters <= SENT_CHARACTERS else small


def postings(docs: DataFrame, terms: DataFrame) -> DataFrame:
    """The part (doc_id, at, term) of the positional index of ``docs`` that belongs to ``terms``."""
    every = docs.select("doc_id", F.posexplode(loose_words("text")).alias("at", "term"))
    return every.join(terms, "term")


def rarest_terms(items: DataFrame, counts: DataFrame, window: int = WINDOW, terms: int = TERMS) -> DataFrame:
    """The places (item, place, term, needed) of the rarest terms of every window of every item.

    Terms without a count don't occur in the documents; they are the rarest.
    ``needed`` is how many places of an item a match must have at least.
    """
    places = items.select("item", F.size("loose").alias("words"), F.posexplode("loose").alias("place", "term"))
    places = places.join(counts, "term", "left").fillna(0, ["n"])
    each = places.withColumn("start", F.explode(F.expr(
        f"sequence(greatest(0, place - {window - 1}), greatest(0, least(place, words - {window})))")))
    ranked = each.groupBy("item", "start").agg(
        F.slice(F.array_sort(F.collect_list(F.struct("n", "place", "term"))), 1, terms).alias("rarest"))
    return ranked.select("item", F.size("rarest").alias("needed"), F.explode("rarest").alias("r")).groupBy(
        "item", F.col("r.place").alias("place"), F.col("r.term").alias("term")).agg(F.min("needed").alias("needed"))


def _matches(here: Column, item: Column, window: int) -> Column:
    """The windows (item_id, at, length) of an item that stand in the words ``here``, moved by one of its shifts."""
    words, length = item["words"], F.least(F.lit(window), F.size(item["words"]))

    def at(shift: Column) -> Column:
        equal = lambda k: F.coalesce(F.get(here, (shift + k).cast("int")) == F.get(words, k), F.lit(False))
        starts = F.filter(F.sequence(F.lit(0), F.size(words) - length), lambda s: F.forall(F.sequence(s, s + length - 1), equal))
        return F.transform(starts, lambda s: F.struct(item["item_id"].alias("item_id"), (shift + s).alias("at"), length.alias("length")))

    return F.flatten(F.transform(item["shifts"], at))


def search(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW, slack: int = SLACK) -> tuple[DataFrame, DataFrame]:
    """Find benchmark phrases in documents.

    Returns two tables.  Exact matches (doc_id, item_id, at, length): a window
    of consecutive item words, or a whole shorter item, stands at word ``at`` of
    the document.  Proximity matches (doc_id, item_id): at least half of the
    looked-up terms of an item occur in order, out of place by no more than
    about ``slack`` words; exact matches are mostly among them.
    """
    items = written(benchmark_items(benchmark), "items")
    characters = items.select(F.sum(F.length(F.array_join("loose", " ")))).first()[0] or 0
    terms = items.select(F.explode("loose").alias("term")).distinct()
    counts = postings(docs, _sent(terms, characters)).groupBy("term").agg(F.count("*").alias("n"))
    lookup = written(rarest_terms(items, counts, window), "terms")
    found = postings(docs, _sent(lookup.select("term").distinct(), characters))
    aligned = written(found.join(_sent(lookup, characters), "term")
                      .select("doc_id", "item", "place", "needed", (F.col("at") - F.col("place")).alias("shift"))
                      .distinct(), "postings")

    meeting = aligned.groupBy("doc_id", "item", "shift").agg(F.count("*").alias("n"), F.min("needed").alias("needed")).where("n >= needed")
    shifts = (meeting.groupBy("doc_id", "item").agg(F.collect_list("shift").alias("shifts"))
              .join(_sent(items.select("item", "item_id", "words"), characters), "item")
              .groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "words", "shifts")).alias("found")))
    beside = docs.select("doc_id", "text").join(shifts, "doc_id")
    # the text is split once for all that may stand in it
    matches = F.transform(F.array(exact_words("text")), lambda here: F.flatten(F.transform("found", lambda item: _matches(here, item, window))))[0]
    exact = beside.select("doc_id", F.explode(matches).alias("m")).select("doc_id", "m.*")

    wanted = lookup.groupBy("item").agg(F.count("*").alias("wanted"))
    width = slack + 1
    near = (aligned.withColumn("range", F.explode(F.array(F.floor(F.col("shift") / width), F.floor(F.col("shift") / width) + 1)))
            .groupBy("doc_id", "item", "range").agg(F.count_distinct("place").alias("n"))
            .join(_sent(wanted, characters), "item").where("2 * n >= wanted")
            .join(_sent(items.select("item", "item_id"), characters), "item").select("doc_id", "item_id").distinct())
    return exact, near


def contamination(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Say for each document how much of it are benchmark passages.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text.  Returns
    doc_id, n_words, n_hit (words inside a matching window), n_items, items_sha256
    (of the matching item_ids, sorted as strings and joined by commas),
    contaminated and n_near_items.  Texts that are NULL have no words; items
    without an item_id or a word match nothing.  Rows that repeat a doc_id share
    what is found in any of them.
    """
    exact, near = search(docs, benchmark, window)
    exact = written(exact, "matches")
    hits = (exact.select("doc_id", F.explode(F.expr("sequence(at, at + length - 1)")).alias("at")).distinct()
            .groupBy("doc_id").agg(F.count("*").alias("n_hit")))
    found = exact.groupBy("doc_id").agg(F.array_sort(F.collect_set("item_id")).alias("items"))
    close = near.groupBy("doc_id").agg(F.count("*").alias("n_near_items"))
    whole = docs.select("doc_id", loose_words("text").alias("words")).select(
        "doc_id", F.coalesce(count_words("words"), F.lit(0)).cast("long").alias("n_words"))
    return (whole.join(hits.join(found, "doc_id").join(close, "doc_id", "full"), "doc_id", "left")
            .select("doc_id", "n_words", F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
                    F.coalesce(F.size("items"), F.lit(0)).cast("long").alias("n_items"),
                    F.sha2(F.coalesce(F.array_join("items", ","), F.lit("")), 256).alias("items_sha256"),
                    F.col("n_hit").isNotNull().alias("contaminated"), F.coalesce("n_near_items", F.lit(0)).alias("n_near_items")))
