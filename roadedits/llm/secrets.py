"""Secrets in documents, with the parts of one credential linked to each other.

Some strings give themselves away: an assignment to a password, an access key
identifier, a long hexadecimal string.  Others are weak candidates that only
mean something together: a 40-character key next to an access identifier, or a
network address next to a secret.  An interval join finds such neighbours; weak
candidates without one are not reported.  All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from roadedits.session import written

# Kinds in the order in which spans that start together are listed: (kind, pattern, group, least length of it).
STRONG = [
    ("assign", r"(?i)(password|passwd|secret|token|api_?key)[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    ("access", r"AKIA[A-Z0-9]{12,}", 0, 16),
    ("hex", r"[0-9a-f]{32,}", 0, 32),
]
WEAK = [
    ("key", r"(?<![A-Za-z0-9/+=])(?=[A-Za-z0-9/+=]{0,39}[0-9])(?=[A-Za-z0-9/+=]{0,39}[A-Z])[A-Za-z0-9/+=]{40}(?![A-Za-z0-9/+=])", 0, 40),
    ("endpoint", r"(?<![0-9.])[0-9]{1,3}(?:\.[0-9]{1,3}){3}(?::[0-9]{2,5})?(?![0-9.])|https?://[A-Za-z0-9.-]+(?::[0-9]{2,5})?", 0, 7),
]
KINDS = [kind for kind, *_ in STRONG + WEAK]
# The kinds next to which a weak candidate counts.
COMPLEMENTS = [("key", "access"), ("endpoint", "access"), ("endpoint", "assign"), ("endpoint", "hex")]
# Characters between the starts of two parts of one credential, at most.
SCOPE = 200
MARK = "\x01"


def spans(docs: DataFrame) -> DataFrame:
    """Every match (doc, kind, start, end) in ``docs`` (doc, text); positions in characters, end exclusive.

    Matches of a kind don't overlap; the leftmost comes first.  Texts are cut at
    their matches, and the lengths of the parts add up to the positions.
    """
    # the mark takes the place of the same character in the text, which no pattern matches
    text = F.translate("text", MARK, "\x02")
    cut = [F.when(F.col("text").rlike(pattern), F.split(F.regexp_replace(text, pattern, f"{MARK}$0{MARK}"), MARK))
           for _, pattern, _, _ in STRONG + WEAK]
    some = docs.select("doc", F.explode(F.array(*[F.struct(F.lit(kind).alias("kind"), parts.alias("parts"))
                                                  for (kind, *_), parts in zip(STRONG + WEAK, cut)])).alias("s"))
    parts = (some.where("s.parts is not null").select("doc", "s.kind", F.posexplode("s.parts").alias("i", "part"))
             .withColumn("size", F.length("part")))
    enough = F.lit(False)
    for kind, pattern, group, least in STRONG + WEAK:
        enough |= (F.col("kind") == kind) & (F.length(F.regexp_extract("part", pattern, group)) >= least)
    slim = parts.select("doc", "kind", "i", "size", ((F.col("i") % 2 == 1) & enough).alias("match"))
    slim = slim.dropDuplicates(["doc", "kind", "i"])  # of repeated rows
    before = Window.partitionBy("doc", "kind").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    return (slim.withColumn("start", F.coalesce(F.sum("size").over(before), F.lit(0))).where("match")
            .select("doc", "kind", "start", (F.col("start") + F.col("size")).alias("end")))


def linked(found: DataFrame, scope: int = SCOPE) -> DataFrame:
    """The weak candidates of ``found`` that stand within ``scope`` characters of a complementary part."""
    pairs = F.lit(False)
    for weak, other in COMPLEMENTS:
        pairs |= (F.col("kind") == weak) & (F.col("other") == other)
    cell = F.floor(F.col("start") / scope)
    weak = found.where(F.col("kind").isin([kind for kind, *_ in WEAK])).withColumn(
        "cell", F.explode(F.array(cell - 1, cell, cell + 1)))
    strong = found.where(F.col("kind").isin([kind for kind, *_ in STRONG])).select(
        "doc", cell.alias("cell"), F.col("kind").alias("other"), F.col("start").alias("there")).distinct()
    near = pairs & (F.abs(F.col("start") - F.col("there")) <= scope)
    return weak.join(strong, ["doc", "cell"]).where(near).select("doc", "kind", "start", "end").distinct()


def _keyed(docs: DataFrame) -> DataFrame:
    """Add ``doc``, which tells apart rows that share a doc_id but not their text."""
    return docs.withColumn("doc", F.struct("doc_id", F.xxhash64("text").alias("text")))


def secret_spans(keyed: DataFrame) -> DataFrame:
    """All spans to report (doc, spans) of texts that have any, ordered by start, then kind."""
    found = written(spans(keyed.select("doc", "text")), "spans")
    rank = F.array_position(F.array(*map(F.lit, KINDS)), F.col("kind"))
    return found.where(F.col("kind").isin([kind for kind, *_ in STRONG])).union(linked(found)).groupBy("doc").agg(
        F.array_sort(F.collect_set(F.struct("start", rank.alias("rank"), "kind", "end"))).alias("spans"))


def find_secrets(docs: DataFrame) -> DataFrame:
    """List the secrets of every document.

    ``docs`` has doc_id and text.  Returns doc_id, n_assign, n_access, n_hex,
    base_sha256 (of the strong spans) and spans (all spans); a span is
    kind:start:end, and spans are ordered by start, then kind, and joined by
    commas.  NULL and empty texts have none.  Every row gives a row; those that
    share a doc_id but not their text are searched apart.
    """
    keyed = _keyed(docs.select("doc_id", "text"))

    def joined(spans_of: str):
        return F.array_join(F.transform(spans_of, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    whole = (keyed.select("doc_id", "doc").join(secret_spans(keyed), "doc", "left")
             .withColumn("spans", F.expr("coalesce(spans, array())"))
             .withColumn("strong", F.expr(f"filter(spans, s -> s.rank <= {len(STRONG)})")))
    counts = [F.expr(f"cast(size(filter(spans, s -> s.kind = '{kind}')) as bigint)").alias(f"n_{kind}") for kind, *_ in STRONG]
    return whole.select("doc_id", *counts, F.sha2(joined("strong"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def redact(docs: DataFrame, instead: str = "[SECRET]") -> DataFrame:
    """Put ``instead`` in place of every secret in the column text; rows and columns stay as they are otherwise.

    Spans that overlap are replaced as one.  Only texts with a strong match can
    have any, so the others, nearly all, are passed on without a shuffle.
    """
    some = F.lit(False)
    for _, pattern, _, _ in STRONG:
        some |= F.coalesce(F.col("text").rlike(pattern), F.lit(False))
    suspects = docs.where(some)
    found = secret_spans(_keyed(suspects.select("doc_id", "text"))).select(
        F.col("doc.doc_id").alias("_id"), F.col("doc.text").alias("_hash"), F.col("spans").alias("_spans"))
    cut = F.expr(f"""aggregate(_spans, named_struct('at', 0L, 'out', ''), (a, s) -> named_struct(
        'at', greatest(a.at, s.end),
        'out', if(s.start < a.at, a.out, a.out || substring(text, int(a.at + 1), int(s.start - a.at)) || '{instead}')),
        a -> a.out || substring(text, int(a.at + 1)))""")
    clean = (suspects.join(found, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left")
             .withColumn("text", F.when(F.col("_spans").isNull(), F.col("text")).otherwise(cut)).select(docs.columns))
    return docs.where(~some).union(clean)
