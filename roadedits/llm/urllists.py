"""URL filter lists as they stood when each page was fetched.

Lists change: a domain is added one day and removed another.  The dated entries
become intervals of validity, and every capture is judged by the entries that
were active at its own fetch time.  All of it is DataFrame work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def host(url: str) -> Column:
    """Host of a URL in lower case, without user, port and final dot; NULL if there is none."""
    found = F.regexp_extract(F.lower(F.trim(url)), r"^[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)
    return F.nullif(F.rtrim(found, F.lit(".")), F.lit(""))


def domains(name: str) -> Column:
    """A host and all domains above it: a.b.com, b.com, com."""
    return F.expr(f"""transform(sequence(1, size(split({name}, '[.]'))),
                      k -> array_join(slice(split({name}, '[.]'), k, size(split({name}, '[.]'))), '.'))""")


def validity(entries: DataFrame) -> DataFrame:
    """Intervals (list, domain, valid_from, valid_to) from ``entries`` (list, domain, action, since).

    ``action`` is add or remove.  An interval starts with an add and ends ahead
    of the next entry for that domain; the last one is open (valid_to NULL).
    At equal times an add beats a remove.  Rows with a NULL are left out.
    """
    states = (entries.where("list is not null and domain is not null and since is not null and action in ('add', 'remove')")
              .groupBy("list", F.lower("domain").alias("domain"), "since").agg(F.max(F.col("action") == "add").alias("listed")))
    following = F.lead("since").over(Window.partitionBy("list", "domain").orderBy("since"))
    return (states.withColumn("valid_to", following).where("listed")
            .select("list", "domain", F.col("since").alias("valid_from"), "valid_to"))


def judge_captures(captures: DataFrame, entries: DataFrame) -> DataFrame:
    """Judge every capture by the list entries active when it was fetched.

    ``captures`` has page_id, url and fetched.  An entry for a domain holds for
    all hosts below it.  Returns page_id, url, fetched, blocked, lists (those
    that name it, sorted) and domain, the most specific domain listed.
    Captures that are equal in all three columns give one row; those with an
    unreadable URL or no fetch time are not blocked.
    """
    hosts = (captures.select("page_id", "url", "fetched")
             .withColumn("host", host("url")).withColumn("domain", F.explode_outer(domains("host"))).drop("host"))
    active = (F.col("fetched") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched") < F.col("valid_to")))
    intervals = validity(entries).withColumnRenamed("domain", "listed")
    met = hosts.join(intervals, (F.col("domain") == F.col("listed")) & active, "left")
    return met.groupBy("page_id", "url", "fetched").agg(
        F.array_sort(F.collect_set("list")).alias("lists"), F.max_by("listed", F.length("listed")).alias("domain")).select(
        "page_id", "url", "fetched", (F.size("lists") > 0).alias("blocked"), "lists", "domain")
