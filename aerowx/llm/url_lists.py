"""URL filtering against dated lists.

Lists of unwanted sites change over time, so a capture is judged by the
entries that were active when it was fetched.  Dated additions and removals
become validity intervals, and an as-of join finds for every capture and list
the interval that holds its fetch time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerowx.llm.common import stored


def url_host(url: Column) -> Column:
    """Host of a URL in lower case, without user, port and closing dot; NULL where there is none."""
    host = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?(\[[^\]/?#]*\]|[^/?#:]*)", 1)
    return F.nullif(F.lower(F.regexp_replace(host, r"\.$", "")), F.lit(""))


def url_keys(url: Column) -> Column:
    """Everything a list may name a URL by: its host, each parent domain, and the host with each leading path.

    ``http://a.b.org/x/y?q`` has the keys ``a.b.org``, ``b.org``, ``org``,
    ``a.b.org/x`` and ``a.b.org/x/y``.
    """
    host = url_host(url)
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)),
                          lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    path = F.regexp_extract(F.trim(url), r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//[^/?#]*/([^?#]*)", 1)
    steps = F.filter(F.split(path, "/"), lambda s: s != "")
    paths = F.when(F.size(steps) > 0, F.transform(
        F.sequence(F.lit(1), F.size(steps)),
        lambda i: F.concat(host, F.lit("/"), F.array_join(F.slice(steps, 1, i), "/")))).otherwise(F.array())
    return F.when(host.isNotNull(), F.array_distinct(F.concat(domains, paths))).otherwise(F.array())


def validity_intervals(entries: DataFrame) -> DataFrame:
    """Turns dated entries into intervals: ``list``, ``pattern``, ``valid_from``, ``valid_to`` (exclusive, NULL: open).

    ``entries`` has ``list``, ``pattern``, ``dated`` and ``listed`` (true: added
    on that date, false: removed).  Of several entries of one list and pattern
    with the same date, a removal counts.  Entries with a NULL are ignored, and
    so are repeated ones.  Neighbouring intervals without a gap are one.
    Slashes at the end of a pattern or next to another slash do not count.
    """
    host = F.substring_index("pattern", "/", 1)
    pattern = F.concat(F.lower(host), F.substr("pattern", F.length(host) + 1))  # paths keep their case
    pattern = F.regexp_replace(pattern, r"/+(?=/|\z)", "")  # no empty path steps, as in url_keys
    dated = entries.select("list", pattern.alias("pattern"), "dated", "listed").dropna()
    dated = dated.groupBy("list", "pattern", "dated").agg(F.min("listed").alias("listed"))
    by = Window.partitionBy("list", "pattern").orderBy("dated")
    changes = dated.withColumn("before", F.lag("listed", 1, False).over(by)).where("listed != before")
    return changes.withColumn("valid_to", F.lead("dated").over(by)).where("listed").select(
        "list", "pattern", F.col("dated").alias("valid_from"), "valid_to")


def listed_captures(captures: DataFrame, entries: DataFrame, url: str = "url", fetched: str = "fetched",
                    key: str = "page_id") -> DataFrame:
    """Evaluates every capture against the entries active at its fetch time.

    Returns one row per row of ``captures``: ``key``, ``host``, ``fetched``,
    ``blocked`` and ``matches``, the sorted ``list: pattern`` texts that were
    active.  An entry is active from its date on, up to but not including the
    date of its removal.

    Captures of the same address and time are looked up once, and only their
    distinct keys are joined with the intervals, so a host that holds a third
    of all captures is no heavier than others.  A capture with a NULL or
    malformed URL, or without a fetch time, is not blocked.  Empty captures
    give no rows, and without entries nothing is blocked.  Other columns are
    ignored.
    """
    rows = captures.select(F.col(key).alias("key"), F.col(fetched).alias("fetched"), url_host(F.col(url)).alias("host"),
                           url_keys(F.col(url)).alias("keys"))
    rows = stored(rows, "captures")
    asked = rows.select(F.explode("keys").alias("pattern"), "fetched").where("fetched is not null").distinct()
    spans = validity_intervals(entries)
    active = asked.join(spans, "pattern").where(
        (F.col("fetched") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("fetched") < F.col("valid_to"))))
    found = active.groupBy("pattern", "fetched").agg(
        F.collect_set(F.concat("list", F.lit(": "), "pattern")).alias("found"))
    # Whole addresses are matched once, however many captures they have.
    addresses = rows.select("keys", "fetched").distinct()
    matches = addresses.select("keys", "fetched", F.explode("keys").alias("pattern")).join(
        found, ["pattern", "fetched"]).groupBy("keys", "fetched").agg(
        F.array_sort(F.flatten(F.collect_list("found"))).alias("matches"))
    return rows.join(matches, ["keys", "fetched"], "left").select(
        F.col("key").alias(key), "host", F.col("fetched").alias(fetched), F.col("matches").isNotNull().alias("blocked"),
        F.coalesce("matches", F.array().cast("array<string>")).alias("matches"))
