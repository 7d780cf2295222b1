"""Judge captured pages by the block-list entries that were active when they were fetched.

Lists come as dated events: an entry is added or removed.  Events become validity
intervals, and an as-of join finds for every capture the intervals that cover its
fetch time among the entries for its host, its parent domains and its path.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def validity_intervals(events: DataFrame) -> DataFrame:
    """Intervals (list_name, entry, valid_from, valid_until) from ``events (list_name, entry, action, changed_at)``.

    ``action`` is ``added`` or ``removed``.  An interval lasts until the next event of its
    entry, end exclusive, or without end (null); adding an entry again starts a new
    interval at once.  Of events at the same instant ``removed`` counts last.  Events with
    a null entry or time, or another action, are skipped.
    """
    known = events.filter("entry IS NOT NULL AND changed_at IS NOT NULL AND action IN ('added', 'removed')")
    following = Window.partitionBy("list_name", "entry").orderBy("changed_at", "action")
    return (
        known.select("list_name", _plain(F.col("entry")).alias("entry"), "action", "changed_at")
        .withColumn("valid_until", F.lead("changed_at").over(following))
        .filter("action = 'added' AND (valid_until IS NULL OR valid_until > changed_at)")
        .select("list_name", "entry", F.col("changed_at").alias("valid_from"), "valid_until")
    )


def _plain(url: Column) -> Column:
    """Host and path: no scheme, user, port, query, fragment or last slash, and the host in lower case."""
    bare = F.regexp_replace(F.trim(url), r"^[A-Za-z][A-Za-z0-9+.-]*://", "")
    bare = F.regexp_replace(bare, r"[?#].*$", "")
    host = F.lower(F.regexp_extract(bare, r"^(?:[^/@]*@)?([^/:]*?)\.?(?::\d*)?(?:/|$)", 1))
    return F.regexp_replace(F.concat(host, F.regexp_extract(bare, r"(/.*)$", 1)), r"/+$", "")


def _entries_for(place: Column) -> Column:
    """All entries that cover a plain URL: its host, each parent domain of two labels or more, each path prefix."""
    parts = F.split(place, "/")
    labels = F.split(parts[0], r"\.")
    count, depth = F.size(labels), F.size(parts)
    domains = F.transform(F.sequence(F.lit(1), F.greatest(count - 1, F.lit(1))), lambda i: F.array_join(F.slice(labels, i, count), "."))
    paths = F.transform(F.sequence(F.lit(1), depth), lambda i: F.array_join(F.slice(parts, F.lit(1), i), "/"))
    return F.array_distinct(F.concat(domains, paths))


def judge_captures(captures: DataFrame, events: DataFrame) -> DataFrame:
    """Add blocked and blocked_by to ``captures (url, fetched_at, ...)``.

    ``blocked_by`` lists the active entries as ``list_name:entry``, sorted.  A capture
    without a URL or fetch time is not blocked.  Every row stays, repeated ones too.
    """
    # The verdict depends on these two columns alone, so equal captures are judged once.
    visits = captures.select(F.col("url").alias("_url"), F.col("fetched_at").alias("_at")).dropna().distinct()
    asked = visits.withColumn("entry", F.explode(_entries_for(_plain(F.col("_url")))))
    intervals = validity_intervals(events)
    active = (F.col("_at") >= F.col("valid_from")) & (F.col("valid_until").isNull() | (F.col("_at") < F.col("valid_until")))
    hits = asked.join(intervals, (asked["entry"] == intervals["entry"]) & active)
    name = F.concat_ws(":", "list_name", intervals["entry"])
    verdicts = hits.groupBy("_url", "_at").agg(F.sort_array(F.collect_set(name)).alias("_by"))
    found = captures.join(verdicts, (captures["url"] == F.col("_url")) & (captures["fetched_at"] == F.col("_at")), "left")
    return found.select(
        *(captures[c] for c in captures.columns),
        F.col("_by").isNotNull().alias("blocked"),
        F.coalesce("_by", F.array().cast("array<string>")).alias("blocked_by"),
    )
