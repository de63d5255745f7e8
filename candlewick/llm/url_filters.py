"""Evaluating web captures against the block list as it stood when they were fetched.

The list is kept as dated entries. Each addition becomes an interval of
validity that ends with the next entry for the same pattern, and an as-of join
finds, for every capture, the patterns in force at its fetch time. Spark
expressions do all of the work.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import materialize

#: Scheme, user and host; then the path.
_HOST = r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/:?#]*)"
_PATH = r"^(?:[A-Za-z][A-Za-z0-9+.-]*://)?[^/?#]*/([^?#]*)"


def _labels(url: Column) -> Column:
    """Parts of the host name."""
    return F.filter(F.split(F.lower(F.regexp_extract(url, _HOST, 1)), r"\."), lambda x: x != "")


def _segments(url: Column) -> Column:
    """Parts of the path."""
    return F.filter(F.split(F.regexp_extract(url, _PATH, 1), "/"), lambda x: x != "")


def list_intervals(entries: DataFrame) -> DataFrame:
    """Intervals during which a pattern is listed: ``pattern``, ``since``, ``until``.

    ``entries`` has ``pattern`` (a domain, or a host with the start of a
    path), ``listed`` (true where the entry adds the pattern, false where it
    removes it) and ``at``. An interval holds its start but not its end, and
    has none (null) while the pattern stays listed. Of entries of one moment
    an addition wins; entries without pattern, time or action mean nothing.
    """
    url = F.col("pattern")
    plain = F.concat_ws("/", F.array_join(_labels(url), "."), F.array_join(_segments(url), "/"))
    steps = (entries.where("pattern IS NOT NULL AND at IS NOT NULL AND listed IS NOT NULL")
                    .select(F.regexp_replace(plain, "/$", "").alias("pattern"), "at", "listed")
                    .where("pattern != ''")
                    .groupBy("pattern", "at").agg(F.bool_or("listed").alias("listed")))
    after = F.lead("at").over(Window.partitionBy("pattern").orderBy("at"))
    return (steps.withColumn("until", after).where("listed")
                 .select("pattern", F.col("at").alias("since"), "until"))


def _patterns(url: Column, labels: int, segments: int) -> Column:
    """Every pattern that would cover a URL, up to the list's longest ones."""
    host, path = _labels(url), _segments(url)
    parents = F.transform(
        F.sequence(F.lit(1), F.least(F.size(host), F.lit(labels))),
        lambda n: F.array_join(F.slice(host, F.size(host) - n + 1, n), "."))
    below = F.transform(
        F.sequence(F.lit(1), F.least(F.size(path), F.lit(segments))),
        lambda n: F.concat_ws("/", F.array_join(host, "."), F.array_join(F.slice(path, 1, n), "/")))
    none = F.array().cast("array<string>")
    return F.concat(F.when((F.size(host) > 0) & (F.lit(labels) > 0), parents).otherwise(none),
                    F.when((F.size(path) > 0) & (F.lit(segments) > 0), below).otherwise(none))


def filter_captures(captures: DataFrame, entries: DataFrame, url: str = "url",
                    fetched: str = "fetched_at") -> DataFrame:
    """``captures`` with the patterns in force when each was fetched.

    Adds ``blocked_by`` (the patterns, sorted) and ``blocked``. A domain
    covers its subdomains; a pattern with a path covers that path and what
    lies below it, on that host alone. Scheme, port, user, query, fragment
    and the letter case of the host don't count. A capture without URL or
    fetch time is not blocked. Every row stays, repeated ones too; columns of
    these names are replaced. See :func:`list_intervals` for ``entries``.
    """
    intervals = materialize(list_intervals(entries))
    longest = intervals.select(
        F.max(F.when(~F.contains("pattern", F.lit("/")), F.size(F.split("pattern", r"\.")))),
        F.max(F.size(F.split("pattern", "/")) - 1)).first()
    seen = (captures.select(F.col(f"`{url}`").alias("_url"), F.col(f"`{fetched}`").alias("_at"))
                    .where("_url IS NOT NULL AND _at IS NOT NULL").distinct())
    asked = seen.withColumn("pattern", F.explode(
        _patterns(F.col("_url"), longest[0] or 0, longest[1] or 0)))
    hits = materialize(
        asked.join(intervals, (asked.pattern == intervals.pattern) & (F.col("_at") >= F.col("since"))
                   & (F.col("until").isNull() | (F.col("_at") < F.col("until"))))
             .groupBy("_url", "_at").agg(F.array_sort(F.collect_set(asked.pattern)).alias("_by")))
    rows = captures.drop("blocked_by", "blocked")
    return (rows.join(hits, (rows[f"`{url}`"] == hits["_url"]) & (rows[f"`{fetched}`"] == hits["_at"]),
                      "left")
                .withColumn("blocked_by", F.coalesce("_by", F.array().cast("array<string>")))
                .withColumn("blocked", F.size("blocked_by") > 0).drop("_url", "_at", "_by"))
