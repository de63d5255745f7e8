"""Captures before, during and after the time a pattern is listed."""

from candlewick.llm.url_filters import filter_captures

ENTRIES = [
    ("example.com", True, "2024-01-10"), ("example.com", False, "2024-02-01"),
    ("example.com", True, "2024-03-01"), ("HTTP://Sub.Example.org/ads/", True, "2024-01-01"),
    ("sub.example.org/ads", True, "2024-01-05"), ("same.day", False, "2024-01-01"),
    ("same.day", True, "2024-01-01"), (None, True, "2024-01-01"), ("never.com", None, "2024-01-01"),
    ("undated.com", True, None), ("", True, "2024-01-01"),
]
CAPTURES = [
    ("https://example.com/a", "2024-01-09", []), ("https://example.com/a", "2024-01-10", ["example.com"]),
    ("https://example.com/a", "2024-01-10", ["example.com"]),
    ("http://u:p@WWW.Example.com:8080?q=/x", "2024-01-31", ["example.com"]),
    ("https://example.com/a", "2024-02-01", []), ("//example.com", "2025-01-01", ["example.com"]),
    ("https://notexample.com/", "2024-01-15", []),
    ("https://sub.example.org/ads/1?x", "2024-01-02", ["sub.example.org/ads"]),
    ("https://sub.example.org/ads", "2024-06-02", ["sub.example.org/ads"]),
    ("https://sub.example.org/adsense", "2024-01-02", []),
    ("https://x.sub.example.org/ads", "2024-01-02", []), ("same.day/x", "2024-01-01", ["same.day"]),
    ("http://never.com", "2024-05-01", []), ("http://undated.com", "2024-05-01", []),
    (None, "2024-05-01", []), ("http://example.com", None, []), ("", "2024-05-01", []),
    ("http://a.example.com/" + "x/" * 20000, "2024-01-11", ["example.com"]),
]


def test_entries_count_only_while_they_are_in_force(spark):
    entries = spark.createDataFrame(ENTRIES, "pattern string, listed boolean, at string") \
                   .withColumn("at", _time("at"))
    captures = spark.createDataFrame([(i, u, t, "mine") for i, (u, t, _) in enumerate(CAPTURES)],
                                     "id int, url string, fetched_at string, pattern string") \
                    .withColumn("fetched_at", _time("fetched_at"))
    rows = {r.id: r for r in filter_captures(captures, entries).collect()}
    assert {i: r.blocked_by for i, r in rows.items()} == {i: c[2] for i, c in enumerate(CAPTURES)}
    assert all(r.blocked == bool(r.blocked_by) and r.pattern == "mine" for r in rows.values())
    assert filter_captures(captures.limit(0), entries).count() == 0
    assert filter_captures(captures, entries.limit(0)).where("blocked").count() == 0


def _time(column):
    from pyspark.sql import functions as F

    return F.col(column).cast("timestamp")
