"""Pivots and grouped reductions on small made-up rows."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from candlewick.functions import parse_time, time_label
from candlewick.operators.reshape import group_reduce, pivot_series, try_cast_columns

T0 = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
T1 = T0 + dt.timedelta(seconds=30)


def local(t):
    return t.astimezone().replace(tzinfo=None)


def test_pivot_takes_the_largest_tie_break_and_keeps_name_order(spark):
    rows = [(1, T0, "A", 1.0), (2, T0, "A", 2.0), (3, T0, "B", 5.0), (4, T1, "B", 6.0),
            (5, T1, "C", 9.0), (6, None, "A", 7.0), (7, T1, None, 8.0)]
    df = spark.createDataFrame(rows, "seq long, timestamp timestamp, name string, price double")
    wide = pivot_series(df, ["B", "A"], "price")
    assert wide.columns == ["timestamp", "B", "A"]
    got = {r.timestamp: (r.B, r.A) for r in wide.collect()}
    assert got == {local(T0): (5.0, 2.0), local(T1): (6.0, None)}


def test_group_reduce_names_and_reduces(spark):
    rows = [("x", 1.0, 10), ("x", 3.0, None), ("y", None, 5), (None, 4.0, 1)]
    df = spark.createDataFrame(rows, "k string, a double, b int")
    out = {r.k: r for r in group_reduce(df, ["k"], {"a": "mean", "b": "sum"}).collect()}
    assert (out["x"].avg_a, out["x"].sum_b, out["x"].rows) == (2.0, 10, 2)
    assert (out["y"].avg_a, out["y"].rows) == (None, 1)
    assert out[None].rows == 1
    with pytest.raises(ValueError):
        group_reduce(df, ["k"], {"a": "median"})


def test_try_cast_columns_nulls_what_does_not_convert(spark):
    df = spark.createDataFrame([("1", "2.5", bytearray(b"hi")), ("x", "1.5", None)],
                               "a string, b string, c binary")
    out = try_cast_columns(df, {"a": "int", "b": "double", "c": "string"}).collect()
    assert [(r.a, r.b, r.c) for r in out] == [(1, 2.5, "hi"), (None, 1.5, None)]


def test_time_labels_and_parsing(spark):
    df = spark.createDataFrame([("03/04/2024 12:34:56",), ("not a time",)], "s string")
    parsed = df.select(parse_time("s", "MM/dd/yyyy HH:mm:ss").alias("t"))
    labels = parsed.select(*[time_label("t", g).alias(g) for g in ("day", "minute", "second")])
    assert [tuple(r) for r in labels.collect()] == [
        ("2024-03-04", "2024-03-04 12:34", "2024-03-04 12:34:56"), (None, None, None)]
    with pytest.raises(ValueError):
        df.select(time_label(F.col("s"), "hour"))
