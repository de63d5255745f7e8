"""Cleaning of display strings, under the default and the legacy rules."""

import math

import pytest
from pyspark.sql import functions as F

from candlewick.functions import (
    compat_amount,
    compat_percent,
    parse_amount,
    parse_grouped_number,
    parse_percent,
    parse_place,
    parse_suffixed_volume,
    split_name,
)
from candlewick.operators.ingest import decode_messages, message_rejects, message_ticks
from candlewick.schemas import MESSAGE_RECORD

AMOUNTS = [
    # (text, default rules, legacy rules)
    ("$ 1,234.5", 1234.5, 1234.5),
    ("$ 8.2 M", 8.2 * 1e6, 8.2 * 1e6),
    ("$ 2.50 B", 2.5e9, 2.5e9),
    ("2.01K", 2.01e3, 2.01),
    ("12.34k", 12.34e3, 12.34),
    ("1.2 t", 1.2e12, 1.2),
    ("$ 1.20 T", 1.2e12, 1.2),
    ("2.0E-5", 2.0e-5, 2.05),
    ("2.341E-05", 2.341e-05, 2.34105),
    ("$ 0.02166918", 0.02166918, 0.02166918),
    ("-3.5", -3.5, 3.5),
    ("", None, None),
    ("N/A", None, None),
    ("1.2.3", None, None),
    ("$", None, None),
    (None, None, None),
]

PERCENTS = [
    ("2.45%", 2.45, 2.45),
    ("-0.75%", -0.75, 0.75),
    ("+1.5%", 1.5, 1.5),
    ("N/A", None, None),
    ("", None, None),
    (None, None, None),
]


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return math.isclose(a, b, rel_tol=1e-12)


def _eval(spark, texts, expr):
    df = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, t string")
    return [r[0] for r in df.orderBy("i").select(expr(F.col("t"))).collect()]


@pytest.mark.parametrize("rules", ["default", "compat"])
def test_amounts(spark, rules):
    fn = parse_amount if rules == "default" else compat_amount
    got = _eval(spark, [a[0] for a in AMOUNTS], fn)
    for (text, default, compat), value in zip(AMOUNTS, got):
        want = default if rules == "default" else compat
        assert _close(value, want), (text, value, want)


@pytest.mark.parametrize("rules", ["default", "compat"])
def test_percentages(spark, rules):
    fn = parse_percent if rules == "default" else compat_percent
    got = _eval(spark, [p[0] for p in PERCENTS], fn)
    for (text, default, compat), value in zip(PERCENTS, got):
        want = default if rules == "default" else compat
        assert _close(value, want), (text, value, want)


def test_places(spark):
    assert _eval(spark, ["7", "x", "1.5", None, " 3"], parse_place) == [7, None, None, None, 3]


def test_split_name(spark):
    df = spark.createDataFrame([("Alpha Coin\nALP",), ("Alpha",), ("A\nB\nC",), (None,),
                                ("Trailing \nTRL",)], "n string")
    name, symbol = split_name("n")
    assert [tuple(r) for r in df.select(name, symbol).collect()] == [
        ("Alpha Coin", "ALP"), ("Alpha", None), ("A", "B\nC"), (None, None),
        ("Trailing ", "TRL")]


def test_history_numbers(spark):
    assert _eval(spark, ["42,272.5", "2.0E-5", "abc", None], parse_grouped_number) == [
        42272.5, 2.0e-5, None, None]
    got = _eval(spark, ["12,345.67K", "8.2M", "1.5b", "-", "12"], parse_suffixed_volume)
    assert [round(v, 3) if v is not None else None for v in got] == [
        12345670.0, 8200000.0, 1.5e9, None, 12.0]


def _records(spark, payloads):
    rows = [(i, 0, "t", None, None if p is None else p.encode()) for i, p in enumerate(payloads)]
    return spark.createDataFrame(rows, MESSAGE_RECORD)


# Made-up snapshot payloads for the test, in the collector's format.
GOOD = ('{"timestamp": "2024-01-01 00:00:07.179575", "data": [{"place": "1", '
        '"name": "Alpha Coin\\nALP", "price": "$ 1,234.50", "volume": "$ 2.50 B", '
        '"top_tier_volume": "$ 750.25 M", "market_cap": "N/A", "percentage_change": "-0.75%"}]}')
EMPTY = '{"timestamp": "2024-01-01 00:00:37", "data": []}'
NO_TIME = '{"data": [{"place": "1", "name": "X"}]}'


def test_message_ticks_and_rejects(spark):
    records = _records(spark, [GOOD, "{", '"hello"', EMPTY, NO_TIME, None])
    ticks = [r.asDict() for r in message_ticks(records).collect()]
    assert len(ticks) == 1
    t = ticks[0]
    assert (t["name"], t["symbol"], t["place"]) == ("Alpha Coin", "ALP", 1)
    assert t["price"] == 1234.5 and t["volume"] == 2.5e9 and t["market_cap"] is None
    assert t["percentage_change"] == -0.75
    assert str(t["timestamp"]) == "2024-01-01 00:00:07.179575"
    rejects = sorted((r.kafka_offset, r.reason, r.field) for r in message_rejects(records).collect())
    assert rejects == [(0, "bad_field", "market_cap"), (1, "bad_message", None),
                       (2, "bad_message", None), (4, "no_timestamp", None),
                       (5, "bad_message", None)]


def test_a_payload_is_read_once(spark):
    plan = decode_messages(_records(spark, ["{}"]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(ArrayType(StructType(StructField(timestamp,") == 1


def test_compat_ticks_lose_sign(spark):
    records = _records(spark, [GOOD])
    t = message_ticks(records, compat=True).first()
    assert t.percentage_change == 0.75 and t.top_tier_volume == 750.25e6
