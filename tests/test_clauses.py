"""Web white space, trailing text in JSON, time zones of parameters, views named like tables."""

import datetime as dt
import time

import pytest
from pyspark.sql import functions as F

from candlewick.functions.parsing import parse_amount, parse_grouped_number, parse_percent
from candlewick.operators.ingest import message_rejects, message_ticks
from candlewick.operators.selection import filter_at, filter_year_to_date
from candlewick.plans.ticks import dedup_ticks
from tests.conftest import data_dir


def test_non_breaking_spaces_are_white_space(spark):
    df = spark.createDataFrame([("$\u00a01.5\u202fM", "-0.75\u00a0%", "42\u00a0272.5")], "a string, b string, c string")
    assert tuple(df.select(parse_amount("a"), parse_percent("b"), parse_grouped_number("c")).first()) \
        == (1.5e6, -0.75, 42272.5)


def test_text_after_a_payload_rejects_the_record(spark):
    good = '{"timestamp": "2024-03-04 00:00:00.000000", "data": [{"name": "A", "price": "1"}]}'
    values = [good, f"{good} junk", f"{good}, {good}", f" {good}\n"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)],
                               "kafka_partition int, kafka_offset long, value string")
    assert {r.kafka_offset for r in message_ticks(df).collect()} == {0, 3}
    assert {(r.kafka_offset, r.reason) for r in message_rejects(df).collect()} == {
        (1, "bad_message"), (2, "bad_message")}


def test_an_odd_element_leaves_the_other_quotes(spark):
    quotes = '{"name": "A", "price": "1"}, 5, null, "x", [{"name": "C"}], {"name": "B", "price": "2?"}'
    value = '{"timestamp": "2024-03-04 00:00:00", "data": [%s]}' % quotes
    df = spark.createDataFrame([(0, 1, value), (0, 2, value[:-3])],
                               "kafka_partition int, kafka_offset long, value string")
    assert [(r.pos, r.name, r.price) for r in message_ticks(df).orderBy("pos").collect()] == [
        (0, "A", 1.0), (1, None, None), (2, None, None), (3, None, None), (4, None, None),
        (5, "B", None)]
    assert {(r.kafka_offset, r.pos, r.reason) for r in message_rejects(df).collect()} == {
        (1, 5, "bad_field"), (2, None, "bad_message")}


@pytest.fixture
def new_york(monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    yield
    monkeypatch.undo()
    time.tzset()


def test_naive_and_offset_instants_mean_utc(spark, new_york):
    df = spark.sql("SELECT timestamp'2024-01-01 00:00:00Z' AS timestamp "
                   "UNION ALL SELECT timestamp'2023-12-31 23:00:00Z'")
    west = dt.timezone(dt.timedelta(hours=-5))
    for instant in (dt.datetime(2024, 1, 1), dt.datetime(2023, 12, 31, 19, tzinfo=west)):
        assert filter_at(df, instant).count() == 1
        assert filter_year_to_date(df, instant).count() == 1


def test_a_view_named_like_the_tick_table_does_not_stop_its_cleaning(spark):
    spark.range(1).createOrReplaceTempView("market_ticks_view_test")
    try:
        clean = dedup_ticks(spark, data_dir("sf0.001"), "market_ticks_view_test")
        assert clean.count() == clean.select(F.countDistinct("seq")).first()[0]
    finally:
        spark.catalog.dropTempView("market_ticks_view_test")
