"""Quantile sketch bounds, dashboard orderings and candle laws."""

import datetime as dt
import math
import os
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators.candles import ohlc, ordering_key
from candlewick.plans import daily, ticks
from tests.conftest import data_dir


@pytest.mark.parametrize("dataset", ["sf0.01", "odd"])
def test_quartiles_within_rank_tolerance(spark, dataset):
    folder = data_dir(dataset)
    rows = spark.read.parquet(os.path.join(folder, "daily_quotes.parquet")).where(
        F.col("symbol").isNotNull() & F.col("percentage_change").isNotNull())
    values = {}
    for r in rows.select("symbol", "percentage_change").collect():
        values.setdefault(r.symbol, []).append(r.percentage_change)
    result = {r.symbol: r for r in daily.change_quantiles_approx(spark, folder).collect()}
    assert set(result) == set(values)
    for symbol, vs in values.items():
        vs.sort()
        n = len(vs)
        assert result[symbol].n == n
        for q, col in [(0.25, "p25"), (0.5, "p50"), (0.75, "p75")]:
            value = result[symbol][col]
            ranks = [i + 1 for i, v in enumerate(vs) if v == value]
            target = math.ceil(q * n)
            assert ranks and min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n)


def _sorted_by(values, direction):
    present = [v for v in values if v is not None]
    nulls = [v for v in values if v is None]
    if direction == "ASC":
        return values == present + nulls and present == sorted(present)
    return values == nulls + present and present == sorted(present, reverse=True)


@pytest.mark.parametrize("direction", ["ASC", "DESC"])
def test_snapshot_order(spark, direction):
    folder = data_dir("odd")
    prices = daily.snapshot_price(spark, folder, direction=direction).collect()
    assert prices and _sorted_by([r.price for r in prices], direction)
    volumes = daily.snapshot_volume(spark, folder, direction=direction).collect()
    assert _sorted_by([r.volume for r in volumes], direction)


def test_live_snapshot_order(spark):
    folder = data_dir("sf0.01")
    first = spark.read.parquet(os.path.join(folder, "market_ticks.parquet")).agg(
        F.min("timestamp")).first()[0]
    minute = first.replace(second=0, microsecond=0, tzinfo=__import__("datetime").timezone.utc)
    rows = ticks.snapshot_at_minute(spark, folder, minute=minute, direction="DESC").collect()
    assert rows and _sorted_by([r.price for r in rows], "DESC")
    assert len({r.name for r in rows}) == len(rows)


def test_options_order(spark):
    days = [r.day for r in daily.day_options(spark, data_dir("sf0.01")).collect()]
    assert days == sorted(days, reverse=True) and len(days) == len(set(days))


def test_candle_laws_and_partition_independence(spark):
    t = spark.read.parquet(os.path.join(data_dir("odd"), "market_ticks.parquet"))
    base = sorted((tuple(r) for r in ohlc(t).collect()), key=repr)
    for c in base:
        if c[3] is not None:
            assert c[5] <= c[3] <= c[4] and c[5] <= c[6] <= c[4]
    shuffled = t.union(t).repartition(13, "price").sortWithinPartitions(F.rand(7))
    assert sorted((tuple(r) for r in ohlc(shuffled).collect()), key=repr) == base


def test_ties_broken_by_seq(spark):
    rows = [(1, "2024-01-01 00:00:10", "A", 5.0), (2, "2024-01-01 00:00:10", "A", 7.0),
            (3, "2024-01-01 00:00:20", "A", None), (4, "2024-01-01 00:01:00", "B", None)]
    df = spark.createDataFrame(rows, "seq long, ts string, name string, price double").select(
        "seq", F.to_timestamp("ts").alias("timestamp"), "name", "price")
    got = {r.name: (r.open, r.high, r.low, r.close) for r in ohlc(df).collect()}
    assert got == {"A": (5.0, 7.0, 5.0, 7.0), "B": (None, None, None, None)}


def test_packed_ordering_key_orders_like_the_tuple(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 3, 4, tzinfo=dt.timezone.utc)
    extremes = [-(2 ** 63), 2 ** 63 - 1, 0, -1, None]
    rows = [(base + dt.timedelta(microseconds=rng.choice([0, 1, 2, 10 ** 9])),
             rng.choice(extremes + [rng.randint(-10 ** 12, 10 ** 12)])) for _ in range(300)]
    rows.append((dt.datetime(1960, 1, 1, tzinfo=dt.timezone.utc), 5))
    df = spark.createDataFrame(rows, "timestamp timestamp, seq bigint")
    by_key = [(r.timestamp, r.seq) for r in
              df.orderBy(ordering_key(df, ["timestamp", "seq"])).collect()]
    by_tuple = [(r.timestamp, r.seq) for r in df.orderBy("timestamp", "seq").collect()]
    assert by_key == by_tuple


def test_tick_candles_plan_as_hash_aggregates(spark):
    plan = ticks.ohlc_candles(spark, data_dir("sf0.01"))._jdf.queryExecution().executedPlan().toString()
    assert "HashAggregate" in plan and "SortAggregate" not in plan


@pytest.mark.parametrize("newest", [True, False])
def test_edge_candles_match_the_whole_table(spark, newest):
    folder = data_dir("sf0.01")
    every = ohlc(spark.read.parquet(os.path.join(folder, "market_ticks.parquet")))
    counts = {r["name"]: r["count"] for r in every.groupBy("name").count().collect()}
    sparse = min((n for n in counts if n is not None), key=lambda n: counts[n])
    job = ticks.newest_candles if newest else ticks.candle_series
    order = [F.desc("window_start") if newest else F.asc("window_start"), F.asc_nulls_last("name")]
    for names in ([sparse], [sparse, "Orvanta"], None):
        chosen = every if names is None else every.where(F.col("name").isin(names))
        expected = [tuple(r) for r in chosen.orderBy(*order).limit(50).select(
            F.col("window_start").alias("time"), "open", "high", "low", "close", "name").collect()]
        assert [tuple(r) for r in job(spark, folder, names).collect()] == expected


def test_oldest_change_points_match_the_whole_table(spark):
    folder = data_dir("sf0.01")
    every = spark.read.parquet(os.path.join(folder, "market_ticks.parquet")).where(
        F.col("timestamp").isNotNull())
    counts = {r["name"]: r["count"] for r in every.groupBy("name").count().collect()}
    sparse = min((n for n in counts if n is not None), key=lambda n: counts[n])
    for names in ([sparse], [sparse, "Orvanta"], None):
        chosen = every if names is None else every.where(F.col("name").isin(names))
        expected = [tuple(r) for r in chosen.orderBy("timestamp", F.asc_nulls_last("name"), "seq")
                    .limit(50).select(F.col("timestamp").alias("time"),
                                      F.col("percentage_change").alias("change_rate"),
                                      "name").collect()]
        assert [tuple(r) for r in ticks.change_rate_series(spark, folder, names).collect()] \
            == expected
