"""The blocked EMA scan equals the candle-by-candle recurrence."""

import datetime as dt
import math
import random

import pytest

from pyspark.sql import Window
from pyspark.sql import functions as F

from candlewick.operators.indicators import (
    bollinger,
    exponential_average,
    moving_average,
    relative_strength,
)

SCHEMA = "name string, window_start timestamp, window_end timestamp, close double"
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
WIDTH = dt.timedelta(minutes=3)


def made_up_candles(seed=3):
    """Series with gaps in time, a name-less series, missing closes and one lone candle."""
    rng = random.Random(seed)
    rows = []
    for name, count in (("alpha", 60), ("beta", 23), (None, 15), ("lone", 1)):
        slot = 0
        for _ in range(count):
            slot += rng.choice([1, 1, 1, 2, 5, 11])
            start = START + slot * WIDTH
            close = None if rng.random() < 0.1 else rng.uniform(1, 100)
            rows.append((name, start, start + WIDTH, close))
    return rows


def brute_force(rows, n):
    alpha = 2.0 / (n + 1)
    out = {}
    for name in {r[0] for r in rows}:
        series = sorted((r for r in rows if r[0] == name and r[3] is not None),
                        key=lambda r: r[1])
        ema = None
        for _, start, _, close in series:
            ema = close if ema is None else alpha * close + (1 - alpha) * ema
            out[(name, start)] = ema
    return out


def local(t):
    return t.astimezone().replace(tzinfo=None)


@pytest.mark.parametrize("n,block_rows", [(20, 4096), (20, 7), (5, 3), (2, 1), (1, 7)])
def test_blocked_ema_equals_recurrence(spark, n, block_rows):
    rows = made_up_candles()
    expected = brute_force(rows, n)
    got = exponential_average(spark.createDataFrame(rows, SCHEMA), n, block_rows).collect()
    assert len(got) == len(expected)
    want = {(name, local(start)): v for (name, start), v in expected.items()}
    for r in got:
        assert math.isclose(r.ema, want[(r.name, r.window_start)], rel_tol=1e-11)


def whole_series_indicators(df, n):
    """The indicators as one window over each whole series."""
    w = Window.partitionBy("name").orderBy("window_start")
    frame = w.rowsBetween(-(n - 1), 0)
    s = df.where(F.col("close").isNotNull())
    full = F.count("close").over(frame) == n
    ma = s.select("name", "window_start", F.when(full, F.avg("close").over(frame)).alias("v"),
                  F.when(full, F.stddev_pop("close").over(frame)).alias("sd"))
    d = s.withColumn("d", F.col("close") - F.lag("close").over(w))
    dfull = F.count("d").over(frame) == n
    gains = d.select("name", "window_start",
                     F.when(dfull, F.avg(F.greatest("d", F.lit(0.0))).over(frame)).alias("g"),
                     F.when(dfull, F.avg(F.greatest(-F.col("d"), F.lit(0.0))).over(frame))
                     .alias("l"))
    return ({(r.name, r.window_start): (r.v, r.sd) for r in ma.collect()},
            {(r.name, r.window_start): (r.g, r.l) for r in gains.collect()})


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None
                                         and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12))


@pytest.mark.parametrize("n,block_rows", [(20, 4096), (20, 3), (5, 1), (14, 7), (1, 2)])
def test_blocked_rolling_windows_equal_whole_series(spark, n, block_rows):
    df = spark.createDataFrame(made_up_candles(), SCHEMA)
    means, moves = whole_series_indicators(df, n)
    ma = moving_average(df, n, block_rows).collect()
    assert len(ma) == len(means)
    for r in ma:
        assert _close(r.ma, means[(r.name, r.window_start)][0])
    for r in bollinger(df, n, 2.0, block_rows).collect():
        mean, sd = means[(r.name, r.window_start)]
        assert _close(r.middle, mean)
        assert _close(r.upper, None if mean is None else mean + 2.0 * sd)
    rsi = relative_strength(df, n, block_rows).collect()
    assert len(rsi) == len(moves)
    for r in rsi:
        gain, loss = moves[(r.name, r.window_start)]
        assert _close(r.avg_gain, gain) and _close(r.avg_loss, loss)
