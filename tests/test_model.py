"""The price-direction model: features use only the past, and a planted
pattern is learned well enough to predict held-out bars.

The bar series below are made up for the test.
"""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from candlewick.operators.direction import (
    FEATURES,
    direction_accuracy,
    direction_features,
    fit_direction_model,
    predict_direction,
    split_by_time,
    time_cutoffs,
)
from candlewick.plans.model import daily_bars, price_direction_model, tick_bars
from tests.conftest import data_dir

BAR_SCHEMA = ("grain string, name string, period_start timestamp, period_end timestamp, "
              "close double, volume double")
START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def local(t):
    """A time as collected rows show it: naive, in the local zone."""
    return t.astimezone().replace(tzinfo=None)


def alternating_bars(names=6, periods=240, seed=7):
    """Closes that go up and down in turn by random amounts: the next move
    is always the opposite of the last one."""
    rng = random.Random(seed)
    rows = []
    for grain, step in (("1 day", dt.timedelta(days=1)), ("3 minutes", dt.timedelta(minutes=3))):
        for n in range(names):
            close = 100.0 + n
            for t in range(periods):
                sign = 1 if t % 2 == 0 else -1
                close *= 1 + sign * rng.uniform(0.002, 0.03)
                rows.append((grain, f"asset-{n}", START + t * step, START + (t + 1) * step,
                             close, rng.uniform(1e5, 1e6)))
    return rows


def odd_bars():
    """A lone bar, a bar without a close, a zero volume and a flat series."""
    t = [START + dt.timedelta(days=i) for i in range(5)]
    return [
        ("1 day", "lonely", t[0], t[1], 5.0, 10.0),
        ("1 day", "gappy", t[0], t[1], 5.0, 10.0),
        ("1 day", "gappy", t[1], t[2], None, 10.0),
        ("1 day", "gappy", t[2], t[3], 6.0, 0.0),
        ("1 day", "gappy", t[3], t[4], 5.5, 20.0),
        ("1 day", "flat", t[0], t[1], 2.0, None),
        ("1 day", "flat", t[1], t[2], 2.0, None),
        ("1 day", "flat", t[2], t[3], 2.0, None),
    ]


def test_features_ignore_the_future(spark):
    rows = alternating_bars(names=2, periods=40) + odd_bars()
    full = {(r["grain"], r["name"], r["period_start"]): r
            for r in direction_features(spark.createDataFrame(rows, BAR_SCHEMA)).collect()}
    cut = START + dt.timedelta(days=25)
    past = [r for r in rows if r[2] <= cut]
    cut_rows = direction_features(spark.createDataFrame(past, BAR_SCHEMA)).collect()
    assert cut_rows
    for r in cut_rows:
        whole = full[(r["grain"], r["name"], r["period_start"])]
        for f in FEATURES:
            assert math.isclose(r[f], whole[f], rel_tol=1e-12, abs_tol=1e-12), f


def test_odd_rows_are_neutral_not_dropped(spark):
    out = {(r["name"], r["period_start"]): r for r in
           direction_features(spark.createDataFrame(odd_bars(), BAR_SCHEMA)).collect()}
    # every bar with a close is kept; the one without a close is not a bar
    assert len(out) == 7
    lonely = out[("lonely", local(START))]
    assert lonely["rises"] is None
    assert all(lonely[f] == 0.0 for f in FEATURES)
    gappy = out[("gappy", local(START + dt.timedelta(days=2)))]
    assert gappy["ret_1"] == pytest.approx(0.2)
    assert gappy["rises"] is False
    assert gappy["volume_change"] == 0.0
    flat = out[("flat", local(START + dt.timedelta(days=2)))]
    assert flat["bollinger_20"] == 0.0 and flat["rsi_14"] == 0.0


def test_planted_pattern_is_predicted_on_held_out_bars(spark):
    features = direction_features(spark.createDataFrame(alternating_bars(), BAR_SCHEMA))
    cutoffs = {r["grain"]: r["cutoff"] for r in time_cutoffs(features, 0.7).collect()}
    split = split_by_time(features, cutoffs)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    assert train.where(F.col("period_start") >= F.lit(cutoffs["1 day"])).where(
        F.col("grain") == "1 day").count() == 0
    model = fit_direction_model(train)
    scored = predict_direction(model, split)
    assert scored.count() == split.count()
    accuracy = {r["grain"]: r for r in direction_accuracy(scored).collect()}
    for grain in ("1 day", "3 minutes"):
        assert accuracy[grain]["rows"] == test.where(F.col("grain") == grain).where(
            F.col("rises").isNotNull()).count()
        assert accuracy[grain]["accuracy"] > 0.95


def test_daily_bars_pick_the_fullest_row(spark):
    rows = [
        (1, START, "Coin", "CN", 1, 10.0, 5.0, 4.0, 100.0, 1.0),
        (2, START, "Coin", "CN", None, 11.0, 6.0, None, None, 2.0),
        (3, START + dt.timedelta(hours=5), "Coin", "CN", 1, 12.0, 7.0, None, None, 3.0),
        (4, START + dt.timedelta(days=1), "Coin", None, 1, 13.0, 8.0, 3.0, 90.0, 4.0),
        (5, START + dt.timedelta(days=1), "Coin", None, 1, None, 8.0, 3.0, 90.0, 4.0),
    ]
    schema = ("seq long, timestamp timestamp, name string, symbol string, place int, "
              "price double, volume double, top_tier_volume double, market_cap double, "
              "percentage_change double")
    bars = daily_bars(spark.createDataFrame(rows, schema)).orderBy("period_start").collect()
    assert [(b["close"], b["volume"]) for b in bars] == [(10.0, 5.0), (13.0, 8.0)]


def test_job_scores_every_bar(spark):
    folder = data_dir("sf0.01")
    scored = price_direction_model(spark, folder)
    daily = spark.read.parquet(f"{folder}/daily_quotes.parquet")
    ticks = spark.read.parquet(f"{folder}/market_ticks.parquet")
    bars = daily_bars(daily).count() + tick_bars(ticks).count()
    assert scored.count() == bars
    assert scored.where(F.col("probability_up").isNull()).count() == 0
    splits = {r["split"] for r in scored.select("split").distinct().collect()}
    assert splits == {"train", "test"}


@pytest.mark.parametrize("block_rows", [1, 3, 50])
def test_blocked_features_equal_whole_series_features(spark, block_rows):
    df = spark.createDataFrame(alternating_bars(names=2, periods=60) + odd_bars(), BAR_SCHEMA)
    whole = {(r["grain"], r["name"], r["period_start"]): r
             for r in direction_features(df).collect()}
    blocked = direction_features(df, block_rows).collect()
    assert len(blocked) == len(whole)
    for r in blocked:
        w = whole[(r["grain"], r["name"], r["period_start"])]
        assert r["rises"] == w["rises"]
        for f in FEATURES:
            assert math.isclose(r[f], w[f], rel_tol=1e-9, abs_tol=1e-12), f
