"""Learn whether an asset's price rises over its next period.

Two bar series feed one model: daily bars from ``daily_quotes`` (one per
asset and UTC day) and 3-minute bars from the live ``market_ticks``. Each
bar carries features of its own past (returns, moving-average gaps,
volatility, RSI, Bollinger position, volume change); the label is whether
the next bar of the same series closes higher. The earlier 80% of each
series' time span trains a logistic regression, the later 20% is held out,
and every bar is scored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from candlewick.functions.labels import utc_midnight
from candlewick.operators.direction import (
    direction_features,
    fit_direction_model,
    predict_direction,
    split_by_time,
    time_cutoffs,
)
from candlewick.session import prepare, run_dir
from candlewick.sources.tables import DAILY_QUOTES, MARKET_TICKS, read_table

DAILY_GRAIN = "1 day"
INTRADAY_GRAIN = "3 minutes"
#: Share of each grain's time span used for training; the rest is held out.
TRAIN_FRACTION = 0.8


def daily_bars(daily: DataFrame) -> DataFrame:
    """One bar per asset and UTC day from the daily table.

    A day with several rows (a merged history row beside the listing's own,
    or a row stamped during the day) takes the fullest row: one with a
    market cap, then one with a top-tier volume, then the lowest ``seq``.
    """
    rows = daily.where(F.col("timestamp").isNotNull() & F.col("name").isNotNull()
                       & F.col("price").isNotNull())
    preference = F.struct(F.col("market_cap").isNotNull(), F.col("top_tier_volume").isNotNull(),
                          -F.col("seq"))
    picked = (rows.groupBy("name", utc_midnight("timestamp").alias("period_start"))
                  .agg(F.max_by(F.struct("price", "volume"), preference).alias("_bar")))
    return picked.select(F.lit(DAILY_GRAIN).alias("grain"), "name", "period_start",
                         (F.col("period_start") + F.expr("INTERVAL 1 DAY")).alias("period_end"),
                         F.col("_bar.price").alias("close"), F.col("_bar.volume").alias("volume"))


def tick_bars(ticks: DataFrame, width: str = INTRADAY_GRAIN) -> DataFrame:
    """One bar per asset and window from live ticks: the last priced tick's
    price and volume by (timestamp, seq).

    The aggregate combines on the map side, so an asset quoted far more
    often than others ships one partial row per window and input split.
    """
    priced = ticks.where(F.col("timestamp").isNotNull() & F.col("name").isNotNull()
                         & F.col("price").isNotNull())
    last = (priced.groupBy("name", F.window("timestamp", width).alias("_w"))
                  .agg(F.max_by(F.struct("price", "volume"), F.struct("timestamp", "seq"))
                        .alias("_bar")))
    return last.select(F.lit(width).alias("grain"), "name",
                       F.col("_w.start").alias("period_start"), F.col("_w.end").alias("period_end"),
                       F.col("_bar.price").alias("close"), F.col("_bar.volume").alias("volume"))


def price_direction_model(spark: SparkSession, data_dir: str,
                          train_fraction: float = TRAIN_FRACTION) -> DataFrame:
    """Every bar with its features, split, label and predicted chance of a rise.

    The feature table is written once to the shared folder, which cuts the
    lineage: training (many passes) and scoring read the stored table rather
    than recomputing the windows, and a lost executor costs one re-read.
    """
    prepare(spark)
    bars = daily_bars(read_table(spark, data_dir, DAILY_QUOTES)).unionByName(
        tick_bars(read_table(spark, data_dir, MARKET_TICKS)))
    location = f"{run_dir(spark, 'price_direction_model')}/features"
    direction_features(bars).write.parquet(location)
    features = spark.read.parquet(location)
    cutoffs = {r["grain"]: r["cutoff"]
               for r in time_cutoffs(features, train_fraction).collect()}
    split = split_by_time(features, cutoffs)
    model = fit_direction_model(split.where(F.col("split") == F.lit("train")))
    return predict_direction(model, split)
