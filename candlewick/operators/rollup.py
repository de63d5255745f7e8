"""Candles and daily rows in a form that later ticks can still correct.

Both are kept with the feed order of the ticks they come from, so two parts
of one window or day merge into what all its ticks together would give.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Decoded ticks are ordered by payload time, then by their place in the feed.
FEED_ORDER = ("timestamp", "kafka_partition", "kafka_offset", "pos")
QUOTED = ["symbol", "place", "price", "volume", "top_tier_volume", "market_cap",
          "percentage_change"]


def day_quotes(ticks: DataFrame) -> DataFrame:
    """The last tick of every name and UTC day, with its place in the feed as ``at``."""
    return last_quotes(ticks.select("name", F.to_date("timestamp").alias("day"),
                                    F.struct(*FEED_ORDER).alias("at"), *QUOTED))


def last_quotes(rows: DataFrame) -> DataFrame:
    """Of several rows for one name and day, the one latest in the feed."""
    newest = F.max_by(F.struct("at", *QUOTED), F.col("at")).alias("newest")
    return rows.groupBy("name", "day").agg(newest).select("name", "day", "newest.*")


def partial_candles(ticks: DataFrame, width: str = "3 minutes") -> DataFrame:
    """A candle per name and window, with where in the feed its open and close come from."""
    at = F.when(F.col("price").isNotNull(), F.struct(*FEED_ORDER))
    window = F.window("timestamp", width)
    return merged_candles(
        ticks.select("name", window.alias("w"), "price", at.alias("at"))
             .select("name", F.to_date("w.start").alias("day"), F.col("w.start").alias("window_start"),
                     F.col("w.end").alias("window_end"), F.col("price").alias("open"),
                     F.col("price").alias("high"), F.col("price").alias("low"),
                     F.col("price").alias("close"), F.col("at").alias("open_at"),
                     F.col("at").alias("close_at")))


def merged_candles(rows: DataFrame) -> DataFrame:
    """One candle from several parts of its window."""
    return (rows.groupBy("name", "day", "window_start", "window_end")
                .agg(F.min_by("open", "open_at").alias("open"), F.max("high").alias("high"),
                     F.min("low").alias("low"), F.max_by("close", "close_at").alias("close"),
                     F.min("open_at").alias("open_at"), F.max("close_at").alias("close_at")))


def candle_prices(on: Column, prefix: str = "") -> list[Column]:
    """Open, high, low and close of a group's ticks that satisfy ``on``."""
    price = F.when(on, F.col("price"))
    at = F.when(price.isNotNull(), F.struct(*FEED_ORDER))
    return [F.min_by(price, at).alias(f"{prefix}open"), F.max(price).alias(f"{prefix}high"),
            F.min(price).alias(f"{prefix}low"), F.max_by(price, at).alias(f"{prefix}close")]
