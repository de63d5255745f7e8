"""Technical indicators over a candle series.

A series is one name's candles with a close, ordered by window start; gaps
in time are ignored, so "previous" means the previous candle of the series.
No window runs over a whole series: a series is cut into time blocks, and
rolling windows run per block over the block's rows plus a halo copy of
the rows just before it, while the EMA recurrence carries one value per
block. The result equals the whole-series definition exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from candlewick.session import materialize


#: Most candles of one series in one block of the blocked scans.
MAX_BLOCK_ROWS = 4096


def blocked_series(candles: DataFrame, block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """The close series with ``_block``: time blocks of at most ``block_rows``
    candles, measured in the candles' own width."""
    width = F.unix_micros("window_end") - F.unix_micros("window_start")
    block = F.floor(F.unix_micros("window_start") / (width * F.lit(block_rows)))
    return (candles.where(F.col("close").isNotNull())
                   .select("name", "window_start", "close", block.alias("_block")))


def with_halo(blocked: DataFrame, rows: int, group: str = "name",
              order: str = "window_start") -> DataFrame:
    """Add to every block of ``blocked`` a copy of the ``rows`` rows that
    precede it in its group, flagged ``_halo``.

    A window of up to ``rows + 1`` rows ending at any real row then lies
    inside that row's (group, block), so it can run per block instead of
    per whole series. The copies come from each block's last ``rows`` rows
    (a per-block top-k), ordered along the group: that tail table is about
    ``rows / block size`` of the series. The input is read twice (rows and
    tails), so it is materialized once first.
    """
    if rows <= 0:
        return blocked.withColumn("_halo", F.lit(False))
    blocked = materialize(blocked)
    real = blocked.withColumn("_halo", F.lit(False))
    columns = [c for c in blocked.columns if c not in (group, "_block")]
    latest_first = Window.partitionBy(group, "_block").orderBy(F.desc(order))
    tails = (blocked.withColumn("_r", F.row_number().over(latest_first))
                    .where(F.col("_r") <= rows).drop("_r"))
    along = Window.partitionBy(group).orderBy("_block", order)
    before = F.collect_list(F.struct(*columns)).over(along.rowsBetween(-rows, -1))
    previous_block = F.lag("_block").over(along)
    firsts = (tails.select(group, "_block", before.alias("_before"),
                           previous_block.alias("_previous_block"))
                   .where(F.col("_previous_block").isNull()
                          | (F.col("_previous_block") != F.col("_block"))))
    copies = (firsts.select(group, "_block", F.explode("_before").alias("_row"))
                    .select(group, "_block", *[F.col(f"_row.{c}").alias(c) for c in columns],
                            F.lit(True).alias("_halo")))
    return real.unionByName(copies)


def _block_window() -> Window:
    return Window.partitionBy("name", "_block").orderBy("window_start")


def moving_average(candles: DataFrame, n: int = 20,
                   block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """Mean close of each candle and the ``n - 1`` before it; null until ``n`` exist."""
    frame = _block_window().rowsBetween(-(n - 1), Window.currentRow)
    ma = F.when(F.count("close").over(frame) == n, F.avg("close").over(frame))
    padded = with_halo(blocked_series(candles, block_rows), n - 1)
    return (padded.withColumn("ma", ma).where(~F.col("_halo"))
                  .select("name", "window_start", "close", "ma"))


def bollinger(candles: DataFrame, n: int = 20, k: float = 2.0,
              block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """Moving mean of ``n`` closes plus and minus ``k`` population deviations."""
    frame = _block_window().rowsBetween(-(n - 1), Window.currentRow)
    full = F.count("close").over(frame) == n
    s = (with_halo(blocked_series(candles, block_rows), n - 1)
         .select("name", "window_start", "_halo",
                 F.when(full, F.avg("close").over(frame)).alias("middle"),
                 F.when(full, F.stddev_pop("close").over(frame)).alias("sd"))
         .where(~F.col("_halo")))
    return s.select("name", "window_start", "middle",
                    (F.col("middle") + F.lit(k) * F.col("sd")).alias("upper"),
                    (F.col("middle") - F.lit(k) * F.col("sd")).alias("lower"))


def relative_strength(candles: DataFrame, n: int = 14,
                      block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """RSI from simple means of the last ``n`` gains and losses between closes."""
    w = _block_window()
    d = F.col("close") - F.lag("close").over(w)
    frame = w.rowsBetween(-(n - 1), Window.currentRow)
    full = F.count("d").over(frame) == n
    s = (with_halo(blocked_series(candles, block_rows), n).withColumn("d", d)
         .withColumn("gain", F.greatest(F.col("d"), F.lit(0.0)))
         .withColumn("loss", F.greatest(-F.col("d"), F.lit(0.0)))
         .select("name", "window_start", "_halo",
                 F.when(full, F.avg("gain").over(frame)).alias("avg_gain"),
                 F.when(full, F.avg("loss").over(frame)).alias("avg_loss"))
         .where(~F.col("_halo")).drop("_halo"))
    rsi = (F.when(F.col("avg_loss") > 0,
                  F.lit(100.0) - F.lit(100.0) / (F.lit(1.0) + F.col("avg_gain") / F.col("avg_loss")))
            .when(F.col("avg_gain") > 0, F.lit(100.0)))
    return s.withColumn("rsi", rsi)


#: Largest power of ``1 / (1 - alpha)`` a block may reach (e**600 < 1e261).
MAX_BLOCK_EXPONENT = 600.0


def exponential_average(candles: DataFrame, n: int = 20,
                        block_rows: int = MAX_BLOCK_ROWS) -> DataFrame:
    """EMA of closes, ``alpha = 2 / (n + 1)``, seeded with the first close.

    The recurrence ``ema = alpha * close + (1 - alpha) * previous`` is linear,
    so it is solved as a blocked scan instead of candle by candle:

    * each series is cut into time blocks of at most ``block_rows`` candles
      (fewer when a large ``1 / (1 - alpha)`` power would overflow); within a block a running window sum gives every candle's
      share of the block's own closes;
    * each block leaves one summary row (candle count, contribution of its
      closes to its last EMA), and the EMA carried into every block follows
      from those rows alone, in a fold over one name's short list of blocks;
    * the carried value is joined back and added with the right decay.

    No task holds a whole series; the per-name fold sees one row per block.
    """
    alpha = 2.0 / (n + 1)
    keep = 1.0 - alpha
    priced = candles.where(F.col("close").isNotNull())
    if keep == 0.0:
        return priced.select("name", "window_start", F.col("close").alias("ema"))
    rows = max(1, min(block_rows, int(MAX_BLOCK_EXPONENT / -math.log(keep))))
    width = F.unix_micros("window_end") - F.unix_micros("window_start")
    block = F.floor(F.unix_micros("window_start") / (width * F.lit(rows)))
    in_block = Window.partitionBy("name", "_block").orderBy("window_start")
    local = (priced.select("name", "window_start", "close", block.alias("_block"))
             .withColumn("_j", F.row_number().over(in_block) - 1)
             .withColumn("_acc", F.sum(F.col("close") * F.pow(F.lit(keep), -F.col("_j")))
                          .over(in_block.rowsBetween(Window.unboundedPreceding, 0)))
             .withColumn("_local", F.lit(alpha) * F.pow(F.lit(keep), F.col("_j")) * F.col("_acc")))
    # Read twice below (block summaries, then the join back): computed once.
    local = materialize(local.drop("_acc"))
    summary = local.groupBy("name", "_block").agg(
        F.count(F.lit(1)).alias("m"),
        F.max_by("_local", "_j").alias("c"),
        F.min_by("close", "_j").alias("first"))
    blocks = summary.groupBy("name").agg(
        F.array_sort(F.collect_list(F.struct(F.col("_block").alias("block"), "m", "c", "first")))
        .alias("_blocks"))
    carried_type = "array<struct<block:bigint,carried:double>>"
    start = F.struct(F.col("_blocks")[0]["first"].alias("state"),
                     F.array().cast(carried_type).alias("out"))

    def step(acc, b):
        return F.struct(
            (F.pow(F.lit(keep), b["m"]) * acc["state"] + b["c"]).alias("state"),
            F.array_append(acc["out"], F.struct(b["block"].alias("block"),
                                                acc["state"].alias("carried"))).alias("out"))

    carried = blocks.select(
        F.col("name").alias("_name"),
        F.inline(F.aggregate("_blocks", start, step)["out"]))
    joined = local.join(carried, local["name"].eqNullSafe(carried["_name"])
                        & (local["_block"] == carried["block"]))
    ema = F.pow(F.lit(keep), F.col("_j") + 1) * F.col("carried") + F.col("_local")
    return joined.select("name", "window_start", ema.alias("ema"))


def daily_volatility(candles: DataFrame) -> DataFrame:
    """Per name and UTC day: count of log returns, their sample deviation and
    the day's high-low range in percent.

    The return window partitions by (name, day), so a series is one day of
    candles at most, and the daily aggregate reuses that partitioning.
    """
    w = Window.partitionBy("name", "day").orderBy("window_start")
    ratio = F.try_divide(F.col("close"), F.lag("close").over(w))
    returns = (candles.where(F.col("close").isNotNull())
                      .select("name", F.to_date("window_start").alias("day"), "window_start",
                              "close", "high", "low")
                      .withColumn("r", F.when(ratio > 0, F.log(ratio))))
    range_pct = F.when(F.min("low") > 0,
                       F.lit(100.0) * (F.max("high") / F.min("low") - F.lit(1.0)))
    return returns.groupBy("name", "day").agg(F.count("r").alias("returns"),
                                              F.stddev_samp("r").alias("volatility"),
                                              range_pct.alias("range_pct"))
